"""A file-based table (Snappy Parquet by default) that stores each write as a part in its own folder.

Only committed parts, which Spark has marked with ``_SUCCESS``, are read. Partial writes are therefore
invisible and named writes are idempotent. Data files are never modified or deleted, which also suits
object stores. Concurrent writers are not supported.

Each write first records its folder in the ``_last`` pointer file, and a named write also under ``_names``.
Write cost is therefore independent of the number of parts; only a full table read lists them.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowwarden.sources import files
from flowwarden.sources.tables import create_local_df

# Some clusters disable the _SUCCESS marker, so writers that rely on it enable it explicitly.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_PART_PATH_PATTERN = re.compile(
    r"(.*/(\d+)-(append|upsert|replace)-([\w.-]*)-([0-9a-f]{8}))(?:/_SUCCESS)?"
)


class Part(NamedTuple):
    path: str
    number: int
    kind: str
    name: str
    token: str

    @classmethod
    def at(cls, path: str) -> "Part | None":
        match = _PART_PATH_PATTERN.fullmatch(path)
        return match and cls(match[1], int(match[2]), *match.group(3, 4, 5))


@dataclass(frozen=True)
class PartTable:
    """A table of immutable parts. ``schema`` allows reading an empty table; ``key`` lists the upsert key columns."""

    spark: SparkSession
    path: str
    schema: str | StructType | None = None
    key: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)

    def parts(self) -> list[Part]:
        """List the committed parts, oldest first."""
        return [
            part
            for path in files.glob_paths(self.spark, self.path, "*/_SUCCESS")
            if (part := Part.at(path))
        ]

    def newest(self) -> Part | None:
        """Return the latest committed part, if any."""
        return self._finished("_last") or next(reversed(self.parts()), None)

    def exists(self) -> bool:
        return self.newest() is not None

    def holds(self, write_name: str) -> bool:
        """Return whether the named write has been committed."""
        return bool(write_name and self._finished(f"_names/_{write_name}"))

    def written_as(self, write_name: str) -> DataFrame:
        """Read the rows of the committed write with the given name."""
        return self._scan([self._finished(f"_names/_{write_name}").path])

    def append(self, df: DataFrame, write_name: str = "") -> DataFrame:
        """Append rows and return them as stored."""
        return self._write(df, "append", write_name)

    def upsert(self, df: DataFrame, write_name: str = "") -> DataFrame:
        """Upsert rows by key and return them as stored."""
        return self._write(df, "upsert", write_name)

    def replace(self, df: DataFrame, write_name: str = "") -> DataFrame:
        """Replace the table's contents and return the new rows as stored."""
        return self._write(df, "replace", write_name)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        parts = self._live_parts()
        df = self._scan([part.path for part in parts])
        if all(part.kind != "upsert" for part in parts[1:]):
            return df
        part_number = F.regexp_extract(
            "_metadata.file_path", r"/(\d+)-[^/]*/[^/]*$", 1
        ).cast("int")
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("_written"))
        ranked_df = df.withColumn("_written", part_number).withColumn(
            "_age", F.row_number().over(newest_first)
        )
        return ranked_df.filter("_age = 1").drop("_written", "_age")

    def revisions(self) -> DataFrame:
        """Read without deduplicating by key, which avoids a shuffle when superseded rows are acceptable."""
        return self._scan([part.path for part in self._live_parts()])

    def compact(self, beyond_parts: int = 64) -> None:
        """Compact the table into one part when the write count is a power of two above ``beyond_parts``.

        Over the table's lifetime, compaction rewrites about twice its final row count.
        """
        write_count = self.newest().number
        if write_count > beyond_parts and write_count.bit_count() == 1:
            self.replace(self.read())

    def _noted(self, pointer: str) -> Part | None:
        path = f"{self.path}/{pointer}"
        return (
            Part.at(f"{self.path}/{files.read_text(self.spark, path)}")
            if files.exists(self.spark, path)
            else None
        )

    def _finished(self, pointer: str) -> Part | None:
        part = self._noted(pointer)
        return (
            part if part and files.exists(self.spark, f"{part.path}/_SUCCESS") else None
        )

    def _live_parts(self) -> list[Part]:
        if (last_part := self._finished("_last")) and last_part.kind == "replace":
            return [last_part]
        parts = self.parts()
        return parts[
            max(
                (index for index, part in enumerate(parts) if part.kind == "replace"),
                default=0,
            ) :
        ]

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no finished write under {self.path}")
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.load(
            [files.literal_path(path) for path in paths], self.format, **self.options
        )

    def _write(self, df: DataFrame, kind: str, write_name: str) -> DataFrame:
        if not re.fullmatch(r"[\w.-]*", write_name):
            raise ValueError(
                f"a write is named with letters, digits, dots and dashes, not {write_name!r}"
            )
        if part := write_name and self._finished(f"_names/_{write_name}"):
            return self._scan([part.path], df.schema)
        last_part = self._noted("_last") or self.newest()
        folder = f"{last_part.number + 1 if last_part else 1:09d}-{kind}-{write_name}-{uuid.uuid4().hex[:8]}"
        for pointer in ["_last", f"_names/_{write_name}"] if write_name else ["_last"]:
            files.write_text(self.spark, f"{self.path}/{pointer}", folder)
        writer = df.write.options(
            **SUCCESS_MARKER_OPTIONS,
            compression="snappy" if self.format == "parquet" else "none",
        )
        writer.save(f"{self.path}/{folder}", self.format, **self.options)
        return self._scan([f"{self.path}/{folder}"], df.schema)
