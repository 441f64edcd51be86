"""Discover flow meter CSV files, normalize their column names and read them into a single typed DataFrame.

Flow meters differ in their columns and column order, pad their headers and write text in numeric fields. Each
line is therefore split into string fields, and the requested columns are located using the file's header.
"""

import csv
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.names import disambiguate_names, quoted
from flowwarden.functions.numeric import (
    compute_once,
    constant_array,
    with_parsed_numbers,
)
from flowwarden.operators.joins import lookup
from flowwarden.schema import (
    BASE_FEATURES,
    CONSTANT_COLUMNS,
    DUPLICATE_COLUMNS,
    METADATA_COLUMNS,
    TEXT_COLUMNS,
)
from flowwarden.sources import files
from flowwarden.sources.listing import read_data_lines, list_files, opened
from flowwarden.sources.tables import collect_bounded
from flowwarden.sources.workspace import checkpoint_df

CAPTURE_SUFFIX = ".pcap_ISCX.csv"
FALLBACK_SUFFIX = ".csv"

# Tokens that flow meters write for missing values.
NULL_TOKENS = ("", "NA", "null", "NaN", "Infinity", "-Infinity", "inf", "-inf")

# Maximum number of distinct headers collected to the driver to plan a read.
MAX_LAYOUTS = 10_000

_KNOWN_COLUMNS = {
    *BASE_FEATURES,
    *CONSTANT_COLUMNS,
    *DUPLICATE_COLUMNS,
    *METADATA_COLUMNS,
    *TEXT_COLUMNS,
}
_HEADERS_PER_TASK = 500


def select_flow_files(listing_df: DataFrame, suffix: str = CAPTURE_SUFFIX) -> DataFrame:
    """Select each folder's files ending in ``suffix`` or, if there are none, its CSV files with ``fallback`` set."""
    file_name = F.col("file_name")
    folders_df = listing_df.groupBy("folder").agg(
        (~F.bool_or(file_name.endswith(suffix))).alias("fallback")
    )
    expected_suffix = F.when(F.col("fallback"), FALLBACK_SUFFIX).otherwise(suffix)
    return lookup(listing_df, folders_df, ["folder"]).filter(
        file_name.endswith(expected_suffix)
    )


def find_files(
    spark: SparkSession, source: str | Sequence[str], suffix: str = CAPTURE_SUFFIX
) -> DataFrame:
    """List the flow files in ``source``: a single file, a list of files, or a folder filtered by suffix."""
    listing_df = list_files(
        spark, [source] if isinstance(source, str) else source
    ).withColumns(
        {
            "folder": F.regexp_replace("path", "/[^/]*$", ""),
            "file_name": F.substring_index("path", "/", -1),
        }
    )
    if isinstance(source, str) and files.is_folder(spark, source):
        listing_df = select_flow_files(listing_df, suffix)
    if listing_df.isEmpty():
        raise FileNotFoundError(f"no CSV files in {source}")
    return listing_df


def _parse_header(line: bytes) -> list[str]:
    text = (
        line.decode("utf-8-sig", errors="replace").removesuffix("\n").removesuffix("\r")
    )
    try:
        return next(csv.reader([text])) or [""]
    except csv.Error:
        return text.split(",")


def _read_first_line(path: str) -> bytes:
    with opened(path) as stream:
        return stream.readline()


def _parse_header_batch(lines: pa.Array) -> pa.Array:
    return pa.array(map(_parse_header, lines.to_pylist()), pa.list_(pa.string()))


def _read_first_lines(paths: pa.Array) -> pa.Array:
    return pa.array(map(_read_first_line, paths.to_pylist()), pa.binary())


def with_column_names(df: DataFrame, header: Column | str) -> DataFrame:
    """Parse a header into ``raw_names`` and normalized ``column_names`` (trimmed, underscored, duplicates numbered)."""
    normalized_name_sql = (
        r"translate(regexp_replace(name, r'(?U)^\s+|\s+$', ''), ' /', '__')"
    )
    prior_count_sql = "size(filter(slice(_tidy, 1, at), other -> other = name))"
    unique_name_sql = f"IF({prior_count_sql} = 0, name, concat(name, '_duplicated_', {prior_count_sql} - 1))"
    return (
        df.withColumn(
            "raw_names", F.arrow_udf(_parse_header_batch, "array<string>")(header)
        )
        .withColumn(
            "_tidy", F.expr(f"transform(raw_names, name -> {normalized_name_sql})")
        )
        .withColumn(
            "column_names", F.expr(f"transform(_tidy, (name, at) -> {unique_name_sql})")
        )
        .drop("_tidy")
    )


def with_headers(listing_df: DataFrame) -> DataFrame:
    """Add ``column_names`` from each file's first line, checkpointing so that each header is read only once."""
    repartitioned_df = listing_df.repartition(
        listing_df.count() // _HEADERS_PER_TASK + 1
    )
    return checkpoint_df(
        with_column_names(
            repartitioned_df, F.arrow_udf(_read_first_lines, "binary")("path")
        ).drop("raw_names")
    )


def _nullify_tokens(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


class FlowFileReader:
    """Reader for the files in a ``with_headers`` listing. Only distinct headers are collected to the driver."""

    def __init__(self, listing_df: DataFrame):
        self._files = listing_df.withColumn("layout", F.xxhash64("column_names"))
        layouts_df = self._files.groupBy("layout", "column_names").agg(
            F.min("path").alias("first_path"), F.sum("file_bytes").alias("bytes")
        )
        self._layouts = sorted(
            collect_bounded(layouts_df, MAX_LAYOUTS, "different headers"),
            key=lambda row: row["first_path"],
        )

    @property
    def columns(self) -> list[str]:
        """Column names across all files, in order of first appearance; empty if there are no files."""
        return list(
            dict.fromkeys(
                name for layout in self._layouts for name in layout["column_names"]
            )
        )

    def _fields(self) -> Column:
        """Split a line into fields, using the CSV parser only for the rare lines that contain a quote."""
        names = [
            f"_{index}"
            for index in range(
                max(
                    (len(layout["column_names"]) for layout in self._layouts), default=1
                )
            )
        ]
        schema = ", ".join(f"{name} string" for name in names)
        struct_sql = (
            rf"""from_csv(line, '{schema}', map('escape', '"', 'lineSep', '\n'))"""
        )
        array_sql = f"transform(array({struct_sql}), row -> array({', '.join(f'row.{name}' for name in names)}))[0]"
        return F.expr(f"""IF(contains(line, '"'), {array_sql}, split(line, ','))""")

    def _picked(self, columns: Sequence[str]) -> Column:
        """Return an array of the fields for ``columns``, located by their positions in the line's layout."""
        index_maps = [
            {name: index for index, name in enumerate(layout["column_names"])}
            for layout in self._layouts
        ]
        positions = constant_array(
            [[index_map.get(name) for name in columns] for index_map in index_maps],
            "array<int>",
        )
        return F.transform(
            F.get(positions, "layout_no"), lambda index: F.get("fields", index)
        )

    def read_packed(
        self, texts: Sequence[str], numbers: Sequence[str], *keep: str
    ) -> DataFrame:
        """Read each non-empty data line into ``texts`` and ``numbers`` arrays, plus the listing columns in ``keep``.

        Missing columns, missing fields, null tokens and invalid or non-finite numbers become null.
        Extra fields are ignored.
        """
        layout_hashes = constant_array(
            [layout["layout"] for layout in self._layouts], "bigint"
        )
        indexed_df = self._files.withColumn(
            "layout_no",
            F.array_position(layout_hashes, F.col("layout")).cast("int") - 1,
        )
        lines_df = read_data_lines(
            indexed_df,
            sum(layout["bytes"] for layout in self._layouts),
            "layout_no",
            *keep,
        )
        packed_df = lines_df.withColumn("fields", compute_once(self._fields())).select(
            *keep,
            F.transform(self._picked(texts), _nullify_tokens).alias("texts"),
            self._picked(numbers).alias("numbers"),
        )
        return with_parsed_numbers(packed_df, "numbers", F.col("numbers"))

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` with ``read_packed`` and unpack them into separate columns. No other fields are cast."""
        groups = {
            "texts": [name for name in columns if name in TEXT_COLUMNS],
            "numbers": [name for name in columns if name not in TEXT_COLUMNS],
        }
        field_exprs = {
            name: f"get({group}, {index})"
            for group, names in groups.items()
            for index, name in enumerate(names)
        }
        column_aliases = zip(columns, disambiguate_names(columns, _KNOWN_COLUMNS))
        select_exprs = [
            f"{field_exprs[column]} AS {quoted(name)}"
            for column, name in column_aliases
        ]
        return self.read_packed(**groups).selectExpr(*select_exprs)


def read_captures(
    spark: SparkSession, source: str | Sequence[str], suffix: str = CAPTURE_SUFFIX
) -> DataFrame:
    """Read a flow file, a list of files or a folder into a typed DataFrame with the union of their columns."""
    reader = FlowFileReader(with_headers(find_files(spark, source, suffix)))
    return reader.read(reader.columns)
