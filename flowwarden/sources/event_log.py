"""Persistent security event log with export tracking.

Marking events as synced never rewrites the log. Each export appends its event IDs to a ledger that is joined
at read time. IDs are reserved in a small high-water mark file before they are written, so allocating them needs
no table scan; an interrupted write leaves a gap in the sequence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.clock import to_micros
from flowwarden.operators import dashboard
from flowwarden.operators.ordering import with_row_numbers
from flowwarden.operators.verdicts import REQUEST_KEY
from flowwarden.sources import files
from flowwarden.sources.parts import PartTable
from flowwarden.sources.tables import SCHEMAS
from flowwarden.sources.workspace import checkpoint_df, staged

# An event is either a verdict on a producer's request or an import from another table, where its ID is ``source_id``.
_STORED_SCHEMA = f"{SCHEMAS['security_events']}, producer string, request_id bigint, source_id bigint"
_STORED_COLUMNS = [field.split()[0] for field in _STORED_SCHEMA.split(", ")]


class EventLog:
    """Event log stored under a folder and created on first write. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._events = PartTable(
            spark, f"{path}/events", _STORED_SCHEMA, key=["event_id"]
        )
        self._exported = PartTable(
            spark, f"{path}/exported", "event_id bigint, export_run int"
        )
        self._last_id_record = f"{path}/_last_id.json"

    def read(self) -> DataFrame:
        """Return all events. Those exported from this log have ``synced`` set and their first ``export_run``."""
        return self._marked(self._events.read())

    def latest(self, count: int) -> DataFrame:
        """Like ``read``, for the ``count`` events with the highest IDs. Only that range of the ledger is joined."""
        events_df = checkpoint_df(dashboard.latest(self._events.read(), count))
        return self._marked(events_df, events_df.agg(F.min("event_id")).first()[0])

    def adopt(self, events_df: DataFrame) -> "EventLog":
        """Import events from another table, skipping those already imported.

        Events keep their IDs. An event whose ID is already in use in this log is assigned a new one.
        """
        incoming_df = events_df.selectExpr(
            "*",
            "string(NULL) AS producer",
            "bigint(NULL) AS request_id",
            "event_id AS source_id",
        )
        if not self._events.exists():
            self._reserve_up_to(events_df.agg(F.max("event_id")).first()[0] or 0)
            self._events.append(incoming_df.select(_STORED_COLUMNS))
            return self

        stored_df = self._events.revisions()
        existing_ids_df = stored_df.selectExpr("event_id", "true AS taken").distinct()
        missing_df = incoming_df.join(
            stored_df.select("source_id").dropna(), "source_id", "left_anti"
        )
        with staged(missing_df.join(existing_ids_df, "event_id", "left")) as new_df:
            if (max_id := new_df.agg(F.max("event_id")).first()[0]) is not None:
                self._reserve_up_to(max_id)
                renumbered_df = self._with_fresh_ids(
                    new_df.filter("taken"), "source_id"
                ).select(_STORED_COLUMNS)
                self._events.append(
                    new_df.filter("taken IS NULL")
                    .select(_STORED_COLUMNS)
                    .union(renumbered_df)
                )
        return self

    def append(
        self, verdicts_df: DataFrame, part_name: str = "", known_new: bool = False
    ) -> None:
        """Append verdicts for requests not yet logged, assigning IDs in order of time, producer and request.

        ``known_new`` skips the duplicate check, for streams that already deduplicate requests.
        """
        if self._events.holds(part_name):
            return
        if not known_new:
            verdicts_df = verdicts_df.join(
                self._events.revisions().select(REQUEST_KEY).dropna(),
                REQUEST_KEY,
                "left_anti",
            )
        with staged(verdicts_df) as new_df:
            self._events.append(self._unsynced(self._numbered(new_df)), part_name)

    def upsert(self, verdicts_df: DataFrame, part_name: str) -> DataFrame:
        """Upsert verdicts by ``event_id``, assigning a new ID where it is null, and return the stored rows."""
        if self._events.holds(part_name):
            return self._events.written_as(part_name)
        with staged(verdicts_df) as staged_df:
            inserts_df = self._numbered(staged_df.filter("event_id IS NULL"))
            updates_df = staged_df.filter("event_id IS NOT NULL")
            stored_df = self._events.upsert(
                self._unsynced(inserts_df).union(self._unsynced(updates_df)), part_name
            )
        self._events.compact()
        return stored_df

    def identity(self) -> str:
        """Return a token that distinguishes this log from any other, including an earlier one at the same path."""
        return next((part.token for part in self._events.parts()), "")

    def last_export_run(self) -> int:
        return int(latest_part.name) if (latest_part := self._exported.newest()) else 0

    def mark_synced(self, events_df: DataFrame, export_run: int) -> None:
        self._exported.append(
            events_df.select("event_id", F.lit(export_run).alias("export_run")),
            str(export_run),
        )

    def _marked(self, events_df: DataFrame, min_id: int | None = None) -> DataFrame:
        if not self._exported.exists():
            return events_df.withColumn("export_run", F.lit(None).cast("int"))
        ledger_df = self._exported.read().filter(
            F.lit(True) if min_id is None else F.col("event_id") >= min_id
        )
        first_runs_df = ledger_df.groupBy("event_id").agg(
            F.min("export_run").alias("export_run")
        )
        joined_df = events_df.join(first_runs_df, "event_id", "left")
        return joined_df.withColumn(
            "synced", F.col("synced") | F.col("export_run").isNotNull()
        )

    def _last_id(self) -> int:
        if files.exists(self.spark, self._last_id_record):
            return files.read_json(self.spark, self._last_id_record)
        return (
            self._events.revisions().agg(F.max("event_id")).first()[0] or 0
            if self._events.exists()
            else 0
        )

    def _reserve_up_to(self, event_id: int) -> None:
        files.write_json(
            self.spark, self._last_id_record, max(event_id, self._last_id())
        )

    def _with_fresh_ids(self, events_df: DataFrame, *order_by: str) -> DataFrame:
        last_id = self._last_id()
        self._reserve_up_to(last_id + events_df.count())
        return with_row_numbers(events_df, [], order_by, "serial").withColumn(
            "event_id", F.col("serial") + last_id
        )

    def _numbered(self, verdicts_df: DataFrame) -> DataFrame:
        return self._with_fresh_ids(
            verdicts_df.withColumn("event_us", to_micros("event_ts")),
            "event_us",
            *REQUEST_KEY,
        )

    @staticmethod
    def _unsynced(events_df: DataFrame) -> DataFrame:
        return events_df.withColumns(
            {"synced": F.lit(False), "source_id": F.lit(None).cast("bigint")}
        ).select(_STORED_COLUMNS)
