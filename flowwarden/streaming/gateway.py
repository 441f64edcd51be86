"""Streaming gateway that joins requests to their packets regardless of arrival order.

A stream-stream join would need a watermark and could not update a verdict. Instead, a verdict is emitted as
soon as the request's capture has a packet, and is upserted under the same event ID as more packets arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowwarden.operators import packets, requests, verdicts
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.packets import CAPTURE_KEYS
from flowwarden.operators.scoring import ServedModel
from flowwarden.sources.event_log import EventLog
from flowwarden.sources.workspace import checkpoint_df
from flowwarden.streaming.minutes import MinuteSummaries
from flowwarden.streaming.slots import PrefixPartitionedTable, get_partition_prefixes

CAPTURES_PER_PARTITION = 1 << 16

_ISSUED_EVENT_SCHEMA = "capture_id bigint, request_id bigint, event_id bigint"


def union_streams(requests_df: DataFrame, packets_df: DataFrame) -> DataFrame:
    """Union both streams so that they share a checkpoint. Each row has either a ``request`` or a ``packet``."""
    return requests_df.select(F.struct("*").alias("request")).unionByName(
        packets_df.select(F.struct("*").alias("packet")), allowMissingColumns=True
    )


class Gateway:
    """Maintains one event per request in ``event_log``, plus the state needed for updates, under one folder.

    The state is range-partitioned by capture ID. Sensors assign IDs in capture start order, so a batch reads
    only the newest partitions and those with late-arriving data, regardless of history size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._range = F.expr(f"capture_id DIV {CAPTURES_PER_PARTITION}")
        self.event_log = EventLog(spark, f"{folder}/event_log")
        self._requests = PrefixPartitionedTable(
            spark, f"{folder}/requests", ["request_id"], self._range
        )
        self._issued = PrefixPartitionedTable(
            spark, f"{folder}/event_ids", ["request_id"], self._range
        )
        self._minutes = MinuteSummaries(spark, folder, CAPTURE_KEYS, self._range)

    def absorb(
        self, batch_df: DataFrame, batch_name: str, model: ServedModel | None
    ) -> None:
        """Upsert verdicts for all requests whose capture has a request or packet in this ``union_streams`` batch."""
        # Each pass over the batch scans both streams in full, so checkpoint the small set of requests once.
        new_requests_df = checkpoint_df(
            batch_df.filter("request.capture_id IS NOT NULL")
            .select("request.*")
            .select(verdicts.GATEWAY_INPUT_COLUMNS)
        )
        updated_summaries_df = self._minutes.absorb(
            batch_df.filter("packet IS NOT NULL").select("packet.*"), batch_name
        )
        captures_df = checkpoint_df(
            new_requests_df.select(CAPTURE_KEYS)
            .union(updated_summaries_df.select(CAPTURE_KEYS))
            .distinct()
        )
        prefixes = get_partition_prefixes(captures_df, self._range)
        broadcast_df = broadcast_if_small(captures_df)
        self._requests.upsert(new_requests_df, batch_name, prefixes)

        def read_affected_rows(
            table: PrefixPartitionedTable, schema: StructType | str
        ) -> DataFrame:
            return table.revisions(schema, prefixes).join(
                captures_df if broadcast_df is None else broadcast_df,
                CAPTURE_KEYS,
                "left_semi",
            )

        summaries_df = self._minutes.summaries.current(
            read_affected_rows(self._minutes.summaries, updated_summaries_df.schema)
        )
        flows_df = packets.with_features(
            packets.merge_summaries(summaries_df, CAPTURE_KEYS, ["minute_us"])
        )
        affected_requests_df = checkpoint_df(
            requests.deduplicate_requests(
                read_affected_rows(self._requests, new_requests_df.schema)
            )
        )
        existing_ids_df = requests.deduplicate_requests(
            read_affected_rows(self._issued, _ISSUED_EVENT_SCHEMA).select(
                "request_id", "event_id"
            )
        )
        events_df = verdicts.build_gateway_events(
            affected_requests_df, flows_df, model
        ).join(existing_ids_df, "request_id", "left")

        new_events_df = self.event_log.upsert(events_df, batch_name).join(
            existing_ids_df, "request_id", "left_anti"
        )
        new_ids_df = affected_requests_df.join(new_events_df, "request_id").select(
            "capture_id", "request_id", "event_id"
        )
        self._issued.upsert(new_ids_df, batch_name, prefixes)
