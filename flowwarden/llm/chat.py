"""Deduplicate cumulative chat log snapshots and render them as training text, using only Spark expressions.

A service that logs every request stores a conversation once per exchange, each time with its full history.
Only the longest snapshot is kept for training.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.operators.joins import BROADCAST_ROWS, salted_lookup
from flowwarden.sources.workspace import stage

TURNS_PER_PART = 4096
UNKNOWN_ROLE = "unknown"

_PART = ["conversation", "part"]
_HASH = ["hash_0", "hash_1"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a turn's role and text (ChatML by default), and the role whose turns are training targets."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``part`` key that preserves turn order. Only long conversations have more than one part.

    Long conversations are bucketed by turn number range. If duplicate turn numbers fill a bucket to at least
    twice ``turns_per_part``, the conversation is split further by turn number and digest prefix.
    """
    bucket = F.expr(f"greatest(turn, 0) DIV {turns_per_part}")
    bucket_counts = turns.groupBy("conversation", bucket).count()
    long_conversations = stage(
        bucket_counts.groupBy("conversation")
        .agg(
            F.sum("count").alias("turns"),
            F.expr(f"greatest(max(count) DIV {turns_per_part}, 1) AS slices"),
        )
        .filter(F.col("turns") > turns_per_part)
    )
    if long_conversations.count() <= BROADCAST_ROWS:
        joined = turns.join(F.broadcast(long_conversations), "conversation", "left")
    else:
        joined = salted_lookup(
            turns,
            long_conversations,
            ["conversation"],
            "left",
            spread_by=["turn", "digest"],
        )
    slice_id = F.expr("shiftright(bigint(conv(left(digest, 7), 16, 10)) * slices, 28)")
    part = F.array(
        F.when(F.col("slices") > 0, bucket),
        F.when(F.col("slices") > 1, F.col("turn")),
        slice_id,
    )
    return joined.select(*turns.columns, part.alias("part"))


def _with_running_totals(
    turns: DataFrame,
    columns: list[str],
    total: Callable[[str], Column],
    merge: Callable,
) -> DataFrame:
    """For each column, add ``<name>_before``: its running aggregate over the conversation's preceding turns.

    One window runs within each part and another over per-part totals, so no task sorts a whole conversation.
    """
    preceding_rows = (Window.unboundedPreceding, -1)
    within_part = (
        Window.partitionBy(*_PART)
        .orderBy("turn", "digest")
        .rowsBetween(*preceding_rows)
    )
    across_parts = (
        Window.partitionBy("conversation").orderBy("part").rowsBetween(*preceding_rows)
    )
    part_offsets = (
        turns.groupBy(*_PART)
        .agg(*[total(name).alias(name) for name in columns])
        .select(
            *_PART,
            *[
                F.zeroifnull(total(name).over(across_parts)).alias(f"{name}_before")
                for name in columns
            ],
        )
    )
    return turns.join(part_offsets, _PART).withColumns(
        {
            f"{name}_before": merge(
                F.col(f"{name}_before"), F.zeroifnull(total(name).over(within_part))
            )
            for name in columns
        }
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each turn's position and content, and the cumulative XOR of preceding hashes."""
    deduped = stage(turns.select(*_PART, "turn", "digest").distinct())
    indexed = _with_running_totals(
        deduped.withColumn("turns", F.lit(1)), ["turns"], F.sum, lambda a, b: a + b
    )
    hash_cols = [
        F.xxhash64(F.lit(name), "turns_before", "digest").alias(name) for name in _HASH
    ]
    hashed = _with_running_totals(
        indexed.select(*_PART, "turn", "digest", *hash_cols),
        _HASH,
        F.bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )
    return stage(hashed.drop("turn", "digest"))


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return the parts of distinct conversations that are not a prefix of a longer one, with their copy counts."""
    hashed = _with_prefix_hashes(turns)
    prefixes = hashed.select(
        [F.col(f"{name}_before").alias(name) for name in _HASH]
    ).distinct()
    maximal = (
        hashed.groupBy("conversation")
        .agg(*[F.bit_xor(name).alias(name) for name in _HASH])
        .groupBy(*_HASH)
        .agg(
            F.min("conversation").alias("conversation"), F.count("*").alias("n_copies")
        )
        .join(prefixes, _HASH, "left_anti")
    )
    parts = hashed.select(*_PART).distinct().join(maximal.drop(*_HASH), "conversation")
    return parts.withColumn(
        "part_no",
        F.row_number().over(Window.partitionBy("conversation").orderBy("part")) - 1,
    )


def _render(template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(render_header(turn))
        end = start + F.length(render_body(turn))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_acc = F.expr(
        "struct(0L AS end, CAST(array() AS array<struct<start: long, end: long>>) AS spans)"
    )
    return [
        F.array_join(
            F.transform(
                "turns", lambda turn: F.concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        F.aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    ]


def render_maximal_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the smallest id among duplicates.

    ``turns`` has an id, an integer ``turn``, ``role`` and ``text``. Turn numbers are used only for ordering; role
    and text must match exactly and in full. Returns the id, ``part_no``, ``n_turns``, ``n_copies`` (the number of
    identical conversations), ``text``, and ``trained_spans`` (0-based, end-exclusive character ranges to train on).

    Each conversation produces one row with ``part_no`` 0, unless it has more than ``turns_per_part`` input rows.
    Longer conversations are split into consecutive parts so that no row or task holds an unbounded log.

    Null text becomes an empty string, a null role becomes ``unknown``, and null turn numbers sort first. Rows with
    a null id are dropped. Identical rows are deduplicated; distinct rows with the same turn number are all kept,
    ordered by MD5 digest. Other columns are ignored, and empty input returns no rows.
    """
    normalized = (
        turns.filter(F.col(id_column).isNotNull())
        .select(
            F.col(id_column).alias("conversation"),
            "turn",
            F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumn(
            "digest", F.expr("md5(concat_ws(':', string(length(role)), role, text))")
        )
        .transform(_split_into_parts, turns_per_part)
    )
    parts = normalized.groupBy(*_PART).agg(
        F.sort_array(F.collect_set(F.struct("turn", "digest", "role", "text"))).alias(
            "turns"
        )
    )
    maximal = parts.join(_find_maximal_parts(normalized), _PART).withColumn(
        "n_turns", F.size("turns")
    )
    return maximal.select(
        F.col("conversation").alias(id_column),
        "part_no",
        "n_turns",
        "n_copies",
        *_render(template),
    )
