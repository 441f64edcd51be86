"""Pipeline stages that turn raw documents into a training mixture. Each takes (spark, docs, data_dir).

The filtering stages preserve all input columns, including extra ones, and every stage returns no rows for empty
input. Texts are evaluated in full, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.names import quoted
from flowwarden.llm import decontamination, jaccard_join, mixing
from flowwarden.llm.bloom import BloomFilter
from flowwarden.llm.jobs import predict_language
from flowwarden.llm.tables import read_table
from flowwarden.sources.workspace import stage

# Broadcast threshold: about 60 MB as a hash table.
BROADCAST_IDS = 1_000_000


def _key_by_doc_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as ``document``. Null ids become a text hash offset by 2^62."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)
    row_struct = F.struct(*map(quoted, docs.columns))
    return docs.select(
        F.coalesce("doc_id", surrogate_id).alias("doc_id"),
        "text",
        row_struct.alias("document"),
    )


def _anti_join_ids(keyed_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. Broadcast ``ids`` if it is small; otherwise shuffle only the Bloom filter hits."""
    if ids.count() <= BROADCAST_IDS:
        return keyed_df.join(F.broadcast(ids), "doc_id", "left_anti").select(
            "document.*"
        )
    flagged_df = BloomFilter(ids, "doc_id").mark(
        keyed_df.drop("text"), "doc_id", "suspect"
    )
    false_positives_df = flagged_df.filter("suspect").join(ids, "doc_id", "left_anti")
    return (
        flagged_df.filter("NOT suspect")
        .unionByName(false_positives_df)
        .select("document.*")
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the compression-based language classifier.

    A text is rejected if it is null, has no letters, or compresses almost equally well under two languages. If no
    document has a ``lang`` label to train on, all are rejected. Duplicate rows are kept or dropped together, and no
    values are modified.
    """
    return docs.filter(~predict_language(docs)["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows are also deduplicated by id. Rows with a null id are included, but duplicates that have an id take
    precedence. Null texts never count as duplicates and are kept.
    """
    keyed_df = _key_by_doc_id(docs)
    duplicates_df = stage(
        jaccard_join.cluster_by_jaccard(keyed_df).filter(
            "doc_id != class_id OR n_rows > 1"
        )
    )
    unique_df = _anti_join_ids(keyed_df, duplicates_df.select("doc_id"))
    repeated_ids_df = duplicates_df.filter("doc_id = class_id").select("doc_id")
    if repeated_ids_df.isEmpty():
        return unique_df
    representative = F.min_by(
        "document", F.struct(F.isnull("text"), F.sha1("text"), F.to_json("document"))
    )
    deduped_df = (
        BloomFilter(repeated_ids_df, "doc_id")
        .possible(keyed_df, "doc_id")
        .groupBy("doc_id")
        .agg(representative.alias("row"))
    )
    return unique_df.union(deduped_df.join(repeated_ids_df, "doc_id").select("row.*"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``.

    Rows with the same id are dropped together; rows with a null id are evaluated on their own text. Null and empty
    texts are kept.
    """
    keyed_df = _key_by_doc_id(docs)
    matches_df = decontamination.find_benchmark_matches(
        keyed_df, read_table(spark, data_dir, "benchmark")
    )
    return _anti_join_ids(keyed_df, stage(matches_df.select("doc_id").distinct()))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Resample to one epoch, with each source's share of characters proportional to the square root of its size.

    See ``mixing.resample_documents`` for the added columns and edge cases.
    """
    return mixing.resample_documents(docs, mixing.compute_repetition_rates(docs))
