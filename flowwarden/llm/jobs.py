"""Job entry points that run each corpus operator on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.llm import (
    chat,
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    mixing,
    neighbours,
    warc,
)
from flowwarden.llm.tables import read_table
from flowwarden.sources.workspace import create_scratch_folder

# Phrases that are reported wherever they occur, even outside a full license notice.
BASE_PHRASES = [
    licenses.Template("cc_by_phrase", "cc-by", "cc by"),
    licenses.Template("gpl_phrase", "gpl", "general public license"),
    licenses.Template("reserved_phrase", "reserved", "all rights reserved"),
]


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to gzipped WARC archives, read them back, and return each page's record metadata.

    Size and SHA-1 are computed from the payload for response records and parsed from the headers for revisit
    records. Without ``out_dir``, the archives go to a scratch directory that lasts until the application exits.
    """
    archive_dir = out_dir or create_scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    return warc.read_archives(spark, archive_dir).select(
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, warc.extract_payload_sha1("fields"))
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        F.col("fields")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def _join_notice_labels(notices: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(f"{notices}.label")), ",")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions and report where the three base phrases occur.

    ``score`` is the fraction of the document's words that match license text.
    """
    scanned_df = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"),
        [*BASE_PHRASES, *licenses.load_bundled_templates()],
    )
    base_notices = F.filter(
        "notices",
        lambda notice: notice["template"].isin(
            [phrase.name for phrase in BASE_PHRASES]
        ),
    )
    return scanned_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        _join_notice_labels("base").alias("base_labels"),
        _join_notice_labels("notices").alias("labels"),
        F.zeroifnull(F.try_divide("covered_words", "n_words")).alias("score"),
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """For each vector whose id is divisible by ``every``, find the ``k`` nearest other vectors by cosine similarity."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter(F.col("vec_id") % every == 0), embeddings, k
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = jaccard_join.THRESHOLD
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, based on five-word shingles."""
    clusters_df = jaccard_join.cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), threshold=threshold
    )
    return clusters_df.select("doc_id", "class_id", "n_links")


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, threshold: float = decontamination.THRESHOLD
) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item id, match position and similarity."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_matches(
        documents, benchmark, threshold=threshold
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    epochs: float = 1.0,
    exponent: float = mixing.SIZE_EXPONENT,
    seed: int = mixing.SEED,
) -> DataFrame:
    """Resample and shuffle documents so each source's share of characters is proportional to ``size ** exponent``."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.resample_documents(
        documents,
        mixing.compute_repetition_rates(documents, epochs=epochs, exponent=exponent),
        seed=seed,
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and prefixes of longer conversations."""
    return chat.render_maximal_conversations(
        read_table(spark, data_dir, "conversations")
    )


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language identification training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predict_language(
    documents: DataFrame, min_margin: float = language_id.MIN_MARGIN
) -> Column:
    """Train dictionaries on the documents that are not held out and return a language prediction for ``text``."""
    dictionaries = language_id.learn_dictionaries(documents.filter(~held_out()))
    return language_id.identify_language(
        documents.sparkSession, "text", dictionaries, min_margin
    )


def identify_languages(
    spark: SparkSession, data_dir: str, min_margin: float = language_id.MIN_MARGIN
) -> DataFrame:
    """Predict each document's language. Use the ``held_out`` rows to evaluate accuracy on unseen text."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = documents.select(
        "doc_id", predict_language(documents, min_margin).alias("verdict")
    )
    return predictions_df.select("doc_id", held_out().alias("held_out"), "verdict.*")
