"""Restore flow files byte for byte from the table of archived lines.

A file is a sequential stream that only one task can write. Very large files are therefore restored as multiple
chunks that each start with the header, similar to a flow meter's file rotation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators.joins import lookup
from flowwarden.session import get_shuffle_partitions
from flowwarden.sources import files
from flowwarden.sources.listing import list_files

LINES_PER_PIECE = 250_000


def _escape_name(name: str) -> Column:
    """URL-encode a name column to prevent path traversal, and prefix a tilde so the result is never empty."""
    return F.concat(F.lit("~"), F.url_encode(name))


def _decode_archived_names(path: Column | str) -> dict[str, Column]:
    """Extract ``folder`` and ``file_name`` from a path, decoding twice because Spark also escapes partition values."""
    partition_pattern = "folder=~([^/]*)/name=[0-9]*~([^/]*)/[^/]*$"
    return {
        name: F.url_decode(
            F.url_decode(F.regexp_extract(path, partition_pattern, group))
        )
        for group, name in enumerate(["folder", "file_name"], 1)
    }


def headers(lines_df: DataFrame) -> DataFrame:
    """Return the first line of each archived file as ``header``, without restoring the files."""
    return lines_df.groupBy("folder", "file_name").agg(
        F.min_by("content", "line_no").alias("header")
    )


def _split_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Assign the lines of large files to separately named chunks, and copy the header into each chunk."""
    if lines_df.count() <= LINES_PER_PIECE:
        return lines_df
    file_stats_df = lines_df.groupBy("folder", "name").agg(
        F.min("line_no").alias("header_no"),
        F.max("line_no").alias("last_no"),
        F.ceil(F.count("*") / LINES_PER_PIECE).alias("pieces"),
    )
    chunk_sql = "floor((double(line_no) - header_no) / (double(last_no) - header_no + 1) * pieces)"
    chunk = F.expr(
        f"explode(IF(line_no = header_no, sequence(0, pieces - 1), array(least({chunk_sql}, pieces - 1))))"
    )
    chunked_df = lookup(
        lines_df, file_stats_df.filter("pieces > 1"), ["folder", "name"], "left"
    ).withColumn("piece", chunk)
    return chunked_df.withColumn(
        "name", F.expr("IF(piece > 0, string(piece) || name, name)")
    ).select(lines_df.columns)


def restore_files(lines_df: DataFrame, target: str) -> DataFrame:
    """Write each archived file to ``target/folder=~<folder>/name=<chunk>~<file_name>/`` and list the chunks.

    The returned listing has ``path``, ``file_bytes``, and the original ``folder`` and ``file_name``.
    """
    spark = lines_df.sparkSession
    escaped_df = lines_df.withColumns(
        {"folder": _escape_name("folder"), "name": _escape_name("file_name")}
    ).drop("file_name")
    (
        _split_into_chunks(escaped_df)
        .repartition(get_shuffle_partitions(spark), "folder", "name")
        .sortWithinPartitions("folder", "name", "line_no")
        .select("folder", "name", F.col("content").cast("string"))
        .write.partitionBy("folder", "name")
        # With FileOutputCommitter v2, each task moves its own files to the final location.
        .options(
            maxRecordsPerFile=0,
            **{"mapreduce.fileoutputcommitter.algorithm.version": 2},
        )
        .text(target, compression="none", lineSep="\n")
    )
    listing_df = list_files(
        spark, files.glob_paths(spark, target, "folder=*"), recursive=True
    )
    return listing_df.filter(F.col("path").rlike("/part-[^/]*$")).withColumns(
        _decode_archived_names("path")
    )


def read_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """Return ``folder``, ``file_name`` and ``line_count`` per restored file, counting the header and empty lines."""
    lines_df = spark.read.text(
        files.literal_path(target), lineSep="\n", recursiveFileLookup=True
    )
    chunk_counts_df = lines_df.groupBy(
        F.col("_metadata.file_path").alias("uri")
    ).count()
    decoded_df = chunk_counts_df.withColumns(
        _decode_archived_names(F.expr("url_decode(replace(uri, '+', '%2B'))"))
    )
    return decoded_df.groupBy("folder", "file_name").agg(
        F.expr("sum(count - 1) + 1 AS line_count")
    )
