"""Command-line interface for corpus jobs: ``python -m flowwarden.llm <job> [options]``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowwarden import cli
from flowwarden.llm import jobs, token_counts, url_filter, warc
from flowwarden.llm.tables import read_table


def count_tokens(
    spark: SparkSession, folder: str, separator: int, dtype: str = "<u2"
) -> DataFrame:
    """Count tokens per document in a directory of flat ``.bin`` token files."""
    return token_counts.document_lengths(spark, folder, separator, dtype)


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    block_list: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> DataFrame:
    """Judge every page by a text file of blocked URLs, and by overriding rules such as ``example.net/en/``."""
    rules = dict.fromkeys(allow, url_filter.ALLOW) | dict.fromkeys(
        block, url_filter.BLOCK
    )
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"),
        spark.read.text(block_list).toDF("url"),
        rules,
    )


def read_archives(
    spark: SparkSession, folder: str, skip_damage: bool = False
) -> DataFrame:
    """Read all WARC records under a directory, optionally skipping the rest of a corrupt file instead of failing."""
    return warc.read_archives(spark, folder, strict=not skip_damage)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    path_commands = {
        command.__name__: command
        for command in (count_tokens, filter_urls, read_archives)
    }
    cli.main(argv, spark, {**cli.discover_jobs([jobs]), **path_commands})
