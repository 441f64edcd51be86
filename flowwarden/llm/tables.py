"""Read the corpus tables in a data directory.

Columns by table: ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``pages`` (page_id,
url, html), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema of its Parquet files, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))
