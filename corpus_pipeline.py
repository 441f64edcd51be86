"""Build a shuffled training mixture from raw documents: identify languages, deduplicate, decontaminate and mix."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.llm import stages
from flowwarden.llm.tables import read_table
from flowwarden.sources.workspace import stage

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("mixing", stages.mix_to_target_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
