import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowwarden.llm import jobs, mixing
from tests.llm.support import make_df

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def make_corpus(spark, num_docs=30_000):
    source_expr = (
        "CASE WHEN id % 10 < 8 THEN 'web' WHEN id % 10 = 8 THEN 'books' END AS source"
    )
    return spark.range(num_docs).selectExpr(
        "id AS doc_id", "repeat('x', IF(id % 10 = 8, 4, 1)) AS text", source_expr
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 4, 900, 1e6])
def test_poisson_table_matches_cdf(rate):
    min_count, cdf = mixing.poisson_table(rate)
    counts = range(min_count, min_count + len(cdf))
    expected = np.cumsum(
        [
            math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
            for count in counts
        ]
    )
    assert np.allclose(cdf, expected, rtol=1e-6)


def test_resampling_matches_target_weights_with_poisson_counts(spark):
    documents = make_corpus(spark)
    rates = mixing.compute_repetition_rates(
        documents, {"web": 2, "books": 5, None: 3, "absent": 9}, epochs=2
    )
    mixed = mixing.resample_documents(documents, rates).toPandas()
    char_fractions = (
        mixed.text.str.len().groupby(mixed.source.fillna("null")).sum() / 78_000
    )
    assert char_fractions.to_dict() == pytest.approx(
        {"web": 0.2, "books": 0.5, "null": 0.3}, rel=0.03
    )
    copy_histogram = Counter(mixed[mixed.source == "web"].doc_id.value_counts())
    for count in (1, 2, 3):
        assert copy_histogram[count] == pytest.approx(
            24_000 * math.exp(-0.65) * 0.65**count / math.factorial(count), rel=0.1
        )
    assert not mixed.duplicated(["doc_id", "copy_no"]).any()
    assert abs(np.corrcoef(mixed.index, mixed.doc_id)[0, 1]) < 0.02


def test_output_order_depends_only_on_seed(spark, monkeypatch):
    documents = make_corpus(spark, 500)

    def collect_order(df, seed):
        return (
            mixing.resample_documents(
                df, mixing.compute_repetition_rates(df), seed=seed
            )
            .select("doc_id", "copy_no")
            .collect()
        )

    baseline = collect_order(documents, 1)
    monkeypatch.setattr(mixing, "_BROADCAST_NUMBERS", 0)
    assert (
        baseline
        == collect_order(documents.repartition(3), 1)
        != collect_order(documents, 2)
    )


def test_handles_edge_case_rows_and_heavily_oversampled_source(spark):
    rows = [
        (1, "x" * 2_000_000, "long"),
        (2, "ab", "tiny"),
        (2, "ab", "tiny"),
        (3, None, "tiny"),
        (None, "abcd", "tiny"),
        (4, "", "blank"),
        (5, "text", "unnamed"),
    ]
    extra_columns = {
        "rate": F.lit("old"),
        "Copy_No": F.lit("old"),
        "draw": F.lit("kept"),
        "a.b": F.create_map(),
    }
    documents = make_df(spark, rows, SOURCED_DOCUMENT_SCHEMA).withColumns(extra_columns)
    rates = mixing.compute_repetition_rates(
        documents, {"long": 999, "tiny": 1, "blank": 50}, epochs=4
    )
    mixed = mixing.resample_documents(documents, rates)
    assert (
        mixed.columns
        == "doc_id text source draw a.b target_weight rate copy_no shuffle_key".split()
    )
    summary = mixed.groupBy("doc_id").agg(
        F.count("*"), F.max("copy_no") + 1, F.min(F.length("text"))
    )
    stats_by_id = {doc_id: stats for doc_id, *stats in summary.collect()}
    assert set(stats_by_id) == {1, 2, 3, None}
    assert stats_by_id[1][2] == 2_000_000
    assert stats_by_id[2][0] == 2 * stats_by_id[2][1]
    assert stats_by_id[3][0] == stats_by_id[3][1] == pytest.approx(1000, rel=0.15)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = make_df(spark, [], SOURCED_DOCUMENT_SCHEMA)
    assert (
        mixing.resample_documents(
            empty_df, mixing.compute_repetition_rates(empty_df)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mixing.compute_repetition_rates(empty_df, {"web": -1})


def test_job_samples_about_one_epoch_of_unchanged_documents(spark, data_dir):
    documents = jobs.read_table(spark, data_dir, "documents")
    mixed = jobs.mix_sources(spark, data_dir)
    assert mixed.count() == pytest.approx(documents.count(), rel=0.1)
    assert mixed.select(documents.columns).subtract(documents).isEmpty()
