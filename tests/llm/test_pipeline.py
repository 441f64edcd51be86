import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowwarden.llm import stages
from flowwarden.sources.workspace import stage
from tests.llm.support import replace_words, make_random_text, make_df
from tests.llm.test_language_id import make_language_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = make_language_text("north", 999, 30)


@pytest.fixture
def folder(spark, tmp_path):
    make_df(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def make_documents(spark, rows):
    conflicting_columns = {
        name: F.lit("kept")
        for name in ("document", "suspect", "class_id", "rejected", "_bloom_block")
    }
    return make_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENT_SCHEMA
    ).withColumns(conflicting_columns)


def get_retained_doc_ids(stage_fn, spark, rows, folder):
    input_df = make_documents(spark, rows)
    retained_df = stage(stage_fn(spark, input_df, folder))
    assert retained_df.dtypes == input_df.dtypes
    assert retained_df.exceptAll(input_df).isEmpty()
    return [row.doc_id for row in retained_df.orderBy("doc_id").collect()]


def test_language_stage_handles_edge_case_rows(spark, folder):
    training_rows = [
        (doc_id, make_language_text(language, doc_id, 90), language)
        for doc_id, language in enumerate(["north", "south"] * 20, 10)
    ]
    duplicate_row = (4, make_language_text("south", 4, 40), "north")
    rows = [
        (1, None, "north"),
        (2, "", "north"),
        (3, "文"),
        duplicate_row,
        duplicate_row,
        (None, make_language_text("north", 5, 100_000)),
        *training_rows,
    ]
    assert get_retained_doc_ids(
        stages.keep_identified_languages, spark, rows, folder
    ) == [None, 4, 4, *range(10, 50)]


def test_deduplication_stage_handles_edge_case_rows(spark, folder):
    long_text = make_random_text(1, 100_000)
    null_id_text = make_random_text(2, 50)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, long_text),
        (5, long_text),
        (6, replace_words(long_text, 7)),
        (6, replace_words(long_text, 7)),
        (None, long_text),
        (None, null_id_text),
        (None, null_id_text),
        (7, "one version"),
        (7, "another"),
    ]
    assert get_retained_doc_ids(stages.drop_near_duplicates, spark, rows, folder) == [
        None,
        1,
        2,
        3,
        5,
        7,
    ]


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_decontamination_stage_handles_edge_case_rows(
    spark, folder, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(stages, "BROADCAST_IDS", broadcast_ids)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{make_random_text(1, 100_000)} {BENCHMARK_TEXT}"),
        (4, "a"),
        (4, "a"),
        (None, BENCHMARK_TEXT),
        (None, "clean"),
    ]
    assert get_retained_doc_ids(stages.drop_benchmark_leaks, spark, rows, folder) == [
        None,
        1,
        2,
        4,
        4,
    ]


def test_mixing_stage_handles_edge_case_rows(spark, folder):
    input_df = make_documents(
        spark,
        [
            (None, "a"),
            *[(i % 90, [None, "", "x" * 100_000][i % 3]) for i in range(120)],
        ],
    )
    mixed = stages.mix_to_target_weights(spark, input_df, folder)
    assert mixed.select("target_weight", "rate").distinct().collect() == [(1, 1)]
    assert mixed.select(input_df.columns).subtract(input_df).isEmpty()


def test_pipeline_handles_empty_corpus(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []


def test_pipeline_applies_all_filters_before_mixing(spark, folder):
    languages = ["north", "south"] * 200
    clean_rows = [
        (
            doc_id,
            make_language_text(lang, doc_id, 200),
            lang,
            "web" if doc_id % 10 else "books",
        )
        for doc_id, lang in enumerate(languages)
    ]
    texts_to_drop = (
        ["123"] * 10
        + [row[1] for row in clean_rows[:10]]
        + [replace_words(row[1], 50) for row in clean_rows[10:20]]
    )
    texts_to_drop += [
        f"{make_language_text('north', 500 + i, 99)} {BENCHMARK_TEXT}"
        for i in range(10)
    ]
    rows = clean_rows + [
        (doc_id, text, None, "books") for doc_id, text in enumerate(texts_to_drop, 1000)
    ]
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run_pipeline(spark, folder).toPandas()
    assert mixed.doc_id.max() < 1000
    assert len(mixed) == pytest.approx(400, rel=0.15)
    assert (mixed.source == "books").mean() == pytest.approx(0.25, abs=0.06)
