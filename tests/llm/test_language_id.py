import random

import pytest
from pyspark.sql import functions as F

from flowwarden.llm import jobs
from flowwarden.llm.language_id import identify_language, learn_dictionaries
from tests.llm.support import make_random_text, make_df

LABELLED_SCHEMA = "text string, lang string"
# Vocabularies for two synthetic languages.
VOCABULARY = {
    "north": make_random_text(1, 200).split(),
    "south": make_random_text(2, 200, "aeiouáéñlmrst").split(),
}


def make_language_text(language, seed, num_words):
    return " ".join(random.Random(seed).choices(VOCABULARY[language], k=num_words))


def detect_languages(spark, texts, dictionaries):
    documents = make_df(spark, enumerate(texts)).withColumns(
        {"score": F.lit(2), "lang_pred": F.lit("x")}
    )
    predictions = documents.select(
        "doc_id", identify_language(spark, "text", dictionaries)
    )
    return [tuple(prediction) for _, prediction in sorted(predictions.collect())]


@pytest.fixture(scope="module")
def lessons():
    training_rows = [
        (make_language_text(language, seed, 80), language)
        for language in VOCABULARY
        for seed in range(60)
    ]
    return [
        *training_rows,
        *[training_rows[0]] * 500,
        (None, "east"),
        ("12 ?", "east"),
        (make_random_text(3, 80), None),
    ]


@pytest.fixture(scope="module")
def dictionaries(spark, lessons):
    return learn_dictionaries(
        make_df(spark, lessons, LABELLED_SCHEMA).withColumns(
            {"draw": F.lit(0), "language": F.lit("x")}
        )
    )


def test_dictionaries_are_bounded_and_ignore_row_order_and_duplicates(spark, lessons):
    results = [
        learn_dictionaries(
            make_df(spark, rows, LABELLED_SCHEMA), passages=10, passage_characters=50
        )
        for rows in (lessons, list(dict.fromkeys(reversed(lessons))))
    ]
    assert results[0] == results[1]
    assert results[0].keys() == {"north", "south"}
    assert all(
        250 < len(content.decode()) <= 10 * (50 + 1) for content in results[0].values()
    )
    with pytest.raises(ValueError, match="at most 1 languages"):
        learn_dictionaries(make_df(spark, lessons, LABELLED_SCHEMA), max_languages=1)


def test_dictionary_ends_with_highest_document_frequency_words(spark):
    training_df = make_df(
        spark,
        [("Été, two; rare rare rare rare", "x"), ("two été", "x"), ("ÉTÉ 1", "x")],
        LABELLED_SCHEMA,
    )
    assert learn_dictionaries(training_df) == {"x": "rare two été ".encode()}
    assert learn_dictionaries(training_df, dictionary_bytes=14) == {
        "x": "two été ".encode()
    }


def test_mislabelled_training_passage_does_not_change_prediction(spark, lessons):
    passage = make_language_text("north", 500, 40)
    noisy_dictionaries = learn_dictionaries(
        make_df(spark, [*lessons, (passage, "south")], LABELLED_SCHEMA)
    )
    [(language, _, rejected)] = detect_languages(
        spark, [f"{passage} {make_language_text('north', 501, 15)}"], noisy_dictionaries
    )
    assert (language, rejected) == ("north", False)


def test_detection_uses_full_text_and_is_case_insensitive(spark, dictionaries):
    mostly_south = f"{make_language_text('north', 100, 20_000)} {make_language_text('south', 101, 200_000)}"
    texts = [
        make_language_text("north", 102, 30),
        make_language_text("south", 103, 30).upper().replace(" ", "!! "),
        mostly_south,
    ]
    predictions = detect_languages(spark, texts, dictionaries)
    assert [language for language, _, _ in predictions] == ["north", "south", "south"]
    assert all(0.1 < score < 1 and not rejected for _, score, rejected in predictions)


@pytest.mark.parametrize("language", VOCABULARY)
def test_detects_language_of_short_texts(spark, dictionaries, language):
    short_words = [word for word in VOCABULARY[language] if len(word.encode()) == 3]
    texts = [" ".join(random.Random(seed).sample(short_words, 2)) for seed in range(20)]
    assert {
        (predicted, rejected)
        for predicted, _, rejected in detect_languages(spark, texts, dictionaries)
    } == {(language, False)}


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert (
        detect_languages(spark, [None, "", " 123 …!", "٣"], dictionaries)
        == [("und", 0, True)] * 4
    )


def test_tie_returns_first_language_and_is_rejected(spark, dictionaries):
    assert (
        detect_languages(
            spark, ["文", "文", make_random_text(5, 100, "абвгдежз")], dictionaries
        )
        == [("north", 0, True)] * 3
    )


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    texts = [make_language_text("north", 7, 50), "文"]
    assert [
        rejected
        for _, _, rejected in detect_languages(
            spark, texts, {"north": dictionaries["north"]}
        )
    ] == [False, True]
    assert (
        detect_languages(
            spark, texts, learn_dictionaries(make_df(spark, [], LABELLED_SCHEMA))
        )
        == [("und", 0, True)] * 2
    )
    assert detect_languages(
        spark,
        ["b"],
        learn_dictionaries(make_df(spark, [("a", "tiny")], LABELLED_SCHEMA)),
    ) == [("tiny", 0, True)]
    assert detect_languages(spark, [], dictionaries) == []


def test_held_out_accuracy(spark, data_dir):
    predictions = jobs.identify_languages(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    )
    accuracy, rejection_rate, count = (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))", "avg(int(rejected))", "count(*)")
        .first()
    )
    assert accuracy > 0.99
    assert rejection_rate < 0.01
    assert 200 < count < 300
