import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowwarden.llm import jobs, jobs_sql
from flowwarden.llm.license_automata import Automaton
from flowwarden.llm.licenses import Template, scan_licenses
from flowwarden.llm.words import hash_words
from tests.llm.support import make_random_text, make_df
from tests.support import assert_matches_sql

NESTED_TEMPLATE = (
    "<<beginOptional>>a<<endOptional>> b <<beginOptional>>c <<beginOptional>>a<<endOptional>><<endOptional>> "
    '<<var;words="1,2">> <<var;match="a|d">>'
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abcd", max_size=12), min_size=1, max_size=4))
def test_automaton_matches_equivalent_regex(texts):
    spans = [
        (text_index, start, end)
        for text_index, text in enumerate(texts)
        for end in range(len(text) + 1)
        for start in range(end)
        if re.fullmatch("a?b(ca?)?.{1,2}[ad]", text[start:end])
    ]
    expected = [
        (text_index, start, end - start)
        for text_index, start, end in spans
        if sum(
            other_index == text_index and other_start <= start and end <= other_end
            for other_index, other_start, other_end in spans
        )
        == 1
    ]
    assert Automaton(NESTED_TEMPLATE).places(
        hash_words(pa.array(map(" ".join, texts)))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "template",
    [
        "",
        "<<var>> a",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<what>>",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError, match="template"):
        Automaton(template)


def test_mandatory_wording_must_match_exactly(spark):
    grant = (
        "Permission to use, copy, modify, and{} distribute this software for {} purpose with or without fee is hereby\n"
        " * granted, provided that the above copyright notice and this permission notice appear in all copies."
    )
    cases = {
        grant.format("/or", "any"): ["isc"],
        grant.format("", "ANY"): ["isc"],
        grant.format("", "no"): [],
        grant.format("", "any peaceful"): [],
        "Released under the MIT Licence. Licensed under CC BY-NC-SA 4.0.": [
            "mit",
            "cc-by-nc-sa",
        ],
        "Copyright (c) 1999 Some Made-Up Firm. All rights reserved.": ["reserved"],
        f"Copyright {make_random_text(1, 13)}. All rights reserved.": [],
        "the GNU General Public License as published by the Free Software Foundation; either version 2": [
            "gpl-2.0"
        ],
    }
    scanned = scan_licenses(make_df(spark, enumerate(cases))).select(
        "doc_id", "notices.label"
    )
    assert [labels for _, labels in sorted(scanned.collect())] == list(cases.values())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{make_random_text(1, 300_000)} Do not copy"),
        (4, "do not"),
        (5, "copy"),
        (5, "copy"),
    ]
    documents = make_df(spark, [*rows, (None, "DO_NOT-COPY")]).withColumns(
        {"id": F.lit(0), "notices": F.lit(0)}
    )
    templates = [
        Template("one", "closed", "do not copy"),
        Template("two", "shut", 'do not <<var;words="1,1">>'),
    ]
    scanned = scan_licenses(documents.coalesce(1), templates)
    assert scanned.select(
        "doc_id", "n_words", "notices.first_word", "covered_words"
    ).collect() == [
        (1, 0, [], 0),
        (2, 0, [], 0),
        (3, 300_003, [300_000] * 2, 3),
        (4, 2, [], 0),
        (5, 1, [], 0),
        (5, 1, [], 0),
        (None, 3, [0, 0], 3),
    ]
    assert scan_licenses(make_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir, tmp_path):
    texts = [
        None,
        "",
        "cc cc BY cc-by",
        "écc by CC BYé ALL\0rights\treserved",
        "K general\u00a0public license cc_by",
    ]
    make_df(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    for input_dir in (data_dir, str(tmp_path)):
        scanned = jobs.scan_licenses(spark, input_dir)
        assert_matches_sql(
            scanned.drop("labels", "score"), jobs_sql.BASE_PHRASE_PLACES, input_dir
        )
        for row in scanned.collect():
            assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            assert 0 <= row.score <= 1
