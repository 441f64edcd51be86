"""Compare bulk numeric parsing of string arrays with element-wise parsing."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from flowwarden.functions import numeric


@pytest.mark.parametrize("ansi", [True, False])
def test_array_parsing_matches_elementwise_parsing(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    # Synthetic inputs: malformed numbers, and formats that only a plain cast accepts.
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("10. e+-", repeat=length)
    ]
    texts += [
        None,
        "1d",
        "2f",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "-1e999",
        "9" * 400,
        "\x011",
        "1\n",
        "1,5",
    ]
    df = session.createDataFrame(
        [(["7", text],) for text in texts] + [([],), (None,)], "given array<string>"
    )
    parsed_df = numeric.with_parsed_numbers(df, "numbers", F.col("given"))
    pairs = parsed_df.select(
        "numbers", F.transform("given", numeric.parse_number)
    ).collect()
    assert len(pairs) == len(texts) + 2
    assert [repr(actual) for actual, _ in pairs] == [
        repr(expected) for _, expected in pairs
    ]


def test_plain_numbers_skip_elementwise_parsing(spark, monkeypatch):
    monkeypatch.setattr(numeric, "parse_number", lambda text: F.lit(-1.0))
    df = spark.createDataFrame(
        [(["1", " 2.5e1", ""],), (["1d"],)], "given array<string>"
    )
    parsed_df = numeric.with_parsed_numbers(df, "given", F.col("given"))
    assert parsed_df.collect() == [([1.0, 25.0, None],), ([-1.0],)]
