"""Synthetic text and reference implementations of tokenization and shingling for testing the operators."""

import random
import re
import string

from pyspark.sql.types import StructType

from flowwarden.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"


def make_df(spark, rows, schema=DOCUMENT_SCHEMA):
    columns = StructType.fromDDL(schema).names
    return create_local_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def make_random_text(seed, num_words, letters=string.ascii_lowercase):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_words(text, *positions, prefix="edit"):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_shingles(text, width=5):
    words = tokenize_words(text)
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
