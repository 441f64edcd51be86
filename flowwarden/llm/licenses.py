"""Detect licence notices in documents by matching marked-up templates word for word."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from flowwarden.llm.batches import configure_arrow_batch_size, split_text_batches
from flowwarden.llm.license_automata import Automaton
from flowwarden.llm.words import hash_words

_TEXT_BATCH_BYTES = 1 << 20
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "first_word": pa.int64(),
            "n_words": pa.int64(),
            "label": pa.string(),
            "template": pa.string(),
        }
    )
)


class Template(NamedTuple):
    """A licence template in ``license_automata`` markup, with the label assigned to matching texts."""

    name: str
    label: str
    wording: str


def load_bundled_templates() -> list[Template]:
    """Load the notices and grant clauses of common free licences from ``license_templates.yaml``."""
    entries = yaml.safe_load(
        resources.files(__package__)
        .joinpath("license_templates.yaml")
        .read_text("utf-8")
    )
    return [Template(name, **entry) for name, entry in entries.items()]


def _count_covered_words(notices: Iterable[tuple]) -> int:
    n_covered = max_end = 0
    for start, length, *_ in notices:
        n_covered += max(start + length - max(start, max_end), 0)
        max_end = max(max_end, start + length)
    return n_covered


def _scan(
    batches: Iterable[pa.RecordBatch], automata: list[tuple[str, str, Automaton]]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
        words = hash_words(batch["text"])
        matches = [
            (*span, label, name)
            for name, label, automaton in automata
            for span in automaton.places(words)
        ]
        notices = [[] for _ in range(len(batch))]
        for text_idx, *notice in sorted(matches):
            notices[text_idx].append(tuple(notice))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_words": words.lengths(),
                "notices": pa.array(notices, _NOTICES_TYPE),
                "covered_words": pa.array(
                    map(_count_covered_words, notices), pa.int64()
                ),
            }
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each document for licence notices, without a shuffle.

    Returns the id, ``n_words``, ``notices`` and ``covered_words``, the number of words in at least one notice.
    Each notice has ``first_word`` (0-based), ``n_words``, ``label`` and ``template``, and notices are sorted by
    those fields. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A template
    matches only if all of its mandatory words appear exactly and in order.

    Texts are never truncated. A null or empty text has no words and no notices. All templates that match the same
    span are reported. Every input row produces an output row, including duplicates and rows with a null id. Other
    columns are ignored, and empty input returns no rows.
    """
    configure_arrow_batch_size(documents.sparkSession)
    active_templates = load_bundled_templates() if templates is None else templates
    automata = [
        (template.name, template.label, Automaton(template.wording))
        for template in active_templates
    ]
    texts_df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")
    )
    id_type = texts_df.schema["id"].dataType.simpleString()
    notices_type = from_arrow_type(_NOTICES_TYPE).simpleString()
    schema = f"id {id_type}, n_words long, notices {notices_type}, covered_words long"
    return texts_df.mapInArrow(
        partial(_scan, automata=automata), schema
    ).withColumnRenamed("id", id_column)
