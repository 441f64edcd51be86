"""Compression-based language identification: predict the language whose dictionary compresses the text best."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowwarden.llm.batches import configure_arrow_batch_size, split_text_batches
from flowwarden.llm.words import normalize_text
from flowwarden.sources.tables import collect_bounded, create_local_df

UNDETERMINED = "und"
MIN_MARGIN = 0.01
PASSAGES_PER_LANGUAGE = 2048
PASSAGE_CHARACTERS = 384
DICTIONARY_BYTES = 128 << 10
MAX_LANGUAGES = 256

# Compress in chunks; on longer input the compressor would back-reference the text instead of the dictionary.
_CHUNK_BYTES = 4096
# zstandard stores a block uncompressed unless it saves several bytes, so very short texts would tie across languages.
# This padding occurs in no text or dictionary and always saves enough bytes, by the same amount for each dictionary.
_PADDING = bytes(32)
_ZSTD_LEVEL = 6
_TO_SPACE = bytes.maketrans(b"\t\n\r", b"   ")
_NOT_LETTERS = bytes(
    byte
    for byte in range(128)
    if not chr(byte).isalpha() and chr(byte) not in " \t\n\r"
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase and space-pad each text, removing ASCII digits and punctuation, which are common to all languages."""
    normalized = normalize_text(texts.fill_null("")).cast(pa.large_binary())
    return [
        b" %b " % text.translate(_TO_SPACE, _NOT_LETTERS)
        for text in normalized.to_pylist()
    ]


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(set(text.split())) for text in _normalize_texts(texts)],
        pa.list_(pa.binary()),
    )


def _sample_passages(
    df: DataFrame, passages: int, passage_characters: int, max_languages: int
) -> DataFrame:
    """Sample one passage from each of up to ``passages`` distinct texts per language, picking text and offset by hash."""
    df = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    counts = collect_bounded(
        df.groupBy("language").agg(F.approx_count_distinct("draw")),
        max_languages,
        "languages",
    )
    # Prefilter so only about twice the target sample size is shuffled, however many texts a language has.
    hash_limits = [
        {"language": language, "limit": 2.0**63 * 2 * passages / count}
        for language, count in counts
    ]
    start = (
        F.pmod(
            "draw", F.greatest(F.length("text") - passage_characters + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    return (
        df.join(
            F.broadcast(
                create_local_df(
                    df.sparkSession, hash_limits, "language string, limit double"
                )
            ),
            "language",
        )
        .filter(F.col("draw") <= F.col("limit"))
        .select(
            "language",
            "draw",
            F.substring("text", start, passage_characters).alias("text"),
        )
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("language").orderBy("draw", "text")),
        )
        .filter(F.col("rank") <= passages)
    )


def learn_dictionaries(
    labelled_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    passages: int = PASSAGES_PER_LANGUAGE,
    passage_characters: int = PASSAGE_CHARACTERS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build a raw-content dictionary per language from its most frequent words, up to ``dictionary_bytes``.

    Words are ranked by the number of passages that contain them. The most frequent go last, where back-references
    are shortest. Word lists work better than running text: a passage quoted in one language's documents would bias
    every text that contains it toward that language.

    Training samples one passage of ``passage_characters`` characters from each of up to ``passages`` distinct texts
    per language. Sampling is hash-based, so row order and duplicates have no effect. Exceeding ``max_languages``
    raises an error. Rows with a null language or no letters are ignored, and empty input returns no dictionaries.
    """
    input_df = labelled_df.select(
        F.col(language_column).alias("language"),
        F.make_valid_utf8(text_column).alias("text"),
    )
    valid_df = input_df.filter(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    frequency_window = Window.partitionBy("language").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    vocabulary_df = (
        _sample_passages(valid_df, passages, passage_characters, max_languages)
        .select(
            "language",
            F.explode(F.arrow_udf(_distinct_words, "array<binary>")("text")).alias(
                "word"
            ),
        )
        .groupBy("language", "word")
        .count()
        .select(
            "language",
            "word",
            F.sum(F.length("word") + 1).over(frequency_window).alias("from_end"),
        )
        .filter(F.col("from_end") <= dictionary_bytes)
    )
    sorted_words = F.sort_array(
        F.collect_list(
            F.struct("from_end", F.col("word").cast("string").alias("word"))
        ),
        False,
    )
    dictionaries_df = vocabulary_df.groupBy("language").agg(
        F.concat(F.array_join(sorted_words["word"], " "), F.lit(" "))
    )
    return {
        language: content.encode()
        for language, content in sorted(dictionaries_df.collect())
    }


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _ZSTD_LEVEL, source_size=_CHUNK_BYTES, dict_size=len(dictionary), min_match=4
    )
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    chunks = (
        text[offset : offset + _CHUNK_BYTES]
        for offset in range(0, len(text), _CHUNK_BYTES)
    )
    return sum(len(compressor.compress(chunk + _PADDING)) for chunk in chunks)


def _classify_text(
    text: bytes, compressors: Mapping[str, zstandard.ZstdCompressor], min_margin: float
) -> tuple:
    (best_size, language), *others = sorted(
        (_compressed_size(text, compressor), name)
        for name, compressor in compressors.items()
    )
    baseline_size = (
        others[0][0]
        if others
        else _compressed_size(text, zstandard.ZstdCompressor(_ZSTD_LEVEL))
    )
    margin = max(1 - best_size / baseline_size, 0.0)
    return language, margin, margin < min_margin


def identify_language(
    spark: SparkSession,
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return a struct column of ``lang_pred``, ``score`` and ``rejected`` for each text, without a shuffle.

    The full text is compressed in chunks with each language's dictionary. ``lang_pred`` is the language with the
    smallest compressed size, with ties broken by name. ``score``, from 0 to 1, is the fraction of bytes saved
    relative to the runner-up, or to compression without a dictionary if there is only one language. A text is
    ``rejected`` if that margin is below ``min_margin``.

    Texts that are null or contain no letters are labelled ``und``, scored 0 and rejected, as are all texts when
    there are no dictionaries. Predictions depend only on the text, so duplicate rows get the same result.
    """
    configure_arrow_batch_size(spark)
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            language: _build_compressor(content)
            for language, content in broadcast_dictionaries.value.items()
        }
        for texts in batches:
            predictions = []
            for rows in split_text_batches([pa.record_batch({"text": texts})]):
                letter_mask = pc.match_substring_regex(rows["text"], r"\pL").to_pylist()
                predictions += [
                    (
                        _classify_text(normalized, compressors, min_margin)
                        if has_letter and compressors
                        else (UNDETERMINED, 0, True)
                    )
                    for normalized, has_letter in zip(
                        _normalize_texts(rows["text"]), letter_mask
                    )
                ]
            yield pa.array(predictions, _PREDICTION_TYPE)

    return F.arrow_udf(
        predict_batches, "lang_pred string, score double, rejected boolean"
    )(F.make_valid_utf8(text))
