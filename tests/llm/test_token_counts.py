import numpy as np
import pytest
from pyspark.errors import PythonException

from flowwarden.llm.token_counts import document_lengths

SEPARATOR_TOKEN_ID = 0x0101


def lengths(spark, folder, **options):
    rows = document_lengths(spark, str(folder), SEPARATOR_TOKEN_ID, **options).collect()
    return sorted((row.file.rsplit("/", 1)[1], *row[1:]) for row in rows)


@pytest.mark.parametrize(
    ("dtype", "block_bytes"), [("<u2", 15), (">u4", 256), ("<u2", 1 << 20)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_bytes
):
    counts_by_file = {
        "a b%.bin": [3, 0, 0, 900, 6, 6, 7, *range(20)],
        "open.bin": [5, 300],
        "endless.bin": [70],
        "blank.bin": [0],
    }
    expected = []
    for name, counts in counts_by_file.items():
        # The separator's byte pattern also spans adjacent tokens, where it must not match.
        tokens = np.concatenate(
            [
                [*np.resize([0x0100, 0x0001], count), SEPARATOR_TOKEN_ID]
                for count in counts
            ]
        )
        is_unterminated = name in ("open.bin", "endless.bin")
        tokens[: -1 if is_unterminated else None].astype(dtype).tofile(tmp_path / name)
        expected += [
            (
                name,
                i,
                sum(counts[:i]) + i,
                count,
                not (is_unterminated and i == len(counts) - 1),
            )
            for i, count in enumerate(counts)
        ]
    (tmp_path / "empty.bin").touch()
    (tmp_path / "notes.txt").write_text("odd")
    assert lengths(spark, tmp_path, dtype=dtype, block_bytes=block_bytes) == sorted(
        expected
    )


def test_handles_empty_directory_and_rejects_truncated_token(spark, tmp_path):
    assert lengths(spark, tmp_path) == []
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="middle of a 2-byte token"):
        lengths(spark, tmp_path)
