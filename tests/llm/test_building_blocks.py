import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowwarden.llm import batches, minhash, simhash, words
from flowwarden.llm.bloom import BloomFilter
from flowwarden.llm.components import connected_components, find_local_roots
from tests.llm.support import make_shingles, make_df

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("abAB é1,\n\0", max_size=40)
    | st.text("ab", min_size=7, max_size=19),
    min_size=1,
)


def split(sequences):
    return [
        sequences.hashes[start:stop].tolist()
        for start, stop in zip(sequences.bounds, sequences.bounds[1:])
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashes_match_iff_shingles_match(texts, width):
    hashed = words.hash_shingles(
        words.hash_words(
            words.normalize_text(pa.array(["x", *texts], pa.string())[1:])
        ),
        width,
    )
    expected = [make_shingles(text, width) for text in texts]
    assert hashed.lengths().tolist() == list(map(len, expected))
    pairs = set(zip(hashed.hashes.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({shingle_hash for shingle_hash, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )
    assert split(words.to_sorted_sets(hashed)) == [
        sorted(set(hashes)) for hashes in split(hashed)
    ]


def test_normalization_handles_non_ascii_case_and_punctuation():
    plain, typographic = split(
        words.hash_words(
            words.normalize_text(pa.array(["été l'eau x", "«ÉTÉ»\u00a0l’eau—x"]))
        )
    )
    assert plain == typographic


def test_groups_are_never_split_between_batches():
    keys = [[1, 1], [], [1], [1, 2, 3], [3], [4]]
    rebatched = batches.rebatch_by_group(
        [
            pa.record_batch({"key": pa.array(batch_keys, pa.int64())})
            for batch_keys in keys
        ],
        ["key"],
    )
    assert [batch["key"].to_pylist() for batch in rebatched] == [
        [1, 1, 1, 1, 2],
        [3, 3],
        [4],
    ]


@pytest.mark.parametrize("size", [1, 2, 7, 254, 255, 256, 700])
def test_sliding_fingerprints_match_bitwise_majority_vote(size):
    features = np.random.default_rng(size).integers(0, 2**64, 1500, np.uint64)
    features[300:1100] = 2**64 - 1
    bits = np.unpackbits(
        features.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    majority_bits = (
        np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        > size // 2
    )
    expected = (
        np.packbits(majority_bits, axis=1, bitorder="little").view(np.uint64).ravel()
    )
    assert (simhash.BitCounts(features, size).fingerprints(size) == expected).all()
    assert simhash.fingerprint(features[:size]) == expected[0]


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 14, replace=False))
        for i in range(4000)
    ]
    probes = rng.choice(indexed, 4000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.array_equal(
        simhash.HammingIndex(indexed, radius).search(probes), expected
    )


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    for matches in (10, 20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert math.isclose(
            minhash.SignatureScheme(0.8, 1e-7).posterior(32)[matches],
            expected,
            rel_tol=1e-3,
        )


@pytest.mark.parametrize(("shared", "own", "survivors"), [(80, 10, 500), (40, 30, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, own, survivors
):
    members = np.random.default_rng(1).integers(
        0, 2**64, (500, shared + 2 * own), np.uint64
    )
    sets = np.stack([members[:, : shared + own], members[:, own:]], axis=1).ravel()
    scheme = minhash.SignatureScheme(0.8, 1e-7)
    signatures = minhash.compute_signatures(
        words.HashSequences(sets, np.arange(1001) * (shared + own)), scheme
    )
    similarity = shared / (shared + 2 * own)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(similarity, abs=0.01)
    assert agreement.var() == pytest.approx(
        similarity * (1 - similarity) / signatures.shape[1], rel=0.25
    )
    left = np.arange(0, 1000, 2)
    assert (
        len(
            minhash.prune_pairs(
                signatures, np.zeros(1000, int), left, left + 1, scheme
            )[0]
        )
        == survivors
    )


def test_connected_components_on_shuffled_path_star_and_cycle(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *[(99, leaf) for leaf in range(50, 99)],
        (41, 42),
        (42, 43),
        (43, 41),
        (45, 45),
    ]
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys(range(51, 100), 50),
        42: 41,
        43: 41,
    }
    assert (
        dict(
            connected_components(
                make_df(spark, edges, "one long, other long")
            ).collect()
        )
        == expected
    )
    assert find_local_roots(100, *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(100)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(100_000)
    candidates_df = BloomFilter(ids_df.filter("id % 10 = 0"), "id").possible(
        ids_df, "id"
    )
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.expr("id % 10 = 0")), F.count_if(F.expr("id % 10 > 0"))
    ).first()
    assert true_positives == 10_000
    assert false_positives < 200
