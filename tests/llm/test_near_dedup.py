import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from probeloom.llm import linking
from probeloom.llm.minhash import SignatureScheme, find_shared_buckets
from probeloom.llm.near_dedup import (
    NearDuplicateOptions,
    drop_near_duplicates,
    find_near_duplicates,
)
from probeloom.sources.tables import create_local_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def find_connected_components(nodes, has_edge):
    labels = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def deduplicate_brute_force(rows, shingle_words=5):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + shingle_words])
            for n in range(max(len(words) - shingle_words + 1, 1))
        }
    component_ids = find_connected_components(
        shingles,
        lambda a, b: 100 * len(shingles[a] & shingles[b])
        >= 80 * len(shingles[a] | shingles[b]),
    )
    return sort_rows(
        (n, len(shingles[n]), component_ids[n], n == component_ids[n]) for n in shingles
    )


def make_near_duplicate_corpus():
    """Build a corpus with variants above and below the threshold, a long chain and shared boilerplate."""
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 70)
    chain_words = generate_text(3, 500).split()
    texts = [apply_random_edits(base_text, seed, seed % 4) for seed in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    texts += [
        f"{boilerplate} {generate_text(seed, 4 + seed % 30)}"
        for seed in range(100, 190)
    ]
    texts += [
        apply_random_edits(generate_text(seed // 2, 95), seed, seed % 2 * 2)
        for seed in range(400, 460)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows))
    ) == deduplicate_brute_force(rows)


def test_splitting_oversized_groups_preserves_components(spark, everything_is_large):
    rows = make_near_duplicate_corpus()
    options = NearDuplicateOptions(shingle_words=4, block_bytes=4000)
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), options)
    ) == deduplicate_brute_force(rows, 4)


def test_boilerplate_and_large_duplicate_cluster_skip_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(linking.Linker, "_remaining_tiles")
    base_text = generate_text(1, 300)
    boilerplate = generate_text(2, 60)
    # The first text is a candidate match for the variants, but its unique content keeps it below the threshold.
    texts = [
        f"{base_text} {generate_text(3, 80)}",
        *(apply_random_edits(base_text, seed, 1) for seed in range(199)),
    ]
    texts += [f"{boilerplate} {generate_text(seed, 30)}" for seed in range(100, 300)]
    docs = documents(spark, list(enumerate(texts)))
    groups = find_near_duplicates(docs, NearDuplicateOptions(block_bytes=4000))
    assert collect_sorted_rows(groups, "component_id") == [
        (n,) for n in (0, *[1] * 199, *range(200, 400))
    ]


@pytest.mark.parametrize("scheme", [SignatureScheme(), SignatureScheme(2, 12, 5, 2)])
def test_signatures_within_radius_always_share_a_bucket(spark, scheme):
    rng, rows = np.random.default_rng(0), []
    for pair in range(60):
        # Worst case: all chunks but one exceed the per-chunk error limit by one.
        symbols = rng.integers(
            0, 1 << scheme.bits, (scheme.chunks, scheme.chunk_symbols)
        )
        n_errors = scheme.chunk_errors + (
            np.arange(scheme.chunks) != pair % scheme.chunks
        )
        errors = rng.permuted(
            np.arange(scheme.chunk_symbols) < n_errors[:, None], axis=1
        )
        assert errors.sum() == scheme.radius
        for side, signature in enumerate((symbols, symbols ^ errors)):
            packed = (signature << scheme.bits * np.arange(scheme.chunk_symbols)).sum(
                axis=1
            )
            rows.append((2 * pair + side, packed.tolist()))
    signatures = create_local_table(spark, "id bigint, signature array<bigint>", rows)
    members = set(
        collect_sorted_rows(find_shared_buckets(signatures, scheme), "group", "id")
    )
    assert {n // 2 for group, n in members if (group, n ^ 1) in members} == set(
        range(60)
    )
    is_within_radius = scheme.within_radius(
        pa.array([signature for _, signature in rows]), None
    )
    assert is_within_radius(np.arange(0, 120, 2), np.arange(1, 120, 2)).all()


def test_signature_distances_match_binomial_mean_and_variance():
    scheme = SignatureScheme()
    rng = np.random.default_rng(1)
    unions = rng.integers(0, 2**64, (3000, 200), np.uint64)
    sets = np.stack([unions[:, :180], unions[:, 20:]], axis=1)
    packed = scheme.sign(sets.ravel(), np.arange(6001) * 180).flatten().to_numpy()
    symbols = (packed[:, None] >> 12 * np.arange(5) & 4095).reshape(3000, 2, -1)
    distances = (symbols[:, 0] != symbols[:, 1]).sum(axis=1)
    assert distances.mean() == pytest.approx(120 * 0.2, abs=0.3)
    assert distances.var() == pytest.approx(120 * 0.2 * 0.8, rel=0.1)
    assert scheme.miss_probability(0.8) < 1e-6


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"{LONG_TEXT} more"),
        (4, "on"),
        (None, generate_text(1, 40)),
    ]
    groups = collect_sorted_rows(
        find_near_duplicates(documents(spark, rows)), "doc_id", "component_id", "kept"
    )
    representatives = [
        (n, n, True) for n in (None, None, None, -(2**63), 1, 2, 3, 4, 6, 7, 9, 10)
    ]
    assert groups == sort_rows(
        [*representatives, (5, 4, False), (8, 7, False), (2**63 - 1, 10, False)]
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and deduplicated.isEmpty()


def test_rejects_threshold_too_low_for_signature_scheme():
    with pytest.raises(ValueError, match="would miss"):
        NearDuplicateOptions(percent=60)
