import math
import re
from collections import Counter

import numpy as np
import pytest

from probeloom.llm.decontamination import (
    LeakOptions,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from probeloom.llm.simhash import HammingIndex, cumulative_votes, window_fingerprints
from probeloom.sources.tables import create_local_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    collect_sorted_rows,
)


def benchmark(spark, items):
    return create_local_table(spark, "item_id bigint, text string", items)


def shingles_of(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    return [tuple(words[n : n + 5]) for n in range(len(words) - 4)]


def find_leaks_brute_force(rows, items):
    shingles_by_item = {item_id: Counter(shingles_of(text)) for item_id, text in items}
    item_frequency = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in item_shingles
    )

    def sum_weights(counts):
        return sum(
            n * math.ceil(16 / (1 + math.log(item_frequency[s] or 1)))
            for s, n in counts.items()
        )

    leaks = []
    for doc_id, text in rows:
        shingles = shingles_of(text)
        for item_id, item_shingles in shingles_by_item.items():
            # The full text's overlap with the item is an upper bound on any window's overlap.
            is_candidate = sum_weights(
                Counter(shingles) & item_shingles
            ) >= 0.7 * sum_weights(item_shingles)
            starts = range(len(shingles) if is_candidate else 0)
            windows = (Counter(shingles[n : n + item_shingles.total()]) for n in starts)
            scores = [
                sum_weights(window & item_shingles)
                / sum_weights(window | item_shingles)
                for window in windows
            ]
            if max(scores, default=0) >= 0.8:
                leaks.append((doc_id, item_id, scores.index(max(scores)), max(scores)))
    return leaks


@pytest.mark.parametrize("shingles_per_pass", [500_000, 600])
def test_find_leaks_matches_brute_force(spark, shingles_per_pass):
    template = "answer the following question with one word only please"
    items = [
        (n, f"{template} {generate_text(n, 10 + 7 * (n // 2))}") for n in range(24)
    ]
    items.append((24, "la " * 30))
    texts = [
        template * 3,
        items[9][1].rsplit(" ", 2)[0],
        f"{items[1][1]}. {items[2][1]}!",
    ]
    for n in range(100):
        leak = apply_random_edits(items[n % 25][1], n, n // 25)
        leak = leak.upper().replace(" ", ",\n") if n % 3 == 0 else leak
        texts.append(
            f"{generate_text(100 + n, n % 7 * 5)} {leak} {generate_text(300 + n, n % 4 * 5)}"
        )
    rows = list(enumerate(texts))
    options = LeakOptions(shingles_per_pass=shingles_per_pass)
    actual = collect_sorted_rows(
        find_leaks(documents(spark, rows), benchmark(spark, items), options)
    )
    assert actual == find_leaks_brute_force(rows, items)
    assert sum(similarity < 1 for *_, similarity in actual) > 15


@pytest.mark.parametrize(("radius", "n_blocks"), [(19, 5), (7, 4), (3, 4), (23, 8)])
def test_hamming_index_search_matches_brute_force(radius, n_blocks):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 2**64, 400, np.uint64)
    bit_flips = rng.permuted(
        np.arange(64) < radius + np.arange(400)[:, None] % 2, axis=1
    )
    queries = fingerprints ^ np.packbits(bit_flips, axis=1).view(np.uint64).ravel()
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    np.testing.assert_array_equal(
        HammingIndex(fingerprints, radius, n_blocks).search(queries), expected
    )


def test_default_radius_covers_windows_at_similarity_threshold():
    hashes = np.random.default_rng(0).integers(0, 2**64, 50 * 3000, np.uint64)
    votes = cumulative_votes(hashes, np.full(len(hashes), 16))
    starts = np.arange(3000) * 50
    first, second = (
        window_fingerprints(votes, starts + n, starts + n + 45) for n in (0, 5)
    )
    assert np.mean(np.bitwise_count(first ^ second) <= LeakOptions().radius) > 0.99


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    suffix = " ".join(LONG_TEXT.split()[-30:])
    null_id_text = generate_text(2, 30)
    items = [
        (1, None),
        (2, "?!"),
        (3, suffix),
        (3, suffix),
        (None, null_id_text),
        (4, "ÜNÏ cödé"),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, (10, f"{suffix} " * 900)])
    items = benchmark(spark, items)
    flags = collect_sorted_rows(flag_leaks(docs, items))
    assert len(flags) == len(EDGE_CASE_ROWS) + 1
    assert [row for row in flags if row[1:] != (False, 0, None, 0.0)] == [
        (None, True, 1, None, 1.0),
        (6, True, 1, 4, 1.0),
        (10, True, 1, 3, 1.0),
        (2**63 - 1, True, 1, 3, 1.0),
    ]
    clean_rows = [
        row
        for row in collect_sorted_rows(docs)
        if row[0] not in (6, 10, 2**63 - 1) and row[1] != null_id_text
    ]
    assert collect_sorted_rows(drop_leaks(docs, items)) == clean_rows


def test_handles_empty_inputs(spark):
    assert drop_leaks(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert flag_leaks(
        documents(spark, []), benchmark(spark, [(1, generate_text(1, 20))])
    ).isEmpty()
