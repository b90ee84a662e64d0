import re
import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from probeloom.llm.words import Words, chunk_slices

TEXTS = st.lists(
    st.none() | st.text("aAbÉé😀\x00\x1c\u00a0 \t\n\v\f\r", max_size=40), min_size=1
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, width):
    expected = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - width + 1, bool(words)))
        expected.append([tuple(words[start : start + width]) for start in starts])
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    hashes, offsets = Words.between_spaces(sliced).shingle_hashes(width)
    shingles = [shingle for text_shingles in expected for shingle in text_shingles]
    assert np.diff(offsets).tolist() == [
        len(text_shingles) for text_shingles in expected
    ]
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_word_tokenization_ignores_case_and_punctuation_across_scripts():
    words = Words.of_letters(
        pa.array(["«Größe»—GRÖSSE, 42😀", None, "Привет, हिन्दी!"])
    )
    assert words.strings().to_pylist() == ["grösse", "grösse", "42", "привет", "हिन्दी"]
    assert words.bounds.tolist() == [0, 3, 3, 5]


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array(["x" * size for size in (5, 900, 0, 3000, 10, 10)] + [None])
    chunks = [texts[row_slice] for row_slice in chunk_slices(texts, 1000)]
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == texts
    assert not list(chunk_slices(texts[:0]))
