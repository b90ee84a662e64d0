"""Lexicon and regex voters, and text feature extraction for the classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from probeloom.llm.words import (
    Words,
    counts_to_offsets,
    list_array,
    offsets_to_parent_indices,
    sorted_distinct,
)

# Abusive English words by category, one voter each. Other languages are learned from labelled rows.
SEED_LEXICONS = {
    "name_calling": "idiot idiots moron morons imbecile cretin dimwit halfwit dumbass loser losers "
    "clown clowns jerk jerks",
    "belittling": "stupid dumb idiotic moronic brainless pathetic worthless useless spineless",
    "disgust": "disgusting vile repulsive filth scum scumbag trash vermin subhuman degenerate",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch crap prick wanker",
}

# RE2 patterns for abusive phrases and writing styles, one voter each.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)?(?: (?:such|so|an?|just|really|a total))* "
    r"(?:idiot|moron|fool|loser|clown|stupid|dumb|ugly|pathetic|worthless|disgrace)",
    "dismissal": r"(?i)\b(?:shut up|shut your mouth|go to hell|screw you|nobody likes you)",
    "threat": r"(?i)\b(?:kill yourself|hope you die|(?:i will|i'll|gonna) (?:kill|hurt|beat) you)",
    "masked_word": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[1!]d[i1!][o0]t)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!!",
}

# Learned lexicon voters: multiple matches at two frequency thresholds, and a burst of nearby terms.
_LEARNED_VOTERS = ("learned_sparse", "learned_dense", "learned_burst")
VOTERS = (*SEED_LEXICONS, *_LEARNED_VOTERS, *PATTERNS)

# A term is either a whole word or a stem: the prefix of a longer word followed by "*".
_STEM_LENGTH = 5

# Thresholds for the binary lexicon features: distinct matched words, matches as a fraction of all
# words, and distinct matched words within a window of `_BURST_WINDOW_WORDS`.
_COUNT_THRESHOLDS = (1, 2, 3, 5)
_FREQUENCY_THRESHOLDS = (0.002, 0.004, 0.008, 0.016)
_BURST_THRESHOLDS = (3, 4)
_BURST_WINDOW_WORDS = 100

N_DENSE_FEATURES = 2 * len(
    _COUNT_THRESHOLDS + _FREQUENCY_THRESHOLDS + _BURST_THRESHOLDS
) + len(PATTERNS)
N_WORD_FEATURES = 1 << 18


def stem_words(words: pa.Array) -> pa.Array:
    """Return the stem of each word, or null if the word is too short to have one."""
    stems = pc.utf8_replace_slice(words, _STEM_LENGTH, 2**31 - 1, "*")
    return pc.if_else(pc.greater(pc.utf8_length(words), _STEM_LENGTH), stems, None)


def distinct_terms(words: Words) -> pa.ListArray:
    """Return the distinct words and stems of each text."""
    encoded = words.strings().dictionary_encode()
    rows = offsets_to_parent_indices(words.bounds)
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    terms = pa.concat_arrays([vocabulary, stem_words(vocabulary)]).dictionary_encode()
    codes = terms.indices.fill_null(-1).to_numpy()[
        np.append(word_ids, word_ids + len(vocabulary))
    ]
    offsets, codes = _distinct_per_text(
        np.tile(rows, 2)[codes >= 0], codes[codes >= 0], words
    )
    return list_array(offsets, terms.dictionary.cast(pa.string()).take(codes))


def word_features(words: Words) -> pa.ListArray:
    """Return the distinct hashed word feature indices of each text."""
    features = (words.hashes() % N_WORD_FEATURES).view(np.int64)
    offsets, features = _distinct_per_text(
        offsets_to_parent_indices(words.bounds), features, words
    )
    return list_array(offsets, features.astype(np.int32))


def _distinct_per_text(
    rows: np.ndarray, values: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sorted_distinct(rows << 32 | values)
    return (
        counts_to_offsets(np.bincount(pairs >> 32, minlength=len(words.bounds) - 1)),
        pairs & 0xFFFFFFFF,
    )


@dataclass(frozen=True)
class VoterEnsemble:
    """The built-in voters plus those based on a lexicon learned from labelled rows."""

    learned: tuple[str, ...] = ()

    def examine(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's vote bitmask (in `VOTERS` order) and dense feature vector."""
        encoded = words.strings().dictionary_encode()
        vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()

        def in_lexicon(terms: pa.Array, lexicon: Sequence[str]) -> np.ndarray:
            return pc.is_in(terms, pa.array(lexicon, terms.type)).to_numpy(False)

        seed_masks = [
            in_lexicon(vocabulary, lexicon.split())
            for lexicon in SEED_LEXICONS.values()
        ]
        learned_mask = in_lexicon(vocabulary, self.learned) | in_lexicon(
            stem_words(vocabulary), self.learned
        )
        any_seed_mask = np.any(seed_masks, axis=0)
        positions = np.flatnonzero((any_seed_mask | learned_mask)[word_ids])
        match_ids = word_ids[positions]

        def compute_stats(mask: np.ndarray) -> _LexiconStats:
            return _LexiconStats(
                positions[mask[match_ids]], match_ids[mask[match_ids]], words.bounds
            )

        learned_stats = compute_stats(learned_mask)
        pattern_votes = _pattern_votes(texts)
        votes = [
            *(compute_stats(mask).distinct >= 1 for mask in seed_masks),
            learned_stats.reaches(_FREQUENCY_THRESHOLDS[1]),
            learned_stats.reaches(_FREQUENCY_THRESHOLDS[2]),
            learned_stats.burst >= _BURST_THRESHOLDS[-1],
            *pattern_votes,
        ]
        features = [
            *compute_stats(any_seed_mask).features(),
            *learned_stats.features(),
            *pattern_votes,
        ]
        return np.column_stack(votes) @ (1 << np.arange(len(votes))), np.column_stack(
            features
        )


class _LexiconStats:
    """Per-text lexicon statistics, computed from the positions and vocabulary ids of matches."""

    def __init__(
        self, positions: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
    ):
        n_texts = len(offsets) - 1
        rows = np.searchsorted(offsets, positions, "right") - 1
        self.count = np.bincount(rows, minlength=n_texts)
        self.share = self.count / np.maximum(np.diff(offsets), 1)
        first_indices = np.sort(np.unique(rows << 32 | word_ids, return_index=True)[1])
        positions = positions[first_indices]
        rows = rows[first_indices]
        self.distinct = np.bincount(rows, minlength=n_texts)
        ends = np.searchsorted(
            positions, np.minimum(positions + _BURST_WINDOW_WORDS, offsets[rows + 1])
        )
        self.burst = np.zeros(n_texts, np.int64)
        np.maximum.at(self.burst, rows, ends - np.arange(len(positions)))

    def reaches(self, min_freq: float) -> np.ndarray:
        """Flag texts with multiple matches at a frequency of at least `min_freq`, or a burst."""
        return (self.count >= 2) & (self.share >= min_freq) | (
            self.burst >= _BURST_THRESHOLDS[-1]
        )

    def features(self) -> list[np.ndarray]:
        return [
            *(self.distinct >= threshold for threshold in _COUNT_THRESHOLDS),
            *(self.reaches(threshold) for threshold in _FREQUENCY_THRESHOLDS),
            *(self.burst >= threshold for threshold in _BURST_THRESHOLDS),
        ]


def _pattern_votes(texts: pa.Array) -> np.ndarray:
    """Prefilter texts with one combined regex, then run each pattern on the few that match."""
    combined_pattern = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_numpy()
    votes = np.zeros((len(PATTERNS), len(texts)), bool)
    candidates = texts.take(rows)
    for voter, pattern in enumerate(PATTERNS.values() if len(rows) else ()):
        votes[voter, rows] = pc.match_substring_regex(candidates, pattern).to_numpy(
            False
        )
    return votes
