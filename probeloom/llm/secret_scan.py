"""Detect credentials in text using known patterns and token efficiency (characters per token).

A vocabulary trained on real text encodes words and identifiers as a few long tokens. A random
string splits into tokens of one or two characters, regardless of which service issued it.
"""

import base64
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probeloom.llm.corpus import text_or_empty

RANDOM = "random"

# Patterns reported regardless of randomness, as kind -> (regex, minimum capture group length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Runs of base64, base64url or hex characters that are long enough to score.
_CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"

# Strings that look random but are not secret: digests from MD5 to SHA-512, integrity hashes, UUIDs,
# ULIDs, content addresses, and numbers or separator lines without letters.
_IDENTIFIER = (
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r"|Qm[1-9A-HJ-NP-Za-km-z]{44}"
)
_ALLOWLIST_PATTERN = re.compile(rf"{_IDENTIFIER}|sha(?:1|256|384|512)-.+|[^A-Za-z]+")
_IDENTIFIER_IN_NAME = re.compile(rf"(?<![^/_-])(?:{_IDENTIFIER})(?![^/_-])")
_BASE64_MARKER = ";base64,"

# Pre-tokenization pattern for the byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Rare words also tokenize inefficiently, so word-like strings get a proportionally lower threshold.
_WORDS = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+)(?:[/_-](?:[A-Z]?[a-z]+|[A-Z]+))*")
_WORD_MARGIN = 0.8

# BPE merging is quadratic in the length of an unbroken run, so encode long candidates in slices.
_SLICE_LENGTH = 512

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def secret_spans(
    text: Column, ranks_path: str, max_chars_per_token: float = 1.9
) -> Column:
    """Return an array column of (kind, start, end) secret spans, ordered by start and kind.

    Offsets are in code points, end exclusive. The kinds are the keys of `SECRET_PATTERNS`, followed
    by `RANDOM` for candidates that fall below `max_chars_per_token` when encoded with the tiktoken
    rank file at `ranks_path`. Known digests and identifiers are excluded from the candidates, as
    is text already covered by a pattern match.
    """
    ranks = Path(ranks_path).read_bytes()

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_random = _TokenEfficiencyDetector(ranks, max_chars_per_token)
        prefilter = "|".join(
            [*(pattern for pattern, _ in SECRET_PATTERNS.values()), _CANDIDATE]
        )
        for texts in batches:
            spans = [[]] * len(texts)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, prefilter)
            ).to_pylist():
                spans[row] = _find_secret_spans(texts[row].as_py(), is_random)
            yield pa.array(spans, _SPANS_TYPE)

    return scan(text)


def scan_secrets(
    docs: DataFrame, ranks_path: str, max_chars_per_token: float = 1.9
) -> DataFrame:
    """Apply `secret_spans` to each row's full text and return (doc_id, spans), without a shuffle.

    A null or empty text has no spans. Null and duplicate ids pass through, other columns are
    ignored, and an empty input returns no rows.
    """
    spans = secret_spans(text_or_empty(), ranks_path, max_chars_per_token)
    return docs.select("doc_id", spans.alias("spans"))


class _TokenEfficiencyDetector:
    """Flag strings with few characters per token as random.

    The vocabulary is loaded lazily because many tasks never encounter a candidate.
    """

    def __init__(self, ranks: bytes, max_chars_per_token: float):
        self.ranks = ranks
        self.limit = max_chars_per_token
        self.encoding = None

    def __call__(self, candidate: str) -> bool:
        if self.encoding is None:
            entries = map(bytes.split, self.ranks.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self.encoding = tiktoken.Encoding(
                "secret_scan",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        threshold = self.limit * (_WORD_MARGIN if _WORDS.fullmatch(candidate) else 1)
        slices = (
            candidate[start : start + _SLICE_LENGTH]
            for start in range(0, len(candidate), _SLICE_LENGTH)
        )
        return len(candidate) < threshold * sum(
            map(len, map(self.encoding.encode_ordinary, slices))
        )


def _find_secret_spans(
    text: str, is_random: Callable[[str], bool]
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for match in re.finditer(_CANDIDATE, text):
        start, end = match.span()
        if covered.find(0, start, end) < 0 or text.endswith(_BASE64_MARKER, 0, start):
            continue
        candidate = _strip_allowlisted_parts(match[0])
        if re.fullmatch(_CANDIDATE, candidate) and is_random(candidate):
            spans.append((RANDOM, start, end))
    return sorted(spans, key=lambda span: span[1])


def _strip_allowlisted_parts(candidate: str) -> str:
    """Remove allowlisted digests and identifiers, including those in paths or longer names."""
    if _ALLOWLIST_PATTERN.fullmatch(candidate):
        return ""
    segments = (
        segment
        for segment in candidate.split("/")
        if not _ALLOWLIST_PATTERN.fullmatch(segment)
    )
    return _IDENTIFIER_IN_NAME.sub("", "/".join(segments))
