import hashlib
import random
import string
import uuid

from probeloom.llm.secret_scan import scan_secrets
from probeloom.llm.tokenizing import get_tokenizer_path
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents


def run_secret_scan(spark, rows):
    return scan_secrets(
        documents(spark, rows), get_tokenizer_path("byte_bpe_50k.tiktoken")
    )


def collect_findings(spark, texts):
    spans = dict(run_secret_scan(spark, list(enumerate(texts))).collect())
    return [
        [(kind, text[start:end]) for kind, start, end in spans[n]]
        for n, text in enumerate(texts)
    ]


def test_detects_known_secret_patterns(spark):
    # These are fake credentials for testing.
    expected = {
        '😀é API_key" : "made.up/value=" end': [
            ("assign", 'API_key" : "made.up/value=')
        ],
        "password=elevenchars": [],
        "token=secret = made-up-value": [],
        "to\u212aen=made-up-value": [],
        "xAKIAMADEUPKEY12345 AKIAMADEUPKEY1234": [("access", "AKIAMADEUPKEY12345")],
        "g0123456789abcdefg 0123456789abcde": [("hex", "0123456789abcdef")],
        "secret:00ff00ff00ff00ff00ff00ff": [
            ("assign", "secret:00ff00ff00ff00ff00ff00ff"),
            ("hex", "00ff00ff00ff00ff00ff00ff"),
        ],
        f"{LONG_TEXT} passwd=made-up-value": [("assign", "passwd=made-up-value")],
    }
    assert collect_findings(spark, list(expected)) == list(expected.values())


def test_detects_random_strings_without_keywords(spark):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(300)]
    findings = collect_findings(spark, [f"größe: use {key} here" for key in keys])
    assert sum(spans == [("random", key)] for spans, key in zip(findings, keys)) >= 295


def test_digests_identifiers_and_words_are_not_flagged_as_random(spark):
    digest = hashlib.sha256(b"public").hexdigest()
    benign_texts = [
        digest.upper(),
        f"example.org/commit/{digest[:40]}",
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.org")),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6R9GqQ8K/uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAEAAAABCAYAAAAfFcSJ",
        "AbstractSingletonProxyFactoryBean maximum_number_of_open_connections",
        "Donaudampfschifffahrtsgesellschaft usr/local/share/applications " + "-" * 80,
    ]
    assert not [
        span
        for spans in collect_findings(spark, benign_texts)
        for span in spans
        if span[0] != "hex"
    ]


def test_ignores_embedded_identifiers_but_detects_adjacent_keys(spark):
    identifier = uuid.uuid5(uuid.NAMESPACE_DNS, "example.org")
    digest = hashlib.sha1(b"a").hexdigest()
    benign_texts = [
        f"request-{identifier}",
        f"build_{digest.upper()}_x86",
        "user_01ARZ3NDEKTSV4RRFFQ69G5FAV",
    ]
    # This is a fake key for testing.
    text_with_key = f"{identifier}_q7Zk2XwP9vLb4RtJ8mYc3NdG"
    *benign_findings, key_findings = collect_findings(
        spark, [*benign_texts, text_with_key]
    )
    assert benign_findings == [[]] * len(benign_texts) and key_findings == [
        ("random", text_with_key)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (10, "x" * 2_000_000)]
    assert [row.spans for row in run_secret_scan(spark, rows).collect()] == [[]] * len(
        rows
    )
    assert run_secret_scan(spark, []).isEmpty()
