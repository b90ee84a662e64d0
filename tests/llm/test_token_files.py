from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from probeloom.llm import tokenizing
from probeloom.llm.token_files import TokenLayout, write_token_files
from probeloom.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import get_query_plan

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85\x1c'.,1é中😀",
    "the",
    "ll",
    "s",
    "I",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8"))


def assert_same_ids(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(EDGE_CASE_TEXT | st.text(max_size=30), min_size=1, max_size=8))
@settings(deadline=None, max_examples=300)
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    assert_same_ids(encoder, texts)


def test_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_PIECES", 50)
    for seed in range(4):
        assert_same_ids(encoder, [generate_text(seed, 200)])


def test_encodes_only_uncached_pieces_and_skips_offsets(vocabulary):
    encoder = Encoder(Path(vocabulary).read_text(encoding="utf-8"))
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    for text in ("one two two", "one two three", "one three"):
        encoder.encode(pa.array([text]))
    encoder.tokenizer.encode.assert_not_called()
    batches = [
        call.args[0] for call in encoder.tokenizer.encode_batch_fast.call_args_list
    ]
    assert batches == [[["one", " two"]], [[" three"]]]


@pytest.mark.parametrize(
    "oddity", ["missing byte", "suffix", "stripping token", "wide token"]
)
def test_ids_align_with_pieces_when_tokens_differ_from_source_text(oddity):
    symbols = sorted(pre_tokenizers.ByteLevel.alphabet())
    if oddity == "missing byte":
        symbols.remove("b")
    suffix = "</w>" if oddity == "suffix" else ""
    tokens = dict.fromkeys(symbols + [symbol + suffix for symbol in symbols])
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.BPE(vocab, [], end_of_word_suffix=suffix))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    added_token = "中" if oddity == "wide token" else "<x>"
    tokenizer.add_tokens([AddedToken(added_token, lstrip=oddity == "stripping token")])
    assert_same_ids(
        Encoder(tokenizer.to_str()), ["a bb cab", "b", f"a  {added_token} c", "", "c a"]
    )


def test_edge_case_rows_round_trip(spark, tmp_path, vocabulary):
    tokens_df = write_token_files(
        documents(spark, EDGE_CASE_ROWS), str(tmp_path / "ids"), vocabulary, 0
    )
    rows = tokens_df.orderBy("start").collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    assert [row.doc_id for row in rows] == [row[0] for row in sort_rows(EDGE_CASE_ROWS)]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) for row in rows])[:-1],
    ]
    assert all(row.ids[-1] == 0 and row.n_tokens == len(row.ids) for row in rows)
    decoded = [(row.doc_id, tokenizer.decode(row.ids[:-1], False)) for row in rows]
    assert sort_rows(decoded) == sort_rows(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_selective_reads(
    spark, tmp_path, vocabulary, encoding, stored_as
):
    docs_df = documents(
        spark, [(n * 37 % 1500, generate_text(n, 60)) for n in range(1500)]
    )
    layout = TokenLayout(
        encoding, row_group_bytes=20_000, page_rows=16, part_bytes=200_000
    )
    tokens_df = write_token_files(
        docs_df, str(tmp_path / "ids"), vocabulary, 50256, layout
    )

    files = sorted((tmp_path / "ids/records").glob("*.parquet"))
    assert len(files) > 1 and pq.read_table(files)["doc_id"].to_pylist() == list(
        range(1500)
    )
    footer = pq.read_metadata(files[0])
    doc_id_chunk, *_, ids_chunk = map(
        footer.row_group(0).column, range(footer.num_columns)
    )
    assert footer.num_row_groups > 1 and stored_as in ids_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index

    assert "ids:array" not in get_query_plan(tokens_df.select("doc_id", "start"))
    first, second = collect_sorted_rows(
        tokens_df.filter("doc_id IN (999, 1000)"), "start", "n_tokens"
    )
    assert sum(first) == second[0]


def test_empty_table(spark, tmp_path, vocabulary):
    assert write_token_files(
        documents(spark, []), str(tmp_path / "ids"), vocabulary, 0
    ).isEmpty()
