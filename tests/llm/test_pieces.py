"""Tests that the backtracking encoder and the decoder match the sentencepiece library."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fluxloom.llm import queries
from fluxloom.llm.corpus import get_tokenizer_path
from fluxloom.llm.piece_model import NORMAL, Piece, PieceModel, parse_model
from fluxloom.llm.pieces import PieceCodec, decode_documents, encode_documents
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, count_by_columns


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(parse_model(Path(model_path).read_bytes()))


@settings(max_examples=400, deadline=None)
@given(text=st.text() | st.text(" ▁\n\tabehint=-.,)”é漢😀", max_size=80))
def test_encode_matches_sentencepiece(codec, library, text):
    assert codec.encode(text).tolist() == library.encode(text)


@pytest.mark.parametrize("unit", [" ", "=", "-", "a", "ab", ". ", "\n "])
def test_encode_matches_sentencepiece_on_tied_merges(codec, library, unit):
    for text in (f"{prefix}{unit * n}x" for n in range(70) for prefix in ("", "x")):
        assert codec.encode(text).tolist() == library.encode(text)


@settings(max_examples=400, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 31_999) | st.sampled_from([0, 1, 2, 35, 198, 172, 259, 28705])
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(ids) == library.decode(ids)


def test_backtracks_when_longest_match_conflicts_with_merge_order():
    scores = {"a": -9, "b": -9, "c": -9, "bc": -1, "ab": -2}
    model = PieceModel(
        [Piece(text, score, NORMAL) for text, score in scores.items()], False, "?"
    )
    assert [model.pieces[token].text for token in PieceCodec(model).encode("abc")] == [
        "a",
        "bc",
    ]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="merge type"):
        parse_model(b"")


def test_query_digests_match_sentencepiece(spark, tables, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        outputs = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    rows = (
        spark.read.parquet(f"{tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = count_by_columns(queries.piece_round_trip(spark, tables), "*")
    assert actual == Counter(build_expected_row(*row) for row in rows)


def test_edge_case_rows_round_trip_through_separate_jobs(spark, model_path):
    decoded_df = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_ROWS), model_path), model_path
    )
    expected = Counter(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert count_by_columns(decoded_df, "*") == expected


def test_invalid_utf8_handling_matches_sentencepiece(spark, model_path, library):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert encode_documents(docs, model_path).first().ids == library.encode(b"a\xffb")


def test_null_ids_and_empty_input(spark, model_path):
    df = make_df(spark, "doc_id long, ids array<int>", [(1, None), (2, [None, 272])])
    assert count_by_columns(decode_documents(df, model_path), "*") == Counter(
        [(1, ""), (2, "the")]
    )
    assert (
        encode_documents(documents(spark, []), model_path, decode=True).collect() == []
    )
