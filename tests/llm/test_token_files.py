"""Tests for length-limited Huffman coding and token file round trips."""

import zlib
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from fluxloom.llm import queries
from fluxloom.llm.corpus import get_tokenizer_path
from fluxloom.llm.huffman import HuffmanCode, compute_code_lengths
from fluxloom.llm.token_files import TOKEN_ID_DTYPE, read_token_files, write_token_files
from fluxloom.llm.word_encoder import TextEncoder, WordEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    count_by_columns,
)


def pack_token_ids(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, queries.EOS_ID], TOKEN_ID_DTYPE).tobytes()


def assert_contiguous(rows):
    sorted_rows = sorted(rows, key=lambda row: row.start)
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(r.n_tokens for r in sorted_rows),
    ][:-1]
    ids = [(row.doc_id is not None, row.doc_id) for row in sorted_rows]
    assert ids == sorted(ids)


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    valid_lengths = [
        lengths
        for lengths in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-length for length in lengths) <= 1
    ]
    lengths = tuple(compute_code_lengths(np.array(counts), max_bits).tolist())
    assert lengths in valid_lengths
    assert np.dot(lengths, counts) == (np.array(valid_lengths) @ counts).min()


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="5 symbols"):
        compute_code_lengths(np.ones(5, int), 2)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.integers(0, 29), min_size=1, max_size=40), min_size=1, max_size=6
    ),
    st.integers(1, 9),
    st.sampled_from([5, 11, 18]),
)
def test_huffman_round_trip(sequences, block_size, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(30), max_bits), block_size)
    symbols = np.concatenate(sequences)
    sizes = np.array([len(seq) for seq in sequences])
    encoded = code.encode(symbols, sizes)
    decoded = code.decode(
        encoded.content.tobytes(), encoded.n_bytes, encoded.checkpoints, sizes
    )
    assert code.lengths.max() == max_bits and decoded.tolist() == symbols.tolist()


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(get_tokenizer_path(queries.WORD_TOKENIZER)).read_bytes()
    return WordEncoder(tokenizer_json), TextEncoder(tokenizer_json)


@settings(deadline=None, max_examples=600)
@given(
    text=st.text()
    | st.text(st.characters(max_codepoint=255))
    | st.text("aSsÉß'., \n1\u0301Σ")
)
def test_word_encoder_matches_text_encoder(encoders, text):
    word_encoder, text_encoder = encoders
    assert word_encoder(text.encode()) == text_encoder(text.encode())


@pytest.mark.parametrize("remembered_bytes", [0, 300, 1 << 20])
def test_batch_encoding_matches_text_encoder_for_any_cache_size(
    encoders, remembered_bytes
):
    tokenizer_json = Path(get_tokenizer_path(queries.WORD_TOKENIZER)).read_bytes()
    word_encoder, (_, text_encoder) = (
        WordEncoder(tokenizer_json, remembered_bytes),
        encoders,
    )
    valid_texts = [
        "",
        " \n",
        " Ça va,## DOG's dogs' ",
        "a<|endoftext|> <|ENDOFTEXT|>",
        "J\u030c İ 12",
    ]
    # The last text is synthetic and deliberately invalid UTF-8.
    texts = pa.array(
        [*(text.encode() for text in valid_texts), b"Dog\xc3 \xff\xfe dog\x1c!"] * 2
    )
    for start in range(len(texts)):
        batch = texts[start : start + 3]
        assert word_encoder.encode_all(batch) == text_encoder.encode_all(batch)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(Path(get_tokenizer_path("byte_bpe_50k.json")).read_bytes())


def test_round_trip_query_matches_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    packed = [(row.doc_id, pack_token_ids(tokenizer, row.text)) for row in docs]
    rows = queries.token_file_round_trip(spark, tables).collect()
    actual = Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows)
    assert actual == Counter(
        (doc_id, len(ids) // 4, zlib.crc32(ids)) for doc_id, ids in packed
    )
    assert_contiguous(rows)


def test_multi_file_byte_bpe_round_trip_and_corruption_detection(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = get_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = EDGE_CASE_ROWS + make_document_rows(generate_text(n, n) for n in range(50))
    docs_df = documents(spark, rows[::-1])
    write_token_files(
        docs_df, str(tmp_path), path, queries.EOS_ID, max_bits=12, block_size=16
    )

    result_df = read_token_files(spark, str(tmp_path))
    expected = Counter(
        (doc_id, pack_token_ids(tokenizer, text)) for doc_id, text, _ in rows
    )
    assert count_by_columns(result_df, "doc_id", "ids") == expected
    assert_contiguous(result_df.collect())

    first_file, *other_files = sorted(tmp_path.glob("*.ids"))
    # Deliberately corrupt the file.
    first_file.write_bytes(first_file.read_bytes()[:-4] + b"oops")
    with pytest.raises(PythonException, match="damaged"):
        result_df.collect()
    assert len(other_files) > 3


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_round_trip_with_empty_input_or_single_symbol(spark, tmp_path, rows):
    path = get_tokenizer_path(queries.WORD_TOKENIZER)
    write_token_files(documents(spark, rows), str(tmp_path), path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (1, 0, 1, b"\2\0\0\0")
    ] * len(rows)
