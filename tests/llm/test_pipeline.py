"""Tests that each pipeline stage's output feeds the next and that all stages handle edge cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fluxloom.llm.corpus import get_tokenizer_path
from fluxloom.llm.lines import dedup_lines
from fluxloom.llm.queries import PIECE_MODEL
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    documents,
    replace_words,
    make_document_rows,
    generate_text,
    count_by_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_encodes_only_clean_text(spark, tmp_path):
    clean_texts = [generate_text(n, 60) for n in range(12)]
    texts = [f"{text}\nAccept all cookies" for text in clean_texts]
    texts += [
        "too short",
        f"{generate_text(50, 10)} " * 9,
        clean_texts[0],
        replace_words(clean_texts[1], [30]),
    ]
    documents(spark, make_document_rows(texts, 0)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    actual = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
    assert sorted(actual) == list(enumerate(tokenizer.encode(clean_texts)))


def test_removes_duplicates_and_short_documents_before_encoding(spark, tmp_path):
    boilerplate = generate_text(1, 12)
    duplicated_text = f"{generate_text(2, 40)}\n{generate_text(3, 40)}"
    base_text = generate_text(4, 90)
    unique_texts = [generate_text(n, n) for n in range(10, 22)]
    texts = [f"{duplicated_text}\n{boilerplate}"] * 25 + [
        f"{text}\n{boilerplate}" for text in unique_texts
    ]
    texts += [base_text, *(f"{base_text}\nposted by reader {n}" for n in range(12))]
    documents(spark, make_document_rows(texts, 0)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    actual = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
    expected = {
        0: duplicated_text,
        35: unique_texts[10],
        36: unique_texts[11],
        37: base_text,
    }
    assert sorted(actual) == [
        (doc_id, tokenizer.encode(text)) for doc_id, text in expected.items()
    ]


def test_operator_does_not_modify_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    dedup_lines(documents(session, make_document_rows(["a"]))).collect()
    assert session.conf.getAll == original_conf


def test_recomputes_n_chars_after_dropping_lines(spark):
    docs = documents(spark, make_document_rows(f"é{n}\nMenu" for n in range(10)))
    result_df = corpus_pipeline.drop_common_lines(
        spark, docs.withColumn("n_chars", lit(7)), ""
    )
    assert count_by_columns(result_df, "n_chars") == Counter({(2,): 10})


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows(spark, name):
    docs = documents(
        spark,
        EDGE_CASE_ROWS
        + make_document_rows(generate_text(n, 30) for n in range(20, 30)),
    )
    docs = docs.withColumns({"n_chars": lit(None).cast("long"), "n_lines": lit("own")})
    result_df = STAGES[name](spark, docs, "")
    if name == "sentencepiece":
        assert count_by_columns(result_df, "doc_id") == count_by_columns(docs, "doc_id")
    else:
        assert result_df.dtypes == docs.dtypes
        assert_extra_columns_unchanged(result_df)


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
