"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes a SparkSession, the previous stage's output and the table directory.
Every stage except the last preserves its input columns, regardless of their names.

All stages handle null ids and empty input, and process texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from fluxloom.llm import lines, mixing, near_duplicates, pieces, quality
from fluxloom.llm.corpus import (
    has_min_words,
    limit_arrow_batches,
    get_tokenizer_path,
    unpack_rows,
)
from fluxloom.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, piece_digests
from fluxloom.operators.projection import with_columns_once
from fluxloom.sources.tables import table_path
from fluxloom.workspace import new_scratch_path, scratch_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, empty, repetitive or from a blocked source.

    Null text is treated as empty, and a null source is never blocked. Documents exactly at a
    threshold are kept. Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_documents(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more distinct texts and recompute ``n_chars``.

    Duplicate documents are handled by the next stage, so identical texts count once and a text
    made up entirely of common lines is left unchanged. A document is dropped if removing lines
    takes it below the minimum word count of the quality rules.

    Both thresholds are inclusive: a line in exactly ten texts is removed, and a document left at
    the minimum word count is kept. Null text stays null, and duplicate rows get the same result.
    """
    limit_arrow_batches(spark)
    texts = docs.select(lit(None).alias("doc_id"), "text", struct("*").alias("row"))
    deduped_df = with_columns_once(lines.dedup_lines(texts), {"rest": col("text")})
    original_text = col("row.text")
    deduped_text = col("rest")
    min_words = quality.QualityRules.min_words
    updates = {
        "text": when(has_min_words(deduped_text, 1), deduped_text).otherwise(
            original_text
        )
    }
    if "n_chars" in docs.columns:
        updates["n_chars"] = length(updates["text"]).cast(
            docs.schema["n_chars"].dataType
        )
    became_too_short = ~has_min_words(updates["text"], min_words) & has_min_words(
        original_text, min_words
    )
    return unpack_rows(deduped_df.where(~became_too_short), **updates)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows collapse to one, and null ids rank last.
    """
    limit_arrow_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times.

    A null source is treated as a separate source. Null or empty texts do not count towards the
    budget. Rows with equal hashes, including duplicates, are sampled the same number of times.
    """
    return mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)).select(
        docs
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ``ids``, with digests of the ids and the decoded text.

    Null or empty text yields no ids. Duplicate rows are each encoded, and other columns are
    dropped. When merge scores tie, the leftmost merge is applied first.
    """
    limit_arrow_batches(spark)
    encoded = pieces.encode_documents(
        docs, get_tokenizer_path(PIECE_MODEL), decode=True
    )
    return piece_digests(encoded, "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
