"""Predefined corpus queries, each taking a SparkSession and the directory of the input tables.

Each query applies one operator to a full table. Large outputs (texts, token ids, files) are
summarized as sizes and digests so that runs can be compared. The queries are standalone entry
points, so they all call ``limit_arrow_batches`` first.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from fluxloom.llm import (
    embeddings,
    infilling,
    licenses,
    lines,
    mixing,
    near_duplicates,
    pieces,
    quality,
    resampling,
    search,
    substrings,
    token_files,
    warc,
)
from fluxloom.llm.corpus import (
    document_key,
    limit_arrow_batches,
    get_tokenizer_path,
    text_or_empty,
)
from fluxloom.operators.joins import lookup_join
from fluxloom.sources.tables import table_path
from fluxloom.workspace import new_scratch_path, scratch_tables

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_STRIDE = 100


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of both results."""
    docs = _table(spark, data_dir, "documents")
    return piece_digests(
        pieces.encode_documents(docs, get_tokenizer_path(PIECE_MODEL), decode=True)
    )


def piece_digests(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's token count, ``ids`` and ``decoded`` digests, and ``extra_cols``."""
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(",", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
        *extra_cols,
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    return quality.evaluate_quality(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine threshold 0.98) and its duplicate cluster."""
    return embeddings.dedup_embeddings(_table(spark, data_dir, "embeddings"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most restrictive license and the names of all detected licenses."""
    scanned = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    license_names = concat_ws(",", array_distinct("matches.license"))
    return scanned.withColumn("licenses", license_names).drop("matches")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    docs = _table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)).ledger()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, and summarize the records read back."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), output_dir)
    return warc.resolve_revisits(warc.read_archives(spark, output_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids to Huffman-coded files, and summarize the ids read back."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    docs = _table(spark, data_dir, "documents")
    with scratch_tables(spark):
        token_files.write_token_files(
            docs, output_dir, tokenizer_path, EOS_ID, by_word=True
        )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word k-mers and a 0.8 similarity threshold."""
    clusters = near_duplicates.find_near_duplicates(
        _table(spark, data_dir, "documents")
    )
    return clusters.select("doc_id", "class_id", "kept")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents, and summarize the result for each document."""
    return lines.dedup_lines(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty()).alias("kept_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400 bytes or more, and summarize the result for each document.

    ``n_passage_words`` counts the document's words in repeated passages of over 50 words. Many of
    these passages are shorter than 400 bytes, so they are reported but not removed.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    n_covered = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    passages = substrings.find_repeated_passages(docs).select(
        "key", n_covered.alias("n_passage_words")
    )
    deduped = substrings.remove_repeated_substrings(docs).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_covered.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
        document_key().alias("key"),
    )
    return (
        lookup_join(deduped, passages, ["key"])
        .drop("key")
        .fillna(0, ["n_passage_words"])
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by exact inner product for each id divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return search.search_top_k(
        vectors.where(col("vec_id") % QUERY_ID_STRIDE == 0), vectors
    )


def infill_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply and reverse the fill-in-the-middle transform, and return digests of both results."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return infilling.fill_in_middle(docs).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256(col("text")).alias("output_sha256"),
        _sha256(infilling.restore_text()).alias("restored_sha256"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight against the benchmark, and rank the sampled 5%."""
    docs = _table(spark, data_dir, "documents")
    target = _table(spark, data_dir, "benchmark")
    ranked = resampling.rank_documents(docs, target)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
