"""Shared helpers for corpus operators: word matching, document keys and lookup joins."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    sha2,
    struct,
    substring,
    transform,
    xxhash64,
)

from fluxloom.operators.joins import lookup_join
from fluxloom.sources import filesystem

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a join key of document id and text hash, usable even with null or duplicate ids.

    Struct equality is null-safe for fields, so an equi-join on this key drops no rows.
    """
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash"))


def seeded_hashes(seed: int, n_hashes: int) -> list[Column]:
    """Return up to eight 32-bit hashes per row, taken from the SHA-256 of ``seed:doc_id``.

    A null id is treated as an empty string.
    """
    digest = sha2(concat_ws("", lit(f"{seed}:"), document_id().cast("string")), 256)
    return [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(n_hashes)
    ]


def has_min_words(text: Column, min_words: int) -> Column:
    """Check whether ``text`` has at least ``min_words`` words, without scanning past them."""
    return coalesce(
        text.rlike(rf"\A(?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{{min_words}}}"),
        lit(False),
    )


def select_text_bytes(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and the full ``text`` as binary, for passing to Python workers."""
    return docs.select(*columns, text_or_empty().cast("binary").alias("text"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Arrow's default batches of 10,000 rows are tens of megabytes of text, held twice in the JVM and
    twice in the worker. Applications call this; operators never modify the session config.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def pack_and_join(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack ``df`` into a ``row`` struct and join it to ``lookup``, which has one row per ``key``.

    Packing prevents column name collisions between the two sides. The lookup table is broadcast
    only if its measured size is small.
    """
    return lookup_join(
        df.select(struct("*").alias("row"), key.alias("key")), lookup, ["key"], how
    )


def unpack_rows(packed: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the ``row`` struct from ``pack_and_join``, adding or replacing ``columns``."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for each element, which makes a pass over the
    words of a text quadratic. Binding it to a lambda variable avoids that.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    return filesystem.uri(spark, folder)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
