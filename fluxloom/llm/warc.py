"""Write web pages to WARC archives and read archives in byte-range splits.

A ``.warc.gz`` file is a sequence of gzip members, one per record. The reader needs no index: each
task scans its split for the gzip magic bytes, validates candidates by decoding them, and reads
the records that start in its split. A large archive can therefore be read by many tasks.
"""

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    sequence,
    sha1,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fluxloom.llm.corpus import create_output_folder
from fluxloom.llm.tasks import new_file, open_file, slice_batches
from fluxloom.llm.warc_records import ArchiveFile, WarcRecord, digest, pack_record
from fluxloom.operators.joins import lookup_join
from fluxloom.sources.manifests import list_folder
from fluxloom.workspace import materialize_as_table

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SPLIT_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one record per ``(page_id, url, html)`` row and return the record count.

    ``folder`` must be new or empty. Each non-empty partition writes one file. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response, and
    the others become revisits that refer to it. This shuffles one row per digest per task.

    Null ``html`` becomes an empty payload, and payloads are never truncated. Null ids sort first,
    and the header for a null id or URL is omitted. Ties on id are broken by the greatest URL, and
    exact duplicate rows produce identical records. Other columns are ignored. Empty input writes
    no files.
    """
    uri = create_output_folder(pages.sparkSession, folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = expr("struct(bigint(page_id) AS id, string(url) AS url)")
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload")
    ).withColumns({"sha1": sha1("payload"), "n_bytes": octet_length("payload")})
    originals = (
        hashed_pages.where(col("n_bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    is_revisit = col("original") != col("page")
    records = lookup_join(hashed_pages, originals, ["sha1"]).select(
        "page.*",
        "sha1",
        "n_bytes",
        _record_id("page").alias("record_id"),
        when(is_revisit, _record_id("original")).alias("original_id"),
        col("original.url").alias("original_url"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    record_counts = records.mapInArrow(
        partial(_write_file, uri=uri, date=timestamp, level=level), "n long"
    )
    return record_counts.agg(F.sum("n")).first()[0] or 0


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Read one row per record from a folder's ``*.warc.gz`` files, regardless of ``split_bytes``.

    ``payload_digest`` is computed from ``payload``; revisits have no payload and use the digest in
    their header. ``page_id`` is null in archives from other writers. A corrupt or truncated range
    produces one row of type ``damaged``, and reading resumes at the next record. Files whose names
    start with ``_`` or ``.`` are included. A missing folder is treated as empty.
    """
    files = list_folder(spark, folder).where(col("path").endswith(".warc.gz"))
    splits = files.entries.where("n_bytes > 0").select(
        col("path").alias("file"),
        explode(sequence(lit(0), col("n_bytes") - 1, lit(split_bytes))).alias("start"),
    )
    read = partial(_read_splits, uri=files.uri, split_bytes=split_bytes)
    return splits.repartition(splits.count() or 1).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size, ``payload_bytes``, and join revisits to their responses.

    A revisit takes ``payload_bytes`` from its response, and ``refers_to`` is that response's
    ``page_id``. Both are null if the response is missing.
    """
    metadata = materialize_as_table(
        records.withColumn("payload_bytes", octet_length("payload").cast("long")).drop(
            "payload"
        )
    )
    has_reference = isnotnull("refers_to_record")
    referenced_ids = (
        metadata.where(has_reference)
        .selectExpr("refers_to_record AS record_id")
        .distinct()
    )
    responses = (
        metadata.where("record_type = 'response'")
        .groupBy("record_id")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("original_bytes"),
        )
        .join(referenced_ids, "record_id")
        .withColumnRenamed("record_id", "refers_to_record")
    )
    revisits = (
        lookup_join(metadata.where(has_reference), responses, ["refers_to_record"])
        .withColumn("payload_bytes", coalesce("payload_bytes", "original_bytes"))
        .drop("original_bytes")
    )
    return metadata.where(~has_reference).unionByName(
        revisits, allowMissingColumns=True
    )


def _record_id(page_col: str) -> Column:
    return F.md5(concat("sha1", to_json(page_col)))


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches, "payload")
    if (first := next(slices, None)) is None:
        return
    n_records = 0
    with new_file(uri, f"part-{TaskContext.get().partitionId():05}.warc.gz") as stream:
        for batch in chain([first], slices):
            stream.write(
                b"".join(
                    _serialize_page_record(row, date, level)
                    for row in batch.to_pylist()
                )
            )
            n_records += len(batch)
    yield pa.record_batch({"n": [n_records]})


def _serialize_page_record(row: dict, date: str, level: int) -> bytes:
    headers = {
        "WARC-Type": "revisit" if row["original_id"] else "response",
        "WARC-Record-ID": _format_urn(row["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Page-ID": row["id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if row["original_id"]:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _format_urn(row["original_id"])
        headers["WARC-Refers-To-Target-URI"] = row["original_url"]
    return pack_record(headers, _HTTP_HEADER % row["n_bytes"] + row["payload"], level)


def _format_urn(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _read_splits(
    batches: Iterator[pa.RecordBatch], uri: str, split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        rows, n_bytes = [], 0
        with open_file(uri, split["file"]) as stream:
            for record in ArchiveFile(stream).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(_record_to_row(split["file"], record))
                n_bytes += len(record.block) + record.end - record.offset
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(file: str, record: WarcRecord) -> dict:
    get_header = record.headers.get
    record_type = get_header("warc-type", "damaged")
    page_id = get_header("warc-page-id", "")
    payload = None if record_type in ("revisit", "damaged") else record.payload
    header_digest = get_header("warc-payload-digest", "").removeprefix("sha1:") or None
    return {
        "file": file,
        "offset": record.offset,
        "record_type": record_type,
        "record_id": get_header("warc-record-id"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_digest": header_digest if payload is None else digest(payload),
        "payload": payload,
    }
