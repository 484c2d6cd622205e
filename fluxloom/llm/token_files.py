"""Read and write token ids as compact binary files, sorted by ascending ``doc_id``.

A single Huffman code is built from corpus-wide token frequencies. Documents are encoded before
they are sorted, so the only shuffle moves compressed data. Folder layout:

``code.bin``
    A ``_CODE_HEADER_FORMAT`` header, then one byte per token id: its canonical code length.
``part-NNNNN.ids``
    Frames of about 1 MB. Each has a ``_FRAME_HEADER_FORMAT`` header, one ``_DOCUMENT_DTYPE`` entry
    per document, the bit offset of each block within its document, and the encoded documents.
``index/``
    Parquet table with each frame's file, offset, length and number of preceding tokens. It is
    written last, so its presence marks the folder as complete.

Numbers are little-endian. Every frame, and every block in a frame, can be decoded independently.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from fluxloom.llm.corpus import document_id, create_output_folder, select_text_bytes
from fluxloom.llm.huffman import MAX_CODE_BITS, HuffmanCode, compute_code_lengths
from fluxloom.llm.tasks import (
    new_file,
    sizes_to_offsets,
    open_file,
    cache_per_worker,
    slice_batches,
)
from fluxloom.llm.word_encoder import TextEncoder, WordEncoder
from fluxloom.operators.joins import lookup_join
from fluxloom.sources import filesystem
from fluxloom.workspace import materialize_as_table

# Magic bytes and the number of token ids per block.
_CODE_HEADER_FORMAT = "<8sI"
_MAGIC_BYTES = b"HUFFIDS1"
# Document count, block count and the CRC-32 of the frame body.
_FRAME_HEADER_FORMAT = "<III"
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("n_ids", "<u4"), ("n_bytes", "<u4")]
)
_CHECKPOINT_DTYPE = np.dtype("<u4")
# The reader packs each document's token ids into one binary value using this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.binary(), "counts": pa.list_(pa.int64())}
)
_ENCODED_SCHEMA = "doc_id long, n_ids long, checkpoints binary, bits binary"
_FRAMES_SCHEMA = (
    "part int, file string, offset long, length long, start long, n_ids long"
)
_FRAMES_PER_TASK = 64
_IDS_PER_CHUNK = 1 << 16
_TEXT_BYTES_PER_CHUNK = 8 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    max_bits: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new or empty folder.

    ``by_word`` produces the same ids several times faster, but requires a tokenizer compatible
    with ``WordEncoder``.

    Null or empty text produces only ``end_id``, and texts are never truncated. Null document ids
    sort first. Rows with duplicate ids are all kept, ordered by content so reruns are
    deterministic. Other columns are ignored. Empty input produces a folder that reads as empty.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_bytes()
    text_encoder = TextEncoder(tokenizer_json)
    if not 0 <= end_id < text_encoder.n_ids <= 1 << MAX_CODE_BITS:
        raise ValueError("the end id is not in the vocabulary, or that is too large")
    uri = create_output_folder(spark, folder)
    id_type = text_encoder.id_type

    get_encoder = cache_per_worker(
        spark, WordEncoder if by_word else TextEncoder, tokenizer_json
    )
    texts = select_text_bytes(docs, document_id())
    tokenized = materialize_as_table(
        texts.mapInArrow(
            partial(_tokenize_batches, encoder=get_encoder, end_id=end_id),
            from_arrow_schema(_TOKENIZED_SCHEMA),
        ),
        compression="zstd",
    )
    code_lengths = compute_code_lengths(
        _count_token_frequencies(tokenized, text_encoder.n_ids), max_bits
    )
    with new_file(uri, "code.bin") as stream:
        stream.write(
            struct.pack(_CODE_HEADER_FORMAT, _MAGIC_BYTES, block_size)
            + code_lengths.tobytes()
        )

    # Range partitioning samples in a separate pass, so materialize to avoid encoding twice.
    encode = partial(
        _encode_batches, code=_load_shared_huffman_code(spark, uri), id_type=id_type
    )
    tokens = tokenized.where("ids IS NOT NULL").drop("counts")
    encoded = materialize_as_table(tokens.mapInArrow(encode, _ENCODED_SCHEMA))
    frames = materialize_as_table(
        encoded.withColumn("tiebreak", crc32("bits"))
        .repartitionByRange("doc_id", "tiebreak")
        .sortWithinPartitions("doc_id", "tiebreak", "n_ids", "bits")
        .mapInArrow(partial(_write_partition, uri=uri), _FRAMES_SCHEMA)
    )
    # The unpartitioned window is safe because its input has only one row per file.
    running_total = F.sum("n_ids").over(Window.orderBy("part"))
    part_counts = frames.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    part_offsets = part_counts.select(
        "part", (running_total - col("n_ids")).alias("before")
    )
    index = lookup_join(frames, part_offsets, ["part"]).withColumn(
        "start", expr("before + start")
    )
    index.drop("before").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``.

    ``start`` is the number of tokens in all preceding documents. Frames are distributed across
    tasks regardless of the file layout. A corrupt frame raises an error.
    """
    uri = filesystem.uri(spark, folder)
    index = spark.read.schema(_FRAMES_SCHEMA).parquet(f"{folder}/index")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // _FRAMES_PER_TASK
    )
    return index.repartition(n_partitions).mapInArrow(
        partial(_read_frames, uri=uri, code=_load_shared_huffman_code(spark, uri)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], TextEncoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row of packed ``ids`` per document, then a row with the task's token ``counts``."""
    text_encoder = encoder()
    end_token = np.array([end_id], text_encoder.id_type).tobytes()
    counts = np.zeros(text_encoder.n_ids, np.int64)
    for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_CHUNK):
        ids = [packed + end_token for packed in text_encoder.encode_all(batch["text"])]
        counts += np.bincount(
            np.frombuffer(b"".join(ids), text_encoder.id_type), minlength=len(counts)
        )
        yield pa.record_batch(
            [batch["doc_id"], ids, [None] * len(ids)], _TOKENIZED_SCHEMA
        )
    yield pa.record_batch([[None], [None], [counts]], _TOKENIZED_SCHEMA)


def _count_token_frequencies(tokenized: DataFrame, vocab_size: int) -> np.ndarray:
    """Return the corpus frequency of each token id, collecting one count per id to the driver."""
    task_counts = tokenized.select(posexplode("counts").alias("id", "n")).where("n > 0")
    totals = task_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _load_shared_huffman_code(
    spark: SparkSession, uri: str
) -> Callable[[], HuffmanCode]:
    with open_file(uri, "code.bin") as stream:
        content = stream.read()
    magic, block_size = struct.unpack_from(_CODE_HEADER_FORMAT, content)
    code_lengths = np.frombuffer(content, np.uint8)[
        struct.calcsize(_CODE_HEADER_FORMAT) :
    ]
    if magic != _MAGIC_BYTES:
        raise ValueError(f"{uri} does not hold token files")
    return cache_per_worker(
        spark, partial(HuffmanCode, block_size=block_size), code_lengths
    )


def _split_bytes(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    return [
        values[start:end].tobytes() for start, end in pairwise(sizes_to_offsets(sizes))
    ]


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    code: Callable[[], HuffmanCode],
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids", _IDS_PER_CHUNK * id_type.itemsize):
        sizes = pc.binary_length(batch["ids"]).to_numpy() // id_type.itemsize
        encoded = code().encode(
            np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type), sizes
        )
        if encoded.checkpoints.max() > np.iinfo(_CHECKPOINT_DTYPE).max:
            raise ValueError("a document is too long for the offsets of this format")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_ids": sizes.astype(np.int64),
                "checkpoints": _split_bytes(
                    encoded.checkpoints.astype(_CHECKPOINT_DTYPE), encoded.n_blocks
                ),
                "bits": _split_bytes(encoded.content, encoded.n_bytes),
            }
        )


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches, "bits")
    if (first := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    location = {
        "part": partition_id,
        "file": f"part-{partition_id:05}.ids",
        "offset": 0,
        "start": 0,
    }
    index = []
    with new_file(uri, location["file"]) as stream:
        for batch in chain([first], slices):
            length, n_ids = (
                stream.write(_serialize_frame(batch)),
                pc.sum(batch["n_ids"]).as_py(),
            )
            index.append(location | {"length": length, "n_ids": n_ids})
            location |= {
                "offset": location["offset"] + length,
                "start": location["start"] + n_ids,
            }
    long_fields = [
        (name, pa.int64()) for name in ("offset", "length", "start", "n_ids")
    ]
    schema = pa.schema([("part", pa.int32()), ("file", pa.string()), *long_fields])
    yield pa.RecordBatch.from_pylist(index, schema)


def _serialize_frame(batch: pa.RecordBatch) -> bytes:
    entries = np.empty(len(batch), _DOCUMENT_DTYPE)
    entries["doc_id"], entries["no_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_null(),
    )
    entries["n_ids"], entries["n_bytes"] = batch["n_ids"], pc.binary_length(
        batch["bits"]
    )
    checkpoints = b"".join(batch["checkpoints"].to_pylist())
    body = b"".join([entries.tobytes(), checkpoints, *batch["bits"].to_pylist()])
    n_blocks = len(checkpoints) // _CHECKPOINT_DTYPE.itemsize
    return (
        struct.pack(_FRAME_HEADER_FORMAT, len(batch), n_blocks, zlib.crc32(body)) + body
    )


def _read_frames(
    batches: Iterator[pa.RecordBatch], uri: str, code: Callable[[], HuffmanCode]
) -> Iterator[pa.RecordBatch]:
    for frame in (frame for batch in batches for frame in batch.to_pylist()):
        with open_file(uri, frame["file"]) as stream:
            content = stream.read_at(frame["length"], frame["offset"])
        n_documents, n_blocks, checksum = struct.unpack_from(
            _FRAME_HEADER_FORMAT, content
        )
        body = content[struct.calcsize(_FRAME_HEADER_FORMAT) :]
        if zlib.crc32(body) != checksum:
            raise ValueError(
                f"the frame at byte {frame['offset']} of {frame['file']} is damaged"
            )

        entries = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        checkpoints = np.frombuffer(body, _CHECKPOINT_DTYPE, n_blocks, entries.nbytes)
        bits = body[entries.nbytes + checkpoints.nbytes :]
        sizes = entries["n_ids"].astype(np.int64)
        ids = code().decode(bits, entries["n_bytes"], checkpoints, sizes)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["no_id"].copy()
                ),
                "start": frame["start"] + sizes_to_offsets(sizes)[:-1],
                "n_tokens": sizes,
                "ids": _split_bytes(ids.astype(TOKEN_ID_DTYPE, copy=False), sizes),
            }
        )
