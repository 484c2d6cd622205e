"""Encoding and decoding for SentencePiece BPE models, using a backtracking encoder.

Standard BPE merges a text pair by pair, which needs a priority queue over all its characters. The
same tokens can be found left to right, because they form the only segmentation in which every
adjacent pair is *compatible*: re-encoding the pair on its own gives the same two tokens. The
encoder takes the longest token at the current position that is compatible with the previous one,
and backtracks if there is none. Failed positions are never revisited, so it runs in linear time.

The Spark jobs run in a single pass with no shuffle. Only the model is broadcast.
"""

import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fluxloom.llm.corpus import document_id, select_text_bytes
from fluxloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    PieceModel,
    parse_model,
)
from fluxloom.llm.tasks import (
    MemoCache,
    sizes_to_offsets,
    cache_per_worker,
    slice_batches,
    decode_texts,
)

SPACE = "▁"

_WORD_CACHE_SIZE = 500_000
_PAIR_CACHE_SIZE = 600_000
_SPLIT_CHARS = rb"\n.,"
_NO_TOKEN = -1
_NO_MERGE = float("-inf")
# Python decodes each invalid UTF-8 byte to one of these surrogates; SentencePiece uses U+FFFD.
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model_path: str, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without BOS or EOS tokens.

    If ``decode`` is set, the ids are also decoded into a ``decoded`` column in the same pass.

    A null or empty text produces no tokens, and long texts are never truncated. Rows are encoded
    independently, so null document ids and duplicate rows pass through. Other columns are ignored,
    and empty input produces empty output. When merge scores tie, the leftmost is applied first.
    """
    get_codec = _broadcast_codec(docs, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            encoded = [get_codec().encode(text) for text in decode_texts(batch["text"])]
            offsets = sizes_to_offsets([len(ids) for ids in encoded])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(offsets, np.concatenate(encoded)),
            }
            if decode:
                columns["decoded"] = [get_codec().decode(ids) for ids in encoded]
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return select_text_bytes(docs, document_id()).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string and null token ids are skipped. An out-of-vocabulary id
    raises an error.
    """
    get_codec = _broadcast_codec(encoded, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists = (
                ids.values.drop_null() if ids.is_valid else [] for ids in batch["ids"]
            )
            texts = pa.array([get_codec().decode(ids) for ids in id_lists], pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    df = encoded.select(document_id(), "ids")
    return df.mapInArrow(decode_batches, "doc_id long, text string")


class PieceCodec:
    """Encoder and decoder for individual texts. The Spark jobs cache one instance per worker."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._texts = [piece.text for piece in model.pieces]
        self._lengths = [len(text) for text in self._texts]
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        surfaces = [self._surface(piece) for piece in model.pieces]
        self._surfaces = np.array(surfaces, dtype=object)
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._byte_ids = {
            surfaces[token][0]: token
            for token, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        if any(
            character not in self._scores for text in self._scores for character in text
        ):
            raise ValueError(
                "a piece of this model holds a character that is not a piece"
            )

        # A piece can only appear in an encoding if its own text merges into that single piece.
        reachable = {
            piece.text: token
            for token, piece in enumerate(model.pieces)
            if piece.kind == NORMAL and len(self._merge(piece.text)) == 1
        }
        # The automaton runs on reversed text, so the end of a match is the start of a token.
        self._automaton = ahocorasick.Automaton()
        self._shorter = [_NO_TOKEN] * len(model.pieces)
        for text, token in reachable.items():
            self._automaton.add_word(text[::-1], token)
            for length in range(1, len(text)):
                self._shorter[token] = reachable.get(
                    text[:length], self._shorter[token]
                )
        self._automaton.make_automaton()

        self._word = _build_word_pattern(
            [text.replace(SPACE, " ").encode() for text in self._scores]
        )
        self._id_type = np.min_scalar_type(len(model.pieces))
        self._word_ids = MemoCache(self._encode_word, _WORD_CACHE_SIZE)
        # Cache of pair compatibility, indexed by left token and then right token.
        self._may_follow: list[dict[int, bool]] = [{} for _ in model.pieces]
        self._n_pairs = 0

    def encode(self, text: str) -> np.ndarray:
        """Encode a text into token ids."""
        if text and self._model.dummy_prefix:
            text = " " + text
        words = self._word.findall(text.replace(SPACE, " ").encode())
        packed = b"".join(map(self._word_ids.__getitem__, words))
        return np.frombuffer(packed, self._id_type).astype(np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids, omitting control tokens and replacing invalid UTF-8 with U+FFFD."""
        ids = np.asarray(ids, dtype=np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._texts):
            raise ValueError("an id lies outside the vocabulary")
        # Split at control tokens so that bytes on either side cannot combine into one character.
        segments = np.split(self._surfaces[ids], np.flatnonzero(self._is_control[ids]))
        text = "".join(
            b"".join(segment.tolist()).decode(errors="surrogateescape")
            for segment in segments
        )
        first_piece = next(
            (self._texts[token] for token in ids if not self._is_control[token]), ""
        )
        if self._model.dummy_prefix and first_piece.startswith(SPACE):
            text = text[1:]
        return _INVALID_BYTE_PATTERN.sub("�", text)

    def _encode_word(self, word_bytes: bytes) -> bytes:
        """Encode a word into packed token ids.

        Out-of-vocabulary characters fall back to byte tokens, and merges never cross them.
        """
        word = word_bytes.decode().replace(" ", SPACE)
        longest_matches = [_NO_TOKEN] * len(word)
        for end, token in self._automaton.iter(word[::-1]):
            if longest_matches[~end] == _NO_TOKEN:
                longest_matches[~end] = token
        longest_matches.append(_NO_TOKEN)

        ids, start = array(self._id_type.char), 0
        while start < len(word):
            end = longest_matches.index(_NO_TOKEN, start)
            ids.extend(self._backtrack(longest_matches[start : end + 1]))
            if end < len(word):
                ids.extend(self._byte_ids[byte] for byte in word[end].encode())
            start = end + 1
        return ids.tobytes()

    def _backtrack(self, longest_matches: list[int]) -> list[int]:
        """Encode a span, given the longest token at each position and a trailing ``_NO_TOKEN``."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        pair_cache = self._may_follow
        span_length = len(longest_matches) - 1
        failed_bitset = bytearray(span_length // 8 + 1)
        tokens = []
        position = 0
        token = longest_matches[0]
        while position < span_length:
            if token == _NO_TOKEN:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                previous = tokens.pop()
                position = position - lengths[previous]
                token = prefix_tokens[previous]
                continue
            end = position + lengths[token]
            is_valid = not failed_bitset[end >> 3] >> (end & 7) & 1
            if (
                is_valid
                and tokens
                and (is_valid := pair_cache[tokens[-1]].get(token)) is None
            ):
                is_valid = self._stay_apart(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                position, token = end, longest_matches[end]
            else:
                token = prefix_tokens[token]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether re-encoding a token pair leaves it unchanged, and cache the result."""
        self._n_pairs += 1
        if self._n_pairs % _PAIR_CACHE_SIZE == 0:
            for cache in self._may_follow:
                cache.clear()
        pair = [self._texts[left], self._texts[right]]
        self._may_follow[left][right] = is_compatible = (
            self._merge("".join(pair)) == pair
        )
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, highest score first and leftmost on ties."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, _NO_MERGE) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == _NO_MERGE:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    def _surface(self, piece: Piece) -> bytes:
        if piece.kind == BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        if piece.kind == UNKNOWN:
            return self._model.unknown_surface.encode()
        return b"" if piece.kind == CONTROL else piece.text.replace(SPACE, " ").encode()


def _build_word_pattern(pieces: list[bytes]) -> re.Pattern[bytes]:
    """Build the pre-tokenisation regex that splits a text into independently encodable words.

    It splits before spaces and ``_SPLIT_CHARS``, but only where no piece can span the boundary.
    """
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        return re.compile(rb"(?s).+")
    before_delimiter = re.compile(rb"(?s).(?=[%b])" % _SPLIT_CHARS)
    joining_bytes = {
        b" ",
        *(byte for piece in pieces for byte in before_delimiter.findall(piece)),
    }
    non_delimiters = rb"[^ %b]*+" % _SPLIT_CHARS
    joined_delimiter = rb"(?<=[%b])[%b]" % (
        re.escape(b"".join(sorted(joining_bytes))),
        _SPLIT_CHARS,
    )
    return re.compile(
        rb"(?: ++|[^ ])%b(?:%b%b)*" % (non_delimiters, joined_delimiter, non_delimiters)
    )


def _broadcast_codec(df: DataFrame, model_path: str) -> Callable[[], PieceCodec]:
    content = Path(model_path).read_bytes()
    # Validate on the driver so that an unsupported model fails fast instead of in every task.
    parse_model(content)
    return cache_per_worker(
        df.sparkSession, lambda model: PieceCodec(parse_model(model)), content
    )
