"""Encode texts with ``tokenizers``, using a cache so that most words are tokenized only once."""

import re
from array import array
from collections.abc import Callable
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_MAX_CACHE_BYTES = 48 << 20
_MAX_CHUNKS = 64
_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{re.escape(punctuation)}]*$"
_STEM_PATTERN = f"^[{_LETTERS.lower()}]+$"
_PROBE_TEXT = (
    f"Is it   a\tTest?\n{_LETTERS}, or {_LETTERS.title()}{punctuation}".encode()
)


class TextEncoder:
    """Encoder that tokenizes whole texts and packs the ids in the smallest usable ``id_type``."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.min_scalar_type(self.n_ids - 1)

    def __call__(self, text: bytes) -> bytes:
        return self.encode_all(pa.array([text], pa.binary()))[0]

    def encode_all(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the packed token ids of each text."""
        return [self._encode_whole(text) for text in texts.to_pylist()]

    def _encode_whole(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return array(self.id_type.char, ids).tobytes()


class WordEncoder(TextEncoder):
    """Encoder that produces the same ids as ``TextEncoder`` using a word-level cache.

    The tokenizer must ignore case and whitespace, and split off punctuation.

    Arrow splits each batch into words, then splits each distinct Latin-letter word into a lowercase
    stem and trailing punctuation. Only cache misses are processed in Python. Stems go directly to
    the model, skipping normalization and pre-tokenization, which are most of the tokenizer's cost.
    """

    def __init__(self, tokenizer_json: bytes, max_cache_bytes: int = _MAX_CACHE_BYTES):
        super().__init__(tokenizer_json)
        self._ids_of = _ArrayCache(self._encode_parts, max_cache_bytes)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._model = self._tokenizer.model
        self._spelling = {
            ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0] for char in _LETTERS
        }
        if self(_PROBE_TEXT) != self._encode_whole(_PROBE_TEXT):
            raise ValueError("this tokenizer cannot encode word by word")

    def encode_all(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the packed token ids of each text. Batches of a few megabytes are fastest."""
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        plain_words = pc.if_else(is_plain, words.dictionary, "")
        stems = pc.utf8_lower(pc.ascii_rtrim(plain_words, punctuation))
        bases = pc.if_else(is_plain, stems, words.dictionary)
        suffixes = pc.utf8_ltrim(plain_words, _LETTERS)

        ids = self._ids_of(pa.concat_arrays([bases, suffixes]))
        ids_per_word = pc.binary_join_element_wise(
            ids[: len(bases)], ids[len(bases) :], b""
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids_per_word.take(words.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _encode_parts(self, parts: pa.StringArray) -> list[bytes]:
        stem_mask = pc.match_substring_regex(parts, _STEM_PATTERN).to_numpy(
            zero_copy_only=False
        )
        raw_parts = parts.view(pa.binary()).to_numpy(zero_copy_only=False)
        return [
            self._encode_stem(part) if is_stem else self._encode_whole(part)
            for part, is_stem in zip(raw_parts, stem_mask)
        ]

    def _encode_stem(self, stem: bytes) -> bytes:
        pre_tokenized = (
            stem.decode() if stem.isascii() else stem.decode().translate(self._spelling)
        )
        ids = [token.id for token in self._model.tokenize(pre_tokenized)]
        return array(self.id_type.char, ids).tobytes()


class _ArrayCache:
    """Vectorized memoization cache for string keys, cleared when it exceeds ``max_bytes``.

    Each call scans the cache once against its few distinct keys. The scan reads memory
    sequentially, whereas nearly every lookup in a large dictionary causes a CPU cache miss.
    """

    def __init__(
        self, compute: Callable[[pa.StringArray], list[bytes]], max_bytes: int
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"argument": pa.string(), "result": pa.binary()}
        ).empty_table()

    def __call__(self, keys: pa.StringArray) -> pa.BinaryArray:
        encoded = keys.dictionary_encode()
        positions = pc.index_in(self._known["argument"], encoded.dictionary)
        hit_indices = positions.drop_null()
        cached_results = self._known["result"].filter(positions.is_valid())
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[hit_indices.to_numpy()] = np.arange(len(hit_indices))

        missing_keys = encoded.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(hit_indices) + np.arange(
            len(missing_keys)
        )
        new_results = pa.array(self._compute(missing_keys), pa.binary())
        self._remember(pa.table([missing_keys, new_results], schema=self._known.schema))
        results = pa.concat_arrays([*cached_results.chunks, new_results])
        return results.take(result_indices[encoded.indices.to_numpy()])

    def _remember(self, entries: pa.Table) -> None:
        self._known = pa.concat_tables([self._known, entries])
        if self._known.nbytes > self._max_bytes:
            self._known = entries.schema.empty_table()
        elif self._known["argument"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
