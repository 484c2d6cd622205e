"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its exact inverse.

A text is split at two unit boundaries into a prefix, a middle and a suffix, and the middle moves to
the end so that a left-to-right model learns to infill. All choices derive from a hash of the seed
and the document id, so reruns and task retries are deterministic, and no shuffle is needed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, struct, substring_index, when
from pyspark.sql.types import StructType

from fluxloom.llm.corpus import (
    seeded_hashes,
    select_text_bytes,
    unpack_rows,
    text_or_empty,
)
from fluxloom.llm.skip_list import find_offsets
from fluxloom.llm.tasks import sizes_to_offsets, slice_batches, decode_texts

# Patterns for units larger than a code point: a word with its leading whitespace, and a whole line.
WORD_UNIT_PATTERN = r"\s*\S+|\s+"
LINE_UNIT_PATTERN = r"[^\n]+\n?"

_FIM_SCHEMA = (
    "form string, n_units long, prefix_chars long, middle_chars long, text string"
)


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for splitting and rearranging texts.

    Attributes:
        percent: Percentage of documents to transform. The rest stay ``plain``.
        spm_percent: Percentage of transformed documents that use ``spm`` order (suffix, prefix,
            middle) rather than ``psm``.
        seed: Seed for the split points and forms. Change it to resample, e.g. for another epoch.
        unit: Regex for indivisible units, matched from left to right. Each unmatched code point is
            its own unit. If ``None``, every code point is a unit.
        sentinels: Tokens that mark the start of the prefix, the suffix and the middle.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    unit: str | None = None
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        is_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if is_nested or any(
            b.startswith(a[n:]) for a, b in pairs for n in range(1, len(a))
        ):
            raise ValueError(
                "sentinels that contain or overlap each other cannot be told apart"
            )

    def unit_lengths(self, text: str) -> np.ndarray:
        """Return the length of each unit of ``text``, in code points."""
        if self.unit is None:
            return np.ones(len(text), np.uint8)
        matches = re.finditer(f"(?:{self.unit})|(?s:.)", text)
        lengths = np.fromiter(
            (match.end() - match.start() for match in matches), np.int64
        )
        return lengths[lengths > 0]

    def rearrange(self, text: str, form: str, start: int, end: int) -> str:
        """Rearrange ``text`` into ``form``, using ``text[start:end]`` as the middle."""
        if form == "plain":
            return text
        fim_prefix, fim_suffix, fim_middle = self.sentinels
        context = [fim_prefix + text[:start], fim_suffix + text[end:]]
        return "".join(
            [
                *(context if form == "psm" else context[::-1]),
                fim_middle,
                text[start:end],
            ]
        )


def fill_in_middle(
    docs: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to ``text``, adding columns for the chosen ``form`` and the segment sizes.

    ``n_units`` counts the units of the original. ``prefix_chars`` and ``middle_chars`` are in code
    points, and null for the ``plain`` form. Any segment may be empty; equal split points give an
    empty middle.

    Texts that are empty or contain a sentinel stay plain. Null text becomes empty, and invalid
    UTF-8 becomes U+FFFD. Long texts are not chunked. Rows with the same id, including null, share
    their hashes, so duplicate rows produce identical output. Other columns pass through, unless
    they share a name with one of the four added columns. Empty input produces empty output.
    """
    first_split_hash, second_split_hash, rate_hash, order_hash = seeded_hashes(
        infilling.seed, 4
    )
    is_plain = (text_or_empty() == "") | (rate_hash % 100 >= infilling.percent)
    for sentinel in infilling.sentinels:
        is_plain |= text_or_empty().contains(sentinel)
    form = when(is_plain, "plain").when(order_hash % 100 < infilling.spm_percent, "spm")
    texts = select_text_bytes(
        docs,
        struct("*").withField("text", lit("")).alias("row"),
        form.otherwise("psm").alias("form"),
        array(first_split_hash, second_split_hash).alias("draws"),
    )
    schema = StructType([texts.schema["row"], *StructType.fromDDL(_FIM_SCHEMA)])
    rearranged = texts.mapInArrow(partial(_apply_fim, infilling=infilling), schema)
    return unpack_rows(rearranged, **{name: col(name) for name in schema.names[1:]})


def restore_text(infilling: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text using only the transformed ``text`` and its ``form``."""
    fim_prefix, fim_suffix, fim_middle = infilling.sentinels
    context = substring_index("text", fim_middle, 1)

    def extract(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(context, start_token, -1), end_token, 1)

    parts = (
        extract(fim_prefix, fim_suffix),
        substring_index("text", fim_middle, -1),
        extract(fim_suffix, fim_prefix),
    )
    return when(col("form") == "plain", col("text")).otherwise(concat(*parts))


def _apply_fim(
    batches: Iterator[pa.RecordBatch], infilling: InfillingConfig
) -> Iterator[pa.RecordBatch]:
    """Apply FIM, using one skip list per batch slice to find each text's start and split points."""
    for batch in slice_batches(batches, "text"):
        texts, forms = decode_texts(batch["text"]), batch["form"].to_pylist()
        lengths = [infilling.unit_lengths(text) for text in texts]
        n_units = np.array([len(unit_lengths) for unit_lengths in lengths])
        split_hashes = batch["draws"].flatten().to_numpy().reshape(-1, 2)
        split_points = np.sort(split_hashes % (n_units[:, None] + 1)).T
        ranks = sizes_to_offsets(n_units)[:-1] + np.stack(
            [np.zeros_like(n_units), *split_points]
        )
        offsets = find_offsets(np.concatenate(lengths), ranks.ravel()).reshape(
            ranks.shape
        )

        starts, ends = offsets[1:] - offsets[0]
        is_plain = np.array(forms) == "plain"
        outputs = map(infilling.rearrange, texts, forms, starts.tolist(), ends.tolist())
        yield pa.record_batch(
            {
                "row": batch["row"],
                "form": batch["form"],
                "n_units": n_units,
                "prefix_chars": pa.array(starts, mask=is_plain),
                "middle_chars": pa.array(ends - starts, mask=is_plain),
                "text": pa.array(outputs, pa.string()),
            }
        )
