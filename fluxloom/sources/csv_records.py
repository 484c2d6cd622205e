"""A splittable CSV record reader that recovers from malformed records.

A quote opens a quoted field only at the start of a field; elsewhere in an unquoted field it is a
literal character. A quoted field may span lines, and must end with an unescaped (not doubled) quote
directly before a comma or line ending. Otherwise the record is malformed, and parsing resumes after
its first line. The same applies if the record exceeds the size limit: two stray quotes gigabytes
apart look like one field, which would absorb the records between them and exceed a task's memory.
A line over the length limit is a malformed record by itself, and no field can span it.

A task cannot tell from its split alone whether the split starts inside a quoted field, or whether a
field still open at its end will close. Two properties make this cheap to resolve:

- Whether an open field closes depends only on the next line that would not leave it open (the
  decisive line), regardless of where the record began. Each split reports its first decisive line,
  which is propagated backward to earlier splits.
- Given whether and where the field closes, each split maps its starting quote state (inside or
  outside quotes) to its ending quote state. These transitions are composed in file order.

Both steps are window functions over one row per split. A task reads at most its split plus the rest
of one valid record, even if a quote stays open to the end of a huge file.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    isnotnull,
    last,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fluxloom import schemas
from fluxloom.schemas import LONG, TEXT
from fluxloom.sources.manifests import Manifest, spread
from fluxloom.sources.text_files import (
    MAX_LINE_BYTES,
    SPLIT_BYTES,
    SplitLines,
    decode_lines,
    slice_byte_ranges,
    plan_file_splits,
    preceding_splits_window,
    open_splits,
)

RECORD_SCHEMA = schemas.build_schema(
    {"src": TEXT, "ord": LONG, "line": TEXT, "line_number": LONG, "damage": TEXT}
)
MAX_RECORD_BYTES = 64 * 1024 * 1024

# Line statuses: ends the record, leaves a quoted field open, has invalid quoting, or is too long to
# parse. ``_PARSE_ERRORS`` gives the error for each status when the line forms a record by itself.
_ENDS, _OPEN, _BREAKS, _OVERLONG = range(4)
_PARSE_ERRORS = (None, "unclosed_quote", "stray_quote", "too_long")
_EXCERPT_BYTES = 1024

_QUOTED_TEXT_PATTERN = '(?:[^"]|"")*'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^",][^,]*|)'
# Pattern pairs (ends the record, leaves it open) for first lines and for continuation lines.
_FIRST_LINE_PATTERNS = (
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*[\r\n]*",
    f'(?:{_FIELD_PATTERN},)*"{_QUOTED_TEXT_PATTERN}',
)
_CONTINUATION_LINE_PATTERNS = (
    rf'{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*[\r\n]*',
    f'{_QUOTED_TEXT_PATTERN}(?:",(?:{_FIELD_PATTERN},)*"{_QUOTED_TEXT_PATTERN})?',
)

_SUMMARY_SCHEMA = (
    "n_lines long, decisive struct<closes: boolean, end: bigint>, "
    "outcomes array<struct<ends_inside: int, n_records: bigint>>, "
    "openers array<struct<start: bigint, n_lines_after: bigint>>"
)


def read_records(
    files: Manifest,
    split_bytes: int = SPLIT_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
    max_line_bytes: int = MAX_LINE_BYTES,
) -> DataFrame:
    """Read CSV files into ``RECORD_SCHEMA`` rows, including headers and blank lines.

    The result does not depend on ``split_bytes``. ``ord`` and ``line_number`` are the zero-based
    record and line indexes within ``src``. ``line`` holds the full record, quotes included, or the
    first line of a malformed record. For a malformed record, ``damage`` is ``stray_quote`` if that
    line has invalid quoting, or ``unclosed_quote`` if it leaves a field open and no later line
    completes the record within ``max_record_bytes`` (including line endings). This limit never
    drops lines: the following lines are parsed as new records.

    A line longer than ``max_line_bytes`` (including its line ending) is flagged ``too_long``. Its
    ``line`` is truncated to the first kilobyte, enough to identify the record and request it again.
    """
    whole_files, file_splits = plan_file_splits(files, split_bytes)
    schema = StructType.fromDDL(f"{file_splits.schema.toDDL()}, {_SUMMARY_SCHEMA}")
    options = dict(
        uri=files.uri, max_record_bytes=max_record_bytes, max_line_bytes=max_line_bytes
    )
    summarize = partial(_summarize_splits, schema=to_arrow_schema(schema), **options)
    resolved_splits = _resolve_split_boundaries(
        spread(file_splits).mapInArrow(summarize, schema), max_record_bytes
    )
    whole_file_splits = whole_files.withColumns(
        {"first_record": col("first_line"), "starts_inside": lit(False)}
    )
    splits = whole_file_splits.unionByName(resolved_splits, allowMissingColumns=True)
    return spread(splits).mapInArrow(partial(_read_records, **options), RECORD_SCHEMA)


def _resolve_split_boundaries(summaries: DataFrame, max_record_bytes: int) -> DataFrame:
    """Derive each split's parsing context from the other splits of the same file.

    The context is whether the split ``starts_inside`` a quoted field, its first line and record
    numbers, and ``closed_at``, the end offset of the line that would complete an open record.
    """

    def sum_preceding(value: Column) -> Column:
        return zeroifnull(F.sum(value).over(preceding_splits_window()))

    def select_outcome(starts_inside: Column | int) -> Column:
        if_unclosed, if_closed = (
            get("outcomes", offset + starts_inside) for offset in (0, 2)
        )
        openers_in_range = F.filter(
            "openers",
            lambda opener: col("closed_at") - opener.start <= max_record_bytes,
        )
        # The first opening line within the size limit starts a record spanning the rest of the split.
        n_records = if_unclosed["n_records"] - get(openers_in_range, 0)["n_lines_after"]
        if_some_in_range = struct(
            lit(1).alias("ends_inside"), n_records.alias("n_records")
        )
        all_in_range = isnotnull("closed_at") & (
            size(openers_in_range) == size("openers")
        )
        fallback = when(size(openers_in_range) > 0, if_some_in_range).otherwise(
            if_unclosed
        )
        return when(all_in_range, if_closed).otherwise(fallback)

    following_splits_window = (
        Window.partitionBy("path")
        .orderBy(desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_decisive = last("decisive", ignorenulls=True).over(following_splits_window)
    # As in ``_QuoteTransitions.follow``, the state is the parity of the flips since the last reset.
    flips = select_outcome(0)["ends_inside"]
    resets_state = flips == select_outcome(1)["ends_inside"]
    n_flips_at_reset = zeroifnull(
        F.max(when(resets_state, col("n_flips"))).over(preceding_splits_window())
    )
    n_records = select_outcome(col("starts_inside").cast("int"))["n_records"]
    return (
        summaries.withColumn(
            "closed_at", when(next_decisive["closes"], next_decisive["end"])
        )
        .withColumn("n_flips", sum_preceding(flips))
        .withColumn("starts_inside", (col("n_flips") - n_flips_at_reset) % 2 == 1)
        .withColumns(
            {
                "first_record": col("first_line") + sum_preceding(n_records),
                "first_line": col("first_line") + sum_preceding(col("n_lines")),
            }
        )
        .drop("n_lines", "decisive", "outcomes", "openers", "n_flips")
    )


class _QuoteTransitions:
    """The status of each line in a split, parsed both as a first line and as a continuation."""

    def __init__(self, lines: SplitLines, max_record_bytes: int):
        self.bounds = lines.offset + lines.bounds
        self._max_record_bytes = max_record_bytes
        raw_lines = slice_byte_ranges(lines.content, lines.bounds)
        has_quote = np.asarray(pc.match_substring(raw_lines, '"')) & ~lines.is_overlong
        self.as_first = np.full(len(lines), _ENDS)
        self.as_later = np.full(len(lines), _OPEN)
        self.as_first[has_quote] = _classify_lines(
            raw_lines.filter(has_quote), _FIRST_LINE_PATTERNS
        )
        self.as_later[has_quote] = _classify_lines(
            raw_lines.filter(has_quote), _CONTINUATION_LINE_PATTERNS
        )
        self.as_first[lines.is_overlong] = self.as_later[lines.is_overlong] = _OVERLONG
        self.decisive = np.flatnonzero(self.as_later != _OPEN)

    def openers(self) -> np.ndarray:
        """Return the indices of lines that would open a record left unresolved by this split."""
        line_indices = np.flatnonzero(self.as_first == _OPEN)
        return line_indices[line_indices >= self.decisive.max(initial=0)]

    def follow(self, closed_at: int | None, starts_inside: bool) -> np.ndarray:
        """Return whether a valid record is open before each line and after the last line.

        Each line preserves the state, flips it, or resets it to a fixed value. The state is
        therefore the parity of the flips since the last reset.
        """
        next_decisive = self.decisive.searchsorted(
            np.arange(len(self.as_first)), "right"
        )
        closes = np.append(
            self.as_later[self.decisive] == _ENDS, closed_at is not None
        )[next_decisive]
        end_offsets = np.append(self.bounds[self.decisive + 1], closed_at or 0)[
            next_decisive
        ]
        is_in_range = end_offsets - self.bounds[:-1] <= self._max_record_bytes
        flips = np.append(
            starts_inside, closes & is_in_range & (self.as_first == _OPEN)
        )
        resets_state = flips == np.append(
            starts_inside, closes & (self.as_later == _OPEN)
        )
        n_flips = np.cumsum(flips)
        return (
            n_flips - np.maximum.accumulate((n_flips - flips) * resets_state)
        ) % 2 == 1


def _classify_lines(lines: pa.Array, patterns: tuple[str, str]) -> np.ndarray:
    matches = [
        np.asarray(pc.match_substring_regex(lines, rf"\A{regex}\z"))
        for regex in patterns
    ]
    return np.select(matches, [_ENDS, _OPEN], _BREAKS)


def _summarize_splits(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    max_record_bytes: int,
    max_line_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for split, stream in open_splits(batches, uri):
        lines = SplitLines(split, stream, max_line_bytes)
        transitions = _QuoteTransitions(lines, max_record_bytes)
        openers = [
            (transitions.bounds[i], len(lines) - 1 - i) for i in transitions.openers()
        ]
        summary = {"n_lines": len(lines), "outcomes": [], "openers": openers}
        # An open record either never closes or closes at offset 0, which is in range for any line.
        for scenario in product((None, 0), (False, True)):
            in_quotes = transitions.follow(*scenario)
            summary["outcomes"].append(
                (int(in_quotes[-1]), np.count_nonzero(~in_quotes[:-1]))
            )
        if len(transitions.decisive):
            first_decisive = transitions.decisive[0]
            closes = bool(transitions.as_later[first_decisive] == _ENDS)
            summary["decisive"] = (closes, transitions.bounds[first_decisive + 1])
        yield pa.RecordBatch.from_pylist([split | summary], schema)


def _read_records(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    max_record_bytes: int,
    max_line_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for split, stream in open_splits(batches, uri):
        lines = SplitLines(split, stream, max_line_bytes)
        transitions = _QuoteTransitions(lines, max_record_bytes)
        in_quotes = transitions.follow(split["closed_at"], split["starts_inside"])
        record_starts = np.flatnonzero(~in_quotes[:-1])
        if not len(record_starts):
            continue
        content = lines.content
        end_offset = lines.offset + len(lines.content)
        if in_quotes[-1]:
            content += stream.read_at(split["closed_at"] - end_offset, end_offset)
        raw_records = slice_byte_ranges(
            content, np.append(lines.bounds[record_starts], len(content))
        )
        if lines.is_overlong.any():
            excerpts = pc.binary_slice(
                raw_records, 0, min(_EXCERPT_BYTES, max_line_bytes)
            )
            raw_records = pc.if_else(
                lines.is_overlong[record_starts], excerpts, raw_records
            )
        statuses = np.where(
            in_quotes[record_starts + 1], _ENDS, transitions.as_first[record_starts]
        )
        yield pa.record_batch(
            {
                "src": pa.repeat(split["src"], len(record_starts)),
                "ord": split["first_record"] + np.arange(len(record_starts)),
                "line": decode_lines(raw_records),
                "line_number": split["first_line"] + record_starts,
                "damage": pa.array(_PARSE_ERRORS).take(statuses),
            }
        )
