"""Tests that CSV parsing is independent of split size and isolates malformed records.

All files here are synthetic, and most are deliberately corrupted.
"""

import csv
import io
import math
import random
import re

import pytest
from pyspark.errors import PythonException

from fluxloom import schemas
from fluxloom.__main__ import main
from fluxloom.jobs import catalogue
from fluxloom.jobs.layout import Dataset
from fluxloom.sources.csv_records import read_records
from fluxloom.sources.manifests import list_folder
from fluxloom.sources.text_files import read_lines
from tests.builders import at

LINE_PATTERN = re.compile(r"([^\r\n]*)(?:\r\n|\r|\n|\Z)")
HEADER = "event_peaktime,note,fl_goescls\n"


def scan_record(text: str, position: int) -> tuple[int, bool]:
    """Return the end or error offset of the record at ``position``, and whether it is valid."""
    while True:
        if text.startswith('"', position):
            position += 1
            while not text.startswith('"', position) or text.startswith('""', position):
                if position == len(text):
                    return position + 1, False
                position += 2 if text[position] == '"' else 1
            position += 1
            if text[position : position + 1] not in ",\r\n":
                return position, False
        while text[position : position + 1] not in ",\r\n":
            position += 1
        if not text.startswith(",", position):
            return position, True
        position += 1


def longest_line_bytes(text: str) -> int:
    return max(len(line[0].encode()) for line in LINE_PATTERN.finditer(text))


def parse_records_sequentially(
    text: str, max_record_bytes: float = math.inf, max_line_bytes: float = math.inf
) -> list[tuple]:
    """Parse CSV text one character at a time, as a reference for the split-based reader."""
    records, start = [], 0
    while start < len(text):
        (end, is_valid), error = scan_record(text, start), None
        first_line_end = LINE_PATTERN.match(text, start).end(1)
        if is_valid and end > first_line_end:
            record = text[start : LINE_PATTERN.match(text, end).end()]
            is_valid = len(record.encode()) <= max_record_bytes
            is_valid &= longest_line_bytes(record) <= max_line_bytes
        if not is_valid:
            error = "stray_quote" if end <= first_line_end else "unclosed_quote"
            end = first_line_end
        n_lines_before = len(re.findall(r"\r\n|\r|\n", text[:start]))
        line = text[start:end]
        if longest_line_bytes(LINE_PATTERN.match(text, start)[0]) > max_line_bytes:
            line = line.encode()[:max_line_bytes].decode(errors="replace")
            error = "too_long"
        records.append((len(records), line, n_lines_before, error))
        start = LINE_PATTERN.match(text, end).end()
    return records


def write_files(directory, files: dict[str, str]) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())


def make_export_csv(notes: list[str]) -> str:
    return HEADER + "".join(
        f"{at(minute)},{note},C1.0\n" for minute, note in enumerate(notes)
    )


@pytest.mark.parametrize("split_bytes", [1, 2, 5, 16, 1000])
def test_split_reader_matches_sequential_parser(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    parts = ['"', '"', '""', ",", ',"', '",', '"\n', "\n", "\n", "\r", "\r\n", "a", "é"]
    files = {f"{n}.csv": "".join(rng.choices(parts, k=n % 40)) for n in range(200)}
    write_files(tmp_path, files)
    manifest = list_folder(spark, str(tmp_path))

    expected = sorted(
        (name, *row)
        for name, text in files.items()
        for row in parse_records_sequentially(text)
    )
    assert sorted(read_records(manifest, split_bytes).collect()) == expected
    assert {row[4] for row in expected} == {None, "stray_quote", "unclosed_quote"}
    assert any(row[2].count("\n") > 3 for row in expected)

    lines = [
        (name, *line)
        for name, text in files.items()
        for line in enumerate(text.splitlines())
    ]
    assert sorted(read_lines(manifest, split_bytes).collect()) == sorted(lines)


@pytest.mark.parametrize("split_bytes", [7, 64, 10**6])
def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, split_bytes):
    text = make_export_csv(['5" off', *["plain"] * 25, '"two\nlines"', *["plain"] * 24])
    write_files(tmp_path, {"a.csv": text})
    rows = sorted(
        read_records(list_folder(spark, str(tmp_path)), split_bytes).collect()
    )
    assert len(rows) == 1 + 51 and not any(row.damage for row in rows)
    assert list(csv.reader(row.line for row in rows)) == list(
        csv.reader(io.StringIO(text))
    )


def test_field_spans_splits_and_unclosed_quote_preserves_later_records(spark, tmp_path):
    long_note = '"' + "a line, and more\n" * 500 + '"'
    write_files(
        tmp_path, {"a.csv": make_export_csv([long_note, '"cut', *["plain"] * 500])}
    )
    rows = sorted(read_records(list_folder(spark, str(tmp_path)), 256).collect())
    assert long_note in rows[1].line
    assert [row.damage for row in rows] == [None, None, "unclosed_quote", *[None] * 500]
    assert [row.line_number for row in rows[:4]] == [0, 1, 502, 503]


@pytest.mark.parametrize(
    "split_bytes, limit", [(3, 12), (16, 20), (23, 40), (50, 15), (1000, 25)]
)
def test_max_record_bytes_is_exact_for_any_split_size(
    spark, tmp_path, split_bytes, limit
):
    rng = random.Random(split_bytes)
    # The first line leaves a quoted field open whether it starts a record or continues one.
    lines = ['5","x\n'] * 4 + ["é\n", "a,b\r\n", "\n", 'a,"b\n', 'c",d\n', 'c"\r']
    files = {f"{n}.csv": "".join(rng.choices(lines, k=n % 30)) for n in range(300)}
    write_files(tmp_path, files)

    expected = sorted(
        (name, *row)
        for name, text in files.items()
        for row in parse_records_sequentially(text, limit)
    )
    result_df = read_records(list_folder(spark, str(tmp_path)), split_bytes, limit)
    assert sorted(result_df.collect()) == expected
    assert len(expected) > sum(
        len(parse_records_sequentially(text)) for text in files.values()
    )


@pytest.mark.parametrize("split_bytes, limit", [(1, 6), (4, 9), (11, 5), (1000, 7)])
def test_max_line_bytes_is_exact_for_any_split_size(
    spark, tmp_path, split_bytes, limit
):
    rng = random.Random(split_bytes)
    parts = ['"', ",", ',"', '",', '"\n', "\n", "\r", "\r\n", "a", "é", "\0\0\0\0"]
    files = {f"{n}.csv": "".join(rng.choices(parts, k=n % 40)) for n in range(160)}
    write_files(tmp_path, files)
    manifest = list_folder(spark, str(tmp_path))

    expected = [
        (name, *row)
        for name, text in files.items()
        for row in parse_records_sequentially(text, 20, limit)
    ]
    assert sorted(read_records(manifest, split_bytes, 20, limit).collect()) == sorted(
        expected
    )
    assert {row[4] for row in expected} == {
        None,
        "stray_quote",
        "unclosed_quote",
        "too_long",
    }

    lines = [
        (
            name,
            line_number,
            line.rstrip("\r\n") if len(line.encode()) <= limit else None,
        )
        for name, text in files.items()
        for line_number, line in enumerate(text.splitlines(keepends=True))
    ]
    assert sorted(read_lines(manifest, split_bytes, limit).collect()) == sorted(lines)


@pytest.mark.parametrize("read", [read_lines, read_records])
@pytest.mark.parametrize("n_records", [1, 3])
def test_rejects_file_modified_after_listing(spark, tmp_path, read, n_records):
    write_files(tmp_path, {"a.csv": make_export_csv(["old"] * 2)})
    manifest = list_folder(spark, str(tmp_path))
    write_files(tmp_path, {"a.csv": make_export_csv(["newer"] * n_records)})
    with pytest.raises(PythonException, match="a.csv has changed since it was listed"):
        read(manifest).collect()
    assert read(list_folder(spark, str(tmp_path))).count() == 1 + n_records


def test_distant_stray_quotes_do_not_merge_records(spark, tmp_path, capsys):
    text = make_export_csv(['"two\nlines"', '"cut', *["plain"] * 500, '5"'])
    write_files(tmp_path / Dataset.EXPORTS.value, {"a.csv": text})
    argv = ["recover-exports", "--root", str(tmp_path), "--max-record-bytes", "4096"]
    assert main(argv, spark) == 0
    assert '{"records_read": 502, "records_damaged": 1}' in capsys.readouterr().out


def test_catalogue_quarantines_malformed_records_and_keeps_later_ones(spark, tmp_path):
    exports_dir = tmp_path / Dataset.EXPORTS.value
    root = str(tmp_path)
    files = {
        "a.csv": make_export_csv(['"cut', "plain", '"a"b', '"x\ny"']),
        "b.csv": f'"{make_export_csv(["x"])}',
    }
    write_files(exports_dir, files)
    report = catalogue.build_catalogue(spark, root)
    assert report.read(spark, schemas.CATALOGUE).collect() == [
        (at(1), "C1.0"),
        (at(3), "C1.0"),
    ]
    assert (report.counts["records_damaged"], report.counts["exports_unusable"]) == (
        3,
        1,
    )
    assert sorted(
        spark.read.parquet(Dataset.DAMAGED_RECORDS.under(root)).collect()
    ) == [
        ("a.csv", 1, 1, f'{at(0)},"cut,C1.0', "unclosed_quote"),
        ("a.csv", 3, 3, f'{at(2)},"a"b,C1.0', "stray_quote"),
        ("b.csv", 0, 0, f'"{HEADER.strip()}', "unclosed_quote"),
    ]

    write_files(exports_dir, dict.fromkeys(files, make_export_csv(["mended"])))
    assert catalogue.build_catalogue(spark, root).counts["records_damaged"] == 0
    assert spark.read.parquet(Dataset.DAMAGED_RECORDS.under(root)).count() == 0


def test_malformed_record_keeps_only_keys_before_parse_error(spark, tmp_path, capsys):
    text = f'fl_goescls,event_peaktime,event_id\nC1,{at(0)},"a\nM2,"{at(1)}"x,b\n\nNA,{at(2)},c\n'
    write_files(tmp_path / Dataset.EXPORTS.value, {"a.csv": text})
    assert main(["recover-exports", "--root", str(tmp_path)], spark) == 0
    assert '{"records_read": 1, "records_damaged": 2}' in capsys.readouterr().out
    recovered_df = spark.read.parquet(
        Dataset.RECOVERED_EXPORTS.under(str(tmp_path))
    ).orderBy("ord")
    assert recovered_df.select(
        "status", "fl_goescls", "event_peaktime", "event_id"
    ).collect() == [
        ("damaged", None, at(0), None),
        ("damaged", None, None, None),
        ("read", None, at(2), "c"),
    ]


def test_recover_exports_writes_nothing_without_input(spark, tmp_path):
    assert catalogue.recover_exports(spark, str(tmp_path / "root")).output is None
    assert not (tmp_path / "root").exists()
