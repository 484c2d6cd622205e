"""Tests for parsing and merging reports and CSV exports, on synthetic valid and malformed lines."""

from datetime import date, datetime

import pytest

from fluxloom import schemas
from fluxloom.plans import catalogue, exports, reports
from fluxloom.plans.records import ExtractConfig
from tests.builders import make_df, make_lines_df

REPORT_FILENAME = "goes-xrs-report_2015.txt"

EVENT_CASES = {
    "31777150101  0010 0020 0015 N10E20 C 21 G15": ("2015-01-10 00:15", "C"),
    "31777151231  2350 0010 0002 M1.5 G15": ("2015-05-03 00:02", "M1.5"),
    "3177799032 1200 1230 1215 X2.0 G15": ("2015-02-01 12:15", "X2.0"),
    "15 032 1200 1300 B5 G15": ("2015-02-01 13:00", "B5"),
    "\xa015\t032 1200\xa01300 B5 G15 ": ("2015-02-01 13:00", "B5"),
    "15 366 0100 0130 A1.0 G15": ("2016-01-01 01:30", "A1.0"),
    "15 000 0100 123 C1 M2": ("2014-12-31 12:03", "C1"),
    "15 -1 X9 0102U G15 M.": ("2014-12-30 01:02", "M."),
}
REJECTED_LINE_CASES = {
    "": "blank",
    "\t\xa0": "blank",
    "09 032 1200 1300 B5 G15": "not_record",
    "15 032 1200 1300 B5": "too_short",
    "3177715 0010 0020 0015 C1.0 G15": "bad_date",
    "31777xx032 0010 0020 0015 C1.0 G15": "bad_date",
    "15 9999999 1200 1300 B5 G15": "bad_date",
    f"15 {'9' * 18} 1200 1300 B5 G15": "bad_date",
    "31777150101 0010 0020 //// C1.0 G15": "bad_time",
    "31777150101 0010 0020 2400 C1.0 G15": "bad_time",
    "31777150101 0010 0020 12 C1.0 G15": "bad_time",
    "15 032 1200 1300 m1.0 C1.2.3": "no_class",
}


def test_each_report_line_yields_event_or_reject_reason(spark):
    parsed_df = reports.parse_lines(
        make_lines_df(spark, {REPORT_FILENAME: [*EVENT_CASES, *REJECTED_LINE_CASES]})
    )
    events = [
        (row.datetime, row["class"])
        for row in sorted(catalogue.select_events(parsed_df).collect())
    ]
    assert events == [
        (datetime.fromisoformat(time), flare_class)
        for time, flare_class in EVENT_CASES.values()
    ]
    assert {
        row.line: row.reason for row in catalogue.select_rejects(parsed_df).collect()
    } == REJECTED_LINE_CASES


def test_calendar_mode_only_affects_eleven_digit_dates(spark):
    dates = ["31777150101", "31777151231", "31777150229", "3177715032", "3177715032x"]
    lines_df = make_lines_df(
        spark, {REPORT_FILENAME: [f"{packed} 0 0 0000 C1 G15" for packed in dates]}
    )
    parsed = sorted(reports.parse_lines(lines_df, "calendar").collect())
    actual = [row.reason or f"{row.datetime:%m-%d}" for row in parsed]
    assert actual == ["01-01", "12-31", "bad_date", "02-01", "02-01"]
    with pytest.raises(ValueError, match="date mode"):
        reports.parse_lines(lines_df, "lunar")


def test_fetch_and_accept_filename_rules_are_independent(spark):
    expected = {
        REPORT_FILENAME: (True, 2015, True),
        "GOES-XRS-REPORT_2015.TXT": (True, 2015, False),
        "goes-xrs-report_2015_Input-YTD.txt": (True, 2015, False),
        "goes-xrs-report_latest.txt": (True, None, False),
        "desk12_20120915.txt": (False, 2012, True),
        "goes-xrs-report_2015.txt.bak": (False, 2015, False),
    }
    rows = reports.list_files(
        make_lines_df(spark, dict.fromkeys(expected, [""]))
    ).collect()
    assert {
        row.src: (row.fetched, row.file_year, row.accepted) for row in rows
    } == expected


def test_export_lines_are_parsed_with_per_file_header(spark):
    time = "2015-02-01T10:00:00"
    files = {
        "a": [
            "event_peaktime,fl_goescls",
            f"{time}, M1",
            f"{time},NA",
            time,
            "",
            "noon,C1",
        ],
        "b": ['"x,y",fl_goescls,event_peaktime', f'"1,2","C1,5",{time},surplus'],
        "c": ["event_peaktime,FL_GOESCLS", f"{time},M1"],
    }
    parsed = sorted(exports.parse_lines(make_lines_df(spark, files)).collect())
    outcomes = [row.reason or row["class"] for row in parsed]
    assert outcomes == [
        " M1",
        "incomplete",
        "incomplete",
        "bad_time",
        "C1,5",
        "missing_column",
    ]


def test_merge_keeps_highest_severity_and_prefers_report_on_ties(spark):
    reported = {"1000": "C5.0", "1100": "M1.0", "1200": "A1.0", "1300": "X1.0"}
    exported = {
        "10:00:00": "M1.0",
        "11:00:00": "M9.9",
        "12:00:00": "B9.0",
        "13:00:30": "X1.0",
        "14:00:00": "x2.0",
    }
    report = [
        f"15 032 0000 {time} {flare_class} G15"
        for time, flare_class in reported.items()
    ]
    export = [
        "event_peaktime,fl_goescls",
        *(f"2015-02-01 {t},{c}" for t, c in exported.items()),
    ]
    merged_df = catalogue.build_merged_catalogue(
        make_lines_df(spark, {REPORT_FILENAME: report}),
        make_lines_df(spark, {"a.csv": export}),
    )
    classes = [flare_class for _, flare_class in sorted(merged_df.collect())]
    assert classes == ["M1.0", "M1.0", "A1.0", "X1.0", "X1.0", "x2.0"]


@pytest.mark.parametrize(
    "compare, wanted",
    [("text", {"X2.0", "unknown"}), ("magnitude", {"X2.0", "X10.0", "M25"})],
)
def test_extract_compares_classes_as_text_or_by_magnitude(spark, compare, wanted):
    end_of_year = datetime(2020, 12, 31, 23, 59, 59, 999999)
    rows = [
        ("FL", end_of_year, flare_class)
        for flare_class in ["X2.0", "X10.0", "M25", "M9", "unknown", None]
    ]
    rows += [
        ("FL", datetime(2021, 1, 1), "X3"),
        ("fl", end_of_year, "X4"),
        ("FL", None, "X5"),
    ]
    schema = "event_type string, event_peaktime timestamp_ntz, fl_goescls string"
    records_df = make_df(spark, schema, rows)
    extract = ExtractConfig(date(2025, 1, 1), 2019, 2020, "X2.0", compare)
    assert {row.fl_goescls for row in extract.select(records_df).collect()} == wanted
    counts = {
        row.event_year: row.n_records
        for row in extract.yearly_counts(records_df).collect()
    }
    assert counts == {2019: 0, 2020: len(wanted)}


def test_conform_reorders_adds_and_drops_columns(spark):
    df = make_df(spark, "extra int, ar_noaanum int, fl_goescls string", [(1, 2, "M1")])
    conformed_df = schemas.conform(df, schemas.EVENT_EXPORT_SCHEMA)
    assert (
        conformed_df.schema.simpleString() == schemas.EVENT_EXPORT_SCHEMA.simpleString()
    )
    assert conformed_df.collect() == [(None, None, None, "M1", 2, *[None] * 6)]
