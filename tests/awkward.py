"""Generate a small archive of mostly edge cases. All data, including corrupt text, is synthetic."""

import random
from datetime import datetime, timedelta

from tests.builders import DAY, at

# Sample bursts cluster around these minute offsets: the DST gap, midnights, two month boundaries
# and a year boundary.
_BURST_MINUTES = (150, DAY, 2 * DAY, 3 * DAY, 4 * DAY, 22 * DAY, 52 * DAY, -69 * DAY)
_EDGE_CASE_FLUX_VALUES = (
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -3e-9,
    1e-12,
    1e-10,
)
_FLARE_CLASSES = (
    *(
        "A1.0",
        "B9.0",
        "C1.0",
        "C5.5",
        "M1.0",
        "M9.9",
        "M10",
        "M25.0",
        "X1.0",
        "X2",
        "X10.0",
    ),
    *(
        "C",
        "X",
        "A0.0",
        "B10",
        "x2.0",
        " C2.0",
        "C1,5",
        "М1.0",
        "unknown",
        "X2.",
        "X2.0 ",
    ),
)


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the archive's rows, keyed by table name."""
    rng = random.Random(seed)
    return {
        "sensors": [(1, "a", "XRS"), (2, "a", "xrs"), (3, "b", None), (4, "b", "XRS")],
        "flux_samples": _random_samples(rng) + _edge_case_samples(),
        "report_lines": _random_report_lines(rng),
        "event_csv_lines": _random_export_lines(rng),
        "flare_events": _random_event_records(rng),
    }


def _random_samples(rng: random.Random) -> list[tuple]:
    rows = []
    for file_index in range(70):
        sensor = rng.randint(1, 3)
        second = 60 * (rng.choice(_BURST_MINUTES) + rng.randint(-70, 40))
        name = f"{rng.choice('aBé𝒜ｚ')}{file_index}.nc"
        arrival = at(
            rng.choice([100, 300, 1000, DAY + 10, 30 * DAY, 140 * DAY]), second
        )
        log_flux = rng.uniform(-6.5, -4)
        cadence = rng.choice([20, 60, 60, 30.5])
        all_missing = rng.random() < 0.12
        for position in range(rng.choice([1, 2, 15, 45])):
            second += cadence * rng.choice([1] * 12 + [0, -1, 7, 13])
            log_flux += rng.gauss(0.01, 0.1)
            flux = (
                rng.choice(_EDGE_CASE_FLUX_VALUES)
                if rng.random() < 0.1
                else 10**log_flux
            )
            time = None if rng.random() < 0.02 else at(0, second)
            row = (sensor, name, position, time, None if all_missing else flux, arrival)
            rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _edge_case_samples() -> list[tuple]:
    month_end = 22 * DAY
    files = [
        # A high-flux interval that crosses a month boundary and is split by a reissued file.
        (
            4,
            "spell.nc",
            month_end + 30,
            {month_end + m: 2e-4 + m * 1e-5 for m in range(-9, 9)},
        ),
        (4, "reissue.nc", month_end + 900, {month_end - 1: None}),
        # The series starts and ends with missing samples, weeks away from any valid value.
        (4, "first.nc", 90 * DAY, {-71 * DAY: None}),
        (4, "last.nc", 54 * DAY, {54 * DAY: float("nan")}),
        (5, "never.nc", 20, {3: None, 9: None}),
        (6, "alone.nc", 10 * DAY, {10 * DAY - 1: 1e-5}),
        (7, "stuck.nc", 12 * DAY, {12 * DAY - m: 2.0**-20 for m in range(40)}),
        (7, "from_the_future.nc", 0, {40 * DAY: 3e-6, 40 * DAY + 1: 4e-6}),
    ]
    return [
        (sensor, name, position, at(minute), flux, at(arrival))
        for sensor, name, arrival, samples in files
        for position, (minute, flux) in enumerate(samples.items())
    ]


def _random_peak_time(rng: random.Random) -> datetime:
    if rng.random() < 0.1:
        return at(rng.randint(-90 * DAY, 90 * DAY))
    return at(
        rng.choice(_BURST_MINUTES) + rng.randint(-90, 110),
        rng.choice([0, 0, 1e-6, 30, 59.5]),
    )


def _random_arrival_time(rng: random.Random) -> datetime:
    return at(rng.randint(-70, 150) * DAY)


def _build_line_rows(rng: random.Random, files: dict[str, list[str]]) -> list[tuple]:
    arrivals = {name: _random_arrival_time(rng) for name in files}
    return [
        (name, line_number, line, arrivals[name])
        for name, lines in files.items()
        for line_number, line in enumerate(lines)
    ]


def _random_report_lines(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        peak = _random_peak_time(rng)
        dates = [f"31777{peak:%y%j} 0000", f"{peak:%y %j}", f"31777{peak:%y%m%d} 0000"]
        edge_case_dates = [
            "24 -3",
            "24 +70",
            "24 9999999",
            "04 070",
            "31777xx070 0",
            "31777240230 0",
        ]
        tokens = [
            rng.choice(dates * 8 + edge_case_dates),
            "0000",
            rng.choice(
                [f"{peak:%H%M}"] * 20 + ["2400", "1260", "123", "12", "////", "0102U"]
            ),
            rng.choice(["N10E20", "", "SF"]),
            rng.choice(_FLARE_CLASSES),
            rng.choice(["G15", "G15", "M2", ""]),
        ]
        return rng.choice([" ", "\t", "\xa0", "   "]).join(tokens)

    names = [
        *(
            f"goes-xrs-report_2024_{tag}.txt"
            for tag in ("a", "B", "c 100%+[1]", "SELDADS")
        ),
        *(
            "goes-xrs-report_2023.txt",
            "GOES-XRS-REPORT_2024.TXT",
            "goes-xrs-report_.txt",
        ),
        "list_20240301.txt",
    ]
    files = {
        name: ["", " \t", "# note", *(generate_line() for _ in range(30)), ""]
        for name in names
    }
    return _build_line_rows(rng, files)


def _random_export_lines(rng: random.Random) -> list[tuple]:
    def generate_field(column: str) -> str:
        if column.endswith("time"):
            edge_case_times = [
                "2024-02-30 00:00:00",
                "2024-03-10",
                "2024-03-10T24:00:00",
                "NA",
            ]
            return rng.choice(
                [_random_peak_time(rng).isoformat(rng.choice("T "))] * 20
                + edge_case_times
            )
        if column == "fl_goescls":
            return rng.choice([*_FLARE_CLASSES, "", "None"])
        return rng.choice(
            ["12", "12.0", "-1.5e2", ".5", " 3", "1e999", "NaN", 'say "a, b"', ""]
        )

    def quote_field(value: str) -> str:
        return '"' + value.replace('"', '""') + '"' if set(value) & set(',"') else value

    def generate_lines(header: list[str], n_records: int) -> list[str]:
        records = [
            [*map(generate_field, header), "surplus"][
                : len(header) + rng.choice([0] * 8 + [1, -1])
            ]
            for _ in range(n_records)
        ]
        trailing_rows = [[], header] if records else []
        return [
            ",".join(map(quote_field, fields))
            for fields in [header, *records, *trailing_rows]
        ]

    files = {
        "plain.csv": generate_lines(
            ["event_peaktime", "fl_goescls", "ar_noaanum", "event_coord1"], 80
        ),
        "Other order.txt": generate_lines(
            ["a,b", "event_id", "fl_goescls", "event_peaktime"], 80
        ),
        "capitals.csv": generate_lines(
            ["EVENT_PEAKTIME", "fl_goescls", "event_endtime"], 5
        ),
        "header_only.csv": generate_lines(["event_peaktime", "fl_goescls"], 0),
    }
    return _build_line_rows(rng, files)


def _random_event_records(rng: random.Random) -> list[tuple]:
    microsecond = timedelta.resolution
    bounds = [datetime(2018, 1, 1), datetime(2025, 7, 27)]
    peaks = [*bounds, *(bound - microsecond for bound in bounds), *[at(DAY)] * 20]
    peaks += [_random_peak_time(rng) for _ in range(250)]
    rows = []
    for record_id, peak in zip(rng.sample(range(-50, 1000), len(peaks)), peaks):
        duration = timedelta(minutes=rng.choice([0, 0.2, 9, 40, -5, 700, 100 * DAY]))
        times = [
            None if rng.random() < 0.05 else peak + k * duration for k in (-0.5, 0, 1)
        ]
        rows.append(
            (
                record_id,
                rng.choice([None, "", *(f"e{rng.randint(0, 300)}" for _ in range(20))]),
                rng.choice(["FL"] * 20 + ["AR", "fl", "FL ", None]),
                *times,
                rng.choice([*_FLARE_CLASSES, "", None]),
                rng.choice([None, 0, -1, 7, 7, 8]),
                rng.choice([None, 1.5, float("nan")]),
                0.0,
                rng.choice([None, "", 'XRS, "spare"']),
                at(rng.randint(-3, 6) * 20 * DAY),
            )
        )
    return rows
