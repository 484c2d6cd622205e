"""Command-line interface: ``python -m fluxloom JOB ...``. Each job prints its report as JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from fluxloom import queries
from fluxloom.jobs import (
    catalogue,
    clean_series,
    compaction,
    fetch,
    full_run,
    training_table,
)
from fluxloom.jobs.importing import import_table
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.report import Report, log
from fluxloom.plans.records import ExtractConfig
from fluxloom.plans.reports import DateMode
from fluxloom.plans.selection import FIRST_SAMPLE_DATE
from fluxloom.plans.training import HOUR_AHEAD, TrainingConfig
from fluxloom.session import build_session
from fluxloom.sources import netcdf
from fluxloom.sources.csv_records import MAX_RECORD_BYTES
from fluxloom.sources.sinks import write_parquet
from fluxloom.sources.tables import read_table

_DECODERS = {"classic": netcdf.read_classic, "xarray": netcdf.read_with_xarray}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and return its exit code, which is 1 if it had no input and wrote nothing."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    reports = _run(spark or build_session(f"fluxloom {args.job}"), args)
    for report in reports:
        print(json.dumps(asdict(report)))
    return 0 if reports[-1].output else 1


def _run(spark: SparkSession, args: argparse.Namespace) -> list[Report]:
    root = args.root
    match args.job:
        case "run":
            run_options = _build_run_options(args)
            reports = full_run.run_all(
                spark, args.tables, root, args.run_date, run_options
            )
            return list(reports.values())
        case "fetch-files":
            files = read_table(spark, args.tables, "sensor_files")
            sensors = read_table(spark, args.tables, "sensors")
            output_dir = Dataset.SENSOR_FILES.under(root)
            return [
                fetch.fetch_sensor_files(
                    files, sensors, args.start, args.end, output_dir
                )
            ]
        case "fetch-reports":
            lines = read_table(spark, args.tables, "report_lines")
            return [fetch.fetch_reports(lines, Dataset.REPORTS.under(root))]
        case "export-events":
            year_range = args.start_year, args.end_year
            config = ExtractConfig(
                args.run_date, *year_range, args.min_class, args.compare
            )
            records = read_table(spark, args.tables, "flare_events")
            return [fetch.export_events(records, config, root, args.name)]
        case "compact-samples":
            samples = read_table(spark, args.tables, "flux_samples")
            return [compaction.compact_samples(samples, root)]
        case "clean-series" if args.samples:
            return [clean_series.build_from_samples(spark, root, args.samples)]
        case "clean-series":
            return [clean_series.build_from_files(spark, root, _DECODERS[args.decoder])]
        case "catalogue":
            return [
                catalogue.build_catalogue(spark, root, args.verbose, args.date_mode)
            ]
        case "recover-exports":
            max_bytes = args.max_record_bytes
            return [catalogue.recover_exports(spark, root, max_record_bytes=max_bytes)]
        case "import-table":
            return [import_table(spark, args.path, root)]
        case "query":
            output_path = f"{Dataset.QUERY_RESULTS.under(root)}/{args.name}"
            n_rows = write_parquet(
                queries.discover_queries()[args.name](spark, args.tables), output_path
            )
            return [Report.wrote(args.name, output_path, {"rows_written": n_rows})]
        case _:
            return [training_table.build_training_table(spark, root, _settings(args))]


def _settings(args: argparse.Namespace) -> TrainingConfig:
    return TrainingConfig(tuple(args.windows), args.horizon, args.label_mode)


def _build_run_options(args: argparse.Namespace) -> full_run.RunOptions:
    return full_run.RunOptions(
        start_date=args.start,
        start_year=args.start_year,
        end_year=args.end_year,
        min_class=args.min_class,
        compare=args.compare,
        verbose=args.verbose,
        date_mode=args.date_mode,
        settings=_settings(args),
        decoder=_DECODERS[args.decoder],
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fluxloom", description="Build flare forecasting tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, help_text: str, reads_archive: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("--root", required=True, help="the project's folder")
        if reads_archive:
            subparser.add_argument(
                "--tables", required=True, help="the folder of archive tables"
            )
        return subparser

    run_parser = add_job(
        "run", "run or resume all jobs, from archive to training table", True
    )
    run_parser.add_argument("--run-date", type=date.fromisoformat, required=True)

    fetch_files_parser = add_job(
        "fetch-files", "land the XRS sensor files of a date range", True
    )
    fetch_files_parser.add_argument("--end", type=date.fromisoformat, required=True)
    for subparser in (fetch_files_parser, run_parser):
        subparser.add_argument(
            "--start", type=date.fromisoformat, default=FIRST_SAMPLE_DATE
        )

    add_job("fetch-reports", "land the yearly text reports", True)

    export_parser = add_job(
        "export-events", "write flare records as a CSV export", True
    )
    export_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    export_parser.add_argument("--name", default=fetch.EXPORT_NAME)
    for subparser in (export_parser, run_parser):
        subparser.add_argument(
            "--start-year", type=int, default=ExtractConfig.start_year
        )
        subparser.add_argument("--end-year", type=int)
        subparser.add_argument("--min-class", default=ExtractConfig.min_class)
        subparser.add_argument(
            "--compare", choices=["text", "magnitude"], default=ExtractConfig.compare
        )

    add_job(
        "compact-samples", "rewrite the samples as a deduplicated archive by day", True
    )

    series_parser = add_job(
        "clean-series", "build the clean series from the raw sensor files"
    )
    series_parser.add_argument(
        "--samples", help="read this table of samples instead of the files"
    )
    for subparser in (series_parser, run_parser):
        subparser.add_argument("--decoder", choices=list(_DECODERS), default="classic")

    catalogue_parser = add_job(
        "catalogue", "merge the raw reports and exports into the flare catalogue"
    )
    for subparser in (catalogue_parser, run_parser):
        subparser.add_argument(
            "--verbose", action="store_true", help="list the skipped lines"
        )
        subparser.add_argument(
            "--date-mode", choices=get_args(DateMode), default="day_of_year"
        )

    recover_parser = add_job(
        "recover-exports", "store the raw exports' sound records, and list damaged ones"
    )
    recover_parser.add_argument(
        "--max-record-bytes",
        type=int,
        default=MAX_RECORD_BYTES,
        help="a record of several lines that is longer than this counts as damaged",
    )

    import_parser = add_job(
        "import-table", "take over a clean series or a catalogue from another tool"
    )
    import_parser.add_argument("path", help="a Parquet file or folder")

    training_parser = add_job(
        "training-table", "build features and labels from the series and the catalogue"
    )
    for subparser in (training_parser, run_parser):
        subparser.add_argument("--windows", nargs="+", default=HOUR_AHEAD.windows)
        subparser.add_argument("--horizon", default=HOUR_AHEAD.horizon)
        subparser.add_argument(
            "--label-mode", choices=["aligned", "strict"], default="aligned"
        )

    subparser = add_job("query", "run a ready-made query and store its result", True)
    subparser.add_argument("name", choices=sorted(queries.discover_queries()))
    return parser


if __name__ == "__main__":
    sys.exit(main())
