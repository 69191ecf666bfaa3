"""Travel-demand analytics and forecasting on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from demandgrid.models import grids, scoring
from demandgrid.models.examples import NoTrainingRows
from demandgrid.models.package import ModelPackage
from demandgrid.models.training import train
from demandgrid.plans.catalog import JOBS
from demandgrid.schema import INPUT_COLUMNS, TABLE_SCHEMAS
from demandgrid.session import build_session
from demandgrid.sources import csv_files
from demandgrid.sources.tables import create_local_dataframe, write_table
from demandgrid.streaming import errors, feeds, readings, requests
from demandgrid.streaming.deliveries import DeliveryLoader

_LAYOUTS = {"labelled": csv_files.LABELLED_LAYOUT, "scoring": csv_files.SCORING_LAYOUT}

# The streaming jobs that need nothing but one stream, and the table whose rows that stream has.
_PLAIN_STREAMS = {
    "history": (readings.ObservationStore, "observations"),
    "hourly": (readings.HourlyDemand, "observations"),
    "encoding": (readings.LocationEncoding, "observations"),
    "latest": (readings.LatestCellDemand, "observations"),
    "windows": (requests.RequestWindows, "scenario_requests"),
}


class UsageError(ValueError):
    """The options do not fit together."""


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into a typed table and quarantine the bad lines."""
    lines = csv_files.read_lines(spark, args.input)
    rows = csv_files.ingest(lines, _LAYOUTS[args.kind], args.output)
    print(f"Accepted {rows.count()} rows into {args.output}")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune four model families on labelled readings and save the best as OUTPUT/package."""
    labelled = csv_files.read_input(
        spark, args.input, csv_files.LABELLED_LAYOUT, args.output
    )
    train(labelled, grids.GRIDS[args.grid], args.output, args.trial).show(
        truncate=False
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast unlabelled readings with a saved package and write the submission CSV."""
    package = ModelPackage.load(spark, args.package)
    rows = csv_files.read_input(
        spark, args.input, csv_files.SCORING_LAYOUT, args.output
    )
    if "file_id" in rows.columns:
        files = csv_files.read_lines(spark, args.input) if args.per_file else None
        scoring.score_and_write_submissions(package, rows, args.output, files).show(5)
    elif args.per_file:
        raise UsageError("--per-file needs CSV input")
    else:
        scoring.submit(package, rows, args.output).show(5)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer one what-if question: by the saved model, or by the fixed rule without one."""
    request = create_local_dataframe(
        spark,
        [[0, *(getattr(args, name) for name in INPUT_COLUMNS)]],
        TABLE_SCHEMAS["scoring_rows"],
    )
    scoring.Predictor(spark, args.package).answer(request).select(
        *scoring.PREDICTION_COLUMNS
    ).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the files that land in a folder."""

    def landing(folder: str, table: str):
        return feeds.read_parquet_stream(
            spark, folder, TABLE_SCHEMAS[table], args.files_per_batch
        )

    if args.job == "deliveries":
        job = DeliveryLoader.for_folder(spark, args.output, args.input)
        stream = feeds.stream_file_paths(spark, args.input, args.files_per_batch)
    elif args.job == "answers":
        job = requests.ScenarioForecasts(spark, args.output, args.package)
        stream = landing(args.input, "scenario_requests")
    elif args.job == "errors":
        if not args.forecasts:
            raise UsageError("The job 'errors' needs --forecasts")
        job = errors.ForecastErrors(spark, args.output)
        handed_in = landing(args.forecasts, "outside_forecasts")
        stream = errors.union_forecasts_and_actuals(
            handed_in, landing(args.input, "observations")
        )
    else:
        kind, table = _PLAIN_STREAMS[args.job]
        job = kind(spark, args.output)
        stream = landing(args.input, table)

    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream).show()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a folder of tables."""
    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    options = {"output_dir": args.output} if "output_dir" in accepted else {}
    for name in ("package", "day"):
        if (value := getattr(args, name)) is not None:
            if name not in accepted:
                raise UsageError(f"The job '{args.job}' does not use a {name}")
            options[name] = value
    result = job(spark, args.data, **options)
    if args.output and "output_dir" not in accepted:
        result = write_table(result, args.output, args.job)
    result.show(truncate=40)


def _format_job_list() -> str:
    return "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandgrid", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, reads: str | None = None) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__.lstrip("_"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(action=action)
        if reads:
            options.add_argument("--input", required=True, help=reads)
            options.add_argument(
                "--output", required=True, help="folder for the results"
            )
        return options

    options = command(_ingest, "a CSV file, or a folder of them")
    options.add_argument("kind", choices=_LAYOUTS)

    options = command(_train, "CSV files or a Parquet table")
    options.add_argument("--grid", choices=grids.GRIDS, default="small")
    options.add_argument(
        "--trial", action="store_true", help="use only small samples of the rows"
    )

    options = command(_score, "CSV files or a Parquet table")
    options.add_argument(
        "--package", required=True, help="the package that training saved"
    )
    options.add_argument(
        "--per-file", action="store_true", help="one submission per CSV file"
    )

    options = command(_ask)
    options.add_argument("--package", help="the package that training saved")
    for name in INPUT_COLUMNS:
        kind = {"day_no": int, "lanes": int, "temperature": float}.get(name, str)
        options.add_argument(f"--{name.replace('_', '-')}", type=kind)

    options = command(_stream, "the landing folder: CSV for 'deliveries', else Parquet")
    options.add_argument(
        "job", choices=["deliveries", "answers", "errors", *_PLAIN_STREAMS]
    )
    options.add_argument(
        "--package", help="for 'answers': the package that training saved"
    )
    options.add_argument(
        "--forecasts", help="for 'errors': the landing folder of the forecasts"
    )
    options.add_argument("--files-per-batch", type=int, default=1_000)
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    options = command(_run)
    options.epilog = _format_job_list()
    options.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    options.add_argument("--data", required=True, help="the folder of tables")
    options.add_argument("--output", help="folder for the results")
    options.add_argument("--package", help="the package that training saved")
    options.add_argument(
        "--day", type=int, help="for 'day_ahead_forecast': the day to forecast"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("demandgrid").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (
        FileNotFoundError,
        NoTrainingRows,
        UsageError,
        csv_files.UnusableInput,
    ) as error:
        print(f"demandgrid: {error}", file=sys.stderr)
        return 1
    return 0
