"""The command line: one sub-command per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from airweft.errors import AirweftError
from airweft.operators.clock import compact_history
from airweft.operators.features import aqi_features
from airweft.operators.series import as_series
from airweft.plans import (
    backfill,
    cold_start,
    explainers,
    feature_jobs,
    imports,
    inference,
    outlooks,
    studies,
    training,
)
from airweft.plans.workspace import Workspace
from airweft.queries.catalog import QUERIES
from airweft.session import build_session
from airweft.sinks.feature_table import DEFAULT_VERSION
from airweft.sources.hourly_replies import AIR_FEED, WEATHER_FEED
from airweft.sources.landing import Landing
from airweft.sources.sensor_pages import BACKFILL_START
from airweft.streaming.features import start_feature_stream
from airweft.streaming.file_stream import FileStream
from airweft.streaming.forecasts import start_forecast_stream
from airweft.streaming.hourly_means import start_hourly_means_stream
from airweft.streaming.live_alerts import start_live_alert_stream
from airweft.streaming.reply_ingest import start_response_ingest_stream
from airweft.streaming.sensor_features import (
    DEFAULT_WATERMARK_DELAY,
    start_sensor_feature_stream,
)

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_LEARNERS_BY_NAME = {
    one.name: one for one in (*training.CANDIDATES, *training.ALL_CANDIDATES)
}
_ARGUMENTS = {
    "input": {"help": "the landing folder"},
    "output": {"help": "the folder that the job writes into"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result as Parquet instead of showing it",
    },
    "--table": {"metavar": "FOLDER", "help": "the versioned feature table"},
    "--version": {
        "type": int,
        "default": DEFAULT_VERSION,
        "help": "the feature table's version",
    },
    "--registry": {"metavar": "FOLDER", "help": "the model registry"},
    "--work": {"metavar": "FOLDER", "help": "the output folder of refresh and train"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the reports' time; by default now",
    },
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run the job that the arguments name, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airweft").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except AirweftError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "airweft", description="Air-quality jobs on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        command: Command, *shared: str, **choice: Sequence[str]
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        job = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        job.set_defaults(command=command)
        for argument, choices in choice.items():
            job.add_argument(
                argument, choices=choices, metavar=argument, help="%(choices)s"
            )
        for argument in shared:
            job.add_argument(argument, **_ARGUMENTS[argument])
        return job

    job = add(_backfill, "input", "output")
    job.add_argument("--label", choices=backfill.LABELS, default="provider_aqi")
    job.add_argument("--first-day", type=date.fromisoformat, default=BACKFILL_START)

    add(_cold_start, "input", "output", "--run-time")
    job = add(_import_history, "output")
    job.add_argument("files", nargs="+", type=_site_and_file, metavar="SITE=FILE")
    job.add_argument(
        "--input", help="the landing folder whose history a new one starts from"
    )

    job = add(_load_features, "--version")
    job.add_argument("files", help="the folder of history CSV files")
    job.add_argument("table", help="the versioned feature table")

    job = add(_refresh, "input", "output", "--table", "--version")
    job.add_argument(
        "--publish", action="store_true", help="upsert into the feature table"
    )

    job = add(_train, "input", "output", "--table", "--version", "--registry")
    job.add_argument(
        "--register", action="store_true", help="replace the registered models"
    )
    job.add_argument("--split", choices=training.SPLITS, default="chronological")
    job.add_argument("--refit", action=argparse.BooleanOptionalAction, default=True)
    names = [learner.name for learner in training.CANDIDATES]
    job.add_argument(
        "--candidates", nargs="+", choices=_LEARNERS_BY_NAME, default=names
    )
    job.add_argument(
        "--regressor",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FOLDER"),
        help="let a saved, unfitted MLlib pipeline compete",
    )

    add(_report, "input", "output", "--registry", "--run-time")
    add(_live_report, "input", "output", "--registry", "--run-time", "--save")
    add(_status, "input", "--work", "--save")
    job = add(_explain, "input", "output", "--save")
    job.add_argument(
        "--train", action="store_true", help="first save new models and centres"
    )
    job = add(_forecast, "input", "--work", "--registry", "--save")
    job.add_argument("--days", type=int, default=3, help="at most three are forecast")
    add(
        _outlook,
        "input",
        "output",
        "--run-time",
        method=("aligned", "recursive", "means"),
    )
    job = add(_full_forest, "input", "output", "--save")
    job.add_argument(
        "--train", action="store_true", help="first grow and save a new forest"
    )
    add(_study, "input", "output")
    add(_study_boosters, "input", "output")

    kinds = (
        "features",
        "sensor-features",
        "forecasts",
        "hourly-means",
        "alerts",
        "air",
        "weather",
    )
    job = add(_stream, "--version", "--registry", kind=kinds)
    job.add_argument("source", help="the folder in which new Parquet files arrive")
    job.add_argument("output", **_ARGUMENTS["output"])
    job.add_argument("checkpoint", help="the folder that keeps the stream's progress")
    job.add_argument(
        "--input", help="the landing folder with history, sites and models"
    )
    job.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    job.add_argument("--files-per-batch", type=int)
    job.add_argument(
        "--live", metavar="FOLDER", help="where live rows arrive beside the readings"
    )
    job.add_argument(
        "--patience",
        default=DEFAULT_WATERMARK_DELAY,
        help="how long an hour's window waits",
    )

    add(_query, "input", "--save", name=sorted(QUERIES))
    return parser


def _backfill(spark: SparkSession, options: Options) -> None:
    """Build every site's hourly history from the landed archive replies."""
    backfill.run_backfill(
        spark, options.input, options.output, options.label, options.first_day
    )


def _cold_start(spark: SparkSession, options: Options) -> None:
    """Backfill, publish features, train, register and report, all into an empty folder."""
    cold_start.run_cold_start(
        spark, options.input, options.output, _resolve_run_time(options)
    )


def _import_history(spark: SparkSession, options: Options) -> None:
    """Merge CSV files that each hold one site's history into the saved history."""
    imports.import_site_files(spark, options.files, options.output, options.input)


def _load_features(spark: SparkSession, options: Options) -> None:
    """Fill the feature table from history CSV files."""
    feature_jobs.load_feature_table(
        spark, options.files, options.table, options.version
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Merge the hourly runs into the history and recompute the features."""
    feature_jobs.refresh_features(
        spark,
        options.input,
        options.output,
        options.publish,
        options.table,
        options.version,
    )


def _train(spark: SparkSession, options: Options) -> None:
    """Choose and save the best model for each forecast day."""
    training.run_training(
        spark,
        options.input,
        options.output,
        register=options.register,
        registry_dir=options.registry,
        table_dir=options.table,
        version=options.version,
        split=options.split,
        refit=options.refit,
        learners=[
            one for name, one in _LEARNERS_BY_NAME.items() if name in options.candidates
        ],
        regressors={name: Pipeline.load(folder) for name, folder in options.regressor},
    )


def _report(spark: SparkSession, options: Options) -> None:
    """Forecast and explain 72 hours, and write one JSON report per site."""
    folders = options.input, options.output
    inference.publish_reports(
        spark, *folders, _resolve_run_time(options), options.registry
    )


def _live_report(spark: SparkSession, options: Options) -> None:
    """Write one JSON report per site that includes its newest live row."""
    folders = options.input, options.output
    _write_or_show(
        inference.live_reports(
            spark, *folders, _resolve_run_time(options), options.registry
        ),
        options,
    )


def _status(spark: SparkSession, options: Options) -> None:
    """Show each site's current air, its newest live row included."""
    _write_or_show(inference.live_status(spark, options.input, options.work), options)


def _explain(spark: SparkSession, options: Options) -> None:
    """Explain each site's ridge forecasts against saved k-means centres."""
    work = Workspace(spark, options.input, options.output)
    history = work.history()
    folder = work.path("explainer")
    if options.train:
        explainers.train_explainable_models(aqi_features(as_series(history)), folder)
    latest = aqi_features(compact_history(history))
    _write_or_show(explainers.explain_latest_hours(spark, latest, folder), options)


def _forecast(spark: SparkSession, options: Options) -> None:
    """Forecast from each site's newest live row and flag the unhealthy hours."""
    forecast = inference.live_forecast(
        spark, options.input, options.days, options.registry, options.work
    )
    _write_or_show(forecast, options)


def _outlook(spark: SparkSession, options: Options) -> None:
    """Train a model and forecast with it in one go."""
    if options.method == "aligned":
        outlooks.run_aligned_outlook(
            spark, options.input, options.output, _resolve_run_time(options)
        )
    elif options.method == "recursive":
        outlooks.run_recursive_outlook(spark, options.input, options.output)
    else:
        outlooks.run_mean_covariate_outlook(spark, options.input, options.output)


def _full_forest(spark: SparkSession, options: Options) -> None:
    """Forecast PM2.5 hour by hour from a saved, unpruned forest of any size."""
    if options.train:
        _write_or_show(
            outlooks.train_full_forest(spark, options.input, options.output), options
        )
    outlooks.forecast_with_full_forest(spark, options.input, options.output)


def _study_boosters(spark: SparkSession, options: Options) -> None:
    """Compare regularised and leaf-wise boosting on measured PM2.5."""
    studies.compare_pm25_boosters(spark, options.input, options.output)


def _study(spark: SparkSession, options: Options) -> None:
    """Compare a forest, a ridge regression and a neural network on measured PM2.5."""
    studies.compare_pm25_models(spark, options.input, options.output)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current as new files arrive."""
    stream = FileStream(
        options.source, options.checkpoint, options.files_per_batch, options.interval
    )
    landing = Landing(spark, options.input) if options.input else None
    match options.kind:
        case "features":
            history = landing.history() if landing else None
            query = start_feature_stream(
                spark, stream, options.output, history, options.version
            )
        case "sensor-features":
            if options.live is None:
                raise AirweftError("The sensor stream needs --live for its live rows.")
            history = landing.history() if landing else None
            query = start_sensor_feature_stream(
                spark, stream, options.live, options.output, history, options.patience
            )
        case "forecasts":
            if landing is None:
                raise AirweftError(
                    "The forecast stream needs --input for its sites and history."
                )
            registry = options.registry or landing.path("deployed_models")
            query = start_forecast_stream(
                spark,
                stream,
                options.output,
                registry,
                landing.table("sites"),
                landing.history(),
            )
        case "hourly-means":
            query = start_hourly_means_stream(spark, stream, options.output)
        case "alerts":
            query = start_live_alert_stream(spark, stream, options.output)
        case _:
            feed = AIR_FEED if options.kind == "air" else WEATHER_FEED
            query = start_response_ingest_stream(spark, stream, options.output, feed)
    query.awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run one of the ready-made queries."""
    _write_or_show(QUERIES[options.name](spark, options.input), options)


def _site_and_file(argument: str) -> tuple[str, int]:
    site, _, path = argument.partition("=")
    return path, int(site)


def _resolve_run_time(options: Options) -> datetime:
    return options.run_time or datetime.now(timezone.utc)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show(truncate=False)
