"""Daily price bars on Spark. Each command runs one job and exits."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.jobs import features, ingest, publishing, training, upkeep
from candlemill.jobs.adjustments import adjust_history
from candlemill.jobs.daily_refresh import DailyRefresh
from candlemill.jobs.exports import EXPORT_DATASETS, Exporter
from candlemill.ml.trees import ALGORITHMS, TreeSettings
from candlemill.operators.forecasts import (
    DAILY_VOLATILITY,
    DEFAULT_SEED,
    FORECAST_DAYS,
    PathSettings,
)
from candlemill.operators.saved_reports import (
    get_forecast_by_date,
    get_prediction_by_date,
)
from candlemill.operators.trading_calendar import TradingCalendar
from candlemill.session import build_session
from candlemill.sources.bar_store import BarStore
from candlemill.sources.files import write_parquet
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import scan_quotes
from candlemill.streaming.bars import (
    CurrentBars,
    LatestCloses,
    LiveFeatures,
    ingest_available,
)
from candlemill.streaming.job import landed_files
from candlemill.streaming.monitoring import ErrorMetrics, FeedHealth, ForecastOutcomes
from candlemill.streaming.scoring import QuoteScorer, RetrainingScorer

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_STREAMING_TABLES = {
    "bars": (CurrentBars, schemas.VENDOR_QUOTES),
    "board": (LatestCloses, schemas.VENDOR_QUOTES),
    "features": (LiveFeatures, schemas.VENDOR_QUOTES),
    "feed-health": (FeedHealth, schemas.VENDOR_QUOTES),
    "error-metrics": (ErrorMetrics, schemas.SCORE_LOG),
}
_OPTIONS = {
    "store": {
        "help": "location of the bar store; leave out for a connector that has none"
    },
    "store-format": {
        "default": "parquet",
        "help": "any Spark data source (default: parquet)",
    },
    "store-option": {"action": "append", "default": [], "metavar": "KEY=VALUE"},
    "source": {"help": "location of the collection to import"},
    "source-format": {"default": "parquet"},
    "source-option": {"action": "append", "default": [], "metavar": "KEY=VALUE"},
    "quotes": {"required": True, "help": "landed vendor quotes, as Parquet"},
    "downloads": {
        "required": True,
        "help": "table of downloaded history files, as Parquet",
    },
    "calendar": {"required": True, "help": "table of trading days, as Parquet"},
    "actions": {"required": True, "help": "table of splits and payouts, as Parquet"},
    "history": {"required": True, "help": "JSON file or folder with a scored history"},
    "listings": {"nargs": "+", "choices": EXPORT_DATASETS, "default": EXPORT_DATASETS},
    "from-files": {"help": "table of saved report files, as Parquet"},
    "from-predictions": {
        "help": "output folder of publish-predictions, instead of --from-files"
    },
    "from-forecasts": {
        "help": "output folder of publish-forecasts, instead of --from-files"
    },
    "symbols": {"nargs": "+", "help": "the symbols to load"},
    "watchlist": {
        "help": "table of the symbols to load, as Parquet, instead of --symbols"
    },
    "reports": {"required": True, "help": "folder for the job's reports"},
    "features": {"required": True, "help": "folder of a feature export"},
    "model": {"required": True, "help": "folder from which the model is served"},
    "predictions": {"required": True, "help": "output folder of publish-predictions"},
    "forecasts": {"required": True, "help": "output folder of publish-forecasts"},
    "output": {"required": True, "help": "folder to write"},
    "work": {"required": True, "help": "folder for the job's progress and outputs"},
    "landing": {
        "required": True,
        "help": "folder in which a log's Parquet files appear",
    },
    "table": {
        "required": True,
        "choices": list(_STREAMING_TABLES),
        "help": "what to keep current",
    },
    "tables": {"required": True, "help": "folder of input tables"},
    "name": {
        "required": True,
        "help": "module and function, such as market.top_daily_movers",
    },
    "today": {"required": True, "type": date.fromisoformat},
    "run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "in exchange time",
    },
    "cutoff": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last day of training",
    },
    "date": {"required": True, "help": "yyyy-MM-dd"},
    "symbol": {"required": True},
    "algorithm": {"choices": list(ALGORITHMS), "default": "boosted_trees"},
    "trees": {"type": int, "default": TreeSettings.trees},
    "depth": {"type": int, "default": TreeSettings.depth},
    "bins": {"type": int, "default": TreeSettings.bins},
    "seed": {"type": int, "default": DEFAULT_SEED},
    "partitions": {
        "type": int,
        "help": "of the training set; by default from its size",
    },
    "days": {"type": int, "default": FORECAST_DAYS},
    "volatility": {"type": float, "default": DAILY_VOLATILITY},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "expire": {
        "action": "store_true",
        "help": "remove this run's obsolete table versions",
    },
    "single-file": {
        "action": "store_true",
        "help": "write one file; for small stores only",
    },
    "infer-types": {
        "action": "store_true",
        "help": "read an export with another layout",
    },
    "serving-features": {
        "action": "store_true",
        "help": "use only bars after the cutoff",
    },
    "training-weekdays": {"action": "store_true", "help": "count weekdays from Sunday"},
    "retrain": {"action": "store_true", "help": "refit the model in the background"},
}
_STORE_OPTIONS = "store store-format store-option"
_TREE_OPTIONS = "trees depth bins seed partitions"
_FORECAST_PATH_OPTIONS = "days volatility seed training-weekdays"
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options.split()
        return handler

    return register


def _parse_key_value_options(options: Sequence[str]) -> dict[str, str]:
    return dict(option.split("=", 1) for option in options)


def _store(spark: SparkSession, args: Arguments) -> BarStore:
    if not args.store and not args.store_option:
        raise ValueError("Name the bar store with --store or --store-option")
    return BarStore(
        spark,
        args.store,
        args.store_format,
        _parse_key_value_options(args.store_option),
    )


def _build_tree_settings(args: Arguments) -> TreeSettings:
    return TreeSettings(
        args.trees, args.depth, args.bins, seed=args.seed, partitions=args.partitions
    )


def _build_path_settings(args: Arguments) -> PathSettings:
    return PathSettings(args.days, args.volatility, args.seed, args.training_weekdays)


def _load_sources(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, BarStore, ingest.Symbols]:
    if bool(args.symbols) == bool(args.watchlist):
        raise ValueError("Give either --symbols or --watchlist")
    symbols = args.symbols or spark.read.schema(schemas.WATCHLIST).parquet(
        args.watchlist
    )
    return scan_quotes(spark, args.quotes, args.symbols), _store(spark, args), symbols


@_register_command("load-history", f"downloads {_STORE_OPTIONS} reports")
def _load_history(spark: SparkSession, args: Arguments) -> None:
    """Load downloaded history files into the store."""
    downloads = spark.read.schema(schemas.QUOTE_FILES).parquet(args.downloads)
    ingest.load_history(downloads, _store(spark, args), args.reports)


@_register_command(
    "import-bars", f"source source-format source-option {_STORE_OPTIONS}"
)
def _import_bars(spark: SparkSession, args: Arguments) -> None:
    """Import bars from an external data source."""
    source_df = spark.read.load(
        args.source, args.source_format, **_parse_key_value_options(args.source_option)
    )
    ingest.import_bars(source_df, _store(spark, args))


@_register_command("ingest", f"quotes {_STORE_OPTIONS} symbols watchlist today reports")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Append each symbol's quotes after its last stored date."""
    ingest.incremental_ingest(*_load_sources(spark, args), args.today, args.reports)


@_register_command(
    "scheduled-ingest", f"quotes {_STORE_OPTIONS} symbols watchlist run-time reports"
)
def _scheduled_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest only the quotes fetched at or before the scheduled run time."""
    ingest.scheduled_ingest(*_load_sources(spark, args), args.run_time, args.reports)


@_register_command("backfill", f"quotes {_STORE_OPTIONS}")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill gaps in the stored history with late-arriving quotes."""
    ingest.backfill(scan_quotes(spark, args.quotes), _store(spark, args))


@_register_command("merge-corrections", f"quotes {_STORE_OPTIONS}")
def _merge_corrections(spark: SparkSession, args: Arguments) -> None:
    """Merge new, late-arriving and corrected quotes into the store."""
    ingest.merge_corrections(scan_quotes(spark, args.quotes), _store(spark, args))


@_register_command("compact", f"{_STORE_OPTIONS} output")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Publish the store as a typed, deduplicated table with one row per bar."""
    upkeep.compact_store(_store(spark, args), args.output)


@_register_command("validate", f"{_STORE_OPTIONS} calendar output")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Validate the stored rows and split them into accepted and quarantined sets."""
    calendar = TradingCalendar(
        spark.read.schema(schemas.TRADING_DAYS).parquet(args.calendar)
    )
    upkeep.validate_store(_store(spark, args), calendar, args.output)


@_register_command("adjust", f"{_STORE_OPTIONS} actions today output features reports")
def _adjust(spark: SparkSession, args: Arguments) -> None:
    """Publish the bars and their features, adjusted for splits and dividends."""
    corporate_actions = spark.read.schema(schemas.CORPORATE_ACTIONS).parquet(
        args.actions
    )
    output_dirs = args.output, args.features, args.reports
    adjust_history(_store(spark, args), corporate_actions, args.today, *output_dirs)


@_register_command("export-features", f"{_STORE_OPTIONS} output single-file")
def _export_features(spark: SparkSession, args: Arguments) -> None:
    """Write the training features as CSV."""
    features.export_features(_store(spark, args), args.output, args.single_file)


@_register_command(
    "train", f"features cutoff model algorithm {_TREE_OPTIONS} infer-types"
)
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train on a feature export, report the test metrics and save the model."""
    training.train_model(
        spark,
        args.features,
        args.cutoff,
        args.model,
        args.algorithm,
        _build_tree_settings(args),
        infer_types=args.infer_types,
    )


@_register_command("retrain", f"features cutoff model {_TREE_OPTIONS}")
def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a new model and promote it if it outperforms the saved one on later dates."""
    features_df = materialize(features.read_export(spark, args.features))
    training.retrain_and_promote(
        features_df, args.cutoff, args.model, _build_tree_settings(args)
    )


@_register_command(
    "publish-predictions", f"{_STORE_OPTIONS} model cutoff output serving-features"
)
def _publish_predictions(spark: SparkSession, args: Arguments) -> None:
    """Score the bars after the cutoff and publish the history and the report."""
    store = _store(spark, args)
    use_training_features = not args.serving_features
    publishing.publish_predictions(
        store, args.model, args.cutoff, args.output, use_training_features
    )


@_register_command(
    "publish-forecasts", f"predictions model output {_FORECAST_PATH_OPTIONS}"
)
def _publish_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Forecast the days after each symbol's last scored bar."""
    publishing.publish_forecasts(
        spark,
        args.predictions,
        args.model,
        args.output,
        _build_path_settings(args),
        from_last_price=True,
    )


@_register_command("forecast-history", f"history model output {_FORECAST_PATH_OPTIONS}")
def _forecast_history(spark: SparkSession, args: Arguments) -> None:
    """Forecast from a scored history that another tool saved as JSON."""
    publishing.forecast_from_saved_history(
        spark, args.history, args.model, args.output, _build_path_settings(args)
    )


@_register_command(
    "export", "from-files from-predictions from-forecasts listings output"
)
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export all predictions, forecasts and dashboard series as plain JSON to a new directory."""
    exporter = Exporter(spark, args.output, args.listings)
    if args.from_files:
        report_files = spark.read.schema(schemas.REPORT_FILES).parquet(args.from_files)
        exporter.export_saved_reports(report_files, args.output)
    else:
        exporter.export_published(args.from_predictions, args.from_forecasts)


@_register_command(
    "daily-refresh",
    f"quotes {_STORE_OPTIONS} symbols watchlist today cutoff work {_TREE_OPTIONS}",
)
def _daily_refresh(spark: SparkSession, args: Arguments) -> None:
    """Ingest, export features, train, score and forecast, resuming an interrupted run."""
    sources = _load_sources(spark, args)
    settings = _build_tree_settings(args)
    refresh = DailyRefresh(*sources, args.today, args.cutoff, args.work, settings)
    write_parquet(refresh.run(), refresh.path("summary"))


@_register_command("prediction", "predictions symbol date")
def _show_prediction(spark: SparkSession, args: Arguments) -> None:
    """Print the published prediction and actual close for a symbol and date."""
    report = publishing.read_report(spark, args.predictions)
    _print_result(get_prediction_by_date(report, args.date, args.symbol))


@_register_command("forecast", "forecasts symbol date")
def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Print the published forecast for a symbol and date."""
    forecasts = publishing.read_forecasts(spark, args.forecasts)
    _print_result(get_forecast_by_date(forecasts, args.date, args.symbol))


def _print_result(df: DataFrame) -> None:
    row = df.selectExpr("to_json(struct(*))").first()
    if row is None:
        raise ValueError("Nothing is published for that symbol and date")
    print(row[0])


@_register_command("stream-ingest", f"quotes {_STORE_OPTIONS} work")
def _stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest the quote files that have arrived since the last run."""
    ingest_available(args.quotes, _store(spark, args), args.work)


@_register_command("stream-table", "table landing work every expire")
def _stream_table(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from a stream of quotes (or scores, for error-metrics)."""
    job_cls, schema = _STREAMING_TABLES[args.table]
    job_cls(spark, args.work, args.expire).run(
        landed_files(spark, args.landing, schema), args.every
    )


@_register_command("stream-outcomes", "landing quotes work every expire")
def _stream_outcomes(spark: SparkSession, args: Arguments) -> None:
    """Match incoming forecasts with actual closes from the quote stream."""
    forecasts = landed_files(spark, args.landing, schemas.FORECAST_LOG)
    quotes = landed_files(spark, args.quotes, schemas.VENDOR_QUOTES)
    job = ForecastOutcomes(spark, args.work, args.expire)
    job.run(job.interleave(forecasts, quotes), args.every)


@_register_command(
    "stream-score", f"quotes {_STORE_OPTIONS} model work every expire retrain"
)
def _stream_score(spark: SparkSession, args: Arguments) -> None:
    """Score quotes with the saved model as their files arrive."""
    scorer_cls = RetrainingScorer if args.retrain else QuoteScorer
    quotes = landed_files(spark, args.quotes, schemas.VENDOR_QUOTES)
    scorer_cls(_store(spark, args), args.model, args.work, expire=args.expire).run(
        quotes, args.every
    )


@_register_command("query", "name tables output")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query from candlemill.plans and publish its result as Parquet."""
    module_name, _, function_name = f"candlemill.plans.{args.name}".rpartition(".")
    try:
        query = getattr(importlib.import_module(module_name), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise ValueError(f"There is no query {args.name!r}") from None
    write_parquet(query(spark, args.tables), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    parser.add_argument("--master", help="Spark master; by default spark-submit's")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with an error message on invalid arguments or missing input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"candlemill: {error}") from error
