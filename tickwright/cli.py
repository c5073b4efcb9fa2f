"""Command-line entry point for running a job on the given input and output paths."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta

from pyspark.ml import Estimator
from pyspark.sql import SparkSession

from tickwright.drift.verdicts import DEFAULT_RULES
from tickwright.functions.clock import HOUR, MINUTE
from tickwright.functions.direction import CHAMPION, VARIANTS
from tickwright.jobs import archives, dashboards, training_tables
from tickwright.jobs.drift_check import DriftReport, check_drift, check_export_drift
from tickwright.jobs.feature_refresh import FeatureStore
from tickwright.jobs.lifecycle import run_lifecycle
from tickwright.jobs.live_monitoring import build_processor_panels
from tickwright.jobs.promotion import promote_if_better
from tickwright.jobs.retrain import Retrainer
from tickwright.jobs.train import live_training_set, train_model
from tickwright.jobs.trial import run_challenger_trial
from tickwright.models.learners import (
    COMPACT_FOREST,
    Boosting,
    Forest,
    Learner,
    as_learner,
)
from tickwright.models.registry import ModelRegistry
from tickwright.models.scoring import CHAMPION_RATIO
from tickwright.operators.gaps import candle_gaps
from tickwright.session import build_session
from tickwright.sources import schemas, storage
from tickwright.sources.append_tables import HourlyTable
from tickwright.sources.backlog import get_batch_bytes, stream_landing_folder
from tickwright.sources.tables import read_parquet, read_present_columns, stream_parquet
from tickwright.streaming import aggregates
from tickwright.streaming.cleanup import TickCleanup
from tickwright.streaming.decoder import TickDecoder
from tickwright.streaming.features import LiveFeatures, PriceHistories
from tickwright.streaming.forecaster import HourlyForecaster
from tickwright.streaming.processor import LiveProcessor
from tickwright.streaming.producer import QuoteProducer
from tickwright.streaming.scoreboard import Scoreboard
from tickwright.streaming.topics import open_topic

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]
Option = tuple[str, dict]

_COMMANDS: list[tuple[Job, Sequence[Option]]] = []

_LEARNERS = {
    "forest": Forest(),
    "compact-forest": COMPACT_FOREST,
    "boosting": Boosting(),
}
_PROFILES = {
    "hourly": (training_tables.HOURLY_PROFILE, schemas.OHLCV_RESPONSES),
    "sparse": (training_tables.SPARSE_PROFILE, schemas.OHLC_RESPONSES),
}
_STREAMS = {
    "decode": (TickDecoder, schemas.TICK_MESSAGES),
    "cleanup": (TickCleanup, schemas.TICKS),
    "histories": (PriceHistories, schemas.TICKS),
    "features": (LiveFeatures, schemas.TICKS),
    "candles": (aggregates.CandleBuilder, schemas.TICKS),
    "downsample": (aggregates.Downsampler, schemas.SCORED_POINTS),
    "counters": (aggregates.AssetCounters, schemas.SCORED_POINTS),
    "scoreboard": (Scoreboard, schemas.SCORED_POINTS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tickwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job, refuse=subparser.error)
        for flag, settings in options:
            subparser.add_argument(f"--{flag}", **settings)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickwright").setLevel(logging.INFO)
    args.run(_get_spark_session(), args)


def _command(*options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS.append((job, options))
        return job

    return register


def _option(flag: str, description: str, **settings) -> Option:
    return flag, {"help": description, **settings}


def _required_option(flag: str, description: str, **settings) -> Option:
    return _option(flag, description, required=True, **settings)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _learner(text: str) -> Learner:
    if text in _LEARNERS:
        return _LEARNERS[text]
    name, brace, params_json = text.partition("{")
    try:
        estimator_cls = pkgutil.resolve_name(
            name if "." in name else f"pyspark.ml.classification.{name}"
        )
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"{name} is no known classifier") from error
    if not (isinstance(estimator_cls, type) and issubclass(estimator_cls, Estimator)):
        raise argparse.ArgumentTypeError(f"{name} is no MLlib estimator")
    # Estimators wrap a JVM object, so a Spark session must exist first.
    _get_spark_session()
    return as_learner(estimator_cls(**json.loads(brace + params_json or "{}")))


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _print_json(result: object) -> None:
    print(json.dumps(result, indent=2, default=asdict))


_DESTINATION_OPTION = _required_option("destination", "folder that the job writes to")
_ASSETS_OPTION = _required_option("assets", "table of tracked assets")
_RESPONSES_OPTION = _required_option("responses", "table of landed candle responses")
_POLLS_OPTION = _required_option("polls", "table of landed quote polls")
_TICKS_OPTION = _required_option("ticks", "table of decoded ticks")
_POINTS_OPTION = _required_option("points", "table of stored points")
_MODELS_OPTION = _required_option("models", "folder of the model registry")
_TOPIC_OPTION = _required_option("topic", "folder, or kafka://host:port/name")
_BASELINE_OPTION = _required_option(
    "baseline", "stored training table; CSV unless named *.parquet"
)
_LEARNER_HELP = (
    ", ".join(_LEARNERS) + ', or an estimator such as LogisticRegression{"maxIter":9}'
)
_LEARNER_OPTION = _option("learner", _LEARNER_HELP, type=_learner, default="forest")
_TRIGGER_INTERVAL_OPTION = _option(
    "every", "keep running, with a micro-batch every so many seconds", type=_seconds
)
_LOOKBACK_OPTION = _option(
    "minutes", "look-back of the drift check", type=_minutes, default=HOUR
)
_CHAMPION_RATIO_OPTION = _option(
    "champion-ratio", "champion's share of ticks", type=float, default=CHAMPION_RATIO
)
_PRODUCTION_DATA_OPTIONS = (
    _option("points", "table of stored points to check for drift"),
    _option("export", "the time-series store's export, to check instead of points"),
)
_NOW_OPTION = _option(
    "now", "ISO time to report on; by default the newest in the table", type=_time
)


@_command(_POLLS_OPTION, _TOPIC_OPTION, _DESTINATION_OPTION, _TRIGGER_INTERVAL_OPTION)
def produce(spark: SparkSession, args: Arguments) -> None:
    """Publish one tick message per asset for each landed poll."""
    topic = open_topic(args.topic)
    polls = stream_parquet(
        spark, args.polls, schemas.QUOTE_POLLS, None, topic.bytes_per_batch
    )
    QuoteProducer(args.destination, topic).run(polls, args.every)


@_command(
    _TOPIC_OPTION,
    _MODELS_OPTION,
    _DESTINATION_OPTION,
    _CHAMPION_RATIO_OPTION,
    _TRIGGER_INTERVAL_OPTION,
)
def process(spark: SparkSession, args: Arguments) -> None:
    """Score the tick topic with the saved models, and store the points, fields and metrics."""
    _build_processor(spark, args).run(
        open_topic(args.topic).subscribe(spark), args.every
    )


@_command(_TOPIC_OPTION, _MODELS_OPTION, _DESTINATION_OPTION, _CHAMPION_RATIO_OPTION)
def monitor(spark: SparkSession, args: Arguments) -> None:
    """Process the topic backlog, then compute both dashboards and the latency histogram."""
    processor = _build_processor(spark, args)
    processor.run(open_topic(args.topic).subscribe(spark))
    storage.store(
        build_processor_panels(spark, processor), f"{args.destination}/panels"
    )


@_command(
    _required_option("job", "what to maintain", choices=_STREAMS),
    _required_option("source", "folder in which the job's input lands, in order"),
    _DESTINATION_OPTION,
    _option("files-per-batch", "most input files in one micro-batch", type=int),
    _option(
        "archive",
        "for features: table of earlier ticks, which is computed in batch first",
    ),
    _TRIGGER_INTERVAL_OPTION,
)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from a stream of messages, ticks or points."""
    job_cls, schema = _STREAMS[args.job]
    job = job_cls(args.destination)
    if args.archive:
        if job_cls is not LiveFeatures:
            args.refuse("only the features job can start from an --archive")
        job.start_from(read_parquet(spark, args.archive, schema))
    source = stream_parquet(
        spark, args.source, schema, args.files_per_batch, get_batch_bytes(spark)
    )
    job.run(source, args.every)


@_command(
    _POINTS_OPTION, _BASELINE_OPTION, _DESTINATION_OPTION, _TRIGGER_INTERVAL_OPTION
)
def watch_predictions(spark: SparkSession, args: Arguments) -> None:
    """Monitor hourly prediction drift against the training labels."""
    labels = training_tables.read_training_table(spark, args.baseline)
    drift_monitor = aggregates.PredictionDriftWatch(args.destination, labels)
    drift_monitor.run(
        stream_parquet(spark, args.points, schemas.SCORED_POINTS), args.every
    )


@_command(_TICKS_OPTION, _DESTINATION_OPTION)
def validate_ticks(spark: SparkSession, args: Arguments) -> None:
    """Validate ticks and split them into valid and rejected records."""
    archives.sort_out_ticks(
        read_parquet(spark, args.ticks, schemas.TICKS), args.destination
    )


@_command(_TICKS_OPTION, _DESTINATION_OPTION)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute live features for the entire tick archive."""
    ticks = read_parquet(spark, args.ticks, schemas.TICKS)
    archives.backfill_live_features(ticks, args.destination)


@_command(
    _RESPONSES_OPTION,
    _required_option("history", "folder of the candle history"),
    _required_option("features", "folder of the hourly feature table"),
)
def refresh_features(spark: SparkSession, args: Arguments) -> None:
    """Merge fetched candles into the history and update the affected features."""
    new_candles = archives.fresh_candles(
        read_parquet(spark, args.responses, schemas.OHLCV_RESPONSES)
    )
    FeatureStore(spark, args.history, args.features).refresh(new_candles)


@_command(
    _required_option("history", "table of loaded hourly candles to start from"),
    _required_option("source", "folder in which candle responses land, in order"),
    _MODELS_OPTION,
    _DESTINATION_OPTION,
    _TRIGGER_INTERVAL_OPTION,
)
def forecast(spark: SparkSession, args: Arguments) -> None:
    """Update each ticker's hourly features as responses arrive and forecast the next hour."""
    champion = ModelRegistry(spark, args.models).load(CHAMPION)
    forecaster = HourlyForecaster(args.destination, champion)
    forecaster.start_from(read_parquet(spark, args.history, schemas.HOURLY_CANDLES))
    forecaster.run(
        stream_landing_folder(spark, args.source, schemas.OHLCV_RESPONSES), args.every
    )


@_command(
    _required_option("candles", "table of loaded hourly candles"), _DESTINATION_OPTION
)
def find_gaps(spark: SparkSession, args: Arguments) -> None:
    """Find ranges of consecutive hours in which a ticker has no valid candle."""
    candles = read_parquet(spark, args.candles, schemas.HOURLY_CANDLES)
    storage.store(candle_gaps(candles), f"{args.destination}/candle_gaps")


@_command(_POINTS_OPTION, _DESTINATION_OPTION)
def store_points(spark: SparkSession, args: Arguments) -> None:
    """Upsert points into a table keyed by asset and millisecond."""
    updates = read_parquet(spark, args.points, schemas.SCORED_POINTS)
    archives.upsert_points(archives.point_store(spark, args.destination), updates)


@_command(
    _RESPONSES_OPTION,
    _ASSETS_OPTION,
    _DESTINATION_OPTION,
    _option(
        "profile", "hourly or four-day candles", choices=_PROFILES, default="hourly"
    ),
)
def build_table(spark: SparkSession, args: Arguments) -> None:
    """Build a training table from landed candle responses."""
    profile, schema = _PROFILES[args.profile]
    responses = read_parquet(spark, args.responses, schema)
    assets = read_parquet(spark, args.assets, schemas.ASSETS)
    training_tables.build_training_table(responses, assets, args.destination, profile)


@_command(
    _option("table", "hourly training table; CSV unless named *.parquet"),
    _option(
        "sparse-table", "four-day training table, used if the hourly one is missing"
    ),
    _option("ticks", "train on the live features of these ticks instead of on a table"),
    _MODELS_OPTION,
    _LEARNER_OPTION,
    _option("role", "role of the new model", choices=VARIANTS, default=CHAMPION),
    _option(
        "by-time", "hold out the newest rows, not random ones", action="store_true"
    ),
    _option(
        "calibrate", "correct the probabilities on rows set aside", action="store_true"
    ),
)
def train(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save a direction model."""
    if not (args.ticks or args.table or args.sparse_table):
        args.refuse("one of --table, --sparse-table and --ticks is required")
    train_kwargs = {
        "role": args.role,
        "by_time": args.by_time,
        "calibrate": args.calibrate,
    }
    with storage.temporary_tables(spark, "training") as materialize:
        if args.ticks:
            training_set = live_training_set(
                read_parquet(spark, args.ticks, schemas.TICKS), materialize
            )
        else:
            training_set = training_tables.load_training_set(
                spark, args.table, args.sparse_table
            )
        _print_json(
            train_model(
                training_set,
                ModelRegistry(spark, args.models),
                args.learner,
                **train_kwargs,
            )
        )


@_command(
    _required_option("classifier", _LEARNER_HELP, type=_learner),
    _required_option("table", "hourly training table; CSV unless named *.parquet"),
    _TOPIC_OPTION,
    _MODELS_OPTION,
    _DESTINATION_OPTION,
    _option(
        "learner", "kind of champion, if none is saved", type=_learner, default="forest"
    ),
    _CHAMPION_RATIO_OPTION,
)
def trial(spark: SparkSession, args: Arguments) -> None:
    """Train a challenger, serve it on the topic, and promote it if it outperforms the champion."""
    training_set = training_tables.load_training_set(spark, args.table)
    messages = open_topic(args.topic).subscribe(spark)
    registry = ModelRegistry(spark, args.models)
    trial_args = args.destination, args.learner, args.champion_ratio
    result = run_challenger_trial(
        args.classifier, training_set, messages, registry, *trial_args
    )
    _print_json(
        {"holdout_accuracy": result.holdout_accuracy, "promotion": result.promotion}
    )


@_command(
    _BASELINE_OPTION, *_PRODUCTION_DATA_OPTIONS, _DESTINATION_OPTION, _LOOKBACK_OPTION
)
def drift(spark: SparkSession, args: Arguments) -> None:
    """Check the latest points for drift against the training table."""
    _print_json(_check_drift(spark, args))


@_command(
    _RESPONSES_OPTION,
    _ASSETS_OPTION,
    _BASELINE_OPTION,
    _MODELS_OPTION,
    _DESTINATION_OPTION,
    *_PRODUCTION_DATA_OPTIONS,
    _LOOKBACK_OPTION,
    _option(
        "threshold",
        "least drift share",
        type=float,
        default=DEFAULT_RULES.retrain_share,
    ),
    _option("force", "retrain without a drift check", action="store_true"),
    _LEARNER_OPTION,
)
def retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a challenger on new candles if drift is detected or --force is set."""
    retrainer = Retrainer(
        read_parquet(spark, args.responses, schemas.OHLCV_RESPONSES),
        read_parquet(spark, args.assets, schemas.ASSETS),
        args.baseline,
        f"{args.destination}/fresh",
        ModelRegistry(spark, args.models),
        args.learner,
    )
    if args.force:
        _print_json({"retraining": retrainer.run()})
    else:
        report = _check_drift(spark, args, retrain_share=args.threshold)
        _print_json({"drift": report, "retraining": retrainer.run_if_due(report)})


@_command(
    _POINTS_OPTION,
    _MODELS_OPTION,
    _option(
        "since",
        "judge points from this time on; by default the present pair's",
        type=_time,
    ),
)
def promote(spark: SparkSession, args: Arguments) -> None:
    """Promote the challenger if it is more accurate than the champion on observed prices."""
    points = read_parquet(spark, args.points, schemas.SCORED_POINTS)
    _print_json(
        promote_if_better(points, ModelRegistry(spark, args.models), args.since)
    )


@_command(_MODELS_OPTION)
def status(spark: SparkSession, args: Arguments) -> None:
    """Show the currently deployed models and the latest training runs."""
    registry = ModelRegistry(spark, args.models)
    _print_json(registry.roles())
    runs = registry.runs().sort("trained_at", ascending=False)
    metric_cols = ("evaluation.accuracy", "evaluation.majority_share")
    runs.select("version", "role", "trigger", "model_type", *metric_cols).show(
        truncate=False
    )


@_command(
    _required_option("export", "the time-series store's export"),
    _DESTINATION_OPTION,
    _NOW_OPTION,
    _option(
        "minutes", "range of the charts", type=_minutes, default=dashboards.MARKET_RANGE
    ),
    _option(
        "bucket-seconds", "length of a chart's buckets", type=_seconds, default=MINUTE
    ),
)
def market_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the market panels."""
    lookback = dashboards.get_market_lookback(args.minutes)
    export = HourlyTable(args.export, schemas.POINT_FIELDS).recent(
        spark, lookback, args.now
    )
    panels = dashboards.market_panels(
        export, args.now, args.minutes, args.bucket_seconds
    )
    storage.store(panels, f"{args.destination}/market_panels")


@_command(
    _required_option("samples", "table of scraped metrics"),
    _DESTINATION_OPTION,
    _NOW_OPTION,
    _option(
        "minutes",
        "range of the latency",
        type=_minutes,
        default=dashboards.OPERATIONS_RANGE,
    ),
)
def operations_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Compute the operations panels."""
    lookback = dashboards.get_operations_lookback(args.minutes)
    samples = HourlyTable(args.samples, schemas.METRIC_SAMPLES).recent(
        spark, lookback, args.now
    )
    panels = dashboards.operations_panels(samples, args.now, args.minutes)
    storage.store(panels, f"{args.destination}/operations_panels")


@_command(
    _ASSETS_OPTION,
    _RESPONSES_OPTION,
    _POLLS_OPTION,
    _DESTINATION_OPTION,
    _LEARNER_OPTION,
    _option(
        "start",
        "time of the first training; by default that of the first poll",
        type=_time,
    ),
    _option(
        "restart", "time of the drift check; by default halfway through", type=_time
    ),
)
def lifecycle(spark: SparkSession, args: Arguments) -> None:
    """Replay the full model lifecycle on landed data, from training to promotion."""
    result = run_lifecycle(
        read_parquet(spark, args.assets, schemas.ASSETS),
        read_parquet(spark, args.responses, schemas.OHLCV_RESPONSES),
        read_parquet(spark, args.polls, schemas.QUOTE_POLLS),
        args.destination,
        args.learner,
        args.start,
        args.restart,
    )
    _print_json(result)


def _build_processor(spark: SparkSession, args: Arguments) -> LiveProcessor:
    models = ModelRegistry(spark, args.models).contenders(args.champion_ratio)
    return LiveProcessor(args.destination, models)


def _check_drift(
    spark: SparkSession, args: Arguments, **rule_overrides: float
) -> DriftReport:
    if bool(args.points) == bool(args.export):
        args.refuse("the drift check needs either --points or --export")
    baseline = training_tables.read_training_table(spark, args.baseline)
    drift_args = (
        f"{args.destination}/drift_reports",
        args.minutes,
        replace(DEFAULT_RULES, **rule_overrides),
    )
    if args.export:
        export = HourlyTable(args.export, schemas.POINT_FIELDS).recent(
            spark, args.minutes
        )
        return check_export_drift(baseline, export, *drift_args)
    schema_ddl = read_present_columns(
        spark, args.points, schemas.SCORED_POINTS
    ).schema.toDDL()
    points = HourlyTable(args.points, schema_ddl).recent(spark, args.minutes)
    return check_drift(baseline, points, *drift_args)
