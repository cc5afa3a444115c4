"""Command-line interface: one subcommand per batch and streaming job, plus `query` for predefined queries.

Each subcommand's options are generated from the signature of its function or class, so the two stay in sync.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.learning.training import Schedule
from tickloom.operators.gapfill import Scope
from tickloom.plans import (
    adoption,
    backtest,
    bars,
    end_to_end,
    experiments,
    ingest,
    models,
    training_data,
    verification,
)
from tickloom.queries import catalogue
from tickloom.streaming.bars import DenseBars, TradedBars
from tickloom.streaming.job import StreamJob
from tickloom.streaming.scores import DelayedLabels, ModelMetrics, OnlineTraining
from tickloom.streaming.series import Indicators, Signals
from tickloom.streaming.ticks import (
    ArchiveIngest,
    FlowImbalance,
    TradingBursts,
    UniqueTicks,
)

BATCH_JOBS = (
    ingest.ingest,
    ingest.recover_landed,
    ingest.replace_republished,
    ingest.load_leniently,
    ingest.compact_ticks,
    bars.build_bars,
    bars.resume_bars,
    bars.backfill_bars,
    bars.repair_bars,
    bars.merge_late_trades,
    verification.verify_bars,
    verification.surviving_months,
    training_data.build_training_table,
    training_data.refresh_training_table,
    training_data.export_batches,
    models.train_classifier,
    models.continue_training,
    models.select_best_checkpoint,
    models.evaluate_model,
    backtest.backtest_signals,
    experiments.fit_linear_baseline,
    experiments.compare_class_weights,
    experiments.walk_forward,
    experiments.cluster_regimes,
    end_to_end.archives_to_training_table,
    end_to_end.rebuild_months,
    end_to_end.ticks_to_model,
    end_to_end.ticks_to_signals,
    adoption.adopt_ticks,
    adoption.adopt_bars,
    adoption.adopt_training_rows,
)
STREAM_JOBS = (
    ArchiveIngest,
    UniqueTicks,
    TradedBars,
    DenseBars,
    FlowImbalance,
    TradingBursts,
    Indicators,
    Signals,
    DelayedLabels,
    ModelMetrics,
    OnlineTraining,
)

# DataFrame arguments are passed as Parquet paths and read with these schemas.
TABLE_ARGUMENTS = {
    "requests": schemas.DOWNLOAD_REQUESTS_SCHEMA,
    "markets": schemas.MARKETS_SCHEMA,
    "archives": schemas.ARCHIVES_SCHEMA,
    "stored_elsewhere": schemas.TICKS_SCHEMA,
    "late_ticks": schemas.TICKS_SCHEMA,
    "all_ticks": schemas.TICKS_SCHEMA,
}
# argparse settings per type annotation; any other type is parsed as a single string.
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Scope: {"choices": get_args(Scope)},
    tuple[int, int] | None: {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Collection[date]: {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "YYYY-MM-DD",
    },
    Collection[date]
    | None: {"type": date.fromisoformat, "nargs": "+", "metavar": "YYYY-MM-DD"},
}
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. The Spark session is configured by `spark-submit` or the Spark defaults."""
    options = vars(build_parser().parse_args(argv))
    target = options.pop("target")
    output_path = options.pop("output")
    if "schedule" in inspect.signature(target).parameters:
        options["schedule"] = Schedule(
            *(options.pop(field.name) for field in _get_job_parameters(Schedule))
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tickloom {target.__name__}").getOrCreate()

    result_df = (_run_stream if target in STREAM_JOBS else _run_batch)(
        spark, target, **options
    )
    if result_df is not None and output_path:
        result_df.write.parquet(output_path)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "tickloom", description="Market tick analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in BATCH_JOBS:
        _add_command(subparsers, job.__name__, job)
    for job in STREAM_JOBS:
        command = _add_command(
            subparsers, "stream" + re.sub("([A-Z])", r"_\1", job.__name__).lower(), job
        )
        command.add_argument(
            "--watch",
            nargs="+",
            required=True,
            metavar="FOLDER",
            help="where the input arrives",
        )
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 minute'; without it, catch up and stop",
        )
    _add_command(subparsers, "query", query).epilog = (
        f"Names: {', '.join(catalogue())}."
    )
    return parser


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a dataset directory."""
    queries = catalogue()
    if name not in queries:
        raise SystemExit(f"there is no query {name}; choose from {', '.join(queries)}")
    return queries[name](spark, data_dir)


def _add_command(subparsers, name: str, target: Callable) -> argparse.ArgumentParser:
    doc = inspect.getdoc(target)
    command = subparsers.add_parser(
        name.replace("_", "-"), help=doc.splitlines()[0], description=doc
    )
    command.set_defaults(target=target)
    for parameter in _get_job_parameters(target):
        is_required = parameter.default is parameter.empty
        kwargs = (
            {"required": True}
            if is_required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        type_kwargs = ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}", **kwargs, **type_kwargs
        )
    command.add_argument(
        "--output",
        metavar="PATH",
        help="write the result there as Parquet instead of showing it",
    )
    return command


def _get_job_parameters(target: Callable) -> Iterator[inspect.Parameter]:
    """Yield a job's parameters except `spark`, expanding a `Schedule` parameter into its fields."""
    for parameter in inspect.signature(target).parameters.values():
        if parameter.annotation is Schedule:
            yield from _get_job_parameters(Schedule)
        elif parameter.name != "spark":
            yield parameter


def _run_batch(spark: SparkSession, job: Callable, **options) -> DataFrame | None:
    for name, schema in TABLE_ARGUMENTS.items():
        if options.get(name):
            options[name] = (
                spark.read.schema(schema).parquet(options[name]).select(*schema.names)
            )
    result = (
        job(spark, **options)
        if "spark" in inspect.signature(job).parameters
        else job(**options)
    )
    return result.history if isinstance(result, models.TrainingRun) else result


def _run_stream(
    spark: SparkSession,
    kind: type[StreamJob],
    watch: Sequence[str],
    every: str | None,
    **options,
) -> DataFrame:
    job = kind(spark, **options)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    job.start(job.watch(*watch), **trigger).awaitTermination()
    return job.read()
