"""Command line: `python -m linegauge <command>`, or the same through `spark-submit`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linegauge.domain.drift import AlertLimits
from linegauge.domain.feeds import FEEDS
from linegauge.jobs.evaluation import evaluate
from linegauge.jobs.model_store import ModelStore
from linegauge.jobs.monitoring import monitor
from linegauge.jobs.refresh import LANDING_FORMATS, Warehouse, refresh
from linegauge.jobs.retraining import run_cycle
from linegauge.jobs.serving import publish_features, score_new_inspections
from linegauge.jobs.training_set import stored_windows
from linegauge.models.preparation import Recipe
from linegauge.models.store import load_model
from linegauge.plans.catalog import discover_queries
from linegauge.session import build_session
from linegauge.streaming.open_schema import EvolvingSchemaTable

_FOLDER_HELP = {
    "landing": "where files arrive, in the subfolders inspections/ and labels/",
    "warehouse": "where the raw, quarantine, event, spine, feature, serving and inference tables live",
    "models": "where training sets, models, decisions and the baseline live",
    "reports": "a new folder for curves and reports",
    "data": "the input tables, as <table>.parquet",
}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest newly landed files and bring the event, spine and feature tables up to date."""
    refresh(
        spark,
        args.landing,
        args.warehouse,
        landing_format=args.format,
        backlog=args.backlog,
        final=args.final,
    )


def _discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest newly landed JSON files with whatever fields they hold, and list each feed's fields."""
    for feed in FEEDS:
        table = EvolvingSchemaTable(spark, f"{args.warehouse}/all_fields_{feed.name}")
        table.ingest(f"{args.landing}/{feed.name}")
        print(
            f"{feed.name}:",
            ", ".join(f"{field.name} {field.data_type}" for field in table.fields()),
        )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Freeze a training set, search for a candidate, and promote it if it beats the champion."""
    tables = Warehouse(spark, args.warehouse).model_tables
    run_cycle(tables, ModelStore(spark, args.models), recipe=args.recipe).show(
        vertical=True
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a stored model's curves and reports on the latest training set, and show its metrics."""
    store = ModelStore(spark, args.models)
    windows = stored_windows(store.datasets, store.datasets.latest())
    evaluate(
        load_model(getattr(store, args.role)),
        store.datasets.read(),
        windows,
        args.reports,
    ).show()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert each machine's newest features into the serving table."""
    number = publish_features(Warehouse(spark, args.warehouse))
    print("nothing has changed" if number is None else f"wrote publish {number}")


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score newly ingested inspections with the champion and the published features."""
    score_new_inspections(
        Warehouse(spark, args.warehouse), ModelStore(spark, args.models)
    )


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare live inputs, scores and performance with the baseline, and retrain on a new alert."""
    limits = AlertLimits(distance=args.distance, auc_pr_drop=args.auc_pr_drop)
    monitor(
        Warehouse(spark, args.warehouse), ModelStore(spark, args.models), limits
    ).filter("alert").show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linegauge", description="Predict defects whose lab verdicts arrive weeks late."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *folders: str, **options) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            **options,
        )
        added.set_defaults(run=run)
        for name in folders:
            added.add_argument(
                f"--{name}", required=True, metavar="FOLDER", help=_FOLDER_HELP[name]
            )
        return added

    refreshing = command(_refresh, "landing", "warehouse")
    refreshing.add_argument(
        "--format", choices=LANDING_FORMATS, default="json", help="of the landed files"
    )
    refreshing.add_argument(
        "--backlog",
        action="store_true",
        help="more files follow: skip the feature table",
    )
    refreshing.add_argument(
        "--final",
        action="store_true",
        help="the feeds have ended: release waiting inspections",
    )
    command(_discover, "landing", "warehouse")
    retraining = command(_retrain, "warehouse", "models")
    retraining.add_argument(
        "--recipe",
        type=lambda text: Recipe(**json.loads(text)),
        metavar="JSON",
        help='how to prepare inputs, such as {"fill": "mean", "centre": true}; by default as for the champion',
    )
    evaluating = command(_evaluate, "models", "reports")
    evaluating.add_argument(
        "--role", choices=("candidate", "challenger", "champion"), default="champion"
    )
    command(_publish, "warehouse")
    command(_score, "warehouse", "models")
    monitoring = command(_monitor, "warehouse", "models")
    monitoring.add_argument(
        "--distance",
        type=float,
        default=AlertLimits.distance,
        help="drift that raises an alert",
    )
    monitoring.add_argument(
        "--auc-pr-drop",
        type=float,
        default=AlertLimits.auc_pr_drop,
        help="loss that raises one",
    )

    listing = "\n".join(
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    querying = command(
        _query,
        "data",
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    querying.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    querying.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linegauge").setLevel(logging.INFO)
    args.run(build_session(), args)
