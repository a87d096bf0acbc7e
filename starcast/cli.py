"""Predict star ratings, recommend businesses and find similar ones."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.blending import ALPHA
from starcast.operators.jaccard import THRESHOLD
from starcast.operators.neighbors import NeighborSettings
from starcast.operators.trees import QUICK, TreeSettings
from starcast.operators.tuning import QUICK_SEARCH, Search
from starcast.plans import (
    backtests,
    collaborative,
    deliveries,
    features,
    hybrid,
    loading,
    models,
    profiles,
    scores,
    similarity,
)
from starcast.session import build_session
from starcast.sources import parsers
from starcast.sources.delivery import write_parsed
from starcast.sources.outputs import get_details_folder, publish_table
from starcast.sources.text import read_lines
from starcast.streaming import jobs as streams

_JOB_MODULES = (
    loading,
    profiles,
    features,
    collaborative,
    similarity,
    models,
    hybrid,
    scores,
    backtests,
    deliveries,
    streams,
)


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""

    def is_job(function: Callable) -> bool:
        signature = inspect.signature(function)
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        return has_job_params and signature.return_annotation is DataFrame

    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_table_jobs().items():
            print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")
    else:
        args.handler(build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    predict = add_command("predict", _predict, "input_folder", "request_file", "output")
    refresh = add_command("refresh", _refresh, "store", "delivery_folder", "output")
    refresh.add_argument(
        "--data-dir", help="folder of the stored tables (default: the store)"
    )
    for subparser in (predict, refresh):
        subparser.add_argument(
            "--alpha", type=float, default=ALPHA, help="weight of the tree model"
        )

    neighbors = add_command(
        "neighbors", _neighbors, "ratings_csv", "request_file", "output"
    )
    neighbors.add_argument(
        "--clamp", action="store_true", help="limit predictions to 1 to 5"
    )
    similar = add_command("similar", _similar, "ratings_csv", "output")
    similar.add_argument("--threshold", type=float, default=THRESHOLD)
    add_command("evaluate", _evaluate, "truth_csv", "predictions_csv")

    subparsers.add_parser("jobs", help="List the jobs that `run` knows.")
    run = add_command("run", _run)
    run.add_argument("job", choices=get_table_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="where the job publishes its product")
    run.add_argument("--store", help="where the job maintains its tables")
    run.add_argument("--interval", help="keep a stream running, such as '1 minute'")
    run.add_argument(
        "--result", help="write the returned rows here instead of showing some"
    )
    for subparser in (predict, refresh, run):
        subparser.add_argument(
            "--quick", action="store_true", help="fit 10 trees instead of 867"
        )
    return parser


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict ratings from five raw files, blending boosted trees and item-based filtering."""
    result = hybrid.predict_from_files(
        spark,
        args.input_folder,
        args.request_file,
        args.output,
        _get_tree_settings(args),
        args.alpha,
    )
    if result.report is not None:
        _show_report(result.report)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a delivery into a store, retrain, and republish all predictions."""
    hybrid.refresh_and_rescore(
        spark,
        args.store,
        args.delivery_folder,
        args.output,
        _get_tree_settings(args),
        args.alpha,
        args.data_dir,
    )


def _neighbors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict ratings using only item-based collaborative filtering."""
    ratings = _load_input(
        spark, args.ratings_csv, parsers.parse_ratings, args.output, "ratings"
    )
    requests = _load_input(
        spark, args.request_file, parsers.parse_requests, args.output, "requests"
    )
    settings = NeighborSettings(clamp=(1.0, 5.0) if args.clamp else None)
    collaborative.publish_neighbor_predictions(ratings, requests, args.output, settings)


def _similar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find similar businesses by the Jaccard similarity of the users who rated them."""
    ratings = _load_input(
        spark, args.ratings_csv, parsers.parse_requests, args.output, "ratings"
    )
    similarity.publish_similar_pairs(ratings, args.output, args.threshold)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the RMSE and the error distribution of a predictions file."""
    _show_report(scores.evaluate_files(spark, args.truth_csv, args.predictions_csv))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on the tables in a data directory."""
    job = get_table_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    cli_kwargs = {
        key: vars(args)[key]
        for key in ("output", "store", "interval")
        if vars(args)[key]
    }
    for key in cli_kwargs.keys() - job_params.keys():
        raise SystemExit(f"{args.job} takes no --{key}")
    training_kwargs = {
        "settings": _get_tree_settings(args),
        "search": QUICK_SEARCH if args.quick else Search(),
    }
    result = job(
        spark,
        args.data_dir,
        **cli_kwargs,
        **{k: v for k, v in training_kwargs.items() if k in job_params},
    )
    if args.result:
        publish_table(result, args.result)
    else:
        result.show(40, truncate=False)


def _get_tree_settings(args: argparse.Namespace) -> TreeSettings:
    return QUICK if args.quick else TreeSettings()


def _load_input(
    spark: SparkSession, path: str, parse_fn: Callable, output: str, name: str
) -> DataFrame:
    parsed_df = parse_fn(read_lines(spark, path))
    return parsers.get_valid_rows(
        write_parsed(parsed_df, f"{get_details_folder(output)}/{name}")
    )


def _show_report(report: DataFrame) -> None:
    report.orderBy("scorer", "bucket").show(1000, truncate=False)
