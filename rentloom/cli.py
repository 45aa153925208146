"""Command-line interface for running the pricing stages, CSV ingestion and named jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rentloom import plans, streaming
from rentloom.models.boosting import ROUND_LIMIT, ROUNDS_PER_BLOCK
from rentloom.models.ensemble import Ensemble
from rentloom.plans.deliveries import ingest_csv_folder
from rentloom.plans.end_to_end import PricingRun
from rentloom.plans.fee_medians import FeeSummaries
from rentloom.plans.pricing import price_foreign_features
from rentloom.plans.training import search_models
from rentloom.session import build_session
from rentloom.sources.tables import write_table


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that require only ``spark`` and ``data`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(func)
                    and not name.startswith("_")
                    and _is_job_function(func)
                ):
                    jobs[name] = func
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rentloom").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    if args.command == "prepare":
        PricingRun(spark, args.output).prepare(args.data)
    elif args.command == "train":
        PricingRun(spark, args.output).train(args.round_limit, args.rounds_per_block)
    elif args.command == "price":
        PricingRun(spark, args.output).price()
    elif args.command == "ingest":
        ingest_csv_folder(spark, args.csv, args.output).groupBy("status").count().show()
    elif args.command == "train-files":
        boosting_args = args.round_limit, args.rounds_per_block
        search_models(spark, args.features, args.output, *boosting_args).show()
    elif args.command == "price-files":
        model = Ensemble.from_table(spark.read.parquet(args.trees))
        price_foreign_features(spark, args.features, model, args.output)
    elif args.command == "update-fees":
        print(FeeSummaries(spark, args.output).add_files(args.csv), "new lines")
    else:
        _run_job(spark, jobs[args.job], args)


def _run_job(
    spark: SparkSession, job: Callable[..., DataFrame], args: argparse.Namespace
) -> None:
    job_params = inspect.signature(job).parameters
    options = {
        "output_dir": args.output,
        "round_limit": args.round_limit,
        "rounds_per_block": args.rounds_per_block,
    }
    result_df = job(
        spark, args.data, **{k: v for k, v in options.items() if k in job_params}
    )
    if args.output is not None and "output_dir" not in job_params:
        result_df = write_table(result_df, f"{args.output}/{args.job}")
    result_df.show(args.show)


def _is_job_function(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data"]
        and signature.return_annotation == "DataFrame"
    )


def _build_parser(jobs: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rentloom", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="list the jobs that 'run' knows")
    run = commands.add_parser("run", help="run a job by name and show its first rows")
    prepare = commands.add_parser("prepare", help="write the train and test features")
    train = commands.add_parser(
        "train", help="search for a model on the written features"
    )
    price = commands.add_parser("price", help="price the written test features")
    ingest = commands.add_parser("ingest", help="load a folder of delivered CSV files")
    train_files = commands.add_parser(
        "train-files", help="train on feature files from elsewhere"
    )
    price_files = commands.add_parser(
        "price-files", help="price feature files from elsewhere"
    )
    update_fees = commands.add_parser(
        "update-fees", help="add CSV files to the fee summaries"
    )

    run.add_argument("job", choices=jobs, metavar="JOB")
    run.add_argument("--output", help="folder for what the job writes")
    run.add_argument("--show", type=int, default=20, metavar="ROWS")
    price_files.add_argument(
        "--trees", required=True, help="Parquet table of a model's trees"
    )
    for command in (ingest, update_fees):
        command.add_argument(
            "--csv", required=True, help="folder of headered CSV files"
        )
    for command in (train_files, price_files):
        command.add_argument(
            "--features", required=True, help="headered CSV file or folder"
        )
    for command in (run, prepare):
        command.add_argument("--data", required=True, help="folder of the input tables")
    for command in (
        prepare,
        train,
        price,
        ingest,
        train_files,
        price_files,
        update_fees,
    ):
        command.add_argument("--output", required=True, help="folder of the run")
    for command in (run, train, train_files):
        command.add_argument(
            "--round-limit",
            type=int,
            default=ROUND_LIMIT,
            help="most boosting rounds per model",
        )
        command.add_argument(
            "--rounds-per-block",
            type=int,
            default=ROUNDS_PER_BLOCK,
            help="trees grown on the same residuals; 1 is textbook boosting, and far slower",
        )
    return parser
