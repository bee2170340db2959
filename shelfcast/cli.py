"""Command-line interface to list jobs, run a job, or serve a single request."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast import plans, streaming
from shelfcast.plans.tuning import with_tuned_boosting
from shelfcast.session import start_session
from shelfcast.settings import DEFAULTS
from shelfcast.sources import files
from shelfcast.stores.selections import RequestHandler

# Target input size per shuffle partition: about 30,000 series with a year of sales and prices, as Parquet.
PARTITION_BYTES = 16 << 20
# Above this partition count, Spark's shuffle tracking overhead outweighs the cost of larger tasks.
MAX_PARTITIONS = 200_000

_FILTER_ARGS = ("store", "cat", "item", "start")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``plans`` and ``streaming`` that take ``spark, data_dir`` first, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def override_setting(settings: Any, path: str, raw_value: str) -> Any:
    """Return a copy of ``settings`` with the dotted ``path`` set to ``raw_value``, parsed as the setting's type."""
    name, _, subpath = path.partition(".")
    if name not in {field.name for field in fields(settings)} or is_dataclass(
        getattr(settings, name)
    ) != bool(subpath):
        raise ValueError(f"there is no setting {path} in {type(settings).__name__}")
    current = getattr(settings, name)
    if subpath:
        value = override_setting(current, subpath, raw_value)
    elif isinstance(current, tuple):
        value = tuple(int(entry) for entry in raw_value.split(",") if entry)
    elif isinstance(current, bool):
        value = bool(["false", "true"].index(raw_value.lower()))
    else:
        value = type(current)(raw_value)
    return replace(settings, **{name: value})


def configure_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the shuffle partition count from the size of ``data_dir``, unless it is already configured."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None and files.exists(
        spark, data_dir
    ):
        num_partitions = min(
            files.size(spark, data_dir) // PARTITION_BYTES, MAX_PARTITIONS
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Daily sales forecasting on Spark."
    )
    parser.add_argument(
        "job",
        nargs="?",
        choices=job_names,
        metavar="JOB",
        help="leave out to list the jobs",
    )
    parser.add_argument("--data", help="folder of the input tables")
    parser.add_argument(
        "--out",
        help="folder for what the job stores, and continues from when run again",
    )
    parser.add_argument(
        "--result",
        help="new folder for the returned rows as Parquet; by default a few are shown",
    )
    parser.add_argument(
        "--tuned",
        help="the --out of tune_boosting_settings, whose best settings are then used",
    )
    parser.add_argument(
        "--csv",
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="where a CSV source lies",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="e.g. forecast.horizon=14",
    )
    parser.add_argument(
        "--ask",
        metavar="JSON",
        help="without a job: answer this from the reports published in --out",
    )
    for name in _FILTER_ARGS:
        parser.add_argument(
            f"--{name}", help="part of the selection that read_segment_features fetches"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    jobs = discover_jobs()
    parser = _build_parser(sorted(jobs))
    args = parser.parse_args(argv)
    if args.ask is not None:
        if args.job or not args.out:
            parser.error(
                "--ask takes no job, and needs the --out of publish_selection_reports"
            )
        print(
            json.dumps(
                RequestHandler(start_session(), args.out).answer(args.ask), default=str
            )
        )
        return
    if not args.job:
        for name, job in sorted(jobs.items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    if not args.data:
        parser.error("a job needs --data")

    settings = (
        with_tuned_boosting(start_session(), args.tuned) if args.tuned else DEFAULTS
    )
    for assignment in args.set:
        path, _, raw_value = assignment.partition("=")
        try:
            settings = override_setting(settings, path, raw_value)
        except ValueError as error:
            parser.error(f"--set {assignment}: {error}")
    job = jobs[args.job]
    paths = dict(assignment.partition("=")[::2] for assignment in args.csv)
    job_kwargs = {
        "out_dir": args.out,
        "paths": paths,
        "settings": None if settings is DEFAULTS else settings,
    }
    job_kwargs |= {name: getattr(args, name) for name in _FILTER_ARGS}
    job_kwargs = {name: value for name, value in job_kwargs.items() if value}
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {name}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = start_session()
    configure_shuffle_partitions(spark, args.data)
    result_df = job(spark, args.data, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)
