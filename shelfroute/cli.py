"""Run a job from the command line. A job's keyword-only parameters become its CLI options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfroute.plans.changes import copies, posts, read_counts
from shelfroute.plans.desk import availability, conversions, jobs, standing, timeline
from shelfroute.plans.loading import library, staging
from shelfroute.plans.maintenance import (
    bans,
    deletes,
    edits,
    key_edits,
    merges,
    spellings,
)
from shelfroute.plans.models import demand, late_returns, recommendations, topics
from shelfroute.plans.quality import feeds, rules
from shelfroute.plans.reports import (
    ad_hoc,
    audits,
    circulation,
    collection,
    estimates,
    fleet,
    links,
)
from shelfroute.plans.versions import cycle, layout, weekly, writers
from shelfroute.session import build_session
from shelfroute.sources.publishing import publishing
from shelfroute.streaming import commits
from shelfroute.streaming import desk as streaming_desk
from shelfroute.streaming import rules as streaming_rules

JOB_MODULES = (
    library,
    staging,
    feeds,
    rules,
    merges,
    bans,
    deletes,
    edits,
    key_edits,
    spellings,
    jobs,
    timeline,
    weekly,
    writers,
    cycle,
    layout,
    conversions,
    availability,
    standing,
    copies,
    posts,
    read_counts,
    collection,
    circulation,
    audits,
    fleet,
    links,
    estimates,
    ad_hoc,
    late_returns,
    recommendations,
    topics,
    demand,
    streaming_desk,
    streaming_rules,
    commits,
)

_JOB_SIGNATURES = (["spark", "data_dir"], ["spark", "output_dir"])

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] in _JOB_SIGNATURES
    }


JOBS = discover_jobs(JOB_MODULES)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Jobs = JOBS,
) -> None:
    args = vars(_build_parser(offered).parse_args(argv))
    job = offered[args["job"]]
    options = {
        name: (
            replace(default, **{field: args[field] for field in asdict(default)})
            if is_dataclass(default)
            else args[name]
        )
        for name, default in _get_option_defaults(job).items()
    }
    spark = spark or build_session(args["master"])
    if _writes_tables(job):
        dirs = [args[name] for name in ("data", "output") if name in args]
        result_df = job(spark, *dirs, **options)
    elif args["output"]:
        with publishing(spark, args["output"]) as version:
            result_df = version.write(args["job"], job(spark, args["data"], **options))
    else:
        result_df = job(spark, args["data"], **options)
    result_df.show(args["show"], truncate=False)


def _build_parser(offered: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfroute", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        if "data_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--data",
                action="append",
                required=True,
                help="a folder of input tables; of several, the first to have a table wins",
            )
        subparser.add_argument(
            "--output", required=_writes_tables(job), help="where to publish"
        )
        subparser.add_argument(
            "--master", help="a Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for option, default in _get_option_defaults(job).items():
            fields = asdict(default) if is_dataclass(default) else {option: default}
            for field, value in fields.items():
                _add_option(subparser, field, value)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if name == "edits":
        parser.add_argument(
            flag, type=_read_edits, required=True, help="a JSON file of edits"
        )
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        option_type = {"files_per_batch": int, "interval": str}.get(name, type(default))
        converter = date.fromisoformat if option_type is date else option_type
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _read_edits(path: str) -> list[edits.Edit]:
    edit_types = {
        "insert": edits.Insert,
        "update": edits.Update,
        "delete": edits.Delete,
    }
    raw_edits = json.loads(Path(path).read_text(encoding="utf-8"))
    return [edit_types[edit.pop("action")](**edit) for edit in raw_edits]


def _get_option_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _writes_tables(job: Callable) -> bool:
    return "output_dir" in inspect.signature(job).parameters
