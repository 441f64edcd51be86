"""Command-line interface: ``python -m flowwarden <job> [options]``.

Each job in ``flowwarden.plans`` is exposed as a subcommand, with its parameters as options. A few additional
commands take explicit paths instead of a data directory.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, is_dataclass
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from flowwarden.config import BUNDLED_CONFIGS, ConfigError
from flowwarden.operators import aliases
from flowwarden.operators import dashboard as views
from flowwarden.operators.validation import ValidationError
from flowwarden.plans import (
    drift,
    evaluation,
    events,
    ingestion,
    preparation,
    registry,
    serving,
    streams,
    traffic,
    training,
)
from flowwarden.session import build_session
from flowwarden.sources import datasets, exports
from flowwarden.sources.event_log import EventLog
from flowwarden.sources.models import SERVED_MODEL
from flowwarden.sources.registry import RegistryError
from flowwarden.training import bootstrap
from flowwarden.training.project import Project

_JOB_MODULES = (
    ingestion,
    preparation,
    traffic,
    serving,
    events,
    evaluation,
    registry,
    drift,
    streams,
    training,
)

log = logging.getLogger(__name__)


def prepare(
    spark: SparkSession, raw: str, output: str, force: bool = False
) -> datasets.Prepared:
    """Validate and clean a raw flow file or directory, and write it as a Parquet dataset."""
    return datasets.prepare(spark, raw, output, force)


def export(
    spark: SparkSession,
    event_log: str,
    to: str,
    include_synced: bool = False,
    include_benign: bool = False,
) -> exports.Export:
    """Export pending events from an event log to dated CSV directories and mark them as synced."""
    return exports.export_pending_events(
        EventLog(spark, event_log), to, include_synced, include_benign
    )


def dashboard(
    spark: SparkSession,
    event_log: str,
    events: int = views.CARD_EVENTS,
    event_types: Sequence[str] = (),
) -> dict:
    """Show an event log's summary card, type breakdown and feed (all event types by default)."""
    latest_df = EventLog(spark, event_log).latest(events)
    panels = {
        "card": views.latest_summary_card(latest_df, events),
        "types": views.type_breakdown(latest_df, events),
        "feed": views.request_log(latest_df, event_types or None, events),
    }
    return {
        name: [row.asDict() for row in panel.collect()]
        for name, panel in panels.items()
    }


def release(
    spark: SparkSession,
    raw: str,
    output: str,
    force: bool = False,
    config_dir: str = BUNDLED_CONFIGS,
) -> dict:
    """Prepare raw flow files, train on the available columns, and release the best model if it qualifies."""
    project = Project(spark, output, config_dir)
    datasets.prepare(spark, raw, project.prepared_dir, force)
    return bootstrap.train_and_release(project)


def rollback(
    spark: SparkSession, project_dir: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Roll back a training project's champion alias to the previous champion."""
    return Project(spark, project_dir).registry.roll_back(model_name)


def set_alias(
    spark: SparkSession,
    project_dir: str,
    alias: str,
    version_id: int,
    model_name: str = SERVED_MODEL,
) -> DataFrame:
    """Assign an alias to a registered model version in a training project, and show all aliases."""
    model_registry = Project(spark, project_dir).registry
    model_registry.point(model_name, alias, version_id)
    return aliases.current(model_registry.alias_log.read())


def remove_alias(
    spark: SparkSession, project_dir: str, alias: str, model_name: str = SERVED_MODEL
) -> DataFrame:
    """Remove an alias from a training project, and show the remaining aliases."""
    return set_alias(spark, project_dir, alias, None, model_name)


def discover_jobs(modules: Iterable[ModuleType] = _JOB_MODULES) -> dict[str, Callable]:
    """Find the public functions in ``modules`` whose required parameters are exactly ``spark`` and ``data_dir``."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and name[0] != "_"
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def get_commands() -> dict[str, Callable]:
    path_commands = (
        prepare,
        release,
        export,
        dashboard,
        rollback,
        set_alias,
        remove_alias,
    )
    return {
        **{command.__name__: command for command in path_commands},
        **discover_jobs(),
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif typing.get_origin(parameter.annotation) is Sequence:
        parser.add_argument(
            flag,
            type=arg_type,
            nargs="+",
            default=parameter.default,
            help="default: %(default)s",
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def build_parser(
    commands: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowwarden", description="Network intrusion detection on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the job's result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="rows to print if nothing is saved",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, function in (commands or get_commands()).items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    commands: Mapping[str, Callable] | None = None,
) -> None:
    options = vars(build_parser(commands).parse_args(argv))
    job, master, save_path, show_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowwarden").setLevel(logging.INFO)
    if options.get("out_dir", "") is None:
        log.warning(
            "without --out-dir, stored results go to the shared folder, which on one machine is temporary"
        )
    try:
        result = job(spark or build_session(master), **options)
    except (ConfigError, FileNotFoundError, RegistryError, ValidationError) as exc:
        raise SystemExit(f"flowwarden: {exc}") from exc
    if not isinstance(result, DataFrame):
        print(
            json.dumps(asdict(result) if is_dataclass(result) else result, default=str)
        )
    elif save_path:
        result.write.parquet(save_path)
    else:
        result.show(show_rows, truncate=60)
