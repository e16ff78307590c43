"""Command-line interface with one subcommand per function in ``motionlake.commands``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from types import NoneType
from typing import Literal, get_args, get_origin

from motionlake.commands import COMMANDS
from motionlake.session import get_session
from motionlake.streaming.runner import LostCheckpointError

DATABASE_ADDRESS = (
    "a JDBC URL, then optionally #table?driver=CLASS&batchsize=N&connections=N"
)
OPTION_HELP = {
    "changelog": f"the revisions of the window means: a folder, or {DATABASE_ADDRESS}",
    "channels": "Parquet files of each channel's expected range",
    "checkpoint": "where the stream remembers its progress",
    "data": "the folder that holds the tables, each as <name>.parquet",
    "database": DATABASE_ADDRESS,
    "devices": "the ids of the devices",
    "disorder_seconds": "how far the log may run back in time between micro-batches",
    "distinct_windows": "show each window once, instead of giving every revision a place",
    "every": "keep running with this trigger, such as '10 seconds'; else stop when caught up",
    "feed": "the folder of the dashboard's table",
    "first_date": "the first UTC date to compute, as YYYY-MM-DD",
    "folder": "the folder that the job works on",
    "follow": "keep refreshing",
    "increment": "load all readings as one increment of this name",
    "job": "which job",
    "json": "the uploads are a folder of .jsonl files and JSON files of one or several messages",
    "keep_days": "how many days before the newest keep their 10-second windows",
    "labels": "Parquet files of the owners' activity tags",
    "last_date": "the last UTC date to compute, as YYYY-MM-DD",
    "lateness_seconds": "how long before or after its window a reading is admitted",
    "model": "a model.json that train-activity saved",
    "name": "which query",
    "output": "the folder for the result",
    "quarantine": "the folder of the rejected uploads",
    "raw": "publish any JSON unchanged",
    "readings": "Parquet files of flat readings",
    "report": "a new folder for the report",
    "requests": "Parquet files of the request log",
    "set_aside": "the folder of the readings that came too late or too early",
    "slide_seconds": "start a window this often; by default windows don't overlap",
    "table": "the job's table",
    "target": "a folder for the files of a catalogue table, or a JDBC URL",
    "test_from": "train on the days before this UTC date, as YYYY-MM-DD",
    "topic": "the message log: a folder, or kafka://host:port/name?option=value",
    "uploads": "Parquet files of device uploads",
    "whole_sessions": "classify sessions instead of 10-second windows",
    "window_seconds": "the length of a window",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(
        "WARNING" if options.pop("quiet") else "INFO"
    )
    try:
        command(get_session(f"motionlake {command.__name__}"), **options)
    except LostCheckpointError as error:
        raise SystemExit(f"motionlake: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with subcommands and options derived from the command signatures."""
    parser = argparse.ArgumentParser(
        "motionlake", description="Jobs on phone sensor telemetry."
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings, not progress"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subcommands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    help=OPTION_HELP[parameter.name],
                    **_argument_options(parameter),
                )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` keyword arguments for a command parameter."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    is_required = parameter.default is parameter.empty
    base_options = {"required": True} if is_required else {"default": parameter.default}
    if NoneType in get_args(annotation):
        annotation = get_args(annotation)[0]
    if get_origin(annotation) is Literal:
        return base_options | {"choices": get_args(annotation)}
    if get_origin(annotation) is list:
        return base_options | {"nargs": "+"}
    return base_options | {
        "type": date.fromisoformat if annotation is date else annotation
    }
