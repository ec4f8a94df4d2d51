"""Run a single job or the full service: ``python -m volkeeper JOB INPUT [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

from volkeeper.functions.times import as_utc, present
from volkeeper.jobs import JOBS
from volkeeper.plans.service import serve
from volkeeper.session import build_session
from volkeeper.settings import Settings
from volkeeper.streaming.runner import Trigger


class _Option(NamedTuple):
    flag: str
    read: Callable[[str], object]
    about: str


def _is_descending(direction: str) -> bool:
    if direction not in ("asc", "desc"):
        raise ValueError(f"the sort direction must be asc or desc, got {direction!r}")
    return direction == "desc"


def _parse_integers(text: str) -> list[int]:
    return [int(token) for token in text.split()]


def _load_json_file(path: str) -> object:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parse_trigger(seconds: str) -> Trigger:
    return Trigger(period=int(seconds))


# Command-line options, keyed by the job parameter they set.
_OPTIONS = {
    "out_dir": _Option("--out", str, "folder of the store that the job commits to"),
    "model_dir": _Option("--model", str, "new folder to save the model in"),
    "settings": _Option("--config", Settings.from_file, "INI file with the settings"),
    "now": _Option(
        "--now", as_utc, "ISO 8601 instant to run for; the present by default"
    ),
    "until": _Option("--until", as_utc, "ISO 8601 instant up to which cycles are run"),
    "cycle_start": _Option(
        "--cycle-start", as_utc, "ISO 8601 instant at which the cycle began"
    ),
    "trigger": _Option(
        "--every", _parse_trigger, "keep running, with a trigger every so many seconds"
    ),
    "table": _Option("--table", str, "backup_data, queue_data or report_timestamp"),
    "filters": _Option(
        "--filter", json.loads, 'JSON object such as {"backup_status__gte": 2}'
    ),
    "sort_key": _Option("--sort-key", str, "column to sort by"),
    "descending": _Option("--sort-dir", _is_descending, "asc or desc"),
    "marker": _Option(
        "--marker", json.loads, "JSON object with id and sort key of the last row"
    ),
    "size": _Option("--size", int, "rows on a page"),
    "days": _Option("--days", int, "days to look back"),
    "fresh_seconds": _Option(
        "--fresh", int, "seconds for which a backup counts as fresh"
    ),
    "choices": _Option(
        "--choices", str.split, "durations to compare, separated by spaces"
    ),
    "periods": _Option(
        "--periods", _parse_integers, "seconds to compare, separated by spaces"
    ),
    "days_back": _Option(
        "--days-back", _parse_integers, "days to go back, separated by spaces"
    ),
    "schedules": _Option(
        "--schedules", json.loads, "JSON list of [depth, minimum interval]"
    ),
    "shortest": _Option(
        "--shortest", int, "fewest failures in a row that count as a streak"
    ),
    "share": _Option(
        "--share", float, "share of all requests from which a backup is reported"
    ),
    "version": _Option("--version", int, "number of a version of the store"),
    "volume_ids": _Option(
        "--volumes", str.split, "volume ids to look up, separated by spaces"
    ),
    "backup_ids": _Option(
        "--backups", str.split, "backup ids to look up, separated by spaces"
    ),
    "buckets": _Option(
        "--buckets", int, "number of buckets; by default it follows the size"
    ),
    "keep": _Option("--keep", int, "number of versions that must stay readable"),
    "options": _Option(
        "--jdbc", _load_json_file, "JSON file with JDBC properties such as the login"
    ),
    "connections": _Option(
        "--connections", int, "database connections to read over at once"
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="volkeeper", description="Manage volume backups."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (JOBS | {"serve": serve}).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _, source, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument("source", metavar=source.name.upper())
        subparser.add_argument(
            "--result", help="new folder for the returned rows, as Parquet"
        )
        for parameter in parameters:
            if option := _OPTIONS.get(parameter.name):
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    option.flag,
                    dest=parameter.name,
                    required=required,
                    help=option.about,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments and settings before starting Spark, then run the job."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    try:
        options = {
            name: _OPTIONS[name].read(args[name]) for name in _OPTIONS if args.get(name)
        }
    except (OSError, ValueError) as error:
        parser.error(str(error))
    if "now" in args:
        options.setdefault("now", present())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("volkeeper").setLevel(logging.INFO)
    result_df = args["job"](build_session(), args["source"], **options)
    if args["result"]:
        result_df.write.parquet(args["result"])
    else:
        result_df.show(truncate=100)


if __name__ == "__main__":
    main()
