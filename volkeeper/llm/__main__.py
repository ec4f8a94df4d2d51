"""Run one corpus job: ``python -m volkeeper.llm JOB CORPUS_DIR [--result FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from volkeeper.llm import jobs
from volkeeper.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="volkeeper.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", metavar="CORPUS_DIR")
        subparser.add_argument(
            "--result", help="new folder for the returned rows, as Parquet"
        )
        if "out_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--out", dest="out_dir", help="new folder for the job's files"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=100)


if __name__ == "__main__":
    main()
