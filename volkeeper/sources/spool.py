"""A sender that spools each report as a directory of files, for an external mail system to send.

    staged/<run>/<report>/      being written
    ready/<report>/             complete: page-000001.eml and so on, and one to-* file per address
    sent/<report>/              where the mail system moves a report after sending it

Pages and addresses are staged by whichever task holds them, so a large project is distributed like
any other. Each report is then committed with a single rename, or aborted if any of its files
failed. Delivery is idempotent: a report that is already ready or sent is acknowledged again, so
neither a task retry nor a restart duplicates it. The file system must support directory renames.
This module is pickled by value to ship its code to the Python workers.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from email.message import EmailMessage
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, SubTreeFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from volkeeper.operators.delivery import ReportBatch
from volkeeper.operators.keyed import lookup_join, union_by_name
from volkeeper.session import written
from volkeeper.sources.files import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ADDRESS_PATTERN = r'\A[^\x00-\x20@,;<>()"]+@[^\x00-\x20@,;<>()"]+\z'
_REPORT_ID_EXPR = "sha2(concat_ws(' ', cycle_at, attempt, project_id), 256) AS report"


@dataclass(frozen=True)
class Spool:
    """A sender that writes reports to one spool directory.

    A report is ``rejected`` if it has receivers but none has a well-formed address, and
    ``deferred`` if one of its files cannot be written.
    """

    path: str

    def __call__(self, report_batch: ReportBatch) -> DataFrame:
        root = Folder(report_batch.reports.sparkSession, self.path).root
        run_id = uuid.uuid4().hex
        addresses_expr = (
            "IF(mode = 'list', split(receiver, ', '), array(trim(receiver)))"
        )
        addresses_df = (
            report_batch.receivers.filter("receiver IS NOT NULL")
            .selectExpr("project_id", f"explode({addresses_expr}) AS content")
            .distinct()
            .withColumn("is_usable", col("content").rlike(_ADDRESS_PATTERN))
        )
        reachability_df = addresses_df.groupBy("project_id").agg(
            expr("any(is_usable) AS is_reachable")
        )
        report_ids_df = report_batch.reports.selectExpr("project_id", _REPORT_ID_EXPR)
        reports_df = written(report_ids_df.join(reachability_df, "project_id", "left"))
        files_df = union_by_name(
            report_batch.pages.selectExpr(
                "*", "format_string('page-%06d.eml', page) AS file"
            ),
            addresses_df.filter("is_usable").selectExpr(
                "*", "'to-' || sha2(content, 256) AS file"
            ),
        )
        accepted_df = reports_df.filter("is_reachable IS NOT FALSE").select(
            "project_id", "report"
        )
        staged_df = _run_action(
            lookup_join(files_df, accepted_df, "project_id", "inner"),
            _stage_file,
            root,
            run_id,
        )
        staging_status_df = staged_df.groupBy("project_id", "report").agg(
            F.min("cause").alias("cause")
        )
        return union_by_name(
            _run_action(staging_status_df, _commit_or_abort, root, run_id).selectExpr(
                "project_id",
                "IF(cause IS NULL, 'delivered', 'deferred') AS outcome",
                "cause",
            ),
            reports_df.filter("NOT is_reachable").selectExpr(
                "project_id",
                "'rejected' AS outcome",
                "'no well-formed address' AS cause",
            ),
        )


_Action = Callable[[FileSystem, str, dict], "str | None"]


def _run_action(df: DataFrame, action: _Action, root: str, run: str) -> DataFrame:
    """Eagerly run ``action`` on every row, and return its report id and any failure ``cause``."""
    schema = "project_id string, report string, cause string"
    return written(
        df.mapInArrow(partial(_run_action_on_batches, action, root, run), schema)
    )


def _run_action_on_batches(
    action: _Action, root: str, run: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(quote(root, safe=":/@"))
    spool = SubTreeFileSystem(path, fs)
    for batch in batches:
        causes = []
        for row in batch.to_pylist():
            try:
                causes.append(action(spool, f"staged/{run}/{row['report']}", row))
            except (OSError, ValueError) as error:
                causes.append(f"{type(error).__name__}: {error}")
        report_keys = batch.select(["project_id", "report"])
        yield report_keys.append_column("cause", pa.array(causes, pa.string()))


def _stage_file(spool: FileSystem, staged: str, row: dict) -> None:
    data = row["content"].encode()
    if row["page"] is not None:
        message = EmailMessage()
        message["From"], message["Subject"] = row["sender"], row["subject"]
        message.set_content(row["content"], subtype="html")
        data = message.as_bytes()
    spool.create_dir(staged)
    with spool.open_output_stream(f"{staged}/{row['file']}") as file:
        file.write(data)


def _commit_or_abort(spool: FileSystem, staged: str, vote: dict) -> str | None:
    ready_dir = f"ready/{vote['report']}"
    sent_dir = f"sent/{vote['report']}"
    is_committed = any(
        info.type == FileType.Directory
        for info in spool.get_file_info([ready_dir, sent_dir])
    )
    if is_committed or vote["cause"]:
        with suppress(FileNotFoundError):
            spool.delete_dir(staged)
        return None if is_committed else vote["cause"]
    spool.create_dir("ready")
    spool.move(staged, ready_dir)
    return None
