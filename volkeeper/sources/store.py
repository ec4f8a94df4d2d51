"""Versioned Parquet storage for the service's state, with manifest-based atomic commits.

    versions/00000007.json        manifest listing the folders of every table in version 7
    tables/NAME/<random>/         immutable data written by Spark and shared between versions
    drafts/<random>               staged manifests and outbox batches, not yet published
    outbox/NAME/version=7/        requests and reports published by version 7

A job writes new folders and then publishes one manifest, so readers see all of its changes or
none, and orphaned files from a failed job are never read. Outbox batches are published only after
their manifest, so no request is sent for an uncommitted change. If a job fails between the two
steps, the next job publishes its batches.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from bisect import bisect_left
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from volkeeper.functions.times import as_utc
from volkeeper.operators.keyed import RowFilter, last_row_per_key, without
from volkeeper.schemas import COLUMNS, LOOKUP_KEYS, SERVICE_TABLES, to_ddl
from volkeeper.session import new_scratch_path, run_concurrently
from volkeeper.sources.files import Folder
from volkeeper.sources.observed import WriteMetrics, find_id_column, write_with_metrics
from volkeeper.sources.tables import conform_to_schema, empty_table, file_name

# Compact a table's append, upsert or delete folders once this many have accumulated.
MAX_FOLDERS = 32
# Rewrite a table once its deleted rows reach both this count and this fraction of the table.
REWRITE_ROWS = 1_000_000
COMPACTION_THRESHOLD = 0.125
_PATCH_NUMBER = "_patch"
_SPLIT_COLUMN = "half"
_ID_SCHEMA = {"id": "bigint"}
# Tombstone columns. These keys allow a deleted row to be dropped from a bucket without a shuffle.
REMOVAL_KEYS = _ID_SCHEMA | {"volume_id": "string", "backup_id": "string"}
# Streaming lookup keys are random, so min/max statistics cannot prune row groups. Each row group
# gets an adaptively sized Bloom filter instead.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": "true",
    "parquet.bloom.filter.fpp#{}": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#{}": "13",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
}

_log = logging.getLogger(__name__)


class ConcurrentCommit(RuntimeError):
    """Another job committed first. No changes were applied; retry the job."""


@dataclass
class StoredTable:
    """Metadata for a merge-on-read table: ``parts`` hold the base data, ``patches`` the upserts
    (latest row per ``key`` wins) and ``removals`` the tombstones by ``id``, counted in ``removed``.

    ``highest_id`` is the maximum id the table has ever held, or None for a plain input table.
    """

    columns: dict[str, str]
    parts: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: str | None = None
    removals: list[str] = field(default_factory=list)
    removed: int = 0
    highest_id: int | None = None

    @property
    def folders(self) -> list[str]:
        return self.parts + self.patches + self.removals


@dataclass(frozen=True)
class Progress:
    """A job's last committed timestamp or batch id, and the version that commit created."""

    step: str | int
    version: int


@dataclass
class Version:
    """A manifest of all tables, the outbox batches to publish, and each job's progress.

    ``follows_seed`` is true until a job modifies one of the service tables in this store.
    ``filings`` maps additional staged drafts to their final paths. ``notes`` holds small values
    that a job persists for its next run.
    """

    number: int
    job: str | None = None
    tables: dict[str, StoredTable] = field(default_factory=dict)
    outbox: dict[str, str] = field(default_factory=dict)
    progress: dict[str, Progress] = field(default_factory=dict)
    follows_seed: bool = False
    filings: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def table(self, name: str) -> StoredTable:
        """Return a table's metadata, defaulting to an empty table with the declared schema."""
        return self.tables.get(name) or StoredTable(COLUMNS[name], highest_id=0)


class Store:
    """A versioned table store rooted at one folder.

    With a ``seed_dir`` (plain Parquet or another store), the service tables track that directory's
    current contents until a job modifies one here. Seed data is referenced in place, not copied.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, seed_dir: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "store"))
        self._seed_dir = seed_dir

    def version_count(self) -> int:
        """Count versions by binary search. Numbers are contiguous, so no listing is needed."""

        def is_unused(version_number: int) -> bool:
            return not self.folder.exists(_manifest_name(version_number))

        upper_bound = 0
        while not is_unused(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_unused)

    def version(self, number: int) -> Version:
        """Load a version by number. A negative number returns the seed."""
        if number < 0:
            return self._seed()
        manifest = json.loads(self.folder.read_text(_manifest_name(number)))
        tables = {
            name: StoredTable(**table) for name, table in manifest.pop("tables").items()
        }
        progress = {
            job: Progress(**entry) for job, entry in manifest.pop("progress").items()
        }
        return Version(tables=tables, progress=progress, **manifest)

    def latest(self) -> Version:
        version = self.version(self.version_count() - 1)
        if version.follows_seed and version.number >= 0:
            version.tables |= self._seed().tables
        return version

    def last_of(self, job: str) -> Version:
        """Return the version committed by a job's last step."""
        return self.version(self.latest().progress[job].version)

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a table as of a version, defaulting to the latest."""
        return self.rows_of((version or self.latest()).table(name))

    def rows_of(
        self, table: StoredTable, key_filter: RowFilter = lambda rows: rows
    ) -> DataFrame:
        """Read a table with upserts and deletes merged in, applying ``key_filter`` first."""
        df = key_filter(self.read_folders(table.parts, table.columns))
        if table.patches:
            patches = key_filter(
                self.read_folders(table.patches, table.columns | {_PATCH_NUMBER: "int"})
            )
            latest_patches = last_row_per_key(patches, table.key, _PATCH_NUMBER).drop(
                _PATCH_NUMBER
            )
            df = df.join(patches.select(table.key), table.key, "anti").unionByName(
                latest_patches
            )
        if table.removals:
            df = without(
                df, self.read_folders(table.removals, _ID_SCHEMA), "id", table.removed
            )
        return df.select(*table.columns)

    def highest_id(self, table: StoredTable) -> int:
        """Return the maximum id a table has ever held. Only plain input tables need a scan."""
        id_column = find_id_column(table.columns)
        if table.highest_id is not None or id_column is None:
            return table.highest_id or 0
        ids = self.read_folders(table.folders, {id_column: "bigint"})
        return ids.selectExpr(f"greatest(max({id_column}), 0)").first()[0]

    def used_ids(self, name: str, version: Version) -> DataFrame:
        """Return the ids that a new row's ``id`` must exceed, accounting for deleted rows."""
        table = version.table(name)
        if table.highest_id is None:
            return self.read_folders(table.folders, _ID_SCHEMA)
        return self.spark.sql(f"SELECT {table.highest_id}L AS id")

    def read_folders(self, folders: list[str], columns: dict[str, str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *map(self.folder.path, folders)
        )

    def outbox(self, name: str) -> DataFrame:
        """Read all rows published to an outbox, with the ``version`` that published each."""
        columns = COLUMNS[name] | {"version": "int"}
        if not self.folder.exists(f"outbox/{name}"):
            return empty_table(self.spark, columns)
        return self.read_folders([f"outbox/{name}"], columns)

    def released(self, name: str, version: Version) -> DataFrame:
        """Read the rows that one committed version published to an outbox."""
        return self.read_folders([_batch_name(name, version.number)], COLUMNS[name])

    def create(self) -> None:
        """Initialize the store with empty service tables. No-op if it already has a version."""
        if self.version_count() == 0:
            change = self.begin("create")
            for name in SERVICE_TABLES:
                change.replace(name, empty_table(self.spark, COLUMNS[name]))
            change.commit()

    def begin(self, job: str, step: datetime | int | str | None = None) -> Change:
        """Begin a transaction. ``step`` is the timestamp or batch id the job is processing."""
        latest = self.latest()
        self.release(latest)
        return Change(self, latest, job, step)

    def release(self, version: Version) -> None:
        """Publish a committed version's outbox batches and filings, unless already published."""
        batches = {
            draft: _batch_name(n, version.number) for n, draft in version.outbox.items()
        }
        for draft, destination in (batches | version.filings).items():
            if self.folder.exists(draft):
                with suppress(FileExistsError):
                    self.folder.publish(draft, destination)

    def unused_folders(self, keep: int) -> list[str]:
        """List folders not referenced by the last ``keep`` versions or by any job's last step.

        Folders that a running job may still commit are newer than those versions and are excluded.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        latest = self.latest()
        retained_versions = range(latest.number + 1)[-keep:]
        if not retained_versions:
            return []
        referenced = set()
        for number in {
            *retained_versions,
            *(entry.version for entry in latest.progress.values()),
        }:
            version = self.version(number)
            referenced.update(
                version.outbox.values(), map(_get_write_root, version.filings)
            )
            for table in version.tables.values():
                referenced.update(map(_get_write_root, table.folders))
        candidates = self.folder.older_than(
            _manifest_name(retained_versions[0]), "{tables/*,drafts}/*"
        )
        return [self.folder.path(name) for name in candidates if name not in referenced]

    def _seed(self) -> Version:
        seed_version = Version(-1, follows_seed=bool(self._seed_dir))
        if self._seed_dir:
            seed_store = Store(self.spark, self._seed_dir)
            seed_tables = seed_store.latest().tables
            for name in SERVICE_TABLES:
                table = seed_tables.get(name) or StoredTable(
                    COLUMNS[name], [file_name(name)]
                )
                for folders in (table.parts, table.patches, table.removals):
                    folders[:] = map(seed_store.folder.path, folders)
                seed_version.tables[name] = table
        return seed_version


class Change:
    """A transaction that builds a store's next version. Nothing is visible until :meth:`commit`.

    ``is_new`` is false if the job has already committed this step or a later one. A restarted
    job can then skip processing and read its previously committed output::

        change = store.begin("job", now)
        if change.is_new:
            decisions = change.record("decisions", decide(change.read(QUEUE)))
            change.replace(QUEUE, build_next_queue(decisions))
            change.send(CLOUD_CREATES, requests(decisions))
            change.commit()
        return change.read("decisions")

    Writes are deferred until the rows are first read back. The commit flushes the rest together.
    """

    def __init__(
        self, store: Store, base: Version, job: str, step: datetime | int | str | None
    ):
        self.store = store
        self.base = base
        tables, progress, notes = copy.deepcopy(
            (base.tables, base.progress, base.notes)
        )
        self.version = Version(
            base.number + 1, job, tables, progress=progress, notes=notes
        )
        # The output folder assigned to each DataFrame, and the pending writes by folder.
        self._folders: dict[DataFrame, str] = {}
        self._unwritten: dict[str, DataFrame] = {}
        self._figures: dict[str, WriteMetrics] = {}
        self._highest_ids: dict[str, int] = {}
        if step is not None:
            self.advance(job, step)
        self.is_new = (
            step is None or self.version.progress[job].version == self.version.number
        )
        if not self.is_new:
            self.version = store.version(base.progress[job].version)

    def advance(self, name: str, step: datetime | int | str) -> str | int:
        """Advance a job or clock monotonically to ``step`` and return its current position."""
        target_step = as_utc(step).isoformat() if isinstance(step, datetime) else step
        progress = self.version.progress
        if name not in progress or progress[name].step < target_step:
            progress[name] = Progress(target_step, self.version.number)
        return progress[name].step

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        if table := self.version.tables.get(name):
            self._write(table.folders)
        return self.store.read(name, self.version)

    def record(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table and read it back, avoiding recomputation downstream."""
        self.replace(name, rows)
        materialized_df = self.read(name)
        self._folders[materialized_df] = self._folders[rows]
        return materialized_df

    def record_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Materialize several tables concurrently. See :meth:`record`."""
        self._write([self._folder_for(name, df) for name, df in tables.items()])
        return {name: self.record(name, df) for name, df in tables.items()}

    def figures(self, name: str) -> WriteMetrics:
        """Return the write metrics of a table that this transaction wrote with :meth:`record`."""
        (folder,) = self.version.tables[name].parts
        return self._figures[folder]

    def divide(
        self, rows: DataFrame, condition: str, matched_name: str, unmatched_name: str
    ) -> list[DataFrame]:
        """Materialize two tables in one pass: the rows matching ``condition``, and the rest."""
        folder = f"tables/{unmatched_name}/{uuid.uuid4().hex}"
        labelled_df = rows.withColumn(
            _SPLIT_COLUMN,
            expr(f"IF({condition}, '{matched_name}', '{unmatched_name}')"),
        )
        self._figures[folder] = write_with_metrics(
            labelled_df, self.store.folder.path(folder), by=_SPLIT_COLUMN
        )
        splits = []
        for name in (matched_name, unmatched_name):
            partition_folder = f"{folder}/{_SPLIT_COLUMN}={name}"
            self.store.folder.make(partition_folder)
            self.version.tables[name] = StoredTable(
                dict(rows.dtypes), [partition_folder]
            )
            splits.append(self.read(name))
            self._folders[splits[-1]] = partition_folder
        return splits

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``."""
        columns = COLUMNS.get(name) or dict(rows.dtypes)
        self.version.tables[name] = StoredTable(columns, [self._folder_for(name, rows)])

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, compacting earlier appends only when there are too many."""
        table = self.version.tables.get(name)
        if table is None:
            self.replace(name, rows)
            return
        if len(table.parts) > MAX_FOLDERS:
            self._write(table.parts)
            appended_df = self.store.read_folders(table.parts[1:], table.columns)
            table.parts[1:] = [self._folder_for(name, appended_df)]
        table.parts.append(self._folder_for(name, rows))

    def upsert(self, name: str, rows: DataFrame, key: str) -> None:
        """Insert or update rows by a unique, non-null key, writing them as a patch."""
        if name not in self.version.tables:
            self.replace(name, rows)
            return
        if len(self.version.tables[name].patches) >= MAX_FOLDERS:
            self._merge_patches(name)
        table = self.version.tables[name]
        table.key = key
        patch = rows.select(*table.columns).withColumn(
            _PATCH_NUMBER, lit(len(table.patches))
        )
        table.patches.append(self._schedule(f"tables/{name}", patch))

    def remove(self, name: str, rows: DataFrame) -> None:
        """Permanently delete rows by ``id``. Usually only tombstones are written."""
        table = self.version.table(name)
        read = self.store.read_folders
        key_schema = {
            key: dtype for key, dtype in REMOVAL_KEYS.items() if key in table.columns
        }
        if not key_schema.keys() <= set(rows.columns):
            rows = self.read(name).join(rows.select("id"), "id", "semi")
        folder = self._schedule(f"tables/{name}", rows.select(*key_schema))
        self._write([folder, *table.folders])
        if not self._figures[folder].rows:
            return
        table.removals.append(folder)
        table.removed += self._figures[folder].rows
        if (
            REWRITE_ROWS
            <= table.removed
            >= COMPACTION_THRESHOLD * read(table.parts, _ID_SCHEMA).count()
        ):
            self.replace(name, self.read(name))
        elif len(table.removals) > MAX_FOLDERS:
            table.removals = [
                self._schedule(f"tables/{name}", read(table.removals, key_schema))
            ]

    def used_ids(self, name: str) -> DataFrame:
        """Return :meth:`Store.used_ids` for this transaction's base version."""
        return self.store.used_ids(name, self.base)

    def note_highest_id(self, name: str, max_id: int | None) -> None:
        """Cache a plain input table's known maximum id so the commit does not have to scan it."""
        table = self.base.table(name)
        if table.highest_id is None and table == self.version.table(name):
            self._highest_ids[name] = max(max_id or 0, 0)

    def send(self, name: str, rows: DataFrame) -> None:
        """Stage rows to be published to an outbox after the commit."""
        self.version.outbox[name] = self._schedule(
            "drafts", conform_to_schema(rows, COLUMNS[name])
        )

    def sent(self, name: str) -> DataFrame:
        """Read the rows this version published to an outbox. Only valid after the commit."""
        return self.store.released(name, self.version)

    def commit(self) -> None:
        """Flush pending writes, publish the manifest, then publish its outbox batches."""
        tables = self.version.tables
        base_tables = self.base.tables
        changed_names = [
            name for name in tables if tables[name] != base_tables.get(name)
        ]
        max_id_lookups = [
            partial(self._carry_highest_id, name) for name in changed_names
        ]
        run_concurrently(
            self.store.spark,
            [partial(self._write, list(self._unwritten)), *max_id_lookups],
        )
        for name in changed_names:
            self._take_stock(tables[name])
        self.version.follows_seed = self.base.follows_seed and all(
            name not in changed_names for name in SERVICE_TABLES
        )
        draft = f"drafts/{uuid.uuid4().hex}.json"
        self.store.folder.write(
            draft, json.dumps(asdict(self.version), indent=1).encode()
        )
        try:
            self.store.folder.publish(draft, _manifest_name(self.version.number))
        except FileExistsError as error:
            raise ConcurrentCommit(
                f"version {self.version.number} already exists"
            ) from error
        self.store.release(self.version)
        _log.info(
            "%s committed version %d of %s",
            self.version.job,
            self.version.number,
            self.store.folder.root,
        )

    def _merge_patches(self, name: str) -> None:
        """Compact all patches into one, or rewrite the table at ``COMPACTION_THRESHOLD``."""
        table = self.version.tables[name]
        read = self.store.read_folders
        self._write(table.folders)
        patch_count, base_count = (
            read(folders, table.columns).count()
            for folders in (table.patches, table.parts)
        )
        if patch_count >= COMPACTION_THRESHOLD * base_count:
            self.replace(name, self.read(name))
        else:
            latest_patches = self.store.rows_of(
                StoredTable(table.columns, [], table.patches, table.key)
            )
            table.patches = []
            self.upsert(name, latest_patches, table.key)

    def _carry_highest_id(self, name: str) -> None:
        base_table = self.base.tables.get(name)
        max_id = self._highest_ids.get(name)
        if max_id is None:
            max_id = self.store.highest_id(base_table) if base_table else 0
        self.version.tables[name].highest_id = max_id

    def _take_stock(self, table: StoredTable) -> None:
        """Update a table's ``highest_id`` from write metrics and drop its empty new folders."""
        for folders in (table.parts, table.patches):
            for folder in list(folders):
                if metrics := self._figures.get(_get_write_root(folder)):
                    table.highest_id = max(table.highest_id, metrics.highest_id or 0)
                    if not metrics.rows:
                        folders.remove(folder)

    def _folder_for(self, name: str, rows: DataFrame) -> str:
        """Return the output folder for ``rows``. A DataFrame shared by tables is written once."""
        if rows not in self._folders:
            projected_df = rows.select(*COLUMNS[name]) if name in COLUMNS else rows
            self._folders[rows] = self._schedule(f"tables/{name}", projected_df)
        return self._folders[rows]

    def _schedule(self, parent: str, rows: DataFrame) -> str:
        folder = f"{parent}/{uuid.uuid4().hex}"
        self._unwritten[folder] = rows
        return folder

    def _write(self, folders: list[str]) -> None:
        pending = [folder for folder in folders if folder in self._unwritten]
        run_concurrently(
            self.store.spark,
            (partial(self._write_folder, folder) for folder in pending),
        )
        for folder in pending:
            del self._unwritten[folder]

    def _write_folder(self, folder: str) -> None:
        key = LOOKUP_KEYS.get(folder.split("/")[1])
        options = {
            name.format(key): value
            for name, value in _BLOOM_FILTER_OPTIONS.items()
            if key
        }
        path = self.store.folder.path(folder)
        self._figures[folder] = write_with_metrics(
            self._unwritten[folder], path, options
        )


def _get_write_root(part: str) -> str:
    """Return a write's root output folder, given that folder or a partition within it."""
    return "/".join(part.split("/")[: 2 if part.startswith("drafts/") else 3])


def _manifest_name(version_number: int) -> str:
    return f"versions/{version_number:08d}.json"


def _batch_name(outbox: str, version_number: int) -> str:
    return f"outbox/{outbox}/version={version_number}"
