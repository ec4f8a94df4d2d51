"""An index of volumes by next expiry date, maintained incrementally across retention cycles.

Future entries are stored in ``days/expiry_index`` and are not read until they are due. Due entries
are few, and stay in the ``pending_expiries`` table until their backup is removed from the history.
Every cycle therefore re-evaluates volumes whose deletion is blocked, or requested but not complete.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from volkeeper.functions.times import as_utc
from volkeeper.operators import expiries, retention
from volkeeper.operators.keyed import (
    lookup_join,
    filter_by_keys,
    union_by_name,
    without,
)
from volkeeper.schemas import EXPIRY_INDEX, HISTORY, PENDING_EXPIRIES
from volkeeper.settings import Settings
from volkeeper.sources.daily import append_by_day, read_day_partitions
from volkeeper.sources.history import History
from volkeeper.sources.store import Change

_INDEXED_SPANS = "indexed_spans"


class ExpiryIndex:
    """The expiry index for one retention cycle. Call :meth:`due_backups`, then :meth:`refile`.

    ``overrides`` is the materialized per-server result of
    :func:`~volkeeper.operators.expiries.get_retention_overrides`. The index is rebuilt from one
    full scan of the history if it does not exist, if the default retention has changed, or if the
    history was modified by anything other than appends and deletes.
    """

    def __init__(
        self, change: Change, overrides: DataFrame, settings: Settings, now: datetime
    ):
        self._change = change
        self._spans = overrides
        self._settings = settings
        self._now = as_utc(now)
        store = change.store
        table = change.base.table(HISTORY)
        first_part_info = [
            [part, store.folder.changed_at(part)] for part in table.parts[:1]
        ]
        fingerprint = [settings.retention_time, first_part_info, table.patches]
        previous_state = change.base.notes.get(EXPIRY_INDEX)
        self._last = (
            previous_state
            if previous_state and previous_state["basis"] == fingerprint
            else None
        )
        self._note = {
            "basis": fingerprint,
            "since": self._last["since"] if self._last else change.version.number,
            "day": self._now.date().isoformat(),
            "highest_id": store.highest_id(table),
        }
        self._history = History(store, change.base)

    def due_backups(self) -> DataFrame:
        """Return expired history rows, the rest of their chains, and all rows without a volume."""
        due_df = self._rows_of_due_volumes.filter(
            "(created_at > chains_end) IS NOT TRUE"
        )
        null_volume_df = self._history.rows.filter("volume_id IS NULL")
        return self._change.record(
            "due_backups", union_by_name(due_df.drop("chains_end"), null_volume_df)
        )

    def refile(self, removed_df: DataFrame) -> None:
        """Reindex the due volumes, excluding the rows in ``removed_df``, and add new entries."""
        change = self._change
        newer_df = self._rows_of_due_volumes.filter("created_at > chains_end")
        remaining_df = without(
            change.read("due_backups"), removed_df, "id", removed_df.count()
        )
        candidates_df = change.read("watched_expiries")
        due_df = change.read("due_volumes")
        not_due_df = lookup_join(candidates_df, due_df, "volume_id", "anti")
        entries_df = union_by_name(
            not_due_df, expiries.build_expiry_entries(remaining_df, newer_df)
        )
        dated_df = expiries.with_earliest_expiry_day(
            entries_df, self._spans, self._settings, self._now
        )
        is_pending = f"day <= DATE '{self._note['day']}'"
        _, future_df = change.divide(
            dated_df, is_pending, PENDING_EXPIRIES, "later_expiries"
        )
        append_by_day(change, EXPIRY_INDEX, future_df.hint("rebalance", "day"))
        change.replace(_INDEXED_SPANS, self._spans)
        change.version.notes[EXPIRY_INDEX] = self._note

    @cached_property
    def _rows_of_due_volumes(self) -> DataFrame:
        change = self._change
        default_cutoff = self._settings.retention.before(self._now)
        candidates_df = change.record(
            "watched_expiries", expiries.build_expiry_entries(*self._sources())
        )
        expired_df = retention.apply_cutoffs(
            candidates_df, self._spans.drop("span"), default_cutoff
        ).filter("expired")
        cutoffs_df = expired_df.groupBy("volume_id").agg(
            F.max("cutoff").alias("cutoff")
        )
        due_df = change.record("due_volumes", cutoffs_df)
        chain_ends_df = change.record(
            "chain_ends", expiries.find_chain_ends(self._history.of_volumes(due_df))
        )
        return self._history.of_volumes(chain_ends_df)

    def _sources(self) -> list[DataFrame]:
        """Return the due index entries, and history rows that are new or whose retention changed."""
        change = self._change
        previous_state = self._last
        history_df = self._history.rows
        if previous_state is None:
            return [history_df]
        today = self._note["day"]
        indexed_df = read_day_partitions(
            change.store, EXPIRY_INDEX, lambda day: previous_state["day"] < day <= today
        )
        sources = [
            change.read(PENDING_EXPIRIES),
            indexed_df.filter(col("version") >= previous_state["since"]),
            history_df.filter(col("id") > previous_state["highest_id"]),
        ]
        changed_df = expiries.find_changed_servers(
            change.read(_INDEXED_SPANS), self._spans
        )
        changed_df = change.record("changed_servers", changed_df)
        if change.figures("changed_servers").rows:
            sources.append(filter_by_keys(history_df, changed_df, "instance_id"))
        return sources
