"""What the history says about each volume: its chains, rhythm, failures and restore points."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from volkeeper.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    timestamp_sql,
    whole_seconds_between,
)
from volkeeper.operators.inventory import explode_attachments, opted_in
from volkeeper.operators.keyed import lookup_join, union_by_name
from volkeeper.operators.ordered import (
    Greatest,
    Nearest,
    OrderedGroups,
    OrderedGroupsFactory,
    Total,
)
from volkeeper.schemas import IS_FULL
from volkeeper.settings import Settings


def chains(history: DataFrame, volumes: OrderedGroupsFactory) -> DataFrame:
    """Each backup's chain within its volume and its place there.

    Incrementals before a volume's first full backup form chain 0, which has no base.
    """
    rows = history.filter("volume_id IS NOT NULL").selectExpr(
        "id", "backup_id", "volume_id", "created_at", f"{IS_FULL} AS is_full"
    )
    numbers = {
        "row_no": Total("1"),
        "chain_no": Total("int(is_full)"),
        "base_backup_id": Nearest("IF(is_full, backup_id, NULL)"),
        "continued": Nearest("NOT is_full", backward=True, inclusive=False),
    }
    bounds = {
        "first_no": Greatest("IF(is_full, row_no, 1)"),
        "last_no": Nearest("IF(continued, NULL, row_no)", backward=True),
    }
    numbered = volumes("created_at", "id").scan(rows, numbers, bounds)
    return numbered.selectExpr(
        "backup_id",
        "volume_id",
        "chain_no",
        "row_no - first_no + 1 AS position",
        "last_no - first_no + 1 AS chain_length",
        "base_backup_id",
    )


def depth_rule_departures(
    history: DataFrame, volumes: OrderedGroupsFactory, depth: int
) -> DataFrame:
    """The backups whose mode is not what the ``depth`` rows recorded before them called for."""
    rows = history.filter("volume_id IS NOT NULL").selectExpr(
        "id", "backup_id", "volume_id", f"{IS_FULL} AS is_full"
    )
    last_full = Greatest("IF(is_full, row_no, NULL)", inclusive=False)
    return (
        volumes("id")
        .scan(rows, {"row_no": Total("1")}, {"full_no": last_full})
        .selectExpr("*", "row_no - 1 - coalesce(full_no, 0) AS incrementals_before")
        .filter(f"row_no > {depth:d} AND is_full <> (incrementals_before >= {depth:d})")
        .selectExpr(
            "backup_id",
            "volume_id",
            "IF(is_full, 'early_full', 'overdue_full') AS finding",
            "incrementals_before",
        )
    )


def streaks(
    history: DataFrame, volumes: OrderedGroupsFactory, shortest: int
) -> DataFrame:
    """Each unbroken run of at least ``shortest`` failed backups of a volume.

    Rows are ordered by id, because failed ones may be dated back. A run is grouped with the
    success that ends it: they all have the same number of successes before them.
    """
    rows = history.filter(
        "volume_id IS NOT NULL AND backup_completed IN (0, 1)"
    ).selectExpr(
        "id", "volume_id", "IF(backup_completed = 1, created_at, NULL) AS good_at"
    )
    before = {
        "successes_before": Total("int(good_at IS NOT NULL)", inclusive=False),
        "last_good_at": Nearest("good_at", inclusive=False),
        "follows_failure": Nearest("good_at IS NULL", inclusive=False),
    }
    return (
        volumes("id")
        .scan(rows, before)
        .filter("good_at IS NULL OR follows_failure")
        .groupBy("volume_id", "successes_before")
        .agg(
            expr("min(id) AS first_id"),
            expr("max(id) FILTER (WHERE good_at IS NULL) AS last_id"),
            expr("count_if(good_at IS NULL) AS failures"),
            expr("max(last_good_at) AS last_good_at"),
            expr("max(good_at) AS recovered_at"),
        )
        .filter(f"failures >= {shortest:d}")
        .drop("successes_before")
    )


def spacing(
    history: DataFrame, volumes: OrderedGroupsFactory, min_interval: int
) -> DataFrame:
    """Per volume, the exact smallest, middle and largest gap between successful backups.

    The median comes from a count per gap length. A volume's gaps add up to the time it spans, so
    n different lengths take about n * n / 2 seconds: fewer than 80,000 fit into a century,
    however many backups there are.
    """
    rows = history.filter("backup_completed = 1 AND volume_id IS NOT NULL").select(
        "id", "volume_id", "created_at"
    )
    lengths = (
        volumes("created_at", "id")
        .scan(rows, {"previous_at": Nearest("created_at", inclusive=False)})
        .filter("previous_at IS NOT NULL")
        .withColumn("gap", whole_seconds_between("previous_at", "created_at"))
        .groupBy("volume_id", "gap")
        .agg(expr("count(*) AS times"), expr("min(previous_at) AS first_from"))
    )
    return (
        lengths.selectExpr(
            "*",
            "sum(times) OVER (PARTITION BY volume_id ORDER BY gap) AS up_to_here",
            "sum(times) OVER (PARTITION BY volume_id) AS gaps",
        )
        .groupBy("volume_id")
        .agg(
            expr("sum(times) + 1 AS backups"),
            expr("min(gap) AS min_gap_s"),
            expr("min(gap) FILTER (WHERE 2 * up_to_here >= gaps) AS median_gap_s"),
            expr("max(gap) AS max_gap_s"),
            expr("max_by(first_from, gap) AS longest_gap_from"),
            expr(f"sum(IF(gap < {min_interval:d}, times, 0)) AS too_close"),
        )
    )


def compute_coverage_gaps(
    volumes: DataFrame,
    history: DataFrame,
    fresh_seconds: int,
    since: datetime,
    now: datetime,
) -> DataFrame:
    """For each of the ``volumes``, how often and how long it had no fresh successful backup.

    All the time from ``since`` to ``now`` counts, also that before a volume's first backup. Volumes
    without a lapse are left out.
    """
    # Every volume starts with a backup that goes stale at `since`. It stands for all older ones.
    opening = timestamp_sql(since, fresh_seconds)
    recent = history.filter(
        f"backup_completed = 1 AND created_at > {opening} AND created_at <= {timestamp_sql(now)}"
    )
    rows = union_by_name(
        volumes.selectExpr("0L AS id", "volume_id", f"{opening} AS created_at"),
        recent.select("id", "volume_id", "created_at"),
    )
    stale_from = f"greatest(created_at + INTERVAL {fresh_seconds:d} SECOND, {timestamp_sql(since)})"
    return (
        OrderedGroups(history, "volume_id", "created_at", "id")
        .scan(rows, {"next_at": Nearest("created_at", backward=True, inclusive=False)})
        .withColumn(
            "micros",
            micros_between(stale_from, f"coalesce(next_at, {timestamp_sql(now)})"),
        )
        .filter("micros > 0")
        .groupBy("volume_id")
        .agg(
            expr("count(*) AS lapses"),
            expr(f"sum(micros) DIV {MICROS_PER_SECOND} AS exposed_s"),
            expr(f"max(micros) DIV {MICROS_PER_SECOND} AS longest_s"),
        )
        .join(volumes, "volume_id")
        .select(*volumes.columns, "lapses", "exposed_s", "longest_s")
    )


def get_usable_backups(history: DataFrame, remote: DataFrame) -> DataFrame:
    """The completed backups that the cloud can restore right now."""
    available = remote.filter("status = 'available'").select("backup_id")
    return history.filter("backup_completed = 1").join(available, "backup_id", "semi")


def get_latest_backups_as_of(
    volumes: DataFrame, backups: DataFrame, days_back: Sequence[int], now: datetime
) -> DataFrame:
    """Each volume's latest backup at or before several past instants, and the time it loses."""
    targets = {days: timestamp_sql(now, days * SECONDS_PER_DAY) for days in days_back}
    latest = "max(struct(created_at, id, backup_id))"
    found = backups.groupBy("volume_id").agg(
        *(
            expr(f"{latest} FILTER (WHERE created_at <= {target}) AS latest_{n}")
            for n, target in enumerate(targets.values())
        )
    )
    choices = ", ".join(
        f"struct({days:d} AS days_back, {target} AS target, latest_{n} AS latest)"
        for n, (days, target) in enumerate(targets.items())
    )
    loss = whole_seconds_between("latest.created_at", "target").alias("loss_s")
    return (
        volumes.select("volume_id")
        .join(found, "volume_id", "left")
        .selectExpr("volume_id", f"inline(array({choices}))")
        .select("volume_id", "days_back", "latest.backup_id", "latest.created_at", loss)
    )


def compute_backup_coverage(
    servers: DataFrame,
    volumes: DataFrame,
    backups: DataFrame,
    settings: Settings,
    fresh_after: datetime,
) -> DataFrame:
    """Per project, how many of its opted-in volumes have a fresh, a stale or no backup."""
    newest = backups.groupBy("volume_id").agg(
        expr(f"max(created_at) > {timestamp_sql(fresh_after)} AS is_fresh")
    )
    states = volumes.select("volume_id", "size_gb").join(newest, "volume_id", "left")
    wanted = explode_attachments(servers.filter(opted_in(settings))).select(
        "project_id", "volume_id"
    )
    return (
        lookup_join(wanted.distinct(), states, "volume_id", "inner")
        .groupBy("project_id")
        .agg(
            expr("count(*) AS volumes"),
            expr("count_if(is_fresh) AS fresh"),
            expr("count_if(NOT is_fresh) AS stale"),
            expr("count_if(is_fresh IS NULL) AS unprotected"),
            expr("sum(IF(is_fresh, 0, size_gb)) AS exposed_gb"),
        )
        .selectExpr("*", "fresh / volumes AS coverage")
    )


def compute_daily_totals(history: DataFrame, remote: DataFrame) -> DataFrame:
    """Totals per project and day, per project, per day and for the fleet."""
    return (
        history.join(remote.select("backup_id", "size_gb"), "backup_id", "left")
        .withColumn("day", expr("date(created_at)"))
        .cube("project_id", "day")
        .agg(
            expr(
                "array('project_day', 'project', 'day', 'fleet')[int(grouping_id())] AS level"
            ),
            expr("count(*) AS backups"),
            expr("count_if(backup_completed = 1) AS completed"),
            expr("count_if(incremental) AS incrementals"),
            expr("count(DISTINCT volume_id) AS volumes"),
            expr("coalesce(sum(size_gb), 0) AS stored_gb"),
        )
        .selectExpr("level", "* EXCEPT (level)", "completed / backups AS success_rate")
    )


def rank_matches(
    matches: DataFrame, asked: DataFrame, key: str, overflow: DataFrame
) -> DataFrame:
    """Each ``asked`` key with its ``matches``, numbered from the last recorded.

    A key without any has one row, at ``position`` 0: every key is numbered behind its own matches,
    and kept if none came before it. Large keys are sought in the stored rows ``overflow``.
    """
    is_match = {"is_match": lit(True)}
    groups = OrderedGroups(overflow.withColumns(is_match), key, "is_match", "id")
    rows = union_by_name(
        matches.withColumns(is_match), asked.withColumn("is_match", lit(False))
    )
    numbered = groups.scan(
        rows, {"position": Total("int(is_match)", backward=True)}, joined=True
    )
    return (
        numbered.filter("is_match OR position = 0")
        .selectExpr(f"{key} AS lookup_key", "position", *matches.columns)
        .withColumn(key, expr(f"IF(position > 0, {key}, NULL)"))
    )
