"""Mix sources to target weights using pivotal dependent rounding.

A source that must supply 1.4 times its size contributes every document once, and a second time with
probability 0.4. Independent sampling would miss the target because of variance. The pivotal method
(Deville and Tillé, 1998) instead pairs two undecided documents and randomly transfers probability
between them, preserving the expected size, until one reaches 0 or 1. The other is then paired with
the next document. Rounding starts in the leaves of a tree, and each node passes its single residual
to its parent, so a source of any size is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from volkeeper.llm.corpus import NON_SPACE_PATTERN, row_id
from volkeeper.llm.runtime import Workspace
from volkeeper.operators.keyed import lookup_join
from volkeeper.operators.ordered import OrderedGroups, Total

_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for how much to sample from each source.

    Attributes:
        weights: a DataFrame of ``source`` and ``weight``, where duplicate sources are summed and a
            missing or null weight is 0; or a sequence of weights assigned round-robin to the
            sources in code point order. Null is treated as a regular source and sorts last.
        budget: size of the mix as a multiple of the corpus size.
        max_copies: maximum number of copies per document. Any shortfall caused by this cap is
            redistributed among the other sources in proportion to their weights.
        seed: random seed for rounding.
        fan_in: approximate number of documents or residuals processed per tree node.
    """

    weights: DataFrame | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 1024

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError("need budget >= 0, max_copies >= 1 and fan_in >= 2")


def build_mix_plan(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns each row's ``doc_id``, ``size`` (in words), ``source_size``, source ``target``, sampled
    word count ``taken``, ``copies`` and ``source``. A source deviates from its target by at most
    half a document, because the final residual is rounded to the nearest integer. The result is
    independent of row order and partitioning.

    A null or blank text has size 0 and is never sampled. Duplicate rows are rounded individually.
    """
    with Workspace(documents.sparkSession, "mixing") as workspace:
        return _compute_plan(documents, recipe, workspace).drop("row_id")


def mix_documents(documents: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Repeat each row of ``documents`` as many times as :func:`build_mix_plan` specifies."""
    with Workspace(documents.sparkSession, "mixing") as workspace:
        plan = _compute_plan(documents, recipe, workspace)
        copy_counts = workspace.result(
            plan.groupBy("row_id").agg(F.sum("copies").alias("times"))
        )
    rows = documents.select(_full_row_id(documents), struct("*").alias("row"))
    return _repeat_rows(
        rows.dropDuplicates(["row_id"]).join(copy_counts, "row_id")
    ).select("row.*")


def _repeat_rows(df: DataFrame) -> DataFrame:
    """Explode each row into ``times`` copies, indexed by ``repeat``.

    Rows with large counts are split into batches and distributed across tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    single_batch = df.where(f"times BETWEEN 1 AND {_BATCH_ROWS}").selectExpr(
        "*", "0L AS done"
    )
    multi_batch = df.where(f"times > {_BATCH_ROWS}").selectExpr(
        "*", f"explode(sequence(0, times - 1, {_BATCH_ROWS})) AS done"
    )
    return single_batch.unionByName(
        multi_batch.repartition(num_partitions, "row_id", "done")
    ).selectExpr(
        "* EXCEPT (times, done)",
        f"explode(sequence(done, least(done + {_BATCH_ROWS}, times) - 1)) AS repeat",
    )


def _full_row_id(documents: DataFrame) -> Column:
    non_text_columns = [
        col(f"`{name}`") for name in documents.columns if name != "text"
    ]
    return row_id(struct(*non_text_columns).cast("string"))


def _compute_plan(
    documents: DataFrame, recipe: MixRecipe, workspace: Workspace
) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(NON_SPACE_PATTERN))
    doc_sizes = documents.select(
        _full_row_id(documents),
        "source",
        word_count.cast("bigint").alias("size"),
        xxhash64(lit(recipe.seed), "doc_id", "text").alias("lot"),
    )
    # Count and number duplicate rows so that each gets its own sampling hash (`lot`).
    distinct_docs = workspace.step(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("times"))
    )
    sources = workspace.step(
        distinct_docs.groupBy("source").agg(
            expr("sum(size * times) AS source_size"),
            expr(f"ceil(sum(times) / {recipe.fan_in}) AS nodes"),
        )
    )
    targets = _compute_targets(
        workspace.step(_join_weights(sources, recipe.weights)), recipe
    )
    rate_sql = (
        f"least(coalesce(try_divide(target, source_size), 0), {recipe.max_copies})"
    )
    leaves = (
        lookup_join(_repeat_rows(distinct_docs), targets, "source", nulls_match=True)
        .withColumn("lot", xxhash64("lot", "repeat"))
        .selectExpr(
            "* EXCEPT (repeat)",
            "pmod(lot, nodes) AS node",
            f"IF(size = 0, 0, floor({rate_sql})) AS copies",
            f"({rate_sql} % 1) * size AS mass",
        )
    )
    max_nodes = sources.selectExpr("coalesce(max(nodes), 1)").first()[0]
    levels = _iter_sampling_levels(leaves, max_nodes, recipe.fan_in, workspace)
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "row_id.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
        "row_id",
    )


def _iter_sampling_levels(
    df: DataFrame, max_nodes: int, fan_in: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield the rows finalized at each level. ``max_nodes`` is the widest tree's leaf count."""
    while True:
        level = workspace.result(_sample_tree_level(df))
        yield level.where("mass = 0")
        if max_nodes == 1:
            return
        max_nodes = -(-max_nodes // fan_in)
        df = level.where("mass > 0").withColumns(
            {
                "node": expr(f"node DIV {fan_in}"),
                "nodes": expr(f"ceil(nodes / {fan_in})"),
            }
        )


def _join_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted = lookup_join(sources, source_weights, "source", nulls_match=True)
    else:
        keyed = sources.selectExpr("*", "0 AS corpus", "source IS NULL AS nameless")
        rank_aggs = {"rank": Total("1", inclusive=False)}
        ranked = OrderedGroups(keyed, "corpus", "nameless", "source").scan(
            keyed, rank_aggs
        )
        weight_array = lit([float(weight) for weight in weights])
        weighted = ranked.withColumn(
            "weight", weight_array[(col("rank") % len(weights)).cast("int")]
        )
    return weighted.select(
        *sources.columns, expr("greatest(double(weight), 0D) AS weight")
    )


def _compute_targets(sources: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute each source's target size by water-filling.

    The words per unit of weight increase until the sources fill the budget within their caps. The
    set of capped sources can only grow, and iteration stops once it no longer changes.
    """
    weight = col("weight")
    cap = col("source_size") * recipe.max_copies
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("supplied"),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")).alias(
                "open_weight"
            ),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap)
            ).drop("weight")
        n_capped = totals.n_full
        words_per_weight = max(
            words_per_weight,
            (recipe.budget * totals.size - totals.supplied) / float(totals.open_weight),
        )


def _sample_tree_level(undecided: DataFrame) -> DataFrame:
    """Round one tree level. ``mass`` is a row's probability of an extra copy times its size."""
    schema = to_arrow_schema(undecided.schema)

    def round_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        nodes = groupby(rows, itemgetter("source", "node"))
        rounded_rows = (
            row for _, node_rows in nodes for row in pivotal_rounding(node_rows)
        )
        while chunk := list(islice(rounded_rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    # Sort large documents first so that the final residual is likely to be a small document.
    return (
        undecided.repartition("source", "node")
        .sortWithinPartitions("source", "node", desc("size"), "lot", "mass", "row_id")
        .mapInArrow(round_partition, undecided.schema)
    )


def pivotal_rounding(rows: Iterator[dict]) -> Iterator[dict]:
    """Round the rows of one node pairwise, yielding all but one with a ``mass`` of 0.

    At the root, where ``nodes`` is 1, the residual row is rounded too.
    """
    residual = next(rows)
    random = Random(f"{residual['lot']} {residual['nodes']}").random
    for row in rows:
        total_mass = residual["mass"] + row["mass"]
        min_mass = max(total_mass - row["size"], 0)
        max_mass = min(total_mass, residual["size"])
        # The win probability preserves both expected values. The winner gets mass up to its size.
        residual_wins = random() * (max_mass - min_mass) < residual["mass"] - min_mass
        winner, loser = (residual, row) if residual_wins else (row, residual)
        if total_mass >= winner["size"]:
            yield _finalize_row(winner, taken=winner["mass"] > 0)
            residual = loser | {"mass": total_mass - winner["size"]}
        else:
            yield _finalize_row(loser, taken=False)
            residual = winner | {"mass": total_mass}
    yield (
        _finalize_row(residual, taken=2 * residual["mass"] > residual["size"] > 0)
        if residual["nodes"] == 1
        else residual
    )


def _finalize_row(row: dict, taken: bool) -> dict:
    return row | {"copies": row["copies"] + taken, "mass": 0.0}
