"""Drop lines whose template recurs across documents, such as footers and log lines.

Lines are parsed with a fixed-depth tree, as in Drain (He et al., ICWS 2017). Tokens containing a
digit become wildcards, and each line is assigned to a leaf by token count and leading tokens. Drain
then merges a leaf's lines sequentially, so its result depends on input order. Here each line instead
keeps the tokens that are most frequent in its leaf, and its other tokens become wildcards.

Only DataFrame operations are used; no Python runs on the executors. Leaves and templates serve only
as count and join keys, so the algorithm tolerates arbitrary skew in either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from volkeeper.functions.binding import bind_once
from volkeeper.llm.corpus import NON_SPACE_PATTERN, row_id
from volkeeper.llm.runtime import Workspace
from volkeeper.operators.keyed import lookup_join

WILDCARD = "<*>"
DEPTH = 2
SIMILARITY_THRESHOLD = 0.6
MIN_DOCUMENTS = 3

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"


def find_recurring_lines(
    documents: DataFrame,
    *,
    depth: int = DEPTH,
    similarity: float = SIMILARITY_THRESHOLD,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Find the lines whose template occurs in at least ``min_documents`` documents.

    Returns ``row_id``, ``doc_id``, ``line_no`` (zero-based), ``template`` and ``n_documents``. Text
    is split on line feeds, and blank lines have no template. Rows with identical text count as one
    document regardless of their ids, so a duplicated article is not mistaken for boilerplate.

    Args:
        depth: number of leading tokens that determine a line's leaf.
        similarity: minimum fraction of a line's remaining tokens that its template keeps.
    """
    if depth < 0 or not 0 < similarity <= 1 or min_documents < 2:
        raise ValueError("need depth >= 0, 0 < similarity <= 1 and min_documents >= 2")
    with Workspace(documents.sparkSession, "line-templates") as workspace:
        lines = workspace.step(_parse_lines(documents, depth))
        frequent_leaves = (
            lines.groupBy("leaf")
            .count()
            .filter(col("count") >= min_documents)
            .select("leaf")
        )
        distinct_lines = workspace.step(
            lookup_join(
                lines.select("leaf", "shape", "masked"),
                frequent_leaves,
                "leaf",
                "inner",
            ).distinct()
        )
        templates = workspace.step(
            _extract_templates(distinct_lines, depth, similarity)
        )
        matched_lines = lookup_join(
            lines.select("row_id", "line_no", "leaf", "shape"),
            templates.drop("template"),
            ["leaf", "shape"],
            "inner",
        )
        template_keys = ["leaf", "pattern"]
        recurring_templates = (
            matched_lines.groupBy(*template_keys)
            .agg(count_distinct("row_id.content").alias("n_documents"))
            .filter(col("n_documents") >= min_documents)
            .join(
                templates.select(*template_keys, "template").distinct(), template_keys
            )
        )
        recurring_lines = lookup_join(
            matched_lines, recurring_templates, template_keys, "inner"
        )
        columns = "row_id", "row_id.doc_id", "line_no", "template", "n_documents"
        return workspace.result(recurring_lines.select(*columns).distinct())


def drop_recurring_lines(
    documents: DataFrame,
    *,
    depth: int = DEPTH,
    similarity: float = SIMILARITY_THRESHOLD,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove the lines found by :func:`find_recurring_lines` from each document.

    Returns each row's ``doc_id``, remaining ``text``, original ``n_lines``, ``n_dropped`` and the
    sorted line numbers in ``dropped_lines``. A null or empty text is unchanged and has no lines. A
    document whose lines are all dropped is retained with an empty text.
    """
    recurring_lines = find_recurring_lines(
        documents, depth=depth, similarity=similarity, min_documents=min_documents
    )
    dropped = recurring_lines.groupBy("row_id").agg(
        sort_array(collect_list("line_no")).alias("gone")
    )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "gone")
        return array_join(transform(sort_array(line_numbers), lambda i: lines[i]), "\n")

    text = col("text")
    is_unchanged = col("gone").isNull()
    n_lines = when(text != "", size(split(text, "\n"))).otherwise(0)
    return lookup_join(documents.select(row_id(), "text"), dropped, "row_id").select(
        "row_id.doc_id",
        when(is_unchanged, text)
        .otherwise(bind_once(split(text, "\n"), rebuild_text))
        .alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        expr("coalesce(array_size(gone), 0L) AS n_dropped"),
        expr("coalesce(gone, array()) AS dropped_lines"),
    )


def _parse_lines(documents: DataFrame, depth: int) -> DataFrame:
    """Return each line's ``masked`` text, its ``leaf`` key and the masked text's hash, ``shape``.

    A line in which every token contains a digit is left unmasked, because it would otherwise match
    any row of numbers.
    """
    # Project row_id first: selected with a generator, it would rehash the full text for every line.
    texts = documents.select(row_id(), "text")
    lines = texts.select(
        "row_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line = col("line")
    should_mask = line.rlike("[0-9]") & line.rlike(_TOKEN_WITHOUT_DIGIT)
    masked = when(
        should_mask, regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    tokens = regexp_extract_all(masked, lit(NON_SPACE_PATTERN), 0).alias("tokens")
    return (
        lines.filter(line.rlike(NON_SPACE_PATTERN))
        .select("row_id", "line_no", tokens)
        .selectExpr(
            "row_id",
            "line_no",
            f"xxhash64(size(tokens), slice(tokens, 1, {depth})) AS leaf",
            "array_join(tokens, ' ') AS masked",
        )
        .withColumn("shape", xxhash64("masked"))
    )


def _extract_templates(
    distinct_lines: DataFrame, depth: int, similarity: float
) -> DataFrame:
    """Return the ``template`` and its hash, ``pattern``, for each distinct line in a leaf.

    A token's support is the number of distinct lines in the leaf that have it at the same position.
    Each line keeps enough of its highest-support tokens to reach ``similarity``, including ties. A
    line that resembles no other therefore keeps all its tokens.
    """
    tokens = distinct_lines.selectExpr(
        "leaf", "shape", "posexplode(split(masked, ' ')) AS (place, token)"
    ).filter(f"place >= {depth}")
    tokens = tokens.selectExpr(
        "leaf", "shape", "place", "xxhash64(leaf, place, token) AS field"
    )
    shared_tokens = (
        tokens.groupBy("field").agg(count("*").alias("support")).filter("support > 1")
    )
    supports = (
        lookup_join(tokens, shared_tokens, "field", "inner")
        .groupBy("leaf", "shape")
        .agg(
            expr("sort_array(collect_list(struct(support, place)), false) AS supports")
        )
    )
    min_tokens_sql = f"int(ceil({similarity} * (size(tokens) - {depth})))"
    return (
        distinct_lines.join(supports, ["leaf", "shape"], "left")
        .withColumn("tokens", split("masked", " "))
        .withColumn("bar", expr(f"get(supports, {min_tokens_sql} - 1).support"))
        .withColumn(
            "template",
            when(col("bar").isNull(), col("masked")).otherwise(
                _mask_low_support_tokens(depth)
            ),
        )
        .select("leaf", "shape", "template", xxhash64("template").alias("pattern"))
    )


def _mask_low_support_tokens(depth: int) -> Column:
    """Join ``tokens`` into a line, masking those with support below the ``bar`` threshold."""
    constant_positions = (
        "transform(filter(supports, s -> s.support >= bar), s -> s.place)"
    )
    wildcard_positions = (
        f"array_except(sequence({depth}, size(tokens) - 1), {constant_positions})"
    )
    indexed_tokens = f"""concat(
        transform({constant_positions}, place -> struct(place AS place, tokens[place] AS token)),
        transform({wildcard_positions}, place -> struct(place AS place, '{WILDCARD}' AS token)))"""
    return expr(
        f"array_join(concat(slice(tokens, 1, {depth}), sort_array({indexed_tokens}).token), ' ')"
    )
