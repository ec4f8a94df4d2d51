"""Find benchmark passages in training text using a positional inverted index.

The index holds a posting (term, document, position) for each word of the corpus. Every window of a
benchmark item is a phrase query: the posting lists of its rarest terms are shifted by the terms'
offsets in the phrase and intersected. The few remaining candidates are verified against the
document's words, so the long posting lists of common words are never shuffled and hash collisions
cannot cause false matches.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Only DataFrame
operations are used; no Python runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from volkeeper.functions.binding import bind_once
from volkeeper.llm.corpus import row_id, exclude_rows
from volkeeper.llm.runtime import Workspace
from volkeeper.operators.keyed import lookup_join
from volkeeper.operators.sieve import KeyBloomFilter

WINDOW_SIZE = 10
SLOP = 2

# List separators individually: Java uses a lookup table for those, but tests ranges one by one.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{n:02X}" for n in range(128) if not chr(n).isalnum())
)
# Broadcast threshold for tables with a few numbers per benchmark word. Larger ones are shuffled.
_BROADCAST_ROWS = 1_000_000
# Posting lists are intersected within position buckets so long documents don't become hot keys.
_POSITION_BUCKET_SIZE = 64


def build_inverted_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index with the ``term``, ``document`` and ``position`` of every word.

    Persist it to check several benchmarks against the same corpus.
    """
    # Compute the key first: in the generator's select, the whole text would be hashed per word.
    texts = documents.select(xxhash64(row_id()).alias("document"), "text")
    words = texts.select("document", posexplode(_words()).alias("position", "word"))
    return words.select(
        xxhash64(_lower_ascii(col("word"))).alias("term"), "document", "position"
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_SIZE,
    slop: int = SLOP,
    lists: int = 2,
    index: DataFrame | None = None,
) -> DataFrame:
    """Find every occurrence of a benchmark item's windows in the documents.

    A window is ``window`` consecutive words of an item; a shorter item is a single window, and an
    item without words has none. A window matches where its words appear in order with at most
    ``slop`` other words between them. Returns distinct rows of ``row_id``, ``doc_id``, ``item_id``,
    ``first_word`` and ``last_word`` (zero-based) and ``gaps``, which is 0 for an exact match.

    Args:
        lists: number of posting lists to intersect per window, rarest terms first. Does not affect
            the result.
        index: the persisted output of :func:`build_inverted_index` for ``documents``. If omitted,
            an index is built for the benchmark's terms.
    """
    if window < 1 or slop < 0 or lists < 1:
        raise ValueError(
            "window and lists must be positive, and slop must not be negative"
        )
    with Workspace(documents.sparkSession, "decontamination") as workspace:
        windows = workspace.step(_extract_windows(benchmark, window))
        phrases = windows.select(xxhash64("words").alias("phrase"), "words").distinct()
        terms = phrases.selectExpr(
            "phrase", "posexplode(words) AS (offset, word)"
        ).selectExpr("phrase", "offset", "xxhash64(word) AS term")
        vocabulary = _broadcast_if_small(
            workspace.step(terms.select("term").distinct())
        )
        if index is None:
            index = workspace.step(
                build_inverted_index(documents).join(vocabulary, "term", "semi")
            )
        else:
            index = index.join(vocabulary, "term", "semi")
        queries = workspace.step(_select_rarest_terms(terms, index, lists))
        anchors = workspace.step(_intersect_postings(index, queries, lists, slop))
        texts = documents.select(row_id(), xxhash64(row_id()).alias("document"), "text")
        candidate_texts = KeyBloomFilter(
            anchors.select("document").distinct(), "document"
        ).caught(texts)
        candidates = lookup_join(anchors, phrases, "phrase", "inner")
        matches = _verify_matches(candidate_texts, candidates, slop).join(
            windows, "words"
        )
        columns = (
            "row_id",
            "row_id.doc_id",
            "item_id",
            "first_word",
            "last_word",
            "gaps",
        )
        return workspace.result(matches.select(*columns).distinct())


def summarize_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_SIZE,
    slop: int = SLOP,
) -> DataFrame:
    """Aggregate the output of :func:`find_benchmark_matches` for each document row.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches), ``n_items`` (items
    with an exact match), ``items_sha256`` (hash of their ids, sorted as strings and joined by
    commas), ``contaminated`` and ``n_near`` (matches with gaps). A null text has no words. An item
    with a null id still marks a document as contaminated, but is neither counted nor listed.
    Duplicate items count once, and duplicate documents each get an identical output row.
    """
    matches = find_benchmark_matches(documents, benchmark, window=window, slop=slop)
    match_stats = matches.groupBy("row_id").agg(
        expr(
            "collect_set(sequence(first_word, last_word)) FILTER (WHERE gaps = 0) AS spans"
        ),
        expr("collect_set(string(item_id)) FILTER (WHERE gaps = 0) AS items"),
        expr("count_if(gaps > 0) AS n_near"),
    )
    match_stats = match_stats.selectExpr(
        "row_id", "size(array_distinct(flatten(spans))) AS n_hit", "items", "n_near"
    )
    word_counts = documents.select(
        row_id(), size(_words()).cast("bigint").alias("n_words")
    )
    return lookup_join(word_counts, match_stats, "row_id").selectExpr(
        "row_id.doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(array_size(items), 0L) AS n_items",
        "sha2(concat_ws(',', sort_array(items)), 256) AS items_sha256",
        "coalesce(n_hit > 0, false) AS contaminated",
        "coalesce(n_near, 0) AS n_near",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_SIZE,
    slop: int = 0,
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_matches`. By default, only exact matches count."""
    matches = find_benchmark_matches(documents, benchmark, window=window, slop=slop)
    return exclude_rows(documents, matches)


def _words() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(_WORD_PATTERN), 0)


def _lower_ascii(word: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is much faster, but also changes non-ASCII letters."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    return broadcast(table) if table.count() <= _BROADCAST_ROWS else table


def _extract_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window))

    window_words = explode(
        bind_once(transform(_words(), _lower_ascii), sliding_windows)
    )
    return (
        benchmark.select("item_id", window_words.alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )


def _select_rarest_terms(terms: DataFrame, index: DataFrame, lists: int) -> DataFrame:
    """Select each phrase's ``rarest`` terms and their offsets.

    Phrases with a term missing from the corpus are dropped. A phrase with fewer than ``lists``
    terms is padded by repeating the last one.
    """
    term_counts = lookup_join(terms, index.groupBy("term").count(), "term")
    ranked = term_counts.groupBy("phrase").agg(
        expr("sort_array(collect_list(struct(count, offset, term))) AS terms")
    )
    rarest_expr = f"transform(sequence(1, {lists}), n -> terms[least(n, size(terms)) - 1]) AS rarest"
    return ranked.filter("terms[0].count IS NOT NULL").selectExpr("phrase", rarest_expr)


def _intersect_postings(
    index: DataFrame, queries: DataFrame, lists: int, slop: int
) -> DataFrame:
    """Return the postings of each phrase's rarest term that are candidate matches.

    A posting qualifies if the next rarest terms occur within ``slop`` of their expected positions.
    """
    queries = _broadcast_if_small(queries)
    candidates = index.join(queries, expr("term = rarest[0].term")).selectExpr(
        "document",
        "phrase",
        "position AS anchor",
        "rarest[0].offset AS offset",
        "rarest",
    )
    width = _POSITION_BUCKET_SIZE + 2 * slop
    buckets_expr = f"explode(sequence(floor((position - {2 * slop}) / {width}), position DIV {width}))"
    for rank in range(1, lists):
        postings = index.join(
            queries, expr(f"term = rarest[{rank}].term"), "semi"
        ).selectExpr("document AS other", "term", "position", f"{buckets_expr} AS zone")
        expected_position = f"anchor - offset + rarest[{rank}].offset"
        join_condition = f"""
            other = document AND term = rarest[{rank}].term
            AND zone = floor(({expected_position} - {slop}) / {width})
            AND abs(position - ({expected_position})) <= {slop}"""
        candidates = candidates.join(postings, expr(join_condition), "semi")
    return candidates.drop("rarest")


def _verify_matches(texts: DataFrame, candidates: DataFrame, slop: int) -> DataFrame:
    """Return the shortest span around each candidate containing the phrase's ``words`` in order."""

    def match_span(doc_words: Column, candidate: Column) -> Column:
        words = candidate["words"]
        anchor = candidate["anchor"]
        offset = candidate["offset"]
        max_lookback = least(anchor, offset + slop)
        left_length = _match_length(
            reverse(F.slice(doc_words, anchor - max_lookback + 1, max_lookback)),
            reverse(F.slice(words, 1, offset)),
        )
        right_length = _match_length(
            F.slice(doc_words, anchor + 2, size(words) - offset - 1 + slop),
            F.slice(words, offset + 2, size(words)),
        )
        anchor_matches = _lower_ascii(get(doc_words, anchor)) == words[offset]
        return struct(
            words.alias("words"),
            (anchor - left_length).cast("bigint").alias("first_word"),
            (anchor + right_length).cast("bigint").alias("last_word"),
            when(anchor_matches, left_length + right_length + 1 - size(words)).alias(
                "gaps"
            ),
        )

    candidates_by_document = candidates.groupBy("document").agg(
        collect_set(struct("words", "anchor", "offset")).alias("places")
    )
    spans = bind_once(
        _words(),
        lambda doc_words: transform(
            "places", lambda candidate: match_span(doc_words, candidate)
        ),
    )
    candidate_texts = lookup_join(texts, candidates_by_document, "document", "inner")
    return candidate_texts.select("row_id", inline(spans)).filter(col("gaps") <= slop)


def _match_length(context: Column, target_words: Column) -> Column:
    """Return the length of the shortest context prefix with ``target_words`` in order, or null."""

    def match_subsequence(words: Column) -> Column:
        def advance(consumed: Column, word: Column) -> Column:
            remaining = F.slice(words, consumed + 1, size(words))
            return consumed + nullif(array_position(remaining, word), lit(0)).cast(
                "int"
            )

        return aggregate(target_words, lit(0), advance)

    return bind_once(transform(context, _lower_ascii), match_subsequence)
