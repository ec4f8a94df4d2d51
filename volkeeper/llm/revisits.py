"""Resolve "not modified" revisit records in a web archive to their original content.

When a crawler receives status 304, it stores a revisit record without a payload. The payload is
taken from the latest earlier full response for the same canonical URL, provided that their
validators match. The stored headers are then updated with the revisit's headers, as in an HTTP
cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    split,
    when,
    xxhash64,
)

from volkeeper.functions.binding import bind_once
from volkeeper.llm.runtime import Workspace
from volkeeper.llm.warc import canonicalize_url, get_header, parse_records
from volkeeper.operators.keyed import lookup_join
from volkeeper.operators.ordered import Nearest, OrderedGroups

# Hop-by-hop headers and headers that describe the stored payload. A 304 must not update either.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_IS_FULL_RESPONSE = "type = 'response' AND status = 200 AND is_whole"
_IS_REVISIT = """
    type IN ('revisit', 'response') AND status = 304
    OR type = 'revisit' AND endswith(profile, '/server-not-modified')"""


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit among the WARC records in the ``record`` column.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``, the
    ``original_id`` and ``original_at`` of the latest strictly earlier full response, and an
    ``outcome``:

    * ``resolved``: the row has that response's ``payload`` and the merged ``headers``.
    * ``validator_mismatch``: the revisit validates a different version than the stored one.
    * ``refers_elsewhere``: the revisit references another record or date and has no validator.
    * ``no_original``: there is no earlier full response.
    * ``malformed``: the revisit's URL or date is missing or cannot be parsed.

    A full response is a complete response with status 200. Timestamp ties are broken by the
    greatest record id. Duplicate revisits produce duplicate rows. Null records, unparseable records
    and other record types produce no rows. The input may be arbitrarily skewed by URL.
    """
    parsed = parse_records(records).filter(f"({_IS_FULL_RESPONSE}) OR ({_IS_REVISIT})")
    with Workspace(records.sparkSession, "revisits") as workspace:
        captures = workspace.result(
            parsed.select(
                "*",
                canonicalize_url(col("url")).alias("canonical_url"),
                expr(f"coalesce({_IS_FULL_RESPONSE}, false) AS is_full"),
                xxhash64("headers", "payload").alias("content"),
                monotonically_increasing_id().alias("capture"),
            )
        )
    order_cols = "captured_at", "is_full", "record_id", "content", "capture"
    has_url_and_date = "canonical_url IS NOT NULL AND captured_at IS NOT NULL"
    latest_response = {
        "source": Nearest(f"IF(is_full AND {has_url_and_date}, capture, NULL)")
    }
    revisits = (
        OrderedGroups(captures, "canonical_url", *order_cols)
        .scan(captures.drop("payload"), latest_response)
        .filter("NOT is_full")
    )
    originals = captures.filter("is_full").selectExpr(
        "capture AS source",
        "record_id AS original_id",
        "captured_at AS original_at",
        "headers AS stored",
        "payload",
    )
    validators_match = _validators_match(col("stored"), col("headers"))
    refers_elsewhere = expr("refers_to != original_id OR refers_to_date != original_at")
    outcome = (
        when(~expr(has_url_and_date), "malformed")
        .when(col("source").isNull(), "no_original")
        .when(~validators_match, "validator_mismatch")
        .when(validators_match.isNull() & refers_elsewhere, "refers_elsewhere")
        .otherwise("resolved")
    )
    is_resolved = col("outcome") == "resolved"
    return (
        lookup_join(revisits, originals, "source")
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            "original_id",
            "original_at",
            "outcome",
            when(is_resolved, _merge_headers(col("stored"), col("headers"))).alias(
                "headers"
            ),
            when(is_resolved, col("payload")).alias("payload"),
        )
    )


def _validators_match(stored: Column, revisit: Column) -> Column:
    """Return whether a 304 validates the stored response, or null if the 304 has no validator.

    A strong ETag matches only the same strong ETag; a weak ETag matches the same tag, weak or
    strong. Last-Modified is compared only when the 304 has no ETag.
    """
    etag = get_header(revisit, "etag")
    stored_etag = get_header(stored, "etag")
    date = get_header(revisit, "last-modified")
    stored_date = get_header(stored, "last-modified")
    etag_matches = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        concat(lit("W/"), stored_etag)
    )
    return when(etag.isNotNull(), etag_matches).when(
        date.isNotNull(), date.eqNullSafe(stored_date)
    )


def _merge_headers(stored: Column, revisit: Column) -> Column:
    """Return the stored headers that the 304 does not replace, followed by its allowed headers."""
    connection = F.filter(revisit, lambda h: h["name"] == "connection")["value"]
    hop_by_hop = split(lower(replace(concat_ws(",", connection), lit(" "))), ",")
    allowed = _drop_headers(
        F.filter(revisit, lambda h: ~h["name"].isin(*PROTECTED_HEADERS)), hop_by_hop
    )
    merged = bind_once(
        allowed, lambda updates: concat(_drop_headers(stored, updates["name"]), updates)
    )
    return coalesce(merged, stored)


def _drop_headers(headers: Column, names: Column) -> Column:
    return bind_once(
        names,
        lambda excluded: F.filter(
            headers, lambda h: ~array_contains(excluded, h["name"])
        ),
    )
