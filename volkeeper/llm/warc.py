"""Read WARC files (ISO 28500) and parse their records and HTTP messages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    col,
    concat,
    concat_ws,
    get,
    inline,
    instr,
    isnull,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
)

from volkeeper.functions.binding import bind_once
from volkeeper.llm.runtime import iter_record_batches, configure_session
from volkeeper.llm.warc_stream import iter_records

_URL_PATTERN = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)
_DEFAULT_PORT_PATTERN = r"\A(?:(http:.*):80|(https:.*):443)\z"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_[a-z]+|gclid|fbclid|msclkid)="


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each ``record`` from the WARC files at a path or glob pattern.

    Files that end in ``.gz`` are decompressed. Each file is streamed by one task and must be
    accessible to PyArrow on the executors. A record with an incorrect Content-Length is read up to
    the next record or the end of the file, and :func:`parse_records` sets its ``is_whole`` to
    false. Corrupt gzip data raises an error that names the file.
    """
    configure_session(spark)
    schema = pa.schema({"record": pa.binary()})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            yield from iter_record_batches(
                ({"record": r} for r in iter_records(file_path)), schema, "record"
            )

    file_paths = spark.read.format("binaryFile").load(path).select("path")
    return file_paths.mapInArrow(read_files, "record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into columns. Missing or malformed fields are null.

    ``status``, ``headers`` and ``payload`` come from the HTTP message, with header names in
    lowercase. Lines may end in CRLF or a bare LF. ``is_whole`` is false if the record is marked as
    truncated, does not match its Content-Length, or has unterminated HTTP headers.
    """

    def get_field(name: str) -> Column:
        return nullif(btrim(get_header(col("fields"), name), lit("<>")), lit(""))

    content_length = get_field("content-length").try_cast("int")
    status = regexp_extract("message", r"\AHTTP/[0-9.]+ +([0-9]{3})", 1).try_cast("int")
    is_http = col("status").isNotNull()
    trailing = substr("rest", length("block") + 1).cast("string")
    length_matches = (length("block") == content_length) & (
        btrim(trailing, lit("\r\n")) == ""
    )
    is_whole = (
        length_matches
        & get_field("warc-truncated").isNull()
        & ~(is_http & isnull("body"))
    )
    parsed = (
        records.select(*_split_at_blank_line(col("record"), "head", "rest"))
        .select(_parse_headers(col("head")).alias("fields"), "rest")
        .withColumn("block", substring("rest", 1, content_length))
        .select("*", *_split_at_blank_line(col("block"), "message", "body"))
        .withColumn("status", status)
        .select(
            get_field("warc-record-id").alias("record_id"),
            lower(get_field("warc-type")).alias("type"),
            get_field("warc-target-uri").alias("url"),
            get_field("warc-date").try_cast("timestamp").alias("captured_at"),
            get_field("warc-profile").alias("profile"),
            get_field("warc-refers-to").alias("refers_to"),
            get_field("warc-refers-to-date")
            .try_cast("timestamp")
            .alias("refers_to_date"),
            is_whole.eqNullSafe(True).alias("is_whole"),
            "status",
            when(is_http, _parse_headers(col("message"))).alias("headers"),
            when(is_http, col("body")).alias("payload"),
        )
    )
    # The generator blocks predicate pushdown, which would re-parse the record for each field.
    return parsed.select(inline(array(struct("*"))))


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header called ``name``, which must be lowercase."""
    return get(headers["value"], array_position(headers["name"], name).cast("int") - 1)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host, and strips credentials, default ports and fragments. Resolves
    dot segments and decodes unnecessary percent escapes. Drops tracking query parameters and sorts
    the rest.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, n) for n in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    parameters = array_remove(
        split(bind_once(query, _normalize_percent_encoding), "&"), ""
    )
    parameters = F.filter(
        parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN)
    )
    sorted_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(
        origin,
        bind_once(bind_once(path, _normalize_percent_encoding), _remove_dot_segments),
    )
    return when(scheme != "", concat_ws("?", base_url, sorted_query))


def _split_at_blank_line(
    data: Column, head_alias: str, body_alias: str
) -> tuple[Column, Column]:
    """Return the text before the first blank line and the bytes after it (null without one)."""
    crlf_head, lf_head = (
        substring_index(data.cast("string"), sep, 1) for sep in ("\n\r\n", "\n\n")
    )
    body_offset = least(octet_length(crlf_head) + 3, octet_length(lf_head) + 2)
    body = when(
        body_offset <= length(data), substring(data, body_offset + 1, length(data))
    )
    return make_valid_utf8(least(crlf_head, lf_head)).alias(head_alias), body.alias(
        body_alias
    )


def _parse_headers(message: Column) -> Column:
    unfolded = regexp_replace(message, r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1),
        lambda line: struct(
            lower(trim(substring_index(line, ":", 1))).alias("name"),
            btrim(substr(line, instr(line, ":") + 1), lit(" \t")).alias("value"),
        ),
    )


def _normalize_percent_encoding(part: Column) -> Column:
    """Decode percent escapes of unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(token: Column) -> Column:
        hex_code = upper(substring(token, 2, 2))
        suffix = substr(token, lit(4))
        is_unreserved = hex_code.rlike("2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E")
        decoded = when(is_unreserved, unhex(hex_code).cast("string"))
        normalized = concat(decoded.otherwise(concat(lit("%"), hex_code)), suffix)
        return when(token.rlike(r"\A%\p{XDigit}{2}"), normalized).otherwise(token)

    tokens = transform(split(part, "(?=%)"), normalize_escape)
    return when(part.contains("%"), array_join(tokens, "")).otherwise(part)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*"), 0
    )
    return (
        when(path == "", "/")
        .when(path.contains("/."), aggregate(segments, lit(""), apply_segment))
        .otherwise(path)
    )
