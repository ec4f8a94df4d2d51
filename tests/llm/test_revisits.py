"""Test that WARC revisits resolve to the correct response payload. All records are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.support import simulate_large_tables, index_by_key, values
from volkeeper.llm import warc_stream
from volkeeper.llm.revisits import PROTECTED_HEADERS, resolve_revisits
from volkeeper.llm.warc import canonicalize_url, parse_records, read_records

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(
    record_id,
    url,
    offset_seconds,
    status,
    *headers,
    body=b"",
    fields=(),
    kind=None,
    end="\r\n",
):
    block = end.join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body
    block = block if status else b""
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {kind or ('revisit' if status in (304, None) else 'response')}",
        f"warc-record-id: <{record_id}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2024-03-10T07:{offset_seconds // 60:02}:{offset_seconds % 60:02}Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block


def run_resolve_revisits(spark, records):
    records_df = spark.createDataFrame(
        pa.table({"record": pa.array(records, pa.binary())})
    )
    conflicting_columns = dict.fromkeys(
        ("head", "url", "payload", "source", "outcome"), lit(1)
    )
    return resolve_revisits(records_df.withColumns(conflicting_columns))


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://User:pw@Example.ORG:80": "http://example.org/",
        "https://example.org:443/A/b?z=1&utm_source=x&a=2&#top": "https://example.org/A/b?a=2&z=1",
        "https://example.org:80/?gclid=1": "https://example.org:80/",
        " http://example.org/a/./b/../../../c//d/.. ": "http://example.org/c//",
        "http://example.org/%7eme/%2f%e9%zz%/.hidden": "http://example.org/~me/%2F%E9%zz%/.hidden",
        "example.org/path": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame(pa.table({"url": list(expected)}))
    assert (
        index_by_key(urls_df.withColumn("c", canonicalize_url(col("url"))), "url", "c")
        == expected
    )


def test_validators_determine_whether_stored_response_matches(spark):
    strong_etag = 'ETag: "1"'
    weak_etag = 'etag: W/"1"'
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    refers_elsewhere = ["WARC-Refers-To-Date: 2020-01-01T00:00:00Z"]
    cases = [
        ([strong_etag], [strong_etag], [], "resolved"),
        ([strong_etag], [weak_etag], [], "resolved"),
        ([weak_etag], [weak_etag], [], "resolved"),
        ([weak_etag], [strong_etag], [], "validator_mismatch"),
        (
            [strong_etag, last_modified],
            ['ETag: "2"', last_modified],
            [],
            "validator_mismatch",
        ),
        ([last_modified], [strong_etag], [], "validator_mismatch"),
        ([strong_etag, last_modified], [last_modified], [], "resolved"),
        (
            [last_modified],
            [last_modified.replace("2024", "2023")],
            [],
            "validator_mismatch",
        ),
        ([strong_etag], [], ["WARC-Refers-To-Date: 2024-03-10T07:00:01Z"], "resolved"),
        ([strong_etag], [], refers_elsewhere, "refers_elsewhere"),
        ([strong_etag], [], ["WARC-Refers-To: <another>"], "refers_elsewhere"),
        ([strong_etag], [strong_etag], refers_elsewhere, "resolved"),
    ]
    records = []
    for n, (stored_headers, new_headers, fields, _) in enumerate(cases):
        records.append(
            record(
                f"full{n}",
                f"http://a.example/{n}",
                1,
                200,
                *stored_headers,
                body=b"page",
            )
        )
        records.append(
            record(n, f"http://A.example/{n}#x", 2, 304, *new_headers, fields=fields)
        )
    assert index_by_key(
        run_resolve_revisits(spark, records), "record_id", "outcome", "payload"
    ) == {
        str(n): (outcome, b"page" if outcome == "resolved" else None)
        for n, (*_, outcome) in enumerate(cases)
    }


def test_only_permitted_headers_overwrite_stored_headers(spark):
    stored_headers = (
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        "Server: old",
        "X-Hop: 1",
        "Age: 5",
    )
    new_headers = (
        "content-type: text/plain",
        "Content-Length: 0",
        "VARY: c,\r\n d",
        "X-Hop: 2",
        "Age:9",
    )
    body = b"\xff\x00\r\n\r\nmore"
    records = [
        record("full", "http://a.example", 1, 200, *stored_headers, body=body)
        + b"\r\n\r\n",
        record(
            "again",
            "http://a.example",
            2,
            304,
            *new_headers,
            "Connection: close, X-Hop",
        ),
    ]
    (row,) = run_resolve_revisits(spark, records).collect()
    assert row.payload == body
    assert [tuple(header) for header in row.headers] == [
        ("content-type", "text/html"),
        ("server", "old"),
        ("x-hop", "1"),
        ("vary", "c, d"),
        ("age", "9"),
    ]


def test_handles_edge_case_records(spark):
    url = "http://a.example/"
    large_body = b"x" * 3_000_000
    records = [
        *(
            None,
            b"",
            b"\xff\xfe not a record",
            b"WARC/1.1\r\nContent-Length: many\r\n\r\n",
        ),
        record("early", url, 1, 304),
        record("tie-a", url, 1, 200, body=b"a"),
        *[record("tie-b", url, 1, 200, body=large_body)] * 2,
        record("error", url, 2, 503, body=b"busy"),
        record("partial", url, 3, 206, body=b"part"),
        record("marked", url, 4, 200, body=b"some", fields=["WARC-Truncated: length"]),
        record("cut", url, 5, 200, body=b"cut off")[:-3],
        record("same-digest", url, 6, 200, kind="revisit"),
        *[record("twice", url, 7, 304, kind="response")] * 2,
        record("bare", url, 8, None, fields=[NOT_MODIFIED]),
        record("no-url", "", 9, 304),
        record("also-no-url", "", 1, 200),
        record("no-date", url, 9999, 304),
    ]
    columns = "record_id", "outcome", "original_id", "length(payload)"
    result_df = run_resolve_revisits(spark, records).selectExpr(*columns)
    assert sorted(map(tuple, result_df.collect())) == [
        ("bare", "resolved", "tie-b", len(large_body)),
        ("early", "no_original", None, None),
        ("no-date", "malformed", None, None),
        ("no-url", "malformed", None, None),
        *[("twice", "resolved", "tie-b", len(large_body))] * 2,
    ]


def test_as_of_join_handles_skewed_url(spark):
    rng = random.Random(0)
    fetches = [
        (
            f"r{n:03}",
            f"http://a.example/{rng.choice('00000123')}",
            rng.randrange(90),
            status,
        )
        for n, status in enumerate(rng.choices([200, 304, 304, 304, 404], k=400))
    ]
    with simulate_large_tables(spark, slice_rows=9):
        actual = index_by_key(
            run_resolve_revisits(spark, [record(*f) for f in fetches]),
            "record_id",
            "original_id",
        )
    expected = {}
    for record_id, url, offset_seconds, status in fetches:
        prior_responses = [
            (f[2], f[0])
            for f in fetches
            if f[1] == url and f[2] < offset_seconds and f[3] == 200
        ]
        if status == 304:
            expected[record_id] = max(prior_responses)[1] if prior_responses else None
    assert actual == expected


def test_reads_records_from_plain_and_compressed_files(spark, tmp_path):
    body = b"WARC/1.1\r\n\r\n" + random.Random(0).randbytes(50_000)
    records = [record(n, "http://a.example", n, 200, body=body) for n in range(5)]
    gzip_members = [gzip.compress(raw_record + b"\r\n\r\n") for raw_record in records]
    (tmp_path / "a b.warc").write_bytes(b"\r\n\r\n".join(records[:2]))
    (tmp_path / "c.warc.gz").write_bytes(b"".join(gzip_members[2:])[:-20_000])
    *complete, truncated = values(read_records(spark, str(tmp_path)), "record")
    assert complete == records[:4]
    assert records[4].startswith(truncated) and 25_000 < len(truncated) < len(
        records[4]
    )


@pytest.mark.parametrize("length", [2**50, 10**30])
def test_content_length_past_eof_reads_remaining_bytes(spark, tmp_path, length):
    records = [
        record("good", "http://a.example", 1, 200, body=b"x" * 3_000_000),
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % length,
    ]
    (tmp_path / "a.warc").write_bytes(b"\r\n\r\n".join(records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"\r\n\r\n".join(records)))
    assert values(read_records(spark, str(tmp_path)), "record") == sorted(records * 2)


def test_corrupt_gzip_error_includes_file_name(spark, tmp_path):
    # The second gzip member is intentionally corrupted.
    gzip_member = gzip.compress(record("good", "http://a.example", 1, 200))
    (tmp_path / "broken.warc.gz").write_bytes(
        gzip_member + gzip_member[:10] + b"\xff" * 40
    )
    with pytest.raises(PythonException, match="broken.warc.gz is damaged"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("trusted_bytes", [100, 1 << 20])
@pytest.mark.parametrize("length", [3, 60, 4999, 5001, 2**50])
@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_incorrect_content_length_does_not_affect_other_records(
    tmp_path, monkeypatch, name, length, trusted_bytes
):
    monkeypatch.setattr(warc_stream, "TRUSTED_BYTES", trusted_bytes)
    monkeypatch.setattr(warc_stream, "_READ_BYTES", 97)
    records = [record(n, "http://a.example", n, 200, body=b"page") for n in range(100)]
    records[1] = records[1].replace(
        b"Content-Length: 25", b"Content-Length: %d" % length
    )
    records[2] = record(
        "nested", "http://a.example", 2, 200, body=b"\r\n\r\n".join(records[3:6])
    )
    encode = gzip.compress if name.endswith(".gz") else bytes
    (tmp_path / name).write_bytes(
        b"".join(encode(raw_record + b"\r\n\r\n") for raw_record in records)
    )
    assert list(warc_stream.iter_records(f"file:{tmp_path / name}")) == records


def test_is_whole_requires_correct_length_and_terminated_headers(spark):
    valid_record = record("r", "http://a.example", 1, 200, body=b"page")
    records = [
        valid_record + b"\r\n\r\n",
        valid_record.replace(b"Length: 25", b"Length: 23"),
        valid_record.replace(b"Length: 25", b"Length: 27"),
        valid_record.replace(b"Text\r\n\r\npage", b"Text\r\nAge: 1"),
    ]
    parsed_df = parse_records(spark.createDataFrame(pa.table({"record": records})))
    assert [row.is_whole for row in parsed_df.collect()] == [True, False, False, False]


def test_random_crawl_matches_reference_http_cache(spark, tmp_path):
    rng = random.Random(2)
    cache = {}
    records = []
    expected = {}
    header_options = {
        "etag": ['"1"', 'W/"1"', '"2"', None, None],
        "last-modified": ["Mon", "Tue", None],
        "content-type": ["a/b", "c/d", None],
        "age": ["1", "2", None],
    }
    for n in range(400):
        url = f"http://a.example/{rng.randrange(30)}"
        status = rng.choice([200, 304, 304, 500])
        headers = {
            name: value
            for name, options in header_options.items()
            if (value := rng.choice(options))
        }
        body = (
            rng.choice([b"\n", b"\r\n", b"a\n\n\r\n\r\n"]) + b"%d" % n
            if status == 200
            else b""
        )
        fields = rng.choice([[], [], ["WARC-Refers-To: <elsewhere>"]])
        header_lines = (f"{k.title()}: {v}" for k, v in headers.items())
        line_ending = rng.choice(["\r\n", "\n"])
        records.append(
            record(
                n,
                url,
                n,
                status,
                *header_lines,
                body=body,
                fields=fields,
                end=line_ending,
            )
        )
        if status == 200:
            cache[url] = headers, body
        elif status == 304:
            expected[str(n)] = compute_expected_resolution(
                cache.get(url), headers, bool(fields)
            )
    (tmp_path / "crawl.warc").write_bytes(b"\r\n\r\n".join(records))
    actual = resolve_revisits(read_records(spark, str(tmp_path))).collect()
    assert {
        r.record_id: (r.outcome, dict(r.headers or ()), r.payload) for r in actual
    } == expected
    assert len({outcome for outcome, _, _ in expected.values()}) == 4


def compute_expected_resolution(cache_entry, new_headers, refers_elsewhere):
    if cache_entry is None:
        return "no_original", {}, None
    (stored_headers, body), validators_match = cache_entry, True
    if "etag" in new_headers:
        validators_match = new_headers["etag"] in (
            stored_headers.get("etag"),
            f"W/{stored_headers.get('etag')}",
        )
    elif "last-modified" in new_headers:
        validators_match = new_headers["last-modified"] == stored_headers.get(
            "last-modified"
        )
    elif refers_elsewhere:
        return "refers_elsewhere", {}, None
    permitted_headers = {
        name: value
        for name, value in new_headers.items()
        if name not in PROTECTED_HEADERS
    }
    return (
        ("resolved", stored_headers | permitted_headers, body)
        if validators_match
        else ("validator_mismatch", {}, None)
    )
