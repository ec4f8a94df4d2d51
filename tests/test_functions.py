import base64
import random
import uuid
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from dateutil.relativedelta import relativedelta

from tests.fleets import NOW, quota
from tests.support import index_by_key
from volkeeper.functions import ids, quotas, text, times
from volkeeper.functions.durations import UNITS, Duration
from volkeeper.operators.requests import parse_payloads
from volkeeper.operators.retention import with_parsed_duration


def evaluate(spark, expression, inputs):
    """Evaluate an expression over column ``x`` and return one result per input."""
    schema = "x timestamp_ntz" if isinstance(inputs[0], datetime) else None
    df = spark.createDataFrame(pa.table({"x": inputs}), schema)
    return df.select(expression).toArrow().column(0).to_pylist()


def compute_cutoffs(spark, durations, now=NOW):
    df = spark.createDataFrame(pa.table({"duration": list(durations)}))
    return index_by_key(with_parsed_duration(df, now), "duration", "cutoff")


VALID_DURATIONS = {
    "2w3d": datetime(2024, 3, 14, 12),
    "20min": datetime(2024, 3, 31, 11, 40),
    "1y2mon10d5h30min10s": datetime(2023, 1, 21, 6, 29, 50),
    "1mon": datetime(2024, 2, 29, 12),
    "13mon": datetime(2023, 2, 28, 12),
    "1mon5min": datetime(2024, 2, 29, 11, 55),
    "0d": NOW,
    "0" * 40 + "7d": datetime(2024, 3, 24, 12),
    "738975d12h": datetime.min,
}
INVALID_DURATIONS = (
    *("", "5m", "1d1w", "abc", "1d\n", " 1d", "1Y", "14", "-2d", "1.5d", "٣d", None),
    *("738975d12h1s", "2024y", "99999999999d", "9" * 400 + "y"),
)


def test_durations_in_columns(spark):
    expected = VALID_DURATIONS | dict.fromkeys(INVALID_DURATIONS)
    assert compute_cutoffs(spark, expected) == expected


@pytest.mark.parametrize("written", VALID_DURATIONS)
def test_valid_durations_in_settings(written):
    assert Duration.parse(written).before(NOW) == VALID_DURATIONS[written]


@pytest.mark.parametrize("written", INVALID_DURATIONS)
def test_invalid_durations_in_settings(written):
    with pytest.raises(ValueError):
        Duration.parse(written).before(NOW)


@pytest.mark.parametrize(
    "now", [datetime(2024, 2, 29, 23, 59, 59, 7), datetime(2024, 3, 10, 2, 30)]
)
def test_random_durations_match_relativedelta(spark, now):
    rng = random.Random(0)
    expected = {}
    for _ in range(300):
        counts = {unit: rng.randrange(70) for unit in UNITS if rng.random() < 0.6} or {
            "days": 1
        }
        duration = "".join(f"{count}{UNITS[unit][0]}" for unit, count in counts.items())
        expected[duration] = now - relativedelta(**counts)
    assert compute_cutoffs(spark, expected, now) == expected
    assert {
        duration: Duration.parse(duration).before(now) for duration in expected
    } == expected


def test_short_id_is_base32_of_uuid_time_field(spark):
    rng = random.Random(0)
    uuids = [uuid.UUID(int=rng.getrandbits(128), version=4) for _ in range(200)]
    expected = [
        base64.b32encode((u.time << 4).to_bytes(8)).decode()[:12].lower() for u in uuids
    ]
    assert (
        evaluate(spark, ids.uuid_to_short_id("x"), [str(u).upper() for u in uuids])
        == expected
    )


def test_quota_color_thresholds_are_exclusive(spark):
    cases = [
        (100, 80, 0),
        (100, 80, 1),
        (100, 50, 0),
        (100, 50, 1),
        (0, 1, 0),
        (-1, 5, 0),
    ]
    ratios = evaluate(spark, quotas.usage_ratio("x"), [quota(*case) for case in cases])
    assert ratios == [0.8, 0.81, 0.5, 0.51, None, -5.0]
    colors = evaluate(spark, quotas.usage_color("x"), ratios)
    assert colors == ["YELLOW", "RED", "GREEN", "YELLOW", "GREY", "GREEN"]


def test_format_usage_rounds_half_away_from_zero(spark):
    cases = [
        (20_000, 3),
        (-20_000, 3),
        (-1, 0),
        (-100_000, 1),
        (1, 2**63 - 1, 2**63 - 1),
        (0, 1),
    ]
    formatted = evaluate(
        spark, quotas.format_usage("x"), [quota(*case) for case in cases]
    )
    assert formatted == [
        "0.0002",
        "-0.0002",
        "0.0000",
        "0.0000",
        f"{2**64 - 2}.0000",
        None,
    ]


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    timestamps = [dst_gap_time, times.EPOCH - timedelta(microseconds=1), None]
    assert evaluate(spark, times.unix_seconds("x"), timestamps) == [
        1_710_037_800,
        -1,
        None,
    ]
    formatted = evaluate(spark, times.format_timestamp("x"), timestamps)
    assert formatted == ["2024-03-10 02:30:00", "1969-12-31 23:59:59", None]


@pytest.mark.parametrize(
    "moment",
    [
        "2024-03-31T14:00:00+02:00",
        "2024-03-31T12:00Z",
        NOW.replace(tzinfo=timezone.utc),
    ],
)
def test_timezone_aware_timestamps_are_converted_to_utc(moment):
    assert times.as_utc(moment) == NOW


def test_html_values_cannot_inject_markup(spark):
    escaped = evaluate(spark, text.escape_html("x"), ["<b>&lt;", None])
    assert escaped == ["&lt;b&gt;&amp;lt;", "None"]


def test_normalize_failure_reason(spark):
    reasons = [f" Lost {uuid.UUID(int=5)}\n\tafter 12s ", " \n", None]
    patterns = evaluate(spark, text.normalize_failure_reason("x"), reasons)
    assert patterns == ["Lost <id> after <n>s", "(none)", "(none)"]


def test_parse_payloads_accepts_only_well_formed_json_objects(spark):
    # The malformed payloads are synthetic test data.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, {}',
        '[{"a": 1}]',
        "{'a': 1}",
        "null",
        "",
    ]
    expected = {' {"a": 1, "b": null}\n': [("a", "1"), ("b", None)], "{}": []}
    expected |= dict.fromkeys([*malformed, None])
    parsed_df = parse_payloads(
        spark.createDataFrame(pa.table({"payload": list(expected)}))
    )
    actual = {row["payload"]: row["members"] for row in parsed_df.toArrow().to_pylist()}
    assert actual == expected
