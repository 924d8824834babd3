import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playstrata.functions import times
from playstrata.session import scoped_settings
from tests.comparison import collect_rows, collect_values
from tests.records import at, create_df

VALID_TIMESTAMPS = {
    "2024-03-01T10:00:00": "2024-03-01T10:00:00",
    "2024-03-01 10:00:00": "2024-03-01T10:00:00",
    "  2024-03-01T10:00:00 ": "2024-03-01T10:00:00",
    "2024-03-01T10:00:00.25": "2024-03-01T10:00:00.250",
    "2024-03-01T10:00:00.123456789Z": "2024-03-01T10:00:00.123456",
    "2024-03-01T10:00:00+05:30": "2024-03-01T04:30:00",
    "2024-03-01 23:00:00-02:00": "2024-03-02T01:00:00",
    "2024-02-29": "2024-02-29T00:00:00",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "now",
    "2024",
    "10:00:00",
    "1709287200",
    "01/03/2024 10:00:00",
    "2024-3-1T10:00:00",
    "2024-03-01T10:00",
    "2024-03-01T10:00:0Z",
    "2024-03-01T10:00:0.",
    "2024-03-01T1:00:00Z",
    "2024-3-1T1:0:0+5:30",
    "    -2024-3-1T1:0:0",
    "20240-3-01T10:00:00",
    "2024-02-30T10:00:00",
    "2024-03-01T24:00:00",
    "2024-03-01T10:00:00\n",
    "\t2024-03-01T10:00:00",
    "2024-03-01T10:00:00 PST",
]


def parse_timestamps(spark, texts, *zone):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return collect_values(df.select(times.parse_time("text", *zone)))


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kolkata"])
def test_parses_only_iso_timestamps_in_any_session_time_zone(spark, session_zone):
    with scoped_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert parse_timestamps(spark, VALID_TIMESTAMPS) == [
            at(text) for text in VALID_TIMESTAMPS.values()
        ]
        assert parse_timestamps(spark, INVALID_TIMESTAMPS) == [None] * len(
            INVALID_TIMESTAMPS
        )


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kolkata"])
def test_parse_time_matches_python_on_fuzzed_input(spark, session_zone):
    def parse_with_python(text):
        pattern = (
            r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
        )
        if not re.fullmatch(pattern, text.strip(" ")):
            return None
        try:
            parsed = datetime.fromisoformat(text.strip(" "))
        except ValueError:
            return None
        return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed

    rng, texts = random.Random(9), []
    for _ in range(30_000):
        characters = list(rng.choice(["2024-11-12T13:14:15", "1999-1-2 3:4:5"]))
        for _ in range(rng.randrange(3)):
            del characters[rng.randrange(len(characters))]
        while len(characters) < 19 or rng.random() < 0.2:
            position = rng.choice([0, 99, 99, rng.randrange(20)])
            characters.insert(position, rng.choice("0123 \t-+:.TZ"))
        texts.append("".join(characters))
    with scoped_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        results = zip(texts, parse_timestamps(spark, texts), strict=True)
    assert [
        (text, actual) for text, actual in results if actual != parse_with_python(text)
    ] == []


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Paris"])
def test_parses_local_times_around_dst_transitions(spark, session_zone):
    cases = {
        "2024-03-31T01:30:00": "2024-03-31T00:30:00",
        "2024-03-31T02:30:00": "2024-03-31T01:30:00",
        "2024-03-31T03:30:00": "2024-03-31T01:30:00",
        "2024-10-27T02:30:00": "2024-10-27T00:30:00",
        "2024-10-27T02:30:00Z": "2024-10-27T02:30:00",
        "2024-07-01": "2024-06-30T22:00:00",
    }
    with scoped_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert parse_timestamps(spark, cases, "Europe/Paris") == [
            at(text) for text in cases.values()
        ]


def test_unknown_time_zone_raises_instead_of_returning_null(spark):
    with pytest.raises(PySparkException, match="Nowhere"):
        parse_timestamps(spark, ["2024-03-01T10:00:00"], "Europe/Nowhere")


def test_minutes_between_floors_both_timestamps_to_seconds(spark):
    intervals = [
        (at("2024-03-01T10:00:00.9"), at("2024-03-01T10:30:01.1")),
        (at("1969-12-31T23:59:59.5"), at("1970-01-01T00:00:00.4")),
        (at("2024-03-01T12:00:00"), at("2024-03-01T10:00:00")),
        (at("2024-03-01T12:00:00"), None),
    ]
    df = create_df(spark, "start timestamp, end timestamp", intervals)
    minutes = collect_values(df.select(times.minutes_between("start", "end")))
    assert minutes == [1801 / 60, 1 / 60, -120, None]


def test_timestamps_are_truncated_in_utc(spark):
    df = create_df(
        spark, "t timestamp", [(at("2024-04-01T00:10"),), (at("1969-12-31T23:59"),)]
    )
    period_funcs = (
        times.utc_hour,
        times.utc_hour_of_day,
        times.utc_date,
        times.utc_week,
        times.utc_month,
    )
    assert collect_rows(
        df.select(*(func("t").alias(func.__name__) for func in period_funcs))
    ) == [
        (
            at("1969-12-31T23:00"),
            23,
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ),
        (
            at("2024-04-01T00:00"),
            0,
            date(2024, 4, 1),
            date(2024, 4, 1),
            date(2024, 4, 1),
        ),
    ]


def test_parse_date_requires_valid_date_in_exact_format(spark):
    texts = [
        "2020-02-29",
        "2021-02-29",
        " 2020-01-01",
        "2020-1-1",
        "2020-01-01T00:00:00",
        None,
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    dates = collect_values(df.select(times.parse_date(F.col("text"))))
    assert dates == [date(2020, 2, 29), None, None, None, None, None]


def test_parse_time_ignores_leading_and_trailing_spaces(spark):
    padded = {
        " " * leading + text.strip() + " " * trailing: text
        for text in VALID_TIMESTAMPS
        for leading in range(13)
        for trailing in range(13)
    }
    actual = parse_timestamps(spark, list(padded))
    assert None not in actual and actual == parse_timestamps(
        spark, list(padded.values())
    )
