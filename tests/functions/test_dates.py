from datetime import UTC, date, datetime

from stockpot.functions.dates import epoch_micros, floor_to_hour, lenient_date
from tests.support import evaluate


def test_lenient_date_parses_leading_date(spark):
    expected = {
        "2011-06-17": date(2011, 6, 17),
        "2011-06-17T23:30-08:00": date(2011, 6, 17),
        "  2011-06-17 or so": date(2011, 6, 17),
        "2011-6-7": date(2011, 6, 7),
        "2012-02-29": date(2012, 2, 29),
        "11-6-7": date(11, 6, 7),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    assert evaluate(spark, lenient_date, expected) == expected


def test_lenient_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "2011-02-30",
        "2011-13-01",
        "0000-01-01",
        "17/06/2011",
        "17-06-2011",
        "\t2011-06-17",
        "2011-06",
    ]
    assert evaluate(spark, lenient_date, texts) == dict.fromkeys(texts)


def test_epoch_micros_and_floor_to_hour_ignore_session_timezone_dst_gap(spark):
    timestamp = datetime(2019, 3, 10, 2, 30, 0, 1)
    df = spark.sql(f"SELECT TIMESTAMP_NTZ '{timestamp}' AS time")
    micros, floor_1h, floor_6h = df.select(
        epoch_micros("time"), floor_to_hour("time"), floor_to_hour("time", every=6)
    ).first()
    assert micros == int(timestamp.replace(tzinfo=UTC).timestamp()) * 10**6 + 1
    assert (floor_1h, floor_6h) == (datetime(2019, 3, 10, 2), datetime(2019, 3, 10))
