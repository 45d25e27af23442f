import pytest

from riskweave.functions.timecols import parse_event_time


def test_event_times_keep_microseconds_and_refuse_other_shapes(spark):
    rows = [("2025-11-15T02:18:49.12345678901234567890+03:00", "2025-11-14 23:18:49.123456"),
            ("2025-11-15 02:18:49.5", "2025-11-15 02:18:49.5"), ("2025-11-15T02:18:49-18:00", "2025-11-15 20:18:49"),
            ("2025-02-29T00:00:00Z", None), ("2025-11-15T24:00:00Z", None), ("2025-11-15T02:18:49+19:00", None),
            ("2025-11-15", None), (" 2025-11-15T02:18:49Z", None), ("2025-11-15T02:18:49Z\n", None), (None, None)]
    got = spark.createDataFrame(rows, "text string, at string").select("at", parse_event_time("text").cast("string").alias("t"))
    assert [r.t for r in got.collect()] == [at for _, at in rows]
