"""Continuous ingest: copies of a message in later files, and how little is read to find them."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from plugcast.sources.telemetry import RAW_TELEMETRY_SCHEMA
from plugcast.streaming.telemetry import (FILES_PER_DATE, gap_alert_stream, ingest_stream, ingested_readings,
                                          seen_messages)

NOON = datetime(2025, 9, 1, 12, tzinfo=timezone.utc)


def _deliver(spark, landing, number, minutes):
    """A landing file of made-up messages, numbered by the minute they arrived in."""
    rows = [{"vehicle_id": f"car-{m % 2}", "timestamp": "2025-09-01T11:00:00Z", "soc_percent": 50.0, "msg_seq": m,
             "received_at": NOON + timedelta(minutes=m)} for m in minutes]
    values = [tuple(row.get(name) for name in RAW_TELEMETRY_SCHEMA.names) for row in rows]
    spark.createDataFrame(values, RAW_TELEMETRY_SCHEMA).coalesce(1).write.parquet(f"{landing}-{number}")
    os.makedirs(landing, exist_ok=True)
    part, = (n for n in os.listdir(f"{landing}-{number}") if n.endswith(".parquet") and n.startswith("part"))
    target = f"{landing}/{number}.parquet"
    os.link(f"{landing}-{number}/{part}", target)
    os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))


def test_a_copy_in_a_later_file_is_dropped(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for number, minutes in enumerate([range(0, 5), [4, 4, 5, 6], [1, 7]]):
        _deliver(spark, landing, number, minutes)
    ingest_stream(spark, landing, out)
    assert sorted(r[0] for r in ingested_readings(spark, out).select("_seq").collect()) == list(range(8))


def test_only_messages_of_the_same_span_are_compared(spark):
    at = int(NOON.timestamp() * 1e6)
    stored = spark.createDataFrame(
        [(m, NOON + timedelta(minutes=m), "2025-09-01") for m in range(5)] + [(9, None, "2025-09-01"), (8, NOON, "2025-08-31")],
        "msg_seq long, received_at timestamp, arrived string")
    found = seen_messages(stored, [("2025-09-01", at + 180_000_000, at + 600_000_000)])
    assert sorted(r[0] for r in found.collect()) == [3, 4, 9]


def test_a_batch_stores_few_files_for_a_date(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), tmp_path / "out"
    _deliver(spark, landing, 0, range(500))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    try:
        gap_alert_stream(spark, landing, str(out))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stored = [str(f) for f in out.glob("pending/batch=*/date=*/*.parquet")]
    assert 1 <= len(stored) <= FILES_PER_DATE
    assert spark.read.parquet(*stored).count() == 500
