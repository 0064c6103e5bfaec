"""The readings table that is kept current from arriving messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from plugcast.plans import ingest
from plugcast.operators.quality import dedupe_keep_last
from plugcast.sources import telemetry as src


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_table_follows_new_arrivals_in_any_order(spark, data_root, tmp_path):
    raw = src.read_raw_telemetry(spark, f"{data_root}/sf0.001")
    table = str(tmp_path / "table")
    want = lambda rows: dedupe_keep_last(src.ingest_telemetry(rows)[0])
    late = raw.where(F.pmod("msg_seq", F.lit(3)) == 0)
    ingest.upsert(spark, late, table)
    assert same(ingest.upserted_readings(spark, table), want(late))
    ingest.upsert(spark, raw, table)
    ingest.upsert(spark, raw, table)
    assert same(ingest.upserted_readings(spark, table), want(raw))
    assert ingest.upserted_rejects(spark, table).count() == src.ingest_telemetry(raw)[1].count()


def test_only_days_of_the_batch_are_searched_for_copies(spark, data_root, tmp_path, monkeypatch):
    raw = src.read_raw_telemetry(spark, f"{data_root}/sf0.001")
    table = str(tmp_path / "table")
    ingest.upsert(spark, raw, table)
    day = F.to_date("received_at") == F.lit("2025-09-10")
    searched = []
    load = ingest._load

    def noted(spark, table, files, kind, schema):
        searched.extend(f.date for f in files if f.kind == kind == "applied")
        return load(spark, table, files, kind, schema)

    monkeypatch.setattr(ingest, "_load", noted)
    assert not raw.where(day).isEmpty()
    ingest.upsert(spark, raw.where(day), table)
    assert searched == ["2025-09-10"]
    assert ingest._current_version(spark, table) == 1


def test_table_without_valid_rows(spark, data_root, tmp_path):
    raw = src.read_raw_telemetry(spark, f"{data_root}/sf0.001").withColumn("timestamp", F.lit("NaT"))
    ingest.upsert(spark, raw, str(tmp_path / "table"))
    assert ingest.upserted_readings(spark, str(tmp_path / "table")).isEmpty()
