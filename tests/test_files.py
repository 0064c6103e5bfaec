"""CSV scan and sink: raw vocabulary in, canonical readings out, exact round trip."""

from __future__ import annotations

import datetime as dt
import json

from plugcast.sources.files import (canonical_from_csv, read_csv, read_exchange_csv, write_csv,
                                    write_exchange_csv, write_json_record)


def test_raw_csv_to_canonical(spark, tmp_path):
    # A made-up device export, columns in a different order than the schema.
    text = ("soc_percent,vehicle_id,plugged_in,timestamp,gap_flag,soc_delta\n"
            "52.5,EV_0000000a,True,2025-06-01T02:15:00+02:00,False,\n"
            "NaN,EV_0000000a,False,2025-06-01 00:20:00,False,1.0\n"
            "51.0,EV_0000000b,,20250601T003000Z,True,\n")
    path = tmp_path / "telemetry.csv"
    path.write_text(text)
    rows = canonical_from_csv(spark, str(path)).orderBy("_seq").collect()
    assert [r.asset_id for r in rows] == ["EV_0000000a", "EV_0000000a", "EV_0000000b"]
    assert rows[0].timestamp == dt.datetime(2025, 6, 1, 0, 15)
    assert rows[0].is_plugged_in == 1 and rows[1].is_plugged_in == 0
    assert rows[2].is_plugged_in is None
    assert rows[1].soc is None and rows[0].soc == 52.5
    assert rows[0]._seq < rows[1]._seq < rows[2]._seq


def test_csv_round_trip(spark, tmp_path):
    schema = "asset_id string, timestamp timestamp, plug_probability double, " \
             "predicted_energy_to_full double"
    df = spark.createDataFrame(
        [("EV_1", dt.datetime(2025, 9, 1, 0, 0, 0, 123456), 0.25, -3.5),
         ("EV_2", dt.datetime(2025, 9, 2, 23, 59, 59), None, 101.0)], schema)
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_exchange_files_keep_every_text(spark, tmp_path):
    # Texts made up to break naive CSV: marks, white space, codes that look like escapes.
    texts = [None, "", " ", " a ", "\t", "a,b", 'say "x"', '"', "\\", "\\N", "\\n", "\\-n", "a\nb", "\r\n",
             "\0x", "#", "null", "NaN", "é 🙂 \u2028", "'", '\\"', "end\\"]
    df = spark.createDataFrame(
        [(t, i, 0.1 + i / 3 if i % 4 else None, dt.datetime(2025, 9, 1, 0, 0, 0, i + 1), t)
         for i, t in enumerate(texts)],
        "first string, n long, x double, at timestamp, last string")
    write_exchange_csv(df, str(tmp_path / "out"))
    back = read_exchange_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect(), key=lambda r: r.n) == df.collect()
    names = ["x", "last", "at", "n", "first"]
    write_exchange_csv(df.select(*names), str(tmp_path / "out"))
    back = read_exchange_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect(), key=lambda r: r.n) == df.collect()


def test_metrics_are_one_json_object(spark, tmp_path):
    row = spark.createDataFrame([(0.75, None)], "plug_model_auc double, energy_model_mae double")
    write_json_record(row.repartition(4), str(tmp_path / "metrics"))
    files = list((tmp_path / "metrics").glob("part-*.json"))
    assert len(files) == 1 and json.loads(files[0].read_text()) == {"plug_model_auc": 0.75}
