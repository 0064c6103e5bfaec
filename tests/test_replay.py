"""Readings as they were known at a time, against a plain search; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plugcast.operators import replay
from plugcast.operators.replay import newest_as_known

START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def minute(m):
    return START + dt.timedelta(minutes=m)


def plain(rows, asset, at, known_at, count=4):
    latest = {}
    for a, t, seq, soc, received in rows:
        if a == asset and t <= at and received <= known_at and seq >= latest.get(t, (-1,))[0]:
            latest[t] = (seq, soc)
    return [(t, latest[t][1]) for t in sorted(latest, reverse=True)[:count]]


@pytest.mark.parametrize("per_part", [4_000_000, 60])
def test_search_goes_back_as_far_as_it_must(spark, tmp_path, monkeypatch, per_part):
    monkeypatch.setattr(replay, "ROWS_PER_BLOCK", 4)
    monkeypatch.setattr(replay, "REACH", 3)
    dice = random.Random(3)
    rows = []
    for seq in range(400):
        t = dice.randrange(150)
        # Readings of the minutes 60 to 110 arrive late, so that many blocks hold nothing yet.
        received = t + (500 if 60 <= t <= 110 else dice.choice([0, 0, 1, 40]))
        rows.append((dice.choice("aaab"), t, seq, dice.choice([None, 10.0, 20.0, 30.0]), received))
    rows.append(("c", 5, 400, 1.0, 5))
    asked = {(dice.choice("abcd"), t, t + dice.choice([0, 30, 700])) for t in range(-1, 150)}
    readings = spark.createDataFrame(
        [(a, minute(t), seq, soc, minute(r)) for a, t, seq, soc, r in rows],
        "asset_id string, timestamp timestamp, _seq long, soc double, received_at timestamp")
    requests = spark.createDataFrame([(a, minute(t), minute(k)) for a, t, k in asked],
                                     "asset_id string, timestamp timestamp, known_at timestamp")
    found = newest_as_known(requests, readings, str(tmp_path / "work"), max_rows_per_part=per_part).collect()

    def back(moment):
        return int((moment.astimezone(dt.timezone.utc) - START).total_seconds() // 60)

    assert len(found) == len(asked)
    for r in found:
        asset, at, known_at = r.asset_id, back(r.timestamp), back(r.known_at)
        assert [(back(x["at"]), x.soc) for x in r.known] == plain(rows, asset, at, known_at)
        assert [(back(x["at"]), x.soc) for x in r.final] == plain(rows, asset, at, 10_000)
    assert len(list((tmp_path / "work").glob("pass-*"))) > 2


def test_no_requests(spark, tmp_path):
    readings = spark.createDataFrame([("a", START, 1, 5.0, START)],
                                     "asset_id string, timestamp timestamp, _seq long, soc double, received_at timestamp")
    none = readings.select("asset_id", "timestamp", readings.received_at.alias("known_at")).limit(0)
    assert newest_as_known(none, readings, str(tmp_path / "work")).collect() == []
