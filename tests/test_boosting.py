"""Boosted trees: sums and nodes against plain counting, and few passes over the rows."""

from __future__ import annotations

import numpy as np

from plugcast.operators import boosting
from plugcast.operators.features import prepare_dataset
from plugcast.operators.horizon import roll_forward
from plugcast.plans import forecast
from test_models import learnable_readings


def test_sums_and_nodes_are_those_of_plain_counting():
    random = np.random.default_rng(1)
    bins = random.integers(0, 255, (3, 500)).astype(np.uint8)
    feature, cut = random.integers(0, 3, 7), random.integers(0, 255, 7).astype(np.uint8)
    rest = random.normal(size=500) * 50

    def walk(row):
        node = 0
        for _ in range(3):
            node = 2 * node + 1 + int(bins[feature[node], row] > cut[node])
        return node - 7

    place = boosting.places(bins, feature, cut, 3)
    assert place.tolist() == [walk(row) for row in range(500)]
    rows, sums = boosting.node_sums(bins, rest, place, 8)
    for f in range(3):
        want = np.zeros((2, 8, 256))
        np.add.at(want[0], (place, bins[f]), 1)
        np.add.at(want[1], (place, bins[f]), rest)
        np.testing.assert_array_equal(rows[f], want[0])
        np.testing.assert_allclose(sums[f], want[1], atol=1e-6)


def test_a_leaf_keeps_enough_rows_and_equal_rows_stay_together():
    sums = np.zeros((2, 1, 2, 256))
    sums[0, 0, 0, [3, 9]], sums[1, 0, 0, [3, 9]] = (19, 30), (190, -30)
    sums[0, 0, 1, [3, 9]], sums[1, 0, 1, [3, 9]] = (20, 30), (200, -30)
    feature, cut, sides = boosting.best_splits(sums, 20)
    assert feature.tolist() == [0, 0] and cut.tolist() == [boosting.NO_SPLIT, 3]
    np.testing.assert_allclose(sides, [[160 / 49, 0], [10, -1]])


def test_both_models_share_one_short_job_per_level(spark):
    rows = prepare_dataset(learnable_readings(spark, assets=2, days=2)).persist()
    rows.count()
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    forecast.fit_models(rows, rounds=8)
    assert len(set(tracker.getJobIdsForGroup(None)) - before) <= 8 * 5 + 8
    rows.unpersist()


def test_counting_the_smaller_children_gives_the_sums_of_all():
    random = np.random.default_rng(2)
    bins, rest = random.integers(0, 255, (3, 900)).astype(np.uint8), random.normal(size=900)
    feature, cut = np.array([0, 1, 2]), np.array([60, 200, boosting.NO_SPLIT], np.uint8)
    above = boosting.node_sums(bins, rest, boosting.places(bins, feature, cut, 1), 2)
    place = boosting.places(bins, feature, cut, 2)
    right = boosting.right_is_smaller(above, feature[1:], cut[1:])
    assert right.tolist() == [True, True]
    smaller = boosting.smaller_child_sums(bins, rest, place, right)
    assert 0 < smaller[0, 0].sum() < np.count_nonzero(place < 2) / 2
    both = boosting.both_children(above, smaller, right)
    np.testing.assert_allclose(both, boosting.node_sums(bins, rest, place, 4), atol=1e-6)
    left = boosting.smaller_child_sums(bins, rest, place, ~right)
    np.testing.assert_allclose(boosting.both_children(above, left, ~right), both, atol=1e-6)


def test_series_of_a_task_go_through_each_tree_together(spark):
    tree = boosting.Trees([np.array([50.0])] * 7, np.zeros((1, 1), int), np.zeros((1, 1), np.uint8), np.array([[1.0, 2.0]]))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    origins = spark.range(100).selectExpr(
        "string(id) AS asset_id", "timestamp_seconds(0) AS timestamp", "0.5D AS plug_probability",
        "10.0D AS predicted_energy_to_full", "20.0D AS soc", "20.0D AS soc_lag_1", "20.0D AS soc_lag_2")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", 4 * cores)
    try:
        rolled = roll_forward(origins, tree, tree, steps=3)
        assert rolled.rdd.getNumPartitions() == cores
        assert rolled.count() == 300
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_modules_are_taken_out_of_the_garbage_search_once_per_process(monkeypatch):
    done = []
    monkeypatch.setattr("gc.freeze", lambda: done.append(True))
    monkeypatch.setattr("gc.get_freeze_count", lambda: done.append("counted"))
    boosting.leave_modules_out_of_garbage_search.cache_clear()
    for _ in range(3):
        assert list(boosting._level_sums([], [], [], 0, True)([])) == []
    assert done == [True]


def test_small_batches_are_scored_together():
    batches = [np.full((10_000, 2), i) for i in range(9)]
    together = list(boosting.joined(iter(batches)))
    assert [len(rows) for rows in together] == [40_000, 40_000, 10_000]
    np.testing.assert_array_equal(np.concatenate(together), np.concatenate(batches))
    assert list(boosting.joined([])) == []
