"""Forecasts that feed on themselves, many steps ahead, in one pass.

Each step needs the forecast of the step before it. As nested DataFrame plans, 192
steps would be 192 model transforms deep. Here the fitted trees go to the tasks as arrays, where all assets of a batch take a step together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugcast.operators.boosting import Trees, probability

#: Assets that take their steps together: with few, starting each tree costs more than the rows.
BATCH = 8_000
MICROS_PER_DAY = 86_400_000_000
STEPS = "asset_id string, step int, target_time timestamp, plug_probability double, " \
        "predicted_energy_to_full double"


def roll_forward(origins: DataFrame, plug: Trees, energy: Trees, steps: int = 192,
                 minutes: int = 15, key: list[str] | None = None) -> DataFrame:
    """Both forecasts for ``steps`` times that lie ``minutes`` apart.

    ``origins`` has one row per series: the columns of ``key`` (asset_id), timestamp, soc,
    soc_lag_1, soc_lag_2 and the models' forecasts for that reading, which are step 1.
    Every later step takes the SOC that the step before it implies, and its time.
    """
    key = key or ["asset_id"]
    used = [F.unix_micros("timestamp").cast("double").alias("_at"), "plug_probability",
            "predicted_energy_to_full", "soc", "soc_lag_1", "soc_lag_2"]

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                at, chance, missing, *socs = (c.to_numpy(zero_copy_only=False) for c in part.columns[len(key):])
                for step in range(1, steps + 1):
                    if step > 1:
                        socs = [100.0 - missing, *socs]
                        time = at + (step - 1) * minutes * 60_000_000
                        # 1 January 1970 was a Thursday; Monday is 0.
                        rows = np.column_stack([
                            socs[0], socs[0] - socs[1], time % MICROS_PER_DAY // 3_600_000_000,
                            (time // MICROS_PER_DAY + 3) % 7, socs[1], socs[2], socs[3]])
                        chance = probability(plug.sum(rows))
                        missing = energy.sum(rows)
                        socs = socs[:3]
                    target = pa.array(at.astype(np.int64) + step * minutes * 60_000_000)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:len(key)], pa.array(np.full(len(at), step, np.int32)),
                         target.cast(pa.timestamp("us", "UTC")), pa.array(chance), pa.array(missing)],
                        names=[*key, "step", "target_time", "plug_probability", "predicted_energy_to_full"])

    types = dict(origins.dtypes)
    schema = ", ".join([*(f"{k} {types[k]}" for k in key), STEPS.split(", ", 1)[1]])
    # A few bytes lead to much work here, so the rows are spread over all cores whatever their
    # size, but no further, as a task takes its rows through each tree together.
    parts = origins.sparkSession.sparkContext.defaultParallelism
    return origins.select(*key, *used).repartition(parts, *key).mapInArrow(run, schema)
