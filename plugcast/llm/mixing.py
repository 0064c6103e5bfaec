"""Interleaving sources at target weights with a fair (Pfair) block schedule.

A source of weight w owes its k-th block between the slots k / w and (k + 1) / w.
Serving the released block with the earliest deadline keeps every source within
one block of its share at every slot. Release times and deadlines come from the
exact weights, so this holds over the whole schedule and for any number of sources.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.llm.tables import numbered, read_table, stored

BLOCK_ROWS = 16
#: Target weights are the sources' shares of the rows raised to this power, so that
#: small sources are seen more often, and large ones less, than their size says.
FLATTENED = 0.7


def fair_schedule(sources: list[tuple[str | None, float, int]]) -> Iterator[tuple]:
    """``(source, block, slot)`` by earliest deadline among released blocks.

    ``sources`` lists name, weight and number of blocks.
    """
    sources = sorted(sources, key=lambda s: (s[0] is not None, s[0] or ""))
    # Floats are whole multiples of a power of two, so these parts are exact.
    ratios = [float(weight).as_integer_ratio() for _, weight, _ in sources]
    scale = max((below for _, below in ratios), default=1)
    parts = [above * (scale // below) for above, below in ratios]
    total = sum(parts)
    waiting = [(0, i, 0) for i in range(len(sources))]
    ready: list[tuple] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * total // parts[i]), i, k))
        _, i, k = heapq.heappop(ready)
        yield sources[i][0], k, slot
        slot += 1
        if k + 1 < sources[i][2]:
            heapq.heappush(waiting, ((k + 1) * total // parts[i], i, k + 1))


def _plan(sources: DataFrame, weights: dict[str, float], power: float, total: int,
          block_rows: int) -> DataFrame:
    """The slot of every block: plan_source, turn and slot.

    One task deals out all slots, as each depends on those before it. It holds the
    sources only, and writes one short row for every ``block_rows`` documents.
    """
    def run(batches: Iterable) -> Iterator:
        import itertools

        import pyarrow as pa

        rows = [(r["source"], weights.get(r["source"], (r["n"] / total) ** power), -(-r["n"] // block_rows))
                for batch in batches for r in batch.to_pylist()]
        for part in itertools.batched(fair_schedule(rows), 50_000):
            names, turns, slots = zip(*part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(turns, pa.int64()), pa.array(slots, pa.int64())],
                names=["plan_source", "turn", "slot"])

    return stored(sources.coalesce(1).mapInArrow(run, "plan_source string, turn long, slot long"), "mixing")


def mix(docs: DataFrame, weights: dict[str, float] | None = None,
        power: float = FLATTENED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """A place for every row, so that each source runs at its target weight.

    ``weights`` maps sources to relative weights; without it, and for sources it
    does not name, the weight is the source's own share of the rows raised to
    ``power``; with a power of 1 all sources last equally long. Rows are shuffled
    within their source and dealt in blocks. No row is dropped or repeated: when a
    source runs out, its slots stay empty and the rest goes on in the same
    proportions. A null source is a source of its own. Returns ``row`` (the document as one value), block, slot (the
    block's turn) and place (turn and row within it as one sortable number).
    """
    if any(w <= 0 for w in (weights or {}).values()):
        raise ValueError("weights must be positive; leave a source out by filtering it")
    sources = stored(docs.groupBy("source").agg(F.count("*").alias("n")), "mixing")
    total = sources.agg(F.sum("n")).first()[0] or 0
    plan = _plan(sources, weights or {}, power, total, block_rows)
    spread = F.xxhash64("doc_id", F.lit("mix"))
    dealt = numbered(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source"),
                     ["source"], [spread, F.col("doc_id")], spread, "nth", total)
    return (dealt.withColumn("block", F.floor(F.col("nth") / block_rows))
            .join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("block") == F.col("turn")))
            .select("row", "block", "slot",
                    (F.col("slot") * block_rows + F.pmod("nth", F.lit(block_rows))).alias("place")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document when the sources are mixed at their target weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix(docs).select("row.*", "block", "slot", "place")


def in_mixed_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the order of the mixture, through all partitions."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (mix(docs).repartitionByRange(parts, "place").sortWithinPartitions("place")
            .select("row.*"))
