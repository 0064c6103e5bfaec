"""Ordered per-asset windows that stay balanced when one asset is huge.

Every per-reading feature here (time since the previous reading, SOC change,
lags, future targets, segment numbers) is a row-offset lookup or a running sum
along one asset's readings in ``(timestamp, _seq)`` order. The direct Spark form,
``Window.partitionBy(asset).orderBy(...)``, sends an asset's whole history to a
single task. Telemetry is dominated by a few such keys: the factory-default
device id alone carries a tenth of all rows, and one key may carry far more.

So the series is *split* before windowing:

1. ``split_series`` counts rows per asset (a map-side combined aggregate, cheap
   and skew-proof). Assets over ``max_rows_per_part`` are hot; each is cut into
   contiguous parts of about equal row count. Every n-th row of a hash sample,
   in series order, begins a part, so bursts and repeated instants are cut as
   evenly as steady readings. The sample only places the cuts: all rows stay.
   There are at most ``3 * total_rows / max_rows_per_part`` cuts; they are
   broadcast only after their number is checked against ``broadcast_limit``.
2. ``neighbours`` windows over ``(asset, part)``, so a hot asset is spread over
   many tasks, and computes lags, leads and running sums inside each part.
3. Only the edges need stitching. Each part contributes its last ``L`` and first
   ``H`` rows (``L``/``H`` = largest lag/lead) and its running totals to a small
   edge table (one row per part). A window over that table per asset (a handful
   of rows even for a hot asset) hands each part its predecessors' tails, its
   successors' heads and a running-sum offset; it is joined back on
   ``(asset, part)``, which the big side is already partitioned and sorted by.

When no asset is hot, the windows partition by the asset alone and no edge
table is built: the plan is one exchange and one sort.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"
DEFAULT_MAX_ROWS_PER_PART = 4_000_000
DEFAULT_BROADCAST_LIMIT = 100_000
#: Rows of a full part that take part in placing the cuts.
SAMPLED_PER_PART = 64


@dataclass(frozen=True)
class SeriesSpec:
    """Names of the key, time and arrival-sequence columns of a series.

    ``key_stats`` optionally supplies the rows per key, counted elsewhere
    (columns: key, ``_n``), for example in the landing table without parsing it.
    Only the balance of the split depends on them.
    """

    key: str = "asset_id"
    time: str = "timestamp"
    seq: str = "_seq"
    key_stats: DataFrame | None = field(default=None, compare=False, hash=False)


@dataclass
class SplitSeries:
    """A series with its part column and the ordering the parts follow."""

    df: DataFrame
    spec: SeriesSpec
    order: list[Column]
    split: bool
    max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART
    extra: dict = field(default_factory=dict)

    @property
    def partition_cols(self) -> list[str]:
        return [self.spec.key, PART] if self.split else [self.spec.key]

    def window(self):
        return Window.partitionBy(*self.partition_cols).orderBy(*self.order)

    def with_df(self, df: DataFrame) -> SplitSeries:
        return SplitSeries(df, self.spec, self.order, self.split, self.max_rows_per_part)


def split_series(df: DataFrame, spec: SeriesSpec = SeriesSpec(), by: str = "time",
                 max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART,
                 broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
                 order: list[str] | None = None) -> SplitSeries:
    """Assign each row a ``_part``; parts hold about half of ``max_rows_per_part`` rows.

    ``by`` is ``"time"`` (order by timestamp, then sequence) or ``"arrival"``
    (order by sequence); ``order`` names other columns to order by. Nulls come
    last. Parts are contiguous ranges of that ordering. Only rows that agree in
    all ordering columns are never parted.
    """
    if order is None:
        if by not in ("time", "arrival"):
            raise ValueError(f"unknown series order {by!r}")
        order = [spec.time, spec.seq] if by == "time" else [spec.seq]
    sorting = [F.asc_nulls_last(c) for c in order]
    key = spec.key
    counted = spec.key_stats
    if counted is None:
        counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counted.where(F.col("_n") > F.lit(max_rows_per_part)).select(key, "_n")
    keys, rows = hot.agg(F.count(F.lit(1)), F.sum("_n")).first()
    if not keys:
        return SplitSeries(df.withColumn(PART, F.lit(0).cast("long")), spec, sorting, False,
                           max_rows_per_part)

    # Nulls sort last, so each value is preceded by whether it is null.
    instants = {name for name, kind in df.dtypes if kind == "timestamp"}
    values = [F.unix_micros(c) if c in instants else F.col(c) for c in order]
    place = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(
        c for value in values for c in (value.isNull(), value))])
    every = max(1, max_rows_per_part // SAMPLED_PER_PART)
    names = hot.select(key)
    sample = (df.select(key, place.alias("_at"))
              .where(F.pmod(F.xxhash64("_at"), F.lit(every)) == 0)
              .join(F.broadcast(names) if keys <= broadcast_limit else names, key, "left_semi"))
    nth = F.row_number().over(Window.partitionBy(key).orderBy("_at"))
    step = max(1, max_rows_per_part // (2 * every))
    cuts = (sample.withColumn("_nth", nth).where(F.col("_nth") % step == 0)
            .groupBy(key).agg(F.array_sort(F.collect_set("_at")).alias("_cuts")))
    if 3 * rows // max_rows_per_part <= broadcast_limit:
        # Collected once, so that later passes do not read the rows again for it.
        cuts = F.broadcast(df.sparkSession.createDataFrame(cuts.collect(), cuts.schema))

    # Binary search for the number of cuts at or before the row.
    most = 8 * rows // max_rows_per_part + 8
    halves = F.array(*[F.lit(1 << k) for k in reversed(range(int(most).bit_length()))])
    part = F.aggregate(halves, F.lit(0), lambda at, half: F.when(
        F.get("_cuts", at + half - 1) <= F.col("_at"), at + half).otherwise(at))
    out = (df.withColumn("_at", place).join(cuts, on=key, how="left")
           .withColumn(PART, F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(part).cast("long")))
    return SplitSeries(out.select(*df.columns, PART), spec, sorting, True, max_rows_per_part)


def neighbours(ss: SplitSeries, offsets: dict[str, tuple[str, int]] | None = None,
               running: dict[str, Column] | None = None,
               count_as: str | None = None) -> SplitSeries:
    """Add row-offset lookups, running sums and per-key counts to a series.

    ``offsets`` maps an output name to ``(column, offset)``: ``-k`` is the value
    ``k`` rows back, ``+k`` the value ``k`` rows ahead, within one key. Offsets
    count rows and cross any gap in time. ``running`` maps an output name to a
    numeric expression summed from the key's first row to the current one.
    ``count_as`` names a column holding the key's total row count. Nulls add
    nothing to a running sum. Rows with a null key get nulls.
    """
    offsets = dict(offsets or {})
    running = dict(running or {})
    key = ss.spec.key
    keyed = F.col(key).isNotNull()
    if not ss.split:
        w = ss.window()
        cols: dict[str, Column] = {}
        for name, (c, o) in offsets.items():
            v = F.lag(c, -o).over(w) if o < 0 else F.lead(c, o).over(w)
            cols[name] = F.when(keyed, v)
        for name, e in running.items():
            cols[name] = F.when(keyed, F.sum(e).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        if count_as:
            cols[count_as] = F.when(keyed, F.count(F.lit(1)).over(Window.partitionBy(key)))
        return ss.with_df(ss.df.withColumns(cols) if cols else ss.df)

    return ss.with_df(_stitched(ss, offsets, running, count_as))


def _stitched(ss: SplitSeries, offsets: dict[str, tuple[str, int]],
              running: dict[str, Column], count_as: str | None) -> DataFrame:
    key = ss.spec.key
    w = ss.window()
    wp = Window.partitionBy(key, PART)
    lags = [-o for _, o in offsets.values() if o < 0]
    leads = [o for _, o in offsets.values() if o > 0]
    max_lag = max(lags, default=0)
    max_lead = max(leads, default=0)
    sources = sorted({c for c, _ in offsets.values()})
    base_cols = list(ss.df.columns)

    local: dict[str, Column] = {"_rn": F.row_number().over(w), "_pc": F.count(F.lit(1)).over(wp)}
    for name, (c, o) in offsets.items():
        local[f"_l_{name}"] = F.lag(c, -o).over(w) if o < 0 else F.lead(c, o).over(w)
    for name, e in running.items():
        local[f"_v_{name}"] = e
    x = ss.df.withColumns(local)
    if running:
        x = x.withColumns({
            f"_r_{name}": F.sum(f"_v_{name}").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            for name in running})

    row = F.struct(F.col("_rn").alias("_rn"), *[F.col(c).alias(c) for c in sources])
    aggs = [F.max("_pc").alias("_pc")]
    if max_lag:
        aggs.append(F.sort_array(F.collect_list(
            F.when(F.col("_rn") > F.col("_pc") - max_lag, row))).alias("_tail"))
    if max_lead:
        aggs.append(F.sort_array(F.collect_list(
            F.when(F.col("_rn") <= max_lead, row))).alias("_head"))
    for name in running:
        aggs.append(F.sum(f"_v_{name}").alias(f"_t_{name}"))
    edges = x.groupBy(key, PART).agg(*aggs)

    we = Window.partitionBy(key).orderBy(PART)
    stitch: list[Column] = [F.col(key), F.col(PART)]
    if max_lag:
        stitch.append(F.flatten(F.collect_list("_tail").over(
            we.rowsBetween(-max_lag, -1))).alias("_prev"))
    if max_lead:
        stitch.append(F.flatten(F.collect_list("_head").over(
            we.rowsBetween(1, max_lead))).alias("_next"))
    for name in running:
        stitch.append(F.sum(f"_t_{name}").over(
            we.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_o_{name}"))
    if count_as:
        stitch.append(F.sum("_pc").over(Window.partitionBy(key)).alias("_kc"))
    edge_info = edges.select(*stitch)

    joined = x.join(edge_info, on=[key, PART], how="left")
    keyed = F.col(key).isNotNull()
    rn, pc = F.col("_rn"), F.col("_pc")
    out: dict[str, Column] = {}
    for name, (c, o) in offsets.items():
        if o < 0:
            k = -o
            idx = F.size("_prev") - (F.lit(k) - rn)
            far = F.when(idx >= 1, F.try_element_at("_prev", idx.cast("int"))).getField(c)
            v = F.when(rn > k, F.col(f"_l_{name}")).otherwise(far)
        else:
            idx = rn + F.lit(o) - pc
            far = F.when(idx >= 1, F.try_element_at("_next", idx.cast("int"))).getField(c)
            v = F.when(rn + o <= pc, F.col(f"_l_{name}")).otherwise(far)
        out[name] = F.when(keyed, v)
    for name in running:
        inside, before = F.col(f"_r_{name}"), F.col(f"_o_{name}")
        out[name] = F.when(keyed, F.coalesce(inside + before, inside, before))
    if count_as:
        out[count_as] = F.when(keyed, F.col("_kc"))
    return joined.withColumns(out).select(*base_cols, *out.keys())
