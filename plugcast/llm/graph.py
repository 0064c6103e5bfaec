"""Connected components of a link table, by star contraction in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugcast.llm.tables import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest one: the larger neighbours, or the rest."""
    if larger:
        near = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        near = links
    least = near.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    joined = near.join(least, "src")
    if larger:
        out = joined.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        out = joined.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            least.select("src", F.col("low").alias("dst")))
    return out.where("src <> dst").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node of its component.

    ``links`` has columns src and dst. Each round writes its links to the shared
    scratch folder; rounds end when the links no longer change. Their number
    grows with the logarithm of the longest path, and links never multiply.
    """
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = stored(down.where("src <> dst").distinct(), "components")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_stars(_stars(current, True), False), "components")
    return current.select(F.col("src").alias("node"), F.col("dst").alias("root")).union(
        current.select("dst", "dst").distinct())
