"""Shard placement by weighted hash draws down a tree of regions, racks and shards.

At each level a document draws a number for every child from its id and the
child's name, scaled by the weight below that child, and goes to the smallest
draw. A change of weight moves documents only to the child that gained or from
the child that lost; all other subtrees keep theirs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.llm.tables import numbered, read_table

SHARDS = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``weight`` is its share of the rows, relative to the others."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def tree(count: int, founding: int = SHARDS, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """``count`` equal shards. The founding ones fill regions of ``racks`` racks.

    Each shard added later opens a region of its own, so that growth moves
    documents into the new shard and nowhere else.
    """
    per_region = racks * per_rack
    return [Shard(n, f"region-{n // per_region}", f"rack-{n % per_region // per_rack}")
            if n < founding else Shard(n, f"added-{n}", "rack-0") for n in range(count)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with the given weight as its rate; the smallest wins fairly."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.lit(float(weight))


def placed(key: Column, shards: list[Shard]) -> Column:
    """The shard number for ``key``; all null keys share one shard."""

    def descend(level: list[Shard], path: str, parts: tuple[str, ...]) -> Column:
        if not parts:
            return F.lit(level[0].number)
        children: dict[str, list[Shard]] = {}
        for s in level:
            children.setdefault(str(getattr(s, parts[0])), []).append(s)
        below = {name: descend(own, f"{path}/{name}", parts[1:]) for name, own in children.items()}
        if len(below) == 1:
            return next(iter(below.values()))
        draws = [F.struct(_draw(key, f"{path}/{name}", sum(s.weight for s in own)).alias("draw"),
                          F.lit(i).alias("child"))
                 for i, (name, own) in enumerate(children.items())]
        first = F.least(*draws)["child"]
        choice = None
        for i, column in enumerate(below.values()):
            choice = F.when(first == i, column) if choice is None else choice.when(first == i, column)
        return choice

    return descend([s for s in shards if s.weight > 0], "", ("region", "rack", "number")).cast("int")


def assign_shards(docs: DataFrame, shards: list[Shard], grown: list[Shard],
                  rows: int) -> DataFrame:
    """Each document's shard, its place in the shard, and its shard in the ``grown`` tree.

    Only ``doc_id`` and the tree decide, so copies of a text are not kept
    together and repeated ids share a shard. ``size`` is the text's UTF-8 length
    plus 1; a null text has none. ``slot`` numbers a shard's rows without gaps.
    """
    key = F.col("doc_id")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                        placed(key, shards).alias("shard"), placed(key, grown).alias("grown_shard"))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("text_crc32")]
    return numbered(sized, ["shard"], order, F.xxhash64("doc_id", F.lit("slot")), "slot", rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 equal shards, and where they go when a 17th is added."""
    docs = read_table(spark, folder, "documents")
    return assign_shards(docs, tree(SHARDS), tree(SHARDS + 1), docs.count())
