"""Exact duplicates by merging runs of text digests up a tree.

Every row belongs to a run. Rounds merge ``fan_in`` runs at a time into one, and
each level keeps, for each digest, the best row so far and the number of rows.
The result then goes back down the same tree, so a text that fills a third of
the table never meets in one task: a merge sees at most ``fan_in`` entries of a
digest from each side, and a row meets only its own run's entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.llm.tables import WHITE, read_table, select_rows, stored

RUNS = 4096
FAN_IN = 64


def mark_copies(docs: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """For each row of ``docs``, the copy that stays and the size of its group.

    Texts are equal when they are identical without white space; a null text is
    an empty one. The row with the most code points stays, then the one with the
    smallest ``doc_id`` (null last). Of rows that agree in all of that, exactly
    one stays. Returns doc_id, digest, keep_id, group_size, kept; an empty table
    gives no rows, and other columns are not read.
    """
    # The length of the bare text and a second hash stand beside the digest, so
    # that only texts that agree in all three are merged.
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE + "+", "")
    rows = stored(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), bare.alias("bare"))
        .select("doc_id", F.unhex(F.sha2("bare", 256)).alias("digest"),
                F.xxhash64("bare").alias("check"), F.char_length("text").alias("n_chars"),
                F.monotonically_increasing_id().alias("row"))
        .withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)).cast("int")), "copies")
    text = ["digest", "check"]
    best = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"),
                    "doc_id", "row")
    levels = [rows.groupBy(*text, "run").agg(F.min(best).alias("best"), F.count("*").alias("size"))]
    width = runs
    while width > 1:
        width = -(-width // fan_in)
        levels.append(levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                      .groupBy(*text, "run")
                      .agg(F.min("best").alias("best"), F.sum("size").alias("size")))
    merged = levels.pop()
    while levels:
        below = levels.pop().select(*text, F.col("run").alias("branch"),
                                    F.floor(F.col("run") / fan_in).cast("int").alias("run"))
        merged = below.join(merged, [*text, "run"]).drop("run").withColumnRenamed("branch", "run")
    return rows.join(merged, [*text, "run"]).select(
        rows.doc_id, "digest", F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"), (F.col("row") == F.col("best.row")).alias("kept"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus with the copy that stays for its text."""
    return mark_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without exact copies, one row for each text."""
    return select_rows(docs, mark_copies(docs).where("kept"))
