"""Approximate nearest neighbours: an NN-descent graph, searched greedily.

The graph starts from exact neighbours inside small cells cut by random planes.
Vectors that meet too few others there are also compared with each other and with
random ones, so that scattered vectors are linked too.
Each round then joins every vector with the neighbours of its neighbours and
keeps the nearest found, until hardly anything improves. A query walks the graph:
it opens the nearest vectors it knows, takes in their neighbours, and stops when
all of its nearest have been opened. Equal vectors are one node of the graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugcast.llm.tables import read_table, stored

DEGREE = 32
TREES = 4
CELL = 256
ROUNDS = 6
#: Rounds end when fewer than this share of the nodes found a nearer neighbour.
SETTLED = 0.02
#: Nearest vectors that a query keeps, and how many it opens at a time.
WIDTH, OPENED = 128, 32
NEAREST = 10
EVERY = 100

LIST = "array<struct<distance: double, id: long>>"


def distance(a: Column, b: Column) -> Column:
    """Euclidean distance in double precision."""
    squares = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), F.lit(2.0)))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda s, x: s + x))


def vector_nodes(vectors: DataFrame, most: int = NEAREST + 1, salts: int = 64) -> DataFrame:
    """Distinct usable vectors: node, vector, and the ``most`` smallest ids that carry each.

    Null and zero vectors and those with null or non-finite components are left
    out, as are vectors of another length than the most frequent one. Ids of a
    very common vector are gathered in ``salts`` parts first.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(
        ~bad & F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").alias("vector"))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (length.n if length else 0))
    parts = usable.groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).alias("salt")).agg(
        F.slice(F.sort_array(F.collect_list("vec_id")), 1, most).alias("ids"))
    nodes = parts.groupBy("vector").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, most).alias("ids"))
    return stored(nodes.select(F.monotonically_increasing_id().alias("node"), "vector", "ids"), "nodes")


def _nearest(lists: DataFrame, degree: int) -> DataFrame:
    """Per node, the nearest distinct entries of all its lists."""
    near = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near")))), 1, degree)
    return lists.groupBy("node").agg(near.alias("near"))


def _within_groups(rows: DataFrame, keys: list[str], degree: int, most: int = 2 * CELL) -> DataFrame:
    """Compare the vectors that share ``keys``; return the nearer ones each node found.

    ``worst`` is the distance a new neighbour has to beat. A group beyond
    ``most`` rows is compared in parts of that size.
    """
    def groups(batches: Iterable) -> Iterator[tuple]:
        held: list[tuple] = []
        for batch in batches:
            names = list(zip(*(batch.column(k).to_pylist() for k in keys)))
            ids, worst = batch.column("node").to_numpy(), batch.column("worst").to_numpy()
            table = np.array(batch.column("vector").flatten(), dtype=np.float64).reshape(len(ids), -1)
            for k in range(len(ids)):
                if held and (held[-1][0] != names[k] or len(held) == most):
                    yield held
                    held = []
                held.append((names[k], ids[k], worst[k], table[k]))
        if held:
            yield held

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        nodes, lists = [], []
        for held in groups(batches):
            ids, first = np.unique([h[1] for h in held], return_index=True)
            if len(ids) < 2:
                continue
            x, worst = np.array([held[k][3] for k in first]), np.array([held[k][2] for k in first])
            norm = (x ** 2).sum(axis=1)
            apart = np.sqrt(np.maximum(norm[:, None] + norm[None, :] - 2 * x @ x.T, 0))
            np.fill_diagonal(apart, np.inf)
            count = min(degree, len(ids) - 1)
            order = np.argpartition(apart, count - 1, axis=1)[:, :count]
            for i, row in enumerate(order):
                better = row[apart[i, row] < worst[i]]
                if len(better):
                    nodes.append(ids[i])
                    # Rounded, so that the same pair found twice is one entry.
                    lists.append([{"distance": round(float(apart[i, j]), 6), "id": ids[j]} for j in better])
            if len(nodes) > 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(lists, kind)],
                                                 names=["node", "near"])
                nodes, lists = [], []
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(lists, kind)],
                                         names=["node", "near"])

    import pyarrow as pa

    kind = pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.int64())]))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.select(*keys, "node", "worst", "vector").repartition(parts, *keys)
            .sortWithinPartitions(*keys).mapInArrow(run, f"node long, near {LIST}"))


def _cells(nodes: DataFrame, trees: int) -> DataFrame:
    """Every node in one small cell of each tree."""
    count = nodes.count()
    planes = max(0, math.ceil(math.log2(max(1, count) / (CELL / 2))))

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.array(batch.column("vector").flatten(), dtype=np.float64).reshape(batch.num_rows, -1)
            draw = np.random.default_rng(11)
            for tree in range(trees):
                sides = x @ draw.normal(size=(x.shape[1], planes)) > 0
                cell = sides @ (1 << np.arange(planes, dtype=np.int64)) if planes else np.zeros(len(x), int)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("vector"), pa.array(np.full(len(x), tree), pa.int32()),
                     pa.array(cell, pa.int64())], names=["node", "vector", "tree", "cell"])

    schema = f"node long, vector {nodes.schema['vector'].dataType.simpleString()}, tree int, cell long"
    return nodes.select("node", "vector").mapInArrow(run, schema)


def _worst(degree: int) -> Column:
    """The distance that a new neighbour of a node has to beat."""
    return F.when(F.coalesce(F.size("near"), F.lit(0)) < degree, float("inf")).otherwise(
        F.element_at("near", -1)["distance"])


def _start(nodes: DataFrame, degree: int, trees: int) -> DataFrame:
    """A first list of neighbours for every node that is not the only one."""
    cells = _cells(nodes, trees).withColumn("worst", F.lit(float("inf")))
    graph = stored(_nearest(_within_groups(cells, ["tree", "cell"], degree), degree), "graph")
    # Scattered vectors can be alone in all their cells. Among themselves they get
    # wider ones, and in a random group each meets about CELL vectors of any kind.
    scattered = nodes.join(graph.where(F.size("near") >= degree), "node", "left_anti")
    wider = _cells(scattered, trees).withColumn("worst", F.lit(float("inf")))
    group = F.pmod(F.xxhash64("node"), F.lit(max(1, nodes.count() // CELL)))
    mixed = nodes.join(graph, "node", "left").select(
        "node", "vector", F.lit(-1).alias("tree"), group.alias("cell"), _worst(degree).alias("worst"))
    found = _within_groups(wider.unionByName(mixed), ["tree", "cell"], degree)
    return stored(_nearest(found.union(graph), degree), "graph")


def build_graph(nodes: DataFrame, degree: int = DEGREE, trees: int = TREES,
                rounds: int = ROUNDS) -> DataFrame:
    """The neighbour graph: node and ``near``, its nearest found nodes in order."""
    graph = _start(nodes, degree, trees)
    total = graph.count()
    for _ in range(rounds):
        known = graph.join(nodes.select("node", "vector"), "node").withColumn("worst", _worst(degree))
        known = stored(known, "graph")
        links = known.select(F.col("node").alias("from"), F.explode("near.id").alias("to"))
        # Around each node: those that name it, and those that it names.
        naming = known.select(F.explode("near.id").alias("middle"), "node", "worst", "vector")
        named = links.join(known.select("node", "worst", "vector"), F.col("to") == F.col("node")).select(
            F.col("from").alias("middle"), "node", "worst", "vector")
        found = _within_groups(naming.union(named), ["middle"], degree)
        new = stored(_nearest(found.union(graph), degree), "graph")
        changed = new.join(graph.withColumnRenamed("near", "old"), "node").where("near <> old").count()
        graph = new
        if changed < SETTLED * total:
            break
    return graph


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, width: int = WIDTH,
           opened: int = OPENED) -> DataFrame:
    """Walk the graph for each query: query_id, start and its ``width`` nearest nodes.

    ``queries`` has query_id, start (a node to begin at) and vector.
    """
    entry = "array<struct<distance: double, id: long, open: boolean>>"
    spread = nodes.select(F.col("node").alias("id"), F.col("vector").alias("other"))
    begin = queries.join(spread, F.col("start") == F.col("id")).select(
        "query_id", "start", "vector",
        F.array(F.struct(distance(F.col("vector"), F.col("other")).alias("distance"), "id",
                         F.lit(False).alias("open"))).cast(entry).alias("best"))
    state = stored(begin, "search")
    while True:
        state = state.withColumn("next", F.slice(F.filter("best", lambda b: ~b["open"]), 1, opened)["id"])
        if state.where(F.size("next") > 0).limit(1).count() == 0:
            break
        key = ["query_id", "start"]
        reached = (state.select(*key, "vector", F.col("best.id").alias("seen"), F.explode("next").alias("node"))
                   .join(graph, "node").select(*key, "vector", F.explode(F.array_except("near.id", "seen")).alias("id"))
                   .dropDuplicates([*key, "id"]).join(spread, "id")
                   .select(*key, F.struct(distance(F.col("vector"), F.col("other")).alias("distance"), "id",
                                          F.lit(False).alias("open")).alias("found"))
                   .groupBy(*key).agg(F.collect_list("found").alias("found")))
        marked = F.transform("best", lambda b: F.struct(
            b["distance"].alias("distance"), b["id"].alias("id"),
            (b["open"] | F.array_contains("next", b["id"])).alias("open")))
        merged = F.slice(F.sort_array(F.concat(marked, F.coalesce("found", F.array().cast(entry)))), 1, width)
        state = stored(state.join(reached, key, "left").select(*key, "vector", merged.alias("best")), "search")
    return state.select("query_id", "start", "best")


def nearest_vectors(vectors: DataFrame, every: int = EVERY, count: int = NEAREST) -> DataFrame:
    """The ``count`` nearest rows of each row whose id is divisible by ``every``.

    Returns query_id, rank, vec_id and score, the distance. A row is never its
    own neighbour; of equally near ones the smaller id comes first.
    """
    nodes = vector_nodes(vectors, count + 1)
    graph = build_graph(nodes)
    asked = vectors.where(F.pmod("vec_id", F.lit(every)) == 0).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector")).distinct()
    queries = asked.join(nodes.select(F.col("node").alias("start"), "vector"), "vector")
    found = search(queries, nodes, graph).select("query_id", F.explode("best").alias("b"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.join(nodes.select("node", "ids"), F.col("b.id") == F.col("node"))
            .select("query_id", F.explode("ids").alias("vec_id"), F.col("b.distance").alias("score"))
            .where("vec_id <> query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def corpus_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"))
