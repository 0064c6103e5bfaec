"""The prefix trie of a set of conversations, with totals for each subtree.

Conversations are dealt out in ranges of their turn sequence, so that almost
every node lies within one shard. A shard ranks its distinct turns and sorts its
conversations as a padded matrix of turn ids, a few columns at a time. Where a
row differs from the one before it, in a column or in any column before, a node
starts; every total of a depth is then a reduction between these starts. Nodes
that hold a shard's first or last conversation may go on in the next shard. Only
these are combined afterwards, by the digest of their turns.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugcast.llm.tables import stored

#: Turns of one shard, and columns of the matrix that are sorted at once.
TURNS_PER_SHARD, COLUMNS = 500_000, 32
#: Conversation ids in one piece of a long list of ids.
LISTED = 1_000
#: Bytes that identify a turn.
ID_BYTES = 16

TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SHARD_ROWS = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
              "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
              "shard int, piece int, ids string, first binary, sizes binary, last binary")
NO_IDS = hashlib.sha256(b"").hexdigest()


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of every prefix of a turn sequence, the empty one first."""
    digest = hashlib.blake2b(digest_size=ID_BYTES)
    keys = [digest.digest()]
    for at in range(0, len(path), ID_BYTES):
        digest.update(path[at:at + ID_BYTES])
        keys.append(digest.digest())
    return keys


def sorted_paths(turns: np.ndarray, at: np.ndarray, lengths: np.ndarray, ids: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The order of conversations by turn sequence, then id, and the turns each shares with the one before.

    ``turns`` holds the ids (from 1) of all turns, a conversation's from ``at`` on.
    """

    def matrix(rows: np.ndarray, column: int) -> np.ndarray:
        columns = column + np.arange(COLUMNS)
        inside = columns < lengths[rows, None]
        return np.where(inside, turns[np.where(inside, at[rows, None] + columns, 0)], 0)

    blocks = -(-lengths // COLUMNS)
    waiting = np.lexsort((ids, -blocks))
    order = waiting[:0]
    taken = 0
    # From the last columns back: conversations that end before them come first.
    for block in range(int(blocks.max(initial=0)), 0, -1):
        until = np.searchsorted(-blocks[waiting], -block, side="right")
        order = np.concatenate([waiting[taken:until], order])
        taken = until
        order = order[np.lexsort(matrix(order, (block - 1) * COLUMNS).T[::-1])]
    order = np.concatenate([waiting[taken:], order])

    shared = np.zeros(len(order), dtype=np.int64)
    changed = np.arange(len(order)) == 0
    for column in range(0, int(lengths.max(initial=0)), COLUMNS):
        rows = np.flatnonzero(lengths[order] > column)
        cells = matrix(order[rows], column)
        differs = np.ones(cells.shape, dtype=bool)
        differs[1:] = cells[1:] != cells[:-1]
        differs[1:, 0] |= np.diff(rows) != 1
        differs[:, 0] |= changed[rows]
        starts = np.logical_or.accumulate(differs, axis=1)
        shared[rows] += (~starts & (cells > 0)).sum(axis=1)
        changed[rows] = starts[:, -1]
    return order, shared


def _shard_nodes(shard: int, ids: np.ndarray, path: list[bytes], sizes: np.ndarray, lengths: np.ndarray
                 ) -> Iterator[dict]:
    """Column values of a shard's nodes, one set for each depth, and of its two edges.

    ``path`` has each conversation's turn digests in a row, ``sizes`` the bytes of all turns.
    """
    digests = np.frombuffer(b"".join(path), dtype=">u8").reshape(-1, 2)
    by_digest = np.lexsort((digests[:, 1], digests[:, 0]))
    new = np.any(np.diff(digests[by_digest], axis=0, prepend=0) != 0, axis=1)
    new[:1] = True
    turns = np.ones(len(digests) + 1, dtype=np.int64)
    turns[by_digest] = np.cumsum(new)
    at = np.cumsum(lengths) - lengths
    order, shared = sorted_paths(turns, at, lengths, ids)
    ids, lengths, at = ids[order], lengths[order], at[order]
    before = np.concatenate([[0], np.cumsum(sizes)])
    # A conversation ends a leaf if the next one does not repeat or continue it.
    leaf = np.append(shared[1:], -1) < lengths

    first, last = path[order[0]], path[order[-1]]
    first_sizes = sizes[at[0]:at[0] + lengths[0]]
    yield {"shard": [shard], "first": [first], "sizes": [first_sizes.astype("<i8").tobytes()], "last": [last]}
    keys = [[None] * (2 + int(lengths.max())) for _ in range(3)]
    keys[1][:len(first) // ID_BYTES + 1] = prefix_keys(first)
    keys[2][:len(last) // ID_BYTES + 1] = prefix_keys(last)

    parent_id = np.zeros(len(ids), dtype=np.int64)
    parent_edge = np.zeros(len(ids), dtype=np.int64)
    rows = np.arange(len(ids))
    for depth in range(int(lengths.max()) + 1):
        rows = rows[lengths[rows] >= depth]
        starts = np.flatnonzero((shared[rows] < depth) | (rows == 0))
        counts = np.diff(starts, append=len(rows))
        lowest = np.minimum.reduceat(ids[rows], starts)
        child = (lengths[rows] > depth) & (shared[rows] <= depth)
        repeated = np.where(shared[rows] >= depth, before[at[rows] + shared[rows]]
                            - before[at[rows] + max(depth - 1, 0)], 0)
        ends = lengths[rows] == depth
        n_ends = np.add.reduceat(ends.astype(np.int64), starts)
        edge = np.zeros(len(starts), dtype=np.int64)
        if rows[-1] == len(ids) - 1:
            edge[-1] = 2
        if rows[0] == 0:
            edge[0] = 1

        listed = [str(i) for i in ids[rows[ends]].tolist()]
        digest, pieces = [NO_IDS] * len(starts), []
        stop = np.cumsum(n_ends)
        for node in np.flatnonzero(n_ends).tolist():
            members = listed[stop[node] - n_ends[node]:stop[node]]
            if edge[node]:
                pieces += [(keys[edge[node]][depth], i // LISTED, ",".join(members[i:i + LISTED]))
                           for i in range(0, len(members), LISTED)]
            else:
                digest[node] = hashlib.sha256(",".join(members).encode()).hexdigest()

        above = parent_edge[rows[starts]]
        root = depth == 0
        yield {"key": [keys[e][depth] for e in edge.tolist()],
               "parent_key": [None if root else keys[e][depth - 1] for e in above.tolist()],
               "conv_id": lowest, "depth": np.full(len(starts), depth),
               "parent_conv_id": [None] if root else parent_id[rows[starts]],
               "n_convs": counts, "n_children": np.add.reduceat(child.astype(np.int64), starts),
               "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), starts),
               "saved_tokens": np.add.reduceat(repeated, starts), "ends_sha256": digest}
        if pieces:
            yield {"key": [k for k, _, _ in pieces], "shard": [shard] * len(pieces),
                   "piece": [i for _, i, _ in pieces], "ids": [t for _, _, t in pieces]}
        parent_id[rows] = np.repeat(lowest, counts)
        parent_edge[rows] = np.repeat(edge, counts)


def _batches(values: Iterable[dict], schema: str, types: dict) -> Iterator:
    """Arrow batches of the given columns; the others are null."""
    import pyarrow as pa

    fields = [tuple(f.split()) for f in schema.split(", ")]
    for columns in values:
        rows = len(next(iter(columns.values())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[n], types[t]()) if n in columns else pa.nulls(rows, types[t]())
             for n, t in fields], names=[n for n, _ in fields])


def _types() -> dict:
    import pyarrow as pa

    return {"long": pa.int64, "int": pa.int32, "string": pa.string, "binary": pa.binary}


def _nodes(batches: Iterable) -> Iterator:
    """All rows of one shard, from all conversations of one task."""
    import pyarrow as pa

    table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
    if table is not None and len(table):
        def flat(name: str) -> np.ndarray:
            return pa.concat_arrays([c.flatten() for c in table[name].chunks]).to_numpy(zero_copy_only=False)

        lengths = table["sizes"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        path = [b"".join(p) for p in table["path"].to_pylist()]
        found = _shard_nodes(TaskContext.get().partitionId(), table["conv_id"].to_numpy(), path,
                             flat("sizes"), lengths)
        yield from _batches(found, SHARD_ROWS, _types())


CHANGES = "key binary, " + ", ".join(f"{t} long" for t in TOTALS[1:])


def _changes(batches: Iterable) -> Iterator:
    """What a shard counted too often or too little for not knowing the conversation before its first."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                first, before = row["first"], row["before"]
                turns = range(0, min(len(first), len(before)), ID_BYTES)
                shared = next((i // ID_BYTES for i in turns if first[i:i + ID_BYTES] != before[i:i + ID_BYTES]),
                              len(turns))
                sizes = np.frombuffer(row["sizes"], dtype="<i8")[:shared]
                # From the last shared turn back to each depth, the root like depth 1.
                repeated = np.cumsum(sizes[::-1])[::-1]
                repeated = np.concatenate([repeated[:1], repeated]) if shared else np.zeros(1, np.int64)
                ended = len(before) == shared * ID_BYTES
                yield {"key": prefix_keys(first[:shared * ID_BYTES]),
                       "n_children": [-1] * shared + [0], "n_leaves": [-int(ended)] * (shared + 1),
                       "saved_tokens": repeated}

    yield from _batches(rows(), CHANGES, _types())


def _digests(batches: Iterable) -> Iterator:
    """The digest of each key's ids, whose pieces follow one another."""

    def rows() -> Iterator[dict]:
        key, digest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key:
                    if digest:
                        yield {"key": [key], "ends": [digest.hexdigest()]}
                    key, digest = row["key"], hashlib.sha256(row["ids"].encode())
                else:
                    digest.update(b"," + row["ids"].encode())
        if digest:
            yield {"key": [key], "ends": [digest.hexdigest()]}

    yield from _batches(rows(), "key binary, ends string", _types())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (the first ``depth`` turns) of the conversations.

    ``turns``: conv_id, turn, role, text; a null role or text is an empty one, turns
    follow their number (null first), then role. ``conversations`` may list further
    conv_ids that have no turns. Rows without a conv_id are left out; repeated rows
    are turns of their own. Without conversations there is no node, not even the root.
    A conversation's turn ids have to fit into a task (24 bytes a turn).

    Returns conv_id (the smallest of the node's conversations), depth, parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens (bytes
    of turns that need not be stored again, over the subtree), ends_sha256 (of the ids
    of conversations that end here, ascending and joined by commas).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The length of the role tells where the text begins.
    identity = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"),
                    F.unhex(F.left(identity, F.lit(2 * ID_BYTES))).alias("id"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"),
                                allowMissingColumns=True)
    in_turn = F.sort_array(F.collect_list("turn"))
    paths = stored(rows.groupBy("conv_id").agg(in_turn.alias("turns")).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turns.id").alias("path"),
        F.col("turns.size").alias("sizes")), "trie_paths")
    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(1, math.ceil(total / TURNS_PER_SHARD))
    found = stored(paths.repartitionByRange(shards, "path", "conv_id").mapInArrow(_nodes, SHARD_ROWS),
                   "trie_shards")

    nodes = found.where("n_convs IS NOT NULL")
    # One row for each shard, so the window over all of them stays small.
    edges = found.where("first IS NOT NULL").select(
        "first", "sizes", F.lag("last").over(Window.orderBy("shard")).alias("before"))
    changes = edges.where("before IS NOT NULL").mapInArrow(_changes, CHANGES)
    lists = (found.where("ids IS NOT NULL").select("key", "shard", "piece", "ids").repartition("key")
             .sortWithinPartitions("key", "shard", "piece").mapInArrow(_digests, "key binary, ends string"))
    joined = (nodes.where("key IS NOT NULL").select("key", "parent_key", "conv_id", "depth", *TOTALS)
              .unionByName(changes, allowMissingColumns=True)
              .groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                                  F.max("depth").alias("depth"), *[F.sum(t).alias(t) for t in TOTALS])
              .join(lists, "key", "left")
              .withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_IDS))).drop("ends"))
    joined = stored(joined, "trie_edges")
    columns = ["conv_id", "depth", "parent_conv_id", *TOTALS, "ends_sha256"]
    whole = nodes.where("key IS NULL")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = (whole.where("parent_key IS NOT NULL").drop("parent_conv_id").select("parent_key", "conv_id",
             "depth", *TOTALS, "ends_sha256").unionByName(joined.drop("key")).join(parents, "parent_key", "left"))
    return whole.where("parent_key IS NULL").select(*columns).unionByName(below.select(*columns))
