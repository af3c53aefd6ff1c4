"""Prefix trie of conversations: which openings they share and what sharing them saves.

Every turn gets a digest of its whole prefix.  A count-min sketch of all digests
then proves most prefixes to be unique: its estimates are never too low, so an
estimate of one is certain, and so is everything deeper in that conversation.
Such tails become trie nodes where they are; only prefixes that may be shared
are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.session import materialize, spread_tasks

ROWS = 2  # hash rows of the sketch
CELLS = 1 << 22  # a row: beyond a few million prefixes more cells prove more of them unique; results stay the same
IDS_PER_PART = 500  # ids hashed together: lists of any length are hashed in parts
_NODE = ["depth", "a", "b"]
_TAIL, _TOP, _SHARED = 0, 1, 2


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, from the empty prefix at depth 0.

    (conv_id, depth, a, b, parent_a, parent_b, before, total, length): the two
    halves of the prefix digest and of its parent's, words before this turn and
    in all turns, and the number of turns.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    own = turns.filter("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(text("role"), text("text"), F.lit(1)).alias("x"),
        F.xxhash64(F.lit(2), text("text"), text("role")).alias("y"),
        F.regexp_count(text("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    known = own.select("conv_id")
    if conversations is not None:
        known = known.unionByName(conversations.filter("conv_id is not null").select("conv_id"))
    roots = known.distinct().select("conv_id", *[F.lit(None).cast("long").alias(c) for c in ("turn", "x", "y")],
                                    F.lit(0).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("x").isNotNull(), "turn", "x", "y")
    so_far, everything = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv_id")
    placed = own.unionByName(roots).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    # Turns hashed with their place and combined by exclusive or identify the sequence, whatever its length.
    part = lambda *c: F.when(F.col("depth") > 0, F.xxhash64("depth", *c)).otherwise(F.lit(0).cast("long"))
    return placed.withColumns({"own_a": part("x", "y"), "own_b": part("y", "x")}).select(
        "conv_id", "depth", F.bit_xor("own_a").over(so_far).alias("a"), F.bit_xor("own_b").over(so_far).alias("b"), "own_a", "own_b",
        (F.sum("words").over(so_far) - F.col("words")).alias("before"), F.sum("words").over(everything).alias("total"),
        (F.count("*").over(everything) - 1).alias("length")) \
        .withColumns({"parent_a": F.col("a").bitwiseXOR(F.col("own_a")), "parent_b": F.col("b").bitwiseXOR(F.col("own_b"))}) \
        .drop("own_a", "own_b")


def _cells(batch: pa.RecordBatch, cells: int) -> list[np.ndarray]:
    """Cell of each prefix in every row of the sketch; the digests' halves are independent hashes already."""
    a, b = (batch.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
    return [((a if row == 0 else b) % np.uint64(cells)).astype(np.int64) for row in range(ROWS)]


def _merge(x: bytes, y: bytes) -> bytes:
    both = [np.frombuffer(zlib.decompress(s), np.uint8) for s in (x, y)]
    return zlib.compress(np.minimum(both[0] + both[1], 2).tobytes(), 1)


def sketch_counts(rows: DataFrame, cells: int = CELLS) -> np.ndarray:
    """Count-min sketch of the prefixes, counting none, one, and more.

    Tasks return one sketch each, merged in a tree: the driver gets a few of
    fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((ROWS, cells), np.uint8)
        for batch in batches:
            for row, at in zip(held, _cells(batch, cells), strict=True):
                cell, n = np.unique(at, return_counts=True)
                row[cell] = np.minimum(row[cell] + n, 2)
        yield pa.record_batch([pa.array([zlib.compress(held.tobytes(), 1)])], names=["sketch"])

    parts = rows.select("a", "b").mapInArrow(count, "sketch binary").rdd.map(lambda r: bytes(r[0]))
    empty = zlib.compress(np.zeros((ROWS, cells), np.uint8).tobytes(), 1)
    merged = parts.treeAggregate(empty, _merge, _merge, depth=4)
    return np.frombuffer(zlib.decompress(merged), np.uint8).reshape(ROWS, cells)


def _screened(rows: DataFrame, sketch: np.ndarray) -> DataFrame:
    """``rows`` plus ``kind``: below the top of a tail, that top, or possibly shared.

    Rows of a conversation follow each other by depth.  Where a file is read in
    pieces, a conversation cut in two is only screened less well.
    """
    cells = sketch.shape[1]

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside = None  # the conversation whose tail the last batch ended in
        for batch in batches:
            conv, depth = (batch.column(c).to_numpy() for c in ("conv_id", "depth"))
            if not len(conv):
                continue
            single = np.minimum.reduce([row[at] for row, at in zip(sketch, _cells(batch, cells), strict=True)]) == 1
            new = np.append(True, (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1] + 1))
            start = np.maximum.accumulate(np.where(new, np.arange(len(conv)), 0))
            met = np.cumsum(single)
            before = met - single - np.where(start > 0, met[start - 1], 0) > 0
            if inside == (conv[0], depth[0] - 1):
                before |= start == 0
            tail = before | single
            kind = np.where(before, _TAIL, np.where(single, _TOP, _SHARED)).astype(np.int8)
            inside = (conv[-1], depth[-1]) if tail[-1] else None
            yield pa.record_batch([*batch.columns, pa.array(kind)], names=[*batch.schema.names, "kind"])

    fields = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(screen, f"{fields}, kind byte")


def _digest_ends(rows: DataFrame) -> DataFrame:
    """(depth, a, b, ends): SHA-256 of the comma-joined ascending ids of each node.

    Ids are joined in parts of bounded length, which are then hashed in order,
    so a node where millions of conversations end needs no list of them.
    """
    counted = rows.groupBy(*_NODE).agg(F.count("*").alias("n"), F.min("conv_id").alias("low"), F.max("conv_id").alias("high"))
    single = counted.filter("n = 1").select(*_NODE, F.sha2(F.col("low").cast("string"), 256).alias("ends"))
    # Equal ranges of ids: IDS_PER_PART ids at most lie in one.
    parts = rows.groupBy(*_NODE, F.floor(F.col("conv_id") / IDS_PER_PART).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    names = [*_NODE, "ends"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids")), strict=True):
                if at == node:
                    held.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, held.hexdigest()))
                node, held = at, hashlib.sha256(ids.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], names=names)
        if node:
            yield pa.record_batch([pa.array([c]) for c in (*node, held.hexdigest())], names=names)

    several = parts.join(counted.filter("n > 1").select(*_NODE), _NODE, "left_semi") \
        .repartition(spread_tasks(rows.sparkSession), *_NODE).sortWithinPartitions(*_NODE, "part") \
        .select(*_NODE, "ids").mapInArrow(digest, "depth long, a long, b long, ends string")
    return single.unionByName(several)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> DataFrame:
    """One row per distinct prefix of (role, text) turns, the empty one included.

    ``turns`` has (conv_id, turn, role, text) and ``conversations`` may name
    further conv_ids without turns.  Ids are whole numbers; rows of a null id are left
    out.  Turns are ordered by number, null first, equal numbers by a hash of
    their content; null roles and texts are empty.

    Columns: ``conv_id``, the smallest id among its members (conversations that
    start with it); ``depth`` in turns; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves``, childless nodes from here down;
    ``saved_tokens``, words that need no second pass if each node from here
    down is processed once; ``ends_sha256``, a digest of the ids that end here.
    """
    rows = materialize(prefixes(turns, conversations), "conversation-prefixes")
    sorted_rows = materialize(_screened(rows, sketch_counts(rows, cells)), "screened-prefixes")
    alone, shared = sorted_rows.filter(F.col("kind") != _SHARED), sorted_rows.filter(F.col("kind") == _SHARED)
    ending = F.col("depth") == F.col("length")

    # The smallest member stands for a node, and then for all deeper nodes on its path.
    grouped = materialize(shared.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(ending).alias("n_ends"),
        F.any_value("before").alias("before"), F.any_value("parent_a").alias("parent_a"),
        F.any_value("parent_b").alias("parent_b")), "shared-prefixes")
    top = alone.filter(F.col("kind") == _TOP)
    led = grouped.select("conv_id", "depth", "before", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf")) \
        .unionByName(top.select("conv_id", "depth", "before", F.lit(1).cast("long").alias("leaf"))) \
        .groupBy("conv_id").agg(F.min("depth").alias("led_from"), F.min("before").alias("reused"), F.max("leaf").alias("leaf"))
    sums = shared.join(led, "conv_id", "left").groupBy(*_NODE).agg(
        F.count_if((F.col("led_from") <= F.col("depth") + 1) & ~ending).alias("n_children"),
        F.sum(F.coalesce("leaf", F.lit(0))).alias("n_leaves"),
        F.sum(F.greatest(F.coalesce("reused", "total") - F.col("before"), F.lit(0))).alias("saved_tokens"))

    key = lambda names: [F.col(c).alias(n) for c, n in zip(_NODE, names, strict=True)]
    parents = grouped.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                             F.col("conv_id").alias("parent_conv_id"))
    to_parent = ["depth", "parent_a", "parent_b"]
    # A parent that no task took for shared belongs to this conversation alone.
    above = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    no_ends = F.sha2(F.lit(""), 256)
    joined = grouped.join(sums, _NODE).join(_digest_ends(shared.filter(ending)), _NODE, "left") \
        .join(parents, to_parent, "left").select(
        "conv_id", "depth", above.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", no_ends).alias("ends_sha256"))
    one = F.lit(1).cast("long")
    lone = lambda df, parent: df.select(
        "conv_id", "depth", parent.alias("parent_conv_id"), one.alias("n_convs"), (~ending).cast("long").alias("n_children"),
        one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(ending, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_ends).alias("ends_sha256"))
    return joined.unionByName(lone(alone.filter(F.col("kind") == _TAIL), F.col("conv_id"))) \
        .unionByName(lone(top.join(parents, to_parent, "left"), above))
