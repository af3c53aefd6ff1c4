"""Mixing overlapping sources to target weights by min-cost flow.

Documents are counted by membership pattern (the set of sources they belong
to).  A flow sends words from patterns to source quotas; reading a document a
second or third time costs more each time, so repetition is used only where
fresh text runs out.  Seeded documents then fill each pattern's share.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.session import materialize

MAX_REPEATS = 3
BIN = 1000  # documents per seeded bin: the last bin of a pattern is filled document by document
MAX_PATTERNS = 20_000


def word_count(text: Column) -> Column:
    """Words of the whole text, cut at blanks (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, limit: int = MAX_REPEATS) -> dict:
    """Shares of the total size by weight, none above ``limit`` times its source's size.

    What a full source cannot take is shared again among the others by weight.
    """
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        scale = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * scale > limit * sizes[s]}
        if not full:
            return targets | {s: weights[s] * scale for s in open_sources}
        for s in full:
            targets[s] = float(limit * sizes[s])
            left -= targets[s]
        open_sources -= full
    return targets


def route(capacities: Sequence[tuple[Sequence, int]], quotas: dict, repeats: int = MAX_REPEATS) -> list[int]:
    """Words to take from each pattern: a min-cost flow with convex repetition costs.

    ``capacities`` lists (sources of the pattern, words).  The k-th reading of
    a pattern's words costs k * k per word.  Quotas are filled as far as their
    patterns allow; an unknown source takes nothing.
    """
    names = {s: i for i, s in enumerate(quotas)}
    source, sink = 0, 1 + len(capacities) + len(names)
    graph: list[list[int]] = [[] for _ in range(sink + 1)]
    to, room, cost = [], [], []

    def arc(a: int, b: int, capacity: int, price: int) -> None:
        for start, end, free, sign in ((a, b, capacity, 1), (b, a, 0, -1)):
            graph[start].append(len(to))
            to.append(end)
            room.append(free)
            cost.append(sign * price)

    for p, (members, words) in enumerate(capacities, 1):
        for k in range(1, repeats + 1):
            arc(source, p, words, k * k)
        for s in set(members) & set(names):
            arc(p, 1 + len(capacities) + names[s], repeats * words, 0)
    for s, i in names.items():
        arc(1 + len(capacities) + i, sink, round(quotas[s]), 0)

    height = [0] * len(graph)  # potentials keep reduced costs non-negative
    while True:
        far = [float("inf")] * len(graph)
        via = [-1] * len(graph)
        far[source], queue = 0, [(0, source)]
        while queue:
            d, v = heapq.heappop(queue)
            if d > far[v]:
                continue
            for e in graph[v]:
                step = d + cost[e] + height[v] - height[to[e]]
                if room[e] and step < far[to[e]]:
                    far[to[e]], via[to[e]] = step, e
                    heapq.heappush(queue, (step, to[e]))
        if via[sink] < 0:
            break
        height = [h + (f if f < float("inf") else 0) for h, f in zip(height, far, strict=True)]
        path, v = [], sink
        while v != source:
            path.append(via[v])
            v = to[via[v] ^ 1]
        moved = min(room[e] for e in path)
        for e in path:
            room[e] -= moved
            room[e ^ 1] += moved
    # A pattern's first arcs lead back to the source; their room is what has flowed.
    return [sum(room[e] for e in graph[p] if to[e] == source) for p in range(1, len(capacities) + 1)]


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """One more reading for the documents that fit, in seeded order; the last step may overshoot to come closer."""
    rows = rows.sort_values(["draw", "key"], kind="stable")
    left, extra = int(rows["room"].iloc[0]), []
    for size in rows["size"]:
        extra.append(0 < size <= left)
        left -= size * extra[-1]
    rows["extra"] = extra
    spare = rows[~rows["extra"] & (rows["size"] > 0)]
    if len(spare) and spare["size"].min() < 2 * left:
        rows.loc[spare["size"].idxmin(), "extra"] = True
    return rows[["key", "extra"]]


def mix(docs: DataFrame, quotas: dict, key: str = "doc_id", sources: str = "sources", size: str = "size",
        seed: int = 7, repeats: int = MAX_REPEATS) -> DataFrame:
    """(key, repeats) for every document: how often the mix reads it, 0 to ``repeats``.

    ``docs`` has one row per key with the array of its sources and its size in
    words.  Equal seeds choose equal documents.  Documents without words or
    without a source that has a quota are read 0 times.
    """
    rows = materialize(docs.select(
        F.col(key).alias("key"), F.array_sort(F.array_distinct(sources)).alias("pattern"), F.col(size).alias("size"),
        (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))).alias("draw")), "mix-rows")
    patterns = rows.groupBy("pattern").agg(F.sum("size").alias("words"), F.count("*").alias("n")) \
        .orderBy("pattern").limit(MAX_PATTERNS + 1).collect()
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    taken = route([(p["pattern"] or [], p["words"] or 0) for p in patterns], quotas, repeats)
    plan = docs.sparkSession.createDataFrame(
        [(p["pattern"], t // p["words"] if p["words"] else 0, t % p["words"] if p["words"] else 0, -(-p["n"] // BIN))
         for p, t in zip(patterns, taken, strict=True)],
        "of array<string>, whole long, rest long, bins long")
    binned = rows.join(F.broadcast(plan), F.col("pattern").eqNullSafe(F.col("of"))) \
        .withColumn("bin", F.floor(F.col("draw") * F.col("bins")))
    # Bins hold about a thousand documents, so the running sum is over a thousandth of the rows.
    before = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = binned.groupBy("of", "bin", "rest").agg(F.sum("size").alias("words")) \
        .withColumn("room", F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0))) \
        .select(F.col("of").alias("s_of"), F.col("bin").alias("s_bin"), "words", "room")
    placed = binned.join(sums, F.col("of").eqNullSafe(F.col("s_of")) & (F.col("bin") == F.col("s_bin")))
    partial = placed.filter("room > 0 and room < words")
    filled = partial.select("of", "key", "size", "draw", "room").groupBy("of").applyInPandas(
        _fill, f"key {dict(rows.dtypes)['key']}, extra boolean").filter("extra").select(F.col("key").alias("more"))
    return placed.join(filled, F.col("key") == F.col("more"), "left").select(
        F.col("key").alias(key),
        (F.col("whole") + ((F.col("room") >= F.col("words")) & (F.col("rest") > 0) | F.col("more").isNotNull()).cast("int"))
        .alias("repeats"))
