"""Fuzzy repeated passages by collinear chaining.

Documents are sampled at word k-mers with small hashes, so two texts that share
words share seeds among them, changes in between or not.  Each seed is matched
with its first occurrence in the corpus.  Where the seeds of a passage first
occurred in different places, pairs of them are matched with the first document
that holds both.  Matches of one document pair that run in the same order are
chained under a gap cost, with a Fenwick tree holding the best chain that may
precede a match; each chain then grows over single changes and is aligned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.llm.align import edit_similarity
from shoprec.llm.words import hash_words, struct_array, text_parts, text_udf, windows
from shoprec.session import materialize, spread_tasks

SEED = 5  # words in a seed
SAMPLED = np.uint64((1 << 64) // 5)  # seeds of smaller hashes are kept wherever they stand
WINDOW = 32  # of so many consecutive seeds one is kept in any case: 36 shared words are enough to share one
SEED_GAIN = 16.0
GAP_COST = 0.2  # per word from match to match on either side: a chain bridges up to 40, so one changed word never cuts it
MIN_WORDS = 50
MIN_SIMILARITY = 0.75
STEPS = (1, 2, 4, 8)  # distances, in repeated seeds, of those that are matched as a pair
AGREE = 3  # equal words after which a passage goes on behind a change
SKIPS = sorted(((i, j) for i in range(5) for j in range(5) if i or j), key=lambda s: (max(s), abs(s[0] - s[1])))


def sample_seeds(seeds: np.ndarray) -> np.ndarray:
    """Positions of the seeds with small hashes, and of the smallest of each window (or shorter text) that has none.

    Copies of a seed that stand closer than half a passage are thinned to one
    in that distance, as any passage around one of them is found from another.
    """
    small = np.flatnonzero(seeds < SAMPLED)
    kept = [small]
    edges = np.concatenate([[-1], small, [len(seeds)]])
    for gap in np.flatnonzero(np.diff(edges) > WINDOW):
        start = edges[gap] + 1
        views = np.lib.stride_tricks.sliding_window_view(seeds[start:edges[gap + 1]], WINDOW)
        kept.append(np.unique(views.argmin(axis=1) + np.arange(len(views))) + start)
    at = np.sort(np.concatenate(kept))
    if not len(at):
        return np.array([int(seeds.argmin())]) if len(seeds) else np.zeros(0, np.int64)
    order = np.argsort(seeds[at], kind="stable")
    value, place = seeds[at][order], at[order]
    begins = np.append(True, (value[1:] != value[:-1]) | (np.diff(place) >= MIN_WORDS // 2))
    cell = (place - place[begins][np.cumsum(begins) - 1]) // (MIN_WORDS // 2)
    return place[begins | np.append(True, cell[1:] != cell[:-1])]


def _seeds(texts: pa.Array) -> pa.Array:
    words = hash_words(texts)
    seeds = [windows(words.of(i), SEED) for i in range(len(words))]
    places = [sample_seeds(s) for s in seeds]
    values = [s[p] for s, p in zip(seeds, places, strict=True)]
    ends = np.concatenate([[0], np.cumsum([len(p) for p in places])]).astype(np.int32)
    flat = struct_array(seed=pa.array(np.concatenate(values).view(np.int64)),
                        at=pa.array(np.concatenate(places).astype(np.int32)))
    return pa.ListArray.from_arrays(pa.array(ends), flat)


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(first x, last x, first y, last y) of the best disjoint chains of matches.

    A chain gains ``SEED_GAIN`` per match and pays ``GAP_COST`` for each word
    between matches on both sides.
    """
    order = np.lexsort((-y, x))
    order = order[np.append(True, (np.diff(x[order]) != 0) | (np.diff(y[order]) != 0))]
    xs, ys = x[order].tolist(), y[order].tolist()
    rank = {v: i for i, v in enumerate(sorted(set(ys)), 1)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)  # prefix maxima over y
    score, before = [], []
    for i, (a, b) in enumerate(zip(xs, ys, strict=True)):
        best, at = (float("-inf"), -1), rank[b] - 1
        while at:
            if tree[at][1] >= 0:
                best = max(best, tree[at])
            at &= at - 1
        reach = best[0] - GAP_COST * (a + b)
        before.append(best[1] if reach > 0 else -1)
        score.append(SEED_GAIN + max(reach, 0.0))
        entry, at = (score[i] + GAP_COST * (a + b), i), rank[b]
        while at < len(tree):
            if tree[at][1] < 0 or entry > tree[at]:
                tree[at] = entry
            at += at & -at
    used, found = [False] * len(xs), []
    for last in sorted(range(len(xs)), key=lambda i: -score[i]):
        if used[last]:
            continue
        i = last
        while i >= 0 and not used[i]:
            used[i], first, i = True, i, before[i]
        found.append((xs[first], xs[last], ys[first], ys[last]))
    return found


def _chain_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each (doc_id, other_id) run in sorted rows; a run may go on in the next batch."""
    rest = None
    names = ["x_from", "x_to", "y_from", "y_to"]

    def chained(table: pa.Table) -> pa.RecordBatch:
        doc, other, x, y = (table.column(c).to_numpy() for c in ("doc_id", "other_id", "x", "y"))
        order = np.lexsort((x, other, doc))
        doc, other, x, y = doc[order], other[order], x[order], y[order]
        edges = np.flatnonzero((np.diff(doc) != 0) | (np.diff(other) != 0)) + 1
        # Matches at one distance from each other, with gaps that pay, are a chain as they stand.
        broken = np.append(0, np.cumsum((np.diff(x - y) != 0) | (2 * GAP_COST * np.diff(x) >= SEED_GAIN)))
        owners, spans = [], []
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(doc)], strict=True):
            found = chains(x[a:b], y[a:b]) if broken[a] != broken[b - 1] else [(x[a], x[b - 1], y[a], y[b - 1])]
            spans += found
            owners += [a] * len(found)
        spans = np.array(spans, np.int32).reshape(-1, 4)
        return pa.record_batch([pa.array(doc[owners]), pa.array(other[owners]), *map(pa.array, spans.T.copy())],
                               names=["doc_id", "other_id", *names])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not len(table):
            continue
        doc, other = table.column("doc_id").to_numpy(), table.column("other_id").to_numpy()
        last = len(doc) - int(np.argmin(np.append(((doc == doc[-1]) & (other == other[-1]))[::-1], False)))
        rest = table.slice(last)
        if last:
            yield chained(table.slice(0, last))
    if rest is not None:
        yield chained(rest)


def _slices(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """For each text and (start, end), the word hashes [start - MIN_WORDS, end + MIN_WORDS), cut at the text's ends."""
    lengths = spans.value_lengths().to_numpy()
    start, end = (c.to_numpy() for c in spans.flatten().flatten())
    cut, at, done = [np.zeros(0, np.int32)], 0, 0
    for part in text_parts(texts):
        words = hash_words(part)
        for i in range(len(part)):
            own = words.of(i).astype(np.uint32).view(np.int32)
            cut += [own[max(0, start[k] - MIN_WORDS):end[k] + MIN_WORDS] for k in range(at, at + lengths[done + i])]
            at += lengths[done + i]
        done += len(part)
    ends = np.cumsum([len(c) for c in cut]).astype(np.int32)
    each = struct_array(start=pa.array(start), end=pa.array(end), words=pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(cut))))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), each)


def agreement(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """How far both sequences agree from their beginning: up to where it pays most, and up to the last words that agree.

    A change of up to four words is passed if ``AGREE`` equal ones follow.  It
    pays as long as the gained words keep the similarity above the limit.
    """
    i = j = 0
    best, score, most = (0, 0), 0.0, 0.0
    while True:
        start = i
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j = i + 1, j + 1
        score += i - start
        if score >= most:
            best, most = (i, j), score
        for x, y in SKIPS:
            after = a[i + x:i + x + AGREE]
            if len(after) == AGREE and after == b[j + y:j + y + AGREE]:
                score -= (x + y) / 2 * MIN_SIMILARITY / (1 - MIN_SIMILARITY)
                i, j = i + x, j + y
                break
        else:
            return [best, (i, j)]


def _passage(a: list[int], b: list[int], i: int, k: int, j: int, m: int) -> tuple[int, int, int, int, float] | None:
    """The passage around ``a[i:k]`` and ``b[j:m]``, or around either end of them if the whole differs too much."""
    for i, k, j, m in dict.fromkeys([(i, k, j, m), (i, i + SEED, j, j + SEED), (k - SEED, k, m - SEED, m)]):
        before, after = agreement(a[:i][::-1], b[:j][::-1]), agreement(a[k:], b[m:])
        for (x, y), (v, w) in dict.fromkeys(zip(before, after, strict=True)):
            if k + v - (i - x) >= MIN_WORDS:
                similarity = edit_similarity(a[i - x:k + v], b[j - y:m + w])
                if similarity >= MIN_SIMILARITY:
                    return i - x, k + v, j - y, m + w, similarity
    return None


def _align(a: pa.Array, b: pa.Array, a_from: pa.Array, b_from: pa.Array, a_to: pa.Array, b_to: pa.Array) -> pa.Array:
    """The passage that each chain grows to, in words of both texts; null if it is too short or differs too much."""
    out = []
    for row in zip(a, b, a_from.to_pylist(), b_from.to_pylist(), a_to.to_pylist(), b_to.to_pylist(), strict=True):
        own, other = row[0].values.to_numpy().tolist(), row[1].values.to_numpy().tolist()
        x, y = max(0, row[2] - MIN_WORDS), max(0, row[3] - MIN_WORDS)
        found = _passage(own, other, row[2] - x, row[4] - x, row[3] - y, row[5] - y)
        out.append(found and dict(zip(_PASSAGE, (found[0] + x, found[1] + x, found[2] + y, found[3] + y, found[4]), strict=True)))
    return pa.array(out, pa.struct(_PASSAGE))


_PASSAGE = {"from_word": pa.int32(), "to_word": pa.int32(), "other_from": pa.int32(), "other_to": pa.int32(), "similarity": pa.float64()}


def _paired_matches(matches: DataFrame) -> DataFrame:
    """Matches of two seeds at once, for those of a document that first occurred in different places.

    A passage may be put together from parts that are older than itself.  Its
    copies then share pairs of seeds with the first document that has it whole.
    """
    places = Window.partitionBy("doc_id").orderBy("x")
    nexts = [F.lead(F.struct("seed", "x", "other_id", "y"), step).over(places) for step in STEPS]
    pairs = matches.select("doc_id", "seed", "x", "other_id", "y", F.array(*nexts).alias("nexts")) \
        .select("*", F.explode("nexts").alias("n")) \
        .filter((F.col("n.other_id") != F.col("other_id")) | (F.col("n.y") - F.col("n.x") != F.col("y") - F.col("x"))) \
        .filter((F.col("n.seed") != F.col("seed")) & (F.col("n.x") - F.col("x") <= 2 * MIN_WORDS)) \
        .select(F.xxhash64("seed", "n.seed", F.col("n.x") - F.col("x")).alias("pair"), "doc_id", "x", F.col("n.x").alias("x2"))
    pairs = materialize(pairs, "passage-pairs")
    first = pairs.groupBy("pair").agg(F.min(F.struct("doc_id", "x", "x2")).alias("first"), F.max("doc_id").alias("last")) \
        .filter("first.doc_id < last").select("pair", "first")
    both = F.array(F.struct("x", F.col("first.x").alias("y")), F.struct(F.col("x2").alias("x"), F.col("first.x2").alias("y")))
    return pairs.join(first, "pair").filter("doc_id != first.doc_id") \
        .select("doc_id", F.col("first.doc_id").alias("other_id"), F.explode(both).alias("m")).select("doc_id", "other_id", "m.*")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of 50 words or more that a document shares, perhaps with changes, with an earlier one.

    One row per passage and earlier document: (doc_id, from_word, to_word,
    other_id, other_from, other_to, similarity), ends excluded.  ``other_id``
    is the document with the smallest id that holds the matched words, so
    copies are linked to their first, not to each other.  Long passages may come
    in overlapping parts.  A passage is found by runs of five equal words, so
    with a change in every sixth word or closer some are missed.  The key must
    be a whole number; rows of a null key are left out, and of rows that repeat
    a key one is used.
    """
    own = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    seeds = materialize(own.select("doc_id", F.explode(text_udf(_seeds, "array<struct<seed long, at int>>")("text"))
                                   .alias("s")).select("doc_id", "s.*"), "passage-seeds")
    first = seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")) \
        .filter("first.doc_id < last").select("seed", "first")
    matches = materialize(seeds.join(first, "seed").filter("doc_id != first.doc_id").select(
        "doc_id", "seed", F.col("first.doc_id").alias("other_id"), F.col("at").alias("x"), F.col("first.at").alias("y")),
        "passage-matches")
    chained = materialize(
        matches.select("doc_id", "other_id", "x", "y").unionByName(_paired_matches(matches))
        .repartition(spread_tasks(docs.sparkSession), "doc_id", "other_id")
        .sortWithinPartitions("doc_id", "other_id")
        .mapInArrow(_chain_pairs, "doc_id long, other_id long, x_from int, x_to int, y_from int, y_to int")
        .withColumns({"x_to": F.col("x_to") + SEED, "y_to": F.col("y_to") + SEED}), "passage-chains")

    # Both sides of all chains ask for their words in one join with the texts.
    sides = F.explode(F.array(
        F.struct(F.col("doc_id").alias("id"), F.col("x_from").alias("start"), F.col("x_to").alias("end")),
        F.struct(F.col("other_id").alias("id"), F.col("y_from").alias("start"), F.col("y_to").alias("end"))))
    asked = chained.select(sides.alias("side")).groupBy("side.id").agg(F.collect_set(F.struct("side.start", "side.end")).alias("spans"))
    cut = F.arrow_udf(_slices, "array<struct<start int, end int, words array<int>>>")
    words = materialize(asked.join(own.withColumnRenamed("doc_id", "id"), "id").dropDuplicates(["id"])
                        .select("id", F.explode(cut("text", "spans")).alias("s")).select("id", "s.*"), "passage-words")
    named = lambda names: words.toDF(*names)
    both = chained.join(named(["doc_id", "x_from", "x_to", "a"]), ["doc_id", "x_from", "x_to"]) \
        .join(named(["other_id", "y_from", "y_to", "b"]), ["other_id", "y_from", "y_to"])
    align = F.arrow_udf(_align, "from_word int, to_word int, other_from int, other_to int, similarity double")
    return both.select("doc_id", "other_id", align("a", "b", "x_from", "y_from", "x_to", "y_to").alias("e")).filter("e is not null") \
        .select("doc_id", "e.from_word", "e.to_word", "other_id", "e.other_from", "e.other_to", "e.similarity").distinct()
