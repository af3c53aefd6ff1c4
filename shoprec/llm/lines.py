"""Fuzzy line deduplication by SimHash.

Every distinct line gets a signature: each bit is the sign of a random sum over
its five-letter runs, so similar lines differ in few bits.  Lines that agree in
one of the signature's blocks, and in the run of letters that comes first in
that block's random order, meet in a bucket, where all are compared by further
bits.  The shared run keeps buckets small in large corpora.  The
closest matches that hold a bucket's lines together are confirmed by edit
similarity, and each connected group keeps its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.align import edit_similarity
from shoprec.llm.words import ALNUM_WORDS, hash_words, mix, struct_array, text_parts, text_udf
from shoprec.operators.graph import connected_components
from shoprec.session import materialize, spread_tasks

MIN_SIMILARITY = 0.9
RUN = 5  # letters
BLOCK_BITS, BLOCKS = 2, 12
SHORT = 48  # bytes; shorter lines also meet by runs of RUN letters instead of two RUNs, with SHORT_BITS more bits a block
SHORT_BITS = 2
FEW = 32  # lines of a bucket that is compared together with others
CHECK_BITS = 192
MAX_APART = 51  # of the check bits; similar lines differ in about 36, others in about 80
MAX_APART_EARLY = 40  # of the first 128, which are looked at before the rest
_CELLS = 512
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = 64
_PAIRS = 512
_FILED = 1 << 16  # entries that a task gathers before it hands them on
_MARKS = 1 << 26  # bits that say which lines a scan should look at; more lines than that only cost time
_ENTRY = np.dtype([("bucket", "<u4"), ("size", "u1"), ("id", "<i8"), ("a", "<u8"), ("b", "<u8"), ("c", "<u8")])


# ---------------------------------------------------------------- lines of a text

def line_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(positions of the lines that have a word, hash of each one's words in order)."""
    words = hash_words(lines, ALNUM_WORDS)
    lengths = np.diff(words.first)
    worded = np.flatnonzero(lengths)
    if not len(worded):
        return worded, np.zeros(0, np.int64)
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], lengths)
    summed = np.add.reduceat(mix(words.hashes + place.astype(np.uint64) * _PLACE), words.first[:-1][worded])
    return worded, mix(summed).view(np.int64)


def _hashes(texts: pa.Array) -> pa.Array:
    """Per text, (line number from 0, hash) of each line that has a word."""
    split = [(t or "").split("\n") for t in texts.to_pylist()]
    flat = pa.array([line for lines in split for line in lines], pa.large_string())
    counts = np.array([len(lines) for lines in split], np.int64)
    worded, hashes = line_hashes(flat)
    number = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    each = struct_array(line=pa.array(number[worded], pa.int32()), hash=pa.array(hashes))
    owner = np.repeat(np.arange(len(split)), counts)[worded]
    ends = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), each)


def normalised(line: str) -> str:
    """ASCII letters in lower case, one space between words; anything beyond ASCII is part of a word."""
    return b" ".join(line.encode().translate(ALNUM_WORDS).split()).decode()


def _cells_of(document: np.ndarray, line: np.ndarray) -> np.ndarray:
    return (mix(document.view(np.uint64) + line.astype(np.uint64) * _PLACE) % np.uint64(_MARKS)).astype(np.int64)


def _mark(places: DataFrame) -> np.ndarray:
    """Bits for all (document hash, line number) rows; merged by Spark in groups of 64, so the driver gets a table of bounded size."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(_MARKS // 8, np.uint8)
        for batch in batches:
            cell = _cells_of(*(c.to_numpy() for c in batch.columns))
            np.bitwise_or.at(marks, cell >> 3, (128 >> (cell & 7)).astype(np.uint8))
        groups = marks.view(np.int64)
        at = np.flatnonzero(groups)
        for start in range(0, len(at), 1 << 16):
            part = at[start:start + (1 << 16)]
            yield pa.record_batch([pa.array(part), pa.array(groups[part])], names=["at", "bits"])

    merged = places.mapInArrow(collect, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    marks = np.zeros(_MARKS // 64, np.int64)
    marks[merged.column("at").to_numpy()] = merged.column("bits").to_numpy()
    return marks.view(np.uint8)


def _marked_lines(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[list[str]]:
    """The marked lines, normalised, of batches of (document hash, text)."""
    for batch in batches:
        at = 0
        for part in text_parts(batch.column(1)):
            split = [(t or "").split("\n") for t in part.to_pylist()]
            counts = np.array([len(lines) for lines in split])
            row = np.repeat(np.arange(len(split)), counts)
            line = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            cell = _cells_of(batch.column(0).to_numpy()[at + row], line)
            kept = np.flatnonzero(marks[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1)
            yield [normalised(split[r][n]) for r, n in zip(row[kept].tolist(), line[kept].tolist(), strict=True)]
            at += len(part)


# ---------------------------------------------------------------- signatures and buckets

@lru_cache(maxsize=2)
def _directions(bits: int) -> np.ndarray:
    return (np.random.default_rng(20240517).integers(0, 2, (_CELLS, bits)) * 2 - 1).astype(np.float32)


def _scattered(runs: np.ndarray) -> np.ndarray:
    runs = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return runs ^ (runs >> np.uint32(13))


def _least(runs: np.ndarray, owner: np.ndarray, out: np.ndarray) -> None:
    """Fill ``out`` (line, order) with each line's first run in each of several random orders; lines without runs keep theirs."""
    if len(runs):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        salts = np.random.default_rng(7).integers(0, 1 << 31, (out.shape[1], 2)).astype(np.uint32)
        for order, (salt, factor) in enumerate(salts):
            out[owner[starts], order] = np.minimum.reduceat((runs ^ salt) * (factor | np.uint32(1)), starts)


def signatures(lines: list[str], bits: int, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per normalised line, ``bits`` signs, and its first long and first short run of letters in the order of each block.

    Only lines of less than SHORT bytes get short runs.
    """
    directions = _directions(bits)
    signs = np.zeros((len(lines), bits), bool)
    long, short = np.zeros((2, len(lines), blocks), np.uint32)
    for at in range(0, len(lines), 500):
        coded = [f" {line} ".encode() for line in lines[at:at + 500]]
        lengths = np.array([len(c) for c in coded])
        owner = np.repeat(np.arange(len(coded)), lengths)
        letters = np.frombuffer(b"".join(coded), np.uint8).astype(np.uint32)
        runs = np.zeros(max(len(letters) - RUN + 1, 0), np.uint32)
        for j in range(RUN):
            runs *= np.uint32(0x01000193)
            runs += letters[j:j + len(runs)]
        inside = lambda width: np.flatnonzero(owner[:len(owner) - width + 1] == owner[width - 1:]) if len(owner) >= width else owner[:0]
        ends = inside(2 * RUN)
        _least(_scattered(runs[ends] * np.uint32(0x9E3779B1) + runs[ends + RUN]), owner[ends], long[at:at + 500])
        ends = inside(RUN)
        runs, owner = _scattered(runs[ends]), owner[ends]
        cells = np.bincount(owner * _CELLS + (runs >> np.uint32(23)), (runs & np.uint32(1)) * 2.0 - 1, len(coded) * _CELLS)
        signs[at:at + 500] = cells.reshape(-1, _CELLS).astype(np.float32) @ directions > 0
        brief = lengths[owner] < SHORT
        _least(runs[brief], owner[brief], short[at:at + 500])
    return signs, long, short


def _entries(ids: np.ndarray, lines: list[str]) -> np.ndarray:
    """One entry per line and block, two for short lines."""
    width = BLOCK_BITS + SHORT_BITS
    signs, long, short = signatures(lines, width * BLOCKS + CHECK_BITS, BLOCKS)
    check = np.packbits(signs[:, width * BLOCKS:], axis=1).view(np.uint64)
    blocks = np.packbits(signs[:, :width * BLOCKS].reshape(len(lines), BLOCKS, width), axis=2, bitorder="little")[:, :, 0].astype(np.uint64)
    blocks += np.arange(BLOCKS, dtype=np.uint64) << np.uint64(width)
    # Short runs leave the top bit set, so that they never meet long ones.
    keys = mix((long.astype(np.uint64) << np.uint64(16)) + (blocks & ~np.uint64((1 << width) - (1 << BLOCK_BITS))))
    brief = np.flatnonzero([len(x.encode()) + 2 < SHORT for x in lines])
    more = mix((short[brief].astype(np.uint64) << np.uint64(16)) + blocks[brief] + np.uint64(1 << 63))
    # Lengths in steps of 5 %.
    size = np.minimum(20 * np.log([len(x) + 1 for x in lines]), 255)
    out = np.zeros((len(lines) + len(brief), BLOCKS), _ENTRY)
    out["bucket"] = np.concatenate([keys, more])
    for name, values in (("id", ids), ("size", size), ("a", check[:, 0]), ("b", check[:, 1]), ("c", check[:, 2])):
        out[name] = np.concatenate([values, values[brief]])[:, None]
    return out.ravel()


_REACH = int(20 * np.log((2 - MIN_SIMILARITY) / MIN_SIMILARITY)) + 1  # steps between lengths that can still be similar


def spanning_links(n: int, i: np.ndarray, j: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Which links form the minimum spanning forest of ``n`` nodes (each part takes its nearest link, round by round)."""
    order = np.argsort(apart, kind="stable")
    group, chosen = np.arange(n), []
    while len(order):
        a, b = group[i[order]], group[j[order]]
        order, a, b = order[a != b], a[a != b], b[a != b]
        parts, first = np.unique(np.concatenate([a, b]), return_index=True)
        if not len(parts):
            break
        # Sorted by distance, the nearest link of a part is the first; both ends are looked at.
        nearest = np.full(n, len(order))
        np.minimum.at(nearest, a, np.arange(len(a)))
        np.minimum.at(nearest, b, np.arange(len(b)))
        link = nearest[parts]
        chosen.append(order[np.unique(link)])
        to = np.arange(n)
        to[parts] = np.where(a[link] == parts, b[link], a[link])
        mutual = (to[to] == np.arange(n)) & (np.arange(n) < to)
        to[mutual] = np.flatnonzero(mutual)
        while (to[to] != to).any():
            to = to[to]
        group = to[group]
    return np.concatenate(chosen) if chosen else np.zeros(0, np.int64)


def _weights(apart: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of id pairs; equal ones rank by the smaller id, so that all buckets link a group to the same few lines."""
    return (apart.astype(np.int64) << 40) + (np.minimum(a, b) >> 25) + (1 << 38)


def near_links(entries: np.ndarray) -> np.ndarray:
    """(id, id) links that hold together the lines of one bucket whose check bits and lengths are close."""
    rows = entries[np.argsort(entries["size"], kind="stable")]
    size, ids, a, b, c = rows["size"].astype(np.int64), *(rows[name].copy() for name in ("id", "a", "b", "c"))
    ends = np.searchsorted(size, size + _REACH, side="right")
    held = np.zeros((3, 0), np.int64)
    waiting = [held]
    for at in range(0, len(rows), 64):
        end = int(ends[min(at + 64, len(rows)) - 1])
        apart = np.bitwise_count(a[at:at + 64, None] ^ a[at:end])
        apart += np.bitwise_count(b[at:at + 64, None] ^ b[at:end])
        i, j = np.divmod(np.flatnonzero(apart <= MAX_APART_EARLY), end - at)
        later = j > i
        i, j = i[later], j[later]
        whole = apart[i, j].astype(np.int64) + np.bitwise_count(c[at + i] ^ c[at + j])
        close = (whole <= MAX_APART) & (ids[at + i] != ids[at + j])
        waiting.append(np.stack([at + i[close], at + j[close], _weights(whole[close], ids[at + i[close]], ids[at + j[close]])]))
        if sum(w.shape[1] for w in waiting) > 1 << 20 or at + 64 >= len(rows):  # keeps a large group of copies from piling up
            held = np.concatenate(waiting, axis=1)
            held = held[:, spanning_links(len(rows), *held)]
            waiting = [held]
    return ids[held[:2].T]


def bucket_links(entries: np.ndarray) -> np.ndarray:
    """Distinct (id, id) links of :func:`near_links` for all buckets of some entries."""
    rows = entries[np.argsort((entries["bucket"].astype(np.uint64) << np.uint64(8)) + entries["size"])]
    starts = np.flatnonzero(np.append(True, rows["bucket"][1:] != rows["bucket"][:-1]))[:len(rows)]
    counts = np.diff(starts, append=len(rows))
    links = [near_links(rows[x:x + n]) for x, n in zip(starts[counts > FEW], counts[counts > FEW], strict=True)]
    few = (counts > 1) & (counts <= FEW)
    rows, counts = rows[np.repeat(few, counts)], counts[few]
    ends = np.cumsum(counts)
    at = 0
    while at < len(counts):
        first = ends[at] - counts[at]
        to = int(np.searchsorted(ends, first + (1 << 16))) + 1
        links.append(_links_of_few(rows[first:ends[min(to, len(ends)) - 1]], counts[at:to]))
        at = to
    return np.unique(np.sort(np.concatenate([np.zeros((0, 2), np.int64), *links]), axis=1), axis=0)


def _links_of_few(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Links of many small buckets, one after the other, each sorted by length: all rows meet their next, then the one after it."""
    size, ids, a, b, c = rows["size"].astype(np.int64), *(rows[name].copy() for name in ("id", "a", "b", "c"))
    end = np.repeat(np.cumsum(counts), counts)
    i, found = np.arange(len(rows)), [np.zeros((3, 0), np.int64)]
    for step in range(1, FEW):
        i = i[i + step < end[i]]
        i = i[size[i + step] <= size[i] + _REACH]
        j = i + step
        apart = np.bitwise_count(a[i] ^ a[j]) + np.bitwise_count(b[i] ^ b[j])
        near = np.flatnonzero(apart <= MAX_APART_EARLY)
        x, y = i[near], j[near]
        whole = apart[near].astype(np.int64) + np.bitwise_count(c[x] ^ c[y])
        close = (whole <= MAX_APART) & (ids[x] != ids[y])
        x, y = x[close], y[close]
        found.append(np.stack([x, y, _weights(whole[close], ids[x], ids[y])]))
    links = np.concatenate(found, axis=1)
    return ids[links[:2, spanning_links(len(rows), *links)].T]


def _pairs(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """Distinct (src, dst) of marked lines that may be similar."""
    parts = 4 * spread_tasks(docs.sparkSession)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            rows = np.concatenate(ready)
            part = rows["bucket"] % parts
            order = np.argsort(part, kind="stable")
            rows, part = rows[order], part[order]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            return pa.record_batch([pa.array(part[starts].astype(np.int32)), pa.array(
                [rows[x:y].tobytes() for x, y in zip(starts, [*starts[1:], len(rows)], strict=True)], pa.binary())], names=["part", "rows"])

        for texts in _marked_lines(batches, marks):
            worded, ids = line_hashes(pa.array(texts, pa.large_string()))
            if len(ids):
                ready.append(_entries(ids, [texts[k] for k in worded]))
                if sum(map(len, ready)) > _FILED:
                    yield packed()
                    ready.clear()
        if ready:
            yield packed()

    def compare(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(x.as_buffer(), _ENTRY) for x in table.column("rows")])
        found = bucket_links(rows)
        return pa.table({"src": found[:, 0], "dst": found[:, 1]})

    return docs.mapInArrow(file, "part int, rows binary").groupBy("part").applyInArrow(compare, "src long, dst long").distinct()


# ---------------------------------------------------------------- edit similarity

def _letter_counts(lines: list[str]) -> np.ndarray:
    """How often each letter, then each pair of neighbours, occurs in each line (several may share a count)."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    same = owner[1:] == owner[:-1]
    pairs = (codes[:-1] * np.uint32(37) + codes[1:])[same] % _PAIRS
    count = lambda line, value, n: np.bincount(line * n + value, minlength=len(lines) * n).reshape(-1, n)
    both = np.hstack([count(owner, codes % _LETTERS, _LETTERS), count(owner[1:][same], pairs, _PAIRS)])
    return np.minimum(both, 1 << 14).astype(np.int16)


def _may_be_similar(a: np.ndarray, b: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """False where the counts differ by more than edits of similar lines can cause: a letter each, and three pairs."""
    apart, edits = np.abs(a - b), (1 - MIN_SIMILARITY) * letters + 1e-6
    return ((apart[..., :_LETTERS].sum(axis=-1, dtype=np.int32) <= edits)
            & (apart[..., _LETTERS:].sum(axis=-1, dtype=np.int32) <= 3 * edits))


def _alike(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for at in range(0, len(a), 500):
        x, y = a.slice(at, 500).to_pylist(), b.slice(at, 500).to_pylist()
        letters = np.array([len(v) + len(w) for v, w in zip(x, y, strict=True)])
        near = _may_be_similar(_letter_counts(x), _letter_counts(y), letters)
        out += [bool(n) and edit_similarity(v, w) >= MIN_SIMILARITY for n, v, w in zip(near, x, y, strict=True)]
    return pa.array(out, pa.bool_())


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_lines, repeated) for each document with words; ``repeated`` lists line numbers from 0.

    A line is repeated if an equal or similar one (edit similarity 0.9 or more,
    directly or over other lines) occurs earlier, in order of document and
    line.  Equal lines are always found, similar ones almost always: of lines
    with a changed word, or a changed letter in every fourth, over nine in
    ten.  Lines without letters or digits are never repeated.  Rows of a null
    key are left out; rows that repeat a key are taken for one document whose
    lines share their numbers.
    """
    own = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    lines = materialize(own.select("doc_id", F.explode(text_udf(_hashes, "array<struct<line int, hash long>>")("text")).alias("l"))
                        .select("doc_id", "l.*"), "lines")
    place = F.struct("doc_id", "line")
    firsts = materialize(lines.groupBy(F.col("hash").alias("id")).agg(F.min(place).alias("first")), "distinct-lines")
    scanned = own.select(F.xxhash64("doc_id").alias("at"), "text")
    marks = lambda rows: _mark(rows.select(F.xxhash64("first.doc_id").alias("at"), "first.line"))

    pairs = materialize(_pairs(scanned, marks(firsts)), "line-pairs")
    involved = firsts.join(pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), "id")
    involved = materialize(involved, "compared-lines")
    asked = marks(involved)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _marked_lines(batches, asked):
            worded, ids = line_hashes(pa.array(texts, pa.large_string()))
            yield pa.record_batch([pa.array(ids), pa.array([texts[k] for k in worded], pa.string())], names=["id", "content"])

    known = materialize(scanned.mapInArrow(contents, "id long, content string").join(involved.select("id"), "id", "left_semi")
                        .dropDuplicates(["id"]), "line-contents")
    alike = F.arrow_udf(_alike, "boolean")
    links = pairs.join(known.toDF("src", "a"), "src").join(known.toDF("dst", "b"), "dst").filter(alike("a", "b")).select("src", "dst")
    groups = connected_components(links).withColumnRenamed("node", "id")

    earliest = groups.join(firsts, "id").groupBy("group_id").agg(F.min("first").alias("earliest"))
    keepers = firsts.join(groups.join(earliest, "group_id"), "id", "left").select(
        F.col("id").alias("hash"), F.coalesce("earliest", "first").alias("keeper"))
    return lines.join(keepers, "hash").groupBy("doc_id").agg(
        F.count("*").alias("n_lines"),
        F.array_sort(F.collect_list(F.when(F.col("keeper") != place, F.col("line")))).alias("repeated"))


def _without(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts, numbers, strict=True):
        gone = set(gone.as_py() or ())
        value = text.as_py()
        out.append(value if value is None else "\n".join(x for i, x in enumerate(value.split("\n")) if i not in gone))
    return pa.array(out, pa.string())


def without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of the given numbers (null text: null; null numbers: the whole text)."""
    return F.arrow_udf(_without, "string")(text, numbers)
