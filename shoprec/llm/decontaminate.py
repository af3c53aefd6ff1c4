"""Benchmark decontamination with a generalised suffix automaton.

All benchmark items go into one automaton over word hashes.  Document words
stream through it while it tracks the longest match that ends at each word, so
one pass finds every benchmark window inside a document of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.words import ALNUM_WORDS, hash_words, struct_array, text_bytes, text_parts, word_starts
from shoprec.session import materialize

WINDOW = 13
RESULT = "n_words: long, n_hit: long, items: array<string>, cleaned: string, spans: array<struct<from: long, to: long>>"
PART_WORDS = 500_000  # benchmark words in one automaton, about 270 MB in a task


class SuffixAutomaton:
    """Suffix automaton of several word sequences, with the items behind each window."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._note_items(items)

    def _new(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the shorter strings of ``target`` that ``state`` reaches by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.steps[state][word])
        return new

    def _note_items(self, items: list[tuple[str, list[int]]]) -> None:
        """``owners``: items by the state of each full window; ``short``: whole items shorter than a window."""
        states = range(len(self.link))
        self.cut = [0] * len(self.link)  # where a match of a window's length or more keeps its last window
        for v in sorted(states, key=self.length.__getitem__):
            if self.length[v] >= self.window:
                self.cut[v] = v if self.length[self.link[v]] < self.window else self.cut[self.link[v]]
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.steps[state][word]
                if n >= self.window:
                    self.owners.setdefault(self.cut[state], set()).add(item)
            if 0 < len(words) < self.window:
                self.short.setdefault(state, []).append((len(words), item))
        self.next_short = [0] * len(self.link)  # nearest state with short items, from here up the suffix links
        for v in sorted(states, key=self.length.__getitem__):
            if v:
                self.next_short[v] = v if v in self.short else self.next_short[self.link[v]]

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged [from, to) word ranges that lie in benchmark windows, and the items they come from."""
        steps, link, length, next_short = self.steps, self.link, self.length, self.next_short
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            while (to := steps[state].get(word)) is None and state:
                state = link[state]
                matched = length[state]
            if to is None:
                continue
            state = to
            matched += 1
            start = at
            if matched >= self.window:
                start = at - self.window
                found |= self.owners[self.cut[state]]
            v = next_short[state]
            while v:
                for n, item in self.short.get(v, ()):
                    if n <= matched:
                        start = min(start, at - n)
                        found.add(item)
                v = next_short[link[v]]
            if start < at:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, found


def benchmark_items(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> list[tuple[str, list[int]]]:
    """(item id as text, word hashes) of every benchmark item that has words; items without id get an empty one."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text")).collect()
    hashed = hash_words(pa.array([r["text"] for r in rows], pa.string()), ALNUM_WORDS)
    return [(r["item"] or "", hashed.of(i).tolist()) for i, r in enumerate(rows) if len(hashed.of(i))]


def with_benchmark(docs: DataFrame, benchmark: DataFrame, found: str = "found", text: str = "text",
                   part_words: int = PART_WORDS) -> DataFrame:
    """``docs`` with the result of :func:`find_benchmark` for the whole benchmark in column ``found``.

    Every task holds an automaton, so a benchmark of more than ``part_words``
    words is dealt into parts of about that size.  Each part takes one pass over
    the documents and adds its hits to those of the parts before; the result is
    that of a single pass.  Items are never cut, so one longer than
    ``part_words`` makes a larger part.
    """
    words = benchmark.select(F.regexp_count(F.col("text"), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")).alias("n")) \
        .agg(F.sum("n").alias("n")).first()["n"] or 0
    parts = max(1, -(-words // part_words))
    for part in range(parts):
        items = benchmark_items(benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part))
        docs = docs.withColumn(found, find_benchmark(F.col(text), items, earlier=F.col(found) if part else None))
        if part + 1 < parts:  # ends the pass, so that no task holds two automata
            docs = materialize(docs, "benchmark-pass")
    return docs


def find_benchmark(text: Column, items: list[tuple[str, list[int]]], window: int = WINDOW,
                   min_coverage: float = 0.05, earlier: Column | None = None) -> Column:
    """struct(n_words, n_hit, items, cleaned, spans) of each whole text.

    ``n_hit`` counts words inside any benchmark window, ``items`` lists the
    items behind them, sorted, and ``spans`` the [from, to) word ranges.
    ``cleaned`` is the text without those words where they make up
    ``min_coverage`` or more of it, else null (a null text has no words).
    ``earlier`` is such a result for other items, which this one takes in.
    """
    automaton = SuffixAutomaton(items, window)
    known = np.unique(np.array([w for _, words in items for w in words], dtype=np.uint64))
    shortest = min([window, *(len(words) for _, words in items)])

    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        words = hash_words(texts, ALNUM_WORDS)
        data, offsets = text_bytes(texts, ALNUM_WORDS)
        starts = word_starts(data, offsets)
        at = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
        familiar = known[at] == words.hashes if len(known) else np.zeros(len(at), bool)
        hits, owners, cleaned, ranges = np.zeros(len(words), np.int64), [], [], []
        for i in range(len(words)):
            first, last = words.first[i], words.first[i + 1]
            known_hits = before[i].as_py() or {"items": [], "spans": []}
            spans, found = [(s["from"], s["to"]) for s in known_hits["spans"]], set(known_hits["items"])
            for a, b in _runs(familiar[first:last], shortest):
                own, items_found = automaton.scan(words.hashes[first + a:first + b].tolist())
                spans += [(a + x, a + y) for x, y in own]
                found |= items_found
            spans = _merged(spans)
            ranges.append([{"from": a, "to": b} for a, b in spans])
            hits[i] = sum(b - a for a, b in spans)
            owners.append(sorted(found))
            cleaned.append(None)
            if hits[i] and hits[i] >= min_coverage * (last - first):
                bounds = np.append(starts[first:last], offsets[i + 1]) - offsets[i]
                cleaned[-1] = _cut(texts[i].as_py().encode(), [(bounds[a], bounds[b]) for a, b in spans])
        return struct_array(n_words=pa.array(np.diff(words.first), pa.int64()), n_hit=pa.array(hits),
                            items=pa.array(owners, pa.list_(pa.string())), cleaned=pa.array(cleaned, pa.string()),
                            spans=pa.array(ranges, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))))

    @F.arrow_udf(RESULT)
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        done, at = [], 0
        for part in text_parts(texts):
            done.append(scan(part, before.slice(at, len(part))))
            at += len(part)
        return pa.concat_arrays(done or [scan(texts, before)])

    return run(text, F.lit(None).cast(f"struct<{RESULT}>") if earlier is None else earlier)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as sorted ranges that do not touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            a, b = out[-1][0], max(b, out.pop()[1])
        out.append((a, b))
    return out


def _runs(flags: np.ndarray, least: int) -> list[tuple[int, int]]:
    """[from, to) of the runs of true flags of at least ``least``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return [(int(a), int(b)) for a, b in edges.reshape(-1, 2) if b - a >= least]


def _cut(data: bytes, spans: list[tuple[int, int]]) -> str:
    kept, at = [], 0
    for a, b in spans:
        kept.append(data[at:a])
        at = b
    return b"".join([*kept, data[at:]]).decode()
