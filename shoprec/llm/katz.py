"""Katz back-off language model over words, counted and evaluated on Spark.

Word and word-pair counts get Good-Turing discounts; what they leave goes to
unseen successors through back-off weights that make every distribution sum to
one.  Every word and every adjacent pair of the corpus is counted.

Pairs travel and rest in groups, packed into a few columns of bytes, so Spark
moves some rows a group instead of one a pair.  All pairs that end in the same
word share a group, which therefore knows the count of the word as well.

Words and pairs that make up ``FREQUENT`` of all tokens or more number at most
``1 / FREQUENT``, so each task holds a copy of their facts.  That copy changes
no result: it keeps heavy keys from filling a group, and its words are packed
as small numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm.words import hash_words, mix, text_parts
from shoprec.session import materialize

FREQUENT = 1e-5
DISCOUNTED = 5  # counts up to here are discounted
PASSES = 2  # lookups are made in this many passes, so that only a part of them is on disk at a time
GROUPS = 64  # groups of pairs, at least
GROUP_TOKENS = 2_000_000  # tokens of the corpus for each group in larger ones
PART_BYTES = 4 << 20  # text counted at a time
# Word keys are odd; numbers of held words are below any of them but these two, which are always held.
END = np.uint64(1)
BEGIN = np.uint64(3)


def discounts(of_counts: dict[int, int]) -> list[float]:
    """Good-Turing factors for counts 0 to ``DISCOUNTED`` + 1 (1 at both ends), from the numbers of keys by count.

    Where a small corpus gives no factor between 0 and 1, half a count is taken off.
    """
    n = lambda r: of_counts.get(r, 0)
    tail = (DISCOUNTED + 1) * n(DISCOUNTED + 1) / n(1) if n(1) else 1.0
    factors = [1.0]
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * n(r + 1) / (r * n(r)) if n(r) else 0.0
        factor = (turing - tail) / (1 - tail) if tail < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return [*factors, 1.0]


@dataclass
class Tokens:
    """Tokens of a batch with the token before each; every text closes with an end token."""

    key: np.ndarray
    before: np.ndarray
    text: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    words = hash_words(texts)
    key = np.insert(words.hashes >> np.uint64(8) | np.uint64(1), words.first[1:], END)  # seven bytes tell all words apart
    before = np.concatenate([[BEGIN], key[:-1]]) if len(key) else key
    before = np.where(before == END, BEGIN, before)
    return Tokens(key, before, np.repeat(np.arange(len(words)), np.diff(words.first) + 1))


@dataclass
class Held:
    """Facts that every task holds of frequent words (begin and end marks among them) and frequent pairs."""

    words: np.ndarray  # sorted keys; the place of a word is its number
    times: np.ndarray
    chance: np.ndarray  # probability of the word alone
    pairs: np.ndarray  # sorted: number of the word before times the number of words, plus number of the word
    pair_times: np.ndarray

    def number(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """(word, word before) of each token, held words by their numbers."""
        def numbered(keys: np.ndarray) -> np.ndarray:
            at = _find(self.words, keys)
            return np.where(at >= 0, at.astype(np.uint64), keys)
        word = numbered(tokens.key)
        begin = numbered(np.array([BEGIN]))
        before = np.concatenate([begin, word[:-1]]) if len(word) else word
        return word, np.where(tokens.before == BEGIN, begin, before)

    def find_pairs(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Place of each pair among the held ones, or -1."""
        n = np.uint64(len(self.words))
        return _find(self.pairs, np.where((word < n) & (before < n), before * n + word, np.uint64(2**64 - 1)))


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _count_words(texts: DataFrame) -> DataFrame:
    """(key, n) of all words; each part is counted before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch.column(0), PART_BYTES):
                key, n = np.unique(tokenize(part).key, return_counts=True)
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])
    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes: how many bytes each needs, then all first bytes, all second ones and so on, which compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers of all values, in order."""
    parts = [(raw := np.frombuffer(v.as_buffer(), np.uint8))[1:].reshape(int(raw[0]), -1) for v in packed]
    out, at = np.zeros(sum(part.shape[1] for part in parts), np.uint64), 0
    for part in parts:
        width, n = part.shape
        out[at:at + n].view(np.uint8).reshape(-1, 8)[:, :width] = part.T
        at += n
    return out


def _pair_key(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(before) + word


def _group_of(word: np.ndarray, before: np.ndarray, held: int, groups: int) -> np.ndarray:
    """Pairs go by their word, those of held words by both words."""
    return (mix(np.where(word < held, _pair_key(word, before), word)) % np.uint64(groups)).astype(np.min_scalar_type(groups))


def _add_up(word: np.ndarray, before: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in the order of their keys, with the sums of ``n``."""
    key = _pair_key(word, before)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else order
    return word[order[first]], before[order[first]], np.add.reduceat(n[order], first) if len(key) else n


def _count_pairs(texts: DataFrame, held: Held, groups: int, often: float) -> DataFrame:
    """A row per group: its distinct pairs with their counts, packed, how many pairs have each count, and those found ``often``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch.column(0), PART_BYTES):
                word, before = held.number(tokenize(part))
                word, before, n = _add_up(word, before, np.ones(len(word), np.uint64))
                group = _group_of(word, before, len(held.words), groups)
                order = np.argsort(group, kind="stable")
                found, first = np.unique(group[order], return_index=True)
                cut = np.split(order, first[1:])
                yield pa.record_batch([pa.array(found.astype(np.int32)), *(pa.array([_pack(x[at]) for at in cut], pa.binary()) for x in (word, before, n))],
                                      names=["group", "word", "before", "n"])

    def total(group: pa.Table) -> pa.Table:
        word, before, n = _add_up(*(_unpack(group[name]) for name in ("word", "before", "n")))
        top = np.flatnonzero(n >= often)
        return pa.table({
            "group": group["group"].slice(0, 1), **{name: pa.array([_pack(x)], pa.binary()) for name, x in (("word", word), ("before", before), ("n", n))},
            "by_count": [np.bincount(np.minimum(n, DISCOUNTED + 2).astype(int), minlength=DISCOUNTED + 3)],
            "often": [(before[top] * np.uint64(len(held.words)) + word[top]).view(np.int64)], "times": [n[top].view(np.int64)]})

    packed = "group int, word binary, before binary, n binary"
    return texts.mapInArrow(run, packed).groupBy("group").applyInArrow(
        total, f"{packed}, by_count array<long>, often array<long>, times array<long>")


def _numbers_by_count(counts: DataFrame) -> tuple[int, int, dict[int, int]]:
    """(sum of counts, number of keys, keys by count up to ``DISCOUNTED`` + 1)."""
    rows = counts.groupBy(F.least("n", F.lit(DISCOUNTED + 2)).alias("r")).agg(
        F.count("*").alias("keys"), F.sum("n").alias("total")).collect()
    return sum(r["total"] for r in rows), sum(r["keys"] for r in rows), {r["r"]: r["keys"] for r in rows}


@dataclass
class Weights:
    """Turns counts into probabilities."""

    words: np.ndarray  # discounts of words by count
    pairs: np.ndarray  # discounts of pairs by count
    share: float  # probability of a word for each discounted occurrence
    new: float  # probability of all words outside the vocabulary

    def alone(self, n: np.ndarray) -> np.ndarray:
        return self.words[np.minimum(n, DISCOUNTED + 1).astype(int)] * n * self.share

    def kept(self, n: np.ndarray) -> np.ndarray:
        return self.pairs[np.minimum(n, DISCOUNTED + 1).astype(int)] * n


def _word_times(word: np.ndarray, n: np.ndarray, held: Held) -> tuple[np.ndarray, np.ndarray]:
    """Sorted words of a group that are not held, with their counts: each occurrence is in one pair of the group."""
    rare = word >= len(held.words)
    words, at = np.unique(word[rare], return_inverse=True)
    return words, np.bincount(at, weights=n[rare], minlength=len(words))


def _times(word: np.ndarray, words: np.ndarray, times: np.ndarray, held: Held) -> np.ndarray:
    """Count of each word, from the held ones and the (words, times) of its group; 0 for unknown ones."""
    out, known = np.zeros(len(word)), word < len(held.words)
    out[known] = held.times[word[known].astype(int)]
    at = _find(words, word)
    out[at >= 0] = times[at[at >= 0]]
    return out


def _after(pairs: DataFrame, held: Held, weights: Weights) -> DataFrame:
    """(before, after) of all words: log10 of what the pairs after a word leave, over the probability of its unseen successors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                word, before, n = (_unpack(batch.column(name).slice(i, 1)) for name in ("word", "before", "n"))
                chance = weights.alone(_times(word, *_word_times(word, n, held), held))
                words, at = np.unique(before, return_inverse=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), *(
                    pa.array(np.bincount(at, weights=x, minlength=len(words))) for x in (n - weights.kept(n), chance))],
                    names=["before", "left", "seen"])
    # One more than the count keeps something for unseen successors in any case.
    return pairs.select("word", "before", "n").mapInArrow(run, "before long, left double, seen double").groupBy("before").agg(
        F.log10((F.sum("left") + 1) / (1 - F.sum("seen"))).alias("after"))


@dataclass
class KatzModel:
    """``pairs`` holds the packed pairs of each group, ``after`` the back-off of words that tasks do not hold themselves."""

    held: Held
    held_after: np.ndarray
    weights: Weights
    pairs: DataFrame
    after: DataFrame
    groups: int
    tokens: int
    vocabulary: int


def train(docs: DataFrame, text: str = "text", frequent: float = FREQUENT) -> KatzModel:
    """Count words and pairs of whole texts (null: only an end token) and weigh them.

    ``frequent`` is the share of all tokens from which tasks hold a word or pair in memory.
    """
    texts = docs.select(F.col(text).alias("text"))
    counts = materialize(_count_words(texts), "word-counts", free_shuffles=True)
    total, vocabulary, by_count = _numbers_by_count(counts)
    factors = discounts(by_count)
    new = max(by_count.get(1, 0), 1) / (total + 1)  # probability of meeting a new word
    mass = total - sum((1 - factors[r]) * r * by_count.get(r, 0) for r in range(1, DISCOUNTED + 1))

    often = {r["key"] % (1 << 64): r["n"] for r in counts.filter((F.col("n") >= frequent * total) | (F.col("key") == int(END))).collect()}
    # A text begins as often as one ends.
    often = dict(sorted({int(END): 0, **often, int(BEGIN): often.get(int(END), 0)}.items()))
    weights = Weights(np.array(factors), np.ones(DISCOUNTED + 2), (1 - new) / max(mass, 1e-9), new)
    times = np.array(list(often.values()), float)
    held = Held(np.array(list(often), np.uint64), times, weights.alone(times), np.zeros(0, np.uint64), np.zeros(0))

    groups = max(GROUPS, total // GROUP_TOKENS)
    pairs = materialize(_count_pairs(texts, held, groups, max(frequent * total, 1)), "pair-counts", free_shuffles=True)
    found = pairs.select("by_count", "often", "times").collect()
    weights.pairs = np.array(discounts({n: sum(r["by_count"][n] for r in found) for n in range(1, DISCOUNTED + 2)}))
    top = sorted(pair for r in found for pair in zip(r["often"], r["times"]))
    held.pairs, held.pair_times = np.array([k for k, _ in top], np.uint64), np.array([n for _, n in top], float)

    after = materialize(_after(pairs, held, weights), "word-facts", free_shuffles=True)
    is_held = F.col("before").between(0, len(often) - 1)
    held_after = np.zeros(len(often))
    for r in after.filter(is_held).collect():
        held_after[r["before"]] = r["after"]
    return KatzModel(held, held_after, weights, pairs.select("group", "word", "before", "n"), after.filter(~is_held), groups, total, vocabulary)


def score(docs: DataFrame, model: KatzModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of whole texts.

    ``score`` is the log10 probability under the model and ``base_score`` that
    under add-one word counts.  A null text is empty: only its end is scored.
    Rows that repeat a key are scored together as one document.

    A known pair has its discounted count, another one the probability of its
    word times what is left after the word before; both are over the count of
    the word before plus one.  As a text begins as often as it ends, these
    divisors are the same as those of its own words, the sum ``base``.
    """
    held, held_after, weights, groups = model.held, model.held_after, model.weights, model.groups
    own = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(own.dtypes)["doc_id"]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number of tokens, and all about pairs that tasks hold."""
        base, link = np.log10(held.times + 1), np.log10(weights.kept(held.pair_times))
        for batch in batches:
            at = 0
            for part in text_parts(batch.column("text")):
                tokens = tokenize(part)
                word, before = held.number(tokens)
                pair = held.find_pairs(word, before)
                known = pair >= 0
                total = lambda x: np.bincount(tokens.text[known], weights=x, minlength=len(part)).astype(float)
                yield pa.record_batch([
                    batch.column("doc_id").slice(at, len(part)), pa.array(np.bincount(tokens.text, minlength=len(part))),
                    pa.array(total(None).astype(np.int64)), pa.array(total(base[word[known].astype(int)])), pa.array(total(link[pair[known]]))],
                    names=["doc_id", "n_tokens", "known", "base", "link"])
                at += len(part)

    def ask(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        """The other pairs of a pass by group, text after text, with the documents and how many pairs each has there."""
        for batch in batches:
            at = 0
            for part in text_parts(batch.column("text")):
                tokens = tokenize(part)
                word, before = held.number(tokens)
                group = _group_of(word, before, len(held.words), groups)
                due = np.flatnonzero((group % PASSES == turn) & (held.find_pairs(word, before) < 0))
                due = due[np.argsort(group[due], kind="stable")]
                group, of = group[due], tokens.text[due]
                first = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (of[1:] != of[:-1])])) if len(due) else due
                found, start = np.unique(group, return_index=True)
                cut = np.split(due, start[1:]) if len(due) else []
                runs = pa.array(np.append(np.searchsorted(first, start), len(first)).astype(np.int32))
                ids = batch.column("doc_id").slice(at, len(part)).take(pa.array(of[first]))
                yield pa.record_batch([
                    pa.array(found.astype(np.int32)), *(pa.array([_pack(x[i]) for i in cut], pa.binary()) for x in (word, before)),
                    pa.ListArray.from_arrays(runs, ids), pa.ListArray.from_arrays(runs, pa.array(np.diff(first, append=len(due)).astype(np.int32)))],
                    names=["group", "word", "before", "ids", "sizes"])
                at += len(part)

    def answer(asked: pa.Table, pairs: pa.Table) -> pa.Table:
        """Sums of each document, and a row for each pair whose back-off has to be looked up."""
        words, befores, n = (_unpack(pairs[name]) for name in ("word", "before", "n"))
        keys, kept, rare = _pair_key(words, befores), np.log10(weights.kept(n)), _word_times(words, n, held)
        schema = pa.schema([("doc_id", asked.schema.field("ids").type.value_type), ("before", pa.int64()), ("known", pa.int64()),
                            ("base", pa.float64()), ("link", pa.float64())])
        out = []
        for rows in asked.to_batches(max_chunksize=16):
            word, before = _unpack(rows["word"]), _unpack(rows["before"])
            ids, sizes = rows["ids"].flatten(), rows["sizes"].flatten().to_numpy()
            of = np.repeat(np.arange(len(sizes)), sizes)
            times, pair = _times(word, *rare, held), _find(keys, _pair_key(word, before))
            unseen, near = pair < 0, before < len(held.words)
            link = np.empty(len(word))
            link[~unseen] = kept[pair[~unseen]]
            link[unseen] = np.log10(np.where(times[unseen] > 0, weights.alone(times[unseen]), weights.new))
            link[unseen & near] += held_after[before[unseen & near].astype(int)]
            total = lambda x: np.bincount(of, weights=x, minlength=len(sizes)).astype(float)
            out.append(pa.record_batch([ids, pa.nulls(len(sizes), pa.int64()), pa.array(total(times > 0).astype(np.int64)),
                                        pa.array(total(np.log10(times + 1))), pa.array(total(link))], schema=schema))
            far = np.flatnonzero(unseen & ~near)
            none = np.zeros(len(far))
            out.append(pa.record_batch([ids.take(pa.array(of[far])), pa.array(before[far].view(np.int64)), pa.array(none.astype(np.int64)),
                                        pa.array(none), pa.array(none)], schema=schema))
        return pa.Table.from_batches(out, schema)

    sums = [F.sum(name).alias(name) for name in ("known", "base", "link")]
    known = own.mapInArrow(local, f"doc_id {kind}, n_tokens long, known long, base double, link double")
    for turn in range(PASSES):
        asked = own.mapInArrow(partial(ask, turn=turn), f"group int, word binary, before binary, ids array<{kind}>, sizes array<int>")
        found = materialize(
            asked.groupBy("group").cogroup(model.pairs.filter(F.col("group") % PASSES == turn).groupBy("group")).applyInArrow(
                answer, f"doc_id {kind}, before long, known long, base double, link double")
            .groupBy("doc_id", "before").agg(F.count("*").alias("times"), *sums), "model-lookups", free_shuffles=True)
        none = F.lit(0).cast("long")
        known = known.unionByName(found.filter("before is null").select("doc_id", none.alias("n_tokens"), "known", "base", "link")).unionByName(
            found.join(model.after, "before").select(
                "doc_id", none.alias("n_tokens"), "known", "base", (F.col("times") * F.col("after")).alias("link")))
    each = float(np.log10(model.tokens + model.vocabulary + 1))
    return known.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        (F.sum("base") - F.sum("n_tokens") * each).alias("base_score"), (F.sum("link") - F.sum("base")).alias("score"))
