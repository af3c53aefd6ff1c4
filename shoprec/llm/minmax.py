"""Near-duplicate documents by min-max hashing of word shingles.

Each hash permutation contributes both its minimum and its maximum over a
document's shingles, so a signature needs half the hash evaluations of plain
MinHash and its similarity estimate varies less.  Bands of four signature
values bucket the candidates; links are confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.near import similar_groups
from shoprec.llm.words import hash_words, mix, shingle_set, struct_array, text_udf
from shoprec.session import materialize

SHINGLE = 5
PERMUTATIONS = 64
BAND = 4  # 32 bands of 4 values: two documents at similarity 0.75 miss each other once in 190,000 times
MIN_SIMILARITY = 0.75

_PICK = np.random.default_rng(20240229)
_FACTORS = _PICK.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _PICK.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
_BAND_FACTORS = _PICK.integers(0, 1 << 63, (2 * PERMUTATIONS // BAND, BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum and maximum of each permutation over a non-empty set of shingle hashes."""
    low = np.full(PERMUTATIONS, ~np.uint64(0))
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), 4096):
        permuted = _FACTORS[:, None] * shingles[at:at + 4096] + _OFFSETS[:, None]
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def _sign(texts: pa.Array) -> pa.Array:
    words = hash_words(texts)
    counts = np.zeros(len(words), np.int64)
    sums = np.zeros((2, len(words)), np.uint64)
    bands = []
    for i in range(len(words)):
        shingles = shingle_set(words.of(i), SHINGLE)
        counts[i] = len(shingles)
        if len(shingles):
            sums[:, i] = shingles.sum(), mix(shingles).sum()
            bands.append(mix((signature(shingles).reshape(_BAND_FACTORS.shape) * _BAND_FACTORS).sum(axis=1)).view(np.int64))
    ends = np.concatenate([[0], np.cumsum(counts > 0) * len(_BAND_FACTORS)]).astype(np.int32)
    values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
    return struct_array(n_shingles=pa.array(counts), set_a=pa.array(sums[0].view(np.int64)),
                        set_b=pa.array(sums[1].view(np.int64)), bands=pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))


def _shingles(texts: pa.Array) -> pa.Array:
    words = hash_words(texts)
    sets = [shingle_set(words.of(i), SHINGLE).view(np.int64) for i in range(len(words))]
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64)))


def _similar(a: Column, b: Column) -> Column:
    both = F.size(F.array_intersect(a, b))
    most, least = F.greatest(F.size(a), F.size(b)), F.least(F.size(a), F.size(b))
    return (least >= MIN_SIMILARITY * most) & (both >= MIN_SIMILARITY * (F.size(a) + F.size(b) - both))


def _flat(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """ids, labels, set sizes and all shingles of an array of (id, label, content)."""
    content = chunk.field("content")
    return (chunk.field("id").to_numpy(zero_copy_only=False), chunk.field("label").to_numpy(zero_copy_only=False),
            pc.list_value_length(content).to_numpy(zero_copy_only=False).astype(np.int64), content.flatten().to_numpy())


def _set_links(probes: pa.Array, others: pa.Array) -> pa.Array:
    """For each row, a link from each probe to each label with a similar set among the others."""
    out = []
    for row in range(len(probes)):
        ids, labels, sizes, shingles = _flat(probes[row].values)
        other_ids, other_labels, other_sizes, other_shingles = _flat(others[row].values)
        vocabulary, codes = np.unique(other_shingles, return_inverse=True)
        begins = np.cumsum(other_sizes) - other_sizes
        ends = np.cumsum(sizes)
        links = []
        for i in range(len(ids)):
            own = shingles[ends[i] - sizes[i]:ends[i]]
            at = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
            present = np.zeros(len(vocabulary), np.int64)
            present[at[vocabulary[at] == own]] = 1
            both = np.add.reduceat(present[codes], begins)
            linked = (both >= MIN_SIMILARITY * (sizes[i] + other_sizes - both)) & (other_labels != labels[i])
            _, first = np.unique(other_labels[linked], return_index=True)
            links += [{"src": ids[i], "dst": other} for other in other_ids[linked][first]]
        out.append(links)
    return pa.array(out, pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())])))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    Documents whose sets of five-word shingles have a similarity of 0.75 or
    more are linked; ``component_id`` is the smallest id reachable over links
    and ``kept`` marks that document.  A text of one to four words is a single
    shingle; a document without words is linked with nothing and kept.  Rows
    that repeat a key share one decision; a null key is never linked.
    """
    own = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    signed = materialize(own.select("doc_id", text_udf(
        _sign, "n_shingles long, set_a long, set_b long, bands array<long>")("text").alias("s")).select("doc_id", "s.*"),
        "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    # Documents with equal sets are one: the smallest id stands for all of them.
    sets = materialize(signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
                       .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")), "distinct-sets")
    wanted = lambda ids: own.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").select(
        F.col("doc_id").alias("id"), text_udf(_shingles, "array<long>")("text").alias("content"))
    groups = similar_groups(sets.select(F.explode("bands").alias("bucket"), "id"), wanted, _similar,
                            F.arrow_udf(_set_links, "array<struct<src long, dst long>>"))
    component = sets.join(groups, "id", "left").select(*same, F.coalesce("group_id", "id").alias("component_id"))
    found = signed.drop("bands").join(component, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
