"""Text quality rules with thresholds that adapt to language and source.

Instead of fixed cutoffs, every (language, source) group gets fences from
quantile sketches of its own documents.  The sketches merge: a group too small
to speak for itself uses the merged sketch of its language, and a small
language that of the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.words import EXACT_WORDS, SPACE, hash_words, struct_array, text_bytes, text_udf, windows

WINDOW = 8
BLANK_CHARS = " \t\n\v\f\r"
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Per rule: the value, and the least spread assumed between median and
# quartile, so that a group of near-identical documents does not reject a
# document for a trifle.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1),
    "repeated_words": ("n_repeat_words / n_words", 0.06),
    "word_length": ("word_chars / n_words", 0.5),
}
SHARES = {"repeated_lines", "repeated_words"}  # values that cannot exceed 1


def repeated_words(hashes: np.ndarray, width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    runs = windows(hashes, width)
    if len(runs) < 2:
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[:len(runs)] += again
    edges[width:] -= again
    return int((np.cumsum(edges) > 0).sum())


def _lines(text: str | None) -> tuple[int, int]:
    """(lines with a word, those equal to an earlier line)."""
    lines = [x for x in (text or "").split("\n") if x.strip(BLANK_CHARS)]
    return len(lines), len(lines) - len(set(lines))


def _measure(texts: pa.Array) -> pa.Array:
    words = hash_words(texts, EXACT_WORDS)
    data, offsets = text_bytes(texts, EXACT_WORDS)
    total = lambda per_byte: np.diff(np.concatenate([[0], np.cumsum(per_byte)])[offsets])
    lines = np.array([_lines(t) for t in texts.to_pylist()], dtype=np.int64).reshape(-1, 2)
    columns = [np.diff(words.first), total((data != SPACE) & ((data & 0xC0) != 0x80)), total(_SYMBOL[data]),
               lines[:, 0], lines[:, 1], np.array([repeated_words(words.of(i)) for i in range(len(words))])]
    return struct_array(**{k: pa.array(v, pa.int64()) for k, v in zip(_MEASURES, columns, strict=True)})


def measure(text: Column) -> Column:
    """struct of word, character, symbol, line and repetition counts of the whole text (null: all 0)."""
    return text_udf(_measure, ", ".join(f"{name} long" for name in _MEASURES))(text)


def _fences(rule: str, width: float) -> tuple[Column, Column]:
    spread = RULES[rule][1]
    at = lambda q: F.kll_sketch_get_quantile_double(rule, F.lit(q))
    step = lambda outer: F.greatest(F.abs(outer - at(0.5)), F.lit(spread)) * width
    high = at(0.5) + step(at(0.75))
    return at(0.5) - step(at(0.25)), F.least(high, (at(0.5) + 1) / 2) if rule in SHARES else high


def thresholds(measured: DataFrame, width: float = 4.0, min_documents: int = 200) -> DataFrame:
    """One row per (lang, source) with a lower and an upper fence per rule.

    A fence lies ``width`` times the distance between median and quartile away
    from the median, so junk in under a quarter of a group does not move it
    far; that of a share lies at most halfway from the median to 1.  Groups
    under ``min_documents`` documents use the merged sketches of their language; languages under it, those of
    the corpus.
    """
    rules = list(RULES)
    worded = measured.filter(F.col("n_words") > 0).select(
        "lang", "source", *[F.expr(value).cast("double").alias(name) for name, (value, _) in RULES.items()])
    by_group = worded.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *[F.kll_sketch_agg_double(r).alias(r) for r in rules])
    merged = lambda df, *keys: df.groupBy(*keys).agg(
        F.sum("documents").alias("documents"), *[F.kll_merge_agg_double(r).alias(r) for r in rules])
    fences = lambda df, to: df.select(*[c for c in ("lang", "source") if c in df.columns], "documents", F.struct(*[
        f.alias(f"{rule}_{side}") for rule in rules
        for side, f in zip(("low", "high"), _fences(rule, width), strict=True)]).alias(to))
    by_lang = merged(by_group, "lang")
    everywhere = fences(merged(by_lang), "corpus").drop("documents")
    langs = fences(by_lang, "own_lang").withColumnsRenamed({"lang": "l_lang", "documents": "l_documents"})
    return (fences(by_group, "own")
            .join(langs, F.col("lang").eqNullSafe(F.col("l_lang")))
            .join(F.broadcast(everywhere))  # one row
            .select("lang", "source", F.when(F.col("documents") >= min_documents, F.col("own"))
                    .when(F.col("l_documents") >= min_documents, F.col("own_lang"))
                    .otherwise(F.col("corpus")).alias("fences"))
            .select("lang", "source", "fences.*"))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` plus ``broken_rules``, the rules whose fences a document lies outside of.

    A document without words breaks none: it has nothing to measure.
    """
    limits = limits.withColumnsRenamed({"lang": "l_lang", "source": "l_source"})
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("l_lang"))
                           & F.col("source").eqNullSafe(F.col("l_source")), "left")
    broken = F.array(*[
        F.when((F.col("n_words") > 0) & ~F.expr(value).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(name))
        for name, (value, _) in RULES.items()])
    return joined.select(*[measured[c] for c in measured.columns], F.array_compact(broken).alias("broken_rules"))
