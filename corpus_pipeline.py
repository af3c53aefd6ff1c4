"""Corpus pipeline: from raw documents to a weighted training mix.

Each stage takes the documents its predecessor kept; the result is written as
Parquet and read again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm import decontaminate, language, lines, minmax, queries
from shoprec.session import materialize
from shoprec.sources.tables import table_path


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and its length; all other columns stay."""
    return docs.withColumns({"text": text, "n_chars": F.length(text).cast("long")})


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    known = language.learn(docs)
    return docs.filter(language.identify(F.col("text"), known)["accepted"])


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front as long as ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus; documents of which nothing is left go."""
    found, key = _new_name(docs, "found"), _new_name(docs, "key")
    cut = lines.repeated_lines(docs).filter(F.size("repeated") > 0) \
        .select(F.col("doc_id").alias(key), F.struct("n_lines", "repeated").alias(found))
    gone = F.col(f"{found}.repeated")
    kept = docs.join(cut, F.col("doc_id") == F.col(key), "left") \
        .filter(F.col(found).isNull() | (F.size(gone) < F.col(f"{found}.n_lines")))
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(lines.without_lines(F.col("text"), gone))
    return _with_text(kept, text).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return docs.join(minmax.near_duplicates(docs).filter("not kept"), "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of contaminated documents; drop those that mostly consist of them."""
    found = _new_name(docs, "found")
    searched = decontaminate.with_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), found)
    kept = searched.filter(f"{found}.n_hit = 0 or 2 * {found}.n_hit < {found}.n_words")
    return _with_text(kept, F.coalesce(f"{found}.cleaned", "text")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the final mix, with ``repeats``: how often training reads each (a column of that name is replaced)."""
    reads = queries.mixed_sources(docs).filter("repeats > 0").select("doc_id", "repeats")
    others = [c for c in docs.columns if c.lower() != "repeats"]
    return docs.select(*others).join(reads, "doc_id").select(*others, "repeats")


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
