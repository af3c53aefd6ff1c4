"""Corpus queries over a data folder; each takes (spark, data_dir) and returns one row per document."""

from __future__ import annotations

import os

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm import decontaminate, katz, language, lines, minmax, mixing, passages, quality, tokens, warc, whitening
from shoprec.session import materialize, scratch_path
from shoprec.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def held_out(key: str, folds: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its key leaves remainder 2."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 2, F.lit(False))


def piece_scores(model_file: str) -> dict[str, float]:
    """The text pieces of a SentencePiece vocabulary, scored by rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tokens.rank_scores(model.id_to_piece(i) for i in range(model.get_piece_size()) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))


def token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document, to plan training budgets."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = tokens.UnigramCounter(piece_scores(model_file))
    return _documents(spark, data_dir).select("doc_id", tokens.token_count(F.col("text"), counter).alias("t")) \
        .select("doc_id", "t.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir)
    known = language.learn(docs.filter(~held_out("doc_id", 4)))
    return docs.select("doc_id", held_out("doc_id", 4).alias("held_out"),
                       language.identify(F.col("text"), known).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.accepted")


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that an earlier document or line already has, exactly or nearly."""
    docs = _documents(spark, data_dir)
    found = lines.repeated_lines(docs)
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"), "repeated")


def source_weights(names: list) -> dict:
    """Weights 5, 2, 1, repeating, over the sources by code point, null last."""
    ordered = sorted((n for n in names if n is not None), key=lambda n: [ord(c) for c in n])
    return {n: (5, 2, 1)[i % 3] for i, n in enumerate(ordered + [None] * (None in names))}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes from each document so that sources meet their target shares."""
    return mixed_sources(_documents(spark, data_dir))


def mixed_sources(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, repeats) of each document under :func:`source_weights`."""
    sized = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mixing.capped_targets(sizes, source_weights(list(sizes)))
    # A null source counts as a source of its own; arrays mark it by a name no text can have.
    named = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("null"))
    quotas = {"null" if s is None else f"s{s}": t for s, t in targets.items()}
    reads = mixing.mix(sized.withColumn("sources", F.array(named)), quotas)
    facts = docs.sparkSession.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes],
                                               "name string, source_size long, target double")
    return (sized.join(reads, "doc_id").join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"))


def adaptive_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the fixed floor and its group's fences."""
    docs = _documents(spark, data_dir)
    measured = materialize(docs.select("doc_id", "lang", "source", quality.measure(F.col("text")).alias("m"))
                           .select("doc_id", "lang", "source", "m.*"), "measures")
    judged = quality.judge(measured, quality.thresholds(measured))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"),
                         "broken_rules")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minmax.near_duplicates(_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = decontaminate.with_benchmark(_documents(spark, data_dir).select("doc_id", "text"), benchmark, "b")
    return found.select(
        "doc_id", "b.n_words", "b.n_hit", F.size("b.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("b.items", ","), 256).alias("items_sha256"),
        ((F.col("b.n_hit") > 0) & (20 * F.col("b.n_hit") >= F.col("b.n_words"))).alias("contaminated"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a language model of six sevenths of the corpus."""
    docs = _documents(spark, data_dir)
    model = katz.train(docs.filter(~held_out("doc_id", 7)))
    return katz.score(docs, model).select(
        "doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def fuzzy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones, word for word or with small changes."""
    return passages.repeated_passages(_documents(spark, data_dir))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, each payload once, and list the records as read back from the archive."""
    path = scratch_path(spark, "page-archive")
    warc.write_archive(spark.read.parquet(table_path(data_dir, "pages")), path)
    return warc.read_archive(spark, path).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Embeddings on their strongest uncorrelated components, one row per vector and component.

    Entries are first brought to whole numbers (1,024 steps a unit), so sums and
    deviations are exact.  ``identity_error`` is measured on the result: how far
    the covariance of the whitened vectors is from the identity.
    """
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).filter(whitening.finite(F.col("embedding")))
    whole = vectors.select("vec_id", F.transform(
        "embedding", lambda c: (F.floor(1024 * c.cast("double")) + 100_000).cast("long")).alias("x"))
    found = whitening.moments(whole, "x")
    model = whitening.fit(found, components)
    projected = materialize(whitening.fitting(whole, "x", found).select(
        "vec_id", whitening.squared_deviation(F.col("x"), found).alias("deviation"),
        whitening.whitened(F.col("x"), model).alias("w")), "whitened")
    after = whitening.moments(projected, "w").covariance
    error = float(np.abs(after - np.eye(len(after))).max(initial=0.0))
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
