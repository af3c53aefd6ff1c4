"""The corpus pipeline keeps whatever further columns the documents have."""

from pyspark.sql import functions as F

import corpus_pipeline

# Made-up texts: one line is repeated.
TEXTS = ["one line of made up words here\nanother line of words", "something else\nONE line of made up words here", None, "last text"]


def test_columns_named_like_intermediate_ones_survive(spark):
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], 0) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    more = docs.select("*", *[F.lit(7).alias(c) for c in ("_id", "n_lines", "repeated", "repeats", "found", "key")])
    plain = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    kept = corpus_pipeline.drop_repeated_lines(spark, more, "")
    assert kept.columns == more.columns
    texts = {r.doc_id: (r.text, r.n_chars, r.repeated) for r in kept.collect()}
    assert texts[1] == ("something else", 14, 7)
    assert {k: v[0] for k, v in texts.items()} == {r.doc_id: r.text for r in plain.collect()}
    mixed = corpus_pipeline.mix_sources(spark, more, "")
    assert sorted(mixed.columns) == sorted(more.columns) and mixed.filter("repeats between 1 and 3").count() == mixed.count() > 0
