"""shoprec: shop-activity recommender and analytics jobs on Apache Spark.

The package turns web access logs, CSV action logs and an explicit ratings
feed into action-weighted preferences, item-item similarity scores and
per-interaction recommendations, and publishes results to files or a JDBC
database.  It also carries the operational reports, synthetic-data builders
and streaming variants of those jobs.

Layout
------
functions/  Column expressions (log-line tokens, action weights, time parsing,
            seeded uniforms).  Everything stays inside Spark's JVM codegen.
operators/  DataFrame -> DataFrame building blocks (weighted ratings, co-rated
            pairs, similarity, neighbours, reports, sketches, synthesis).
sources/    Readers and writers for the input tables and serving stores.
plans/      End-to-end queries: each takes ``(spark, data_dir)`` and returns a
            DataFrame, reading the input tables from ``data_dir``.
streaming/  Structured Streaming versions of the ingest and recommend jobs.
"""

__version__ = "0.1.0"
