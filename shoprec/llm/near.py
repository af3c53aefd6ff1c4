"""Groups of similar records from locality-sensitive buckets, without listing all pairs.

Records that share a bucket are candidates.  Every record of a bucket is first
compared with the bucket's smallest id, which joins most of a large group in
linear work.  What stays apart in a bucket is then compared exactly: each
record outside the bucket's largest group against the bucket's other groups,
in chunks of bounded size.  So no link between two records that share a bucket
is lost, and records already known to belong together are never paired.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.operators.graph import connected_components
from shoprec.session import materialize, spread_tasks

CHUNK = 200  # records that one probe is compared with in one row


def similar_groups(buckets: DataFrame, contents: Callable[[DataFrame], DataFrame],
                   similar: Callable[[Column, Column], Column],
                   links_between: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """(id, group_id) of every record linked to another; ``group_id`` is the smallest id of its group.

    ``buckets`` has distinct (bucket, id) rows.  ``contents`` takes a DataFrame of ids
    and returns (id, content) for them; ``similar`` says whether two contents
    are linked.  ``links_between`` may replace the plain comparison of two
    arrays of (id, label, content) by a faster one; it returns an array of
    (src, dst) with at least one link for every linked record and label.  Null
    buckets and ids take no part.
    """
    held = buckets.filter(F.col("bucket").isNotNull() & F.col("id").isNotNull())
    shared = held.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("members")) \
        .filter("members > 1")
    rows = materialize(held.join(shared, "bucket"), "bucket-rows")
    known = materialize(contents(rows.select("id").distinct()), "bucket-contents")

    pairs = rows.filter("id != leader").select(F.col("leader").alias("src"), F.col("id").alias("dst")).distinct()
    left = known.select(F.col("id").alias("src"), F.col("content").alias("a"))
    right = known.select(F.col("id").alias("dst"), F.col("content").alias("b"))
    star = materialize(pairs.join(left, "src").join(right, "dst").filter(similar(F.col("a"), F.col("b")))
                       .select("src", "dst"), "bucket-links")
    first = connected_components(star)
    rest = _between_groups(rows.filter("members > 2"), first, known, links_between or _plain_links(similar))
    if rest.isEmpty():
        return first.withColumnRenamed("node", "id")
    links = first.select(F.col("group_id").alias("src"), F.col("node").alias("dst")).unionByName(rest)
    return connected_components(links).withColumnRenamed("node", "id")


def _plain_links(similar: Callable) -> Callable[[Column, Column], Column]:
    def links(probes: Column, others: Column) -> Column:
        return F.flatten(F.transform(probes, lambda p: F.transform(
            F.filter(others, lambda o: (o["label"] != p["label"]) & similar(p["content"], o["content"])),
            lambda o: F.struct(p["id"].alias("src"), o["id"].alias("dst")))))
    return links


def _between_groups(rows: DataFrame, groups: DataFrame, known: DataFrame, links_between: Callable) -> DataFrame:
    """Links between records of one bucket that are still in different groups.

    Both sides are cut into chunks, and a row holds one chunk of each, so the
    work of a large bucket spreads over many tasks of bounded size.
    """
    labelled = rows.join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .select("bucket", "id", "members", F.coalesce("group_id", "id").alias("label"))
    largest = (labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("largest"),
                                      F.count("*").alias("labels"))
               .filter("labels > 1").drop("labels"))
    apart = materialize(labelled.join(largest, "bucket"), "bucket-rest")
    chunk = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / CHUNK).cast("int"))
    chunked = lambda df, name: df.join(known, "id").groupBy("bucket", chunk.alias(f"{name}_chunk")).agg(
        F.collect_list(F.struct("id", "label", "content")).alias(name))
    both = chunked(apart.filter("label != largest"), "probes").join(chunked(apart, "others"), "bucket") \
        .repartition(spread_tasks(rows.sparkSession), "bucket", "probes_chunk", "others_chunk")
    return materialize(both.select(F.explode(links_between(F.col("probes"), F.col("others"))).alias("link"))
                       .select("link.src", "link.dst").distinct(), "bucket-links")
