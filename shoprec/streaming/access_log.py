"""Streaming jobs over access-log lines and CSV action-log batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoprec import schemas
from shoprec.operators.parsing import parse_access_events, parse_access_lines, parse_action_log
from shoprec.operators.preferences import finish_weighted_rating, weighted_rating_sums
from shoprec.session import scratch_path

WATERMARK = "4 days"


def _file_stream(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder, or a file name or glob in a folder)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet"):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def read_lines_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Access lines (line_id, log_file, value) arriving as Parquet files under ``path``."""
    return _file_stream(spark, schemas.ACCESS_LINES, path, max_files)


def read_action_log_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Raw CSV action-log rows arriving as Parquet files under ``path``."""
    return _file_stream(spark, schemas.ACTION_LOG, path, max_files)


def read_action_log_csv_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """CSV action-log batches (headed, columns ID, Action, Access_path, timestamp, preference,
    ItemID) landing in ``path``, as raw rows with the time still text."""
    reader = (spark.readStream.schema(schemas.ACTION_LOG).option("header", "true")
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(path)


def _run(writer, once: bool) -> StreamingQuery:
    query = (writer.trigger(once=True) if once else writer.trigger(availableNow=True)).start()
    query.awaitTermination()
    return query


def append_parsed_lines(lines: DataFrame, table_path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Parse streamed lines and append them to the logs table (exactly once per line)."""
    writer = (parse_access_lines(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(writer, once)


def append_actions(rows: DataFrame, table_path: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Type streamed action-log rows and append them to the actions table."""
    writer = (parse_action_log(rows).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(writer, once)


def append_recommendations(lines: DataFrame, neighbours: DataFrame, table_path: str, checkpoint: str,
                           once: bool = False) -> StreamingQuery:
    """Join each streamed line to a static neighbour table; append (line_id, user_id, recs)."""
    recs = (parse_access_lines(lines).filter(F.col("item_id").isNotNull())
            .join(neighbours, "item_id", "inner")
            .select("line_id", "user_id", "rec1", "rec2", "rec3", "rec4"))
    writer = (recs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(writer, once)


def maintain_weighted_ratings(lines: DataFrame, table_path: str, checkpoint: str,
                              once: bool = False) -> StreamingQuery:
    """Keep the weighted preference per (user, item) current as lines stream in.

    State holds the exact scaled integer sum per key, so the published value
    is rounded from the exact running total.  Each micro-batch replaces the
    result table with the full current state; replaying a batch after a
    failure writes the same table again.
    """
    sums, scale = weighted_rating_sums(parse_access_lines(lines))
    current = sums.select("user_id", "item_id", finish_weighted_rating(F.col("wsum"), scale)
                          .alias("weighted_rating"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (current.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _run(writer, once)


def hourly_action_counts(lines: DataFrame) -> DataFrame:
    """Streaming counts per (UTC hour, action) with a 4-day event-time watermark."""
    ev = parse_access_events(lines).filter(F.col("ts").isNotNull())
    return (ev.withWatermark("ts", WATERMARK)
            .groupBy(F.window("ts", "1 hour").alias("w"), "action")
            .agg(F.count(F.lit(1)).alias("lines")))


def append_hourly_actions(lines: DataFrame, table_path: str, checkpoint: str,
                          once: bool = False) -> StreamingQuery:
    """Emit each closed hour window once, to the hourly table."""
    out = hourly_action_counts(lines).select(F.col("w.start").alias("window_start"), "action", "lines")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(writer, once)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the aggregation state (not yet past the watermark).

    Read with the state data source after the stream has stopped; at the end
    of the input these are emitted once, completing the hourly table.
    """
    state = spark.read.format("statestore").load(checkpoint)
    key, value = state.schema["key"].dataType, state.schema["value"].dataType
    window_field, action_field = key.fieldNames()[0], key.fieldNames()[1]
    count_field = value.fieldNames()[0]
    return state.select(F.col(f"key.{window_field}.start").alias("window_start"),
                        F.col(f"key.{action_field}").alias("action"),
                        F.col(f"value.{count_field}").alias("lines"))


# ---------------------------------------------------------------- queries over a data folder

def _lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/access_lines.parquet"


def stream_parse_access_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the access lines through the parser into the logs table; return the table."""
    out = out or scratch_path(spark, "stream-logs")
    append_parsed_lines(read_lines_stream(spark, _lines_path(data_dir)), f"{out}/logs", f"{out}/_checkpoint")
    return spark.read.schema(schemas.LOGS).parquet(f"{out}/logs")


def stream_action_log_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream CSV action-log batches into the typed actions table; return the table."""
    out = out or scratch_path(spark, "stream-actions")
    append_actions(read_action_log_stream(spark, f"{data_dir.rstrip('/')}/action_log.parquet"),
                   f"{out}/actions", f"{out}/_checkpoint")
    return spark.read.schema(schemas.ACTIONS).parquet(f"{out}/actions")


def stream_recommend_log_rows(spark: SparkSession, data_dir: str, out: str | None = None,
                              min_score: float = 0.96, min_pairs: int = 1000, k: int = 4) -> DataFrame:
    """Attach the current neighbour table to each streamed line; return the sink table."""
    from shoprec.plans.recommend import access_logs, neighbour_table
    from shoprec.sources.tables import read_table
    out = out or scratch_path(spark, "stream-recs")
    neighbours = neighbour_table(access_logs(spark, data_dir), read_table(spark, data_dir, "ratings"),
                                 min_score, min_pairs, k)
    neighbours.write.mode("overwrite").parquet(f"{out}/neighbours")
    static = spark.read.parquet(f"{out}/neighbours")
    append_recommendations(read_lines_stream(spark, _lines_path(data_dir)), static,
                           f"{out}/recommendations", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/recommendations").select(
        "line_id", "user_id", "rec1", "rec2", "rec3", "rec4")


def stream_weighted_ratings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Maintain weighted preferences from streamed lines; return the result table."""
    out = out or scratch_path(spark, "stream-weighted")
    maintain_weighted_ratings(read_lines_stream(spark, _lines_path(data_dir)), f"{out}/weighted",
                              f"{out}/_checkpoint")
    return spark.read.schema(schemas.WEIGHTED_RATINGS).parquet(f"{out}/weighted")


def stream_hourly_actions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Hourly action counts from streamed lines; windows open at the end are flushed once."""
    out = out or scratch_path(spark, "stream-hourly")
    append_hourly_actions(read_lines_stream(spark, _lines_path(data_dir)), f"{out}/hourly",
                          f"{out}/_checkpoint")
    emitted = spark.read.parquet(f"{out}/hourly").select("window_start", "action", "lines")
    return emitted.unionByName(open_windows(spark, f"{out}/_checkpoint"))


# Final-result statements: the same as the batch queries over the whole table.
def _sql():
    from shoprec.plans import recommend as R
    from shoprec.plans.reports import ACTIONS_SQL, EVENTS_SQL
    from shoprec.plans.sql_common import PARSED_LOGS_SQL
    hourly = f"""
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, action, count(*) AS lines
FROM ({EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY ALL
"""
    recs = f"""
SELECT l.line_id, l.user_id, t.rec1, t.rec2, t.rec3, t.rec4
FROM ({PARSED_LOGS_SQL}) l JOIN ({R.TOP_K_NEIGHBORS_SQL}) t ON l.item_id = t.item_id
"""
    return PARSED_LOGS_SQL, ACTIONS_SQL, R.WEIGHTED_RATINGS_SQL, hourly, recs


(STREAM_PARSE_ACCESS_LINES_SQL, STREAM_ACTION_LOG_FILES_SQL, STREAM_WEIGHTED_RATINGS_SQL,
 STREAM_HOURLY_ACTIONS_SQL, STREAM_RECOMMEND_LOG_ROWS_SQL) = _sql()
