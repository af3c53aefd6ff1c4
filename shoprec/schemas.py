"""Fixed schemas of the input tables and of the tables the jobs publish."""

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

SHOPPERS = T.StructType([
    T.StructField("shopper_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("mail", T.StringType()),
    T.StructField("birthdate", T.DateType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_on", T.DateType()),
])

ACTION_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("access_path", T.StringType()),
    T.StructField("ts_text", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
])

ACCESS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Parsed access-log rows: what the recommender reads from a log line.
LOGS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
])

# Typed action rows read from the CSV action log.
ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("access_path", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("item_id", T.LongType()),
])

WEIGHTED_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("weighted_rating", T.DoubleType()),
])

SIMILARITY = T.StructType([
    T.StructField("item1", T.LongType()),
    T.StructField("item2", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("num_pairs", T.LongType()),
])

TOP_ITEMS = T.StructType(
    [T.StructField("item_id", T.LongType())]
    + [T.StructField(f"rec{n}", T.LongType()) for n in range(1, 5)]
)

RECOMMENDATIONS = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(f"rec{n}", T.LongType()) for n in range(1, 5)]
)
