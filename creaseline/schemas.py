"""Fixed schemas of the ball event, the stored ball row and the analytics document."""

from pyspark.sql import types as T

# The 13 fields of a ball event, in the order the producer checks them.
EVENT_FIELDS = [
    "event_id", "match_id", "innings", "over", "ball", "batsman", "bowler",
    "runs", "is_wicket", "is_boundary", "is_dot", "delivery_type", "timestamp",
]

BALL_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("innings", T.IntegerType()),
    T.StructField("over", T.DoubleType()),
    T.StructField("ball", T.IntegerType()),
    T.StructField("batsman", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("runs", T.IntegerType()),
    T.StructField("is_wicket", T.BooleanType()),
    T.StructField("is_boundary", T.BooleanType()),
    T.StructField("is_dot", T.BooleanType()),
    T.StructField("delivery_type", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

STORED_BALL_COLUMNS = EVENT_FIELDS + ["batch_id"]

STORED_BALL = T.StructType(
    [f if f.name != "timestamp" else T.StructField("timestamp", T.TimestampType())
     for f in BALL_EVENT.fields] + [T.StructField("batch_id", T.LongType())]
)

MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FEED_POLL = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

WIN_PROBABILITY = T.StructType([
    T.StructField("home", T.DoubleType()),
    T.StructField("away", T.DoubleType()),
])

DOCUMENT_COLUMNS = [
    "match_id", "pressure_index", "win_probability", "current_run_rate",
    "required_run_rate", "momentum_state", "projected_score", "commentary",
    "last_updated",
]

# A ball as the live job stores it: with its arrival on the topic, in folders by bucket.
LIVE_BALL = T.StructType(STORED_BALL.fields + [
    T.StructField("broker_ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("bucket", T.IntegerType())])

# What a batch changes in the live ball store: change is 1 for a ball that comes to count, -1 for one that no longer does.
BALL_CHANGE_COLUMNS = ["event_id", "match_id", "innings", "runs", "is_wicket", "is_boundary", "is_dot", "timestamp", "change"]
BALL_CHANGE = T.StructType([STORED_BALL[c] for c in BALL_CHANGE_COLUMNS[:-1]] + [T.StructField("change", T.IntegerType()), STORED_BALL["batch_id"]])

DOCUMENT = T.StructType([
    T.StructField("match_id", T.StringType()), T.StructField("pressure_index", T.DoubleType()),
    T.StructField("win_probability", WIN_PROBABILITY), T.StructField("current_run_rate", T.DoubleType()),
    T.StructField("required_run_rate", T.DoubleType()), T.StructField("momentum_state", T.StringType()),
    T.StructField("projected_score", T.DoubleType()), T.StructField("commentary", T.StringType()),
    T.StructField("last_updated", T.TimestampType()), T.StructField("batch_id", T.LongType())])
