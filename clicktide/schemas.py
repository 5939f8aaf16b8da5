"""Fixed schemas of the inputs.

Inputs are always read with a declared schema, never an inferred one, so a
file with a missing or extra column fails fast instead of changing the plan.
"""

from pyspark.sql import types as T

# Typed behaviour log: one row per delivered record; copies share their seq.
USER_BEHAVIOR = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

# Raw behaviour CSV lines with their file and 1-based line number.
BEHAVIOR_CSV = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Page clicks with event time and collector arrival time.
CLICK_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

# Lines of plain-text note files.
TEXT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

PERSONS = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())]
)

INT_READINGS = T.StructType([T.StructField("value", T.IntegerType())])
LONG_READINGS = T.StructType([T.StructField("value", T.LongType())])
COLOR_TAGS = T.StructType([T.StructField("value", T.StringType())])

# Parsed behaviour record as produced from CSV lines.
BEHAVIOR_RECORD = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

BY_TABLE = {
    "user_behavior": USER_BEHAVIOR,
    "behavior_csv": BEHAVIOR_CSV,
    "click_events": CLICK_EVENTS,
    "text_lines": TEXT_LINES,
    "persons": PERSONS,
    "int_readings": INT_READINGS,
    "long_readings": LONG_READINGS,
    "color_tags": COLOR_TAGS,
}
