"""Column names, DDL strings and header lines of the export formats."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of an app-catalogue export, in file order.
APP_COLUMNS = (
    "app", "category", "rating", "reviews", "size", "installs", "type",
    "price", "content_rating", "genres", "last_updated", "current_ver",
    "android_ver",
)

# Columns of a user-review export, in file order.
REVIEW_COLUMNS = (
    "app", "translated_review", "sentiment", "sentiment_polarity",
    "sentiment_subjectivity",
)

APP_DDL = ", ".join(f"{c} STRING" for c in APP_COLUMNS)
REVIEW_DDL = ", ".join(f"{c} STRING" for c in REVIEW_COLUMNS)

# Positional fields f0..f12, wide enough for either kind of line.
POSITIONAL_DDL = ", ".join(f"f{i} STRING" for i in range(len(APP_COLUMNS)))

APP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in APP_COLUMNS])
REVIEW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])

# The two header lines an export file may carry, compared with whole lines.
APP_HEADER = (
    "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,"
    "Genres,Last Updated,Current Ver,Android Ver"
)
REVIEW_HEADER = "App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity"
HEADERS = (APP_HEADER, REVIEW_HEADER)

# Field counts that identify the two kinds of export line.
APP_WIDTH = len(APP_COLUMNS)
REVIEW_WIDTH = len(REVIEW_COLUMNS)

# One row per reported batch of flights.
FLIGHT_SCHEMA = T.StructType([
    T.StructField("airport", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("direction", T.StringType()),
    T.StructField("flights", T.LongType()),
    T.StructField("avg_delay", T.DecimalType(18, 8)),
    T.StructField("late_flights", T.LongType()),
])

# One row per line of a landed export file.
EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# Exact types of the typed columns.
PRICE_TYPE = T.DecimalType(12, 2)
PRICE_SUM_TYPE = T.DecimalType(22, 2)
POLARITY_TYPE = T.DecimalType(21, 20)
POLARITY_SUM_TYPE = T.DecimalType(38, 20)
