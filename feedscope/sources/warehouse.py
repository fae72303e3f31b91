"""Extract one day of both logs from a source analytics database over JDBC.

The day is split into hour-long predicates on the event-time column, so Spark opens one
connection per hour and reads them in parallel, and each predicate is a range the database
can answer from its time index. Rows come back with the declared schemas of the logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.time import day_start, parse_day
from feedscope.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS


def day_predicates(day: str | dt.date, time_col: str = "time", splits: int = 24) -> list[str]:
    """SQL predicates covering one UTC day in ``splits`` equal, disjoint time ranges."""
    start = day_start(parse_day(day))
    step = dt.timedelta(days=1) / splits
    preds = []
    for i in range(splits):
        lo, hi = start + i * step, start + (i + 1) * step
        preds.append(f"{time_col} >= TIMESTAMP '{lo:%Y-%m-%d %H:%M:%S}' "
                     f"AND {time_col} < TIMESTAMP '{hi:%Y-%m-%d %H:%M:%S}'")
    return preds


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def extract_day(spark: SparkSession, url: str, day: str | dt.date,
                properties: dict | None = None, feed_table: str = "feed_actions",
                message_table: str = "message_actions",
                splits: int = 24) -> tuple[DataFrame, DataFrame]:
    """One day of the feed and message logs read from the database at ``url``."""
    props = dict(properties or {})
    preds = day_predicates(day, splits=splits)
    feed = spark.read.jdbc(url, feed_table, predicates=preds, properties=props)
    msgs = spark.read.jdbc(url, message_table, predicates=preds, properties=props)
    return _typed(feed, FEED_ACTIONS), _typed(msgs, MESSAGE_ACTIONS)
