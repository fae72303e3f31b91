"""Experiment units: per experiment, group and user, likes, views and CTR over its period.

The registry is exploded to one row per (experiment, group) with the period as UTC instants
and joined to the feed on ``exp_group`` with the period as a range condition. The registry
is broadcast after a check of its size; the feed scan is narrowed to the union of all
periods with a pushed-down time filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions import count_action, ctr
from feedscope.sources.tables import bounded_broadcast

# Experiment arms are a few dozen bytes each: up to 100,000 (a few MB) are broadcast.
REGISTRY_BROADCAST_ROWS = 100_000


def _midnight(col: str):
    return F.timestamp_seconds(F.unix_date(F.col(col)).cast("long") * F.lit(86400))


def experiment_arms(experiments: DataFrame) -> DataFrame:
    """One row per experiment and arm: exp_id, exp_group, role ('control'/'treatment'), period."""
    arms = experiments.select(
        "exp_id", "name", "kind",
        F.explode(F.array(
            F.struct(F.col("control_group").alias("exp_group"), F.lit("control").alias("role")),
            F.struct(F.col("treatment_group").alias("exp_group"),
                     F.lit("treatment").alias("role")))).alias("_arm"),
        _midnight("start_date").alias("period_start"),
        F.timestamp_seconds((F.unix_date(F.col("end_date")).cast("long") + 1) * F.lit(86400))
        .alias("period_end"))
    return arms.select("exp_id", "name", "kind", "_arm.exp_group", "_arm.role",
                       "period_start", "period_end")


def experiment_events(feed: DataFrame, experiments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feed rows inside an experiment's period and groups, tagged with exp_id and role.

    ``keep`` names further columns of the feed to return.
    """
    arms = experiment_arms(experiments).select("exp_id", "exp_group", "role",
                                               "period_start", "period_end")
    span = arms.agg(F.min("period_start"), F.max("period_end")).first()
    events = feed.where(F.col("exp_group").isNotNull() & F.col("time").isNotNull())
    if span[0] is not None:
        events = events.where((F.col("time") >= F.lit(span[0])) & (F.col("time") < F.lit(span[1])))
    events = events.select("user_id", "action", "time", *(keep or []), F.col("exp_group").alias("_grp"))
    arms = bounded_broadcast(arms, REGISTRY_BROADCAST_ROWS)
    joined = events.join(arms, (F.col("_grp") == F.col("exp_group"))
                         & (F.col("time") >= F.col("period_start"))
                         & (F.col("time") < F.col("period_end")))
    return joined.select("exp_id", "exp_group", "role", "user_id", "action", "time", *(keep or []))


def experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Units ``(exp_id, exp_group, role, user_id, likes, views, ctr)`` of every experiment.

    A user seen in both groups of an experiment is two units; rows with null exp_group or
    time belong to no unit; units with only other actions have likes and views 0.
    """
    joined = experiment_events(feed, experiments)
    units = joined.groupBy("exp_id", "exp_group", "role", "user_id").agg(
        count_action("like").alias("likes"), count_action("view").alias("views"))
    return units.withColumn("ctr", ctr("likes", "views"))
