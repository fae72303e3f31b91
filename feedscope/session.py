"""Session helpers: a tuned session builder and the shared work folder.

Jobs that write tables (the slice table, the outbox, loaded logs, streaming state) put
them under one shared folder. On a cluster this is the folder named by
``spark.checkpoint.dir``, which must be on shared storage. When it is unset and Spark runs
in local mode (tests, a laptop), a fresh folder is created once for the application, so that
every job of that session agrees on it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


_scratch: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "feedscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here assumes.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run time,
    and its skew-join handling splits hot keys (one crawler account holds a tenth of the
    feed). Without ``master`` the one given to spark-submit or in Spark's settings holds. Days and buckets are computed from epoch arithmetic, so results do not depend
    on the session time zone; UTC is still set so that displayed timestamps are UTC.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and streaming state of this session."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder on shared storage "
            "(for example an object-store prefix) before running jobs that write tables")
    app = spark.sparkContext.applicationId
    if app not in _scratch:
        _scratch[app] = tempfile.mkdtemp(prefix="feedscope-")
    return _scratch[app]


def digest(*parts: object) -> str:
    """A short stable name for a set of inputs, used to keep outputs of different sources apart."""
    text = "\x1f".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, kind: str, *inputs: object) -> str:
    """Default folder for one job's outputs, keyed by job kind, inputs and package version.

    The version is part of the key so that state written by an older release (a resumable
    backfill, a stream checkpoint) is never mistaken for the current one's. Pass explicit
    locations to jobs to share state across releases.
    """
    from feedscope import __version__

    return f"{work_dir(spark)}/{kind}/{digest(__version__, *inputs)}"


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize a small intermediate result reused several times (reliable checkpoint).

    Uses the session's checkpoint folder (shared storage on a cluster), so the result
    survives the loss of an executor, unlike a local checkpoint.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_dir(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
