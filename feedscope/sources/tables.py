"""Stored tables: create-if-missing, idempotent day-partition writes, and size checks."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly remote) file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def create_file(spark: SparkSession, path: str, content: str) -> bool:
    """Create a small file unless there is one; of several callers at once only one succeeds.

    The store must create files exclusively, as HDFS and the large object stores do. Hadoop's local
    file system doesn't, so local files are created by the operating system.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.getScheme() == "file":
        fs.mkdirs(hpath.getParent())
        try:
            with open(hpath.toUri().getPath(), "x") as file:
                file.write(content)
            return True
        except FileExistsError:
            return False
    try:
        stream = fs.create(hpath, False)
        stream.write(bytearray(content.encode()))
        stream.close()
        return True
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise


def read_file(spark: SparkSession, path: str) -> str:
    """Content of a small file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders; callers pass only those that they have written themselves in this run."""
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        fs.delete(hpath, True)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str]) -> None:
    """Create an empty partitioned Parquet table at ``path`` unless one is there."""
    if path_exists(spark, path):
        return
    (spark.createDataFrame([], schema).write.mode("ignore")
     .partitionBy(*partition_by).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds (a rerun never duplicates a day)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_days(df: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Write ``df`` by ``event_date``, and empty the other ones of ``days`` that the table has.

    ``days`` are dates as text; without them all days of the table are replaced. Each day's rows
    are brought together, those of large days in several files of a good size. ``df`` is read again
    for its days, so it should be a scan or stored.
    """
    spark = df.sparkSession
    before = set(written_partitions(spark, path, "event_date"))
    overwrite_partitions(df.hint("rebalance", "event_date"), path, ["event_date"])
    if old := before if days is None else before & set(days):
        now = {str(r[0]) for r in df.select("event_date").distinct().collect()}
        for day in old - now:
            df.drop("event_date").limit(0).write.mode("overwrite").parquet(f"{path}/event_date={day}")


def written_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column that have a committed folder under ``path``."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs_and_path(spark, path)
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(name[len(prefix):])
    return sorted(values)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and the join falls back to a shuffle
    join (which adaptive execution may still turn into a broadcast from measured sizes).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
