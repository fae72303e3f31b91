"""From raw documents to packed training rows, in five stages.

Each stage reads what the one before has kept: documents in a known language, one of each group of
near duplicates, without benchmark passages, mixed by source, as packed token ids. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import decontamination, jaccard_join, language, mixing, packing
from feedscope.llm.common import fresh, if_small, table
from feedscope.session import work_dir
from feedscope.sources.tables import delete_folders

LEAST_SCORE = 0.3
ID_BYTES = 48


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``; documents without an id stay."""
    return docs.join(if_small(ids.select("doc_id").distinct(), ID_BYTES), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents whose language can't be told: no letters, or all languages as likely.

    Documents without a lang get the one found. If no document has a lang, nothing can be learned
    and only texts without letters go.
    """
    model = language.train(language.sample_windows(docs).toPandas())
    found = fresh(docs, "found")
    rows = docs.withColumn(found, language.language(F.col("text"), model))
    sure = F.col(f"{found}.lang") != language.UNDETERMINED
    if len(model.labels) > 1:
        sure &= F.col(f"{found}.score") >= LEAST_SCORE
    elif not model.labels:
        sure = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return (rows.where(sure).withColumn("lang", F.coalesce("lang", F.nullif(F.col(f"{found}.lang"), F.lit(language.UNDETERMINED))))
            .select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Ids need not be unique: rows are told apart by id and text, and of rows equal in both one stays.
    """
    row = fresh(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    classes = jaccard_join.near_duplicates(rows.select(row, "text"), key=row).where("n_links > 0")
    classes = if_small(classes.groupBy(row, "class_id").agg(F.count("*").alias("times")), ID_BYTES)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = (rows.select("doc_id", row).join(classes, row).groupBy("class_id").agg(F.min(order).alias("first"))
             .select(F.col(f"first.{row}").alias(row)))
    first = if_small(first, ID_BYTES)
    others = if_small(classes.select(row).join(first, row, "left_anti"), ID_BYTES)
    again = if_small(classes.where("times > 1").select(row).join(first, row), ID_BYTES)
    kept = rows.join(others, row, "left_anti")
    if not again.isEmpty():
        kept = kept.join(again, row, "left_anti").unionByName(rows.join(again, row, "left_semi").dropDuplicates([row]))
    return kept.select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    hits = decontamination.benchmark_hits(docs.select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    return _without(docs, hits.where("n_hit > 0"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and half as many words again so that small sources count for more.

    The further half is dealt by size to the power 0.7, with each source used up once at most. Only
    whole documents are repeated.
    """
    size = fresh(docs, "size")
    counted = docs.withColumn(size, mixing.words_in(F.col("text")))
    mixed = mixing.mix(counted, size, F.pow("source_size", F.lit(0.7)), share=0.5, max_epochs=1.0)
    again = F.when(F.col("taken") >= F.col(size), F.col(size)).otherwise(0)
    return mixing.repeated(mixed.withColumn("taken", F.col(size) + again), size).select(docs.columns)


def packed_rows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in rows of 2,048."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token packing", packed_rows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder, with each one's result stored as Parquet.

    A stage's result is deleted as soon as the next one's is stored.
    """
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        if number:
            delete_folders(spark, [f"{folder}/{number - 1}"])
        docs = spark.read.parquet(path)
    return docs
