"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import (
    chat, decontamination, jaccard_join, language, mixing, packing, personal_data, spelling,
    token_counts, topk, toxicity, turn_repair,
)
from feedscope.llm.common import fold, stored, table
from feedscope.llm.tokens import read_vocabulary


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, sf_dir, "documents")
    model = language.train(language.sample_windows(docs.where(fold("doc_id", 4) != 2)).toPandas())
    return (docs.select("doc_id", "text").withColumn("found", language.language(F.col("text"), model))
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                    F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of each document by a mix of half as many words again as there are.

    The sources weigh 3, 1, 2, repeating in the order of their names, and none is used more
    than twice.
    """
    docs = (table(spark, sf_dir, "documents").select("doc_id", "source", mixing.words_in(F.col("text")).alias("size"))
            .transform(stored))
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("rank") - 1) % 3 + 1)
    return mixing.mix(docs, "size", weight).select("doc_id", "size", "source_size", "target", "taken")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text."""
    formatted = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that repeat a benchmark passage, and the items they come from."""
    hits = decontamination.benchmark_hits(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    model = toxicity.learn(toxicity.sample_words(docs, labels).toPandas())
    return (docs.withColumn("score", toxicity.toxicity(F.col("text"), model))
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return jaccard_join.near_duplicates(table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token ids, packed into rows of 2,048."""
    return packing.pack_documents(table(spark, sf_dir, "documents"))


def recounted_documents(docs: DataFrame) -> DataFrame:
    """Token counts of documents before and after their edits.

    ``docs`` has columns doc_id, text and edits, an array of (at, removed, added).
    """
    ranks = read_vocabulary()
    counted = docs.withColumn("tree", token_counts.token_tree(F.col("text"), ranks))
    after = counted.withColumn("after", token_counts.edited(F.col("text"), F.col("tree"), F.col("edits"), ranks))
    return after.select("doc_id", F.col("tree.n_tokens").alias("n_tokens"), F.col("after.n_tokens").alias("n_tokens_edited"),
                        F.length("after.text").cast("long").alias("n_chars_edited"), F.col("after.n_encoded").alias("n_chars_encoded"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation."""
    return turn_repair.summarize(turn_repair.repair(turns))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling.spelling_variants(spelling.count_words(docs))


def document_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal identifiers of every document: numbers of exact ones, their digest, and all spans as kind:start:end."""
    found = personal_data.personal_data(table(spark, sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    exact = F.filter("spans", lambda s: s["exact"])
    number = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, personal_data.KINDS),
        F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
