"""People a messenger user may know: those who share contacts with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.session import cut_lineage
from feedscope.sources import read_messages

MOST_CONTACTS = 200
SUGGESTIONS = 10
REACHED_PER_TASK = 1_000_000


def contact_suggestions(spark: SparkSession, data_dir: str, most_contacts: int = MOST_CONTACTS,
                        per_task: int = REACHED_PER_TASK) -> DataFrame:
    """Up to ten people for each messenger user who share most contacts with them but never wrote with them.

    Accounts with more than ``most_contacts`` contacts are taken for bulk senders or crawlers and left
    out. That also bounds the people that one user reaches through contacts. Each user gets the
    contact lists of their contacts, and the users are dealt to as many tasks as keep the people
    reached in one near ``per_task``, so that a larger log needs more tasks, not larger ones.
    """
    sent = read_messages(spark, data_dir).where("user_id <> reciever_id")
    pairs = sent.select(F.least("user_id", "reciever_id").alias("a"), F.greatest("user_id", "reciever_id").alias("b")).distinct()
    both = F.inline(F.array(F.struct(F.col("a").alias("user_id"), F.col("b").alias("contact")),
                            F.struct(F.col("b").alias("user_id"), F.col("a").alias("contact"))))
    pairs = cut_lineage(spark, pairs)
    busy = cut_lineage(spark, pairs.select(both).groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > most_contacts)
                       .select("user_id"))
    people = pairs
    for side in ("a", "b"):
        people = people.join(busy.withColumnRenamed("user_id", side), side, "left_anti")
    known = cut_lineage(spark, people.select(both).groupBy("user_id").agg(F.collect_list("contact").alias("contacts")))
    n_reached = known.agg(F.sum(F.size("contacts").cast("long") * F.size("contacts"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_reached // per_task))
    through = (known.select("user_id", F.explode("contacts").alias("contact"))
               .join(known.withColumnRenamed("user_id", "contact"), "contact").select("user_id", "contacts", F.lit(1).alias("through")))
    reached = (through.unionByName(known.withColumn("through", F.lit(0))).repartition(tasks, "user_id")
               .select("user_id", "through", F.explode("contacts").alias("suggested_id")).where("user_id <> suggested_id"))
    shared = (reached.groupBy("user_id", "suggested_id").agg(F.count("*").alias("shared"), F.min("through").alias("through"))
              .where("through = 1"))
    best = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("shared"), "suggested_id"))
    return shared.withColumn("rank", best).where(F.col("rank") <= SUGGESTIONS).select("user_id", "rank", "suggested_id", "shared")


CONTACT_SUGGESTIONS_SQL = """
WITH e AS (SELECT user_id AS u, reciever_id AS v FROM message_actions WHERE user_id <> reciever_id
           UNION SELECT reciever_id, user_id FROM message_actions WHERE user_id <> reciever_id),
ok AS (SELECT u FROM e GROUP BY u HAVING count(*) <= 200),
c AS (FROM e WHERE u IN (FROM ok) AND v IN (FROM ok)),
s AS (SELECT x.u, y.v, count(*) AS shared FROM c x JOIN c y ON x.v = y.u AND x.u <> y.v
      WHERE NOT EXISTS (FROM c WHERE c.u = x.u AND c.v = y.v) GROUP BY 1, 2)
SELECT u, row_number() OVER (PARTITION BY u ORDER BY shared DESC, v) AS rank, v, shared FROM s QUALIFY rank <= 10
"""
