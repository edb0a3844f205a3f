"""Who mentions whom in posts, and the influence that follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestream.sinks.files import write_parquet

MENTION = r"(?<![\p{L}\p{Nd}_])@([\p{L}\p{Nd}_]+)"
# Share of its influence that a user passes on.
PASSED_ON = 0.85


def mentions(posts: DataFrame) -> DataFrame:
    """``author, user_name``: each user mentioned by an author, once, in lower case."""
    names = F.explode(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1)))
    return (posts.select(F.lower("user_handle").alias("author"), names.alias("name"))
            .select("author", F.lower("name").alias("user_name")).distinct())


def mention_rank(posts: DataFrame, folder: str, tolerance: float = 1e-12) -> DataFrame:
    """``user_name, mentioned_by, rank`` of every author and mentioned user; ranks add up to 1.

    Users pass on 85 % of their rank in equal parts to those they mention; the rest, and all
    that users without a mention hold, goes to everyone alike. What everyone gets alike only
    scales the ranks. So each user starts with 1, each step passes on what arrived in the step
    before, and a user's rank is the share of all that ever arrived. It ends when a step brings
    no more than ``tolerance`` of the total: after a few steps where most users mention nobody,
    after about 160 at most.

    Steps are written to ``folder``, a new one for each run, so a lost executor costs no more
    than one step. Null texts mention nobody, and mentions of oneself do not count.
    """
    spark = posts.sparkSession
    write_parquet(mentions(posts), f"{folder}/mentions")
    found = spark.read.parquet(f"{folder}/mentions")
    others = found.where("author <> user_name")
    shares = others.groupBy("author").agg((F.lit(PASSED_ON) / F.count("*")).alias("share"))
    write_parquet(others.join(shares, "author"), f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    users = posts.select(F.lower("user_handle").alias("user_name")).union(found.select("user_name")).distinct()
    arrived, total, step = users.withColumn("amount", F.lit(1.0)), 0.0, 0
    while True:
        write_parquet(arrived, f"{folder}/steps/step={step}")
        latest = spark.read.parquet(f"{folder}/steps/step={step}")
        amount = latest.agg(F.sum("amount")).first()[0] or 0.0
        total += amount
        if amount <= tolerance * total:
            break
        arrived = (links.join(latest.withColumnRenamed("user_name", "author"), "author")
                   .groupBy("user_name").agg(F.sum(F.col("amount") * F.col("share")).alias("amount")))
        step += 1

    ranks = spark.read.parquet(f"{folder}/steps").groupBy("user_name").agg((F.sum("amount") / F.lit(total or 1.0)).alias("rank"))
    counts = links.groupBy("user_name").agg(F.count("*").alias("mentioned_by"))
    return ranks.join(counts, "user_name", "left").select(
        "user_name", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"), "rank")
