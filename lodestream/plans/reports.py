"""Daily and running figures over transactions, posts and purchases."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lodestream.functions.keywords import TRACKED_PHRASES
from lodestream.operators import envelopes, mentions, posts, purchases
from lodestream.plans.tables import read_table
from lodestream.session import new_work_dir
from lodestream.sinks.files import write_parquet


def run_transaction_totals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily number and exact sum of transactions by priority, written to ``<target>/totals``.

    Unreadable transactions go to ``<target>/quarantine`` with their event_id and body. Events
    are parsed once for both outputs.
    """
    target = target or new_work_dir(spark, "transactions")
    parsed = envelopes.parse_transactions(read_table(spark, root, "envelopes")).persist(StorageLevel.DISK_ONLY)
    try:
        write_parquet(parsed.where("charges IS NULL").select("event_id", "body"), f"{target}/quarantine")
        write_parquet(envelopes.transaction_totals(parsed), f"{target}/totals")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{target}/totals")


def run_phrase_trends(spark: SparkSession, root: str) -> DataFrame:
    """Posts and authors per tracked phrase and day, days without a match included."""
    return posts.phrase_trends(read_table(spark, root, "posts"))


def run_customer_spending(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the customer's previous amount, running total and moving average."""
    return purchases.customer_spending(read_table(spark, root, "customer"), read_table(spark, root, "orders"))


def run_mention_rank(spark: SparkSession, root: str) -> DataFrame:
    """Users of the post stream ranked by who mentions them."""
    return mentions.mention_rank(read_table(spark, root, "posts"), new_work_dir(spark, "mentions"))


# The same reports in SQL (DuckDB dialect); the tests compare each job with its statement.
PHRASES_SQL = ", ".join(f"('{p}', {p.split()})" for p in TRACKED_PHRASES)

PHRASE_TRENDS_SQL = f"""
WITH p AS (SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day,
                  regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+') AS tok FROM posts),
     days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM p),
     phrases(phrase, words) AS (VALUES {PHRASES_SQL})
SELECT phrase, days.day, COUNT(DISTINCT tweet_id) AS posts, COUNT(DISTINCT user_handle) AS authors
FROM days CROSS JOIN phrases LEFT JOIN p ON p.day = days.day AND list_has_all(tok, words)
GROUP BY phrase, days.day
"""

CUSTOMER_SPENDING_SQL = """
SELECT o_orderkey, c_custkey, c_name AS name, CAST(o_orderdate AS DATE) AS date, o_totalprice AS amount_spent,
       lag(o_totalprice) OVER w AS previous_amount,
       sum(o_totalprice) OVER (w ROWS UNBOUNDED PRECEDING) AS running_total,
       avg(o_totalprice) OVER (w ROWS 2 PRECEDING) AS moving_avg
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
WINDOW w AS (PARTITION BY c_custkey ORDER BY o_orderdate, o_orderkey)
"""

MENTION_RANK_SQL = """
WITH RECURSIVE found AS (
  SELECT DISTINCT lower(user_handle) AS author,
         lower(unnest(regexp_extract_all(text, '(^|[^\\p{L}\\p{Nd}_])@([\\p{L}\\p{Nd}_]+)', 2))) AS user_name FROM posts),
links AS (SELECT *, 0.85::DOUBLE / count(*) OVER (PARTITION BY author) AS share FROM found WHERE author <> user_name),
users AS (SELECT lower(user_handle) AS user_name FROM posts UNION SELECT user_name FROM found),
arrived(step, user_name, amount) AS (
  SELECT 0, user_name, 1.0::DOUBLE FROM users
  UNION ALL
  SELECT step + 1, l.user_name, sum(amount * share) FROM arrived a JOIN links l ON l.author = a.user_name
  WHERE step < 170 GROUP BY step, l.user_name)
SELECT user_name, (SELECT count(*) FROM links l WHERE l.user_name = a.user_name) AS mentioned_by,
       sum(amount) / (SELECT sum(amount) FROM arrived) AS rank
FROM arrived a GROUP BY user_name
"""
