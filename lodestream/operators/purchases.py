"""Running figures over each customer's purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_spending(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each purchase with the previous amount, the running total and the mean of up to three.

    A customer's purchases are taken by date, then order key; orders without a known customer,
    date or amount are left out. Purchases are windowed by customer and month, and each month
    starts from a summary of the months before, so no task holds all orders of a large customer.
    """
    amount = F.col("o_totalprice")
    bought = (orders.where(F.col("o_orderdate").isNotNull() & amount.isNotNull())
              .withColumnRenamed("o_custkey", "c_custkey").join(customers.select("c_custkey", "c_name"), "c_custkey")
              .withColumn("month", F.trunc("o_orderdate", "month")))
    order = ["o_orderdate", "o_orderkey"]
    within = Window.partitionBy("c_custkey", "month").orderBy(*order)
    placed = (bought.withColumn("place", F.row_number().over(within))
              .withColumn("last", F.lag("o_totalprice", 1).over(within))
              .withColumn("second", F.lag("o_totalprice", 2).over(within))
              .withColumn("total", F.sum("o_totalprice").over(within.rowsBetween(Window.unboundedPreceding, 0))))

    # Of each month its sum and last two amounts. Two months hold at least two purchases.
    months = placed.groupBy("c_custkey", "month").agg(
        F.sum("o_totalprice").alias("month_total"),
        F.max_by(F.array_compact(F.array("last", "o_totalprice")), F.struct(*order)).alias("latest"))
    by_month = Window.partitionBy("c_custkey").orderBy("month")
    earlier = months.select(
        "c_custkey", "month",
        F.sum("month_total").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
        F.reverse(F.flatten(F.collect_list("latest").over(by_month.rowsBetween(-2, -1)))).alias("recent"))

    last = F.coalesce("last", F.get("recent", F.lit(0)))
    second = F.coalesce("second", F.get("recent", F.when(F.col("place") == 1, 1).otherwise(0)))
    known = F.array_compact(F.array(amount, last, second))
    return placed.join(earlier, ["c_custkey", "month"]).select(
        "o_orderkey", "c_custkey", F.col("c_name").alias("name"), F.col("o_orderdate").cast("date").alias("date"),
        amount.alias("amount_spent"), last.alias("previous_amount"),
        (F.coalesce("carried", F.lit(0.0)) + F.col("total")).alias("running_total"),
        (F.aggregate(known, F.lit(0.0), lambda a, b: a + b) / F.size(known)).alias("moving_avg"))
