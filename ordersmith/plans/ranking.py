"""Where a person or product stands among all others: RFM scores and ABC classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith import config
from ordersmith.functions.money import cents, to_money


def with_sum_below(rows: DataFrame, by: Column, amount: Column, name: str) -> DataFrame:
    """The rows with the exact sum of `amount` over all rows whose `by`, a number and never NULL, is smaller.

    No task sorts everything: the distinct values are cut into steps that grow with the value, and
    running sums are taken within each step and over the steps. There are at most some 18,000 steps,
    whatever the data. Rows with equal values get equal sums.
    """
    step = F.floor(F.signum("__by") * F.log1p(F.abs("__by")) * 100)
    keyed = rows.withColumn("__by", by)
    values = keyed.groupBy("__by").agg(F.sum(amount).alias("own")).withColumn("step", step)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    steps = values.groupBy("step").agg(F.sum("own").alias("all"))
    lower = steps.select("step", F.sum("all").over(before(Window.orderBy("step"))).alias("lower"))
    within = F.sum("own").over(before(Window.partitionBy("step").orderBy("__by")))
    sums = values.withColumn("within", within).join(lower, "step")
    below = F.coalesce("within", F.lit(0)) + F.coalesce("lower", F.lit(0))
    return keyed.join(sums.select("__by", below.alias(name)), "__by").drop("__by")


def customer_rfm_scores(facts: DataFrame, as_of: str | None = config.DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and value of each person's orders, scored from 1 to 5 against all buyers.

    A score tells which fifth of the buyers are worse, so equal values have equal scores. `facts` are
    order facts with one customer row per account; someone without any purchase date is least recent.
    """
    day = F.lit(as_of).cast("date") if as_of else F.current_date()
    persons = facts.groupBy("customer_unique_id").agg(
        F.datediff(day, F.max("order_purchase_timestamp")).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(cents("order_paid_total")).alias("paid"),
    )
    # Far smaller than the orders, and read once per score.
    persons = persons.checkpoint()
    total = persons.count()
    never = F.lit(-(1 << 40))
    measures = {
        "recency_score": F.coalesce(-F.col("recency_days").cast("bigint"), never),
        "frequency_score": F.col("orders"),
        "value_score": F.coalesce("paid", F.lit(0)),
    }
    scored = persons
    for name, measure in measures.items():
        scored = with_sum_below(scored, measure, F.lit(1), name)
        scored = scored.withColumn(name, (F.floor(F.col(name) * 5 / F.lit(total)) + 1).cast("int"))
    return scored.select("customer_unique_id", "recency_days", "orders", to_money("paid").alias("paid_value"), *measures)


def product_abc_classes(items: DataFrame) -> DataFrame:
    """Products by the share of goods value that better sellers bring: below 80% is A, below 95% B, the rest C."""
    products = items.groupBy("product_id").agg(F.coalesce(F.sum(cents("price")), F.lit(0)).alias("value"))
    ranked = with_sum_below(products, -F.col("value"), F.col("value"), "ahead")
    total = items.select(F.coalesce(F.sum(cents("price")), F.lit(0))).scalar()
    # Compared without division, so that a product right on a bound is judged exactly.
    classes = F.when(F.col("total") == 0, "C").when(F.col("ahead") * 5 < F.col("total") * 4, "A").when(F.col("ahead") * 20 < F.col("total") * 19, "B")
    share = F.when(F.col("total") != 0, to_money("ahead") / to_money("total"))
    return ranked.withColumn("total", total).select(
        "product_id", to_money("value").alias("item_value"), share.alias("share_ahead"), classes.otherwise("C").alias("abc_class")
    )
