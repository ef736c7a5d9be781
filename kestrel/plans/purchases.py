"""Customer purchase reports: exact money totals, rankings, refunds, validation, segments.

Money is exact: each double amount is first rounded to the nearest cent as a
``decimal(18,2)`` (no amount lies on a half cent) and decimals are summed exactly, so
totals do not depend on the order in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import MONEY, cents
from kestrel.operators.ordering import dense_rank_desc
from kestrel.operators.relational import money_sum_by_key, ordered, split_quarantine, top_k
from kestrel.sources.tables import read_table

# An amount is whole cents when amount * 100 lies this close to an integer.
CENT_TOLERANCE = 0.000001
# Quantiles reported for customer totals.
SPEND_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def customer_totals(purchases: DataFrame) -> DataFrame:
    """``(customer_id, total)``: exact cent sum per customer, null when all amounts are null."""
    return money_sum_by_key(purchases.select("customer_id", "amount"), "customer_id", "amount", "total")


def customer_spend(purchases: DataFrame) -> DataFrame:
    """Customer totals from smallest to largest (null first), ties by customer_id."""
    return ordered(customer_totals(purchases), "total", "customer_id")


def top_customers(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest non-null totals, ties by smaller customer_id, ranked."""
    totals = customer_totals(purchases).where(F.col("total").isNotNull())
    return top_k(totals, k, [F.col("total").desc(), F.col("customer_id").asc()]).orderBy("rank")


def customer_spend_rank(purchases: DataFrame) -> DataFrame:
    """Every customer with a total and its dense rank by total, largest first."""
    ranked = dense_rank_desc(customer_totals(purchases), "total", "spend_rank")
    return ranked.select("customer_id", "total", "spend_rank")


def product_revenue(purchases: DataFrame) -> DataFrame:
    """Per product: order lines, exact revenue and distinct buyers."""
    return purchases.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents("amount")).cast(MONEY).alias("revenue"),
        F.countDistinct("customer_id").alias("buyers"),
    )


def customer_order_stats(purchases: DataFrame) -> DataFrame:
    """Per customer: lines, priced lines, smallest, largest and mean rounded amount."""
    c = cents("amount")
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("amount").alias("n_amounts"),
        F.min(c).alias("min_amount"),
        F.max(c).alias("max_amount"),
        (F.sum(c).cast("double") / F.count("amount")).alias("mean_amount"),
    )


def refunds_by_customer(purchases: DataFrame) -> DataFrame:
    """Per customer with refunds: refund lines and the refunded money as a positive amount."""
    refunds = purchases.select("customer_id", cents("amount").alias("_c")).where(F.col("_c") < 0)
    return refunds.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_refunds"), (-F.sum("_c")).cast(MONEY).alias("refunded")
    )


def purchase_rules():
    scaled = F.col("amount") * F.lit(100.0)
    return [
        (F.col("amount").isNull(), "null_amount"),
        (F.abs(scaled - F.round(scaled)) > F.lit(CENT_TOLERANCE), "sub_cent"),
    ]


def purchase_validation_split(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` order lines; quarantined rows carry their reason."""
    return split_quarantine(purchases.select("customer_id", "item_id", "amount"), purchase_rules())


def purchase_validation(purchases: DataFrame) -> DataFrame:
    return purchase_validation_split(purchases)[1]


def spend_quantiles_approx(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles, 90th and 99th percentiles of customer totals (one row)."""
    totals = customer_totals(purchases).where(F.col("total").isNotNull())
    q = totals.agg(F.percentile_approx("total", SPEND_QUANTILES, accuracy).alias("_q"))
    names = ["p25", "p50", "p75", "p90", "p99"]
    return q.select(*[F.col("_q")[i].cast(MONEY).alias(n) for i, n in enumerate(names)])


def customer_features(purchases: DataFrame) -> DataFrame:
    """Per customer: order lines and exact total spend (0 when no amount is known)."""
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum(cents("amount")), F.lit(0)).cast(MONEY).alias("total")
    )


def _signed_log(c):
    """log(1 + |c|) carrying the sign of ``c``, so refunds-heavy customers stay ordered."""
    return F.signum(c) * F.log1p(F.abs(c))


def customer_segments(purchases: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Spending segments: k-means over log-scaled, standardised (order lines, total spend).

    Segments are renumbered by ascending mean spend, so segment 0 is the lightest spenders.
    Training and assignment run distributed in Spark ML; only the k centres reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = customer_features(purchases)
    prepared = feats.select(
        "customer_id", "n_orders", "total",
        F.log1p(F.col("n_orders").cast("double")).alias("_lo"),
        _signed_log(F.col("total").cast("double")).alias("_lt"),
    )
    vec = VectorAssembler(inputCols=["_lo", "_lt"], outputCol="_raw").transform(prepared)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster").fit(scaled)
    assigned = model.transform(scaled)
    order = assigned.groupBy("_cluster").agg(F.avg(F.col("total").cast("double")).alias("_mean"))
    ranks = order.select("_cluster", F.row_number().over(Window.orderBy("_mean")).alias("_r"))
    out = assigned.join(F.broadcast(ranks), "_cluster")
    return out.select("customer_id", "n_orders", "total", (F.col("_r") - 1).cast("int").alias("segment"))


def _purchases(spark, base, cols=("customer_id", "item_id", "amount")):
    return read_table(spark, base, "purchases", list(cols))


def run_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_spend(_purchases(spark, base_dir, ["customer_id", "amount"]))


def run_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers(_purchases(spark, base_dir, ["customer_id", "amount"]))


def run_customer_spend_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_spend_rank(_purchases(spark, base_dir, ["customer_id", "amount"]))


def run_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_revenue(_purchases(spark, base_dir))


def run_customer_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_order_stats(_purchases(spark, base_dir, ["customer_id", "amount"]))


def run_refunds_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return refunds_by_customer(_purchases(spark, base_dir, ["customer_id", "amount"]))


def run_purchase_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_validation(_purchases(spark, base_dir))


def run_spend_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return spend_quantiles_approx(_purchases(spark, base_dir, ["customer_id", "amount"]))


def run_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_segments(_purchases(spark, base_dir, ["customer_id", "amount"]))


_CENTS_SQL = "CAST(amount AS DECIMAL(18,2))"

CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, CAST(SUM({_CENTS_SQL}) AS DECIMAL(18,2)) AS total
FROM purchases GROUP BY customer_id ORDER BY total NULLS FIRST, customer_id
"""

TOP_CUSTOMERS_SQL = f"""
WITH t AS (SELECT customer_id, CAST(SUM({_CENTS_SQL}) AS DECIMAL(18,2)) AS total
           FROM purchases GROUP BY customer_id HAVING total IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id, total
FROM t ORDER BY total DESC, customer_id LIMIT 10
"""

CUSTOMER_SPEND_RANK_SQL = f"""
WITH t AS (SELECT customer_id, CAST(SUM({_CENTS_SQL}) AS DECIMAL(18,2)) AS total
           FROM purchases GROUP BY customer_id HAVING total IS NOT NULL)
SELECT customer_id, total, CAST(DENSE_RANK() OVER (ORDER BY total DESC) AS INTEGER) AS spend_rank FROM t
"""

PRODUCT_REVENUE_SQL = f"""
SELECT item_id, COUNT(*)::BIGINT AS n, CAST(SUM({_CENTS_SQL}) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT customer_id)::BIGINT AS buyers
FROM purchases GROUP BY item_id
"""

CUSTOMER_ORDER_STATS_SQL = f"""
SELECT customer_id, COUNT(*)::BIGINT AS n_orders, COUNT(amount)::BIGINT AS n_amounts,
       MIN({_CENTS_SQL}) AS min_amount, MAX({_CENTS_SQL}) AS max_amount,
       CAST(SUM({_CENTS_SQL}) AS DOUBLE) / COUNT(amount) AS mean_amount
FROM purchases GROUP BY customer_id
"""

REFUNDS_BY_CUSTOMER_SQL = f"""
SELECT customer_id, COUNT(*)::BIGINT AS n_refunds, CAST(-SUM({_CENTS_SQL}) AS DECIMAL(18,2)) AS refunded
FROM purchases WHERE {_CENTS_SQL} < 0 GROUP BY customer_id
"""

PURCHASE_VALIDATION_SQL = """
SELECT customer_id, item_id, amount,
       CASE WHEN amount IS NULL THEN 'null_amount' ELSE 'sub_cent' END AS reason
FROM purchases
WHERE amount IS NULL OR abs(amount * 100.0 - round(amount * 100.0)) > 0.000001
"""
