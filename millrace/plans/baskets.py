"""Market-basket job: products that are ordered together."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.runtime import materialize, read_table


def basket_rules(spark: SparkSession, tables_dir: str, least_support: str = "0.001") -> DataFrame:
    """How strongly one product of an order points to another, for all frequent pairs.

    Returns ``product_a, product_b, orders_both, confidence, lift`` for pairs
    found in at least ``least_support`` of all orders.  A product that is
    rarer than that by itself cannot be in such a pair, so its rows are left
    out before baskets are paired with themselves; few products remain,
    however many there are.
    """
    lines = read_table(spark, tables_dir, "basket_lines").where("order_id IS NOT NULL AND product IS NOT NULL")
    items = materialize(lines.select("order_id", "product").distinct(), "basket_items")
    total = items.select("order_id").distinct().count()
    least = max(1, math.ceil(Decimal(least_support) * total))
    frequent = materialize(items.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= least), "basket_products")
    kept = materialize(items.join(frequent.select("product"), "product", "left_semi"), "basket_kept")

    a = kept.select("order_id", F.col("product").alias("a"))
    b = kept.select("order_id", F.col("product").alias("b"))
    pairs = (a.join(b, "order_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_both"))
             .where(F.col("orders_both") >= least))
    counted = (pairs.join(frequent.select(F.col("product").alias("a"), F.col("orders").alias("orders_a")), "a")
               .join(frequent.select(F.col("product").alias("b"), F.col("orders").alias("orders_b")), "b"))
    lift = F.col("orders_both") * F.lit(float(total)) / (F.col("orders_a").cast("double") * F.col("orders_b"))

    def rule(x: str, y: str):
        return F.struct(F.col(x).alias("product_a"), F.col(y).alias("product_b"), "orders_both",
                        (F.col("orders_both") / F.col(f"orders_{x}")).alias("confidence"), lift.alias("lift"))

    return counted.select(F.inline(F.array(rule("a", "b"), rule("b", "a"))))


# Reference SQL (DuckDB).
BASKET_RULES_SQL = """WITH
i AS (SELECT DISTINCT order_id, product FROM basket_lines WHERE order_id IS NOT NULL AND product IS NOT NULL),
t AS (SELECT count(DISTINCT order_id) AS total FROM i),
n AS (SELECT product, count(*) AS orders FROM i GROUP BY product),
p AS (SELECT x.product AS a, y.product AS b, count(*) AS orders_both
      FROM i x JOIN i y ON x.order_id = y.order_id AND x.product <> y.product GROUP BY ALL)
SELECT a AS product_a, b AS product_b, orders_both, orders_both / na.orders AS confidence,
       (orders_both / na.orders) / (nb.orders / total) AS lift
FROM p JOIN n na ON na.product = a JOIN n nb ON nb.product = b, t WHERE orders_both * 1000 >= total"""
