"""Order lines and products: line amounts, top-N per order, product enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def line_amount(df: DataFrame, price: str = "price", quantity: str = "quantity") -> DataFrame:
    """Add ``amount = price * quantity`` as an exact decimal."""
    return df.withColumn("amount", F.col(price) * F.col(quantity))


def usable_lines(df: DataFrame, required: Sequence[str] = ("order_id", "product", "price", "quantity")
                 ) -> DataFrame:
    """Order lines that can be ranked: no null key, product, price or quantity."""
    cond = None
    for c in required:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond)


def top_n_per_group(df: DataFrame, key: str, order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key in ``order``, numbered 1..n.

    Spark applies the per-group limit before the shuffle as well as after
    it, so a key with very many rows still ships at most ``n`` rows from
    each map task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_n_per_order(lines: DataFrame, n: int = 2) -> DataFrame:
    """Per order, the ``n`` most valuable lines: amount descending, then every other column."""
    priced = line_amount(usable_lines(lines))
    order = [F.col("amount").desc(), F.col("product").asc(), F.col("user_id").asc(),
             F.col("price").asc(), F.col("quantity").asc()]
    ranked = top_n_per_group(priced, "order_id", order, n)
    return ranked.select("order_id", F.col("rank").cast("int"), "user_id", "product", "price",
                         "quantity", "amount")


def current_rows(dim: DataFrame, key: str, version: str, cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the highest ``version``.

    A grouped ``max_by`` combines on the map side, so repeated keys never
    multiply rows and no key is buffered whole.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version))
    return dim.groupBy(key).agg(latest.alias("_cur")).select(key, *[F.col(f"_cur.{c}").alias(c) for c in cols])


def enrich_orders(orders: DataFrame, products: DataFrame, key: str = "product_id",
                  defaults: dict[str, object] | None = None,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join each order to its product; an order with no match gets ``defaults``.

    The product side is one row per key.  It is broadcast when proven small;
    otherwise the join shuffles and adaptive execution splits hot product
    keys.  A matched product keeps its own nulls: defaults apply only to
    orders without a match.
    """
    defaults = defaults or {}
    dim_cols = [c for c in products.columns if c != key]
    dim = products.withColumn("_matched", F.lit(True))
    joined = orders.join(broadcast_if_small(dim, broadcast_rows), key, "left")
    out = []
    for c in orders.columns:
        out.append(F.col(c))
    for c in dim_cols:
        if c in defaults:
            out.append(F.when(F.col("_matched"), F.col(c)).otherwise(
                F.lit(defaults[c]).cast(products.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
