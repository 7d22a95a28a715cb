"""Order jobs: top-N lines per order, and attaching product data to orders.

``basket_lines`` holds order lines (order, user, product, unit price,
quantity).  ``shop_orders`` holds orders keyed by ``order_id`` whose repeats
are copies; ``product_catalog`` is the product export, where the row with the
highest ``row_no`` of a product id is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators.orders import current_rows, enrich_orders, top_n_per_order
from millrace.operators.common import drop_copies
from millrace.runtime import materialize, read_table, scratch_dir
from millrace.sinks.files import NULL_TEXT, write_clustered, write_records
from millrace.sources.files import scan_by_filename

TOP_N_COLUMNS = ["order_id", "rank", "user_id", "product", "price", "quantity", "amount"]
JOB_TOP_N = 2  # lines per order the top-N jobs keep
CLUSTER_FILES = 2  # output files of the clustered top-N job


def order_top_n(spark: SparkSession, tables_dir: str, n: int = JOB_TOP_N) -> DataFrame:
    """Whole top-N job: the ``n`` most valuable lines of every order."""
    return top_n_per_order(read_table(spark, tables_dir, "basket_lines"), n)


def order_top_n_clustered(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          files: int = CLUSTER_FILES) -> DataFrame:
    """Top two lines per order, written so each order's lines share one file.

    Files are sorted by order id, then amount descending, then rank; the
    rows returned are those written.
    """
    out_dir = out_dir or scratch_dir(spark, "order_top_n_clustered")
    top = materialize(order_top_n(spark, tables_dir, 2))
    write_clustered(top, out_dir, "order_id", [F.col("amount").desc(), F.col("rank")], files,
                    TOP_N_COLUMNS, ",")
    return top


ORDER_COLUMNS = ["order_id", "order_date", "product_id", "amount"]
PRODUCT_COLUMNS = ["product_id", "name", "category_id", "price", "row_no"]

# Defaults an order without a product match gets.
UNMATCHED_DEFAULTS = {"category_id": 0, "price": 0.0}

ORDER_TEXT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("order_date", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("amount", T.IntegerType()),
])
PRODUCT_TEXT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("category_id", T.IntegerType()), T.StructField("price", T.FloatType()),
    T.StructField("row_no", T.LongType()),
])


def current_products(products: DataFrame) -> DataFrame:
    """One row per product id: the catalog row with the highest ``row_no``."""
    return current_rows(products, "product_id", "row_no", ["name", "category_id", "price"])


def join_orders_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct order with its current product's name, category and price."""
    distinct_orders = drop_copies(orders, ORDER_COLUMNS)
    return enrich_orders(distinct_orders, current_products(products), "product_id",
                         UNMATCHED_DEFAULTS).select(*ORDER_COLUMNS, "name", "category_id", "price")


def order_product_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-product join over the order and catalog tables."""
    return join_orders_products(read_table(spark, tables_dir, "shop_orders"),
                                read_table(spark, tables_dir, "product_catalog"))


def _positional(lines: DataFrame, schema: T.StructType, sep: str, null_text: str) -> DataFrame:
    fields = F.split(F.col("line"), sep, -1)
    cols = []
    for i, f in enumerate(schema.fields, start=1):
        raw = F.element_at(fields, i)
        raw = F.when(raw != F.lit(null_text), raw)
        cols.append((raw if isinstance(f.dataType, T.StringType) else raw.cast(f.dataType)).alias(f.name))
    return lines.select(*cols)


def order_product_join_from_folder(spark: SparkSession, folder: str, out_dir: str | None = None,
                                   sep: str = ",", line_sep: str = "\n", null_text: str = NULL_TEXT) -> DataFrame:
    """Whole order-product join job over one folder holding both relations.

    Files whose names start with ``order`` are orders, all others products;
    both are comma-separated text.  Writes the joined records as text and
    returns them.  Where names may hold commas or line breaks, or be the word
    ``null``, files need separators and a ``null_text`` that no name has.
    """
    out_dir = out_dir or scratch_dir(spark, "order_product_join")
    order_lines, product_lines = scan_by_filename(spark, folder, "order", line_sep)
    orders = _positional(order_lines, ORDER_TEXT_SCHEMA, sep, null_text)
    products = _positional(product_lines, PRODUCT_TEXT_SCHEMA, sep, null_text)
    joined = materialize(join_orders_products(orders, products))
    write_records(joined, out_dir, joined.columns, sep, null_text=null_text, line_sep=line_sep)
    return joined


def order_product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-side lookup: each distinct order with its current product name, or null."""
    orders = drop_copies(read_table(spark, tables_dir, "shop_orders"), ORDER_COLUMNS)
    names = current_rows(read_table(spark, tables_dir, "product_catalog"), "product_id", "row_no", ["name"])
    return enrich_orders(orders, names, "product_id").select(*ORDER_COLUMNS, "name")


def order_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per product category over the order-product join.

    Per ``order_date`` and ``category_id`` (0 for orders with no product):
    orders, units (sum of ``amount``) and revenue (sum of ``amount`` times
    the current price, exact to four decimals).  The grouped sums combine on
    the map side, so a best-selling category ships one partial row per task.
    """
    joined = order_product_join(spark, tables_dir)
    line_revenue = F.col("price").cast("decimal(12,4)") * F.col("amount")
    return joined.groupBy("order_date", "category_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("amount").cast("bigint").alias("units"),
        F.sum(line_revenue).cast("decimal(38,4)").alias("revenue"))


# Reference SQL (DuckDB).
_RANKED_SQL = """
ranked AS (
  SELECT order_id, user_id, product, price, quantity, price * quantity AS amount,
         row_number() OVER (PARTITION BY order_id ORDER BY price * quantity DESC, product,
                            user_id, price, quantity) AS rank
  FROM basket_lines
  WHERE order_id IS NOT NULL AND product IS NOT NULL AND price IS NOT NULL
    AND quantity IS NOT NULL)"""

ORDER_TOP_N_SQL = f"""WITH {_RANKED_SQL}
SELECT order_id, CAST(rank AS INTEGER) AS rank, user_id, product, price, quantity,
       CAST(amount AS DECIMAL(23,2)) AS amount
FROM ranked WHERE rank <= 2"""

_CURRENT_SQL = """
o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
cur0 AS (SELECT product_id, arg_max({'name': name, 'category_id': category_id, 'price': price},
                                     row_no) AS r
         FROM product_catalog GROUP BY product_id),
cur AS (SELECT product_id, r.name AS name, r.category_id AS category_id, r.price AS price FROM cur0)"""

ORDER_PRODUCT_JOIN_SQL = f"""WITH {_CURRENT_SQL}
SELECT o.order_id, o.order_date, o.product_id, o.amount, cur.name,
       CASE WHEN cur.product_id IS NULL THEN 0 ELSE cur.category_id END AS category_id,
       CASE WHEN cur.product_id IS NULL THEN CAST(0.0 AS FLOAT) ELSE cur.price END AS price
FROM o LEFT JOIN cur ON o.product_id = cur.product_id"""

ORDER_PRODUCT_LOOKUP_SQL = f"""WITH {_CURRENT_SQL}
SELECT o.order_id, o.order_date, o.product_id, o.amount, cur.name
FROM o LEFT JOIN cur ON o.product_id = cur.product_id"""

ORDER_CATEGORY_SALES_SQL = f"""WITH j AS ({ORDER_PRODUCT_JOIN_SQL})
SELECT order_date, category_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(amount) AS BIGINT) AS units,
       CAST(sum(CAST(price AS DECIMAL(12,4)) * amount) AS DECIMAL(38,4)) AS revenue
FROM j GROUP BY order_date, category_id"""
