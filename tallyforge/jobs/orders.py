"""Joins and unions over customer, supplier and order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.joins import skew_join
from tallyforge.operators.sets import union_all
from tallyforge.sources.tables import read_table


def orders_right_join_customers(
    spark: SparkSession, data_dir: str, priority: str = "1-URGENT"
) -> DataFrame:
    """Right join orders of the given priority to customers; a customer with no matching orders appears once."""
    orders = (
        read_table(spark, data_dir, "orders")
        .filter(F.col("o_orderpriority") == priority)
        .select(
            F.col("o_custkey").alias("custkey"),
            "o_orderkey",
            "o_orderdate",
            "o_totalprice",
        )
    )
    customers = read_table(spark, data_dir, "customer").selectExpr(
        "c_custkey AS custkey", "c_name", "c_mktsegment"
    )
    joined = skew_join(orders, customers, ["custkey"], "right", unique="right")
    return joined.select(*customers.columns, *orders.columns[1:])


def lineitem_inner_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join line items to orders to add the customer key and order date, dropping unmatched rows."""
    line_items = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS orderkey", "l_linenumber", "l_partkey", "l_extendedprice"
    )
    orders = read_table(spark, data_dir, "orders").selectExpr(
        "o_orderkey AS orderkey", "o_custkey", "o_orderdate"
    )
    # Spark's adaptive query execution handles skew automatically for an inner join of two scans.
    return line_items.join(orders, "orderkey")


def balances_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union customer, supplier and credit account balances, tagging each row with its source."""
    balances_by_source = {
        "customer": read_table(spark, data_dir, "customer").select(
            "c_custkey", "c_acctbal"
        ),
        "supplier": read_table(spark, data_dir, "supplier").select(
            "s_suppkey", "s_acctbal"
        ),
        "credit": read_table(spark, data_dir, "credit_accounts").select(
            "account_id", "account_balance"
        ),
    }
    balances = union_all(
        df.select(F.lit(source), "*") for source, df in balances_by_source.items()
    )
    return balances.toDF("origin", "holder_id", "balance")
