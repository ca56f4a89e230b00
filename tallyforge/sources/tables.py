"""Parquet input tables and their explicit schemas.

An explicit schema avoids a pass over the file footers, and lets the same table be read as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASE_FEATURES = [f"feature_{index}" for index in range(1, 11)]

SCHEMAS = {
    "advertising_lines": "line_id bigint, file_name string, line_text string",
    "credit_accounts": (
        "account_id bigint, sex string, age_years int, age_class string, occupation string, "
        "no_of_dependents int, duration_months int, account_balance double, credit_amount double"
    ),
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "emails": "email_id bigint, sent_at timestamp_ntz, folder string, body string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "games": (
        "game_id bigint, played_on date, home_team_name string, away_team_name string, "
        "home_final_runs int, away_final_runs int"
    ),
    "installs": "user_id bigint, app_id string, installed_at timestamp_ntz, marketplace string, star_rating int",
    "labelled_cases": (
        f"case_id bigint, {', '.join(f'{name} double' for name in CASE_FEATURES)}, "
        "screen_score double, target_class int"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "logins": (
        "user_id bigint, activity_date date, first_login date, event_flag int, session_count int, "
        "minutes_active double, spend double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "point_lines": "line_id bigint, line_text string",
    "prices": (
        "quote_id bigint, ticker string, exchange_code string, trade_year int, trade_date date, "
        "trade_period int, price double, trade_vol int, event_flag int, received_at timestamp_ntz"
    ),
    "recalls": (
        "entry_id bigint, recall_number string, report_date timestamp_ntz, product_type string, "
        "product_description string, address_1 string, city string, postal_code string, "
        "country string, received_at timestamp_ntz"
    ),
    "ship_tracks": (
        "report_id bigint, ship_name string, timestamplast timestamp_ntz, longitude double, "
        "recent_longitudes array<double>"
    ),
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "zip_records": "record_id bigint, payload string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
