"""Reports answered as SQL text over named views of the loaded tables."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from shopwise.sources.tables import read_table

REPORTS = ("payment_report", "country_report")


def report_sql(name: str) -> str:
    return resources.files("shopwise.plans").joinpath(f"sql/{name}.sql").read_text()


def register_views(spark: SparkSession, data_dir: str, names=("purchases", "users")) -> None:
    """Register raw tables as temporary views under their own names."""
    for n in names:
        read_table(spark, data_dir, n).createOrReplaceTempView(n)


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and country revenue reports from SQL text, as one table."""
    register_views(spark, data_dir)
    parts = [spark.sql(report_sql(n)) for n in REPORTS]
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) used by the tests.
SQL_REPORTS_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
u AS (SELECT DISTINCT user_id, upper(trim(geo_data.country)) AS country FROM users)
SELECT 'payment' AS report, lower(regexp_replace(payment_method, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS group_value, COUNT(*) AS orders,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DOUBLE) / COUNT(*) AS amount
FROM o GROUP BY 2
UNION ALL
SELECT 'country', u.country, COUNT(*), CAST(SUM(CAST(o.total AS DECIMAL(18,2))) AS DOUBLE)
FROM o JOIN u ON o.user_id = u.user_id GROUP BY 2
"""
