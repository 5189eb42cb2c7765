"""Catalogue dimensions: distinct products, users and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_categories(products: DataFrame) -> DataFrame:
    """Distinct (product_id, category_id)."""
    return products.select("product_id", "category_id").distinct()


def category_names(categories: DataFrame) -> DataFrame:
    """Distinct (category_id, category_name)."""
    return categories.select("category_id", F.col("name").alias("category_name")).distinct()


def user_countries(users: DataFrame) -> DataFrame:
    """Distinct users with their country trimmed and upper-cased (null when the
    user has no geography or no country)."""
    return users.select(
        "user_id", F.upper(F.trim(F.col("geo_data.country"))).alias("country")).distinct()


def user_registrations(users: DataFrame) -> DataFrame:
    return users.select("user_id", "registration_date").distinct()
