"""Predictive jobs: session conversion and product demand.

Both build their features with DataFrame operations and train or fit with
distributed Spark code, so they grow with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwise.operators.clickstream import CHECKOUT_PAGES
from shopwise.operators.ordered import running_total

CATEGORICAL = ["device_type", "referrer"]
NUMERIC = ["page_count", "product_pages", "has_checkout", "cart_lines", "cart_units", "cart_value",
           "duration_seconds", "prior_sessions", "prior_conversions", "prior_orders",
           "days_since_registration"]


def session_features(sessions: DataFrame, purchases: DataFrame, users: DataFrame) -> DataFrame:
    """One row per distinct session: what it did (pages, cart), where it came
    from (device, referrer) and the user's history before it started (earlier
    sessions, conversions and orders, account age).  ``label`` is 1 when the
    session was recorded as converted."""
    types = F.col("page_views.page_type")
    cart = F.map_values("cart_contents")
    s = sessions.select(
        "session_id", "user_id", "start_time", "duration_seconds",
        F.coalesce(F.col("device_profile.type"), F.lit("unknown")).alias("device_type"),
        F.coalesce("referrer", F.lit("unknown")).alias("referrer"),
        F.size("page_views").alias("page_count"),
        F.size(F.filter(types, lambda t: t == "product_detail")).alias("product_pages"),
        F.exists(types, lambda t: t.isin(*CHECKOUT_PAGES)).cast("int").alias("has_checkout"),
        F.size("cart_contents").alias("cart_lines"),
        F.aggregate(cart, F.lit(0).cast("long"),
                    lambda a, v: a + F.coalesce(v["quantity"].cast("long"), F.lit(0))).alias("cart_units"),
        F.aggregate(cart, F.lit(0.0),
                    lambda a, v: a + F.coalesce(v["quantity"] * v["price"], F.lit(0.0))).alias("cart_value"),
        (F.col("conversion_status") == "converted").cast("int").alias("label"),
    ).distinct()
    signed = s.where(F.col("user_id").isNotNull())
    # earlier sessions and conversions of the same user, skew-safe running counts
    hist = signed.select("session_id", "user_id", "start_time", "label", F.lit(1).alias("one"))
    hist = running_total(hist, "user_id", ["start_time", "session_id"], "one", ts="start_time",
                         out="_n")
    hist = running_total(hist, "user_id", ["start_time", "session_id"], "label", ts="start_time",
                         out="_c")
    hist = hist.select("session_id", (F.col("_n") - 1).alias("prior_sessions"),
                       (F.col("_c") - F.col("label")).alias("prior_conversions"))
    # orders placed on days before the session's day: one event stream per user
    # of order days (weight = orders) and session days (weight 0, sorted first
    # within a day), summed with the bucketed running total
    orders = purchases.select("transaction_id", "user_id", "timestamp").distinct()
    order_days = (orders.groupBy("user_id", F.to_date("timestamp").alias("day"))
                  .agg(F.count("*").alias("w"))
                  .select("user_id", F.col("day").cast("timestamp_ntz").alias("_t"), F.lit(1).alias("_kind"),
                          F.lit(None).cast("string").alias("session_id"), "w"))
    session_days = signed.select("user_id", F.to_date("start_time").cast("timestamp_ntz").alias("_t"),
                                 F.lit(0).alias("_kind"), "session_id", F.lit(0).cast("long").alias("w"))
    events = running_total(order_days.unionByName(session_days), "user_id",
                           ["_t", "_kind", "session_id"], "w", ts="_t", out="prior_orders")
    j = events.where(F.col("_kind") == 0).select("session_id", "prior_orders")
    regs = users.select("user_id", "registration_date").distinct()
    feats = (s.join(hist, "session_id", "left").join(j, "session_id", "left")
             .join(regs, "user_id", "left")
             .withColumn("days_since_registration",
                         F.coalesce(F.datediff(F.to_date("start_time"), F.to_date("registration_date")),
                                    F.lit(-1)))
             .drop("registration_date"))
    for c in ["prior_sessions", "prior_conversions", "prior_orders"]:
        feats = feats.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    return feats.select("session_id", *CATEGORICAL, *NUMERIC, "label")


def held_out(key: str, test_pct: int = 20) -> F.Column:
    """Deterministic split: a row is held out when the hash of its key falls in
    the last ``test_pct`` percent."""
    return F.pmod(F.xxhash64(key), F.lit(100)) >= 100 - test_pct


def train_conversion_model(features: DataFrame):
    """Logistic regression on one-hot categories and scaled numbers."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    stages = [StringIndexer(inputCol=c, outputCol=c + "_idx", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[c + "_idx" for c in CATEGORICAL],
                                outputCols=[c + "_vec" for c in CATEGORICAL]))
    stages.append(VectorAssembler(inputCols=NUMERIC, outputCol="num"))
    stages.append(StandardScaler(inputCol="num", outputCol="num_scaled"))
    stages.append(VectorAssembler(inputCols=["num_scaled"] + [c + "_vec" for c in CATEGORICAL],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    return Pipeline(stages=stages).fit(features)


def session_conversion_model(features: DataFrame, test_pct: int = 20) -> DataFrame:
    """Train on the sessions outside the held-out split and score the held-out
    ones: session_id, converted (actual), p_convert and predicted.  ``features`` are read once
    for every fitting stage, so they should be stored (see ``session_features``)."""
    from pyspark.ml.functions import vector_to_array
    feats = features.withColumn("_test", held_out("session_id", test_pct))
    model = train_conversion_model(feats.where(~F.col("_test")))
    scored = model.transform(feats.where(F.col("_test")))
    return scored.select("session_id", F.col("label").alias("converted"),
                         vector_to_array("probability")[1].alias("p_convert"),
                         F.col("prediction").cast("int").alias("predicted"))


# ---------------------------------------------------------------- demand

def daily_units(purchases: DataFrame) -> DataFrame:
    """Units sold per product and day over distinct orders."""
    from shopwise.operators.orders import order_lines
    return (order_lines(purchases).groupBy("product_id", F.to_date("order_time").alias("day"))
            .agg(F.sum("quantity").cast("long").alias("units")))


def demand_forecast(daily: DataFrame, origin=None, window_days: int = 28, horizon: int = 7) -> DataFrame:
    """Forecast each product's units for the ``horizon`` days after ``origin``
    (default: the last day with any sale).

    Level = the product's mean daily units over the last ``window_days`` days
    (days without sales count as zero).  It is scaled by a day-of-week factor
    measured over all products in the same window (seven numbers), so the
    forecast keeps the weekly pattern.  Every product sold up to ``origin`` has
    a forecast; it is zero without sales in the window.
    """
    if origin is None:
        origin_col = F.lit(daily.agg(F.max("day")).first()[0])
    else:
        origin_col = F.lit(origin).cast("date")
    recent = daily.where((F.col("day") > F.date_sub(origin_col, window_days)) & (F.col("day") <= origin_col))
    in_window = F.when(F.col("day") > F.date_sub(origin_col, window_days), F.col("units")).otherwise(0)
    level = (daily.where(F.col("day") <= origin_col).groupBy("product_id")
             .agg((F.sum(in_window) / F.lit(window_days)).alias("level")))
    per_weekday = (recent.groupBy(F.dayofweek("day").alias("dow")).agg(F.sum("units").alias("u"))
                   .withColumn("factor", F.col("u") * 7 / F.sum("u").over(Window.partitionBy())))
    days = level.select("product_id", "level", F.explode(F.sequence(
        F.date_add(origin_col, 1), F.date_add(origin_col, horizon))).alias("forecast_date"))
    return (days.join(F.broadcast(per_weekday.select("dow", "factor")),
                      F.dayofweek("forecast_date") == F.col("dow"), "left")
            .select("product_id", "forecast_date",
                    (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast_units"),
                    F.col("level").alias("level_units")))


def product_demand_forecast(purchases: DataFrame, window_days: int = 28, horizon: int = 7) -> DataFrame:
    """Units forecast per product for the week after the last day with sales
    (see ``demand_forecast``)."""
    return demand_forecast(daily_units(purchases), None, window_days, horizon)
