"""Clickstream: the raw hit feed and assembled sessions.

The hit feed repeats some hits (same ``hit_id``, identical rows) and delivers
some late; hits are de-duplicated by id and ordered by event time ``ts`` then
``hit_id``; arrival time plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwise.functions.dates import iso_weekday, micros_between, whole_seconds_between
from shopwise.functions.money import cents
from shopwise.operators.dimensions import category_names

CHECKOUT_PAGES = ("checkout", "confirmation")


def _hit_order():
    return F.struct("ts", "hit_id")


def assemble_sessions(page_hits: DataFrame) -> DataFrame:
    """One session record per session id from its hits: first user, start, end,
    whole-second duration, page count, distinct products seen on detail pages,
    entry and exit page, units added to the cart, and the ordered list of pages.
    One shuffle by session serves the copy removal and the assembly."""
    page = ["ts", "hit_id", "page_type", "product_id", "category_id", "cart_quantity", "price"]
    hits = page_hits.select("session_id", "user_id", *page).repartition("session_id").distinct()
    order = _hit_order()
    detail = F.when(F.col("page_type") == "product_detail", F.col("product_id"))
    s = hits.groupBy("session_id").agg(
        F.min_by("user_id", order).alias("user_id"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.count("*").alias("page_count"),
        F.size(F.collect_set(detail)).cast("long").alias("product_views"),
        F.min_by("page_type", order).alias("entry_page"),
        F.max_by("page_type", order).alias("exit_page"),
        F.coalesce(F.sum("cart_quantity"), F.lit(0)).cast("long").alias("cart_units"),
        F.array_sort(F.collect_list(F.struct(*page))).alias("pages"))
    return s.select("session_id", "user_id", "start_time", "end_time",
                    whole_seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
                    "page_count", "product_views", "entry_page", "exit_page", "cart_units", "pages")


def page_dwell(page_hits: DataFrame) -> DataFrame:
    """Microseconds from each hit to the next hit of its session (null for the
    last hit).  The next hit is found per (session, hour) with the hour's
    first hit carried back, so even a very long session spreads over tasks."""
    from shopwise.operators.ordered import previous_in_key
    hits = page_hits.select("hit_id", "session_id", "page_type", "ts")
    nxt = previous_in_key(hits, "session_id", ["ts", "hit_id"], ["ts"], ts="ts", unit="hour",
                          prefix="next_", reverse=True, distinct=True)
    return nxt.select("hit_id", "session_id", "page_type",
                      micros_between(F.col("ts"), F.col("next_ts")).alias("dwell_us"))


def build_carts(page_hits: DataFrame) -> DataFrame:
    """Cart per session rebuilt from add-to-cart hits: units per product, the
    price of the earliest add, and the number of adds."""
    adds = (page_hits.where(F.col("product_id").isNotNull() & F.col("cart_quantity").isNotNull())
            .select("hit_id", "session_id", "product_id", "ts", "cart_quantity", "price").distinct())
    return (adds.groupBy("session_id", "product_id")
            .agg(F.sum("cart_quantity").cast("long").alias("quantity"),
                 cents(F.min_by("price", _hit_order())).alias("price"),
                 F.count("*").alias("adds"))
            .where(F.col("quantity") > 0))


def _page_types(col="page_views"):
    """The page types of a session in stored order; selecting the nested field
    lets the Parquet reader skip the other page-view fields."""
    return F.col(f"{col}.page_type")


def has_page(types, *names):
    return F.exists(types, lambda t: t.isin(*names))


def _session_column(name: str):
    types = _page_types()
    exprs = {
        "device_type": F.col("device_profile.type"),
        "os": F.col("device_profile.os"),
        "browser": F.col("device_profile.browser"),
        "viewed": has_page(types, "product_detail"),
        "carted": F.size("cart_contents") > 0,
        "checkout": has_page(types, *CHECKOUT_PAGES),
        "converted": F.col("conversion_status") == "converted",
    }
    return exprs[name].alias(name) if name in exprs else F.col(name)


def session_flags(sessions: DataFrame, *columns: str) -> DataFrame:
    """Distinct sessions reduced to the requested flat columns and funnel
    flags (viewed, carted, checkout, converted); only the raw columns those
    need are read."""
    wanted = ["session_id"] + [c for c in columns if c != "session_id"]
    return sessions.select(*[_session_column(c) for c in wanted]).distinct()


def _count_true(c):
    return F.count_if(F.coalesce(F.col(c), F.lit(False))).cast("long")


def funnel_by_referrer(sessions: DataFrame) -> DataFrame:
    """Sessions reaching each funnel stage per traffic source."""
    s = session_flags(sessions, "referrer", "viewed", "carted", "checkout", "converted")
    return (s.groupBy("referrer")
            .agg(F.count("*").alias("sessions"), _count_true("viewed").alias("viewed"),
                 _count_true("carted").alias("carted"), _count_true("checkout").alias("checkout"),
                 _count_true("converted").alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("sessions")))


def conversion_by_device(sessions: DataFrame) -> DataFrame:
    """Sessions, mean duration and conversion per device type, OS and browser."""
    s = session_flags(sessions, "device_type", "os", "browser", "duration_seconds", "converted")
    return (s.groupBy("device_type", "os", "browser")
            .agg(F.count("*").alias("sessions"),
                 F.avg(F.col("duration_seconds").cast("double")).alias("avg_duration"),
                 _count_true("converted").alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("sessions")))


def hourly_traffic(sessions: DataFrame) -> DataFrame:
    """Sessions, mean duration and conversions by weekday (1 = Monday) and hour."""
    s = session_flags(sessions, "start_time", "duration_seconds", "converted")
    return (s.groupBy(iso_weekday(F.col("start_time")).alias("weekday"),
                      F.hour("start_time").cast("int").alias("hour"))
            .agg(F.count("*").alias("sessions"),
                 F.avg(F.col("duration_seconds").cast("double")).alias("avg_duration"),
                 _count_true("converted").alias("converted")))


def daily_active_users(sessions: DataFrame) -> DataFrame:
    """Sessions, distinct signed-in users, guest sessions and conversions per day."""
    s = session_flags(sessions, "user_id", "start_time", "converted")
    return (s.groupBy(F.to_date("start_time").alias("day"))
            .agg(F.count("*").alias("sessions"),
                 F.count_distinct("user_id").alias("active_users"),
                 F.count_if(F.col("user_id").isNull()).cast("long").alias("guest_sessions"),
                 _count_true("converted").alias("converted")))


def category_page_views(sessions: DataFrame, categories: DataFrame) -> DataFrame:
    """Detail and listing page views, distinct sessions and seconds viewed per
    category."""
    fields = ["category_id", "page_type", "view_duration"]
    lists = sessions.select("session_id", *[F.col(f"page_views.{f}").alias(f) for f in fields]).distinct()
    pages = lists.select("session_id", F.inline(F.arrays_zip(*fields))).where(F.col("category_id").isNotNull())
    per_cat = pages.groupBy("category_id").agg(
        F.count_if(F.col("page_type") == "product_detail").cast("long").alias("detail_views"),
        F.count_if(F.col("page_type") == "category_listing").cast("long").alias("listing_views"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("view_duration").cast("long").alias("view_seconds"))
    return (per_cat.join(category_names(categories), "category_id", "left")
            .select("category_id", "category_name", "detail_views", "listing_views",
                    "sessions", "view_seconds"))


def transition_edges(sessions: DataFrame) -> DataFrame:
    """One row per page-to-page step of each distinct session, with ``entry``
    before the first page and ``exit`` after the last.  A session without pages has none."""
    seqs = sessions.where(F.size("page_views") > 0).select("session_id", F.col("page_views.page_type").alias("types")).distinct()
    paths = seqs.select(F.concat(F.array(F.lit("entry")), F.col("types"), F.array(F.lit("exit"))).alias("p"))
    n = F.size("p")
    steps = F.arrays_zip(F.slice("p", 1, n - 1).alias("from_page"), F.slice("p", 2, n - 1).alias("to_page"))
    return paths.select(F.inline(steps))


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Transitions between page types and each one's share of the transitions
    leaving its page."""
    counts = transition_edges(sessions).groupBy("from_page", "to_page").agg(
        F.count("*").alias("transitions"))
    w = Window.partitionBy("from_page")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(w))


def derive_conversion_status(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Outcome recomputed from the cart, checkout pages and linked orders, next
    to the recorded one."""
    s = session_flags(sessions, "carted", "checkout", "conversion_status")
    linked = (purchases.where(F.col("session_id").isNotNull()).select("session_id").distinct()
              .withColumn("_linked", F.lit(True)))
    j = s.join(linked, "session_id", "left")
    derived = (F.when(F.col("carted") & F.col("checkout") & F.col("_linked").isNotNull(), "converted")
               .when(F.col("carted"), "abandoned").otherwise("browsed"))
    return j.select("session_id", F.col("conversion_status").alias("recorded_status"),
                    derived.alias("derived_status")).withColumn(
        "agrees", F.coalesce(F.col("recorded_status") == F.col("derived_status"), F.lit(False)))


def cart_to_order_lines(sessions: DataFrame) -> DataFrame:
    """Order lines implied by converted sessions' carts, timed at session end."""
    entries = (sessions.where(F.col("conversion_status") == "converted")
               .select("session_id", "user_id", "end_time",
                       F.explode("cart_contents").alias("product_id", "line"))
               .select("session_id", "product_id", "user_id",
                       F.col("line.quantity").alias("quantity"),
                       cents("line.price").alias("unit_price"),
                       F.col("end_time").alias("line_time"))
               .distinct()
               .where(F.col("quantity") > 0))
    return entries.select("session_id", "product_id", "user_id", "quantity", "unit_price",
                          (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"))
                          .cast("decimal(18,2)").alias("subtotal"), "line_time")


def session_summary(sessions: DataFrame) -> DataFrame:
    """Flat summary of every distinct session, guests included."""
    cart_units = F.aggregate(F.map_values("cart_contents"), F.lit(0).cast("long"),
                             lambda acc, v: acc + F.coalesce(v["quantity"].cast("long"), F.lit(0)))
    return sessions.select(
        "session_id", "user_id", "start_time", "duration_seconds", "conversion_status",
        "referrer",
        F.col("device_profile.type").alias("device_type"),
        F.col("device_profile.os").alias("os"),
        F.col("device_profile.browser").alias("browser"),
        F.col("geo_data.country").alias("country"),
        F.size("viewed_products").cast("int").alias("viewed_count"),
        F.size("page_views").cast("int").alias("page_count"),
        cart_units.alias("cart_units"),
    ).distinct()


def user_activity_profile(users: DataFrame, sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per known user: sessions, converted sessions, orders, spend after
    discount and the last time they were seen.  Both sides are rolled up per
    user before the join."""
    from shopwise.functions.money import money_sum
    from shopwise.operators.orders import distinct_orders
    s = (session_flags(sessions, "user_id", "end_time", "converted").where(F.col("user_id").isNotNull())
         .groupBy("user_id").agg(F.count("*").alias("sessions"),
                                 _count_true("converted").alias("converted_sessions"),
                                 F.max("end_time").alias("_last_session")))
    o = (distinct_orders(purchases, "user_id", "timestamp", "total").groupBy("user_id")
         .agg(F.count("*").alias("orders"), money_sum(cents("total")).alias("spent"),
              F.max("timestamp").alias("_last_order")))
    u = users.select("user_id").distinct()
    j = u.join(s, "user_id", "left").join(o, "user_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "user_id", F.coalesce("sessions", zero).alias("sessions"),
        F.coalesce("converted_sessions", zero).alias("converted_sessions"),
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce("spent", F.lit(0).cast("decimal(18,2)")).alias("spent"),
        F.greatest("_last_session", "_last_order").alias("last_seen"))


VISIT_GAP_SECONDS = 30 * 60


def visit_pieces(hits: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Signed-in users' hits folded into pieces of visits.

    Hits of one user in one time slot as long as the gap always belong together, so a user has
    at most one piece a slot, however many hits, and Spark folds them before it shuffles."""
    return (hits.where(F.col("user_id").isNotNull())
            .groupBy("user_id", F.window("ts", f"{gap_seconds} seconds").start.alias("_slot"))
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"),
                 F.count("*").alias("hits"), F.collect_set("session_id").alias("session_ids"))
            .drop("_slot"))


def merge_visits(pieces: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Join pieces of visits, or whole visits, no more than ``gap_seconds`` apart into one visit;
    a gap of exactly ``gap_seconds`` continues it."""
    in_time = (Window.partitionBy("user_id").orderBy("visit_start", "visit_end"))
    ended = F.max("visit_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = ended.isNull() | (micros_between(ended, F.col("visit_start")) > gap_seconds * 1_000_000)
    return (pieces.withColumn("_new", apart.cast("int"))
            .withColumn("_visit", F.sum("_new").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "_visit")
            .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                 F.sum("hits").cast("long").alias("hits"),
                 F.array_distinct(F.flatten(F.collect_list("session_ids"))).alias("session_ids"))
            .drop("_visit"))


def visit_summary(visits: DataFrame) -> DataFrame:
    """Visits with the number of their sessions in place of the ids."""
    return visits.select("user_id", "visit_start", "visit_end", "hits",
                         F.size("session_ids").cast("long").alias("sessions"))


def session_attribution(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Orders, revenue after discount, ordering sessions and buyers per traffic
    source and entry page of the session each order came from.  Orders placed
    outside a session, or naming an unknown session, are not attributed.
    Orders are rolled up per session and buyer before the join."""
    from shopwise.functions.money import money_sum
    from shopwise.operators.orders import distinct_orders
    per_session = (distinct_orders(purchases, "session_id", "user_id", "total")
                   .where(F.col("session_id").isNotNull())
                   .groupBy("session_id", "user_id")
                   .agg(F.count("*").alias("orders"), F.sum(cents("total")).alias("net")))
    origin = sessions.select("session_id", "referrer",
                             F.try_element_at("page_views", F.lit(1))["page_type"].alias("entry_page")
                             ).distinct()
    return (per_session.join(origin, "session_id")
            .groupBy("referrer", "entry_page")
            .agg(F.sum("orders").cast("long").alias("orders"), money_sum("net").alias("net"),
                 F.count_distinct("session_id").alias("sessions"), F.count_distinct("user_id").alias("buyers")))


def light_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions without their three collection columns (viewed products, page
    views, cart); the structs stay.  Reading only these columns skips most of
    the bytes of the table."""
    return sessions.drop("viewed_products", "page_views", "cart_contents")
