"""Products that a buyer's purchases suggest, from what all buyers bought together.

The scores are a matrix product: which products each buyer bought, times how often two products
share an order.  Joining the two tables would make a row for every purchase and partner of its
product, and best-sellers have very many of both.  Buyers and suggested products are dealt into
groups instead.  A task takes one group of buyers and one of products, reads the partners of what they
bought from the most frequent on, and hands on only the best few for each buyer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwise.operators.affinity import co_purchase
from shopwise.operators.ordered import numbered
from shopwise.session import new_output_dir

#: Numbers that a task adds up at once.
CELLS = 2_000_000
#: Partners of a product that most buyers need at most; only used to estimate the work.
USUAL_PARTNERS = 100


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(spark, f"recommendations/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def numbered_products(spark: SparkSession, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, number, offered): every product ever ordered, numbered in the order of its id,
    and whether it is active and in stock."""
    ordered = purchases.select(F.explode("items.product_id").alias("product_id")).where("product_id is not null").distinct()
    on_sale = (products.where(F.col("is_active") & (F.col("current_stock") > 0))
               .select("product_id", F.lit(True).alias("offered")).distinct())
    return (numbered(spark, ordered, ["product_id"], name="number").join(on_sale, "product_id", "left")
            .fillna(False, ["offered"]))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all spans, one span after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def best_scores(baskets: pa.Table, partners: pa.Table, k: int) -> pa.Table:
    """(user_id, number, score): up to ``k`` products with the highest scores for each basket.

    ``baskets`` (user_id, numbers) holds what each buyer bought; ``partners`` (number, partner, n) how
    often a product was bought with each partner.  A score is the sum of ``n`` over the basket;
    products of the basket and scores of 0 are left out, equal scores go to the smaller number.

    Partners are read from the most frequent on, and those met get their full scores.  A buyer is done
    when no partner further down can reach the best ``k``; the others read on, in the end everything."""
    number, partner, n = (partners[c].to_numpy() for c in ("number", "partner", "n"))
    order = np.lexsort((partner, -n, number))
    number, partner, n = number[order], partner[order], n[order]
    lists = baskets["numbers"].combine_chunks()
    bought, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    buyer = np.repeat(np.arange(len(sizes)), sizes)
    width = 1 + max(partner.max(initial=0), bought.max(initial=0))
    owned = np.sort(buyer * width + bought)
    pair = number * width + partner
    by_pair = np.argsort(pair)
    pair, times = pair[by_pair], n[by_pair]
    first = np.searchsorted(number, bought)
    found = np.searchsorted(number, bought, "right") - first
    left, depth = np.flatnonzero(found), 2 * k
    users, numbers, scores = [], [], []
    while len(left):
        who, length = buyer[left], found[left]
        items = np.bincount(who, minlength=len(sizes))
        read = np.minimum(length, depth)
        # adding up whole lists is no more work than looking up each partner met for each product bought
        whole = np.bincount(who, read, len(sizes)) * items >= np.bincount(who, length, len(sizes))
        read = np.where(whole[who], length, read)
        # consecutive buyers share a slice as long as the numbers to add fit in memory
        cost = np.bincount(who, np.where(whole[who], read, read * items[who]), len(sizes))
        slices = np.searchsorted(who, np.flatnonzero(np.diff(np.cumsum(cost) // CELLS, prepend=-1)))
        unfinished = []
        for start, end in zip(slices, [*slices[1:], len(left)]):
            if start == end:
                continue
            own, row, taken = left[start:end], who[start:end], read[start:end]
            at = _spans(first[own], taken)
            met, place = np.unique(np.repeat(row, taken) * width + partner[at], return_inverse=True)
            score = np.bincount(place, n[at], len(met)).astype(np.int64)
            new = owned[np.minimum(np.searchsorted(owned, met), len(owned) - 1)] != met
            met, score = met[new], score[new]
            partly = np.flatnonzero(~whole[met // width])
            with_items = items[met[partly] // width]
            item = bought[own][_spans(np.searchsorted(row, met[partly] // width), with_items)]
            wanted = item * width + np.repeat(met[partly] % width, with_items)
            place = np.minimum(np.searchsorted(pair, wanted), len(pair) - 1)
            score[partly] = np.bincount(np.repeat(np.arange(len(partly)), with_items),
                                        np.where(pair[place] == wanted, times[place], 0), len(partly))
            order = np.lexsort((met, -score, met // width))
            met, score = met[order], score[order]
            rank = np.arange(len(met)) - np.searchsorted(met // width, met // width)
            # what a partner not met yet can score at most, and what it has to beat
            unread = np.where(taken < length[start:end], n[np.minimum(first[own] + taken, len(n) - 1)], 0)
            low, of = row[0], met // width - row[0]
            most = np.bincount(row - low, unread)
            least = np.zeros(len(most), np.int64)
            least[of[rank == k - 1]] = score[rank == k - 1]
            done = (most == 0) | (least > most)
            best = (rank < k) & done[of]
            users.append(met[best] // width)
            numbers.append(met[best] % width)
            scores.append(score[best])
            unfinished.append(own[~done[row - low]])
        left, depth = np.concatenate(unfinished), 4 * depth
    join = lambda parts: np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64)
    return pa.table({"user_id": baskets["user_id"].combine_chunks().take(pa.array(join(users))),
                     "number": join(numbers), "score": join(scores)})


def product_recommendations(spark: SparkSession, purchases: DataFrame, products: DataFrame, k: int = 10,
                            bought_per_group: int = 1_000_000, pairs_per_group: int = 4_000_000,
                            sums_per_group: int = 1_000_000_000) -> DataFrame:
    """(user_id, rank, product_id, score): for every buyer up to ``k`` available products not bought yet.

    A product's score is how often it was bought together with each different product that the
    buyer ever ordered, summed.  Highest first, equal scores by product id; products with score 0
    are left out.  The three limits bound what a task reads and adds up, whatever a single buyer or
    product weighs: a buyer's row is at most the catalogue long, and a product's partners are
    spread over all groups of products."""
    ids = numbered_products(spark, purchases, products)
    both = F.array(F.struct(F.col("product_1").alias("a"), F.col("product_2").alias("b")),
                   F.struct(F.col("product_2").alias("a"), F.col("product_1").alias("b")))
    pairs = _stored(spark, co_purchase(purchases).select(F.inline(both), F.col("times_bought_together").alias("n"))
                    .join(ids.where("offered").select(F.col("product_id").alias("b"), F.col("number").alias("partner")), "b")
                    .join(ids.select(F.col("product_id").alias("a"), "number"), "a").select("number", "partner", "n"), "pairs")
    bought = _stored(spark, purchases.select("user_id", F.explode("items.product_id").alias("product_id"))
                     .where("user_id is not null").distinct().join(ids, "product_id").select("user_id", "number"), "bought")
    size = (bought.groupBy("number").agg(F.count("*").alias("buyers"))
            .join(pairs.groupBy("number").agg(F.count("*").alias("partners")), "number")
            .agg(*(F.coalesce(F.sum(F.expr(x)), F.lit(0)).cast("double") for x in ("buyers", "partners", f"double(buyers) * least(partners, {USUAL_PARTNERS})")))
            .first())
    product_groups = int(1 + size[1] // pairs_per_group)
    buyer_groups = int(1 + max(size[0] // bought_per_group, size[2] / product_groups // sums_per_group))

    def group(column: str, groups: int):
        return F.pmod(F.xxhash64(column), F.lit(groups)).cast("int")

    def every(groups: int):
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    baskets = (bought.groupBy("user_id").agg(F.collect_list("number").alias("numbers"))
               .select("user_id", "numbers", group("user_id", buyer_groups).alias("g"), every(product_groups).alias("h")))
    partners = pairs.select("*", group("partner", product_groups).alias("h"), every(buyer_groups).alias("g"))
    best = (baskets.groupBy("g", "h").cogroup(partners.groupBy("g", "h"))
            .applyInArrow(lambda left, right: best_scores(left, right, k), "user_id string, number long, score long"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "number"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k).join(ids.select("number", "product_id"), "number")
            .select("user_id", "rank", "product_id", "score"))
