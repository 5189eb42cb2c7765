"""Personal data in texts: identifiers of known form, and further ones found by their context."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.llm.tables import stored

#: Patterns by kind, in the order that spans with equal start take, with a cheap test that a text
#: can hold one.  Possessive repeats and the look at the character before keep the search linear.
FORMS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
#: Kind of the spans that only their context gives away.
FOUND = "found"
#: Score from which an instance counts as sure.
SURE = 0.99

SPAN = "array<struct<start: int, end: int, kind: string, words: string>>"

#: Punctuation that ends a word and is no part of an identifier.
ENDING = r"(?<![\s\p{Punct}&&[^%#*)]])[\p{Punct}&&[^%#*)]]++(?=\s|\z)"


def spans(body: Column, pattern: str, kind: str) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` with their code-point bounds."""
    between = F.split(body, pattern, -1)
    hits = F.regexp_extract_all(body, F.lit(pattern), F.lit(0))

    def step(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["hit"].alias("words"))
        return F.when(pair["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found")))

    pairs = F.zip_with(between, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.aggregate(pairs, F.expr(f"named_struct('at', 0, 'found', cast(array() as {SPAN}))"), step,
                       lambda s: s["found"])


def _valid(span: Column) -> Column:
    """Numbers in range: address parts up to 255, cards that pass the Luhn check, phones of 9 to 15 digits."""
    digits = F.regexp_replace(span["words"], "[^0-9]", "")
    parts = F.forall(F.split(span["words"], r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(
        "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(span["kind"] == "ip", parts)
            .when(span["kind"] == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def known_forms(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base``: the valid identifiers of FORMS in each whole text, by start and kind."""
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.expr(f"cast(array() as {SPAN})")
    found = [F.when(body.contains(test) if len(test) == 1 else body.rlike(test), spans(body, pattern, kind))
             .otherwise(none) for kind, (pattern, test) in FORMS.items()]
    order = F.array(*(F.lit(k) for k in FORMS))
    numbered = F.transform(F.filter(F.concat(*found), _valid), lambda s: F.struct(
        s["start"], F.array_position(order, s["kind"]).alias("nr"), s["end"], s["kind"], s["words"]))
    return docs.withColumn("base", F.transform(F.array_sort(numbered), lambda s: F.struct(
        s["start"], s["end"], s["kind"], s["words"])))


def word_contexts(docs: DataFrame) -> DataFrame:
    """(key, content, place, words, pattern, instance): each word of ``body`` from the third on, and its
    place in the text split at white space.

    ``instance`` hashes the word without the punctuation at its end, ``pattern`` the two words before
    it in lower case and with every digit as 0."""
    lists = docs.where("body is not null").select(
        "key", "content", F.split(F.regexp_replace(F.lower("body"), "[1-9]", "0"), r"\s+").alias("first"),
        F.split(F.regexp_replace("body", ENDING, ""), r"\s+").alias("words"))
    return (lists.select("key", "content", "first", F.expr("slice(first, 2, size(first))").alias("second"),
                         F.expr("slice(words, 3, size(words))").alias("words"))
            .select("key", "content", F.posexplode(F.arrays_zip("first", "second", "words")).alias("place", "w"))
            .where("w.words <> '' and w.first <> ''")
            .select("key", "content", (F.col("place") + 2).alias("place"), "w.words",
                    F.xxhash64("w.first", "w.second").alias("pattern"), F.xxhash64("w.words").alias("instance")))


def known_places(docs: DataFrame) -> DataFrame:
    """(key, content, place, opens, instance): the words of ``body`` that identifiers of known form touch.

    ``opens`` tells that one starts in the word, and only there ``instance`` has the word's hash."""
    held = (known_forms(docs, "body").where(F.size("base") > 0)
            .select("key", "content", "body", F.explode("base").alias("span"))
            .withColumn("before", F.split(F.expr("left(body, span.start)"), r"\s+"))
            .withColumn("first", F.size("before") - 1)
            .withColumn("last", F.col("first") + F.size(F.split("span.words", r"\s+")) - 1)
            .withColumn("rest", F.split(F.expr("substring(body, span.start + 1)"), r"\s", 2)[0])
            .withColumn("word", F.regexp_replace(F.concat(F.element_at("before", -1), "rest"), ENDING, "")))
    return (held.select("key", "content", "first", "word", F.explode(F.sequence("first", "last")).alias("place"))
            .groupBy("key", "content", "place")
            .agg(F.max(F.col("place") == F.col("first")).alias("opens"),
                 F.max(F.when(F.col("place") == F.col("first"), F.xxhash64("word"))).alias("instance")))


def find_personal_data(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                       rounds: int = 3, least_seeds: int = 10, confidence: float = 0.9,
                       least_share: float = 0.5) -> DataFrame:
    """(row, content, base, found) for every row, itself in ``row``: spans (start, end, kind, words) in each whole text.

    ``base`` has the identifiers of known form.  They seed a search for others: the two words
    before an identifier are a pattern, and patterns and all words that follow them (instances)
    score each other for ``rounds`` rounds.  A pattern scores the mean of its different instances, an
    instance the best of its patterns, and a seed always 1.  Only patterns with at least
    ``least_seeds`` different sure instances count, and only if these make up ``least_share`` of
    all words after them: so the words that a round reads are at most 1 / ``least_share`` times the
    sure ones, while common word pairs, which some identifier follows in any large corpus, stay unread.  Where such patterns with a score of ``confidence``
    stand before other words, these are ``found``; they never overlap base spans.

    ``content`` is the text's ``xxhash64``.  A null text is empty; repeated rows get equal spans;
    an empty table gives no rows."""
    named = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), F.col(text).alias("body"))
    words = word_contexts(named)
    places = stored(spark, known_places(named), "places")

    def read(chosen: DataFrame, column: str, but: DataFrame) -> DataFrame:
        """The words whose ``column`` is in ``chosen``, without those at the places of ``but``."""
        met = words.join(chosen, column, "left_semi")
        but = but.select(F.col("key").alias("k"), F.col("content").alias("c"), F.col("place").alias("p"))
        return met.join(but, F.col("key").eqNullSafe(F.col("k")) & (F.col("content") == F.col("c"))
                        & (F.col("place") == F.col("p")), "left_anti")

    inner = places.where("not opens")
    seeds = stored(spark, places.where("opens").select("instance").distinct(), "seeds")
    fresh, scores = seeds, seeds.withColumn("score", F.lit(1.0))
    pairs, known, seen, trusted = [], [], [], None
    totals = stored(spark, words.groupBy("pattern").agg(F.count("*").alias("total"))
                    .where(F.col("total") >= least_seeds), "totals")
    for turn in range(rounds + 1):
        # all words after a pattern are read once enough of them are sure; most patterns never come so far
        if not fresh.isEmpty():
            pairs.append(stored(spark, read(fresh, "instance", inner).groupBy("pattern", "instance")
                                .agg(F.count("*").alias("n")), "pairs"))
            enough = (reduce(DataFrame.unionAll, pairs).groupBy("pattern")
                      .agg(F.count("*").alias("different"), F.sum("n").alias("sure"))
                      .where(F.col("different") >= least_seeds).join(totals, "pattern")
                      .where(F.col("sure") >= least_share * F.col("total")).select("pattern"))
            known.append(stored(spark, reduce(lambda new, old: new.join(old, "pattern", "left_anti"), known, enough), "patterns"))
            if not known[-1].isEmpty():
                seen.append(stored(spark, read(known[-1], "pattern", inner).select("pattern", "instance").distinct(), "links"))
        if not seen:
            break
        links = reduce(DataFrame.unionAll, seen)
        means = links.join(scores, "instance", "left").groupBy("pattern").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
        trusted = means.where(F.col("mean") >= confidence).select("pattern")
        if turn < rounds:
            best = links.join(means, "pattern").groupBy("instance").agg(F.max("mean").alias("score"))
            best = best.join(seeds, "instance", "left_anti").unionAll(seeds.withColumn("score", F.lit(1.0)))
            before, scores = scores, stored(spark, best, "scores")
            fresh = (scores.where(F.col("score") >= SURE).join(before.where(F.col("score") >= SURE), "instance", "left_anti")
                     .select("instance"))

    base = known_forms(docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("content"), F.col(text).alias("body")), "body")
    none = F.expr(f"cast(array() as {SPAN})")
    if trusted is None:
        return base.select("row", "content", "base", none.alias("found"))
    # stored, so that few finds are known to be few and the texts need not move to meet them
    trusted = stored(spark, trusted, "trusted")
    found = stored(spark, read(trusted, "pattern", places).groupBy("key", "content")
                   .agg(F.sort_array(F.collect_set(F.struct("place", "words"))).alias("hits")), "hits")
    same = F.col(f"row.{key}").eqNullSafe(found["key"]) & (base["content"] == found["content"])
    # each piece is a word with the space after it, so the pieces before a word tell where it starts
    pieces = F.when(F.col("hits").isNotNull(), F.split("body", r"(?<=\s)(?=\S)"))
    start = lambda hit: F.length(F.array_join(F.slice("pieces", F.lit(1), F.least(hit["place"], F.size("pieces"))), ""))
    return (base.join(found, same, "left").select("row", base["content"], "base", "hits", pieces.alias("pieces"))
            .withColumn("found", F.transform("hits", lambda hit: F.struct(start(hit).alias("start"), hit["words"].alias("words"))))
            .select("row", "content", "base", F.coalesce(F.transform("found", lambda s: F.struct(
                s["start"], (s["start"] + F.length(s["words"])).alias("end"), F.lit(FOUND).alias("kind"), s["words"])), none)
                .alias("found")))


def redacted(body: Column, found: Column) -> Column:
    """``body`` with each span of ``found`` replaced by its kind in brackets; of overlapping spans the first counts."""
    def step(state, s):
        piece = F.concat(state["done"], F.substring(body, state["at"] + 1, s["start"] - state["at"]),
                         F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.when(s["start"] < state["at"], state).otherwise(F.struct(s["end"].alias("at"), piece.alias("done")))

    return F.aggregate(F.array_sort(found), F.expr("named_struct('at', 0, 'done', '')"), step,
                       lambda s: F.concat(s["done"], F.substring(body, s["at"] + 1, F.length(body))))


def span_list(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
