"""Rules on the form of single documents, and on lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII white space; everything between is a word.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, but with counts taken over each whole text.

    - n_words, word_chars: words and the code points in them
    - n_symbols: characters of #*$%&|<>
    - n_dup_lines: lines with a word that equal an earlier line of the text
    - n_repeat_words: words in runs of five words that occur twice or more, the first included

    A null or empty text has zeros throughout.  Repeated runs are found by 64-bit hashes of their
    words within one text."""
    kept = [F.col(c) for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    # each array that lambdas look into is a column of its own, so it is built once for each text
    frame = (docs.select(*kept, F.array_remove(F.split(body, SPACES), "").alias("_words"), lines.alias("_lines"),
                         F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
             .withColumn("_keys", F.transform("_words", lambda w: F.xxhash64(w)))
             .select(*kept, "n_symbols", F.size("_words").cast("long").alias("n_words"),
                     F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                     (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                     F.expr("transform(slice(_keys, 1, greatest(size(_keys) - 4, 0)), (k, i) -> "
                            "xxhash64(k, _keys[i + 1], _keys[i + 2], _keys[i + 3], _keys[i + 4]))").alias("_runs")))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    frame = frame.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform(
        "_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.expr("array_sort(transform(filter(_sorted, x -> x.i is not null and x.twice), x -> x.i))")
    marked = F.expr("transform(_sorted, (x, j) -> struct(x.i as i, coalesce(x.h = get(_sorted, j - 1).h, false) "
                    "or coalesce(x.h = get(_sorted, j + 1).h, false) as twice))")
    covered = F.expr("aggregate(_starts, struct(0L as n, 0L as upto), (a, i) -> struct("
                     "a.n + i + 5 - greatest(i, a.upto) as n, i + 5L as upto), a -> a.n)")
    return (frame.withColumn("_sorted", marked).withColumn("_starts", twice)
            .select(*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")))


def document_lines(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """(key, content, host, place, line, size): a row for each line with a word.

    ``line`` hashes the line in lower case with single spaces and every digit as 0; ``content``
    hashes the whole text, so exact copies count as one document."""
    norm = F.regexp_replace(F.regexp_replace(F.lower(F.trim("raw")), r"\s+", " "), r"\d", "0")
    return (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), F.col(host).alias("host"),
                        F.posexplode(F.split(F.col(text), "\n")).alias("place", "raw"))
            .where(F.col("raw").rlike(WORD))
            .select("key", "content", "host", "place", F.xxhash64(norm).alias("line"), F.length("raw").alias("size")))


def depleted_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                       least_documents: int = 20, share: float = 0.01, least_left: float = 0.2) -> DataFrame:
    """(key, content, removed_lines, left_share): documents from which frequent lines go.

    A line is frequent on a host if more than ``least_documents`` of its different documents, and
    more than ``share`` of them, hold it.  ``removed_lines`` has the numbers of a document's
    frequent lines (from 0), ``left_share`` the part of its characters in other lines, and
    ``depleted`` tells that less than ``least_left`` is left.  ``content`` (``xxhash64`` of the text) tells
    apart documents that share a key; repeated rows are one.  Texts without words, and hosts that
    are null, are treated as any other value; documents without frequent lines have no row."""
    lines = document_lines(docs, key, text, host)
    documents = (docs.where(F.col(text).isNotNull()).select(F.col(host).alias("host"), F.xxhash64(text).alias("content"))
                 .distinct().groupBy("host").agg(F.count("*").alias("documents")))
    counted = (lines.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
               .where(F.col("n") > least_documents))
    frequent = (counted.join(documents, counted["host"].eqNullSafe(documents["host"]))
                .where(F.col("n") > share * F.col("documents")).select(counted["host"].alias("h"), F.col("line").alias("l")))
    marked = lines.join(frequent, lines["host"].eqNullSafe(F.col("h")) & (F.col("line") == F.col("l")), "left")
    gone = F.col("l").isNotNull()
    return (marked.dropDuplicates(["key", "content", "place"]).groupBy("key", "content")
            .agg(F.sort_array(F.collect_set(F.when(gone, F.col("place")))).alias("removed_lines"),
                 (F.sum(F.when(gone, 0).otherwise(F.col("size"))) / F.sum("size")).alias("left_share"))
            .where(F.size("removed_lines") > 0)
            .withColumn("depleted", F.col("left_share") < least_left).withColumnRenamed("key", key))


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                    least_words: int = 10, most_repeated_percent: int = 20, **limits: float) -> DataFrame:
    """(key, the counts of ``text_statistics``, base_failed, kept) for every row.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated_percent`` of
    them in repeated runs.  ``kept``: neither that nor depleted of lines (``depleted_documents``,
    which takes ``limits``).  An empty table gives no rows."""
    counts = text_statistics(docs.select(F.col(key), F.xxhash64(text).alias("content"), F.col(text)), text)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    gone = (depleted_documents(docs, key, text, host, **limits).where("depleted")
            .select(F.col(key).alias("k"), F.col("content").alias("c"), F.lit(True).alias("depleted")))
    return (counts.join(gone, counts[key].eqNullSafe(F.col("k")) & (counts["content"] == F.col("c")), "left")
            .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("depleted").isNull()).alias("kept")))
