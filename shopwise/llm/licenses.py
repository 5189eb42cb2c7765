"""License notices in documents: fixed phrases, and texts that contain most words of a known notice."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Between words: every ASCII character but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that settle a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Sentences of the common licenses' notices.
NOTICES = [
    ("gpl", "this work is licensed under the gnu general public license version"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"
            " as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            " provided that the following conditions are met"),
    ("apache-2", "you may not use this file except in compliance with the license"
                 " you may obtain a copy of the license at"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution international license"),
]


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none.

    ``lower`` turns the kelvin sign, which is no ASCII letter, into a k; it is swapped before."""
    body = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ"))
    return F.array_remove(F.split(F.lower(body), BETWEEN), "")


def _texts(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def phrase_places(column: str, phrases: Mapping[str, str]) -> Column:
    """(place, label) of every phrase among the words in ``column``, places counted from 0."""
    found = []
    line = F.concat(F.lit(" "), F.array_join(column, " "), F.lit(" "))
    for phrase, label in phrases.items():
        parts = phrase.split()
        same = " and ".join(f"{column}[i + {n}] = '{word}'" for n, word in enumerate(parts))
        places = F.expr(f"transform(filter(sequence(0, size({column}) - {len(parts)}), i -> {same}),"
                        f" i -> struct(i as place, '{label}' as label))")
        # most documents lack the phrase, and a search in one string tells so quickly
        found.append(F.when(line.contains(f" {phrase} "), places).otherwise(F.expr("array()").cast("array<struct<place:int,label:string>>")))
    return F.concat(*found)


def similar_notices(docs: DataFrame, notices: Sequence[tuple[str, str]], threshold: float = 0.8, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, content, label, containment) of documents with a block that contains at least
    ``threshold`` of a notice's different words; ``content`` is ``xxhash64`` of the text.

    Blocks are runs of twice as many words as the longest notice has, and overlap by half, so every
    passage as long as a notice lies whole in one of them.  The join is exact.  All words of
    notices are ordered by the number of documents that hold them, rarest first.  If a block has
    the needed number of a notice's words, then the first of them is among the notice's rarest
    words (prefix), the block has that many words of notices at all (length), and both have enough
    words left after the place where they meet (position).  Only pairs that meet so are compared in full.
    The table of notices is small, and it alone is sent to all tasks."""
    vocabulary = sorted({w for _, notice in notices for w in notice.split()})
    split = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), words(F.col(text)).alias("words"))
    counts = dict(split.select(F.explode(F.array_intersect(_texts(vocabulary), "words")).alias("word"))
                  .groupBy("word").count().collect())
    ordered = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    index = []
    for label, notice in notices:
        own = sorted(set(notice.split()), key=ordered.index)
        needed = math.ceil(round(threshold * len(own), 9))
        index += [(word, place, needed, label, own) for place, word in enumerate(own[:len(own) - needed + 1])]
    step = max(len(notice.split()) for _, notice in notices)
    least = min(needed for _, _, needed, *_ in index)
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step)),
                       lambda i: F.array_intersect(_texts(ordered), F.slice("words", i + 1, 2 * step)))
    rare = F.arrays_overlap("words", _texts(sorted({word for word, *_ in index})))
    blocks = split.select("key", "content", F.explode(F.when(rare, F.filter(runs, lambda b: F.size(b) >= least))).alias("block"))
    notice_words = docs.sparkSession.createDataFrame(index, "word string, place int, needed int, label string, own array<string>")
    left = F.least(F.size("own") - F.col("place"), F.size("block") - F.col("at"))
    shared = F.size(F.array_intersect("own", "block"))
    return (blocks.select("*", F.posexplode("block").alias("at", "word")).join(F.broadcast(notice_words), "word")
            .where((left >= F.col("needed")) & (shared >= F.col("needed")))
            .groupBy("key", "content", "label").agg(F.max(shared / F.size("own")).alias("containment"))
            .withColumnRenamed("key", key))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    - n_base: places where a phrase stands; first_word, last_word: the first and last of them
    - base_labels: the licenses of these phrases; labels: also those of similar notices
    - score: 1 with a phrase, else the share of a notice's words that a block contains, else 0

    Labels are sorted and joined by commas.  A null or empty text has no words and no labels;
    repeated rows each get their answer; an empty table gives no rows."""
    base = (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), words(F.col(text)).alias("words"))
            .select("key", "content", F.size("words").cast("long").alias("n_words"), phrase_places("words", phrases).alias("places")))
    similar = (similar_notices(docs, notices, threshold, key, text).groupBy(F.col(key).alias("k"), F.col("content").alias("c"))
               .agg(F.collect_set("label").alias("similar"), F.max("containment").alias("containment")))
    joined = base.join(similar, F.col("key").eqNullSafe(F.col("k")) & (F.col("content") == F.col("c")), "left")
    own = F.array_sort(F.array_distinct("places.label"))
    both = F.array_sort(F.array_union("places.label", F.coalesce("similar", _texts([]))))
    return joined.select(
        F.col("key").alias(key), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.place").cast("long").alias("first_word"), F.array_max("places.place").cast("long").alias("last_word"),
        F.array_join(own, ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
