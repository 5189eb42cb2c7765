"""The corpus jobs over the stored tables, each of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.llm import (audit, bpe, chat, language, licenses, neardup, packing, personal, quality, repeats, topk,
                          urls, vectorcodes)
from shopwise.llm.tables import read_table

SITE_RULES = """
allow org/
block example.org/es/
block example.org/en/1
allow com/fr/
block com/de/
"""


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def perspective_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once from each participant's point of view, with training masks."""
    return chat.render_perspectives(read_table(spark, data_dir, "conversations", "conv_id", "turn", "role", "text"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return bpe.digest_texts(read_table(spark, data_dir, "documents", "doc_id", "text"),
                            tokenizer_file("byte_bpe_50k.tiktoken"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-identical documents, and whether it is the one that stays."""
    return neardup.near_duplicates(spark, read_table(spark, data_dir, "documents", "doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by integer inner product."""
    vectors = topk.whole_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return topk.top_k(spark, vectors, F.col("key") % 50 == 0, k=5)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that stand earlier are removed, as a digest."""
    left = repeats.remove_repeats(spark, read_table(spark, data_dir, "documents", "doc_id", "text"), digest=True)
    return left.withColumnRenamed("kept", "kept_sha256")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by site rules, and by the rules on its other addresses."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    return urls.judge_pages(spark, pages, urls.declared_links(pages), urls.parse_rules(SITE_RULES))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of known forms, and all spans."""
    found = personal.find_personal_data(spark, read_table(spark, data_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    both = F.array_sort(F.concat("base", "found"))
    return found.select("row.doc_id", *map(count, personal.FORMS),
                        F.sha2(personal.span_list(F.col("base")), 256).alias("base_sha256"),
                        F.when(F.size("found") == 0, personal.span_list(F.col("base")))
                        .otherwise(personal.span_list(both)).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, with a checksum for each piece's ids."""
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents", "doc_id", "text"),
                                   tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form statistics of every document, and whether it is kept."""
    return quality.judge_documents(read_table(spark, data_dir, "documents", "doc_id", "text", "source"))


def held_out() -> Column:
    """A fifth of the documents, by the checksum of their id: never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted by a model fitted on labelled documents outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out()))
    return language.predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every language, at each step of every order they could run in."""
    rows = audit.text_failures(read_table(spark, data_dir, "documents", "doc_id", "text", "lang"))
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    return audit.audit_orders(spark, audit.count_failures(rows, labels))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as eight codebook indexes, with its error and that of its label."""
    coded, codebooks = vectorcodes.compress(spark, read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"),
                                            returned=["vec_id", "label"])
    return (vectorcodes.code_digests(coded, codebooks)
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))


def license_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases in every document, and the licenses whose notices it repeats in most words."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents", "doc_id", "text"))
