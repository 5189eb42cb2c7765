"""Prepares a document table for model training, in stages that each build on the stored result of the one before.

Every stage takes tables with any further columns, whatever their names, and keeps them up to the last
stage.  A null text counts as empty; language identification drops both, as they are in no language.
Of repeated rows (equal id and text) near-duplicate removal keeps one, and ties between documents go to
the smaller id.  An empty table stays empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.llm import language, neardup, packing, personal, repeats
from shopwise.llm.queries import tokenizer_file
from shopwise.llm.tables import stored

#: A text whose likeliest language has a smaller share of it is no prose in a known language.
LEAST_SCORE = 0.4
#: Documents that share at least so many hundredths of their shingles are near-identical.
NEAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing label is filled in."""
    judged = language.predict(docs.select("text", F.struct("*").alias("row")), language.fit(docs), returned=["row"])
    return (judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
            .select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-identical ones."""
    chosen = (neardup.near_duplicates(spark, docs, percent=NEAR_PERCENT).where("stays")
              .select(F.col("doc_id").alias("_chosen_id"), F.col("content").alias("_chosen_text")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_chosen_id")) & (F.xxhash64("text") == F.col("_chosen_text"))
    return docs.dropDuplicates(["doc_id", "text"]).join(chosen, same, "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier; characters cut in two go as well."""
    left = repeats.remove_repeats(spark, docs).select(
        F.col("doc_id").alias("_id"), F.col("checksum").alias("_of"), F.expr("make_valid_utf8(cast(kept as string))").alias("_left"))
    # only the other columns are looked up, so the texts before the removal need not move again
    rest = (docs.withColumn("_checksum", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))).drop("text")
            .dropDuplicates(["doc_id", "_checksum"]))
    return (left.join(rest, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_checksum") == F.col("_of")))
            .withColumn("text", F.col("_left"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the kind of each personal identifier in its place."""
    found = personal.find_personal_data(spark, docs)
    text = F.when(F.size("base") + F.size("found") == 0, F.col("row.text")).otherwise(
        personal.redacted(F.col("row.text"), F.concat("base", "found")))
    return (found.select("row", text.alias("_clean")).select("row.*", "_clean").withColumn("text", F.col("_clean"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, each piece with its place in a sequence of 2048."""
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), compressed=True)
    return packing.pack(spark, pieces, compressed=True)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeats),
    ("personal data removal", without_personal_data),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
