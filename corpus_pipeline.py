"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes
every stage's result to the shared folder and reads it back for the next one.
Columns other than doc_id, text, lang and n_chars pass through, whatever their
names, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kopilka.llm import language, packing, pii, quality, simhash
from kopilka.llm.tables import corpus_table
from kopilka.plans.common import materialize

# A text further than this from every language's profile is in none of them.
LEAST_LANGUAGE_SCORE = 0.2


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject, null and empty texts among them."""
    verdict = quality.quality_verdict("text", quality.language_references(docs), lang="lang")
    return docs.select(F.struct("*").alias("doc"), verdict.alias("verdict")).where("verdict.kept").select("doc.*")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents in no known language, null texts among them, and sets ``lang`` where it was missing."""
    found = language.predicted_language("text", language.language_profiles(docs))
    kept = docs.select(F.struct("*").alias("doc"), found.alias("found")).where(
        (F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(F.col("doc").withField("lang", F.coalesce("doc.lang", "found.lang_pred")).alias("doc")).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Of rows repeated under one id the first by text stays.  Rows without an id can't stand for a
    group: of those with equal texts one stays.
    """
    found = materialize(simhash.near_duplicates(docs))
    kept = docs.join(found.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")
    if found.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return kept
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).orderBy("text")
    rows = kept.unionByName(docs.where("doc_id is null")).select(F.struct("*").alias("doc"), "doc_id", "text")
    return rows.withColumn("n", F.row_number().over(same)).where("n = 1").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in texts by the name of its kind and counts ``n_chars`` anew; null texts stay null."""
    potentials = pii.learn_potentials(docs)
    return docs.withColumn("text", pii.masked("text", potentials)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences, one row for each piece.

    Every row is packed, also repeated ones; a null or empty text is a single end mark.
    """
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("language identification", keep_identified),
    ("near-duplicate removal", drop_near_copies),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents table of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
