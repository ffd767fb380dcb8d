"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns that came
in; the last returns the pieces of the packed sequences.  ``run`` writes every stage's result to the
shared work folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.llm.decontaminate import find_leaks
from wxverify.llm.encoding import SharedEncoder, tokenizer_path
from wxverify.llm.jaccard_join import similar_components
from wxverify.llm.jobs import table
from wxverify.llm.language import UNKNOWN, predict_language
from wxverify.llm.packing import pack_documents
from wxverify.llm.quality import score_quality
from wxverify.llm.shared import saved


def whole(docs: DataFrame) -> DataFrame:
    """The columns that the operators read, with the whole row beside them, so that no new column can replace one of its own."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose probability of good quality is below 0.3."""
    scored = score_quality(whole(docs), table(spark, sf_dir, "labels"), F.lit(True))
    return scored.where(F.col("score") >= 0.3).select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those that fit no language better than all others together."""
    found = predict_language(whole(docs), F.lit(True))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select("document.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest doc_id of every group of near copies.

    Rows that repeat a doc_id are one document; rows without one stay.
    """
    groups = similar_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    found = find_leaks(whole(docs), table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 1024 ids."""
    return pack_documents(docs, SharedEncoder(spark, tokenizer_path()))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
