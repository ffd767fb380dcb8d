"""One function per text job: ``job(spark, tables_dir)`` reads its tables by name and returns a DataFrame."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.llm.decontaminate import find_leaks
from wxverify.llm.edit_counts import counts_after_edits
from wxverify.llm.encoding import SharedEncoder, tokenizer_path
from wxverify.llm.jaccard_join import similar_components
from wxverify.llm.kd_search import top_k
from wxverify.llm.language import predict_language
from wxverify.llm.lm_score import score_domain
from wxverify.llm.packing import pack_documents
from wxverify.llm.piece_encoding import PieceEncoder, SharedPieces, from_pieces
from wxverify.llm.quality import score_quality
from wxverify.llm.shared import fold_of
from wxverify.llm.token_store import token_store_digest
from wxverify.llm.toxicity import score_toxicity


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every region of a document that holds a benchmark passage, edited or not."""
    found = find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labels, with the examples it resembles."""
    held_out = fold_of("doc_id", 3) == 1
    found = score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    held_out = fold_of("doc_id", 3) == 1
    found = predict_language(table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labels."""
    held_out = fold_of("doc_id", 5) == 0
    found = score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer every document is to good-quality text than to the whole corpus, per word."""
    return score_domain(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document before and after personal data is redacted, re-encoding only what the edits touch."""
    return counts_after_edits(table(spark, tables_dir, "documents"), SharedEncoder(spark, tokenizer_path()))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into training sequences of 1024 ids."""
    return pack_documents(table(spark, tables_dir, "documents"), SharedEncoder(spark, tokenizer_path()))


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum as read back from the token-id files."""
    return token_store_digest(table(spark, tables_dir, "documents"), SharedEncoder(spark, tokenizer_path()))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table(spark, tables_dir, "embeddings").where(F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return top_k(vectors.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0, 5)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by five-word shingles and a similarity of 0.75."""
    return similar_components(table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text that they decode to."""
    def digests(encoder: PieceEncoder, ids: np.ndarray) -> tuple:
        listed, text = " ".join(map(str, ids.tolist())), encoder.decode(ids)
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    pieces = SharedPieces(spark, tokenizer_path("piece_bpe_32k.model"))
    return from_pieces(table(spark, tables_dir, "documents").select("doc_id", "text"), pieces, digests,
                       "n_tokens: long; ids_sha256: string; decoded_sha256: string").drop("text")
