"""Domain scores by cross-entropy difference between a target and a background word-pair model."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.llm.hashing import LETTERS, runs, word_hashes
from wxverify.llm.shared import saved

#: The last bit of a key tells pairs from words.
PAIR = np.uint64(1)
#: Characters of the texts that are counted and scored together.
SLICE = 8_000_000
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def tokens(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of all words and pairs, ascending; the place of every word's key and the word's text
    number; and the place of the key of the pair that each word but a text's first ends."""
    hashes, rows = word_hashes(texts, LETTERS)
    pairs = runs(hashes, rows, 2)[0]
    keys, at = np.unique(np.append(hashes & ~PAIR, pairs | PAIR), return_inverse=True)
    return keys, at[:len(hashes)], rows, at[len(hashes):]


def packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    top = int(counts.max(initial=0))
    return counts.astype(next(f"<u{w}" for w in (1, 2, 4, 8) if top < 1 << 8 * w)).tobytes()


def unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.int64) if count else np.zeros(0, np.int64)


def split(frame: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The documents of a slice, and which of them its labels choose."""
    docs = frame[~frame["is_label"]]
    return docs, docs["doc_id"].isin(frame.loc[frame["is_label"], "doc_id"]).to_numpy(bool) & docs["doc_id"].notna().to_numpy(bool)


def corpus_counts(texts: DataFrame, slices: int) -> DataFrame:
    """How often the words and pairs of every slice occur in all texts and in the chosen ones.

    A slice sends its distinct keys with its own counts, cut into ``slices`` ranges of keys.  Each range is added
    up over all slices, and every slice gets the sums of its own keys back, in their order.  Both the ranges and
    the slices grow in number with the corpus, not in size.  One more row per range, with slice -1, holds its
    distinct words and the words of all and of the chosen texts.
    """
    def count(frame: pd.DataFrame) -> pd.DataFrame:
        number = frame["slice"].iloc[0]
        frame, chosen = split(frame)
        keys, words, rows, pairs = tokens(frame["text"])
        at = np.append(words, pairs)
        chosen = chosen[rows]
        follows = np.append(np.zeros(min(1, len(rows)), bool), rows[1:] == rows[:-1])
        wide = np.bincount(at, minlength=len(keys))
        near = np.bincount(at[np.append(chosen, chosen[follows])], minlength=len(keys))
        cuts = np.append(np.searchsorted(keys, np.array([(k << 64) // slices for k in range(slices)], np.uint64)), len(keys))
        spans = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]
        return pd.DataFrame([(number, k, keys[a:b].tobytes(), packed(wide[a:b]), packed(near[a:b]))
                             for k, a, b in spans], columns=["slice", "part", "keys", "wide", "near"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(x, np.uint64) for x in frame["keys"]]
        keys, at = np.unique(np.concatenate(own), return_inverse=True)
        cuts = np.cumsum([0] + [len(x) for x in own])
        sums = []
        for name in ("wide", "near"):
            counts = np.concatenate([unpacked(x, len(k)) for x, k in zip(frame[name], own)])
            sums.append(np.bincount(at, weights=counts).astype(np.int64))
        word = keys & PAIR == 0
        out = pd.DataFrame({"slice": frame["slice"], "part": frame["part"]})
        for name, total in zip(("wide", "near"), sums):
            out[name] = [packed(total[at[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]
        facts = {"slice": [-1], "part": frame["part"].iloc[:1], "distinct_words": [word.sum()],
                 "all_words": [sums[0][word].sum()], "chosen_words": [sums[1][word].sum()]}
        none = dict.fromkeys(["distinct_words", "all_words", "chosen_words"], 0)
        return pd.concat([out.assign(**none), pd.DataFrame(facts).assign(wide=None, near=None)], ignore_index=True)

    found = texts.groupBy("slice").applyInPandas(count, "slice long, part long, keys binary, wide binary, near binary")
    return found.groupBy("part").applyInPandas(
        add, "slice long, part long, wide binary, near binary, distinct_words long, all_words long, chosen_words long")


def own_counts(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For every entry, how often its key occurs in its own text."""
    _, at, counts = np.unique(rows * size + keys, return_inverse=True, return_counts=True)
    return counts[at]


def losses(words: np.ndarray, pairs: np.ndarray, follows: np.ndarray, scale: float, size: float, vocabulary: int,
           strength: float = 5.0, floor: float = 0.1) -> np.ndarray:
    """-log probability of each word after the one before it, from how often both and the pair were seen elsewhere.

    Probabilities of pairs are interpolated with those of words; counts are scaled to ``size`` words, so that
    two models smooth alike.
    """
    seen = words * scale
    chance = (seen + floor) / (size + floor * vocabulary)
    before = seen[:-1][follows[1:]]
    both = np.minimum(before, pairs * scale)
    chance[follows] = (both + strength * chance[follows]) / (before + strength)
    return -np.log(chance)


def score_domain(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Cross-entropy of every whole text under a target and a background model, and their difference.

    The background model counts the words and word pairs of all documents.  The target model counts
    all documents with label 1.  Both use one vocabulary, the distinct words of the corpus, and the background is
    scaled to the target's size, so that only what they have seen sets them apart.  A text's own words are taken
    out of the counts before it is scored.

    One row per document: its words, its loss per word under each model, and ``score``, target less
    background: the lower, the closer to the target.  Texts without a word (null and empty ones too) have
    losses and score 0.  Repeated rows are counted and scored each.
    """
    spark = docs.sparkSession
    slices = max((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE + 1, spark.sparkContext.defaultParallelism)
    # Labels go to the slice of their document as rows of their own, so that no text is shuffled to meet them.
    chosen = labels.where((F.col(label) == 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_label")).distinct()
    place = F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64(F.col("doc_id").cast("long"))), F.lit(slices))
    texts = docs.select("doc_id", "text", F.lit(False).alias("is_label")).unionByName(chosen).withColumn("slice", place)
    counts = saved(spark, corpus_counts(texts, slices), "word-pair-counts")
    facts = counts.where("slice = -1").agg(*(F.sum(c) for c in ("distinct_words", "all_words", "chosen_words"))).first()
    vocabulary, total, aim = (x or 0 for x in facts)
    size = float(max(1, aim))

    def score(part: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        part, chosen = split(part)
        keys, words, rows, pairs = tokens(part["text"])
        found = found.sort_values("part")
        ends = np.searchsorted(keys, np.array([((k + 1) << 64) // slices - 1 for k in found["part"].tolist()], np.uint64), "right")
        spans = np.diff(ends, prepend=0).tolist()
        wide, near = (np.concatenate([np.zeros(0, np.int64), *map(unpacked, found[name], spans)]) for name in ("wide", "near"))
        count = np.bincount(rows, minlength=len(part))
        follows = np.append(np.zeros(min(1, len(rows)), bool), rows[1:] == rows[:-1])
        own_words, own_pairs = own_counts(words, rows, len(keys)), own_counts(pairs, rows[follows], len(keys))
        member = chosen[rows]
        target, background = (np.bincount(rows, weights=x, minlength=len(part)) / np.maximum(1, count) for x in (
            losses(near[words] - own_words * member, near[pairs] - own_pairs * member[follows], follows, 1.0, size, vocabulary),
            losses(wide[words] - own_words, wide[pairs] - own_pairs, follows, size / max(1, total), size, vocabulary)))
        return pd.DataFrame({"doc_id": part["doc_id"].array, "n_words": count, "target_loss": target,
                             "background_loss": background, "score": target - background})

    sums = counts.where("slice >= 0").select("slice", "part", "wide", "near")
    return texts.groupBy("slice").cogroup(sums.groupBy("slice")).applyInPandas(score, SCORES)
