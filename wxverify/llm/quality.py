"""Quality scores: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from wxverify.llm.hashing import MARKS, SAME, runs, word_hashes
from wxverify.llm.language import row_sums
from wxverify.llm.shared import labelled_sample, with_scores

BUCKETS = 1 << 18
REPEAT = np.uint64(1)


def features(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of every feature, ordered by text.

    Words are runs of letters and digits or of punctuation, as written.  Features are single words
    and pairs; all pairs of a word with itself are one feature.  A value is the square root of the
    feature's share of its text, so that texts of any length have the same norm.
    """
    words, rows = word_hashes(texts, MARKS, SAME)
    pairs, pair_rows = runs(words, rows, 2)
    same_text = rows[1:] == rows[:-1]
    pairs[(words[1:] == words[:-1])[same_text]] = REPEAT
    keys = np.append(rows, pair_rows) * BUCKETS + np.append(words, pairs).astype(np.int64) % BUCKETS
    keys, counts = np.unique(keys, return_counts=True)
    rows = keys // BUCKETS
    totals = np.bincount(rows, weights=counts)
    return rows, keys % BUCKETS, np.sqrt(counts / totals[rows])


def follow_leader(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, labels: np.ndarray, passes: int = 10,
                  rate: float = 10.0, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Weights after ``passes`` over the examples, one update each; the last weight is the intercept."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    ends = np.searchsorted(rows, np.arange(len(labels)), "right")
    examples = [(np.append(buckets[a:b], BUCKETS), np.append(values[a:b], 1.0))
                for a, b in zip(np.append(0, ends[:-1]), ends)]

    def weights(at: np.ndarray | slice) -> np.ndarray:
        lead, past = z[at], n[at]
        return np.where(np.abs(lead) <= l1, 0, (np.sign(lead) * l1 - lead) / ((1 + np.sqrt(past)) / rate + l2))

    for _ in range(passes):
        for (at, x), label in zip(examples, labels):
            w = weights(at)
            loss = (1 / (1 + np.exp(-(w @ x))) - label) * x
            z[at] += loss - (np.sqrt(n[at] + loss * loss) - np.sqrt(n[at])) / rate * w
            n[at] += loss * loss
    return weights(slice(None))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality",
                  docs_per_class: int = 8000, docs_per_shard: int = 4000) -> DataFrame:
    """``docs`` with ``score`` (the probability of label 1) for every whole text.

    The model learns from about ``docs_per_class`` labelled documents of each class, among those for
    which ``learn`` holds, in parts of about ``docs_per_shard`` whose weights are averaged.  Null and empty texts have no
    features and get the intercept's score; without labels every score is 0.5.  Repeated rows score alike.
    """
    sample = labelled_sample(docs, labels, label, learn, docs_per_class)
    shards = -(-min(labels.count(), 2 * docs_per_class) // docs_per_shard) or 1

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if frames:
            own = pd.concat(frames).sort_values("doc_id", key=lambda k: k * 0x9E3779B1 % 1_000_003)  # mixes the classes
            w = follow_leader(*features(own["text"]), own["label"].to_numpy())
            yield pd.DataFrame({"weights": [w.astype(np.float32).tobytes()]})

    parts = sample.repartition(shards).mapInPandas(train, "weights binary")
    found = [np.frombuffer(r["weights"], np.float32) for r in parts.collect()]
    average = np.mean(found, axis=0) if found else np.zeros(BUCKETS + 1, np.float32)
    model = docs.sparkSession.sparkContext.broadcast(average)

    def score(texts: pd.Series) -> pd.DataFrame:
        rows, buckets, values = features(texts)
        odds = row_sums(model.value[buckets] * values, rows, len(texts)) + model.value[-1]
        return pd.DataFrame({"score": 1 / (1 + np.exp(-odds))})

    return with_scores(docs, score, "score: double")
