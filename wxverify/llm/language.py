"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxverify.llm.hashing import text_groups
from wxverify.llm.shared import bounded_sample, summed_table, with_scores

BUCKETS = 1 << 16
LONGEST = 4
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and text number of every n-gram of 1 to 4 characters, in text order for each length.

    Texts are lower-cased and what lies between two words counts as one border character; an
    n-gram may begin or end with a border but never reaches across one.
    """
    for group in text_groups(texts):
        parts = [part.lower() for _, part in group]
        codes = np.frombuffer(("\n" + "\n".join(parts) + "\n").encode("utf-32-le", "replace"), "<u4")
        rows = np.repeat([row for row, _ in group], [len(p) + 1 for p in parts])
        rows = np.append(rows[:1], rows)
        letter = _letters()[codes]
        keep = letter.copy()
        keep[0] = True
        keep[1:] |= letter[:-1]
        codes, rows = np.where(letter, codes, 0)[keep].astype(np.uint32), rows[keep]
        inside = np.ones(len(codes), bool)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST + 1):
            count = len(codes) - n + 1
            if count <= 0:
                break
            grams = grams[:count] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
            if n > 2:
                inside = inside[:count] & (codes[n - 2:n - 2 + count] > 0)
            real = codes > 0 if n == 1 else inside[:count]
            first = min(n - 1, 1)  # a border belongs to the text before it
            yield ((grams * np.uint32(0x9E3779B1)) >> np.uint32(16))[real], rows[first:first + count][real]


def row_sums(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sums of ``values`` for each of ``count`` texts; ``rows`` is ascending."""
    out = np.zeros((count, *values.shape[1:]))
    if len(rows):
        starts = np.append(0, np.flatnonzero(rows[1:] != rows[:-1]) + 1)
        out[rows[starts]] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return out


def predict_language(docs: DataFrame, learn: Column, docs_per_language: int = 5000,
                     smoothing: float = 0.1) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for every whole text.

    The model counts n-grams in about ``docs_per_language`` documents of each value of ``lang``
    (those for which ``learn`` holds and text and lang are present).  Scores are posterior
    probabilities.  A null text, or one without a letter, is ``und`` with score 0; so is every text
    when there is nothing to learn from.  Repeated rows are predicted alike; a tie goes to the
    language that sorts first.
    """
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = bounded_sample(known.select("doc_id", "lang", "text"), "doc_id", "lang", docs_per_language)
    langs = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    place = {lang: k for k, lang in enumerate(langs)}

    def tabulate(batches: Iterable[pd.DataFrame]) -> np.ndarray:
        table = np.zeros(len(langs) * BUCKETS, np.int64)
        for batch in batches:
            own = batch["lang"].map(place).to_numpy(np.int64) * BUCKETS
            for grams, rows in letter_grams(batch["text"]):
                table += np.bincount(own[rows] + grams, minlength=len(table))
        return table

    counts = summed_table(sample, tabulate, len(langs) * BUCKETS).reshape(len(langs), BUCKETS).T + smoothing
    model = docs.sparkSession.sparkContext.broadcast(np.log(counts / counts.sum(axis=0)).astype(np.float32))

    def predict(texts: pd.Series) -> pd.DataFrame:
        total, found = np.zeros((len(texts), len(langs))), np.zeros(len(texts), bool)
        for grams, rows in letter_grams(texts) if langs else ():
            total += row_sums(model.value[grams], rows, len(texts))
            found[rows] = True
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if langs:
            odds = np.exp((total - total.max(axis=1, keepdims=True)) / LONGEST)  # the n-grams of each length overlap
            lang[found] = np.array(langs, object)[total.argmax(axis=1)[found]]
            score[found] = (1 / odds.sum(axis=1))[found]
        return pd.DataFrame({"lang_pred": lang, "score": score})

    return with_scores(docs, predict, "lang_pred: string; score: double")
