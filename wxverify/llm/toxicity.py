"""Toxicity scores with evidence: the nearest labelled examples by exact TF-IDF cosine."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxverify.llm.hashing import LETTERS, word_hashes
from wxverify.llm.shared import labelled_sample, saved, text_slices, with_scores

#: Examples per block of the index.
BLOCK = 16
#: Terms whose weights are kept as a table, and blocks that are searched between two looks at the k-th best.
COMMON, STEP = 128, 32
#: Bytes of the packed index in one row.
PIECE = 4_000_000
SCORED = "score: double; evidence: array<struct<doc_id: long, label: int, similarity: double>>"


def word_counts(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word and how often it occurs there, for every different word of every text."""
    hashes, rows = word_hashes(texts, LETTERS)
    words, at = np.unique(hashes, return_inverse=True)
    keys, times = np.unique(rows * max(1, len(words)) + at, return_counts=True)
    return keys // max(1, len(words)), words[keys % max(1, len(words))], times


def places(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each value stands in an ascending array, or -1."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


class Vocabulary:
    """All words of the examples, by hash and numbered by falling frequency, with their inverse document frequencies."""

    def __init__(self, words: np.ndarray, examples: int):
        self.words, counts = np.unique(words, return_counts=True)
        self.number = np.empty(len(counts), np.int64)
        self.number[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        self.idf, self.new = np.log((examples + 1) / counts), np.log(examples + 1)

    def vectors(self, rows: np.ndarray, words: np.ndarray, times: np.ndarray,
                count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Terms and weights of every text.  Words that no example has count in the norm, which is 1, but have no term."""
        at = places(words, self.words)
        known = at >= 0
        idf = np.full(len(words), self.new)
        idf[known] = self.idf[at[known]]
        weights = (1 + np.log(times)) * idf
        weights /= np.sqrt(np.bincount(rows, weights=weights ** 2, minlength=count))[rows]
        rows, terms, weights = rows[known], self.number[at[known]], weights[known]
        cuts = np.searchsorted(rows, np.arange(count + 1))
        return [(terms[a:b], weights[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


class ExampleIndex:
    """Example vectors in blocks: inverted lists for most terms, and a table with block maxima for the most common ones.

    The lists are short and give every example's share of the cosine at once.  The best share in a block and
    the block's largest weights of the common terms bound the cosine of all its examples, so a search that takes the
    blocks by falling bound may stop, exactly, once the bound is below the k-th best cosine.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        main = [int(t[np.argmax(w)]) for t, w in vectors]
        usual = [int(t[np.argmax(w * (t < COMMON))]) for t, w in vectors]  # tells languages apart
        order = np.lexsort((ids, main, usual))  # like examples lie in one block
        self.ids, self.labels = ids[order], labels[order]
        self.blocks, self.common = -(-len(ids) // BLOCK), min(COMMON, terms)
        term = np.concatenate([np.zeros(0, np.int64)] + [vectors[k][0] for k in order])
        weight = np.concatenate([np.zeros(0)] + [vectors[k][1] for k in order])
        example = np.repeat(np.arange(len(order)), [len(vectors[k][0]) for k in order])
        often = term < self.common
        self.table = np.zeros((self.blocks * BLOCK, self.common))
        self.table[example[often], term[often]] = weight[often]
        self.table = self.table.reshape(self.blocks, BLOCK, self.common)
        self.most = self.table.max(axis=1)
        by_term = np.flatnonzero(~often)[np.argsort(term[~often], kind="stable")]
        self.example, self.weight = example[by_term].astype(np.int32), weight[by_term]
        self.first = np.searchsorted(term[by_term], np.arange(terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, but: int | None = None) -> list[tuple[float, int]]:
        """Cosine and place of the k most similar examples (ties: smaller id), leaving out the id ``but``."""
        if not len(terms) or not self.blocks:
            return []
        often = terms < self.common
        wanted = np.zeros(self.common)
        wanted[terms[often]] = weights[often]
        low = self.first[terms[~often]]
        size = self.first[terms[~often] + 1] - low
        entry = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        shares = np.bincount(self.example[entry], weights=self.weight[entry] * np.repeat(weights[~often], size),
                             minlength=self.blocks * BLOCK).reshape(self.blocks, BLOCK)
        bounds = shares.max(axis=1) + self.most @ wanted
        order, cosines, found, least = np.argsort(-bounds, kind="stable"), [], [], 0.0
        for step in range(0, self.blocks, STEP):
            blocks = order[step:step + STEP]
            blocks = blocks[(bounds[blocks] > 0) & (bounds[blocks] >= least - 1e-9)]
            if not len(blocks):
                break
            cosine = (shares[blocks] + self.table[blocks] @ wanted).ravel()
            at = np.flatnonzero((cosine > 0) & (cosine >= least - 1e-9))
            place = blocks[at // BLOCK] * BLOCK + at % BLOCK
            other = self.ids[place] != but if but is not None else slice(None)
            cosines.append(cosine[at][other])
            found.append(place[other])
            every = np.concatenate(cosines)
            if len(every) >= k:
                least = np.partition(every, -k)[-k]
        if not found:
            return []
        every, place = np.concatenate(cosines).round(9), np.concatenate(found)
        best = np.lexsort((self.ids[place], -every))[:k]
        return list(zip(every[best].tolist(), place[best].tolist()))


class ExampleVotes:
    """Votes of the nearest examples, weighted by similarity, and a text's telling words: the inputs of the calibration."""

    def __init__(self, telling: np.ndarray, examples: pd.DataFrame, neighbours: int):
        self.telling, self.neighbours = np.sort(telling), neighbours
        rows, words, times = counted(examples)
        self.vocabulary = Vocabulary(words, len(examples))
        vectors = self.vocabulary.vectors(rows, words, times, len(examples))
        told = np.flatnonzero([len(t) > 0 for t, _ in vectors])
        ids, labels = (examples[c].to_numpy(np.int64)[told] for c in ("doc_id", "label"))
        self.index = ExampleIndex(ids, labels, [vectors[k] for k in told], len(self.vocabulary.words))

    def inputs(self, rows: np.ndarray, words: np.ndarray, times: np.ndarray, count: int,
               but: list[int] | None = None) -> tuple[np.ndarray, list[list[tuple[float, int]]]]:
        """Four numbers for each of ``count`` texts, and its nearest examples, without the one that ``but`` names."""
        vectors = self.vocabulary.vectors(rows, words, times, count)
        near = [self.index.nearest(*v, self.neighbours, x) for v, x in zip(vectors, but or [None] * count)]
        signs = 2 * self.index.labels - 1
        votes = np.array([sum(c * c * signs[p] for c, p in own) / sum(c for c, _ in own) if own else 0 for own in near], np.float64)
        tells = places(words, self.telling) >= 0
        kinds = np.log1p(np.bincount(rows[tells], minlength=count))
        hits, total = (np.bincount(rows, weights=x, minlength=count) for x in (times * tells, times))
        return np.column_stack([np.ones(count), votes, kinds, np.sqrt(hits / np.maximum(total, 1))]), near


def counted(examples: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_counts``, from columns that hold each text's words and how often they occur."""
    sizes = [len(w) for w in examples["words"]]
    words, times = (np.concatenate([np.zeros(0, np.int64), *examples[c]]).astype(np.int64) for c in ("words", "times"))
    return np.repeat(np.arange(len(sizes)), sizes), words.view(np.uint64), times


def calibration(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a small logistic regression."""
    fit = np.zeros(x.shape[1])
    for _ in range(25 if len(labels) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = (x * (weights * (labels - p))[:, None]).sum(axis=0) - 0.1 * fit
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(fit))
        fit += np.linalg.solve(bend, slope)
    return fit


_votes: dict[str, ExampleVotes] = {}


class SharedVotes:
    """Ships the packed index, which a task has built, to the workers; each worker unpacks it once.

    The driver only passes the bytes on.  Their number is bounded by the examples.
    """

    def __init__(self, examples: DataFrame, telling: np.ndarray, neighbours: int):
        def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frames = list(batches)
            if frames:
                known = pd.concat(frames).sort_values("doc_id", ignore_index=True)
                packed = pickle.dumps(ExampleVotes(telling, known, neighbours))
                for at in range(0, len(packed), PIECE):
                    yield pd.DataFrame({"at": [at], "size": [len(packed)], "data": [packed[at:at + PIECE]]})

        pieces = saved(examples.sparkSession, examples.repartition(1).mapInPandas(build, "at long, size long, data binary"),
                       "toxicity-index").collect()
        packed = b"".join(bytes(p["data"]) for p in sorted(pieces, key=lambda p: p["at"]))
        if not pieces and examples.isEmpty():
            none = pd.DataFrame({"doc_id": [], "label": [], "words": [], "times": []})
            packed = pickle.dumps(ExampleVotes(telling, none, neighbours))
        elif not pieces or len(packed) != pieces[0]["size"]:
            raise RuntimeError("the index of examples is incomplete")
        self.key, self.packed = uuid.uuid4().hex, examples.sparkSession.sparkContext.broadcast(packed)

    def get(self) -> ExampleVotes:
        if self.key not in _votes:
            _votes.clear()
            _votes[self.key] = pickle.loads(self.packed.value)
        return _votes[self.key]


def telling_terms(examples: DataFrame, lift: float, least: float, most: int) -> np.ndarray:
    """Words with ``lift`` times the odds in toxic examples, surely so (``least`` standard errors), in 0.5% of them or more."""
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, other = counts.get(1, 0), counts.get(0, 0)
    found = examples.select("label", F.explode("words").alias("term")).groupBy("term").agg(
        F.sum("label").alias("a"), F.count("*").alias("n"))
    a, b = F.col("a") + 0.5, F.col("n") - F.col("a") + 0.5
    odds = F.log(a / (toxic + 1 - a)) - F.log(b / (other + 1 - b))
    best = (found.where((F.col("a") > 1) & (F.col("a") >= 0.005 * toxic) & (odds >= np.log(lift)))
            .withColumn("z", odds / F.sqrt(1 / a + 1 / b)).where(F.col("z") >= least)
            .orderBy(F.desc("z"), "term").limit(most).toPandas())
    return best["term"].to_numpy(np.int64).view(np.uint64)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", docs_per_class: int = 6000,
                   lift: float = 20.0, least: float = 3.0, terms: int = 4096, neighbours: int = 15) -> DataFrame:
    """``docs`` with ``score`` (the probability of label 1) and the nearest examples of every whole text.

    Examples are about ``docs_per_class`` labelled documents of each class, among those for which ``learn`` holds; of
    exact copies with one label a single one counts.  Every word of a text counts for its neighbours.  The score is a
    calibrated vote of the nearest examples.  The calibration also weighs a text's telling words: at most ``terms``
    words with ``lift`` times the odds in toxic examples that occur in 0.5% of them or more.  Texts without a word (null
    and empty ones too) have no neighbours and get the rate of such texts.  Without examples every score is 0.5.
    Repeated rows score alike.
    """
    spark = docs.sparkSession

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch):
                rows, words, times = word_counts(part["text"])
                cuts = np.searchsorted(rows, np.arange(len(part) + 1))
                spans = list(zip(cuts[:-1], cuts[1:]))
                yield part[["doc_id", "label"]].assign(words=[words[a:b].view(np.int64) for a, b in spans],
                                                       times=[times[a:b] for a, b in spans])

    sample = labelled_sample(docs, labels, label, learn, docs_per_class)
    single = sample.groupBy("label", F.md5(F.coalesce("text", F.lit(""))).alias("copy")).agg(
        F.min_by(F.struct("doc_id", "text"), "doc_id").alias("own")).select("own.*", "label")
    examples = saved(spark, single.mapInPandas(prepare, "doc_id long, label int, words array<long>, times array<long>"), "toxicity-examples")
    votes = SharedVotes(examples, telling_terms(examples, lift, least, terms), neighbours)

    def own_inputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, _ = votes.get().inputs(*counted(batch), len(batch), batch["doc_id"].tolist())
            yield pd.DataFrame(x, columns=list("abcd")).assign(doc_id=batch["doc_id"].array, label=batch["label"].array)

    spread = examples.repartition(spark.sparkContext.defaultParallelism)
    known = spread.mapInPandas(own_inputs, "a double, b double, c double, d double, doc_id long, label int").toPandas()
    known = known.sort_values("doc_id", ignore_index=True)
    real = {r[label]: r["count"] for r in labels.where(learn).groupBy(label).count().collect()}
    weight = np.array([real.get(k, 0) / max(1, (known["label"] == k).sum()) for k in (0, 1)])
    marks = known["label"].to_numpy(np.int64)
    fit = calibration(known[list("abcd")].to_numpy(np.float64), marks, (weight / max(1e-9, weight.max()))[marks])

    def score(texts: pd.Series) -> pd.DataFrame:
        model = votes.get()
        x, near = model.inputs(*word_counts(texts), len(texts))
        ids, labels_of = model.index.ids, model.index.labels
        return pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30))), "evidence": [
            [(int(ids[p]), int(labels_of[p]), float(c)) for c, p in own[:3]] for own in near]})

    return with_scores(docs, score, SCORED)
