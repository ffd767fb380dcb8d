"""Helpers shared by the text operators: folds, saved tables, text slices and merged count tables."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.session import work_path

#: Counts per row when a count table is split for the shuffle.
TABLE_SLICE = 1 << 16


def fold_of(key: str, folds: int) -> Column:
    """A row's fold: crc32 of its key as text, modulo the number of folds (NULL keys count as '')."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared work folder and read back, so that lost executors cost no recomputation."""
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, by: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``by`` (all, where it has fewer), chosen by a hash of the key."""
    share = df.groupBy(by).agg(F.least(F.lit(1.0), F.lit(float(most)) / F.count("*")).alias("_share"))
    draw = (F.abs(F.xxhash64(F.col(key).cast("string"), F.lit("sample"))) % 1_000_003) / 1_000_003.0
    return df.join(F.broadcast(share), by).where(draw < F.col("_share")).drop("_share")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """doc_id, text and label of about ``most`` documents of each class, of those for which ``learn`` holds."""
    known = labels.where(learn & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = bounded_sample(known, "doc_id", "label", most)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def text_slices(frame: pd.DataFrame, text: str = "text", most: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Consecutive rows whose texts hold about ``most`` characters together; one longer text is a slice of its own."""
    size = frame[text].str.len().fillna(0).to_numpy(np.int64).cumsum()
    for _, part in frame.groupby(size // most, sort=False):
        yield part


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_scores(docs: DataFrame, score: Callable[[pd.Series], pd.DataFrame], kind: str) -> DataFrame:
    """``docs`` with the columns that ``score`` makes of its whole texts; a column of the same name is replaced.

    Only the texts go to Python, so rows keep their other columns whatever they hold.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            frame = texts.astype(object).to_frame("text")
            yield pd.concat([score(part["text"]) for part in text_slices(frame)], ignore_index=True)

    new = [c.split(":")[0].strip().lower() for c in kind.split(";")]
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    once = F.pandas_udf(run, f"struct<{kind.replace(';', ',')}>").asNondeterministic()  # else a filter computes it again
    found = unused_name(docs, "found")
    return docs.select(*kept, once("text").alias(found)).select(*kept, f"{found}.*")


TABLE_ROWS = "at long, lot int, width int, data binary"


def table_rows(table: np.ndarray, at: int = 0, lot: int | None = None) -> Iterator[pd.DataFrame]:
    """A task's table of counts as rows for ``summed_rows``; slices without a count are left out."""
    for low in range(0, len(table), TABLE_SLICE):
        part = table[low:low + TABLE_SLICE]
        if top := int(part.max()):
            width = 2 if top < 1 << 16 else 4 if top < 1 << 32 else 8
            yield pd.DataFrame({"at": [at + low], "lot": [TaskContext.get().partitionId() if lot is None else lot],
                                "width": [width], "data": [part.astype(f"<u{width}").tobytes()]})


def summed_rows(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of the tables of all tasks, of ``size`` counts.

    They are added up in two steps, so that no task adds more than about the square root of their
    number, and only the sum reaches the driver.
    """
    def add(frame: pd.DataFrame) -> pd.DataFrame:
        at = int(frame["at"].iloc[0])
        total = np.zeros(min(TABLE_SLICE, size - at), np.int64)
        for data, width in zip(frame["data"], frame["width"]):
            total += np.frombuffer(data, f"<u{width}").astype(np.int64)
        return next(table_rows(total, at, int(frame["lot"].iloc[0])))

    fan = max(1, math.isqrt(rows.rdd.getNumPartitions()))
    lots = rows.withColumn("lot", F.col("lot") % fan)
    sums = lots.groupBy("at", "lot").applyInPandas(add, TABLE_ROWS).groupBy("at").applyInPandas(add, TABLE_ROWS)
    total = np.zeros(size, np.int64)
    for found in sums.collect():
        part = np.frombuffer(found["data"], f"<u{found['width']}")
        total[found["at"]:found["at"] + len(part)] = part
    return total


def summed_table(df: DataFrame, tabulate: Callable[[Iterable[pd.DataFrame]], np.ndarray], size: int) -> np.ndarray:
    """One table of ``size`` counts for all rows; ``tabulate`` makes a task's table from its batches."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from table_rows(np.asarray(tabulate(batches), np.int64))

    return summed_rows(df.mapInPandas(partial, TABLE_ROWS), size)


def ordered_digests(rows: DataFrame, group: str, line: str, between: str) -> DataFrame:
    """group and sha256 (hex) of its lines, joined by ``between``.

    The rows of a group must come together and in order; they are read as a stream, however many there are.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = digest = None
        for batch in batches:
            done = []
            for now, text in zip(batch["group"], batch["line"]):
                if digest is None or now != key:
                    if digest is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = now, hashlib.sha256(text.encode())
                else:
                    digest.update(f"{between}{text}".encode())
            if done:
                yield pd.DataFrame(done, columns=[group, "sha256"])
        if digest is not None:
            yield pd.DataFrame([(key, digest.hexdigest())], columns=[group, "sha256"])

    kind = rows.schema[group].dataType.simpleString()
    return rows.select(F.col(group).alias("group"), F.col(line).alias("line")).mapInPandas(run, f"`{group}` {kind}, sha256 string")
