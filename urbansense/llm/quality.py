"""Score text quality by regularised quadratic discriminant analysis.

Each class of labelled texts is a normal distribution over transformed document
statistics. Its covariance is shrunk towards a common diagonal, and a text's
score follows from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbansense.llm.arrays import SPACES, RangeHashes, slabs, text_bytes, word_bounds
from urbansense.llm.storage import saved

SHRINKAGE = 0.1
_BYTES = np.arange(256)
_CHARACTER = _BYTES & 0xC0 != 0x80
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "symbols": np.isin(_BYTES, list(b"#*$%&|<>{}[]=_/\\@^~+")),
    "calls": np.isin(_BYTES, list(b"!?")),
    "stops": np.isin(_BYTES, list(b".,;:")),
    "accents": _BYTES >= 0xC0,
    "lines": _BYTES == 10,
}
STATISTICS = ["words", "word_length", "distinct_words", "repeated_pairs", "repeated_neighbours", "longest_word", *_KINDS]


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text: logarithms of sizes, square roots of shares."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_bounds(data, offsets)
    words, texts = np.diff(first), len(column)
    owner = np.repeat(np.arange(texts), words)
    hashes = RangeHashes.of_bytes(data).of(starts, ends)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[at])

    def distinct(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
        _, one = np.unique(values * np.uint64(0x9E3779B97F4A7C15) + owners.astype(np.uint64), return_index=True)
        return np.bincount(owners[one], minlength=texts)

    some, characters = np.maximum(words, 1), np.maximum(per_text(_CHARACTER[data], offsets), 1)
    neighbours = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = np.maximum(words - 1, 1)
    same = np.bincount(owner[neighbours[hashes[neighbours] == hashes[neighbours + 1]]], minlength=texts)
    longest = np.zeros(texts)
    np.maximum.at(longest, owner, ends - starts)
    columns = [
        np.log1p(words),
        np.log1p(per_text(_CHARACTER[data] & ~SPACES[data], offsets) / some),
        np.sqrt(distinct(hashes, owner) / some),
        np.sqrt(1 - distinct(hashes[neighbours] * np.uint64(3) + hashes[neighbours + 1], owner[neighbours]) / pairs),
        np.sqrt(same / pairs),
        np.log1p(longest),
        *(np.sqrt(per_text(kind[data], offsets) / characters) for kind in _KINDS.values()),
    ]
    return np.stack(columns, axis=1)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches, 1):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(statistics(batch.column(1))), pa.list_(pa.float64()))], ["id", "x"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each class in a partition: its size, sums of statistics and sums of their products, one number a row."""
    size, total = len(STATISTICS) + 1, {}
    for batch in batches:
        if batch.num_rows:
            labels = batch.column(1).to_numpy()
            x = np.column_stack([np.ones(batch.num_rows), batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)])
            for label in (0, 1):
                total[label] = total.get(label, 0) + x[labels == label].T @ x[labels == label]
    for label, sums in total.items():
        yield pa.RecordBatch.from_arrays([pa.repeat(label, size * size), pa.array(np.arange(size * size)), pa.array(sums.ravel())], ["label", "place", "total"])


class Discriminant:
    """Two normal distributions, each kept as its share, mean and Cholesky factor."""

    def __init__(self, sums: np.ndarray, shrinkage: float = SHRINKAGE):
        """``sums``: of each class, the products of all pairs of statistics, after a constant 1, summed over its texts."""
        counts = sums[:, 0, 0]
        self.known = bool((counts > 0).all())
        self.prior = (counts[1] + 1) / (counts.sum() + 2)
        if self.known:
            self.means = sums[:, 0, 1:] / counts[:, None]
            spread = sums[:, 1:, 1:] / counts[:, None, None] - self.means[:, :, None] * self.means[:, None, :]
            common = np.diag(np.average([np.diag(s) for s in spread], axis=0, weights=counts) + 1e-6)
            self.factors = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * common)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1; its share in the labels if a class has none."""
        if not self.known:
            return np.full(len(x), self.prior)
        density = []
        for mean, factor in zip(self.means, self.factors, strict=True):
            distance = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * (distance**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        difference = density[1] - density[0] + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def _scored(model: Discriminant):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["id", "score"])

    return scored


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """Score all texts by a model learned from all ``labels`` (``id_column``, ``label_column`` of 0 or 1).

    Returns ``id_column`` and ``score``, the probability of label 1 from 0 to 1.
    Only a text's own statistics enter its score.

    Null texts are empty, and score like other texts without words. Other labels
    than 0 and 1 are left out; without texts of both, all scores are the share of
    label 1. Repeated rows are scored, and learned from, each time. An empty table
    gives no rows.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    measured = saved(source.mapInArrow(_measured, f"id {id_type}, x array<double>"))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    sums = measured.join(known, "id").select("x", "label").mapInArrow(_moments, "label long, place long, total double")
    size = len(STATISTICS) + 1
    totals = np.zeros((2, size * size))
    for row in sums.groupBy("label", "place").agg(F.sum("total").alias("total")).collect():
        totals[row.label, row.place] = row.total
    return measured.mapInArrow(_scored(Discriminant(totals.reshape(2, size, size))), f"id {id_type}, score double").withColumnRenamed("id", id_column)
