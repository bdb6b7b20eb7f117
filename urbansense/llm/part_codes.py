"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The distinct parts of a block of vectors, in lexicographic order, are the leaves of a
trie. A depth-first walk carries the distances to all entries, summed over the
dimensions so far, so that parts with a common prefix share the work for it. Only
sums by entry leave a task while codebooks are fitted, never the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scaled components beyond this count as this, so that squared distances and their sums stay exact.
LARGEST = 1 << 24
# Vectors are worked in blocks of about so many bytes.
BLOCK_BYTES = 1 << 24
# A subtree with so few leaves is walked level by level, all its nodes at once.
LEAVES = 2048


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each point; ``points`` are distinct and in lexicographic order."""
    count, width = points.shape
    new_prefix = np.ones((count, width), bool)
    new_prefix[1:] = np.logical_or.accumulate(points[1:] != points[:-1], axis=1)
    nearest, distance = np.empty(count, np.int64), np.empty(count, np.int64)
    todo = [(0, count, 0, np.zeros((1, len(entries)), np.int64))] if count else []
    while todo:
        first, end, depth, sums = todo.pop()
        nodes = np.array([first])
        large = end - first > LEAVES
        while depth < width:
            below = first + np.flatnonzero(new_prefix[first:end, depth])
            parents = np.searchsorted(nodes, below, "right") - 1
            sums = sums[parents] + (points[below, depth, None] - entries[:, depth]) ** 2
            nodes, depth = below, depth + 1
            if large:
                break
        if large and depth < width:
            ends = np.append(nodes[1:], end)
            todo += [(nodes[k], ends[k], depth, sums[k : k + 1]) for k in reversed(range(len(nodes)))]
        else:
            nearest[first:end] = sums.argmin(axis=1)
            distance[first:end] = sums.min(axis=1)
    return nearest, distance


def _distinct(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct points in lexicographic order, how often each occurs, and the number of each given point's."""
    order = np.lexsort(points.T[::-1])
    ordered = points[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
    number = np.empty(len(points), np.int64)
    number[order] = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    return ordered[heads], np.diff(np.append(heads, len(points))), number


def _parts(vectors: pa.Array, parts: int, scale: float) -> np.ndarray:
    """Scaled whole components by part, vector and place; the last part is filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    whole = np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)
    width = max(1, -(-whole.shape[1] // parts))
    whole = np.pad(whole, ((0, 0), (0, parts * width - whole.shape[1])))
    return whole.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if size:
        yield pa.concat_batches(held)


def _summed(codebooks: np.ndarray, scale: float):
    """Sum and number of the parts nearest to each entry, over all vectors of a task."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for block in _blocks(batches):
            for k, points in enumerate(_parts(block.column(1), len(codebooks), scale)):
                leaves, weights, _ = _distinct(points)
                entry, _ = nearest_entries(leaves, codebooks[k])
                np.add.at(sums[k], entry, leaves * weights[:, None])
                np.add.at(counts[k], entry, weights)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "entry", "n", *(f"sum_{k}" for k in range(sums.shape[2]))])

    return summed


def _coded(codebooks: np.ndarray, scale: float):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            code, error = np.empty((len(block), len(codebooks)), np.uint8), np.zeros(len(block), np.int64)
            for k, points in enumerate(_parts(block.column(1), len(codebooks), scale)):
                leaves, _, number = _distinct(points)
                entry, distance = nearest_entries(leaves, codebooks[k])
                code[:, k] = entry[number]
                error += distance[number]
            codes = pa.array([row.tobytes() for row in code], pa.binary())
            yield pa.RecordBatch.from_arrays([block.column(0), codes, pa.array(error)], ["id", "code", "error"])

    return coded


def usable_vectors(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """Rows whose vector is there, holds neither nulls nor non-finite numbers, and has the most frequent length of these (of equally frequent ones the greatest)."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col(vector_column).isNotNull() & finite)
    sizes = sound.groupBy(F.size(vector_column).alias("length")).agg(F.count("*").alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("length")).first()
    return sound.where(F.size(vector_column) == (usual.length if usual else 0))


def fit_codebooks(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256
) -> np.ndarray:
    """Codebooks for ``encode_parts``, as whole numbers by part, entry and place.

    ``vectors`` come from ``usable_vectors``. Components are multiplied by
    ``scale`` and rounded down. Each part's codebook starts as that part of the vectors
    with the smallest ids; each of ``rounds`` rounds moves every entry to the mean, rounded
    down, of the parts nearest to it. An entry without parts stays. Rows without id come last, and
    rows with one id in the order of their vectors. Fewer vectors than ``entries``
    (256 at most) make smaller codebooks; none make empty ones.
    """
    source = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    first = source.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    codebooks = np.ascontiguousarray(_parts(pa.array([row.vector for row in first], pa.list_(pa.float64())), parts, scale))
    places = [f"sum_{k}" for k in range(codebooks.shape[2])]
    for _ in range(rounds):
        sums = source.mapInArrow(_summed(codebooks, scale), "part long, entry long, n long, " + ", ".join(f"{x} long" for x in places))
        # One row for each entry of each part.
        for row in sums.groupBy("part", "entry").agg(*(F.sum(x).alias(x) for x in ["n", *places])).collect():
            codebooks[row.part, row.entry] = [row[x] // row.n for x in places]
    return codebooks


def encode_parts(vectors: DataFrame, codebooks: np.ndarray, id_column: str = "vec_id", vector_column: str = "embedding", *, scale: float = 256) -> DataFrame:
    """Number of the nearest codebook entry for each part of each vector.

    ``vectors`` come from ``usable_vectors``. Returns ``id_column``, ``code`` (a byte for each part) and
    ``error``, the squared distances summed over all parts; the lower of two entries
    equally near counts. Scaled components beyond 2^24 count as 2^24. Repeated rows are
    encoded each time; an empty table gives no rows.
    """
    source = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_coded(codebooks, scale), f"id {id_type}, code binary, error long").withColumnRenamed("id", id_column)
