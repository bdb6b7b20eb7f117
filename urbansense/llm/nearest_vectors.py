"""Nearest neighbours with randomly rotated one-bit codes.

A vector is rotated at random and kept as the signs of its coordinates, then the
signs of what these leave of it, and so on. The codes give an estimate of any inner
product, and the length of the rest bounds its error, whatever the vectors are.
Only vectors whose bound reaches the best exact scores found so far are compared
in full, so none of the nearest is lost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbansense.llm.storage import saved

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
# Queries that a task looks up in a block of codes at a time.
CHUNK = 32
# One-bit codes of a vector. More codes leave fewer pairs to compare in full, but take longer to look up.
CODES = 3
# Share of the product of both lengths by which rounding can change an estimate.
ROUNDING = 1e-9


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Packed signs of rotated vectors and of what earlier signs leave, each with its weight, and the greatest error for a query of length 1."""
    rest, codes = vectors @ turn.T, []
    for _ in range(CODES):
        weight, positive = np.abs(rest).mean(axis=1), rest > 0
        codes.append((np.packbits(positive, axis=1), weight))
        rest = rest - np.where(positive, 1, -1) * weight[:, None]
    return codes, np.linalg.norm(rest, axis=1) + ROUNDING * np.linalg.norm(vectors, axis=1)


def estimates(codes: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Inner products of queries and coded vectors, by looking up eight signs at a time."""
    rotated = queries @ turn.T
    padded = np.zeros((len(queries), -(-rotated.shape[1] // 8) * 8))
    padded[:, : rotated.shape[1]] = rotated
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    tables = np.einsum("qbk,sk->bqs", padded.reshape(len(queries), -1, 8), signs)
    return sum(weight * sum(table[:, column] for table, column in zip(tables, signs_of.T, strict=True)) for signs_of, weight in codes)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _search(vectors: pa.Table, queries: pa.Table, *, count: int, seed: int) -> pa.Table:
    """The nearest vectors of one block for each query of one block."""
    found = []
    if vectors.num_rows and queries.num_rows:
        base, wanted = _matrix(vectors["vector"]), _matrix(queries["vector"])
        ids, own = vectors["id"].to_numpy(), queries["id"].to_numpy()
        turn = rotation(base.shape[1], seed)
        codes, error = encode(base, turn)
        for start in range(0, len(wanted), CHUNK):
            chunk = wanted[start : start + CHUNK]
            guess = estimates(codes, chunk, turn)
            for k, query in enumerate(chunk):
                others = ids != own[start + k]
                guess[k][~others] = -np.inf
                least = -np.inf
                if len(base) > 4 * count:
                    first = np.argpartition(guess[k], -4 * count)[-4 * count :]
                    exact = np.where(others[first], (base[first] * query).sum(axis=1), -np.inf)
                    least = np.partition(exact, -count)[-count]
                near = np.flatnonzero(others & (guess[k] + error * np.linalg.norm(query) >= least))
                exact = (base[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:count]
                found.append((np.full(len(best), own[start + k]), ids[near[best]], exact[best]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))


def nearest_vectors(vectors: DataFrame, queries: str, id_column: str = "vec_id", vector_column: str = "embedding", *, count: int = 20, seed: int = 7) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each row for which the SQL expression ``queries`` is true.

    Returns ``query_id``, ``rank`` from 1, ``id_column`` and ``score``, the inner
    product of the given vectors in double precision. Ties go to the smaller id.
    A query's own id is no candidate; with fewer others, all are returned.

    Only vectors of equal length are compared. Rows without id, and vectors that are null, zero, or
    with null or non-finite components, take no part. An empty table gives no rows.
    """
    usable = vectors.where(F.expr(queries) | F.lit(True)).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(F.expr(queries), F.lit(False)).alias("asks")
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = saved(usable.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)))
    rows, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = rows // VECTORS_PER_BLOCK + 1, asked // QUERIES_PER_BLOCK + 1

    def spread(rows: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        """Deal rows to blocks, and each block to all blocks of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(own)).alias(names[0])
        return rows.select("id", "vector", F.size("vector").alias("size"), block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1]))

    base = spread(usable, blocks, query_blocks, ("block", "query_block"))
    wanted = spread(usable.where("asks").dropDuplicates(["id"]), query_blocks, blocks, ("query_block", "block"))
    keys = ["size", "block", "query_block"]
    search = partial(_search, count=count, seed=seed)
    found = base.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(lambda a, b: search(a, b), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
