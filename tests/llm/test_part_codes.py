import math

import numpy as np
import pytest

from urbansense.llm import part_codes
from urbansense.llm.part_codes import encode_parts, fit_codebooks, usable_vectors


def plain_codebooks(vectors, parts, entries, rounds):
    """Codebooks, codes and errors by comparing every part with every entry."""
    points = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    books = points[:, :entries].copy()
    for left in range(rounds, -1, -1):
        distances = ((points[:, :, None] - books[:, None]) ** 2).sum(-1)
        codes = distances.argmin(-1)
        for part in range(parts * (left > 0)):
            for entry in set(codes[part]):
                members = points[part][codes[part] == entry]
                books[part, entry] = members.sum(0) // len(members)
    return books, codes.T, distances.min(-1).sum(0)


@pytest.mark.parametrize("leaves", [part_codes.LEAVES, 1, 20])
@pytest.mark.parametrize("spread", [0.01, 0.5])
def test_codes_equal_those_of_comparing_all_entries(spark, monkeypatch, leaves, spread):
    monkeypatch.setattr(part_codes, "LEAVES", leaves)
    monkeypatch.setattr(part_codes, "BLOCK_BYTES", 4000)
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 12)) * spread).tolist()
    vectors += vectors[:5] * 20
    odd = [None, [None] + [0.1] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [0.5] * 13, []]
    rows = [(k, vector, "unused") for k, vector in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows[::-1], "vec_id long, embedding array<double>, code string")
    usable = usable_vectors(frame)
    books = fit_codebooks(usable, parts=4, entries=10)
    expected_books, codes, errors = plain_codebooks(vectors, 4, 10, 2)
    assert (books == expected_books).all()
    found = {r.vec_id: (list(r.code), r.error) for r in encode_parts(usable, books).collect()}
    assert found == {k: (codes[k].tolist(), errors[k]) for k in range(len(vectors))}


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    empty = usable_vectors(spark.createDataFrame([], schema))
    assert encode_parts(empty, fit_codebooks(empty)).count() == 0
    # Fewer components than parts, fewer vectors than entries, ids that are missing or repeated, and a huge number.
    few = usable_vectors(spark.createDataFrame([(None, [1.0, 3e38]), (1, [0.0, 0.0]), (1, [0.0, 0.0])], schema))
    codes = encode_parts(few, fit_codebooks(few)).collect()
    assert sorted((r.vec_id or 0, r.error) for r in codes) == [(0, 0), (1, 0), (1, 0)]
