import math
import os
import random
import re

import numpy as np
import pytest

from urbansense.llm.quality import quality_scores


def test_held_out_accuracy(spark, tables_root):
    docs = spark.read.parquet(os.path.join(tables_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables_root, "sf0.1", "labels.parquet"))
    scores = quality_scores(docs, labels.where("doc_id % 3 > 0"))
    assert scores.count() == docs.count()
    held_out = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").selectExpr("quality", "int(score >= 0.3) as predicted")
    right = {(row.quality, row.predicted): row["count"] for row in held_out.groupBy("quality", "predicted").count().collect()}
    for label in (0, 1):
        assert right[label, label] >= 0.9 * sum(right.get((label, k), 0) for k in (0, 1))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "a b", 1), (3, "é " * 500, 1), (3, "é " * 500, 1)], "doc_id long, text string, x int")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 7)], "doc_id long, quality int")
    found = quality_scores(docs, labels).collect()
    assert len(found) == 5 and {row.score for row in found} == {2 / 3}
    both = quality_scores(docs, spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")).collect()
    assert all(0 <= row.score <= 1 for row in both)
    assert quality_scores(docs.limit(0), labels.limit(0)).count() == 0


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    pairs = list(zip(words, words[1:]))
    share = lambda characters: math.sqrt(sum(c in characters for c in text) / max(1, len(text)))
    return [
        math.log1p(len(words)),
        math.log1p(sum(map(len, words)) / max(1, len(words))),
        math.sqrt(len(set(words)) / max(1, len(words))),
        math.sqrt(1 - len(set(pairs)) / max(1, len(pairs))),
        math.sqrt(sum(a == b for a, b in pairs) / max(1, len(pairs))),
        math.log1p(max((len(word.encode()) for word in words), default=0)),
        *map(share, ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>{}[]=_/\\@^~+", "!?", ".,;:", "éß", "\n"]),
    ]


def test_scores_match_a_plain_discriminant(spark):
    rng = random.Random(6)
    alphabets = "abcdeé XY.,\n  ", "abß12#!? \n Z   "
    texts = ["".join(rng.choice(alphabets[k % 2 if rng.random() < 0.9 else 0]) for _ in range(rng.randrange(20, 200))) for k in range(300)]
    labels = [(k, k % 2) for k in range(200)]
    x = np.array([plain_statistics(text) for text in texts])
    groups = [x[[k for k, label in labels if label == wanted]] for wanted in (0, 1)]
    spreads = [np.cov(group.T, bias=True) for group in groups]
    common = np.diag(sum(np.diag(spread) for spread in spreads) / 2 + 1e-6)
    density = []
    for group, spread in zip(groups, spreads):
        shrunk, off = 0.9 * spread + 0.1 * common, x - group.mean(axis=0)
        density.append(-0.5 * np.einsum("ni,ij,nj->n", off, np.linalg.inv(shrunk), off) - 0.5 * math.log(np.linalg.det(shrunk)))
    expected = 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = {row.doc_id: row.score for row in quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert [found[k] for k in range(len(texts))] == pytest.approx(expected.tolist(), abs=1e-6)
