import math
import random
import re
from collections import Counter

import pytest

from urbansense.llm import context_tree
from urbansense.llm.context_tree import language_model_scores

# Bytes before a byte that its probability depends on.
DEPTH = 6
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def sequential_tree(training):
    """Code the training texts bit by bit, then return a function that gives the next bit's probability."""
    counts, estimate = {}, {}
    for text in training:
        for context, prefix, bit in choices(text):
            for depth in range(DEPTH + 1):
                node = context[DEPTH - depth :], prefix
                pair = counts.setdefault(node, [0, 0])
                estimate[node] = estimate.get(node, 0.0) + math.log((pair[bit] + 0.5) / (sum(pair) + 1))
                pair[bit] += 1
    children = {}
    for context, prefix in counts:
        if context:
            children.setdefault((context[1:], prefix), []).append((context, prefix))
    weighted = {}
    for node in sorted(counts, key=lambda node: -len(node[0])):
        own = estimate[node]
        if len(node[0]) == DEPTH:
            weighted[node] = own
        else:
            below = sum(weighted[child] for child in children[node])
            weighted[node] = max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)

    def probability(context, prefix, bit, depth=0):
        node = context[DEPTH - depth :], prefix
        pair = counts.get(node, [0, 0])
        here = (pair[bit] + 0.5) / (sum(pair) + 1)
        if depth == DEPTH:
            return here
        share = 0.5 * math.exp(estimate.get(node, 0.0) - weighted.get(node, 0.0))
        return share * here + (1 - share) * probability(context, prefix, bit, depth + 1)

    return probability


def choices(text):
    data = bytes(DEPTH) + (text or "").translate(LOWER).encode() + b"\xff"
    for k in range(DEPTH, len(data)):
        for place in range(8):
            yield data[k - DEPTH : k], 1 << place | data[k] >> (8 - place), data[k] >> (7 - place) & 1


@pytest.mark.parametrize("block,packed", [(context_tree.BLOCK_BYTES, context_tree._PACKED), (300, 50)])
def test_scores_match_sequential_coding(spark, monkeypatch, block, packed):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", block)
    monkeypatch.setattr(context_tree, "_PACKED", packed)
    rng = random.Random(1)
    texts = [None, "", " \n", "É é Ab aB", *(" ".join(rng.choice(["to", "Toto", "tu", "é"]) for _ in range(rng.randrange(30))) for _ in range(40))]
    rows = [(k if k != 9 else None, text, k) for k, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item long")
    found = language_model_scores(frame, "item % 4 = 1").collect()
    training = [text for k, text in enumerate(texts) if k % 4 != 1]
    probability = sequential_tree(training)
    tokens = lambda text: [*WORD.findall((text or "").translate(LOWER)), None]
    seen = Counter(token for text in training for token in tokens(text))
    total = sum(seen.values())
    expected = []
    for k, text in enumerate(texts):
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in tokens(text))
        model = sum(math.log10(probability(*choice)) for choice in choices(text))
        expected.append((k % 4 == 1, len(tokens(text)), sum(t in seen for t in tokens(text)), total, base, model))
    assert len(found) == len(texts)
    for row, wanted in zip(sorted(tuple(r)[1:7] for r in found), sorted(expected), strict=True):
        assert row == pytest.approx(wanted, rel=1e-9)


def test_no_texts_and_no_training_texts(spark):
    frame = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert language_model_scores(frame.limit(0), "false").count() == 0
    row = language_model_scores(frame, "true").first()
    assert (row.train_tokens, row.n_known) == (0, 0) and row.bits_per_byte == pytest.approx(8)
