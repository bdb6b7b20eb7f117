import random
from collections import Counter

import pytest

from urbansense.llm import repeated_passages
from urbansense.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, length):
    texts = {doc: (text or "").encode() for doc, text in rows}
    seen = Counter(text[k : k + length] for text in texts.values() for k in range(len(text) - length + 1))
    found = set()
    for doc, text in texts.items():
        gone = set()
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone.update(range(k, k + length))
        starts = [k for k in sorted(gone) if k - 1 not in gone]
        found.add((doc, len(text), len(gone), len(starts), bytes(b for k, b in enumerate(text) if k not in gone)))
    return found


@pytest.mark.parametrize("block", [repeated_passages.BLOCK, 2])
def test_every_repeated_byte_goes_and_no_other(spark, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    rng = random.Random(block)
    write = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [write(n) for n in (39, 40, 41, 60, 150)]
    texts = [None, "", "x" * 39, "y" * 40, "z" * 41, "ab" * 50, write(300)]
    texts += [write(rng.randrange(60)) + rng.choice(passages) + write(rng.randrange(60)) + rng.choice(passages)[rng.randrange(9) :] for _ in range(60)]
    texts += [texts[10], texts[10], texts[6][:200] + "!" + texts[6][200:]]
    rows = list(enumerate(texts))
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=40).collect()
    assert {(r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept)) for r in found} == brute_force(rows, 40)


def test_groups_over_many_blocks_settle_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 2)
    rng = random.Random(8)
    write = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    common, texts = write(40), []
    for _ in range(20):
        # Three texts share more than the others do, so blocks can hold two of them and one.
        beside = write(15)
        texts += [write(50) + common + beside + write(50) for _ in range(3)]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Every block comes in a batch of its own.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        found = remove_repeated_passages(frame, length=40).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {(r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept)) for r in found} == brute_force(rows, 40)


def test_missing_ids_and_empty_tables(spark):
    passage = "0123456789" * 5 + "end"
    frame = spark.createDataFrame([(None, passage, "a"), (4, "x" + passage, "b"), (5, passage, "c")], "doc_id long, text string, place string")
    found = {row.doc_id: bytes(row.kept).decode() for row in remove_repeated_passages(frame, length=50).collect()}
    assert found == {None: passage, 4: "x", 5: ""}
    assert remove_repeated_passages(frame.limit(0)).count() == 0
