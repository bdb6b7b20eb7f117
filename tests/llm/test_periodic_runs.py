import hashlib
import random

import pytest

from urbansense.llm.jobs import periodic_run_summary
from urbansense.llm.periodic_runs import collapse_periodic_runs


def plain_runs(words, least=12):
    """Runs by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period) and end > start:
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_rest(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def made_up_texts():
    rng = random.Random(5)
    yield from [None, "", " \n", "one", " a" * 11, "a " * 12, "a b c " * 4 + "a b", "é ü " * 9 + "end", "x y " * 3000]
    one, two = ["a"], ["a", "b"]
    while len(two) < 300:
        one, two = two, two + one
    yield " ".join(two)
    for _ in range(300):
        words = []
        while len(words) < rng.choice([5, 40, 150]):
            stretch = [rng.choice("abcdé"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 30))]
            words += stretch * rng.randint(1, 5)
        yield rng.choice(["", " "]) + rng.choice([" ", "\n\t", "  "]).join(words) + rng.choice(["", "\n"])


@pytest.mark.parametrize("least", [12, 20])
def test_runs_equal_those_of_trying_every_period(spark, least):
    texts = dict(enumerate(made_up_texts()))
    rows = [(key, text, "unused") for key, text in texts.items()]
    docs = spark.createDataFrame([*rows, (None, "b " * 20, ""), (None, "b " * 20, "")], "doc_id long, text string, runs string")
    found = collapse_periodic_runs(docs, least=least).collect()
    assert [(r.runs, r.collapsed) for r in found if r.doc_id is None] == [([(0, 20, 1)], "b")] * 2
    found = {r.doc_id: r for r in found if r.doc_id is not None}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        words = (text or "").split()
        runs = plain_runs(words, least)
        assert [tuple(run) for run in found[key].runs] == runs
        assert found[key].collapsed == plain_rest(words, runs)
    assert collapse_periodic_runs(docs.limit(0)).count() == 0


def test_summary_describes_the_longest_run(spark):
    text = "a b " * 7 + "x " + "c d e " * 5
    docs = spark.createDataFrame([(1, text), (2, "c " * 12 + "d " * 12), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_run_summary(docs).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(rows[1])[1:] == (2, 15, 15, 3, 5000, sha("0,14,2\n15,15,3\n"), sha("a b x c d e"))
    assert tuple(rows[2])[1:6] == (2, 0, 12, 1, 12000)
    assert tuple(rows[3])[1:] == (0, None, None, None, None, sha(""), sha(""))
