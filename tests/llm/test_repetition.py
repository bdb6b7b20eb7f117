import random
import re

from urbansense.llm.repetition import repetition_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text, passage):
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    lengths = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            lengths[i] = max(lengths[i], k)
    window, spans = set(), set()
    for i, k in enumerate(lengths):
        window.update(range(i, i + 3) if k >= 3 else ())
        spans.update(range(i, i + k) if k >= passage else ())
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(window), len(spans), max(lengths, default=0)


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "\n", "a", "a a a a a a a", "é|ß <b>\r\né|ß <b>\r\n\x0b\n", "x y\nx y\n\nx y ", "\na b\na b"]
    for _ in range(60):
        texts.append("".join(rng.choice(["a", "b", "é"]) * rng.randrange(1, 3) + rng.choice([" ", " ", "\n"]) for _ in range(rng.randrange(90))))
    phrase = " ".join(f"p{k}" for k in range(120))
    texts += [phrase + " x " + phrase, " ".join(f"w{k}" for k in range(300)) + " # " + phrase[:90] + " - " + phrase[:90]]
    rows = [(None if k % 7 == 1 else k, k, text) for k, text in enumerate(texts)]
    found = repetition_rules(spark.createDataFrame(rows, "doc_id long, n_words long, text string"), passage=8).collect()
    assert len(found) == len(texts)
    assert sorted(tuple(row)[1:8] for row in found) == sorted(brute_force(text, 8) for text in texts)
    verdicts = {row.doc_id: (row.base_failed, row.kept) for row in found}
    assert verdicts[len(texts) - 2] == (True, False) and verdicts[len(texts) - 1] == (False, True)
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_and_wide_repeats_fail_by_themselves(spark):
    def text(alone, repeated):
        phrase = " ".join(f"p{k}" for k in range(repeated))
        return f"{' '.join(f'w{k}' for k in range(alone))} {phrase} # {phrase}"

    # At the limit of 100 words in one repeat and one over; then 44 % and 46 % of the words in repeats of 50.
    texts = [text(300, 100), text(300, 101), text(126, 50), text(114, 50)]
    found = repetition_rules(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row.longest_repeat for row in found] == [100, 101, 50, 50]
    assert [(row.base_failed, row.kept) for row in found] == [(False, True), (False, False), (False, True), (False, False)]
