import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from urbansense.llm.components import connected_components
from urbansense.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def shingles(text, words):
    found = WORD.findall((text or "").translate(LOWER))
    if not found:
        return set()
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))}


def brute_force(rows, words, percent):
    parent = {doc: doc for doc, _ in rows}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    sets = {doc: shingles(text, words) for doc, text in rows}
    for a in sets:
        for b in sets:
            union = len(sets[a] | sets[b])
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * union:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(doc, len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


def edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_match_all_pairs(spark):
    rng = random.Random(5)
    rows = [(1000, ""), (1001, None), (1002, " \n\t"), (1003, "One"), (1004, "oNE"), (1005, "É one"), (1006, "é one")]
    for base in range(6):
        words = [f"b{base}x{rng.randrange(500)}" for _ in range(150)]
        rows += [(base * 40 + k, edited(words, rng, rng.randrange(9))) for k in range(40)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in ((3, 85), (5, 80)):
        found = near_duplicates(frame, words=words, percent=percent).collect()
        assert {tuple(row) for row in found} == brute_force(rows, words, percent)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(7, "a b c d e f", 1, 2), (7, "a b c d e f", 1, 2), (3, "a b c d e f", 1, 2), (None, "a b c d e f", 1, 2), (9, "x", 1, 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id int, component_id int")
    found = sorted((tuple(row) for row in near_duplicates(frame).collect()), key=str)
    assert found == [(3, 2, 3, True), (7, 2, 3, False), (7, 2, 3, False), (9, 1, 9, True), (None, 2, None, True)]
    assert near_duplicates(frame.limit(0)).count() == 0


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_connected_components_reach_the_smallest_id(spark, pairs):
    found = {row.id: row.component for row in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = {v: v for pair in pairs if pair[0] != pair[1] for v in pair}
    for _ in expected:
        for a, b in pairs:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    assert found == expected


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    assert {row.component for row in connected_components(chain).collect()} == {0}
