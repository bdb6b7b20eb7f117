import itertools
import random
import re

import numpy as np
import pyarrow as pa

from urbansense.llm import secrets
from urbansense.llm.secrets import FEATURE_VALUES, Candidates, TagField, find_secrets, found_spans, mask_secrets, pattern_spans

# All credentials here are made up for the tests.
KEY = "AKIA" + "Q7" * 8


def test_patterns_by_plain_search():
    rng = random.Random(6)
    parts = ["PassWord", "token", "api_key", "APIKEY", "ſecret", "'", '"', " ", "=", ":", "\t", "é", "abc123def4567890", "0123456789abcdef", "Zz-_/+.=", KEY, "AKIA", "x" * 12]
    for _ in range(800):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        plain = [(m.start(), 0, m.end()) for m in re.finditer(r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
        plain += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        plain += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert pattern_spans(text) == sorted(plain)


def test_decoding_and_marginals_match_all_tag_sequences():
    rng = np.random.default_rng(2)
    field = TagField()
    field.weights, field.follow = rng.normal(size=field.weights.shape), rng.normal(size=(3, 3))
    run = np.array([1, 0, 0, 1, 1, 0, 0, 0], bool)
    features = np.stack([rng.integers(0, n, len(run)) for n in FEATURE_VALUES], axis=1)
    local, follow = field.weights[field.columns(features)].sum(axis=1), field.follow + secrets._FORBIDDEN
    chance, pairs = field._marginals(field.columns(features), secrets._steps(run), np.append(run[1:], True))
    tags, expected, expected_pairs = field.decode(features, run), np.zeros_like(chance), np.zeros((3, 3))
    for words in np.split(np.arange(len(run)), np.flatnonzero(run)[1:]):
        scores = {}
        for path in itertools.product(range(3), repeat=len(words)):
            whole = (2, *path, 2)
            scores[path] = local[words, list(path)].sum() + sum(follow[a, b] for a, b in itertools.pairwise(whole))
        assert tuple(tags[words]) == max(scores, key=scores.get)
        total = np.logaddexp.reduce(list(scores.values()))
        for path, score in scores.items():
            expected[words, list(path)] += np.exp(score - total)
            for pair in itertools.pairwise((2, *path, 2)):
                expected_pairs[pair] += np.exp(score - total)
    assert np.allclose(chance, expected) and np.allclose(pairs, expected_pairs)


def test_words_beside_a_pattern_stay_in_a_tagged_run():
    class Joined(TagField):
        def decode(self, features, run):
            return np.where(run, secrets.BEGIN, secrets.INSIDE)

    other = "wQ4r/T5y+U6i"
    text = f"é {other} {KEY} {other} {other}"
    (found,) = found_spans(pa.array([text]), Joined())
    assert [(secrets.KINDS[kind], text[a:b]) for a, kind, b in found] == [("tagged", other), ("access", KEY), ("tagged", f"{other} {other}")]


def test_words_after_a_cue_can_be_secrets_whatever_their_shape():
    secret = ["password=swordfish", "qwertyuiopas", "correct horse battery staple"]
    texts = pa.array([f"use {secret[0]} now", f"send bearer {secret[1]}", f"passphrase: {secret[2]}", "plain words only"])
    words = Candidates(texts)
    tags = np.full(len(words.start), secrets.OUTSIDE)
    for k, (row, start, end) in enumerate(zip(words.text, words.start, words.end, strict=True)):
        word = texts[int(row)].as_py()[start:end]
        if word in secret[row].split():
            tags[k] = secrets.INSIDE if word in ("horse", "battery", "staple") else secrets.BEGIN
    found = found_spans(texts, TagField().fit(words.features.astype(np.int64), words.run, tags))
    assert [[text.as_py()[a:b] for a, _, b in spans] for text, spans in zip(texts, found, strict=True)] == [*([x] for x in secret), []]


def test_the_field_adds_secrets_and_masks_them(spark):
    rng = random.Random(3)
    code = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = []
    for k in range(400):
        words = [rng.choice(["plain", "words", "2019-04-05T10", "room1234-b", "a@mail12.example.com"]) for _ in range(30)]
        if k % 4 == 0:
            words.insert(rng.randrange(30), rng.choice([f"password={code(18)}", f'token = "{code(40)}"', code(32)]))
        rows.append((k, " ".join(words), k))
    new = "é secret value: " + code(15) + "X" + code(15) + " plain"
    rows += [(900, new, 0), (901, None, 0), (902, "", 0), (None, KEY, 0), (None, KEY, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, secrets long")
    found = {row.doc_id: row.secrets for row in find_secrets(frame).collect()}
    assert [(x.kind, new[x.start : x.end]) for x in found[900]] == [("tagged", new.split()[3])]
    assert found[901] == found[902] == [] and found[None][0].kind == "access"
    assert all(bool(found[k]) == (k % 4 == 0) for k in range(400))
    masked = {row.doc_id: row.text for row in mask_secrets(frame).collect()}
    assert masked[900] == "é secret value: [SECRET] plain" and masked[901] is None and masked[None] == "[SECRET]"
    assert find_secrets(frame.limit(0)).count() == 0 == mask_secrets(frame.limit(0)).count()


PROSE = "the a river town walked slowly over under bridge winter summer bread window quiet because before many people house garden letter number street market".split()


def made_up(rng, kind):
    """A secret of a shape that the field was not shown: what stands before it, and itself."""
    code = lambda n, letters: "".join(rng.choices(letters, k=n))
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    return {
        "key pair": (f"AKIA{code(16, mixed[:26] + mixed[52:])} ", code(40, mixed + "+/")),
        "prefixed": ("", "ghp_" + code(36, mixed)),
        "client": ("client secret\t", code(32, mixed)),
        "bearer": ("Authorization: Bearer ", code(40, mixed)),
        "upper hex": ("token ", code(40, "0123456789ABCDEF")),
        "password": ("", "password=swordfish"),
        "passphrase": ("passphrase: ", "correct horse battery staple"),
        "web token": ("", ".".join(["eyJ" + code(33, mixed), code(80, mixed), code(43, mixed + "-_")])),
    }[kind]


def test_the_field_finds_shapes_that_no_pattern_knows(spark):
    rng = random.Random(12)
    prose = lambda words: [rng.choice(words) for _ in range(rng.randint(20, 120))]
    training = [(k, " ".join(prose(["des", "villes", "Straße", "nuit", "forêt", "2019", "chemin", "wagen", "brood"]))) for k in range(600)]
    field = secrets.learn_tags(spark.createDataFrame(training, "doc_id long, text string"))
    for kind in ("key pair", "prefixed", "client", "bearer", "upper hex", "password", "passphrase", "web token"):
        caught = 0
        for _ in range(100):
            words, (lead, secret) = prose(PROSE), made_up(rng, kind)
            before = " ".join(words[:10]) + " " + lead
            text = f"{before}{secret} {' '.join(words[10:])}"
            (found,) = found_spans(pa.array([text]), field)
            caught += any(k == 3 and a < len(before) + len(secret) and b > len(before) for a, k, b in found)
        assert caught >= 90, (kind, caught)
    look_alikes = ["2020-05-06T07:08:09", "anna.b12@mail.example.org", "https://example.org/river-town/2020?page=3", "report_20200506.pdf", "the password was changed", "a secret garden"]
    clean = pa.array([" ".join([*prose(PROSE), rng.choice(look_alikes), *prose(PROSE)]) for _ in range(300)])
    assert sum(map(bool, found_spans(clean, field))) <= 6
