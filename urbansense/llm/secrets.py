"""Find credentials in texts by patterns and a linear-chain conditional random field.

Words that could hold a credential have eight bytes or more and a digit, or
stand at or shortly after a cue such as "password", whatever their shape. The
field tags runs of such words as begin, inside or outside from their shape, the
words before them and the text around them; Viterbi decoding picks the best
tags. All other words are outside. The field learns from a sample of texts, half
of them with made-up secrets of many shapes planted in them, and adds what the patterns miss.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbansense.llm.arrays import LOWER, slabs, text_bytes, word_bounds
from urbansense.llm.made_up_secrets import with_made_up_secrets

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# One of these is in every text that the first pattern matches.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CUES = (b"password", b"passwd", b"passphrase", b"secret", b"token", b"apikey", b"api_key", b"bearer", b"credential", b"private", b"auth")
LEAST_BYTES = 8
# Words after a cue that could hold a credential without looking like one.
CUE_REACH = 8
# Texts to learn from, about; with fewer, all.
TRAINING_TEXTS = 4000
TRAINING_ROUNDS = 150
# Tags: begin, inside, outside. Inside never follows outside.
BEGIN, INSIDE, OUTSIDE = range(3)
_FORBIDDEN = np.zeros((3, 3))
_FORBIDDEN[OUTSIDE, INSIDE] = -1e9
_BYTES = np.arange(256)
_DIGIT, _UPPER, _SMALL = ((_BYTES >= a) & (_BYTES <= b) for a, b in ((48, 57), (65, 90), (97, 122)))
_HEX = _DIGIT | ((_BYTES >= 97) & (_BYTES <= 102))
_CHARACTER = _BYTES & 0xC0 != 0x80
FEATURE_VALUES = (10, 5, 5, 5, 6, 4, 4, 5, 2, 2, 4, 3, 4)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of what the patterns find, in that order."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _values(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find, without names before the values."""
    return sorted((ASSIGN.match(text, start).start(2) if kind == 0 else start, kind, end) for start, kind, end in pattern_spans(text))


def _overlapped(spans: list[tuple[int, int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the ranges from ``starts`` to ``ends`` overlap any of the sorted ``spans``."""
    reach = np.maximum.accumulate([end for _, _, end in spans]) if spans else []
    before = np.searchsorted([start for start, _, _ in spans], ends)
    return np.append(reach, 0)[before - 1] > starts


class Candidates:
    """Words of some texts that could hold a credential, with their features."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        starts, ends, first = word_bounds(data, offsets)
        sums = lambda kind: np.append(0, np.cumsum(kind[data]))
        digits = sums(_DIGIT)
        cue = np.zeros(len(starts), bool)
        lower = LOWER[data].tobytes()
        for name in CUES:
            at = lower.find(name)
            while at >= 0:
                cue[np.searchsorted(starts, at, "right") - 1] = True
                at = lower.find(name, at + 1)
        place = np.arange(len(starts))
        latest = np.maximum.accumulate(np.where(cue, place, -1))
        after = np.where(latest >= np.repeat(first[:-1], np.diff(first)), place - latest, CUE_REACH + 1)
        shaped = (ends - starts >= LEAST_BYTES) & (digits[ends] > digits[starts])
        word = np.flatnonzero(shaped | (after <= CUE_REACH))
        a, b = starts[word], ends[word]
        self.text = np.searchsorted(first, word, "right") - 1
        characters = sums(_CHARACTER)
        base = characters[offsets[self.text]]
        self.start, self.end = characters[a] - base, characters[b] - base
        self.run = np.ones(len(word), bool)
        self.run[1:] = (word[1:] != word[:-1] + 1) | (self.text[1:] != self.text[:-1])

        size = b - a
        share = lambda totals: np.minimum(4, 4 * (totals[b] - totals[a]) // size)
        changes = np.zeros(len(data) + 1, np.int64)
        changes[1:-1] = np.cumsum(_DIGIT[data[1:]] != _DIGIT[data[:-1]]) if len(data) else 0
        turns = changes[b - 1] - changes[a] if len(word) else size
        inside = lambda characters: sums(np.isin(_BYTES, list(characters)))
        has = lambda totals: totals[b] > totals[a]
        dots = inside(b".@/")
        same_text = lambda back: word - back >= first[self.text]
        near = np.where(after[word] <= CUE_REACH, np.minimum(after[word], 3) + 1, 0)
        before = ends[np.maximum(word - 1, 0)] - 1
        # Whether the name before a word ends as if a value followed.
        asks = np.isin(data[ends - 1], list(b"=:"))[latest[word]] if len(word) else np.empty(0, bool)
        crowd = np.bincount(self.text[shaped[word]], minlength=len(column)) / np.maximum(np.diff(first), 1)
        hexes = sums(_HEX)
        self.features = np.stack(
            [
                np.digitize(size, [4, 8, 12, 16, 20, 24, 32, 48, 64]),
                share(digits),
                share(sums(_UPPER)),
                share(sums(_SMALL)),
                np.digitize(turns, [1, 2, 4, 6, 9]),
                has(inside(b"=:")) + 2 * has(inside(b"\"'`")),
                np.minimum(3, dots[b] - dots[a]),
                near,
                np.isin(data[before], list(b"=:")) & same_text(1) if len(word) else np.empty(0, bool),
                (hexes[b] - hexes[a] == size),
                np.digitize(crowd[self.text], [0.01, 0.05, 0.2]) if len(word) else np.empty(0, np.int64),
                (near > 0) * (1 + asks),
                has(inside(b"@")) + 2 * has(inside(b"/")),
            ],
            axis=1,
        ).astype(np.uint8)

    def marked(self, texts: Sequence[str], planted: Sequence[list[tuple[int, int]]]) -> np.ndarray:
        """Tags of words that a planted secret or a pattern's span overlaps, without the name that a value is given to."""
        secret = np.zeros(len(self.start), bool)
        for row in np.unique(self.text):
            own = slice(*np.searchsorted(self.text, [row, row + 1]))
            secret[own] = _overlapped(sorted(_values(texts[row]) + [(a, 3, b) for a, b in planted[row]]), self.start[own], self.end[own])
        follows = np.append(False, secret)[:-1] & ~self.run
        return np.where(secret, np.where(follows, INSIDE, BEGIN), OUTSIDE)


def _steps(run: np.ndarray) -> list[np.ndarray]:
    """Words that are first in their runs, then those that are second, and so on; each in the order of the runs that reach so far."""
    begins = np.flatnonzero(run)
    sizes = np.diff(np.append(begins, len(run)))
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    return [begins[: np.searchsorted(-sizes, -t, "left")] + t for t in range(sizes[0] if len(sizes) else 0)]


class TagField:
    """Weights of a linear-chain conditional random field over runs of words."""

    def __init__(self):
        self.weights = np.zeros((sum(FEATURE_VALUES), 3))
        self.follow = np.zeros((3, 3))

    @staticmethod
    def columns(features: np.ndarray) -> np.ndarray:
        return features + np.append(0, np.cumsum(FEATURE_VALUES[:-1]))

    def fit(self, features: np.ndarray, run: np.ndarray, tags: np.ndarray, rounds: int = TRAINING_ROUNDS) -> TagField:
        """Climb the likelihood of ``tags`` with steps that shrink where the slope has been steep."""
        steps, count = _steps(run), max(1, len(tags))
        # Many words have equal features; sums over these are taken once.
        columns, kind = np.unique(self.columns(features), axis=0, return_inverse=True)
        seen_w, seen_f = np.full_like(self.weights, 1e-8), np.full_like(self.follow, 1e-8)
        previous = np.where(run, OUTSIDE, np.append(OUTSIDE, tags)[:-1])
        last = np.append(run, True)[1:]
        for _ in range(rounds):
            chance, pairs = self._chances(self.weights[columns].sum(axis=1)[kind], steps, last)
            error = np.eye(3)[tags] - chance
            error = np.stack([np.bincount(kind, error[:, k], len(columns)) for k in range(3)], axis=1)
            slope_w = np.stack([np.bincount(columns.ravel(), np.repeat(error[:, k], columns.shape[1]), len(self.weights)) for k in range(3)], axis=1) / count - 1e-4 * self.weights
            true = np.zeros((3, 3))
            np.add.at(true, (previous, tags), 1)
            np.add.at(true, (tags[last], OUTSIDE), 1)
            slope_f = (true - pairs) / count - 1e-4 * self.follow
            seen_w += slope_w**2
            seen_f += slope_f**2
            self.weights += 0.5 * slope_w / np.sqrt(seen_w)
            self.follow += 0.5 * slope_f / np.sqrt(seen_f)
        return self

    def _marginals(self, columns: np.ndarray, steps: list[np.ndarray], last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each tag of each word, and expected numbers of neighbouring tags, by the forward-backward algorithm."""
        return self._chances(self.weights[columns].sum(axis=1), steps, last)

    def _chances(self, local: np.ndarray, steps: list[np.ndarray], last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        follow = self.follow + _FORBIDDEN
        ahead, behind, pairs = np.zeros_like(local), np.zeros_like(local), np.zeros((3, 3))
        for t, words in enumerate(steps):
            before = np.logaddexp.reduce(ahead[words - 1][:, :, None] + follow, axis=1) if t else follow[OUTSIDE]
            ahead[words] = before + local[words]
        for t in range(len(steps) - 1, -1, -1):
            words = steps[t]
            onward = words[~last[words]]
            behind[words[last[words]]] = follow[:, OUTSIDE]
            behind[onward] = np.logaddexp.reduce(follow + (local + behind)[onward + 1][:, None, :], axis=2)
        joint = ahead + behind
        total = np.logaddexp.reduce(joint, axis=1, keepdims=True)
        chance = np.exp(joint - total)
        inner = np.flatnonzero(~last)
        pairs += np.exp(ahead[inner][:, :, None] + follow + (local + behind)[inner + 1][:, None, :] - total[inner][:, :, None]).sum(axis=0)
        pairs[OUTSIDE] += chance[steps[0]].sum(axis=0) if steps else 0
        pairs[:, OUTSIDE] += chance[last].sum(axis=0)
        return chance, pairs

    def decode(self, features: np.ndarray, run: np.ndarray) -> np.ndarray:
        """The most likely tags of each run, by Viterbi's algorithm."""
        local, follow, steps = self.weights[self.columns(features)].sum(axis=1), self.follow + _FORBIDDEN, _steps(run)
        best, came, tags = np.zeros_like(local), np.zeros(local.shape, np.int64), np.zeros(len(run), np.int64)
        last = np.append(run, True)[1:]
        for t, words in enumerate(steps):
            reach = best[words - 1][:, :, None] + follow if t else np.broadcast_to(follow[OUTSIDE], (len(words), 1, 3))
            came[words] = reach.argmax(axis=1)
            best[words] = reach.max(axis=1) + local[words]
        for words in reversed(steps):
            ends, onward = words[last[words]], words[~last[words]]
            tags[ends] = (best[ends] + follow[:, OUTSIDE]).argmax(axis=1)
            tags[onward] = came[onward + 1, tags[onward + 1]]
        return tags


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches, 0):
        # Every second text has made-up secrets planted in it.
        shown = [with_made_up_secrets(x) if zlib.crc32(x.encode()) % 2 else (x, []) for x in (y or "" for y in batch.column(0).to_pylist())]
        texts, planted = zip(*shown, strict=True)
        words = Candidates(pa.array(texts, pa.string()))
        tags = words.marked(texts, planted)
        yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.uint8).tobytes()]) for x in (words.features, words.run, tags)], ["features", "run", "tags"])


def learn_tags(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", texts: int = TRAINING_TEXTS) -> TagField:
    """A field learned from about ``texts`` texts, chosen by the hash of id and text."""
    share = min(1.0, texts / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64(id_column, text_column), F.lit(1 << 20)) < share * (1 << 20)
    sample = docs.where(chosen).select(F.col(text_column).alias("text"))
    rows = sample.mapInArrow(_examples, "features binary, run binary, tags binary").collect()
    features, run, tags = (np.frombuffer(b"".join(row[k] for row in rows), np.uint8).astype(np.int64) for k in range(3))
    return TagField().fit(features.reshape(-1, len(FEATURE_VALUES)), run.astype(bool), tags)


def found_spans(column: pa.Array, field: TagField) -> list[list[tuple[int, int, int]]]:
    """Start, number of the kind and end of all secrets of each text; tagged ones are of words that no pattern's span overlaps."""
    words = Candidates(column)
    found = [pattern_spans(text or "") for text in column.to_pylist()]
    tags = field.decode(words.features, words.run)
    free = tags != OUTSIDE
    for row in np.unique(words.text[free]):
        own = slice(*np.searchsorted(words.text, [row, row + 1]))
        free[own] &= ~_overlapped(found[row], words.start[own], words.end[own])
    # A pattern's words cut a tagged run; what is left on either side is a span of its own.
    heads = free & ((tags == BEGIN) | words.run | ~np.append(False, free)[:-1])
    tails = free & np.append(heads | ~free, True)[1:]
    for row, start, end in zip(words.text[heads].tolist(), words.start[heads].tolist(), words.end[tails].tolist(), strict=True):
        found[row].append((start, 3, end))
    found = [sorted(spans) for spans in found]
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(text: str, field: TagField) -> Column:
    """Array of ``kind``, ``start`` and ``end`` (in characters, end exclusive) of the secrets in column ``text``."""

    def spans(column: pa.Array) -> pa.Array:
        parts = [
            pa.array([[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans] for spans in found_spans(batch.column(0), field)], _SPANS)
            for batch in slabs([pa.RecordBatch.from_arrays([column], ["text"])], 0)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], _SPANS)

    return F.arrow_udf(spans, "array<struct<kind: string, start: long, end: long>>")(F.col(text))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text: ``id_column`` and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Kinds are ``assign`` (a value given to a name such as password), ``access``
    (a cloud access key), ``hex`` (a long hexadecimal number) and ``tagged`` (found
    by the field alone). Each row is searched alone, so repeated rows and null ids
    have their own results; a null text has none, and an empty table gives no rows.
    """
    field = learn_tags(docs, id_column, text_column)
    return docs.select(F.col(id_column), secret_spans(text_column, field).alias("secrets"))


def mask_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_column`` replaced by ``mask``; null texts stay null."""
    field = learn_tags(docs, id_column, text_column)

    def masked(column: pa.Array) -> pa.Array:
        texts = []
        for batch in slabs([pa.RecordBatch.from_arrays([column], ["text"])], 0):
            for text, spans in zip(batch.column(0).to_pylist(), found_spans(batch.column(0), field), strict=True):
                parts, done = [], 0
                for start, _, end in spans:
                    if start >= done:
                        parts += [text[done:start], mask]
                    done = max(done, end)
                texts.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(texts, pa.string())

    return docs.withColumn(text_column, F.arrow_udf(masked, "string")(F.col(text_column)))
