"""Passages that repeat themselves back to back, found with a dictionary of basic factors.

The dictionary names the stretches of 4, 8, 16 and so on words of a text, so that
equal ones have equal names. Where a stretch returns within twice its length, its
places form arithmetic progressions, and the distances between these are the only
periods that a run can have. Each proposed period is extended both ways to a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbansense.llm.arrays import RangeHashes, slabs, text_bytes, word_bounds

LEAST_WORDS = 12
# Length of the shortest stretches that propose periods; those of up to 7 words are proposed by it.
SHORTEST = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _named(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose key is not unique, by key and place, and the number of each one's key."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    shared = ~(new & np.append(new[1:], True)[: len(keys)])
    return places[shared], np.cumsum(new[shared]) - 1


def _progressions(places: np.ndarray, names: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last place, step and name of each progression of equal stretches at most half their length apart."""
    apart = (names[1:] != names[:-1]) | (places[1:] - places[:-1] > length // 2)
    heads = np.flatnonzero(np.append(True, apart))
    tails = np.append(heads[1:], len(places)) - 1
    step = np.where(tails > heads, places[np.minimum(heads + 1, len(places) - 1)] - places[heads], 0)
    return places[heads], places[tails], step, names[heads]


def _proposals(places: np.ndarray, names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of stretches, and periods from their length to under twice as much by which they return."""
    first, last, step, name = _progressions(places, names, length)
    low, high = (1 if length == SHORTEST else length), 2 * length
    inner = np.flatnonzero(step >= low)
    found = [(first[inner], step[inner])]
    for ahead in range(1, min(4, len(first))):
        # Every difference between a member of one progression and one of the other: the smallest, then one step more each.
        one, two = np.arange(len(first) - ahead), np.arange(ahead, len(first))
        near = (name[one] == name[two]) & (first[two] - last[one] < high)
        one, two = one[near], two[near]
        least, most, by = first[two] - last[one], last[two] - first[one], np.maximum(1, np.maximum(step[one], step[two]))
        begin = np.maximum(0, -((least - low) // by))
        counts = np.maximum(0, np.minimum(most, high - 1) - (least + begin * by) + by) // by
        pair = np.repeat(np.arange(len(one)), counts)
        turn = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
        period = (least + begin * by)[pair] + turn * by[pair]
        found.append((np.maximum(first[one][pair], first[two][pair] - period), period))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _agreement(hashes: RangeHashes, one: np.ndarray, two: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
    """How many words from two places on agree, forward or backward, up to ``room``."""
    common = np.zeros(len(one), np.int64)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step := step // 2:
        fits = np.flatnonzero(common + step <= room)
        ends = [x[fits] + way * common[fits] for x in (one, two)]
        a, b = ends if way > 0 else (x - step for x in ends)
        common[fits[hashes.of(a, a + step) == hashes.of(b, b + step)]] += step
    return common


def periodic_stretches(words: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and smallest period of each run, by start and period.

    ``words`` holds a 64-bit hash for each word of some texts, ``begins`` and
    ``ends`` where each word's text begins and ends in it. ``least`` must be 12 or more.
    """
    found, length, hashes = [np.empty((0, 3), np.int64)], 1, RangeHashes(words)
    distinct = np.unique(words, return_inverse=True)[1]
    places, names = _named(distinct * (len(words) + 1) + begins, np.arange(len(words)))
    while len(places):
        if length >= SHORTEST:
            one, period = _proposals(places, names, length)
            ahead = length + _agreement(hashes, one + length, one + period + length, ends[one] - one - period - length, 1)
            back = _agreement(hashes, one, one + period, one - begins[one], -1)
            runs = np.stack([one - back, back + ahead + period, period], axis=1)
            found.append(np.unique(runs[runs[:, 1] >= np.maximum(least, 2 * period)], axis=0))
        named = np.full(len(words), -1)
        named[places] = names
        places = places[places + 2 * length <= ends[places]]
        places = np.sort(places[named[places + length] >= 0])
        places, names = _named(named[places] * len(words) + named[places + length], places)
        length *= 2
    runs = np.concatenate(found)
    # A stretch with several periods is one run with the smallest.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(least: int):
    def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            starts, ends, first = word_bounds(data, offsets)
            counts = np.diff(first)
            begins = np.repeat(first[:-1], counts)
            runs = periodic_stretches(RangeHashes.of_bytes(data).of(starts, ends), begins, np.repeat(first[1:], counts), least)
            start, length, period = runs.T

            change = np.bincount(start + period, minlength=len(starts) + 1) - np.bincount(start + length, minlength=len(starts) + 1)
            stays = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            # A word that stays takes the white space behind it along, as one blank, unless it is the text's last one.
            followed = np.append(begins[stays[1:]] == begins[stays[:-1]], False)[: len(stays)].astype(bool)
            edges = np.bincount(starts[stays], minlength=len(data) + 2) - np.bincount(ends[stays] + followed, minlength=len(data) + 2)
            kept = np.cumsum(edges[: len(data)]) > 0
            blanked = data.copy()
            blanked[ends[stays[followed]]] = 0x20
            text_ends = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int32)

            lists = np.searchsorted(start, first).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(start - begins[start]), pa.array(length), pa.array(period)], fields=list(RUN))
            collapsed = pa.StringArray.from_buffers(len(batch), pa.py_buffer(text_ends), pa.py_buffer(blanked[kept]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(lists), fields), collapsed], ["id", "runs", "collapsed"])

    return without_repeats


def collapse_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, least: int = LEAST_WORDS) -> DataFrame:
    """Find every run of words that repeats itself back to back, and keep only its first round.

    A run is a stretch of at least ``least`` words (12 or more) and of at least
    twice its smallest period, which no neighbouring word extends at that period.
    Returns ``id_column``, ``runs`` (``start`` as a word number from 0, ``length``
    and ``period``, by start and period) and ``collapsed``: the words that no run
    holds after its first ``period`` words, joined by single blanks.

    A null or empty text has no runs and an empty ``collapsed``. Each row is
    worked alone, so repeated rows and null ids get their own results; an
    empty table gives no rows. A task holds one whole text at a time, in about
    100 times its size.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(_without_repeats(least), f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
