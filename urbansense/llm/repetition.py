"""Quality rules on how much a text repeats itself.

A suffix array of each text's words, with the common prefix of neighbouring
suffixes, gives the longest repeated passage that starts at every word. The
spans of these passages are joined; texts that they cover too far, or with too
long a single repeat, fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbansense.llm.arrays import SPACES, RangeHashes, mixed, slabs, text_bytes, word_bounds

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Short windows whose repeats count as repeated words, and the limits of the base rules.
WINDOW_WORDS = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def suffix_ranks(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Place of each suffix among all suffixes; ``ends`` holds the end of the text that a suffix lies in.

    Suffixes are ordered by their first word (and text), then by twice as many
    words in each pass; only suffixes that still tie take part.
    """
    count = len(words)
    _, first, groups = np.unique(mixed(words + ends.astype(np.uint64)), return_index=True, return_inverse=True)
    sizes = np.bincount(groups, minlength=len(first))
    rank = (np.cumsum(sizes) - sizes)[groups]
    tied, step = np.flatnonzero(sizes[groups] > 1), 1
    while len(tied):
        onward = tied + step
        inside = onward < ends[tied]
        key = rank[tied] * (count + 1) + np.where(inside, rank[np.minimum(onward, count - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        old = rank[tied]
        new_group = np.ones(len(key), bool)
        new_group[1:] = old[1:] != old[:-1]
        places = np.arange(len(key))
        start = np.maximum.accumulate(np.where(new, places, 0))
        rank[tied] = old + start - np.maximum.accumulate(np.where(new_group, places, 0))
        alone = new & np.append(new[1:], True)
        tied, step = tied[~alone], step * 2
    return rank


def repeat_lengths(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length in words of the longest passage from each word on that its text holds twice or more."""
    longest = np.zeros(len(words), np.int64)
    if len(words) < 2:
        return longest
    order = np.argsort(suffix_ranks(words, ends), kind="stable")
    one, two = order[:-1], order[1:]
    pairs = np.flatnonzero((ends[one] == ends[two]) & (words[one] == words[two]))
    one, two = one[pairs], two[pairs]
    hashes, common = RangeHashes(words), np.zeros(len(pairs), np.int64)
    room = ends[one] - np.maximum(one, two)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step := step // 2:
        fits = np.flatnonzero(common + step <= room)
        a, b = one[fits] + common[fits], two[fits] + common[fits]
        common[fits[hashes.of(a, a + step) == hashes.of(b, b + step)]] += step
    np.maximum.at(longest, one, common)
    np.maximum.at(longest, two, common)
    return longest


def covered(lengths: np.ndarray, least: int, most: int | None = None) -> np.ndarray:
    """Whether each word lies in a repeated passage of at least ``least`` words; of longer ones, the first ``most`` count."""
    starts = np.flatnonzero(lengths >= least)
    sizes = lengths[starts] if most is None else np.minimum(lengths[starts], most)
    change = np.bincount(starts, minlength=len(lengths) + 1) - np.bincount(starts + sizes, minlength=len(lengths) + 1)
    return np.cumsum(change[:-1]) > 0


def _measured(passage: int):
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            starts, ends, first = word_bounds(data, offsets)
            hashes = RangeHashes.of_bytes(data)
            counts = np.diff(first)
            lengths = repeat_lengths(hashes.of(starts, ends), np.repeat(first[1:], counts))

            def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(flags)])[at])

            breaks = np.union1d(np.flatnonzero(data == 10), offsets[1:] - 1) if len(data) else np.empty(0, np.int64)
            line_starts = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
            line_starts = line_starts[line_starts < len(data)]
            line_ends = np.append(line_starts[1:], len(data))
            line_ends = np.where((line_ends > line_starts) & (data[line_ends - 1] == 10), line_ends - 1, line_ends) if len(breaks) else line_ends
            owner = np.searchsorted(offsets, line_starts, "right") - 1
            worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
            lines = np.stack([owner[worded].astype(np.uint64), hashes.of(line_starts[worded], line_ends[worded])])
            distinct = np.unique(lines, axis=1)[0].astype(np.int64) if lines.size else np.empty(0, np.int64)
            duplicate = np.bincount(owner[worded], minlength=len(counts)) - np.bincount(distinct, minlength=len(counts))

            longest = np.zeros(len(counts), np.int64)
            some = counts > 0
            longest[some] = np.maximum.reduceat(lengths, first[:-1][some]) if some.any() else 0
            columns = {
                "n_words": counts,
                "word_chars": per_text(~SPACES[data] & (data & 0xC0 != 0x80), offsets),
                "n_symbols": per_text(SYMBOLS[data], offsets),
                "n_dup_lines": duplicate,
                "n_repeat_words": per_text(covered(lengths, WINDOW_WORDS, WINDOW_WORDS), first),
                "passage_words": per_text(covered(lengths, passage), first),
                "longest_repeat": longest,
            }
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in columns.values())], ["id", *columns])

    return measured


def repetition_rules(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, passage: int = 8, most_covered: float = 0.45, longest_repeat: int = 100
) -> DataFrame:
    """Measure every text's repetition and judge it.

    Returns ``id_column``, counts of words, of characters in words, of symbols,
    of lines that repeat an earlier one and of words in repeated three-word
    windows, then ``passage_words`` (words inside repeated passages of
    ``passage`` words or more), ``longest_repeat`` in words, ``base_failed``
    (under 50 words, or over half of them in repeated windows) and ``kept``:
    false for texts that failed, whose repeated passages cover more than
    ``most_covered`` of their words, or whose longest repeat is over
    ``longest_repeat`` words.

    A null text has no words and fails. Each row is judged alone, so repeated
    rows and null ids get their own results; an empty table gives no rows.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "passage_words", "longest_repeat"]
    measured = source.mapInArrow(_measured(passage), f"id {id_type}, " + ", ".join(f"{name} long" for name in names))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    repetitive = (F.col("passage_words") > most_covered * F.col("n_words")) | (F.col("longest_repeat") > longest_repeat)
    return measured.select(F.col("id").alias(id_column), *names, failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"))
