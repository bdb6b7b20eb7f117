"""Pack tokenized documents into training sequences with little padding.

Documents are cut at full windows. Combinations of up to three leftover lengths
that fill a window are weighted by non-negative least squares against the
number of pieces of each length; what the rounded weights leave over is packed
greedily. The plan depends only on how often each length occurs, so its size is
bounded by the window, and pieces take their places by their rank within a length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbansense.llm.arrays import slabs
from urbansense.llm.storage import saved

WINDOW = 1024
END_ID = 0
ROUNDS = 400
# Pieces of one length that are ranked together, about.
RANKED_TOGETHER = 10_000
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def tokenizer(path: str):
    """The byte-level tokenizer of a vocabulary file, with the ids that the tokenizers library gives."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    # Printable Latin-1 characters stand for their own bytes, the others for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): k for token, k in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str) -> Callable[[str], np.ndarray]:
    """The ids of a text under a vocabulary file, whatever the text holds."""
    encoding = tokenizer(path)

    def ids(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The fast splitter gives up on very long white space; the slower library takes any text.
            return np.array(_patient_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)

    return ids


@cache
def _patient_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _pieces(path: str):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(path)
        for batch in slabs(batches, 1):
            rows, last = [], (None, None)
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                if text != last[0]:
                    ids = np.append(ids_of(text), END_ID).astype("<u4")
                    last = text, [(k, len(part := ids[k : k + WINDOW]), zlib.crc32(part.tobytes()), len(ids)) for k in range(0, len(ids), WINDOW)]
                rows += [(row, *piece) for piece in last[1]]
            owner, *numbers = (np.array(x) for x in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *map(pa.array, numbers)], ["id", "start", "length", "ids_crc32", "doc_tokens"])

    return pieces


def combinations(window: int) -> np.ndarray:
    """All pairs and triples of lengths that fill a window; a pair has a length of 0."""
    low, middle = np.meshgrid(np.arange(window // 3 + 1), np.arange(1, window // 2 + 1), indexing="ij")
    low, middle = low.ravel(), middle.ravel()
    high = window - low - middle
    ordered = (low <= middle) & (middle <= high)
    return np.stack([low, middle, high], axis=1)[ordered]


def repeats(combos: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that its lengths occur about as often as in ``counts``."""
    weight = np.zeros(len(combos))
    ahead, pace = weight, 1.0
    available = counts[combos].astype(float)
    available[combos == 0] = np.inf
    usable = available.min(axis=1) > 0
    combos, weight, ahead = combos[usable], weight[usable], ahead[usable]
    found = np.zeros(len(usable))
    if len(combos):
        # No step is longer than the curvature allows: a combination touches three lengths, each shared by others.
        shared = np.bincount(combos.ravel(), minlength=len(counts))
        shared[0] = 0
        step = 1 / shared[combos].sum(axis=1)
        for _ in range(ROUNDS):
            used = np.bincount(combos.ravel(), np.repeat(ahead, 3), len(counts))
            excess = used - counts
            excess[0] = 0
            moved = np.maximum(0, ahead - step * excess[combos].sum(axis=1))
            following = (1 + np.sqrt(1 + 4 * pace**2)) / 2
            ahead, weight, pace = moved + (pace - 1) / following * (moved - weight), moved, following
    found[usable] = weight
    return found


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many such sequences; together they use up ``counts`` (by length, up to the window)."""
    left, patterns = counts.copy(), []
    window = len(counts) - 1

    def use(lengths: tuple[int, ...], most: int) -> None:
        times = min(most, *(left[x] // lengths.count(x) for x in lengths))
        if times > 0:
            patterns.append((lengths, int(times)))
            for x in lengths:
                left[x] -= times

    use((window,), left[window])
    combos = combinations(window)
    weights = repeats(combos, left)
    for k in np.argsort(-weights, kind="stable"):
        if weights[k] < 0.5:
            break
        use(tuple(int(x) for x in combos[k] if x), round(weights[k]))
    while left.any():
        lengths, room = [], window
        while (fitting := np.flatnonzero(left[: room + 1] > np.bincount(lengths, minlength=window + 1)[: room + 1])).size:
            lengths.append(int(fitting[-1]))
            room -= lengths[-1]
        use(tuple(lengths), int(left.max()))
    return patterns


def _placed(patterns: list[tuple[tuple[int, ...], int]]):
    """Give the piece of each length and rank a sequence and an offset."""
    runs, used, sequence = [], np.zeros(WINDOW + 1, np.int64), 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    runs.sort()
    length, first, sequence_id, offset = np.array(runs, np.int64).reshape(-1, 4).T
    begins = np.searchsorted(length, np.arange(WINDOW + 2))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(k).to_numpy() for k in (2, 5))
            run = np.zeros(len(size), np.int64)
            for x in np.unique(size):
                of = size == x
                run[of] = begins[x] + np.searchsorted(first[begins[x] : begins[x + 1]], rank[of], "right") - 1
            sequences, offsets = sequence_id[run] + rank - first[run], offset[run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequences), pa.array(offsets)], [*batch.schema.names[:5], "sequence_id", "offset"])

    return placed


def pack_documents(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each piece of each tokenized document goes in sequences of up to 1,024 ids.

    ``vocabulary`` is a byte-level tokenizer file that all executors can open,
    by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    Each document is followed by id 0. Returns ``id_column``, ``start`` and
    ``length`` of the piece in its document, ``ids_crc32`` of its ids as
    little-endian 32-bit numbers, ``doc_tokens``, and its ``sequence_id`` and
    ``offset`` there.

    A null text is empty and gives one piece, its end. Repeated rows and rows
    without id are packed each time. An empty table gives no rows.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    numbers = "start long, length long, ids_crc32 long, doc_tokens long"
    pieces = source.mapInArrow(_pieces(vocabulary), f"id {id_type}, {numbers}")
    pieces = saved(pieces.withColumn("salt", F.pmod(F.xxhash64("id", "start"), F.lit(1 << 20))))

    # At most one row for each length.
    lengths = pieces.groupBy("length").agg(F.count("*").alias("n"))
    counts = np.zeros(WINDOW + 1, np.int64)
    for row in lengths.collect():
        counts[row.length] = row.n

    # Ranks within a length, counted in parts so that a frequent length isn't ranked by one task.
    parts = F.ceil(F.element_at(F.array(*(F.lit(int(n)) for n in counts)), F.col("length").cast("int") + 1) / RANKED_TOGETHER)
    dealt = pieces.withColumn("part", F.pmod("salt", parts))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "start", "ids_crc32")) - 1
    ranked = dealt.withColumn("own", own).join(sizes, ["length", "part"]).withColumn("rank", F.col("own") + F.col("earlier"))
    ranked = ranked.select("id", "start", "length", "ids_crc32", "doc_tokens", "rank")
    return ranked.mapInArrow(_placed(plan(counts)), f"id {id_type}, {numbers}, sequence_id long, offset long").withColumnRenamed("id", id_column)
