"""Pack tokenized documents whole into as few training sequences as possible.

The plan is made over lengths, not over documents: from the longest length down, all
pieces of one length go where they fit best, and sequences with equal room are
handled together. So its size is bounded by the window. Each piece is then joined to
its planned slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbansense.llm.arrays import slabs
from urbansense.llm.packing import token_ids
from urbansense.llm.storage import saved

WINDOW = 2048
END_ID = 0
# Pieces of one length that one task ranks, about.
RANKED_TOGETHER = 10_000
SLOTS = "length long, first long, sequences long, each long, sequence_id long, offset long"


def plan_slots(counts: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[n]`` pieces of each length n up to the window, by best fit from the longest down.

    A row says that pieces of ``length`` from rank ``first`` on go to ``sequences``
    sequences from ``sequence_id`` on, ``each`` to one, from ``offset`` on.
    """
    window, slots, opened = len(counts) - 1, [], 0
    # Runs of sequences with equal room: (room, first sequence, number of sequences).
    runs: list[tuple[int, int, int]] = []
    for length in range(window, 0, -1):
        rank, count = 0, int(counts[length])
        while rank < count:
            at = bisect_left(runs, (length,))
            if at == len(runs):
                new = -(-(count - rank) // (window // length))
                runs.append((window, opened, new))
                opened += new
            room, sequence, number = runs.pop(at)
            # A sequence that took one piece has the least room still, so it takes as many as fit.
            each = room // length
            full = min(number, (count - rank) // each)
            for sequences, taken in [(full, each), (min(1, number - full), min(each, count - rank - full * each))]:
                if sequences and taken:
                    slots.append((length, rank, sequences, taken, sequence, window - room))
                    if room > taken * length:
                        insort(runs, (room - taken * length, sequence, sequences))
                    rank, sequence, number = rank + sequences * taken, sequence + sequences, number - sequences
            if number:
                insort(runs, (room, sequence, number))
    return slots


def _cut(path: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = token_ids(path)
        for batch in slabs(batches, 1):
            rows, last = [], (None, None)
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                if text != last[0]:
                    ids = np.append(ids_of(text), END_ID).astype("<u4")
                    # The first piece takes what full windows leave over.
                    edges = [0, *range((len(ids) - 1) % WINDOW + 1, len(ids) + 1, WINDOW)]
                    last = text, [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                rows += [(row, *piece) for piece in last[1]]
            owner, piece, *numbers = (np.array(x) for x in zip(*rows, strict=True))
            columns = [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), *map(pa.array, numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    return cut


def _ranked(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """Number the pieces of each length from 0; a frequent length is numbered in parts by several tasks."""
    parts = F.element_at(F.lit([max(1, -(-int(n) // RANKED_TOGETHER)) for n in counts]), F.col("length").cast("int") + 1)
    dealt = pieces.withColumn("part", F.pmod("salt", parts))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("salt", "row")) - 1
    return dealt.withColumn("within", within).join(sizes, ["length", "part"]).withColumn("rank", F.col("within") + F.col("before"))


def pack_whole_documents(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each tokenized document goes in sequences of up to 2,048 ids, whole where it fits.

    ``vocabulary`` is a byte-level tokenizer file that all executors can open,
    by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    Each document is followed by id 0. Longer ones are cut into pieces of 2,048 ids
    after a first one with the rest. Returns ``id_column``, the number of
    the ``piece`` from 0, its ``start`` and ``length`` in the document, ``ids_crc32`` of its ids
    as little-endian 32-bit numbers, and its ``sequence_id`` and ``offset`` there.

    A null text is empty and gives one piece, its end. Repeated rows and rows without
    id are packed each time. An empty table gives no rows.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    pieces = source.mapInArrow(_cut(vocabulary), f"id {id_type}, piece int, start long, length long, ids_crc32 long")
    numbered = pieces.withColumn("row", F.monotonically_increasing_id())
    pieces = saved(numbered.withColumn("salt", F.xxhash64("row")))

    # At most one row for each length.
    counts = np.zeros(WINDOW + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():
        counts[row.length] = row.n

    # The plan has a few rows for each length, whatever the number of documents.
    slots = F.broadcast(docs.sparkSession.createDataFrame(plan_slots(counts), SLOTS)).alias("s")
    turn = F.expr("p.rank - s.first")
    fits = F.expr("p.length = s.length and p.rank >= s.first and p.rank < s.first + s.sequences * s.each")
    placed = _ranked(pieces, counts).alias("p").join(slots, fits)
    sequence = F.expr("s.sequence_id + (p.rank - s.first) div s.each").alias("sequence_id")
    offset = (F.col("s.offset") + turn % F.col("s.each") * F.col("p.length")).alias("offset")
    return placed.select(F.col("p.id").alias(id_column), "p.piece", "p.start", "p.length", "p.ids_crc32", sequence, offset)
