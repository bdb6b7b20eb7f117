"""Removal of long passages that occur more than once in a corpus.

Suffixes are ordered only through the first ``length`` bytes, most significant
digit first; those that still tie are exactly the repeated passages. The first
digit is chosen so that few suffixes need ordering: of the strings inside a
passage that are five eighths as long, the one with the smallest hash. Equal passages
choose the same one, and only those found twice go on. The later digits then
split the suffixes around each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbansense.llm.arrays import SLAB_BYTES, RangeHashes, mixed, slabs, text_bytes
from urbansense.llm.storage import saved

DIGITS = 4
# Members of one group that are ordered together; a larger group is spread over blocks.
BLOCK = 20000
# Suffixes that are ordered at a time; those at other distances from their anchors never tie with them.
SUFFIXES = 1 << 19
# Positions in a text fit into the low bits of the values that choose anchors.
_PLACE = np.uint64((1 << 32) - 1)


def anchors(hashes: np.ndarray, windows: int) -> np.ndarray:
    """Positions that hold the smallest hash, the first of equal ones, of any ``windows`` neighbouring positions."""
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // windows) * windows, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, windows)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    count = len(ranked) - windows + 1
    smallest = np.minimum(ahead[:count], behind[windows - 1 : windows - 1 + count])
    chosen = np.ones(count, bool)
    chosen[1:] = smallest[1:] != smallest[:-1]
    return np.unique(smallest[chosen] & _PLACE).astype(np.int64)


def _anchored(length: int, digit: int):
    """For each anchor its place, its own hash and the hash of all bytes that passages through it can reach."""
    reach = length - digit

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            if len(data) < length:
                continue
            hashes = RangeHashes.of_bytes(data)
            strings = hashes.windows(digit)
            owners, places, keys, around = [], [], [], []
            for row in np.flatnonzero(np.diff(offsets) >= length):
                start, end = offsets[row], offsets[row + 1]
                at = start + anchors(strings[start : end - digit + 1], reach + 1)
                left, right = np.maximum(at - reach, start), np.minimum(at + length, end)
                owners.append(np.full(len(at), row))
                places.append(at - start)
                keys.append(strings[at])
                around.append(mixed(hashes.of(left, right) + (at - left).astype(np.uint64)))
            if owners:
                ids = batch.column(0).take(pa.array(np.concatenate(owners)))
                numbers = [np.concatenate(x).view(np.int64) for x in (places, keys, around)]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, numbers)], ["id", "place", "anchor", "around"])

    return anchored


def _surroundings(length: int, digit: int):
    """The bytes that passages through each wanted anchor can reach."""
    reach = length - digit

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 0):
            rows = []
            data, offsets = text_bytes(batch.column(0))
            for row, wanted in enumerate(batch.column(1).to_pylist()):
                text = data[offsets[row] : offsets[row + 1]]
                for x in wanted:
                    left = max(0, x["place"] - reach)
                    rows.append((x["anchor"], x["around"], x["place"] - left, text[left : x["place"] + length].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["anchor", "around", "before", "bytes"])

    return surroundings


def digits(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the parts of ``length`` bytes from ``start`` in text ``owner``; only a slab of texts is hashed at a time."""
    cuts = np.linspace(0, length, DIGITS + 1).astype(np.int64)
    found, low = np.empty((DIGITS, len(owner)), np.uint64), 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLAB_BYTES, "right")) - 1)
        part = slice(*np.searchsorted(owner, [low, high]))
        hashes, at = RangeHashes.of_bytes(data[offsets[low] : offsets[high]]), offsets[owner[part]] - offsets[low] + start[part]
        for k in range(DIGITS):
            found[k, part] = hashes.of(at + cuts[k], at + cuts[k + 1])
        low = high
    return found


def tied(groups: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Suffixes that agree in all ``parts`` with another one of their group; others drop out after the part that tells them apart."""
    alive = np.arange(len(groups))
    for part in parts:
        key = mixed(groups + part[alive])
        order = np.argsort(key)
        key = key[order]
        same = key[1:] == key[:-1]
        keep = (np.append(same, False) | np.append(False, same))[: len(key)]
        alive, groups = alive[order][keep], key[keep]
    return alive


_RUNS = ["anchor", "around", "start", "end", "open"]


def _ordered(length: int, digit: int):
    """Of each surrounding, where repeated passages start; in a spread group also hashes for the other blocks: of those not found here, and once of those found."""

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _bounded(batch.column(1)):
                part = batch.slice(rows.start, len(rows))
                members = part.column(1).flatten()
                around, before, text = (members.field(k) for k in range(3))
                data, offsets = text_bytes(text)
                before, sizes = before.to_numpy(), np.diff(offsets)
                counts = np.diff(part.column(1).offsets.to_numpy())
                group = np.repeat(part.column(0).to_numpy().view(np.uint64), counts)
                spread = np.repeat(part.column(2).to_numpy(), counts) > 1
                reach = length - digit
                step = max(1, SUFFIXES // len(sizes))
                for near in range(0, reach + 1, step):
                    # A passage starts at or before the anchor and ends in the surrounding, behind the anchor.
                    first = np.maximum(0, before - min(reach, near + step - 1))
                    number = np.maximum(0, np.minimum(before - near, sizes - length) - first + 1)
                    owner = np.repeat(np.arange(len(sizes)), number)
                    start = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number) + first[owner]
                    parts = digits(data, offsets, owner, start, length)
                    repeated = np.zeros(len(owner), bool)
                    repeated[tied(mixed(group[owner] + (before[owner] - start).astype(np.uint64)), parts)] = True
                    unsettled = spread[owner] & ~repeated
                    whole = np.zeros(len(owner), np.int64)
                    whole[spread[owner]] = tuple_hash(parts[:, spread[owner]]).view(np.int64)
                    known = np.flatnonzero(spread[owner] & repeated)
                    if len(known):
                        names = mixed(mixed(group[owner[known]] + (before[owner[known]] - start[known]).astype(np.uint64)) + whole[known].view(np.uint64))
                        known = known[np.unique(names, return_index=True)[1]]
                        begin = (start - before[owner])[known]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(group[owner[known]].view(np.int64)), pa.nulls(len(known), pa.int64()), pa.array(begin), pa.array(begin + length), pa.array(whole[known])], _RUNS
                        )
                    whole[repeated] = 0
                    kept = np.flatnonzero(repeated | unsettled)
                    if len(kept):
                        owner, start, whole = owner[kept], (start - before[owner])[kept], whole[kept]
                        runs = np.flatnonzero(_new_run(owner, start, whole))
                        ends = np.append(runs[1:], len(kept)) - 1
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(group[owner[runs]].view(np.int64)), around.take(pa.array(owner[runs])), pa.array(start[runs]), pa.array(start[ends] + length), pa.array(whole[runs])],
                            _RUNS,
                        )

    return ordered


def tuple_hash(parts: np.ndarray) -> np.ndarray:
    total = np.zeros(parts.shape[1], np.uint64)
    for part in parts:
        total = mixed(total + part)
    return total


def _new_run(owner: np.ndarray, start: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Where a run of neighbouring starts in one surrounding begins; a start that is still open stands alone."""
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1) | (open_[1:] != 0) | (open_[:-1] != 0)
    return new


def _bounded(groups: pa.ListArray) -> Iterator[range]:
    """Neighbouring groups with a few hundred members together, so that their suffixes fit into memory; one group is never cut."""
    ends, start = np.cumsum(np.diff(groups.offsets.to_numpy())), 0
    while start < len(groups):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLAB_BYTES // 1024, "right")))
        yield range(start, stop)
        start = stop


def repeated_spans(docs: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """Where each text holds passages of ``length`` bytes that start twice or more in the corpus: ``id``, ``spans`` (start, end), which may overlap."""
    digit = length * 5 // 8
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).where("id is not null")
    id_type = source.schema["id"].dataType.simpleString()
    places = source.mapInArrow(_anchored(length, digit), f"id {id_type}, place long, anchor long, around long")

    kinds = places.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct("id", "place")).alias("one"))
    repeated = kinds.groupBy("anchor").agg(F.sum("copies").alias("copies"), F.count("*").alias("kinds")).where("copies > 1")
    kinds = saved(kinds.join(repeated.select("anchor", "kinds"), "anchor"))
    equal = kinds.where("copies > 1").select("anchor", "around", F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("end"))

    wanted = kinds.where("kinds > 1").groupBy("one.id").agg(F.collect_list(F.struct("anchor", "around", "one.place")).alias("wanted"))
    texts = source.join(wanted, "id").dropDuplicates(["id"]).select("text", "wanted")
    surroundings = texts.mapInArrow(_surroundings(length, digit), "anchor long, around long, before long, bytes binary")
    blocks = F.ceil(F.col("kinds") / BLOCK)
    grouped = (
        surroundings.join(repeated.where("kinds > 1").select("anchor", blocks.alias("blocks")), "anchor")
        .groupBy("anchor", "blocks", F.pmod("around", "blocks").alias("block"))
        .agg(F.collect_list(F.struct("around", "before", "bytes")).alias("members"))
    )
    runs = saved(grouped.select("anchor", "members", "blocks").mapInArrow(_ordered(length, digit), "anchor long, around long, start long, end long, open long"))
    # Blocks of one large group settle what is left among themselves; rows without surrounding stand for what a block has found.
    open_runs = runs.where("open <> 0")
    across = open_runs.groupBy("anchor", "start", "open").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    settled = open_runs.where("around is not null").join(across, ["anchor", "start", "open"]).select("anchor", "around", "start", "end")
    found = runs.where("open = 0").select("anchor", "around", "start", "end").unionByName(settled).unionByName(equal)

    spans = places.join(found, ["anchor", "around"]).select(
        "id",
        F.greatest(F.lit(0), F.col("place") + F.coalesce("start", F.lit(digit - length))).alias("start"),
        (F.col("place") + F.coalesce("end", F.lit(length))).alias("end"),
    )
    return spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            removed, kept = [], []
            for row, spans in enumerate(batch.column(2)):
                text, parts, done = data[offsets[row] : offsets[row + 1]].tobytes(), [], 0
                merged: list[dict] = []
                for start, end in sorted((x["start"], min(x["end"], len(text))) for x in spans.as_py() or ()):
                    if end - start < length:
                        continue
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], end)
                    else:
                        merged.append({"start": start, "end": end})
                for span in merged:
                    parts.append(text[done : span["start"]])
                    done = span["end"]
                removed.append(merged)
                kept.append(b"".join([*parts, text[done:]]))
            sizes = pa.array(np.diff(offsets))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(removed, kind), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    return cut


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a passage of ``length`` bytes which also starts elsewhere.

    Elsewhere is any other place of any text, the same one included, in the
    texts as given. Returns ``id_column``, ``n_bytes``, ``removed`` (the
    joined spans, end exclusive) and ``kept`` (the remaining bytes, end to end).

    A null text is empty. All occurrences go, the first one too. Ids should
    be unique: rows that repeat an id share the spans found in any of them. A row
    without id keeps its whole text and is no elsewhere for others. An empty table
    gives no rows.
    """
    spans = repeated_spans(docs, id_column, text_column, length)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    cut = source.join(spans, "id", "left").mapInArrow(_cut(length), f"id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return cut.withColumnRenamed("id", id_column)
