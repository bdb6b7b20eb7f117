"""Near-duplicate texts by min-max hashing.

Each random reordering of a text's word shingles gives two signature values,
its smallest and its largest shingle, for one evaluation of the hash. Values
are banded into keys; texts that share a key are compared on their full
shingle sets, and links join into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbansense.llm.arrays import LOWER, RangeHashes, mixed, slabs, text_bytes, word_bounds
from urbansense.llm.components import connected_components
from urbansense.llm.storage import saved

REORDERINGS = 32
BANDS = 16
# Each distinct shingle flips one of so many bits; two sets differ by at least as many shingles as these bits differ.
PARITY_BITS = 2048
# Members of a shared key that are compared with as many others at a time.
BLOCK = 512
_SEEDS = np.random.default_rng(2).integers(0, 1 << 63, (2, REORDERINGS), dtype=np.uint64)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle, one without words has none."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    hashes = RangeHashes.of_bytes(data).of(starts, ends)
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        joined[: len(hashes) - k] = mixed(joined[: len(hashes) - k] + hashes[k:])
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            yield np.unique(joined[a : b - words + 1])
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = mixed(whole + h)
            yield mixed(whole + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of all bands: each joins the smallest and largest shingle under a few reorderings."""
    values = np.empty((REORDERINGS, 2), np.uint64)
    for k in range(REORDERINGS):
        reordered = (shingles ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint64(1))
        values[k] = reordered.min(), reordered.max()
    keys = np.arange(BANDS, dtype=np.uint64)
    for part in mixed(values.ravel()).reshape(BANDS, -1).T:
        keys = mixed(keys + part)
    return keys.view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether the number of shingles in each hash class is odd, packed into longs."""
    classes = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(classes.astype(np.uint8) & 1).view(np.int64)


def _signed(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 1):
            rows = []
            for shingles in shingle_sets(batch.column(1), words):
                if len(shingles):
                    rows.append((len(shingles), int(shingles.sum().view(np.int64)), int(mixed(shingles).sum().view(np.int64)), band_keys(shingles), parity(shingles)))
                else:
                    rows.append((0, 0, 0, None, None))
            size, one, two, keys, bits = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "digest2", "keys", "bits"],
            )

    return sign


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 1):
            found = [x.tobytes() for x in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    return sets


def _linked(percent: int):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                merged = np.sort(np.concatenate([x, y]), kind="stable")
                common = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return linked


def _possible(percent: int):
    """Pairs from two blocks, in different components, that do not differ too much for a link."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ours, theirs = (batch.column(k).slice(row, 1).flatten() for k in (0, 1))
                ids, components, sizes = ([x.field(k) for x in (ours, theirs)] for k in range(3))
                one, two = (x.field(3).flatten().to_numpy().view(np.uint64).reshape(len(x), -1) for x in (ours, theirs))
                both = pa.chunked_array(components).combine_chunks().dictionary_encode().indices.to_numpy()
                component, other = both[: len(ours)], both[len(ours) :]
                size, other_size = (x.to_numpy() for x in sizes)
                for k in range(len(ours)):
                    near = np.bitwise_count(two ^ one[k]).sum(axis=1, dtype=np.int64) * (100 + percent) <= (other_size + size[k]) * (100 - percent)
                    found = np.flatnonzero(near & (other != component[k]))
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.repeat(ids[0][k], len(found)), ids[1].take(pa.array(found))], ["a", "b"])

    return possible


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicate texts that each document belongs to.

    Two texts are linked when their sets of distinct ``words``-word shingles
    (letters A-Z in lower case) share at least ``percent`` hundredths of their
    union. Returns ``id_column``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable by links, the document's own
    included) and ``kept`` (whether the document is that one).

    Equal sets count once, however many rows have them. Of the texts that
    share a band key, all are first compared with the one that shares most
    keys with others. Only texts still outside the component that is largest
    under the key are then compared with the rest, so a group of any size costs
    about as many comparisons as it has members.

    Null and empty texts are linked with nothing. Rows that repeat an id count
    as one document for links and each give a row. A row without id takes no
    part in links and is its own component: null, kept. An empty table gives
    no rows.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    signed = saved(source.mapInArrow(_signed(words), f"id {id_type}, n_shingles long, digest long, digest2 long, keys array<long>, bits array<long>"))
    digests = ["n_shingles", "digest", "digest2"]
    texts = signed.where("n_shingles > 0 and id is not null")
    sets = saved(texts.groupBy(*digests).agg(F.min("id").alias("set_id"), F.first("keys").alias("keys"), F.first("bits").alias("bits")))
    banded = sets.select("set_id", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = banded.join(shared, "key")
    members = saved(members.join(sets.select("set_id", "n_shingles", "bits"), "set_id"))

    def alike(a: str, b: str):
        """False only for pairs that differ too much for a link."""
        unequal = reduce(add, (F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in range(PARITY_BITS // 64)))
        return unequal * (100 + percent) <= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * (100 - percent)

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        full = source.join(needed, "id", "left_semi").dropDuplicates(["id"])
        full = saved(full.mapInArrow(_sets(words), f"id {id_type}, shingles binary"))
        one, two = full.toDF("a", "one"), full.toDF("b", "two")
        return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(_linked(percent), f"a {id_type}, b {id_type}")

    popular = members.groupBy("set_id").agg(F.sum("members").alias("popularity"))
    ranked = members.join(popular, "set_id")
    centres = ranked.groupBy("key").agg(F.max_by(F.struct("set_id", "n_shingles", "bits"), F.struct("popularity", "set_id")).alias("c"))
    stars = members.alias("m").join(centres.select("key", "c.*").alias("c"), "key").where(F.col("m.set_id") != F.col("c.set_id")).where(alike("m", "c"))
    links = saved(confirmed(stars.select(F.col("m.set_id").alias("a"), F.col("c.set_id").alias("b"))))

    groups = connected_components(links)
    placed = members.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = saved(placed.drop("members"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed_keys = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("members"), F.count("*").alias("parts"))
    mixed_keys = mixed_keys.where("parts > 1").withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    spread = placed.join(mixed_keys, "key").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    block = F.collect_list(F.struct("set_id", "component", "n_shingles", "bits"))
    whole = spread.groupBy("key", "block").agg(block.alias("theirs"))
    outside = spread.where("component <> largest").groupBy("key", "block", "blocks").agg(block.alias("ours"))
    outside = outside.select("key", "ours", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    rest = outside.join(whole, ["key", "block"]).select("ours", "theirs").mapInArrow(_possible(percent), f"a {id_type}, b {id_type}")
    more = confirmed(rest)
    groups = connected_components(links.unionByName(more))

    found = sets.select(*digests, "set_id").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    found = found.select(*digests, F.coalesce("component", "set_id").alias("component_id"))
    return (
        signed.join(found, digests, "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
        .select(F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
