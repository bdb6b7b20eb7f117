"""Language-model scores of texts by context-tree weighting.

Every byte is coded as eight binary choices. For each choice the tree counts
how training texts went on after the last 0 to 6 bytes, each node
estimates by Krichevsky and Trofimov, and all depths are mixed by how well they
coded the training texts. A word-frequency score stands beside it.

Texts are spread over blocks of bounded size. Each block sends its distinct
words and byte groups once, packed, and gets their counts and probabilities back. A byte group
starts with the byte before the coded one, so that sorted groups form the tree from
left to right. The order is cut into cells of about equal size, whatever the texts; only nodes
on the cuts, a few for each cell, are put together from several cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbansense.llm.arrays import LOWER, SLAB_BYTES, RangeHashes, slabs, text_bytes, word_bounds
from urbansense.llm.storage import saved

BLOCK_BYTES = 1 << 24
DEPTH = 6
# Ends a text; no UTF-8 text holds this byte.
END = 0xFF
# Words are negative numbers, byte groups are not.
_WORD = np.uint64(1 << 63)
_END_WORD = np.int64(END - (1 << 63))
# Items that a block gathers before it adds up equal ones, and those in a packed row.
_GATHERED = 1 << 21
_PACKED = 1 << 16
_CODEC = pa.Codec("zstd")
# Sorted items, the number of them, and what they count or are worth.
_PARTS = "first long, size long, items binary, counts binary"
# Logarithms of probabilities travel as multiples of this.
_STEP = 2.0**-34


def byte_groups(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text, its end included, the bytes before it, last one first, and itself; and where each text's groups begin."""
    count = len(offsets) - 1
    longer = offsets + (DEPTH + 1) * np.arange(count + 1)
    padded = np.zeros(longer[-1], np.uint8)
    sizes = np.diff(offsets)
    padded[np.arange(len(data)) + np.repeat((DEPTH + 1) * np.arange(count) + DEPTH, sizes)] = data
    padded[longer[1:] - 1] = END
    groups = np.zeros(longer[-1] - DEPTH, np.int64)
    for k in (*range(DEPTH - 1, -1, -1), DEPTH):
        groups = groups << 8 | padded[k : k + len(groups)]
    # A group stands where its first byte is, so many places before its last.
    real = np.ones(len(padded), bool)
    for k in range(DEPTH):
        real[longer[:-1] + k] = False
    return groups[real[DEPTH:]], offsets + np.arange(count + 1)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(data, offsets)
    return (RangeHashes.of_bytes(data).of(starts, ends) | _WORD).view(np.int64), first


def _summed(items: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(items, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room: their first bytes, then their second ones, and so on, compressed."""
    return _CODEC.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), asbytes=True)


def _unpacked(packed: pa.Scalar, size: int) -> np.ndarray:
    planes = np.frombuffer(_CODEC.decompress(packed.as_buffer(), 8 * size), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def _block_items(table: pa.Table) -> pa.Table:
    """Distinct words and byte groups of a block in order, with how often its training texts hold them, packed."""
    found, gathered = [], 0
    for batch in slabs(table.select(["text", "learned"]).to_batches(), 0, SLAB_BYTES):
        for learned in (True, False):
            part = batch.filter(batch.column(1) if learned else pa.compute.invert(batch.column(1)))
            if part.num_rows:
                data, offsets = text_bytes(part.column(0))
                data = LOWER[data]
                for items in (_words(data, offsets)[0], np.full(part.num_rows, _END_WORD), byte_groups(data, offsets)[0]):
                    items, counts = np.unique(items, return_counts=True)
                    found.append((items, counts * learned))
                    gathered += len(items)
        if gathered > _GATHERED:
            found, gathered = [_summed(*(np.concatenate(x) for x in zip(*found, strict=True)))], 0
    items, counts = _summed(*(np.concatenate(x) for x in zip(*found, strict=True)))
    return _rows([(table["block"][0].as_py(), items[k : k + _PACKED], counts[k : k + _PACKED]) for k in range(0, len(items), _PACKED)], ["block", "first", "size", "items", "counts"])


def _rows(parts: list[tuple[int, np.ndarray, np.ndarray]], names: list[str]) -> pa.Table:
    """A row for each number and part of sorted items with their values."""
    # Sorted items are close to each other, so their differences take little room.
    columns = zip(*((key, items[0], len(items), _packed(np.diff(items, prepend=0)), _packed(values)) for key, items, values in parts), strict=True)
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)


def _items_of(table: pa.Table, values: str) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = zip(table["size"].to_pylist(), table["items"], table[values], strict=True)
    return [(np.cumsum(_unpacked(items, size)), _unpacked(numbers, size)) for size, items, numbers in rows]


def _celled(cuts: np.ndarray):
    """Divide packed rows at the cuts between cells."""

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(k, 1)])
                ((items, counts),) = _items_of(row, "counts")
                cells = np.searchsorted(cuts, items, "right")
                edges = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
                parts = _rows([(cells[a], items[a:b], counts[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], ["cell", "first", "size", "items", "counts"])
                yield from parts.append_column("block", pa.repeat(row["block"][0], len(parts))).to_batches()

    return celled


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values, by Stirling's series."""
    small = np.where(x < 8, np.log(np.multiply.reduce([np.minimum(x, 8) + k for k in range(8)])), 0)
    x = np.where(x < 8, x + 8, x)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7) - small


def block_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of what the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _cell_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _summed(*(np.concatenate(x) for x in zip(*_items_of(table, "counts"), strict=True)))


def _shorter(groups: np.ndarray, counts: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[np.ndarray]]:
    """Distinct groups with ever shorter contexts, in order, with their counts; and where each goes in the next list."""
    levels, onward = [(groups, counts.astype(float))], []
    for _ in range(DEPTH):
        groups, counts = levels[-1]
        groups, place = np.unique(groups >> 16 << 8 | groups & 0xFF, return_inverse=True)
        levels.append((groups, np.bincount(place, counts, len(groups))))
        onward.append(place)
    return levels, onward


def _walk(groups: np.ndarray, counts: np.ndarray, edges: tuple[int, int], shared: np.ndarray | None = None) -> np.ndarray:
    """Mix the depths of a cell's byte groups from the deepest to the root.

    Nodes on the edges of the cell may lie in other cells too. Returns, for each of them, its
    depth, context and choice, counts of 0 and 1, and the logarithm of the weighted probabilities of the
    nodes below that are not on an edge. With these put together in ``shared`` (depth, context, choice,
    counts and share, in order), returns the logarithm to base 10 of each group's probability instead.
    """
    levels, onward = _shorter(groups, counts)
    known = None if shared is None else [shared[:, shared[0] == DEPTH - k] for k in range(DEPTH + 1)]
    borders, total = [], np.zeros(len(groups))
    # The eight choices that make a byte have trees of their own.
    for place in range(8):
        below, mixed = None, []
        for k, (groups, counts) in enumerate(levels):
            nodes = groups >> 8 << 8 | 1 << place | (groups & 0xFF) >> (8 - place)
            new = np.append(True, nodes[1:] != nodes[:-1])
            node, first = np.cumsum(new) - 1, np.flatnonzero(new)
            bits = groups >> (7 - place) & 1
            ones = np.add.reduceat(counts * bits, first)
            zeros = np.add.reduceat(counts, first) - ones
            own = block_estimate(zeros, ones)
            if k == 0:
                weighted, share = own, np.ones(len(first))
            else:
                children = np.bincount(node[onward[k - 1][below_first]], below, len(first))
                weighted = np.logaddexp(own, children) - np.log(2)
                share = np.exp(own - np.log(2) - weighted)
                context, choice = nodes[first] >> 8, nodes[first] & 0xFF
                on_edge = np.flatnonzero((k == DEPTH) | np.isin(context, [edge >> 8 * (k + 1) for edge in edges]))
                if shared is None:
                    borders.append([np.full(len(on_edge), DEPTH - k), context[on_edge], choice[on_edge], zeros[on_edge], ones[on_edge], children[on_edge]])
                else:
                    at = np.searchsorted(known[k][1] * 256 + known[k][2], nodes[first[on_edge]])
                    zeros[on_edge], ones[on_edge], share[on_edge] = known[k][3:, at]
                weighted[on_edge] = 0
            if shared is not None:
                here = (np.where(bits == 1, ones[node], zeros[node]) + 0.5) / (zeros + ones + 1)[node]
                mixed.append((share[node] * here, 1 - share[node]))
            below, below_first = weighted, first
        if shared is not None:
            found, rest = mixed.pop()
            for up in reversed(onward):
                part, deeper = mixed.pop()
                found, rest = found[up] + rest[up] * part, rest[up] * deeper
            total += np.log10(found)
    return np.concatenate(borders, axis=1) if shared is None else total


def _edges(cuts: np.ndarray, cell: int) -> tuple[int, int]:
    return int(cuts[cell - 1]) if cell else -1, int(cuts[cell]) if cell < len(cuts) else -1


def _bordering(cuts: np.ndarray):
    def bordering(table: pa.Table) -> pa.Table:
        """Nodes on a cell's edges; and, at depth -1, the number of its words and of different ones in training texts."""
        items, counts = _cell_counts(table)
        cell, words = table["cell"][0].as_py(), np.searchsorted(items, 0)
        rows = np.array([[-1], [0], [0], [counts[:words].sum()], [np.count_nonzero(counts[:words])], [0]])
        if words < len(items):
            rows = np.concatenate([rows, _walk(items[words:], counts[words:], _edges(cuts, cell))], axis=1)
        columns = [pa.array(x) for x in (*rows[:3].astype(np.int64), *rows[3:].astype(float))]
        return pa.table([pa.repeat(cell, rows.shape[1]).cast(pa.int64()), *columns], ["cell", "depth", "context", "choice", "zeros", "ones", "below"])

    return bordering


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How much a node's own estimate counts against the depths below, and both together."""
    for batch in batches:
        zeros, ones, below = (batch.column(k).to_numpy() for k in (2, 3, 4))
        own = block_estimate(zeros, ones)
        weighted = np.logaddexp(own, below) - np.log(2)
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(np.exp(own - np.log(2) - weighted)), pa.array(weighted)], ["context", "choice", "zeros", "ones", "share", "weighted"])


def _joined_nodes(borders: DataFrame) -> DataFrame:
    """Put nodes on the edges of cells together, from the deepest to the root."""
    levels, below = [], None
    for depth in range(DEPTH - 1, -1, -1):
        nodes = borders.where(F.col("depth") == depth).select("context", "choice", "zeros", "ones", "below")
        if below is not None:
            nodes = nodes.unionByName(below)
        whole = nodes.groupBy("context", "choice").agg(*(F.sum(x).alias(x) for x in ("zeros", "ones", "below")))
        whole = saved(whole.mapInArrow(_shares, "context long, choice long, zeros double, ones double, share double, weighted double"))
        nothing = F.lit(0.0)
        below = whole.select(F.shiftright("context", 8).alias("context"), "choice", nothing.alias("zeros"), nothing.alias("ones"), F.col("weighted").alias("below"))
        levels.append(whole.select(F.lit(depth).cast("long").alias("depth"), "context", "choice", "zeros", "ones", "share"))
    return reduce(DataFrame.unionByName, levels)


def _valued(cuts: np.ndarray):
    def valued(table: pa.Table, nodes: pa.Table) -> pa.Table:
        """For each block's items, how often words occur and how likely bytes are after their contexts."""
        if not table.num_rows:
            return _rows([(0, np.zeros(1, np.int64), np.zeros(1, np.int64))], ["block", "first", "size", "items", "counts"]).slice(1)
        items, values = _cell_counts(table)
        cell, words = table["cell"][0].as_py(), np.searchsorted(items, 0)
        if words < len(items):
            shared = np.stack([nodes[x].to_numpy().astype(float) for x in ("depth", "context", "choice", "zeros", "ones", "share")])
            shared = shared[:, np.lexsort(shared[2::-1])]
            values[words:] = np.rint(_walk(items[words:], values[words:], _edges(cuts, cell), shared) / _STEP)
        parts = zip(table["block"].to_pylist(), _items_of(table, "counts"), strict=True)
        return _rows([(block, own, values[np.searchsorted(items, own)]) for block, (own, _) in parts], ["block", "first", "size", "items", "counts"])

    return valued


def _scored(tokens: int, kinds: int):
    denominator = np.log10(tokens + 0.5 * (kinds + 1))

    def scored(texts: pa.Table, values: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return texts.select(["id"]).append_column("n_tokens", pa.array([], pa.int64()))
        items, value = (np.concatenate(x) for x in zip(*_items_of(values.sort_by("first"), "counts"), strict=True))
        value = np.where(items < 0, value, value * _STEP)

        def value_of(wanted: np.ndarray) -> np.ndarray:
            # Looking them up in order is much faster.
            distinct, place = np.unique(wanted, return_inverse=True)
            return value[np.searchsorted(items, distinct)][place]

        columns = []
        for batch in slabs(texts.select(["text"]).to_batches(), 0):
            data, offsets = text_bytes(batch.column(0))
            data = LOWER[data]
            words, first = _words(data, offsets)
            seen = value_of(words)
            end = value[np.searchsorted(items, _END_WORD)]
            groups, begin = byte_groups(data, offsets)
            totals = [np.diff(np.append(0, np.cumsum(x))[at]) for x, at in ((seen > 0, first), (np.log10(seen + 0.5), first))]
            counts = np.diff(first) + 1
            model = np.add.reduceat(value_of(groups), begin[:-1])
            columns.append((counts, totals[0] + (end > 0), totals[1] + np.log10(end + 0.5) - counts * denominator, model, np.diff(offsets) + 1))
        n_tokens, n_known, base, model, size = (np.concatenate(x) for x in zip(*columns, strict=True))
        return pa.table({"id": texts["id"], "learned": texts["learned"], "n_tokens": n_tokens, "n_known": n_known, "base_score": base, "score": model, "bits_per_byte": -model / np.log10(2) / size})

    return scored


def language_model_scores(docs: DataFrame, held_out: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text by a model of the texts for which the SQL expression ``held_out`` is not true.

    Returns ``id_column``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (sum of log10 of smoothed token frequencies), ``score``
    (log10 probability of the text's bytes and end under the tree) and
    ``bits_per_byte``. Letters A-Z count as lower case.

    A null text is empty: one token, its end. Repeated rows, also of one id,
    count each time. Without any training text all estimates are uniform. An
    empty table gives no rows.
    """
    source = docs.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), (~F.coalesce(F.expr(held_out), F.lit(False))).alias("learned")
    )
    id_type = source.schema["id"].dataType.simpleString()
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocked = source.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    packed = saved(blocked.groupBy("block").applyInArrow(_block_items, f"block long, {_PARTS}"))

    # As many cells as blocks, so that a cell has about as many items as a block.
    cells = size // BLOCK_BYTES + 1
    cuts = packed.agg(F.percentile_approx("first", [k / cells for k in range(1, cells)], 100 * cells)).first()[0] if cells > 1 else []
    # The last byte of a cut is 0: all bytes after one context are in one cell.
    cuts = np.unique(np.array(cuts or [], np.int64) >> 8 << 8)
    parts = packed.mapInArrow(_celled(cuts), f"cell long, {_PARTS}, block long")
    columns = "cell long, depth long, context long, choice long, zeros double, ones double, below double"
    borders = saved(parts.groupBy("cell").applyInArrow(_bordering(cuts), columns))
    tokens, kinds = (int(x or 0) for x in borders.where("depth = -1").agg(F.sum("zeros"), F.sum("ones")).first())
    near = borders.select("cell", "depth", "context", "choice").join(_joined_nodes(borders), ["depth", "context", "choice"])
    values = parts.groupBy("cell").cogroup(near.groupBy("cell")).applyInArrow(_valued(cuts), f"block long, {_PARTS}")
    columns = f"id {id_type}, learned boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    scores = blocked.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(_scored(tokens, kinds), columns)
    return scores.select(
        F.col("id").alias(id_column), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte"
    )
