import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from urbansense.llm import best_fit
from urbansense.llm.best_fit import pack_whole_documents, plan_slots


def plain_best_fit(counts):
    """Number of sequences when pieces are placed one at a time, longest first, where the least room stays."""
    window, rooms = len(counts) - 1, []
    for length in range(window, 0, -1):
        for _ in range(counts[length]):
            fitting = [k for k, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= length
            else:
                rooms.append(window - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_over_counts_equals_placing_pieces_singly(seed):
    rng = random.Random(seed)
    window = rng.choice([5, 12, 40])
    counts = np.array([0, *(rng.choice([0, 0, 1, 2, 9, 60]) for _ in range(window))])
    ranks, filled = defaultdict(list), defaultdict(list)
    for length, first, sequences, each, sequence, offset in plan_slots(counts):
        ranks[length] += range(first, first + sequences * each)
        for k in range(sequences * each):
            filled[sequence + k // each].append((offset + k % each * length, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in enumerate(counts) if c}
    for slots in filled.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= window
    assert len(filled) == plain_best_fit(counts)


def test_plan_stays_small_for_many_pieces():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(2048, rng.gamma(1, 500, 100_000).astype(int) + 1), minlength=2049) * 1_000_000
    slots = plan_slots(counts)
    used = sum(sequences for *_, sequences, _, _, offset in slots if offset == 0)
    assert len(slots) < 30_000
    assert used * 2048 <= 1.02 * (counts * np.arange(2049)).sum()


@pytest.mark.parametrize("together", [best_fit.RANKED_TOGETHER, 7])
def test_documents_stay_whole(spark, monkeypatch, together):
    monkeypatch.setattr(best_fit, "RANKED_TOGETHER", together)
    rng = random.Random(8)
    texts = [None, "", "<|endoftext|> Don't  stop\n\n\t ½ ²³ 日本 é ­", "x" * 9000, "one " * 2047, "one " * 2048, "a" + " " * 1_000_000 + "b"]
    texts += [" ".join(rng.choice(["one", "Zwei ", "três", "7\n"]) for _ in range(int(rng.paretovariate(0.6) * 9) % 5000)) for _ in range(300)]
    rows = [(k, text, 1) for k, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, (None, "lost", 1), (None, "lost", 1)], "doc_id long, text string, piece int")
    found = pack_whole_documents(frame).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for k, text, _ in [*rows, (None, "lost", 1)]}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
        pieces[row.doc_id].append((row.piece, row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.pop(None) == [(0, 0, len(ids.pop(None)))] * 2
    assert pieces.keys() == ids.keys()
    for key, parts in pieces.items():
        rest = (len(ids[key]) - 1) % 2048 + 1
        starts = [0, *range(rest, len(ids[key]), 2048)]
        assert sorted(parts) == [(k, start, 2048 if k else rest) for k, start in enumerate(starts)]
    for slots in sequences.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack_whole_documents(frame.limit(0)).count() == 0
