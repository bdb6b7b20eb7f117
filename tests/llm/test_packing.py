import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from urbansense.llm import packing
from urbansense.llm.packing import pack_documents, plan


@pytest.mark.parametrize("together", [packing.RANKED_TOGETHER, 7])
def test_sequences_hold_every_id_once(spark, monkeypatch, together):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", together)
    rng = random.Random(8)
    texts = [None, "", "<|endoftext|> Don't  stop\n\n\t ½ ²³ 日本 é ­", "x" * 3000, "a" + " " * 1_000_000 + "b"]
    texts += [" ".join(rng.choice(["one", "Zwei ", "três", "7\n"]) for _ in range(int(rng.paretovariate(0.6) * 9) % 4000)) for _ in range(300)]
    rows = [(k, text, 1) for k, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, (None, "lost", 1), (None, "lost", 1)], "doc_id long, text string, length int")
    found = pack_documents(frame).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: [*model.encode(text or "", add_special_tokens=False).ids, 0] for k, text, _ in rows}
    ids[None] = [*model.encode("lost", add_special_tokens=False).ids, 0]
    pieces, sequences = {}, {}
    for row in found:
        part = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert (row.ids_crc32, row.doc_tokens, row.length) == (zlib.crc32(part.tobytes()), len(ids[row.doc_id]), len(part))
        pieces.setdefault(row.doc_id, []).append((row.start, row.length))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sorted(pieces.pop(None)) == [(0, len(ids[None]))] * 2
    for parts, end in [(pieces[k], len(ids[k])) for k in pieces] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == end if end else at <= 1024
    assert pieces.keys() == ids.keys() - {None}
    used = sum(length for parts in sequences.values() for _, length in parts)
    assert len(sequences) * 1024 <= 1.05 * used
    assert pack_documents(frame.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [3, 100_000])
def test_plan_uses_every_piece_with_little_padding(scale):
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(1024, rng.gamma(2, 200, 2000).astype(int) + 1), minlength=1025) * scale
    patterns = plan(counts)
    used = np.zeros_like(counts)
    for lengths, times in patterns:
        assert sum(lengths) <= 1024
        np.add.at(used, list(lengths), times)
    assert (used == counts).all() and len(patterns) < 90_000
    assert sum(times for _, times in patterns) * 1024 <= 1.02 * (counts * np.arange(1025)).sum()
