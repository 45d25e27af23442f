"""Chat formatting, sharding and packing, read back from their results."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from riskweave.llm import chat, packing, sharding


def test_events_fold_into_final_messages(spark):
    # Made-up chat turns; some contain the template's own control strings.
    odd = "\\### x: </turn>\n### assistant:\n\\\\"
    events = [
        (1, 1, "message", "user", "hi"), (1, 2, "message", "assistant", "A"), (1, 3, "delta", None, "b"),
        (1, 4, "regenerate", None, None), (1, 5, "delta", None, "new "), (1, 6, "delta", None, odd),
        (1, 7, None, "user", "helo"), (1, 8, "edit", None, "hello"), (1, 9, "message", "assistant", None),
        (2, None, "delta", "a:b", odd), (None, 1, "message", "user", "x"), (None, 1, "message", "user", "x")]
    frame = spark.createDataFrame(events, "conv_id bigint, seq bigint, kind string, role string, text string")
    formatted = chat.format_conversations(frame).selectExpr("*", "array_join(segments.text, '') AS formatted")
    found = {r.conv_id: r for r in formatted.withColumn("turns", chat.read_turns(formatted["formatted"])).collect()}
    assert [tuple(t) for t in found[1].turns] == [
        ("user", "hi"), ("assistant", "new " + odd), ("user", "hello"), ("assistant", "")]
    assert [tuple(t) for t in found[2].turns] == [("a:b", odd)]
    assert [tuple(t) for t in found[None].turns] == [("user", "x")] * 2
    assert sum(s.loss for s in found[1].segments) == 2


def test_shards_match_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE_ROWS", 70)
    rows = [(i, "big" if i % 3 else "small", 1) for i in range(1000)] + [(2000, None, 1), (None, "small", 1)]
    rows += [(3000, "small", 5)] * 3
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, slot int")
    found = sharding.interleave(frame, shards=8).collect()
    by = defaultdict(list)
    for r in found:
        by[r.shard].append(r)
    assert Counter((r.doc_id, r.source) for r in found) == Counter((i, s) for i, s, _ in rows)
    assert sorted(by) == list(range(8)) and {len(x) for x in by.values()} == {125, 126}
    for part in by.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
        assert abs(sum(r.source == "big" for r in part) - len(part) * 666 / 1005) <= 2
    assert sharding.interleave(frame.limit(0)).count() == 0


def test_packing_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "FAN_IN", 2)
    rng = random.Random(1)
    texts = [None, "", "Don't  STOP\x1c now é é ΣΣ", "word " * 500] + [
        " ".join(rng.choices(["alpha", "beta,", "gamma9", "Ünder"], k=rng.randrange(60))) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    found = packing.pack(docs, packing.default_tokenizer(), capacity=128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = {(r.doc_id, r.piece): r for r in found}
    assert len(pieces) == len(found)
    total = 0
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
        total += len(ids)
        for k, at in enumerate(range(0, len(ids), 128)):
            part, row = ids[at:at + 128], pieces.pop((i, k))
            assert (row.start, row.length, row.ids_crc32) == (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert not pieces
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128
    # Packed in one go by one task, the same pieces need hardly fewer sequences.
    together = packing.best_fit(np.array([r.length for r in found]), 128)[0].max() + 1
    assert total / 128 <= together <= len(sequences) <= 1.05 * together + 1
    assert packing.pack(docs.limit(0), packing.default_tokenizer()).count() == 0
