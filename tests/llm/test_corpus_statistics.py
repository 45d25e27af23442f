"""Token ids, source divergence and centroid clusters against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskweave.llm import byte_bpe, centroids, divergence


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def odd_text(rng, n):
    return "".join(rng.choices(["a", "Bc", " ", "  ", "\n", "\t", "'s", "'", "12", "é", " ", "\x1c", "　", "漢", "😀", "-", "<|endoftext|>"], k=n))


def test_parts_of_a_text_give_the_ids_of_the_whole():
    rng, encoding = random.Random(1), byte_bpe.encoding_at(byte_bpe.default_ranks())
    for _ in range(400):
        text = odd_text(rng, rng.randrange(120))
        parts = list(byte_bpe.safe_parts(text, rng.randrange(1, 20)))
        assert "".join(parts) == text
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_tokens_of_rows_and_back(spark, monkeypatch):
    rng = random.Random(2)
    long_one = odd_text(rng, 400_000)
    texts = [None, "", " ", "Hello world", "Hello world", "<|endoftext|>", "a" * 300_000, " " * 300_000 + "x", long_one]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'mine' as ids", "1 as raw")
    ranks = byte_bpe.default_ranks()
    found = byte_bpe.with_bytes(byte_bpe.with_tokens(docs, ranks), ranks).collect()
    encoding = byte_bpe.encoding_at(ranks)
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text) and bytes(row.raw) == text.encode()
    assert byte_bpe.with_tokens(docs.limit(0), ranks).count() == 0


def plain_audit(rows, least, top):
    """The audit's rows from plain counters."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 1) // (total + len(kept)) for t in kept}
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        value = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(sum(value(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(value(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found |= {(lang, s, part, item, v, i) for i, (v, item) in enumerate(items[:most], 1)}
    return found


@pytest.mark.parametrize("portion", [100, 32_000_000])
def test_divergence_agrees_with_plain_counts(spark, monkeypatch, portion):
    monkeypatch.setattr(divergence, "PORTION_BYTES", portion)
    rng = random.Random(3)
    vocabulary = ["the", "The", "THE", "Ünder", "ünder", "x1y", "don't", "漢字", "😀", "a_b", *(f"w{'abcdefghij'[i]}" for i in range(10))]
    rows = [(None, "en", "a"), (None, None, None), ("", "fr", "only"), (" 12 \x00 ", "en", "silent"), ("word " * 3000, "en", "b")]
    rows += [(" ".join(rng.choices(vocabulary, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]))
             for _ in range(300)]
    rows += rows[10:20]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as n", "2 as rank", "3 as term")
    found = divergence.audit_sources(docs, top_terms=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, 3, 7)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def plain_clusters(rows, dims, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (digest(f"1:{r[0]}"), r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[near(v)[1]].append(v)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if groups[n] else c for n, c in enumerate(centres)]
    found = [(i, *reversed(near(v))) for i, v in kept]
    inertia = Counter()
    for _, n, d in found:
        inertia[n] += d
    return sorted((i, n, d, inertia[n], sum(inertia.values()), digest(",".join(map(str, centres[n])))) for i, n, d in found)


@pytest.mark.parametrize("count", [0, 5, 700])
def test_clusters_agree_with_plain_means(spark, monkeypatch, count):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(12, 10)) * 3
    rows = [(i, (middles[i % 12] + rng.normal(size=10) * 0.3).tolist()) for i in range(count)]
    rows += [(5000 + i, rows[0][1]) for i in range(count // 3)] + rows[:3]
    rows += [(-1, None), (-2, [1.0] * 9), (-3, [None] + [1.0] * 9), (-4, [math.nan] + [1.0] * 9), (-5, [math.inf] + [1.0] * 9), (-6, [])]
    frame = spark.createDataFrame(rows, "vec_id bigint, v array<double>").selectExpr("*", "1 as distance", "'x' as place")
    found = sorted(tuple(r) for r in centroids.cluster_vectors(frame, "vec_id", "v", 10, k=9).collect())
    assert found == plain_clusters(rows, 10, 9, 3)


def test_places_follow_a_hilbert_curve():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    rank = centroids.hilbert_rank(cells, 3)
    assert sorted(rank) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(rank)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_lose_no_nearest_centroid():
    rng = np.random.default_rng(5)
    for _ in range(200):
        centres, vectors = rng.integers(-20, 20, (12, 3)), rng.integers(-9, 9, (30, 3)) // 2 + rng.integers(-9, 9, 3)
        near = centroids.candidates(vectors.min(axis=0), vectors.max(axis=0), centres)
        distances = ((vectors[:, None] - centres) ** 2).sum(axis=2)
        assert set(distances.argmin(axis=1)) <= set(near)
