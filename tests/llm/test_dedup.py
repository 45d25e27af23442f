"""Fingerprints, repeated passages and boilerplate lines against brute-force versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from riskweave.llm import lines, sentences, simhash
from riskweave.llm.components import components

DOCS = "doc_id bigint, text string, note string"


def words_of(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    found = (text or "").lower().split()
    if not found:
        return 0
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_agree_with_all_pairs(spark):
    rng = random.Random(1)
    base = [words_of(rng, 120) for _ in range(12)]
    texts = [None, "", " \n ", "one", "One"]
    for text in base:
        texts += [text, text, text + " tail", text.replace("a", "b", 1), text.upper()]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: found[i].fingerprint % 2 ** 64 for i in prints} == prints
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 4]
    assert {i: found[i].component_id for i in prints} == reachable(prints, links)


def test_keep_one_of_each_group(spark):
    rows = [(5, "same words here again", "b"), (3, "same words here again", "a"), (9, "wholly other text", None),
            (None, "same words here again", "c")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.note or "") for r in kept) == [(0, "c"), (3, "a"), (9, "")]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_large_branches_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BRANCH_ROWS", 3)
    rng = np.random.default_rng(3)
    values = []
    for centre in rng.integers(0, 2 ** 63, 15):
        for _ in range(12):
            value = int(centre)
            for bit in rng.integers(0, 64, rng.integers(0, 6)):
                value ^= 1 << int(bit)
            values.append(value - 2 ** 63)
    values = sorted(set(values))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = [(r.a, r.b) for r in simhash.close_links(frame, 4).collect()]
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 4]
    assert all(((a ^ b) % 2 ** 64).bit_count() <= 4 for a, b in links)
    assert reachable(values, links) == reachable(values, close)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == {
        **{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def test_repeated_passages_keep_their_first_occurrence(spark):
    rng = random.Random(2)
    sentence = lambda: words_of(rng, 9).capitalize() + ". "
    shared = "".join(sentence() for _ in range(7))
    long_one = words_of(rng, 60) + ". "
    own = {i: "".join(sentence() for _ in range(5)) for i in range(1, 5)}
    rows = [(1, own[1] + shared, "x"), (2, own[2] + shared + own[3], None), (3, own[4], "y"), (4, None, "z"),
            (5, "", "z"), (6, long_one, "a"), (7, "Go. No. Yes. " + long_one, "a"), (8, "Go. No. Yes. ", "a")]
    found = {r.doc_id: r for r in sentences.remove_repeated_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed == 0
    assert found[2].text == own[2] + own[3] and found[2].n_removed > 0 and found[2].note is None
    assert found[3].text == own[4] and found[4].text is None and found[5].text == ""
    assert found[6].text == long_one and found[7].text == "Go. No. Yes. " and found[8].text == rows[7][1]


def plain_removal(rows):
    """Texts without later spans, and how many these are, from one plain dictionary."""
    first, later = {}, {}
    for key, text, _ in sorted(rows):
        parts = sentences.split_sentences(text)
        spans = sentences.span_bounds(parts, [len(p.split()) for p in parts])
        for at, (start, end) in enumerate(spans):
            said = " ".join("".join(parts[start:end]).lower().split())
            if first.setdefault(said, (key, at)) != (key, at):
                later.setdefault(key, {})[at] = (start, end)
    found = {}
    for key, text, _ in rows:
        covered = {i for start, end in later.get(key, {}).values() for i in range(start, end)}
        parts = sentences.split_sentences(text)
        found[key] = ("".join(p for i, p in enumerate(parts) if i not in covered), len(later.get(key, {})))
    return found


@pytest.mark.parametrize("frequent", [2, 10 ** 9])
def test_removed_passages_agree_with_a_plain_dictionary(spark, monkeypatch, frequent):
    monkeypatch.setattr(sentences, "GLANCE", 2)
    monkeypatch.setattr(sentences, "FREQUENT", frequent)
    rng = random.Random(8)
    pool = [words_of(rng, rng.randrange(1, 25)) + rng.choice([". ", "! ", "\n", " "]) for _ in range(60)]
    hot = "".join(pool[:6])
    rows = [(i, "".join(rng.choices(pool, k=rng.randrange(12))) + hot * (i % 3 > 0), "x") for i in range(150)]
    found = {r.doc_id: (r.text, r.n_removed) for r in sentences.remove_repeated_spans(
        spark.createDataFrame(rows, DOCS)).collect()}
    assert found == plain_removal(rows)
    assert sentences.remove_repeated_spans(spark.createDataFrame([], DOCS)).count() == 0


def test_passages_without_stops_are_found_after_any_words(spark):
    rng = random.Random(6)
    rows, passages = [], [words_of(rng, 50) for _ in range(40)]
    for i, passage in enumerate(passages):
        rows += [(i, f"{words_of(rng, 5)} {passage} {words_of(rng, 4)}", None),
                 (100 + i, f"{words_of(rng, 6 + i)} {passage} {words_of(rng, 9)}", None)]
    found = {r.doc_id: r for r in sentences.remove_repeated_spans(spark.createDataFrame(rows, DOCS)).collect()}
    for i, passage in enumerate(passages):
        assert found[i].n_removed == 0 and found[100 + i].n_removed > 0
        assert len(set(passage.split()) & set(found[100 + i].text.split())) <= 30


def test_sentences_join_to_the_text():
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choices(["ab ", "c", ".", "! ", "\n", " ", "  ", words_of(rng, 30)], k=rng.randrange(12)))
        assert "".join(sentences.split_sentences(text)) == text


def test_recurring_line_templates_are_dropped(spark):
    rng = random.Random(5)
    rows = []
    for i in range(30):
        name = words_of(rng, 1)
        rows.append((i, f"{words_of(rng, 30)}\nPosted on day {i} by the kind editor\n\n"
                        f"All rights of this page belong to {name} and the many friends", "n"))
    copy = words_of(rng, 40) + "\n" + words_of(rng, 20)
    rows += [(100 + i, copy, None) for i in range(30)] + [(200, None, "n"), (201, "", "n")]
    found = {r.doc_id: r for r in lines.drop_template_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows[:30]:
        assert found[i].text == text.split("\n")[0] + "\n" and found[i].n_dropped == 2
    assert all(found[100 + i].text == copy for i in range(30))
    assert found[200].text is None and found[201].text == ""
    assert lines.drop_template_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_similar_lines_of_one_document_are_no_boilerplate(spark):
    rng = random.Random(9)
    prices = "\n".join(f"The price of one {words_of(rng, 1)} is low in this shop today" for _ in range(12))
    rows = [(1, prices, None)] + [(i, words_of(rng, 30), None) for i in range(2, 30)]
    assert {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_template_lines(spark.createDataFrame(rows, DOCS)).collect()} == {
        i: (t, 0) for i, t, _ in rows}


def test_a_notice_longer_than_the_notes_is_dropped(spark):
    rng = random.Random(10)
    notice, own = words_of(rng, 60), {i: words_of(rng, 30) for i in range(30)}
    rows = [(i, f"{text}\n{notice}\nSent from a small office", None) for i, text in own.items()]
    found = lines.drop_template_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in found} == {i: (t, 2) for i, t in own.items()}


def plain_templates(rows):
    """Texts without recurring templates, from plain dictionaries."""
    masked = lambda line: re.sub(r"\S*[0-9@]\S*", "*", line.strip(" \t\n\x0b\x0c\r"))
    leaves, fixed, templates = defaultdict(set), defaultdict(set), defaultdict(set)
    for _, text, _ in rows:
        for line in filter(None, map(masked, text.split("\n"))):
            tokens = tuple(line.split(" "))
            leaves[len(tokens), tokens[:3]].add((tokens, text))
    for leaf, members in leaves.items():
        for tokens, text in members:
            for place in enumerate(tokens):
                fixed[leaf, place].add(text)
    template = lambda leaf, tokens: (leaf, *[p[1] if len(fixed[leaf, p]) >= 10 else None for p in enumerate(tokens)])
    for leaf, members in leaves.items():
        for tokens, text in members:
            templates[template(leaf, tokens)].add(text)
    def dropped(line):
        tokens = tuple(masked(line).split(" "))
        own = template((len(tokens), tokens[:3]), tokens)
        return masked(line) and len(templates[own]) >= 10 and sum(t is not None for t in own[1:]) >= 0.8 * len(tokens)
    found = {}
    for key, text, _ in rows:
        left = [line for line in text.split("\n") if not dropped(line)]
        whole = len("\n".join(left)) <= 0.2 * len(text)
        found[key] = (text, 0) if whole else ("\n".join(left), text.count("\n") + 1 - len(left))
    return found


def test_dropped_lines_agree_with_plain_templates(spark):
    rng = random.Random(11)
    kinds = ["The file was removed by {} today", "The file was sent to {} yesterday", "The file was lost", "See {} and {} for more",
             "Page 12 of {}", " \t", "Mail {} a@b.c now please my dear old friend"]
    rows = []
    for i in range(90):
        some = [rng.choice(kinds).format(*(words_of(rng, 1) for _ in range(2))) for _ in range(rng.randrange(4))]
        rows.append((i, "\n".join([words_of(rng, 12), *some]), None))
    rows += [(100 + i, rows[i][1], None) for i in range(20)] + [(200, "The file was lost", None), (201, "", None)]
    found = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_template_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == plain_templates(rows)
    assert not any("removed" in text or "sent to" in text for text, _ in found.values())
