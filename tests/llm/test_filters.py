"""Quality rules, url verdicts, page texts and benchmark matches."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from riskweave.llm import decontaminate, html, quality, urls

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    found = BLANKS.findall(text)
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    full = [line for line in text.split("\n") if BLANKS.search(line)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full)), len(repeated))


def test_statistics_agree_with_plain_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c a b c", "ü# x <b>\n\nü\nü\n ", "x " * 3000]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "dd ", "|", "é\t", "\x0b"], k=rng.randrange(400))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)]
    found = quality.with_statistics(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: tuple(r[s] for s in quality.STATISTICS) for r in found} == {
        i: plain_statistics(t) for i, t in rows}


def test_outliers_among_peers_are_rejected(spark):
    rng = random.Random(2)
    text = lambda mark="": " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) + mark for _ in range(120))
    rows = [(i, text(), "en", "a" if i % 2 else None, 1) for i in range(600)]
    rows += [(1000 + i, text("###"), "en", "a", 2) for i in range(20)] + [(2000, None, None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, kept int")
    kept = quality.keep_good(docs).collect()
    assert sorted(r.doc_id for r in kept) == list(range(600))
    assert {r.kept for r in kept} == {1}
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_a_rare_source_is_not_its_own_measure(spark):
    rng = random.Random(3)
    text = lambda mark="": " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) + mark for _ in range(120))
    rows = [(i, text(), "en", "a") for i in range(300)]
    rows += [(1000 + i, text("##|"), "en", "junk") for i in range(15)] + [(2000 + i, text(), "de", "rare") for i in range(3)]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(300), 2000, 2001, 2002]


def plain_start(x):
    """Medians and quartile spreads of one group, by numpy."""
    low, middle, high = (np.array([np.sort(c)[int(np.ceil(q * len(c))) - 1] for c in x.T]) for q in (0.25, 0.5, 0.75))
    return len(x), middle, np.diag(np.maximum((high - low) / 1.349, list(quality.LEAST_SPREAD.values())) ** 2)


def plain_core(x, mean, cov):
    """The estimates of one group from its innermost shells that hold three quarters of it, by numpy."""
    d = np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
    shell = np.floor(quality.SHELLS * np.log1p(d))
    core = x[[np.sum(shell < s) < 0.75 * len(x) for s in shell]]
    return len(core), core.mean(axis=0), np.cov(core.T, bias=True).reshape(4, 4) + np.diag(
        [v ** 2 for v in quality.LEAST_SPREAD.values()])


def test_estimates_agree_with_plain_ones(spark):
    rng = np.random.default_rng(4)
    names = [f"__{a}" for a in quality.FEATURES]
    groups = {("en", "a"): 120, ("en", "b"): 30, ("de", "a"): 60}
    values = {g: rng.normal(size=(n, 4)) @ rng.normal(size=(4, 4)) + i for i, (g, n) in enumerate(groups.items())}
    rows = [("all", lang, lang + source, *map(float, x)) for (lang, source), found in values.items() for x in found]
    frame = spark.createDataFrame(rows, ", ".join([*(f"{n} string" for n in quality.LEVELS), *(f"{n} double" for n in names)]))
    found = {r["__peers"]: r for r in quality.fit_cores(frame, steps=6).collect()}

    members = {name: np.array([r[3:] for r in rows if name in r[:3]]) for name in {n for r in rows for n in r[:3]}}
    wider = {"ena": "en", "enb": "en", "dea": "de", "en": "all", "de": "all"}

    def mixed(own, name):
        size, mean, cov = own[name]
        if name not in wider:
            return mean, cov
        share = size / (size + 150)
        return tuple(share * mine + (1 - share) * theirs for mine, theirs in zip((mean, cov), mixed(own, wider[name])))

    own = {name: plain_start(x) for name, x in members.items()}
    for _ in range(6):
        own = {name: plain_core(x, *mixed(own, name)) for name, x in members.items()}
    assert set(found) == {"ena", "enb", "dea"}
    for name, fit in found.items():
        mean, cov = mixed(own, name)
        assert np.allclose([fit[f"m_{a}"] for a in quality.FEATURES], mean)
        assert np.allclose([fit[f"c_{a}_{b}"] for a, b in quality.PAIRS], cov[np.tril_indices(4)])


def test_repetition_alone_makes_an_outlier(spark):
    rng = random.Random(7)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(120))
    few = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(20)]
    block = rng.choices(few, k=24)
    repetitive = "\n".join(block + rng.choices(few, k=72) + block)
    assert plain_statistics(repetitive)[4] <= 60
    rows = [(i, text(), "en", "a") for i in range(300)] + [(300, repetitive, "en", "a")]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(300))


def test_curated_rules_and_learned_templates(spark):
    rows = [(1, "https://WWW.Example.com/en/1?x"), (2, "http://a.example.com/en/2"), (3, "http://x.com/en/"),
            (4, "http://x.net/es/4#t"), (5, "http://x.net/en/4"), (6, None), (7, "no url"), (8, "http://x.com"),
            (9, "http://notexample.com/en/1"), (10, "ftp://b.org/a/b/c/d/e/f")]
    rows += [(100 + i, f"http://mixed.org/bad/{i}") for i in range(40)] + [(200, "http://mixed.org/good/1")]
    rules = urls.RULES + tuple(("mixed.org", f"/bad/{i}", "block") for i in range(1, 4))
    frame = spark.createDataFrame(rows, "page_id bigint, url string")
    found = {r.page_id: r for r in urls.judge_urls(frame, rules=rules).collect()}
    assert len(found) == len(rows)
    expected = {1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("com/", "allow"),
                4: ("net/es/", "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"),
                8: (None, "allow"), 9: ("com/", "allow"), 10: (None, "allow")}
    assert {i: (found[i].rule, found[i].verdict) for i in expected} == expected
    assert (found[1].host, found[1].path, found[6].host, found[8].path) == ("www.example.com", "/en/1", "", "")
    # Page 100 has no rule of its own; its template is known to be bad.
    assert found[100].rule is None and found[100].verdict == "block" and found[200].verdict == "allow"


def test_templates_learn_from_labelled_documents(spark):
    rows = [(i, f"http://{'bad' if i < 40 else 'fine'}.org/en/{i}{('', '/', '.html?x=1', '#top')[i % 4]}") for i in range(80)]
    pages = spark.createDataFrame(rows + [(80, None), (81, "http://bad.org/about")], "page_id bigint, url string")
    labels = spark.createDataFrame([(i, int(i >= 40 or i % 2), int(i < 40)) for i in range(0, 80, 3)] + [(0, 1, 0)],
                                   "doc_id bigint, quality int, toxic int")
    found = urls.judge_urls(urls.with_known_quality(pages, labels), known="known_good").collect()
    assert len(found) == 82 and {r.page_id for r in found if r.verdict == "block"} == set(range(40))


def test_a_bad_branch_deep_in_the_tree(spark):
    start = "http://deep.org/a/b/c/d/e"
    rows = [(i, f"{start}/{'bad' if i % 2 else 'fine'}/{i}", None if i < 10 else i % 2 == 0) for i in range(60)]
    rows += [(100, "http://deep.org/" + "x/" * 70 + "1", None), (101, f"{start}/new/7", None)]
    # One bad label against many good ones is chance, not a branch of its own.
    rows += [(200 + i, f"http://good.org/{'ab'[i % 2]}/{i}", i != 1) for i in range(40)] + [(300, "http://good.org/c/1", False)]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(
        rows, "page_id int, url string, known boolean"), known="known").collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if r.verdict == "block"} == set(range(1, 60, 2))
    assert {found[i].template for i in range(1, 60, 2)} == {"/a/b/c/d/e/bad/*"}
    assert found[200].template == found[201].template == "/*/*"
    assert urls.judge_urls(spark.createDataFrame([], "page_id int, url string")).count() == 0


def test_main_text_of_marked_and_unmarked_pages():
    body = ["First words &amp; more", "No.", "The third block is longer than the others are, by far."]
    menu = "<nav><ul><li><a href='/'>Home</a><li>News</ul></nav><div class='ad box'>Buy<p>now</div>"
    article = f"<article><h1>Title</h1><p><b>{body[0]}<br><p>{body[1]}<div class=comments><p>I like it</div><p>{body[2]}</article>"
    end = "<footer>&copy; me</footer><script>var t='<p>'</script>"
    assert html.main_text(menu + article + end) == "\n".join(["Title", "First words & more", *body[1:]])
    plain = "".join(f"<div><p>{'long text ' * 30}</p></div>" for _ in range(3))
    assert html.main_text(f"<html><body>{menu}{plain}{end}") == "\n".join(["long text " * 29 + "long text"] * 3)
    assert html.main_text(None) == html.main_text("") == html.main_text("<p> <br>") == ""
    assert html.main_text("<article>a < b <!-- x") == "a < b"


def test_wrappers_of_an_article_are_not_beside_it():
    for wrapper in ("div class='layout has-sidebar'", "div id=no-comments", "div class=widget", "form"):
        assert html.main_text(f"<{wrapper}>Menu<article><p>The text</article></{wrapper.split()[0]}>") == "The text"
    assert html.main_text("<div class=with-header><p>The text<p class='cookie-banner'>Accept</div>") == "The text"
    assert html.main_text("<main><p>The text<div class=comments><article>I like it</article></div></main>") == "The text"


def test_long_text_outweighs_a_marked_teaser():
    body = "<p>".join(["x" * 400] * 20)
    assert html.main_text(f"<p>Home<article><p>Read on</article><div><p>{body}</div>").split("\n")[-20:] == ["x" * 400] * 20


@pytest.mark.parametrize("broken", ["<div><b>x</i></span>", "<a ", "<b><p>word ", "<a \"x' ", "<!--", "<!x ", "</p>", "<p a='"])
def test_broken_pages_take_linear_time(broken):
    def seconds(size):
        page = broken * (size // len(broken))
        start = time.process_time()
        html.main_text(page)
        return time.process_time() - start
    assert seconds(800_000) < 12 * seconds(200_000) + 0.5


def test_page_texts_of_rows(spark):
    page = "<nav>Menu</nav><article><h1>Title</h1><p>One&nbsp;&amp; two</p></article>"
    rows = [(1, page, "a"), (1, page, "a"), (2, None, None), (3, "", "b")]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string").selectExpr("*", "'x' as n_chars")
    found = sorted((r.page_id, r.text, r.n_chars) for r in html.extract_text(pages).collect())
    assert found == [(1, "Title\nOne & two", 15), (1, "Title\nOne & two", 15), (2, "", 0), (3, "", 0)]
    assert html.extract_text(pages.limit(0)).count() == 0


def test_a_very_long_block_cuts_off_no_paragraphs():
    short, long = ["x" * 100] * 12, ["y" * 20_000]
    for blocks in (short + long, long + short, short + long * 3 + short):
        page = "<p>Home<p>News<p>Mail<p>Maps<p>" + "<p>".join(blocks)
        assert html.main_text(page).split("\n")[-len(blocks):] == blocks
        assert "Home" not in html.main_text(page)


def test_benchmark_matches_agree_with_all_windows(spark, monkeypatch):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(["the", "of", "And", "über", "x9", "a-b"], k=n))
    items = [(i, text(rng.choice([0, 3, 12, 25]))) for i in range(12)] + [(12, None), (None, text(14))]
    docs = [(i, text(rng.randrange(80))) for i in range(60)] + [(60, None), (61, ""), (62, (items[3][1] or "x") * 3)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, t in items:
        found = split(t)
        size = min(10, len(found))
        for i in range(len(found) - size + 1) if size else ():
            windows.setdefault(tuple(found[i:i + size]), set()).add("" if item is None else str(item))
    expected = {}
    for key, t in docs:
        found, hit, names = split(t), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        expected[key] = (len(found), hit, sorted(names))
    documents = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (decontaminate.BLOCK_WORDS, 20):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        rows = decontaminate.find_benchmark(documents, benchmark).collect()
        assert {r.doc_id: (r.benchmark_found.n_words, {i for s in r.benchmark_found.hits for i in range(s.start, s.end)},
                           r.benchmark_found["items"]) for r in rows} == expected
    assert decontaminate.remove_contaminated(documents, benchmark.limit(0)).count() == len(docs)
