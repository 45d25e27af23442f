"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped and every block element becomes one line.  Menus, notices
and the like, which pages declare by element or class, keep their place as
lines without text.  The sums of text lengths over a sliding window of lines
then rise where the article starts and fall where it ends, and the text between
these points is kept.  Text that the page itself marks as its article weighs more.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.common import read_table

#: Comments, declarations and elements whose content is never text.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)",
                    re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^<>]*+>""")
CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())
MARKED = frozenset(("article", "main"))
#: Elements, and classes, ids and roles made of these words alone, that declare something beside the article.
BESIDE = frozenset("nav header footer aside form menu dialog iframe button select".split())
BESIDE_WORDS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup
promo promoted related share sharing sidebar social sponsor sponsored subscribe widget""".split())

WINDOW = 3
#: Share of the densest window's text at which an article starts.
SURGE = 0.05
#: A longer block counts as one of so many characters there, or it would outweigh ordinary paragraphs.
LONG_BLOCK = 1000
#: A marked character weighs so much that it makes a surge even next to the densest window.
MARK_WEIGHT = round(SURGE * LONG_BLOCK * WINDOW)


def is_beside(name: str, attributes: str) -> bool:
    if name in BESIDE:
        return True
    if "=" not in attributes or name in ("body", "html") or name in MARKED:
        return False
    # Whole names count: has-sidebar and no-comments stand on elements that hold the article.
    return any(BESIDE_WORDS.issuperset(re.split("[-_]+", label))
               for found in CLASSES.findall(attributes) for label in "".join(found).lower().split())


def line_blocks(html: str) -> tuple[list[str], list[bool]]:
    """The text of each block in page order, and whether it stands in a marked article.

    Blocks of menus and the like are empty.
    """
    lines, marks, held = [], [], []
    # Name, beside the article, in a marked one, and the place of the nearest block element.
    open_tags: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    times_open: Counter[str] = Counter()

    def close_from(i: int) -> None:
        times_open.subtract(tag[0] for tag in open_tags[i:])
        del open_tags[i:]

    def end_line() -> None:
        if text := " ".join(unescape("".join(held)).split()):
            _, beside, marked, _ = open_tags[-1]
            lines.append("" if beside else text)
            marks.append(marked and not beside)
        held.clear()

    at, html = 0, UNSEEN.sub("\n", html)
    for tag in TAG.finditer(html):
        held.append(html[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "br":
            held.append(" ")
        if name and name not in INLINE:
            end_line()
        if tag[1]:
            if times_open[name]:
                i = next(i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name)
                if open_tags[i][1] != open_tags[i - 1][1]:
                    end_line()
                close_from(i)
        elif name and name not in VOID:
            if name not in INLINE:
                # A paragraph ends where the next block begins, closed or not.
                i = open_tags[-1][3]
                if open_tags[i][0] == "p":
                    close_from(i)
            _, beside, marked, block = open_tags[-1]
            # What holds the article is not beside it; but inside one, comments may be articles too.
            inner = is_beside(name, tag[3]) or beside and (marked or name not in MARKED)
            if inner != beside:
                end_line()
            open_tags.append((name, inner, marked or name in MARKED, block if name in INLINE else len(open_tags)))
            times_open[name] += 1
    held.append(html[at:])
    end_line()
    return lines, marks


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    lines, marks = line_blocks(html or "")
    usual = [min(len(line), LONG_BLOCK) for line in lines]
    if not any(usual):
        return ""
    weight = [MARK_WEIGHT if marked else 1 for marked in marks]
    densest = lambda sizes: max(sum(sizes[i:i + WINDOW]) for i in range(len(sizes)))
    # Unmarked text has to hold its own against the weight of marked text.
    least = {True: SURGE * densest(usual), False: SURGE * densest([n * w for n, w in zip(usual, weight)])}

    def has_article(i: int, window: range) -> bool:
        """Whether the window from line ``i`` on is dense; marked and other lines do not lend each other weight."""
        near = sum(len(lines[k]) * weight[k] for k in window if 0 <= k < len(lines) and marks[k] == marks[i])
        return lines[i] != "" and near >= least[marks[i]]

    surge = next((i for i in range(len(lines)) if has_article(i, range(i, i + WINDOW))), 0)
    dive = next((i for i in reversed(range(len(lines))) if has_article(i, range(i - WINDOW + 1, i + 1))), len(lines) - 1)
    return "\n".join(line for line in lines[surge:dive + 1] if line)


def text_column(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages], dtype=object)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the main text of each page as ``text`` and its code points as ``n_chars``.

    A null or empty page, or one without an article, has an empty text.
    Repeated rows give repeated results.  All other columns stay; those named
    like the added ones are replaced.
    """
    texts = F.pandas_udf(text_column, "string")
    return pages.withColumn("text", texts(F.col(html))).withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
