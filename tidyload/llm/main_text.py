"""The main text of web pages, found by scoring the element tree.

Each paragraph earns points for its length and its commas and passes them on to the elements
around it, less to those further up. An element's points are discounted by the share of its text
that stands in links. The best element is the body of the article, which is all of the article
element around it, if there is one. Titles, leads, lists and closing words often stand outside of
the body, so what stands around it stays too, unless it is mostly links; a main element ends the
surroundings. Elements whose tag, role, class or id marks them as menus, headers, footers, sidebars,
notices, adverts, forms or reader comments are left out wherever they stand. A class or id does so
only if it consists of such words, as ``cookie-notice`` does and ``tag-social`` does not, and never
for an ``article``. The ``header`` of an article holds its title and stays.

Null and empty pages have an empty text. Broken markup is read as browsers do: a new block ends
an open paragraph, and an end tag closes what was left open inside its element. Elements nested
deeper than ``DEEPEST`` are joined to the one at that depth, so a page takes time in proportion to its length.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img br".split()
)
SKIPPED_TAGS = frozenset(
    "aside button canvas datalist dialog fieldset footer form head header iframe input menu nav noscript object option "
    "script select style svg template textarea title video audio".split()
)
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that name no content of their own beside those of ``SKIPPED_NAMES``, as in ``site-footer``.
NEUTRAL_NAMES = frozenset(
    "area bar block body bottom box button buttons container content form global icons inner item left link links list main "
    "page panel primary right secondary section site top wrap wrapper".split()
)
DEEPEST = 512
#: Elements that end where another of their kind begins.
ENDED_BY_LIKE = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
SHARES = (1.0, 0.5, 1 / 3, 0.25)
ARTICLE_POINTS = {"article": 25.0, "main": 15.0}
SIBLING_SHARE = 0.2
#: Parts around the article with a larger share of their text in links are lists of other pages.
MOST_LINKED = 0.5


def is_furniture(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element belongs to the page around the article."""
    if tag in SKIPPED_TAGS:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for name, value in attributes:
        value = (value or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in SKIPPED_ROLES:
            return True
        if name in ("class", "id"):
            for word in value.split():
                parts = set(re.split(r"[-_]+|(?<=[a-z])(?=[0-9])", word)) - {""}
                if parts & SKIPPED_NAMES and all(p in SKIPPED_NAMES or p in NEUTRAL_NAMES or p.isdigit() for p in parts):
                    return True
    return False


class PageTree(HTMLParser):
    """Elements as parallel lists, parents first, and the blocks of text that they hold."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.skipped = ["#page"], [0], [False]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.beyond: Counter[str] = Counter()  # open elements nested too deep for a place of their own
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.pieces: list[str] = []
        self.linked = self.links_open = 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                holder = next(i for i in reversed(self.open) if self.tags[i] not in INLINE)
                self.blocks.append((holder, text, min(self.linked, len(text))))
            self.pieces, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        for i in self.open[depth:]:
            self.links_open -= self.tags[i] == "a"
            self.open_tags[self.tags[i]] -= 1
        del self.open[depth:]

    def end_open(self, tags: str, within: str = "") -> None:
        """Close the innermost open element of these tags, unless one of ``within`` stands between."""
        ended, borders = tags.split(), within.split()
        if any(self.open_tags[t] for t in ended):
            for depth in range(len(self.open) - 1, 0, -1):
                tag = self.tags[self.open[depth]]
                if tag in ended:
                    return self.close_to(depth)
                if tag in borders:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.end_open("p", "table td th button object")
            if tag in ENDED_BY_LIKE:
                self.end_open(ENDED_BY_LIKE[tag], "ul ol dl table")
        if tag in VOID:
            return
        if len(self.open) > DEEPEST:
            self.beyond[tag] += 1
            return
        furniture = is_furniture(tag, attrs) and not (tag == "header" and self.open_tags["article"])
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.skipped.append(self.skipped[self.open[-1]] or furniture)
        self.open.append(len(self.tags) - 1)
        self.open_tags[tag] += 1
        self.links_open += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.beyond[tag]:
            self.beyond[tag] -= 1
            if tag not in INLINE:
                self.end_block()
            return
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                if tag not in INLINE:
                    self.end_block()
                self.close_to(depth)
                return
            if tag in INLINE and self.tags[self.open[depth]] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.skipped[self.open[-1]]:
            self.pieces.append(data)
            if self.links_open > 0:
                self.linked += len(data)


def is_heading(tag: str) -> bool:
    return tag[0] == "h" and tag[1:].isdigit()


def chosen_elements(tree: PageTree) -> tuple[set[int], set[int]]:
    """The elements that are kept whole, and those around them of which only loose text is."""
    n = len(tree.tags)
    points, chars, linked = [0.0] * n, [0] * n, [0] * n
    for holder, text, in_links in tree.blocks:
        chars[holder] += len(text)
        linked[holder] += in_links
        if is_heading(tree.tags[holder]):
            continue
        earned = 1 + text.count(",") + min(len(text) / 100, 3)
        above = holder if tree.tags[holder] in ("div", "section", "article", "main", "body") else tree.parents[holder]
        for share in SHARES:
            points[above] += earned * share
            if above == 0:
                break
            above = tree.parents[above]
    for i in range(n - 1, 0, -1):
        chars[tree.parents[i]] += chars[i]
        linked[tree.parents[i]] += linked[i]
    scores = [
        (p + ARTICLE_POINTS.get(tag, 0)) * (1 - link / max(1, c)) if p else 0.0
        for p, tag, link, c in zip(points, tree.tags, linked, chars)
    ]
    best = max(range(n), key=scores.__getitem__)
    path = [best]
    while path[-1]:
        path.append(tree.parents[path[-1]])
    path = path[max((k for k, i in enumerate(path) if tree.tags[i] == "article"), default=0) :]
    end = max((k for k, i in enumerate(path) if tree.tags[i] == "main"), default=len(path))
    around, chosen = set(path[1 : end + 1]), {path[0]}
    for i in set(range(1, n)).difference(path):
        if tree.parents[i] in around and (is_heading(tree.tags[i]) or linked[i] <= MOST_LINKED * chars[i]):
            chosen.add(i)
        elif tree.parents[i] == tree.parents[path[0]] and scores[i] > SIBLING_SHARE * scores[best]:
            chosen.add(i)
    return chosen, around


def main_text(page: str | None) -> str:
    """The article's blocks of text in page order, one a line."""
    tree = PageTree()
    tree.feed(page or "")
    tree.close()
    tree.end_block()
    if not tree.blocks:
        return ""
    kept = [False] * len(tree.tags)
    chosen, around = chosen_elements(tree)
    for i in chosen:
        kept[i] = True
    for i in range(1, len(kept)):
        kept[i] = kept[i] or kept[tree.parents[i]]
    return "\n".join(
        text
        for holder, text, in_links in tree.blocks
        if kept[holder] or holder in around and in_links <= MOST_LINKED * len(text)
    )


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main text of each page in ``_main_text``."""

    @pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return batch.map(main_text)

    return pages.withColumn("_main_text", extract(F.coalesce(html, F.lit(""))))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("_main_text").alias("text"), F.length("_main_text").cast("long").alias("n_chars")
    )
