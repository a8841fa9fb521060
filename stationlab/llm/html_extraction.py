"""Main text of web pages by consensus: pages of a host vote on the container path that holds the article.

Every page names the path of the smallest container that holds all of its article: tags and classes from the body
down, with numbers generalised. Votes are summed per host in Spark, and every page is then read again at the path
its host agreed on. A page whose own container lies elsewhere, or is wider, uses its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators.common import broadcast_if_small, checkpointed

#: Comments, declarations and tags. Quotes count only right after an equals sign ("title=it's" has none), and a tag that
#: never ends takes the rest of the page, as in browsers; nothing is ever read twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is never page text; all up to their end tag is skipped.
RAW = frozenset("script style noscript template textarea title iframe svg object select".split())
CONTAINERS = frozenset("body div article section main td center table".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre tr hr figure figcaption address details summary".split()) | CONTAINERS
#: Elements that hold no article text; those that mostly hold none, unless the page's text stands in them; and words of a
#: class, id or role that name such elements.
OUTSIDE_TAGS = frozenset("head nav footer button dialog menu".split())
WRAPPING_TAGS = frozenset("header aside form".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo menu nav navbar navigation "
    "breadcrumb breadcrumbs masthead footer sidebar widget related recommended share sharing social cookie cookies "
    "consent notice popup modal newsletter subscribe login comment comments replies disqus search pagination pager".split())
#: Words of readers' contributions, which may well be longer than the article.
COMMENT_WORDS = frozenset("comment comments replies disqus".split())
HEADINGS = frozenset("h1 h2 h3".split())
#: Words that an article's own parts may have too ("related research").
ORDINARY_WORDS = frozenset("related search".split())
#: Elements nested deeper count as parts of the ones around them; browsers draw the line at about 500.
DEEPEST = 250
#: So many characters of running text before the comments are an article.
PARAGRAPH = 100
#: A container of less running text (a slogan, a date) is part of the article only if it stands within it.
LEAST_TEXT = 80
#: Short blocks of these words are no part of an article wherever they stand.
_NOTICE = re.compile(r"©|\(c\) ?\d{4}|\bcopyright\b|\ball rights reserved\b|\bcookies?\b|\bprivacy policy\b", re.I)
NOTICE_CHARS = 300
#: "commentlist", "commentarea" and so on, but not "commentary".
_COMMENTS = re.compile(r"comments?(?!ar(?:y|ies)\b|at)[a-z0-9]+")


class Block(NamedTuple):
    """A text block: its container path, its text, how many of its characters stand in links, whether it is a heading."""

    path: str
    text: str
    linked: int
    heading: bool = False

    @property
    def running(self) -> float:
        """Characters of running text; links count against it."""
        return max(len(self.text) - 3.0 * self.linked, 0.0)


def _words(attributes: str) -> set[str]:
    """Words of an element's class, id and role that name something other than an article."""
    words = {word for found in _NAMED.findall(attributes) for word in re.split(r"[\s_-]+", "".join(found).lower())}
    return words & OUTSIDE_WORDS | {"comments" for word in words if _COMMENTS.match(word)}


class Marked(NamedTuple):
    """An element whose tag, class, id or role names surroundings: the words, how many blocks stand before it, and whether
    it is part of an article or main element."""

    words: set[str]
    before: int
    in_article: bool


def _without_surroundings(blocks: list[Block], marks: list[tuple[int, ...]], marked: list[Marked], articles: set[int]) -> list[Block]:
    """The blocks outside ``marked`` elements; ``marks`` lists those around each block.

    The words may also describe the layout of a wrapper ("content-sidebar-wrap"). An element therefore stays if it
    holds an article or main element (is in ``articles``) or most of the page's running text. Comments do not count
    as such text, unless nothing stands before them. Within an article, a paragraph of running text is enough for an
    element of :data:`ORDINARY_WORDS`.
    """
    if not marked:
        return blocks
    running = [block.running for block in blocks]
    so_far = list(accumulate(running, initial=0.0))
    comments = {k for k, element in enumerate(marked) if k not in articles and element.words <= COMMENT_WORDS
                and so_far[element.before] >= PARAGRAPH}
    inside, total = [0.0] * len(marked), 0.0
    for size, around in zip(running, marks):
        if comments.isdisjoint(around):
            total += size
            for k in around:
                inside[k] += size
    own = {k for k, element in enumerate(marked) if element.in_article and element.words <= ORDINARY_WORDS and inside[k] >= PARAGRAPH}
    gone = comments | {k for k in range(len(marked)) if k not in articles | own and 2 * inside[k] <= total}
    return [block for block, around in zip(blocks, marks) if gone.isdisjoint(around)]


def _step(tag: str, attributes: str) -> str:
    """A path step: the tag and its classes, with digits generalised."""
    found = _CLASS.search(attributes) if attributes else None
    names = sorted(set("".join(x or "" for x in found.groups()).lower().split())) if found else []
    return ".".join([tag, *(re.sub(r"\d+", "#", name) for name in names)])


def page_blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, boilerplate left out."""
    blocks, parts, linked = [], [], 0
    marks, marked, articles = [], [], set()
    # Open elements that matter: tag, path below them, whether their text counts, marked elements around them, and whether
    # an article is. Elements beyond the deepest level are only counted.
    stack: list[tuple[str, str, bool, tuple[int, ...], bool]] = [("", "", True, (), False)]
    opened: Counter[str] = Counter()
    deeper: Counter[str] = Counter()
    place, links, heading = 0, 0, False

    def close_block() -> None:
        nonlocal linked, heading
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(stack[-1][1], text, linked, heading))
            marks.append(stack[-1][3])
        parts.clear()
        linked, heading = 0, False

    def take(upto: int) -> None:
        nonlocal linked
        if upto > place and stack[-1][2]:
            text = html[place:upto]
            parts.append(unescape(text) if "&" in text else text)
            if links:
                linked += upto - place

    found = _MARKUP.search(html)
    while found:
        take(found.start())
        place = found.end()
        closing, tag, attributes = found.group(1), (found.group(2) or "").lower(), found.group(3)
        if not tag:
            pass
        elif closing:
            if tag in BLOCKS or tag in OUTSIDE_TAGS or tag in WRAPPING_TAGS:
                close_block()
            if tag == "a":
                links = max(links - 1, 0)
            elif deeper[tag]:
                deeper[tag] -= 1
            elif opened[tag]:
                done = None
                while done != tag:
                    done = stack.pop()[0]
                    opened[done] -= 1
        elif tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, place)
            place = end.end() if end else len(html)
        else:
            outside = tag in OUTSIDE_TAGS
            # Classes of the outermost elements always describe the layout ("has-sidebar").
            words = _words(attributes) if attributes and not outside and tag not in ("html", "body", "main") else set()
            if tag in WRAPPING_TAGS and not (tag == "header" and stack[-1][4]):  # an article's own header holds its title
                words.add(tag)
            if tag in BLOCKS or tag in WRAPPING_TAGS or outside or words:
                close_block()
                heading = tag in HEADINGS
                while stack[-1][0] in ("p", "li") and (tag != "ul" and tag != "ol"):
                    opened[stack.pop()[0]] -= 1
            if tag == "body":
                del stack[1:]
                opened.clear()
                deeper.clear()
            if tag == "a":
                links += 1
            elif tag in ("br", "td", "th", "img"):
                parts.append(" ")
            if attributes.endswith("/") or tag in ("br", "hr", "img", "input", "meta", "link"):
                pass
            elif len(stack) > DEEPEST:
                deeper[tag] += tag in CONTAINERS or tag in WRAPPING_TAGS or outside
            elif outside or words or tag in CONTAINERS:
                _, path, counts, around, in_article = stack[-1]
                whole = tag in ("article", "main") and not words and counts
                if whole:
                    articles.update(around)
                if words:
                    marked.append(Marked(words, len(blocks), in_article))
                    around = (*around, len(marked) - 1)
                path = f"{path}/{_step(tag, attributes)}" if tag in CONTAINERS else path
                stack.append((tag, path, counts and not outside, around, in_article or whole))
                opened[tag] += 1
        found = _MARKUP.search(html, place)
    take(len(html))
    close_block()
    return _without_surroundings(blocks, marks, marked, articles)


def best_path(blocks: list[Block]) -> tuple[str, float]:
    """The path of the smallest container that holds the whole article, and how much running text it holds.

    The article is every container with enough running text of its own, and the last heading before the first of
    them. An article or main element around all that is taken whole.
    """
    amounts: dict[str, float] = {}
    for block in blocks:
        if len(block.text) > NOTICE_CHARS or not _NOTICE.search(block.text):
            amounts[block.path] = amounts.get(block.path, 0.0) + block.running
    parts = {path for path, amount in amounts.items() if amount >= LEAST_TEXT} or {path for path, amount in amounts.items() if amount}
    if not parts:
        return "", 0.0
    begin = next(k for k, block in enumerate(blocks) if block.path in parts and block.running)
    title = next((block.path for block in reversed(blocks[:begin + 1]) if block.heading), None)
    steps = [path.split("/") for path in (parts if title is None else parts | {title})]
    shared = next((k for k, level in enumerate(zip(*steps)) if len(set(level)) > 1), min(map(len, steps)))
    whole = [k for k in range(shared) if steps[0][k].split(".")[0] in ("article", "main")]
    path = "/".join(steps[0][:whole[-1] + 1 if whole else shared])
    return path, sum(block.running for block in blocks if _inside(block.path, path))


def _inside(path: str, container: str) -> bool:
    return path == container or path.startswith(container + "/")


def article_text(blocks: list[Block], path: str) -> str:
    """The blocks of a container, and the closing words that stand right after it beside it (a last line of its own class)."""
    inside = [k for k, block in enumerate(blocks) if _inside(block.path, path)]
    around, _, step = path.rpartition("/")
    end = inside[-1] + 1 if inside else 0
    if inside and around.count("/") and step.split(".")[0] not in ("article", "main"):
        while end < len(blocks) and _inside(blocks[end].path, around) and blocks[end].running and not (
                blocks[end].heading or _NOTICE.search(blocks[end].text)):
            inside.append(end)
            end += 1
    return "\n\n".join(blocks[k].text for k in inside)


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of every page, from its whole HTML.

    Returns per row: the id, the url, ``text`` (blocks joined by two line breaks; white space within a block is
    one space; empty if there is none) and ``path`` (the container it was read from). A null or empty page has an
    empty text. Pages without a url vote as one host; ties between paths go to the alphabetically last one.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_path(page_blocks(html.as_py() or "")) for html in batch["html"]]
            # A page's vote weighs by its text, but a few long pages must not outvote many others.
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array([p for p, _ in found], pa.string()),
                                              pa.array([min(s, 2000.0) for _, s in found], pa.float64())], ["host", "path", "score"])

    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, score double").where("score > 0")
    agreed = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    agreed = checkpointed(agreed.groupBy("host").agg(F.max(F.struct("score", "path")).path.alias("agreed")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, paths = [], []
            for html, path in zip(batch["html"], batch["agreed"].to_pylist()):
                blocks = page_blocks(html.as_py() or "")
                own = best_path(blocks)[0]
                if path is None or not _inside(own, path):
                    path = own
                texts.append(article_text(blocks, path))
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array(paths, pa.string())],
                                             ["id", "url", "text", "path"])

    kind = dict(rows.dtypes)["id"]
    return (rows.join(broadcast_if_small(agreed), "host", "left").select("id", "url", "html", "agreed")
            .mapInArrow(read, f"id {kind}, url string, text string, path string").withColumnRenamed("id", id_col))
