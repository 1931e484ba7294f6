"""Main text of web pages, without what their site repeats on every page.

Pages of one host share a template: menus, banners, footers. Each page's element
subtrees are hashed, Spark counts on how many of its host's pages each hash
occurs, and subtrees that recur on many of them are deleted before the text is
read. Elements whose tag, role or class states that they are not the article go
as well, which also covers hosts with few pages. Blocks within an article count once
for each different article around them, and one that holds most of its article's text
never counts, so an article is not taken for template, however often a site repeats it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.selection import bounded
from basketry.session import cut_lineage

#: A subtree is template if at least so many of its host's pages have it, however large the host.
TEMPLATE_PAGES = 10

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'<>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_RAW = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "noscript", "iframe")}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Inline elements: their tags don't end a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Other elements that may stand within a paragraph.
_IN_TEXT = frozenset(
    "audio button canvas iframe math noscript object script select style svg template textarea video".split()
)
#: Elements that the next one of the same list closes if their end tag is left out.
_CLOSED_BY = {
    **dict.fromkeys(("li",), ("li",)), **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")), "tr": ("td", "th", "tr"), "option": ("option",),
}
_CONTAINERS = frozenset("article aside blockquote body div dl fieldset footer form header main nav ol section table td th ul".split())
#: Elements that can be site template; single paragraphs may be quoted on many pages.
_TEMPLATE_TAGS = frozenset("aside div dl fieldset footer form header nav ol section table td ul".split())
_DROPPED_TAGS = frozenset(
    "aside button dialog embed footer form head iframe input link menu meta nav noscript object script select style "
    "svg template textarea title".split()
)
_DROPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words of class and id attributes that name parts of a page other than the article.
_DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu menus modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promotion recommended related respond share sharing sidebar sidebars signup social sponsor sponsored "
    "subscribe toolbar widget widgets".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


class Element:
    """An element, its text pieces and child elements in page order."""

    __slots__ = ("tag", "dropped", "parts", "hash", "size", "holds_article", "around")

    def __init__(self, tag: str, dropped: bool = False):
        self.tag, self.dropped, self.parts, self.hash, self.size, self.holds_article = tag, dropped, [], 0, 0, False
        self.around = 0


def _is_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _DROPPED_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
        if name == "role" and value.lower() in _DROPPED_ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.IGNORECASE):
            return True
        if name in ("class", "id") and any(w.lower() in _DROPPED_WORDS for w in _WORDS.findall(value)):
            return True
    return False


def parse(page: str) -> Element:
    """The page's element tree; unclosed and misnested tags are accepted as browsers do."""
    root = Element("#page")
    stack, at = [root], 0
    while True:
        found = _TOKEN.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text:
            stack[-1].parts.append(html.unescape(text))
        if not found:
            return root
        at = found.end()
        if found["data"] is not None:
            stack[-1].parts.append(found["data"])
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if found["close"]:
            open_tags = [e.tag for e in stack]
            if tag in open_tags:
                place = len(open_tags) - 1 - open_tags[::-1].index(tag)
                # An inline or paragraph end tag doesn't close the containers opened since.
                if tag in _CONTAINERS or not any(t in _CONTAINERS for t in open_tags[place + 1 :]):
                    del stack[max(1, place) :]
            continue
        if tag not in _INLINE and tag not in _IN_TEXT:  # a block ends an open paragraph and what is open within it
            for place in range(len(stack) - 1, 0, -1):
                if stack[place].tag in _CONTAINERS:
                    break
                if stack[place].tag == "p" or stack[place].tag in _CLOSED_BY.get(tag, ()):
                    del stack[place:]
            if tag in ("td", "th", "tr"):
                for place in range(len(stack) - 1, 0, -1):
                    if stack[place].tag == "table":
                        break
                    if stack[place].tag in _CLOSED_BY[tag]:
                        del stack[place:]
        in_article = any(e.tag in ("article", "main") for e in stack)
        element = Element(tag, _is_dropped(tag, found["attributes"], in_article))
        stack[-1].parts.append(element)
        if tag in _RAW:
            end = _RAW[tag].search(page, at)
            element.parts.append(page[at : end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif tag not in _VOID and not found["attributes"].endswith("/"):
            stack.append(element)


def _walk(root: Element) -> list[Element]:
    """All elements, parents first."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        found.append(element)
        waiting += [p for p in element.parts if isinstance(p, Element)]
    return found


def _texts_of(article: Element) -> tuple[list[tuple[int, int, str]], dict[int, tuple[int, int]]]:
    """The article's text pieces as ``(-length, place, text)``, longest first, and each element's span of places."""
    pieces, spans, place = [], {}, 0
    todo: list[tuple[Element | str, int]] = [(article, -1)]
    while todo:
        part, start = todo.pop()
        if isinstance(part, str):
            text = " ".join(part.split())
            if text:
                pieces.append((-len(text), place, text))
                place += 1
        elif start >= 0:
            spans[id(part)] = (start, place)
        else:
            todo.append((part, place))
            todo += [(p, -1) for p in reversed(part.parts) if isinstance(p, str) or not p.dropped]
    return sorted(pieces), spans


def hash_subtrees(root: Element) -> list[Element]:
    """Give every element the hash of its tag, text and subtrees; return those that could be template.

    ``around`` of these tells what they stand in: the page or, within an article, the
    article's longest text outside of them, which copies of the article share.
    """
    elements = _walk(root)
    for element in reversed(elements):
        state = xxhash.xxh3_64(element.tag)
        for part in element.parts:
            if isinstance(part, Element):
                state.update(part.hash.to_bytes(8, "little"))
                element.holds_article |= part.holds_article
                element.size += 0 if part.dropped else part.size
            else:
                text = " ".join(part.split())
                state.update(text)
                element.size += len(text)
        element.hash = state.intdigest()
        element.holds_article |= element.tag in ("article", "main", "h1", "body")
    article_of: dict[int, Element] = {}  # the innermost article around an element
    for element in elements:
        article = element if element.tag in ("article", "main") else article_of.get(id(element))
        if article:
            article_of.update((id(p), article) for p in element.parts if isinstance(p, Element))
    found, texts = [], {}
    for element in elements:
        if element.tag not in _TEMPLATE_TAGS or element.holds_article:
            continue
        article = article_of.get(id(element))
        element.around = root.hash
        if article:
            if 2 * element.size > article.size:
                continue
            if id(article) not in texts:
                texts[id(article)] = _texts_of(article)
            pieces, spans = texts[id(article)]
            if id(element) not in spans:  # within a part that is dropped anyway
                continue
            start, end = spans[id(element)]
            element.around = xxhash.xxh3_64_intdigest(next((t for _, k, t in pieces if not start <= k < end), ""))
        found.append(element)
    return found


def main_text(page: str, templates: frozenset[int] = frozenset()) -> str:
    """Text blocks of the article, white space collapsed, joined by an empty line."""
    root = parse(page)
    for element in hash_subtrees(root):
        element.dropped |= element.hash in templates
    articles = []
    waiting = [root]
    while waiting:  # outermost articles that are kept, in page order
        element = waiting.pop()
        if element.dropped:
            continue
        if element.tag in ("article", "main"):
            articles.append(element)
        else:
            waiting += [p for p in reversed(element.parts) if isinstance(p, Element)]
    blocks, block = [], []
    todo: list[Element | str | None] = list(reversed(articles or [root]))
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            block.append(part)
        elif part is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif part.tag == "br":
            block.append(" ")
        elif not part.dropped:
            edge = [] if part.tag in _INLINE else [None]
            todo += [*edge, *reversed(part.parts), *edge]
    blocks.append(" ".join("".join(block).split()))
    return "\n\n".join(b for b in blocks if b)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [{e.hash - (1 << 63): e.around - (1 << 63) for e in hash_subtrees(parse(p.as_py() or ""))} for p in batch.column("html")]
        yield pa.RecordBatch.from_pydict(
            {
                "host": batch.column("host"), "page": batch.column("page"),
                "hashes": pa.array([list(p) for p in pages], pa.list_(pa.int64())),
                "around": pa.array([list(p.values()) for p in pages], pa.list_(pa.int64())),
            }
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            main_text(page.as_py() or "", frozenset(h + (1 << 63) for h in hashes.as_py() or ()))
            for page, hashes in zip(batch.column("html"), batch.column("hashes"))
        ]
        yield pa.RecordBatch.from_pydict(
            {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())}
        )


def host_of(url: str):
    """The host of a web address, lower-cased; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(F.col(url), r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def site_templates(pages: DataFrame, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``host, page, hashes``: the subtrees of each page (by the hash of its HTML) that are template of its host."""
    found = pages.select(host_of("url").alias("host"), F.col("html").cast("string").alias("html")).where("host IS NOT NULL")
    found = found.withColumn("page", F.xxhash64("html")).mapInArrow(
        _subtrees, "host string, page bigint, hashes array<bigint>, around array<bigint>"
    )
    found = cut_lineage(found)
    each = found.select("host", "page", F.explode(F.arrays_zip("hashes", "around")).alias("e")).select("host", "page", "e.hashes", "e.around")
    each = each.withColumnRenamed("hashes", "hash")
    counts = each.select("host", "hash", "around").distinct().groupBy("host", "hash").count().where(F.col("count") >= least_pages)
    known = each.join(bounded(counts.select("host", "hash")), ["host", "hash"], "left_semi")
    return known.groupBy("host", "page").agg(F.collect_set("hash").alias("hashes"))


def extract_text(pages: DataFrame, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Each
    whole page is read. A null or empty page, or one without an article's text,
    gives an empty text. Pages without a host have no site template. Repeated rows
    are separate pages.
    """
    templates = site_templates(pages, least_pages)
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"), host_of("url").alias("host"),
    ).withColumn("page", F.xxhash64("html"))
    return rows.join(bounded(templates), ["host", "page"], "left").select("page_id", "url", "html", "hashes").mapInArrow(
        _extract, "page_id bigint, url string, text string"
    )
