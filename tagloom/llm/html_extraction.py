"""Main text of web pages, found with the help of the other pages of their host.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are known by their tags, roles, classes and ids.  Of what is
left, each page names the innermost container that holds nearly all of it, as a
path of tags and classes in which numbers are left out.  These are votes for
the page's host, weighted by length of text, because a short page tells little.
Then every page is read at its host's winning path, or at its own where it lacks
that one, as a page of another layout does.

A null or empty page has an empty text.  Pages without a host vote together.
Repeated pages are all kept.  Markup that is never closed ends with the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .rows import SLICE_CHARS, slices, staged

#: A container must hold this share of a page's text to stand for all of it.
SHARE = 0.9

CONTAINERS = frozenset("article center div main section td".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote body br button caption dd details dialog dir dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li menu nav ol optgroup option p pre search select summary table "
    "tbody tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup; none of it is text of the page.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
NOISE_TAGS = frozenset("aside audio button canvas dialog footer form head menu nav noscript object search select svg "
                       "template video".split())
NOISE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form navigation search".split())
#: Words in classes and ids of elements that do not belong to an article.
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments consent "
    "cookie cookies disclaimer disqus footer login masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promoted promotion recommended related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that say how a page is laid out around such an element: "with-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What the start of an element ends, if that is still open.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}

MARKUP = re.compile(
    r"""<(?:!--(?:>|.*?(?:-->|\Z))|[!?][^>]*+>?|/(?=[^a-zA-Z])[^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)>?)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]+)))?""")
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in RAW}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
KEEP, HEADINGS_ONLY, DROP = range(3)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``, which also has an ``html`` column."""
    host = F.regexp_extract(F.lower("url"), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.coalesce(host, F.lit("")).alias("host"))
    votes = (rows.select("host", "html").mapInArrow(_vote, "host string, path string, weight bigint")
             .groupBy("host", "path").agg(F.sum("weight").alias("weight")))
    # A written table's size is known, so Spark sends it to all tasks only while it is small.
    winners = staged(votes.groupBy("host").agg(F.max_by("path", F.struct("weight", "path")).alias("path")),
                     "host_paths")
    types = dict(pages.select("page_id", "url").dtypes)
    return (rows.join(winners, "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(_extract, f"page_id {types['page_id']}, url {types['url']}, text string"))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches, "html", SLICE_CHARS):
        votes = [Page(text).best() for text in texts]
        yield pa.RecordBatch.from_arrays(
            [part["host"], pa.array([p for p, _ in votes], pa.string()), pa.array([w for _, w in votes], pa.int64())],
            names=["host", "path", "weight"]).filter(pa.array([w > 0 for _, w in votes], pa.bool_()))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches, "html", SLICE_CHARS):
        found = [Page(text).text(path) for text, path in zip(texts, part["path"].to_pylist())]
        yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(found, pa.string())],
                                         names=["page_id", "url", "text"])


class Page:
    """The texts of a page, each with the container it stands in.  Containers of
    the same path count as one; they are numbered in page order, the page itself
    being the first."""

    def __init__(self, markup: str) -> None:
        self.parents, self.sizes = [0], [0]
        self.numbers: dict[tuple[int, str], int] = {}
        self.pieces: list[tuple[int, str]] = []
        self._read(markup)

    def _read(self, markup: str) -> None:
        # Per open element: tag, container, and what to do with text in it.
        open_elements = [("", 0, KEEP)]
        place, link = 0, False
        for start, end, closing, tag, attributes in _elements(markup):
            _, container, level = open_elements[-1]
            if start > place and level == KEEP:
                text = html.unescape(markup[place:start])
                self.pieces.append((container, text))
                if not link:
                    self.sizes[container] += len(text) - text.count(" ")
            place = end
            if tag == "a":
                link = not closing
            if tag in BLOCKS and level == KEEP:
                self.pieces.append((container, " "))
            if closing:
                for i in range(len(open_elements) - 1, 0, -1):
                    if open_elements[i][0] == tag:
                        del open_elements[i:]
                        link = False
                        break
            elif tag not in VOID and (tag in BLOCKS or tag in NOISE_TAGS or attributes):
                self._open(open_elements, tag, attributes)

    def _open(self, open_elements: list[tuple[str, int, int]], tag: str, attributes: str) -> None:
        if tag == "main":
            del open_elements[1:]  # stands in no other element; what is still open was never closed
        if tag in BLOCKS and open_elements[-1][0] == "p":
            open_elements.pop()
        while open_elements[-1][0] in ENDED_BY.get(tag, ()):
            open_elements.pop()
        _, container, level = open_elements[-1]
        classes, noise = _labels(tag, attributes) if attributes else ("", False)
        if tag in NOISE_TAGS or noise:
            level = DROP
        elif tag == "header" and level == KEEP:
            # An article's own header holds its title; a page's header does not belong to it.
            level = HEADINGS_ONLY if any(t in ("article", "main") for t, _, _ in open_elements) else DROP
        elif tag in HEADINGS and level == HEADINGS_ONLY:
            level = KEEP
        elif tag not in BLOCKS:
            return
        if tag in CONTAINERS and level == KEEP:
            key = (container, tag + classes)
            if key not in self.numbers:
                self.numbers[key] = len(self.parents)
                self.parents.append(container)
                self.sizes.append(0)
            container = self.numbers[key]
        open_elements.append((tag, container, level))

    def best(self) -> tuple[str, int]:
        """The path of the innermost container with nearly all text, and its size."""
        totals = list(self.sizes)
        for number in range(len(totals) - 1, 0, -1):
            totals[self.parents[number]] += totals[number]
        best, path = 0, []
        for (parent, label), number in self.numbers.items():
            if parent == best and totals[number] >= SHARE * totals[0]:
                best = number
                path.append(label)
        return "/".join(path), totals[best]

    def text(self, path: str | None) -> str:
        """The text at ``path``, or at the page's own best path if it has none there."""
        for wanted in (path, self.best()[0]):
            number: int | None = 0
            for label in filter(None, (wanted or "").split("/")):
                number = self.numbers.get((number, label))
            if wanted is None or number is None:
                continue
            inside = [False] * len(self.parents)
            for i, parent in enumerate(self.parents):
                inside[i] = i == number or inside[parent]
            text = " ".join("".join(piece for container, piece in self.pieces if inside[container]).split())
            if text:
                return text
        return ""


def _elements(markup: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start and end of every piece of markup, whether it closes an element, its tag and attributes."""
    place = 0
    while found := MARKUP.search(markup, place):
        tag = (found[2] or "").lower()
        place = found.end()
        if tag in RAW and not found[1]:
            place = RAW_END[tag].search(markup, place).start()
        yield found.start(), place, bool(found[1]), tag, (found[3] or "").strip()
    yield len(markup), len(markup), False, "", ""


def _labels(tag: str, attributes: str) -> tuple[str, bool]:
    """The classes without numbers such as those of articles, and whether they, the id or the role mark an
    element that does not belong to an article."""
    classes, noise = "", False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden":
            noise = True
        elif name == "role":
            noise |= value.lower() in NOISE_ROLES
        elif name in ("class", "id") and tag not in ("body", "html", "main"):
            for label in value.split():
                words = {w.lower() for w in WORD.findall(label)}
                noise |= not words.isdisjoint(NOISE_WORDS) and words.isdisjoint(LAYOUT_WORDS)
        if name == "class":
            parts = ("-".join("#" if w.isdigit() or len(re.findall(r"\d", w)) > 2 else w
                              for w in re.split("[-_/]", label.lower())) for label in value.split())
            classes = "".join("." + label for label in sorted(set(parts)))
    return classes, noise
