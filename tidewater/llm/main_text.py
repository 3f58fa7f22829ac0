"""The main text of web pages, found by tag-path ratios.

A page is read into blocks of text, each with the path of block elements above
it. For every path, the length of text outside links and the number of
punctuation marks, each per block, are summed up over the page, smoothed over
neighbouring paths and multiplied. Paths near the highest value hold running
text. The smallest container with nearly all of that text is the article's body,
and all of its blocks are taken, so that titles and short paragraphs stay. A page
that marks an article (article, main) around the body gives that article. On
others, sections and paragraphs with running text elsewhere belong to it too, and
so do headings before any of these, with what stands between.

Elements that state another purpose (menus, page headers and footers, sidebars,
notices, adverts, forms, reader comments, scripts and styles) are left out
before and after. White space in a block becomes one space; blocks are joined
by a line feed. Broken markup is read as browsers do: unknown end tags are
skipped and open paragraphs and list items end where the next begins. A null or
empty page, or one without running text, has an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.memory import lean

# A path belongs to the content from this share of the page's highest value.
CONTENT_SHARE = 0.1
# The article's body is the smallest container with this share of the text on such paths.
ARTICLE_SHARE = 0.8

# A quote opens a value only after an equals sign. Nothing is tried twice, so unclosed quotes take linear time.
TAG = re.compile(r"""<(?:!--.*?(?:-->|$)|[!?][^>]*(?:>|$)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z))""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MARKS = re.compile(r"[.,;:!?。，、！？]")

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section select summary table tbody td template tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("iframe noembed noframes noscript script style svg template textarea title".split())
OTHER_TAGS = frozenset("aside dialog footer form head menu nav search select".split())
OTHER_ROLES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that say where or what kind of element it is. With any other word, a class tells of the article's own matter, as in related-work.
PART_NAMES = frozenset(
    "area bar block bottom box button buttons card col column container content global grid group head header icons inner item "
    "items left link links list main module outer page panel posts primary right row secondary section site slot sticky text top "
    "unit wrap wrapper".split())
# Deeper elements are read as if they stood at this depth, as browsers do.
DEEPEST = 512
COMMENT_ROLES = frozenset("comment comments commentlist disqus replies respond".split())
# An open element of these ends when another of its group begins in the same parent.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
CONTAINERS = frozenset("html body main article section div td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
LIMITS = frozenset("ul ol dl table select article section div body".split())


class Element:
    """An open or closed block element: its path, the elements above it, and whether it is kept out."""

    __slots__ = ("comment", "in_article", "other", "parents", "path", "tag")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag = tag
        names = [name for m in NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()] if attributes else []
        split_names = [{w.lower() for w in WORD.findall(name)} for name in names]
        words = set().union(*split_names)
        is_part = any(own & OTHER_ROLES and own <= OTHER_ROLES | PART_NAMES for own in split_names)
        self.parents = (*parent.parents, self) if parent else (self,)
        self.path = f"{parent.path if parent else ''}/{tag}{''.join('.' + w for w in sorted(words))}"
        self.comment = bool(parent and parent.comment or words & COMMENT_ROLES)
        self.in_article = bool(parent and (parent.in_article or parent.tag in ("article", "main")))
        if tag in ("article", "main"):
            self.other = bool(parent and any(e.tag in OTHER_TAGS for e in parent.parents))
        elif tag in ("html", "body"):
            self.other = False
        else:
            page_header = not self.in_article and (tag == "header" or "header" in words)
            self.other = bool(parent and parent.other or tag in OTHER_TAGS or is_part or page_header)


def blocks_of(html: str) -> list[tuple[str, int, Element]]:
    """(text, its length in links, element) of every non-empty block that may belong to the article."""
    found, parts = [], []
    top = Element("html", "", None)
    linked = at = 0
    last_end = max(html.rfind(">"), html.rfind("<!"), html.rfind("<?")) + 1
    in_link = False

    def end_block() -> None:
        nonlocal linked
        if parts and not (top.other or top.comment) and (text := " ".join("".join(parts).split())):
            found.append((text, linked, top))
        parts.clear()
        linked = 0

    def close(names: tuple[str, ...], limits: frozenset[str]) -> None:
        nonlocal top
        for k in range(len(top.parents) - 1, 0, -1):
            if top.parents[k].tag in names:
                top = top.parents[k - 1]
                return
            if top.parents[k].tag in limits:
                return

    while at < len(html):
        tag = TAG.search(html, at) if at < last_end else None
        if text := html[at : tag.start() if tag else len(html)]:
            text = unescape(text)
            parts.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name == "svg" and tag[3].endswith("/"):
            continue
        if name in RAW and not ends:
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = closing.end() if closing else len(html)
        elif name == "a":
            in_link = not ends
        elif name == "br":
            parts.append("\n")
        elif name in BLOCKS:
            end_block()
            in_link = False
            if ends:
                close((name,), frozenset())
            elif name in ("html", "body") and name in [e.tag for e in top.parents]:
                continue
            else:
                close(("p",), LIMITS)
                if name in ENDED_BY:
                    close(ENDED_BY[name], LIMITS)
                if name == "body":
                    close(("head",), frozenset())
                if name not in VOID:
                    top = Element(name, tag[3], top if len(top.parents) < DEEPEST else top.parents[-2])
    end_block()
    return found


def content_paths(blocks: list[tuple[str, int, Element]]) -> set[str]:
    """Paths whose smoothed length and punctuation ratios together come near the page's highest."""
    sums: dict[str, list[int]] = {}
    for text, linked, element in blocks:
        own = sums.setdefault(element.path, [0, 0, 0])
        own[0] += 1
        own[1] += max(0, len(text) - linked)
        own[2] += len(MARKS.findall(text)) if linked < len(text) else 0
    smooth = lambda v: [v[i] / 2 + (v[max(i - 1, 0)] + v[min(i + 1, len(v) - 1)]) / 4 for i in range(len(v))]
    lengths = smooth([chars / n for n, chars, _ in sums.values()])
    marks = smooth([(1 + m) / n for n, _, m in sums.values()])
    values = [a * b for a, b in zip(lengths, marks, strict=True)]
    least = CONTENT_SHARE * max(values, default=0)
    return {path for path, value in zip(sums, values, strict=True) if value >= least and sums[path][1]}


def main_text(html: str | None) -> str:
    """The article of one page."""
    blocks = blocks_of(html or "")
    paths = content_paths(blocks)
    weights: dict[Element, int] = {}
    for text, linked, element in blocks:
        if element.path in paths:
            for e in element.parents:
                weights[e] = weights.get(e, 0) + len(text) - linked
    if not weights:
        return ""
    least = ARTICLE_SHARE * max(weights.values())
    around = max((e for e, w in weights.items() if w >= least and e.tag in CONTAINERS), key=lambda e: len(e.parents))
    if around.tag == "div" and sum(element is around for _, _, element in blocks) == 1:
        around = around.parents[-2]  # a paragraph that is written as a div
    marked = [e for e in around.parents if e.tag in ("article", "main")]
    if marked:
        around = next((e for e in reversed(marked) if e.tag == "article"), marked[-1])
        return "\n".join(text for text, _, element in blocks if around in element.parents)
    return "\n".join(text for (text, _, _), taken in zip(blocks, article_blocks(blocks, paths, around), strict=True) if taken)


def article_blocks(blocks: list[tuple[str, int, Element]], paths: set[str], body: Element) -> list[bool]:
    """Which blocks belong to the article with this body, on a page that doesn't mark it."""
    own_text = [2 * linked < len(text) for text, linked, _ in blocks]
    sections = [next(e for e in reversed(element.parents) if e.tag in CONTAINERS) for _, _, element in blocks]
    headed = {section for section, (_, _, element) in zip(sections, blocks, strict=True) if element.tag in HEADINGS}
    around_body = set(body.parents)
    running = [own and element.path in paths and (bool(MARKS.search(text)) or section in headed - around_body)
               for own, section, (text, _, element) in zip(own_text, sections, blocks, strict=True)]
    whole = {section for section, runs in zip(sections, running, strict=True) if runs} - around_body | {body}
    taken = [runs or not whole.isdisjoint(element.parents) for runs, (_, _, element) in zip(running, blocks, strict=True)]
    following = len(blocks)  # the next block that is taken
    for i in range(len(blocks) - 1, -1, -1):
        element = blocks[i][2]
        if not taken[i] and element.tag in HEADINGS and own_text[i] and following < len(blocks):
            group = element.parents[-2]
            if following == i + 1 or group.tag not in ("html", "body") and group in blocks[following][2].parents:
                taken[i:following] = own_text[i:following]
        if taken[i]:
            following = i
    return taken


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """The pages' other columns with the main text in place of the markup.

    A column that already has the output's name gives way to it.
    """
    kept = [c for c in pages.columns if c not in (html, output)]

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(page) for page in batch.column(len(kept)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], found], names=[*kept, output])

    rows = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html}`").cast("string").alias(html))
    schema = rows.select(*(F.col(f"`{c}`") for c in kept), F.lit("").alias(output)).schema
    return rows.mapInArrow(lean(texts), schema)
