"""Extract the main text of web pages by deducing the template that pages of a host share.

Pages of one host come from one template, so the tokens of the template (tags
with their place, and fixed texts) occur equally often in each page. Tokens
with the same occurrence vector over a group of pages form an equivalence
class. The class that occurs once per page, if its tokens keep their order, is
the frame of the template; the other classes repeat inside one of its slots and
nest there. What the classes leave open are the slots. Those that stand in a
menu, header, footer, sidebar, notice, advert, form or comment section, or that
hold nothing but links or fixed texts, are not the article. Nor is a text that
nearly all pages repeat at the start or end of a slot of the article, unless the
pages are copies. What stands between texts that vary, such as the headings of a
recipe, belongs to the article however many pages share it.

Groups hold consecutive pages of a host in a sorted table, so a host of any
size spreads over many tasks and each group has a bounded number of pages.

Defined results: a null or empty page gives an empty text; a null or odd URL
belongs to the host ""; a page alone on its host is its own template; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|select|textarea|button)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)>?|<[!?][^>]*>?|([^<]+|<)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_BLOCKS = set("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose place tells what a text is; others may stay open without harm.
_FRAMES = set("html head title body article main section div nav header footer aside form ul ol li table figure a".split())
#: Elements that belong to the flow of a text: what they hold does not stand apart from what surrounds them.
_FLOWING = {"ul", "ol", "li", "table", "figure"}
_OUTSIDE = {"head", "title", "nav", "header", "footer", "aside", "form"}
_OUTSIDE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:nav|navigation|navbar|menu|header|masthead|footer|sidebar|widget|cookies?|consent|notice|alert|banner|"
    r"ads?|advert\w*|sponsor\w*|promo|share|social|comments?|disqus|respond|replies|newsletter|subscribe|breadcrumbs?|"
    r"related|popup|modal|search|contentinfo|complementary)(?:$|[\s_-])"
)
_ARTICLE_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:main|article|post|entry|content|story)(?:$|[\s_-])")
GROUP_PAGES, GROUP_CHARS = 64, 8_000_000
#: What is found in so many pages of a group may belong to the template.
RECURS = 3
#: Share of the pages with a slot that repeat a fixed text at its start or end.
NEARLY_ALL = 0.9


def role(around: int, depth: int, tag: str, names: str) -> tuple[int, int]:
    """Role of an element's content, and how many parts that seem to belong to no article it stands in.

    Inside an element of role ``around``: 1 in an article, 0 in none, -1 in a menu, header, footer or aside.
    """
    outside = bool(names) and tag not in ("html", "body") and bool(_OUTSIDE_NAMES.search(names))
    if tag in ("article", "main") and not (depth and outside):
        return 1, depth
    if around >= 0 and names and not outside and _ARTICLE_NAMES.search(names) and tag not in _OUTSIDE - {"header"}:
        return 1, depth
    if around == 1 and tag == "header":
        return 1, depth  # the head of the article itself
    if tag in _OUTSIDE - {"form"}:
        return -1, depth + 1
    return (min(around, 0), depth + 1) if outside or tag == "form" else (around, depth)


@dataclass
class Block:
    """A run of text between block tags: the :func:`role` and depth of its place and whether it is all links."""

    role: int
    depth: int
    text: str
    linked: bool
    slot: tuple[int, int] = (0, 0)  # class and place in it
    between: bool = False  # whether texts that vary stand before and after it in its slot


@dataclass(frozen=True)
class Element:
    """An open element: its tag, the role and depth of its content, and a hash of the path that leads to it."""

    tag: str = ""
    role: int = 0
    depth: int = 0
    place: str = ""

    def child(self, tag: str, names: str) -> Element:
        place = xxhash.xxh3_128_hexdigest(f"{self.place}>{tag}.{names}")
        return Element(tag, *role(self.role, self.depth, tag, names), place)


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    article: bool = False  # whether it has an article or main element
    tokens: list[str] = field(default_factory=list)
    places: list[int] = field(default_factory=list)  # number of blocks before each token


def read_page(html: str) -> Page:
    """Tokens and text blocks of a page, in page order. Work and memory stay linear however deep elements nest."""
    page, path, open_tags, texts, free = Page(), [Element()], Counter(), [], False

    def end_block() -> None:
        nonlocal free
        text = " ".join("".join(texts).split())
        texts.clear()
        if text:
            page.places.append(len(page.blocks))
            page.tokens.append("=" + text)
            page.blocks.append(Block(path[-1].role, path[-1].depth, text, not free))
        free = False

    for m in _TOKEN.finditer(html):
        if m[5] is not None:
            text = unescape(m[5])
            texts.append(text)
            free = free or bool(text.strip()) and path[-1].tag != "a"
            continue
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag in _BLOCKS or tag == "title":
            end_block()
        elif tag == "br":
            texts.append(" ")
        if tag not in _FRAMES:
            continue
        if not m[2]:
            path.append(path[-1].child(tag, " ".join(x.strip("\"'") for x in _NAMES.findall(m[4]))))
            open_tags[tag] += 1
            page.article = page.article or tag in ("article", "main")
            token = path[-1].place
        elif open_tags[tag]:
            while (closed := path.pop()).tag != tag:
                open_tags[closed.tag] -= 1
            open_tags[tag] -= 1
            token = "/" + closed.place
        else:
            continue
        if tag not in _FLOWING:
            page.tokens.append(token)
            page.places.append(len(page.blocks))
    end_block()
    return page


def classes(pages: list[Page]) -> dict[tuple[tuple[int, int], ...], set[str]]:
    """Element tokens by occurrence vector, as pairs of page and count, for those found in enough pages."""
    places = defaultdict(list)
    for i, page in enumerate(pages):
        for token, n in Counter(t for t in page.tokens if t[0] != "=").items():
            places[token].append((i, n))
    found = defaultdict(set)
    for token, vector in places.items():
        if len(vector) >= min(RECURS, len(pages)):
            found[tuple(vector)].add(token)
    return found


def frame_of(pages: list[Page], once: set[str]) -> list[str]:
    """Tokens that occur once per page, without those whose order differs between pages."""
    first = [t for t in pages[0].tokens if t in once]
    valid = set(first)
    rank = {t: i for i, t in enumerate(first)}
    for page in pages[1:]:
        top = -1
        for t in page.tokens:
            if t in valid:
                if rank[t] < top:
                    valid.discard(t)
                else:
                    top = rank[t]
    return [t for t in first if t in valid]


def template_of(pages: list[Page]) -> dict[str, tuple[int, int, bool]]:
    """Class, place in the class and whether it is the last there, of each token of the template. Class 0 is the frame.

    A class other than the frame is one element sequence that repeats, or is left out, inside a slot of another class.
    Where its tokens do not keep their order, each of its elements is a class of its own.
    """
    found = classes(pages)
    frame = frame_of(pages, found.pop(tuple((i, 1) for i in range(len(pages))), set()))
    template = {t: (0, i + 1, False) for i, t in enumerate(frame)}
    class_of = {t: c for c, tokens in enumerate(found.values(), 1) for t in tokens}
    order, ordered = defaultdict(list), dict.fromkeys(class_of.values(), True)
    sizes = Counter(class_of.values())
    for page in pages:
        seen = Counter()
        for t in page.tokens:
            if c := class_of.get(t):
                at = seen[c] % sizes[c]
                seen[c] += 1
                if len(order[c]) == at < sizes[c]:
                    order[c].append(t)
                ordered[c] = ordered[c] and order[c][at] == t
    number = len(sizes)
    for c, tokens in enumerate(found.values(), 1):
        if ordered[c]:
            template |= {t: (c, i, i == len(tokens) - 1) for i, t in enumerate(order[c])}
            continue
        for t in tokens:
            if t[0] != "/" and "/" + t in tokens:
                number += 1
                template |= {t: (number, 0, False), "/" + t: (number, 1, True)}
    return template


def fill_slots(page: Page, template: dict[str, tuple[int, int, bool]]) -> None:
    """Give each block the innermost slot of the template that holds it."""
    path, inside, done = [(0, 0)], {0}, 0
    for token, place in zip(page.tokens, page.places):
        for block in page.blocks[done:place]:
            block.slot = path[-1]
        done = max(done, place)
        if token not in template:
            continue
        c, i, last = template[token]
        if c in inside:
            while path[-1][0] != c:
                inside.discard(path.pop()[0])
            path.pop()
        inside.add(c)
        path.append((c, i))
        if last:
            inside.discard(path.pop()[0])
    for block in page.blocks[done:]:
        block.slot = path[-1]


class Slots:
    """What the slots of a template hold over all pages of a group, and so which texts belong to the template."""

    def __init__(self, pages: list[Page]) -> None:
        self.pages = pages
        self.holders = defaultdict(set)  # pages by slot, and by slot and text
        for i, page in enumerate(pages):
            for b in page.blocks:
                self.holders[b.slot].add(i)
                self.holders[b.slot, b.text].add(i)
        #: Characters by slot and role that differ between pages: all, and those outside links.
        self.varied, self.own, free = Counter(), Counter(), Counter()
        for page in pages:
            for b in page.blocks:
                differs = len(self.holders[b.slot, b.text]) < RECURS
                self.varied[b.slot, b.role] += len(b.text) * differs
                self.own[b.slot, b.role] += len(b.text) * (differs and not b.linked)
                free[b.slot, b.role] += len(b.text) * (not b.linked)
        if not self.own.total():  # copies of one page differ nowhere
            self.own = free
        self._copies = {}
        for page in pages:
            inside = defaultdict(list)
            for b in page.blocks:
                inside[b.slot, b.role].append(b)
            for blocks in inside.values():
                own = [i for i, b in enumerate(blocks) if len(self.holders[b.slot, b.text]) < RECURS]
                for b in blocks[own[0] : own[-1]] if own else []:
                    b.between = True

    def copies(self, holders: set[int], role: int) -> bool:
        """Whether these pages share most of the text that varies elsewhere: then they are copies, and no evidence."""
        key = frozenset(holders), role
        if key not in self._copies:
            every = shared = 0
            for i in holders:
                for b in self.pages[i].blocks:
                    if b.role == role and self.varied[b.slot, role]:
                        every += len(b.text)
                        shared += len(b.text) * (len(self.holders[b.slot, b.text] & holders) > 1)
            self._copies[key] = 2 * shared >= every
        return self._copies[key]

    def content(self, block: Block) -> bool:
        """Whether the block is no part of the template."""
        slot, text = self.holders[block.slot], self.holders[block.slot, block.text]
        if block.role < 1:
            return self.own[block.slot, block.role] > 0
        if not self.varied[block.slot, block.role]:
            return self.copies(slot, block.role)
        return block.between or len(text) < max(RECURS, NEARLY_ALL * len(slot)) or self.copies(text, block.role)


def article_of(page: Page, slots: Slots) -> list[Block]:
    """The blocks of the article, chosen by how much text varies in the slots of each part of the page.

    Names and tags only say which parts there are. An article inside a part that seems to belong to none, such as a
    layout named after its sidebar or a form around the page, counts where it outweighs all that stands outside.
    """
    content = [b for b in page.blocks if b.role >= 0 and slots.content(b)]
    weight = Counter()
    for b in content:
        weight[b.depth, b.role] += 0 if b.linked else len(b.text)
    inner = max((k for k in weight if k[0] and k[1]), key=lambda k: (weight[k], -k[0]), default=None)
    neutral, article = weight[0, 0], weight[0, 1]
    if inner and weight[inner] > neutral + article:
        wanted = {inner, (0, 1)}
    elif any(not b.depth for b in content):
        wanted = {(0, 1)} if article > neutral or page.article and article else {(0, 0), (0, 1)}
    elif page.article:
        wanted = {(0, 1)}  # an empty article
    else:
        wanted = {(min((b.depth for b in content), default=0), r) for r in (0, 1)}
    return [b for b in content if (b.depth, b.role) in wanted]


def main_texts(htmls: list[str]) -> list[str]:
    """The main text of each page of one host, by the template that they share."""
    pages = [read_page(h) for h in htmls]
    filled = [p for p in pages if p.tokens]
    if not filled:
        return [""] * len(pages)
    template = template_of(filled)
    for page in filled:
        fill_slots(page, template)
    slots = Slots(filled)
    return ["\n".join(b.text for b in article_of(page, slots)) for page in pages]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the main text."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    spread = F.xxhash64("url", "page_id")
    rows = (
        pages.drop("text").withColumns({"__host": host, "__spread": spread})
        .repartitionByRange("__host", "__spread").sortWithinPartitions("__host", "__spread")
    )
    names = [c for c in rows.columns if c not in ("html", "__host", "__spread")]
    schema = StructType([rows.schema[c] for c in names]).add("text", StringType())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, htmls = batch.column("__host").to_pylist(), [h or "" for h in batch.column("html").to_pylist()]
            texts, start, chars = [], 0, 0
            for i in range(len(hosts) + 1):
                full = i - start >= GROUP_PAGES or chars > GROUP_CHARS
                if i and (i == len(hosts) or full or hosts[i] != hosts[start]):
                    texts += main_texts(htmls[start:i])
                    start, chars = i, 0
                chars += len(htmls[i]) if i < len(hosts) else 0
            yield pa.record_batch([*(batch.column(c) for c in names), pa.array(texts, pa.string())], names=[*names, "text"])

    return rows.mapInArrow(extract, schema)
