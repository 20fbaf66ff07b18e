"""Main text of web pages by scoring the element tree.

Paragraphs pass points for their length and commas to the elements around them, half as much with each
step up, and an element's points are discounted by the share of its text that stands in links.  The best
element is the article; siblings that score well or read like paragraphs are kept with it.  Elements whose tag marks
them as navigation or page furniture never count.  Forms, and elements whose role or name sounds like notices, adverts or
comments, count half, and not at all if they hold little of the page's text and no article.

Defined results: NULL and empty pages give an empty text; broken markup is read as far as it goes (unclosed and
stray tags are closed where their surroundings end); equal rows give equal texts.  White space within a block becomes
one space; blocks are joined by one newline.  Other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import map_batches

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.DOTALL)
#: What may end a tag, or open a quoted value in which nothing ends it.
IN_TAG = re.compile(r""">|=\s*(["'])""")
NAME = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements whose text never belongs to the article.
DROPPED = set(
    "script style noscript template textarea title xmp iframe noembed noframes head nav footer aside button select option "
    "input label fieldset svg canvas object audio video dialog menu map".split()
)
BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CLOSES_P = BLOCKS - {"caption", "tbody", "td", "tfoot", "th", "thead", "tr", "body", "html", "li", "dd", "dt"}
#: An opening tag of these ends an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table select body html article section div".split())

#: Parts of class, id and role names that mark what is not the article.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|byline-share|combx|comments?|commentlist|community|consent|cookies?|dialog|disclaimer|disqus|"
    r"footer|gdpr|header|masthead|menu|menubar|modal|nav|navbar|navigation|newsletter|notice|notification|pager|pagination|popup|promo\w*|"
    r"recommend\w*|related|remark|replies|respond|search|share|sharing|shoutbox|sidebar|skip|social|sponsor\w*|subscribe|toolbar|"
    r"widget|alert|alertdialog|complementary|contentinfo|form)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: A doubtful element with less than this share of the page's text outside links is dropped.
LITTLE_TEXT = 0.25
#: An article element with less than this share of it is a teaser for another page.
TEASER_TEXT = 0.1
ARTICLES = ("article", "main")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WANTED = re.compile(r"article|body|content|entry|main|page|post|story|text", re.IGNORECASE)


class Element:
    """One element of the page: ``parts`` are its texts and child elements in page order."""

    __slots__ = ("tag", "name", "parent", "parts", "dropped", "doubtful", "points", "within")

    def __init__(self, tag: str, name: str = "", parent: Element | None = None, dropped: bool = False, doubtful: bool = False):
        self.tag, self.name, self.parent, self.dropped, self.doubtful = tag, name, parent, dropped, doubtful
        self.parts: list[str | Element] = []
        self.points: float | None = None
        #: Whether it stands in an article.
        self.within = parent is not None and (parent.within or parent.tag in ARTICLES)


def _judged(tag: str, attributes: str, parent: Element) -> tuple[str, bool, bool]:
    """Name of an element, whether it is dropped, and whether it is doubtful."""
    if tag in DROPPED:
        return "", True, False
    found = {k.lower(): (v or "").strip("\"'") for k, v in NAME.findall(attributes)} if attributes.strip() else {}
    name = " ".join(found.get(k, "") for k in ("class", "id", "role")).strip()
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    # A header inside the article holds its title; a page's header does not.
    within = parent.within or parent.tag in ARTICLES
    page_header = tag == "header" and not within
    # Ids of headings, and of sections of an article, are made from their titles.
    titled = tag in HEADINGS or (tag == "section" and within)
    judged = " ".join(found.get(k, "") for k in ("class", "role")) if titled else name
    doubtful = tag == "form" or (tag not in ("article", "main") and bool(UNWANTED.search(judged)))
    return name, hidden or page_header, doubtful


def _drop_doubtful(elements: list[Element]) -> None:
    """Drop the doubtful ones of ``elements`` (parents first) that hold no article and little of the page's text."""
    if not any(e.doubtful for e in elements):
        return
    text: dict[int, int] = {}
    articles: set[int] = set()
    longest = 0
    for e in reversed(elements):
        if e.dropped:
            continue
        own = 0 if e.tag == "a" else sum(len(p.strip()) for p in e.parts if isinstance(p, str))
        text[id(e)] = text.get(id(e), 0) + own
        if e.tag in ("article", "main"):
            longest = max(longest, text[id(e)])
        if e.parent is not None:
            text[id(e.parent)] = text.get(id(e.parent), 0) + (text[id(e)] if e.tag != "a" else 0)
            if e.tag in ("article", "main") or id(e) in articles:
                articles.add(id(e.parent))
    for e in elements:
        if e.doubtful and not e.dropped:
            within = e.within
            little = text[id(e)] < LITTLE_TEXT * text[id(elements[0])]
            # Beside an article nothing doubtful is the article; within one, smaller articles are teasers.
            beside = not within and longest > TEASER_TEXT * text[id(elements[0])]
            e.dropped = (little or beside) and (within or id(e) not in articles)


def _tag_end(page: str, position: int, quotes: set[str]) -> int:
    """Where a tag ends whose name ends at ``position``, or -1.  Only a quote after an equals sign opens a value.  ``quotes`` are those
    with a partner later in the page; one without is an ordinary character, and so are all once a tag would have
    no end for them.  So no page is searched to its end more than a few times."""
    at = position
    while match := IN_TAG.search(page, at):
        quote, at = match[1], match.end()
        if quote is None:
            return at
        if quote in quotes:
            closing = page.find(quote, at)
            if closing < 0:
                quotes.discard(quote)
            else:
                at = closing + 1
    quotes.clear()
    return page.find(">", position) + 1 or -1


def parse(page: str) -> list[Element]:
    """Elements of a page, each after the one that holds it; what is dropped stays among them, marked."""
    top = at = Element("html")
    elements = [top]
    position, end = 0, len(page)
    quotes = {'"', "'"}
    opened: Counter[str] = Counter()

    def close(tags: set[str], scopes: set[str]) -> None:
        nonlocal at
        if not any(opened[tag] for tag in tags):
            return
        found = at
        while found.parent is not None and found.tag not in tags:
            if found.tag in scopes:
                return
            found = found.parent
        while found.parent is not None and at is not found.parent:
            opened[at.tag] -= 1
            at = at.parent

    while position < end:
        match = TOKEN.search(page, position)
        if match is None:
            at.parts.append(page[position:])
            break
        if match.start() > position:
            at.parts.append(page[position : match.start()])
        position = match.end()
        closing, tag = match.groups()
        if tag is None:
            continue
        position = _tag_end(page, match.end(), quotes)
        if position < 0:  # the page ends within this tag
            break
        tag, attributes = tag.lower(), page[match.end() : position - 1]
        if closing:
            if tag == "br":
                at.parts.append(" ")
            else:
                close({tag}, {"article", "main", "body"} if tag not in BLOCKS else set())
            continue
        if tag in ("html", "body"):
            continue
        if tag in CLOSES_P:
            close({"p"}, SCOPES | {"blockquote", "td", "th", "li"})
        if tag in SIBLINGS:
            close(SIBLINGS[tag], SCOPES)
        if tag in VOID:
            at.parts.append(Element(tag, parent=at) if tag == "hr" else " " if tag == "br" else "")
            continue
        name, dropped, doubtful = _judged(tag, attributes, at)
        child = Element(tag, name, at, dropped, doubtful)
        elements.append(child)
        at.parts.append(child)
        if tag in RAW:
            stop = re.compile(rf"</{tag}\s*[^>]*>", re.IGNORECASE).search(page, position)
            position = stop.end() if stop else end
        elif not attributes.rstrip().endswith("/") or tag in BLOCKS or tag == "a":
            opened[tag] += 1
            at = child
    _drop_doubtful(elements)
    return elements


def _blocks(element: Element) -> list[str]:
    """Texts of the blocks under an element, white space made single."""
    blocks: list[str] = []
    run: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            blocks.append(text)
        run.clear()

    stack: list[tuple[Element, int]] = [(element, 0)]
    while stack:
        node, k = stack.pop()
        if k == 0 and node.tag in BLOCKS:
            flush()
        if k < len(node.parts):
            stack.append((node, k + 1))
            part = node.parts[k]
            if isinstance(part, str):
                run.append(part)
            elif not part.dropped:
                # A first visit is told by 0, so later ones start at 1.
                stack.append((part, 0))
        elif node.tag in BLOCKS:
            flush()
    flush()
    return blocks


class Measures:
    """Length, commas and share of links of the text under each element, summed from the innermost ones up."""

    def __init__(self, elements: list[Element]):
        self.sums = {id(e): [0, 0, 0] for e in elements}
        for e in reversed(elements):
            if e.dropped:
                continue
            own = self.sums[id(e)]
            for text in (p for p in e.parts if isinstance(p, str)):
                own[0] += len(" ".join(text.split()))
                own[1] += text.count(",")
            if e.tag == "a":
                own[2] = own[0]
            if e.parent is not None:
                for k, x in enumerate(own):
                    self.sums[id(e.parent)][k] += x

    def link_share(self, element: Element) -> float:
        length, _, linked = self.sums[id(element)]
        return linked / length if length else 0.0


def main_blocks(page: str) -> list[str]:
    """Blocks of the page's article, in page order."""
    elements = parse(page)
    top = elements[0]
    measures = Measures(elements)
    scored: list[Element] = []
    pending = [top]
    while pending:
        node = pending.pop()
        children = [p for p in node.parts if isinstance(p, Element) and not p.dropped]
        pending += reversed(children)
        loose = any(isinstance(p, str) and p.strip() for p in node.parts)
        if node.tag in ("p", "pre", "blockquote", "td", "h1", "h2", "h3") or (loose and node.tag in BLOCKS | {"html"}):
            holds_blocks = node.tag in ("div", "section", "article", "html")
            texts = [p for p in node.parts if isinstance(p, str)] if holds_blocks else []
            length, commas = (sum(map(len, texts)), sum(t.count(",") for t in texts)) if holds_blocks else measures.sums[id(node)][:2]
            if not length:
                continue
            points = 1 + commas + min(length / 100, 3)
            holder, share = (node if holds_blocks else node.parent), 1.0
            while holder is not None and share >= 0.125:
                if holder.points is None:
                    holder.points = 5.0 * (holder.tag in ARTICLES) + 2.5 * bool(WANTED.search(holder.name))
                    scored.append(holder)
                holder.points += points * share
                holder, share = holder.parent, share / 2
    if not scored:
        return _blocks(top)
    value = {id(e): e.points * (1 - measures.link_share(e)) * (0.5 if e.doubtful else 1) for e in scored}
    best = max(scored, key=lambda e: value[id(e)])
    # An element that holds the best one and is an article itself is the whole article.
    around = best.parent
    while around is not None:
        if around.tag in ("article", "main"):
            best = around
        around = around.parent
    if best.parent is None or best.tag in ("article", "main"):
        siblings: list[str | Element] = [best]
        if best.parent is not None:
            siblings = [p for p in best.parent.parts if p is best or (isinstance(p, Element) and p.tag == best.tag and not (p.dropped or p.doubtful) and value.get(id(p), 0) >= 0.2 * value.get(id(best), 0) > 0)]
    else:
        siblings = []
        for part in best.parent.parts:
            if part is best:
                siblings.append(part)
            elif isinstance(part, Element) and not (part.dropped or part.doubtful):
                good = value.get(id(part), 0) >= max(10, 0.2 * value[id(best)])
                prose = part.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") and measures.link_share(part) < 0.25
                if good or prose:
                    siblings.append(part)
    return [block for part in siblings if isinstance(part, Element) for block in _blocks(part)]


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: its main text and the text's length in code points."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(main_blocks(page)) if page else "" for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    columns = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_batches(columns, read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
