"""Main text of web pages by minimum cut.

A page is read into blocks of text. Each block has a cost of being called boilerplate and a cost of
being called content, from its place in the page and its text. These costs are the capacities to the two
terminals; blocks that follow each other, and blocks with the same parent, are joined by smoothness
edges. The minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.frames import map_texts, read

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/><]*)", re.S)
_VALUE_OR_END = re.compile(r""">|=\s*(["'])""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose text never shows.
UNSEEN = {"script", "style", "head", "noscript", "template"}
#: Controls and embedded objects, which stand within a line of text.
CONTROLS = {"iframe", "svg", "object", "select", "button", "textarea"}
#: Elements that take all that follows if they are not closed.
RAW = {"script", "style", "textarea", "iframe"}
#: Elements that never hold others.
VOID = {"area", "base", "col", "hr", "link", "meta", "source", "track"}
#: Elements that run on within a line of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "embed", "font", "i", "img", "input", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that hold menus, page furniture and forms.
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Elements that hold the main text.
MAIN = {"article", "main"}
#: Words in class, id or role names of boilerplate. Names that hold one among others only count against short texts.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|header|login|masthead|menu|modal"
    r"|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|responses?|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
#: Words that name reader comments and adverts, also among others and on single paragraphs.
FOREIGN_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|disqus|replies|responses?|sponsor\w*)(?:$|[\s_-])", re.I)
#: Elements that hold one paragraph or heading: boilerplate words other than those above may only tell of its style.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | {"p", "blockquote", "pre", "li", "dd", "dt", "td", "th", "figcaption"}
MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.I)

#: Names of an article's own heading, and ends of names of the boxes that page builders put around any text.
TITLE_NAMES = re.compile(r"(?:article|entry|post|story)-header", re.I)
BOX_ENDS = re.compile(r"[_-]widget(?:[_-](?:container|wrap|wrapper))?$", re.I)

#: What the place of a block adds to the leaning of its text: within the page's main text, outside it, on pages that mark none.
IN_MAIN, OUTSIDE_MAIN, UNMARKED = 2.5, -5.0, 2.0
#: Leaning of blocks in menus, forms and elements named as boilerplate, and what a boilerplate word among others takes off.
FURNISHED, PARTLY_NAMED = -4.0, 3.0
#: Smoothness of blocks that follow each other, of those on two sides of the border of the main text, a menu or a form, and of siblings.
FOLLOWING, BORDER, SIBLING = 1.0, 0.25, 0.5
#: Deeper elements keep the surroundings of the one at this depth, as browsers flatten them.
DEEPEST = 512


def tag_end(page: str, at: int) -> int:
    """Position after the tag whose attributes start at `at`; the end of the page if nothing closes it.

    A value's quote closes only before white space, a slash or the tag's end. One that does not is taken
    as forgotten, so that the text after the tag is not mistaken for its value.
    """
    while found := _VALUE_OR_END.search(page, at):
        at = found.end()
        if found[0] == ">":
            return at
        close = page.find(found[1], at)
        if close >= 0 and (page[close + 1 : close + 2].isspace() or page[close + 1 : close + 2] in ("/", ">")):
            at = close + 1
    return len(page)


def _boilerplate_name(names: list[str], in_main: bool, paragraph: bool) -> str:
    """Whether one of the names is a word of boilerplate ("whole"), holds one among others ("part"), or none does ("")."""
    found = ""
    for name in names:
        name = BOX_ENDS.sub("", name)
        match = FURNITURE_NAMES.search(name)
        if not match or TITLE_NAMES.fullmatch(name) or in_main and name.lower() == "header":
            continue
        if FOREIGN_NAMES.search(name) or match[0] == name and not paragraph:
            return "whole"
        found = "part"
    return found


def read_blocks(page: str) -> list[dict]:
    """Blocks of text in page order: text, linked characters, parent element, and what surrounds them.

    `named` has the number of each element around the block that is named like boilerplate, and how.
    """
    blocks: list[dict] = []
    # tag, number, in furniture, in main text (2) or its heading (1), elements named like boilerplate
    stack: list[tuple[str, int, bool, int, tuple]] = [("", 0, False, 0, ())]
    parts: list[str] = []
    linked = opened = links = 0
    depths = Counter()  # open elements of each name
    unclosed = set()

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            holder = stack[-1]
            blocks.append({"text": text, "linked": min(linked, len(text)), "heading": holder[0] in HEADINGS,
                           "parent": stack[-2][1] if len(stack) > 1 else 0, "furniture": holder[2], "main": holder[3], "named": holder[4]})
        linked = 0

    at = 0
    while True:
        tag = _MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            if links:
                linked += len(text.strip())
        if tag is None:
            close_block()
            return blocks
        at = tag.end()
        closing, name = tag.groups()
        if name is None:
            continue
        name = name.lower()
        at = tag_end(page, at)
        if name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            elif name in ("br", "input"):
                parts.append(" ")
            continue
        if name in UNSEEN or name in CONTROLS:
            if name in CONTROLS:
                parts.append(" ")
            if not closing and name not in unclosed:
                end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                if end or name in RAW:
                    at = end.end() if end else len(page)
                else:
                    unclosed.add(name)
            continue
        close_block()
        links = 0
        if name in VOID:
            continue
        if closing:
            while depths[name]:
                inner_name = stack.pop()[0]
                depths[inner_name] -= 1
                if inner_name == name:
                    break
            continue
        if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack[-1][0] == name:
            stack.pop()  # these end where the next one begins
            depths[name] -= 1
        names = " ".join("".join(found) for found in _NAMES.findall(page, tag.end(), at)).split()
        opened += 1
        _, _, furniture, inner, named = stack[-1]
        title = any(map(TITLE_NAMES.fullmatch, names))
        if name in FURNITURE and not (name == "header" and (inner or title)):
            furniture = True
        if name not in ("html", "body") and len(stack) < DEEPEST and (how := _boilerplate_name(names, inner > 0, name in PARAGRAPHS)):
            named = (*named, (opened, how))
        if name in MAIN or any(MAIN_NAMES.search(each) and not FURNITURE_NAMES.search(each) for each in names):
            inner = 2
        stack.append((name, opened, furniture, max(inner, int(title)), named))
        depths[name] += 1


def shares_held(blocks: list[dict], has_main: bool) -> dict[int, float]:
    """For each element named like boilerplate, its share of the page's main text, or of all text if none is marked."""
    held: dict[int, float] = {}
    text = [block for block in blocks if not block["furniture"] and (block["main"] == 2 or not has_main)]
    total = sum(len(block["text"]) for block in text)
    for block in text:
        for element, _ in block["named"]:
            held[element] = held.get(element, 0.0) + len(block["text"]) / total
    return held


def leaning(block: dict, has_main: bool, held: dict[int, float]) -> float:
    """Cost of calling the block boilerplate, less the cost of calling it content, on the scale of the smoothness edges.

    Long sentences with few links lean to content, and so does the page's marked main text. What leans little,
    such as a linked line or an oddly named paragraph, goes with the blocks around it. An element named like
    boilerplate counts against its text, but the less the more it holds beyond half of the main text: such names
    then tell of the page's layout.
    """
    if block["furniture"]:
        return FURNISHED
    size = len(block["text"])
    ends = -0.5 if block["text"][-1] in ".!?…\"'”»" else -2.0
    links = 0.0 if block["heading"] and block["main"] else 3.5 * block["linked"] / size
    plain = min(size / 60, 3.0) + ends - links + (IN_MAIN if block["main"] else OUTSIDE_MAIN if has_main else UNMARKED)
    least = plain
    for element, how in block["named"]:
        weight = min(1.0, 2 - 2 * held.get(element, 0.0))
        against = FURNISHED if how == "whole" else plain - PARTLY_NAMED
        least = min(least, (1 - weight) * plain + weight * against)
    return least


def minimum_cut(leanings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that the sum of denied leanings and of cut edges is least; True is the positive side.

    Maximum flow by shortest augmenting levels, from nodes that lean to content to those that lean away.
    """
    supply = [max(x, 0.0) for x in leanings]
    demand = [max(-x, 0.0) for x in leanings]
    heads: list[int] = []
    room: list[float] = []
    links: list[list[int]] = [[] for _ in leanings]
    for left, right, weight in edges:
        links[left].append(len(heads))
        links[right].append(len(heads) + 1)
        heads += [right, left]
        room += [weight, weight]
    while True:
        level = [0 if s > 1e-9 else -1 for s in supply]
        queue = deque(i for i, depth in enumerate(level) if not depth)
        reached = False
        while queue:
            node = queue.popleft()
            reached = reached or demand[node] > 1e-9
            for edge in links[node]:
                if room[edge] > 1e-9 and level[heads[edge]] < 0:
                    level[heads[edge]] = level[node] + 1
                    queue.append(heads[edge])
        if not reached:
            return [depth >= 0 for depth in level]
        tried = [0] * len(level)
        for source in range(len(level)):
            path: list[int] = []
            node = source
            while supply[source] > 1e-9:
                if demand[node] > 1e-9:
                    flow = min([supply[source], demand[node], *(room[edge] for edge in path)])
                    supply[source] -= flow
                    demand[node] -= flow
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    path, node = [], source
                elif tried[node] < len(links[node]):
                    edge = links[node][tried[node]]
                    if room[edge] > 1e-9 and level[heads[edge]] == level[node] + 1:
                        path.append(edge)
                        node = heads[edge]
                    else:
                        tried[node] += 1
                elif path:
                    node = heads[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break


def place(block: dict) -> tuple[bool, bool]:
    """Whether the block is part of the main text, and of a menu or form."""
    return block["main"] > 0, block["furniture"]


def main_text(page: str) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    blocks = read_blocks(page)
    has_main = any(block["main"] == 2 and not block["furniture"] for block in blocks)
    last: dict[int, int] = {}
    edges = []
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, FOLLOWING if place(block) == place(blocks[i - 1]) else BORDER))
        if block["parent"] in last:
            edges.append((last[block["parent"]], i, SIBLING))
        last[block["parent"]] = i
    held = shares_held(blocks, has_main)
    kept = minimum_cut([leaning(block, has_main, held) for block in blocks], edges)
    return "\n".join(block["text"] for block, keep in zip(blocks, kept) if keep)


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Main text of every page: page_id, url and text. Null or empty pages have an empty text; repeated rows stay."""

    def extract(texts: pa.Array, page_id: pa.Array, url: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([page_id, url, pa.array(map(main_text, texts.to_pylist()), pa.string())], ["page_id", "url", "text"])

    keep = {"page_id": F.col(id_col).cast("long"), "url": F.col("url").cast("string")}
    return map_texts(pages, F.col(html_col), "page_id long, url string, text string", extract, keep)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages and its length."""
    return extract_pages(read(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
