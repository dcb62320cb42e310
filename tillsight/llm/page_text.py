"""Visible text of web pages, laid out as a browser would show it.

The page is built into a tree with HTML's implied tags, hidden parts are
dropped, and the rest is rendered: blocks on lines of their own, paragraphs
parted by a blank line, list items marked and indented, table columns aligned.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements by their part in the layout, from the HTML standard.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript title iframe object datalist audio video "
             "canvas desc defs metadata".split())
# All that may stand in a head; anything else ends it.
IN_HEAD = set("html head base link meta noscript script style template title".split())
RAW = set("script style textarea title iframe noscript".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main "
             "menu nav ol p pre search section summary table tr ul".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
# An opening tag ends these open elements, up to the given ancestors.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"tr", "thead", "tbody"}, {"table"}), "tfoot": ({"tr", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"})}

TABLE_PARTS = {"thead", "tbody", "tfoot", "tr", "td", "th", "colgroup", "col"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S)
_ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")
_INVISIBLE = re.compile(r"(?i)(?:^|[;\s\"'])(?:display\s*:\s*none|visibility\s*:\s*hidden)\b")
_SPACE = re.compile(r"[ \t\n\f\r]+")


class Node:
    """An element with its children, which are nodes and texts."""

    __slots__ = ("tag", "visible", "children")

    def __init__(self, tag: str, visible: bool = True):
        self.tag, self.visible, self.children = tag, visible, []


def _is_hidden(attributes: str) -> bool:
    """Whether an element's attributes keep a browser from showing it."""
    return any(name.lower() == "hidden" or name.lower() == "style" and _INVISIBLE.search(value)
               for name, value in _ATTRIBUTE.findall(attributes))


def build_tree(page: str) -> Node:
    """The page's elements, with tags that HTML lets authors omit put in."""
    root = Node("html")
    stack, at = [root], 0
    while True:
        token = _TOKEN.search(page, at)
        text = page[at:token.start() if token else len(page)]
        if text:
            if stack[-1].tag == "head" and text.strip():
                stack.pop()
            stack[-1].children.append(html.unescape(text))
        if not token:
            return root
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not tag:
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        ended, limits = IMPLIED_ENDS.get(tag, (set(), set()))
        if tag not in IN_HEAD:
            ended, limits = ended | {"head"}, limits | {"template"}
        if tag in BLOCKS:  # a block ends an open paragraph
            ended, limits = ended | {"p"}, limits | {"td", "th", "li", "table"} - ended
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in limits:
                break
            if stack[depth].tag in ended:
                del stack[depth:]
        node = Node(tag, tag not in HIDDEN and not (attributes and _is_hidden(attributes)))
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            if tag == "textarea":
                node.children.append(html.unescape(page[at:end.start() if end else len(page)]))
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(node)


class _Page:
    """Lines of rendered text; ``gap`` is the number of line breaks due before more."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap, self.space, self.indent = 0, False, ""

    def block(self, breaks: int) -> None:
        self.gap, self.space = max(self.gap, breaks), False

    def write(self, text: str, keep: bool = False) -> None:
        words = text if keep else _SPACE.sub(" ", text)
        if not keep:
            lead, body = words[:1] == " ", words.strip(" ")
            if not body:
                self.space = self.space or lead
                return
            start = " " if (self.space or lead) and self.parts and not self.gap else ""
            self.space = words[-1] == " "
            words = start + body
        if self.gap or not self.parts:
            self.parts.append(("\n" * self.gap if self.parts else "") + self.indent)
            self.gap = 0
        self.parts.append(words)

    def text(self) -> str:
        return "".join(self.parts)


def _rows(table: Node) -> Iterator[Node]:
    stack = [iter(table.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, Node) and child.visible:
            if child.tag == "tr":
                yield child
            elif child.tag != "table":
                stack.append(iter(child.children))


def _is_grid(table: Node) -> bool:
    """Whether all text of a table lies in cells, and no cell holds a block, list or table."""
    stack = [(child, False) for child in table.children]
    while stack:
        child, in_cell = stack.pop()
        if isinstance(child, str):
            if child.strip() and not in_cell:
                return False
        elif child.visible:
            if child.tag in BLOCKS if in_cell else child.tag not in TABLE_PARTS:
                return False
            in_cell = in_cell or child.tag in ("td", "th")
            stack += [(part, in_cell) for part in child.children]
    return any(True for _ in _rows(table))


def _table(table: Node) -> str:
    grid = [[" ".join(render(cell).split()) for cell in row.children
             if isinstance(cell, Node) and cell.visible] for row in _rows(table)]
    widths = [max(len(row[i]) if i < len(row) else 0 for row in grid)
              for i in range(max(map(len, grid), default=0))]
    return "\n".join("  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip()
                     for row in grid if any(row))


def render(root: Node) -> str:
    """Text of a tree; walks with a stack of its own, so depth has no limit."""
    page = _Page()
    stack: list = [(root, iter(root.children), 0, 0, "")]
    numbers = [0]
    while stack:
        node, children, breaks, kept, indent = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            page.block(breaks)
            page.indent = indent
            if node.tag in ("ul", "ol", "menu"):
                numbers.pop()
        elif isinstance(child, str):
            page.write(child, bool(kept) and child.strip() != "")
        elif not child.visible:
            continue
        elif child.tag in ("br", "hr"):
            page.gap, page.space = page.gap + 1 if child.tag == "br" else max(page.gap, 2), False
        elif child.tag == "img":
            continue
        elif child.tag == "table" and _is_grid(child):
            page.block(2)
            if text := _table(child):
                page.write(text, keep=True)
            page.block(2)
        else:
            breaks = 2 if child.tag in SPACED else child.tag in BLOCKS or child.tag == "option"
            if child.tag in ("ul", "ol", "menu") and len(numbers) > 1:
                breaks = 1
            page.block(breaks) if breaks else None
            before = page.indent
            if child.tag in ("ul", "ol", "menu"):
                numbers.append(1 if child.tag == "ol" else 0)
            elif child.tag == "li":
                mark = f"{numbers[-1]}. " if numbers[-1] else "- "
                numbers[-1] += 1 if numbers[-1] else 0
                page.indent = "  " * max(len(numbers) - 2, 0) + mark
            elif child.tag in ("td", "th"):
                page.space = True
            stack.append((child, iter(child.children), breaks, kept or child.tag == "pre", before))
    return page.text()


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["text"] = [render(build_tree(page)) if page else "" for page in batch["html"]]
        yield batch.drop(columns="html")


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page, with all of its visible text.

    Null and empty pages have an empty text.  Every input row gives one row,
    repeated rows and rows without a ``page_id`` included.  Other columns are
    ignored.
    """
    kept = pages.select(F.col("page_id").cast("bigint").cast("string").alias("page_id"),
                        F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return kept.mapInPandas(_extract, "page_id string, url string, text string").withColumn(
        "page_id", F.col("page_id").cast("bigint"))
