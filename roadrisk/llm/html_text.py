"""Visible text of web pages, laid out as a browser would show it.

Tags form a tree with the usual implied ends: a block ends an open paragraph, an
item ends the item before it, a cell ends a cell. What the tree hides is left out.
Blocks stand on lines of their own, paragraphs and headings apart from others,
list items have their marks, and the cells of a table line up in columns.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|[^\s>]*+))?""")
#: Tags whose attributes hold none of these need no parsing.
_TELLING = re.compile("hidden|style|span|display|visibility|selected|disabled|multiple|size|label|open|start|value", re.I)
_NUMBER = re.compile(r"\s*(\d{1,3})")
_START = re.compile(r"\s*([+-]?\d{1,9})")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe xmp noembed noframes".split())
UNSEEN = frozenset("object audio video canvas datalist".split())
#: Parts of drawings and formulas that are not shown where they stand.
UNDRAWN = frozenset("annotation annotation-xml defs desc metadata symbol clippath mask marker pattern filter mphantom".split())
#: Whether tags inside follow the rules of drawings and formulas, where ``/>`` ends an element.
FOREIGN = {"svg": True, "math": True, "foreignobject": False, "desc": False, "annotation-xml": False}
APART = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure hr".split())
BLOCK = APART | frozenset("address article aside body center dd details dialog div dt fieldset figcaption footer form header html legend li main menu nav section summary caption".split())
#: Open tags that a new tag ends, and the tags that keep it from looking further up.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, {"table"})),
}
CELL = ("td", "th")
WIDEST_CELL = 60


def _attributes(source: str) -> dict[str, str]:
    """Values by name in small letters; the first of several with one name counts."""
    found: dict[str, str] = {}
    if source and _TELLING.search(source):
        for name, value in _ATTRIBUTE.findall(source):
            found.setdefault(name.lower(), html.unescape(value.strip(value[0]) if value[:1] in ("'", '"') else value))
    return found


class _Select:
    """A closed list shows its last selected option, else the first that can be chosen; an open list shows all."""

    def __init__(self, attributes: dict[str, str]) -> None:
        rows = _NUMBER.match(attributes.get("size", ""))
        self.opened = "multiple" in attributes or bool(rows and int(rows[1]) > 1)
        self.options: list[tuple[dict[str, str], str]] = []

    def shown(self) -> list[str]:
        if self.opened:
            return [text for _, text in self.options]
        selected = [text for own, text in self.options if "selected" in own]
        return selected[-1:] or [text for own, text in self.options if "disabled" not in own][:1]


def _visibility(attributes: dict[str, str]) -> tuple[bool, bool | None]:
    """Whether an element is left out with all inside it, and whether its own style shows or hides it, if either.

    What is inside a hidden element may be shown again. The last declaration of a property counts.
    """
    style = {}
    for declaration in attributes.get("style", "").lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.replace("!important", "").strip()
    seen = style.get("visibility")
    return "hidden" in attributes or style.get("display") == "none", None if seen not in ("visible", "hidden", "collapse") else seen == "visible"


class _Lines:
    """Text as it is laid out: collapses white space and holds back line breaks until more text comes."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.mark = 0, False, ""

    def block(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def add(self, text: str, keep: bool = False) -> None:
        if not keep:
            text = _SPACE.sub(" ", text)
            if text in ("", " "):
                self.space |= bool(text) and not self.breaks
                return
            self.space |= text[0] == " "
            text, after = text.strip(" "), text[-1] == " "
        elif text:
            after = False
        else:
            return
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        elif self.space and self.parts and not self.breaks:
            self.parts.append(" ")
        self.parts += [self.mark, text]
        self.breaks, self.space, self.mark = 0, after, ""

    def text(self) -> str:
        return "".join(self.parts)


def _aligned(rows: list[list[str]]) -> str:
    """Cells in columns, two spaces apart; a cell wider than the widest column pushes its own row only."""
    widths: list[int] = []
    for row in rows:
        for k, cell in enumerate(row):
            if k == len(widths):
                widths.append(0)
            if len(cell) <= WIDEST_CELL:
                widths[k] = max(widths[k], len(cell))
    return "\n".join(line for row in rows if (line := "  ".join(c.ljust(w) for c, w in zip(row, widths, strict=False)).rstrip()))


class _Page:
    def __init__(self) -> None:
        self.open: list[tuple[str, bool, bool]] = []
        self.left_out = self.pre = 0
        self.shown = True
        self.lines = [_Lines()]
        self.tables: list[list[list[str]]] = []
        #: For each open table, the last row that a cell above reaches down to, by column.
        self.reached: list[dict[int, int]] = []
        self.cells: list[int] = []
        self.lists: list[int | None] = []
        self.foreign: list[bool] = []
        self.selects: list[_Select] = []
        self.options: list[dict[str, str]] = []

    @property
    def hidden(self) -> bool:
        return self.left_out > 0 or not self.shown

    def start(self, tag: str, attributes: dict[str, str], closed: bool = False) -> None:
        """An element begins; closed: its tag ends in ``/>``."""
        if tag in BLOCK and self.drawing():
            self.end_through({"svg", "math"}, set())
        if tag in BLOCK:
            self.end_through({"p"}, {"td", "th", "table", "li", "div", "body", "button"})
        if tag in ENDS:
            self.end_through(*ENDS[tag])
        if tag == "br":
            self.lines[-1].breaks, self.lines[-1].space = self.lines[-1].breaks + (not self.left_out), False
        before, (hidden, seen) = self.shown, _visibility(attributes) if attributes else (False, None)
        if tag == "option" and self.selects and not self.selects[-1].opened:
            hidden, seen = False, None
        hidden |= tag in UNSEEN or (tag == "dialog" and "open" not in attributes)
        self.shown = self.shown if seen is None else seen
        if self.foreign:
            hidden |= tag in UNDRAWN or attributes.get("display") == "none" or attributes.get("visibility") in ("hidden", "collapse")
        self.left_out += hidden
        self.apart(tag)
        if tag in VOID:
            if tag == "input" and attributes.get("type", "").lower() in ("submit", "button", "reset") and not self.hidden:
                self.lines[-1].add(attributes.get("value", ""))
            self.left_out, self.shown = self.left_out - hidden, before
            return
        self.open.append((tag, hidden, before))
        self.pre += tag == "pre"
        if tag in FOREIGN and (self.foreign or FOREIGN[tag]):
            self.foreign.append(FOREIGN[tag])
        if tag == "select":
            self.selects.append(_Select(attributes))
            self.lines.append(_Lines())
        elif tag == "option" and self.selects:
            self.options.append(attributes)
            self.lines.append(_Lines())
        elif tag in ("ul", "ol", "menu"):
            first = _START.match(attributes.get("start", "")) if tag == "ol" else None
            self.lists.append(int(first[1]) - 1 if first else 0 if tag == "ol" else None)
        elif tag == "li" and not self.hidden:
            number = self.lists[-1] if self.lists else None
            if number is not None:
                own = _START.match(attributes.get("value", ""))
                self.lists[-1] = number = int(own[1]) if own else number + 1
            self.lines[-1].mark = "  " * max(0, len(self.lists) - 1) + (f"{number}. " if number is not None else "- ")
        elif tag == "table":
            self.tables.append([])
            self.reached.append({})
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELL and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            row, number, reached = self.tables[-1][-1], len(self.tables[-1]), self.reached[-1]
            while reached.get(len(row), 0) >= number:
                row.append("")
            wide, high = (max(1, int(x[1])) if (x := _NUMBER.match(attributes.get(name, ""))) else 1 for name in ("colspan", "rowspan"))
            self.cells.append(len(row))
            if high > 1:
                reached.update(dict.fromkeys(range(len(row), len(row) + wide), number + high - 1))
            row += [""] * wide
            self.lines.append(_Lines())
        if closed and self.drawing():
            self.pop()

    def drawing(self) -> bool:
        """Whether the innermost content is that of a drawing or formula."""
        return bool(self.foreign) and self.foreign[-1]

    def pop(self) -> None:
        tag, hidden, before = self.open.pop()
        self.pre -= tag == "pre"
        if tag in FOREIGN and self.foreign:
            self.foreign.pop()
        if tag == "select":
            self.lines.pop()
            chosen = self.selects.pop()
            for text in chosen.shown() if not self.hidden else ():
                if chosen.opened:
                    self.lines[-1].block(1)
                self.lines[-1].add(text)
            if chosen.opened and not self.hidden:
                self.lines[-1].block(1)
        elif tag == "option" and self.selects:
            own, text = self.options.pop(), self.lines.pop().text()
            if not (hidden and self.selects[-1].opened):
                self.selects[-1].options.append((own, own.get("label") or text))
        elif tag in CELL and self.tables:
            cell = _SPACE.sub(" ", self.lines.pop().text())
            self.tables[-1][-1][self.cells.pop()] = cell
        elif tag == "table":
            self.reached.pop()
            if (text := _aligned(self.tables.pop())) and not self.left_out:
                self.lines[-1].block(2)
                self.lines[-1].add(text, keep=True)
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
        self.apart(tag)
        self.left_out, self.shown = self.left_out - hidden, before

    def apart(self, tag: str) -> None:
        """A visible block begins or ends: one line break, or two around paragraphs and their like."""
        if tag in BLOCK and not self.left_out:
            self.lines[-1].block(2 if tag in APART and not (tag in ("ul", "ol") and self.lists) else 1)
        elif tag == "text" and self.foreign and not self.hidden:
            self.lines[-1].add(" ")

    def end_through(self, tags: set[str], barrier: set[str]) -> None:
        """End the nearest open element of these tags and all inside it, unless a barrier stands before it."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                while len(self.open) > k:
                    self.pop()
                return
            if self.open[k][0] in barrier:
                return

    def end(self, tag: str) -> None:
        if tag == "p" and not any(x[0] == "p" for x in self.open):
            self.lines[-1].block(2)
        self.end_through({tag}, set() if tag in ("table", "body", "html") else {"table"})

    def text(self, text: str) -> None:
        if text and not self.hidden:
            self.lines[-1].add(html.unescape(text), keep=self.pre > 0)


def visible_text(source: str | None) -> str:
    """The text that a reader of the page sees; empty for a null or empty page."""
    page, at, source = _Page(), 0, source or ""
    while found := _TOKEN.search(source, at):
        page.text(source[at: found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if tag and found[1]:
            page.end(tag)
        elif tag in RAW and page.drawing() and found[3].endswith("/"):
            continue
        elif tag in RAW:
            close = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.I).search(source, at)
            gone, seen = _visibility(_attributes(found[3]))
            if tag == "textarea" and not gone and seen is not False:
                page.text(source[at: close.start() if close else len(source)])
            at = close.end() if close else len(source)
        elif tag:
            page.start(tag, _attributes(found[3]), found[3].endswith("/"))
    page.text(source[at:])
    while page.open:
        page.pop()
    return page.lines[0].text()


def page_text(source: Column | str) -> Column:
    """Visible text of a column of pages."""

    def run(column: pa.Array) -> pa.Array:
        return pa.array([visible_text(x.as_py()) for x in column], pa.string())

    return F.arrow_udf(run, "string")(source)
