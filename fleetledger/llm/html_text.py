"""Visible text of web pages, laid out as a reader sees it.

A tree builder supplies the end tags that HTML lets authors leave out and
drops what a browser doesn't show.  Rendering then walks the tree: blocks
start new lines, paragraphs and headings stand apart, lists get markers and
indents, and table cells line up in columns, also below cells that span several.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title object iframe datalist audio video canvas "
                   "annotation annotation-xml desc metadata defs symbol".split())
#: Anything else closes an open head.
HEAD_PARTS = frozenset("head title base basefont bgsound link meta style script noscript template".split())
#: Drawings show only the text of their text elements.
DRAWING = {"svg", "g"}
#: Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
BLOCK = SPACED | frozenset("html body div section article aside header footer nav main address li dt dd form "
                           "figcaption details dialog summary center legend caption tr td th tbody thead tfoot".split())
#: Opening one of these tags closes the open elements named, searched up to the elements after the bar.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "caption", "colgroup"}, {"table"}), "th": ({"td", "th", "caption", "colgroup"}, {"table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"tbody", "thead", "caption", "colgroup"}, {"table"}), "thead": ({"caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"optgroup", "option"}, {"select"}),
}
#: Content of a table outside its cells is shown before the table.
TABLE_FRAME = {"table", "tbody", "thead", "tfoot", "tr"}
TABLE_PARTS = {"caption", "colgroup", "col", "tbody", "thead", "tfoot", "tr", "td", "th"} | HIDDEN
PARAGRAPH_SCOPE = {"td", "th", "table", "li", "button", "caption"}
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
BLANKS = re.compile(r"[ \t\n\r\f\v]+")
MAX_NESTED_TABLES = 8
#: Characters up to which cells widen their column, and up to which columns are aligned.
WIDEST_COLUMN, WIDEST_TABLE = 60, 240
#: The most columns and rows that browsers let a cell span.
MOST_SPANNED = {"colspan": 1000, "rowspan": 65534}


class Node:
    __slots__ = ("tag", "children", "hidden", "start", "flags", "columns", "rows")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1, flags: frozenset[str] = frozenset()):
        self.tag, self.children, self.hidden, self.start, self.flags = tag, [], hidden, start, flags
        self.columns = self.rows = 1

    def shown(self) -> list[Node | str]:
        """Children that a browser shows: a closed selection list has only its chosen option."""
        if self.tag in DRAWING:
            return [c for c in self.children if isinstance(c, Node)]
        if self.tag != "select" or "multiple" in self.flags:
            return self.children
        options, todo = [], [self]
        while todo:
            node = todo.pop()
            if node.tag == "option":
                options.append(node)
            else:
                todo.extend(c for c in reversed(node.children) if isinstance(c, Node))
        chosen = [o for o in options if "selected" in o.flags][-1:]
        return chosen or [o for o in options if "disabled" not in o.flags][:1]


def _span(attrs: list, name: str) -> int:
    """How many columns or rows a cell takes; no rows means all that are left in its group."""
    value = next((v for k, v in attrs if k == name), None)
    if not value or not re.fullmatch(r"\s*[0-9]{1,9}\s*", value):
        return 1
    most = MOST_SPANNED[name]
    return min(int(value), most) or (most if name == "rowspan" else 1)


class TreeBuilder(HTMLParser):
    """Builds the element tree; ``children`` hold strings and nodes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.counts = {"html": 1}

    def _close_through(self, tags: set[str], scope: set[str]) -> None:
        if not any(self.counts.get(t) for t in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                for node in self.open[depth:]:
                    self.counts[node.tag] -= 1
                del self.open[depth:]
                return
            if tag in scope:
                return

    def _add(self, child: Node | str, tag: str = "") -> None:
        parent = self.open[-1]
        if parent.tag in TABLE_FRAME and tag not in TABLE_PARTS and (tag or child.strip()):
            depth = max(i for i, node in enumerate(self.open) if node.tag in ("table", "html"))
            if depth:
                self.open[depth - 1].children.insert(-1, child)
                return
        parent.children.append(child)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_PARTS and self.open[-1].tag == "head":
            self._close_through({"head"}, set())
        if tag in BLOCK:
            self._close_through({"p"}, PARAGRAPH_SCOPE)
        if tag in IMPLIED_ENDS:
            self._close_through(*IMPLIED_ENDS[tag])
        if tag in ("td", "th") and self.open[-1].tag in TABLE_FRAME - {"tr"}:
            self.handle_starttag("tr", [])
        hidden, start = tag in HIDDEN, 1
        for name, value in attrs:
            if name == "hidden" or name == "style" and value and INVISIBLE_STYLE.search(value):
                hidden = True
            elif name == "start" and tag == "ol" and value and re.fullmatch(r"\s*-?\d{1,9}\s*", value):
                start = int(value)
        names = frozenset(name for name, _ in attrs)
        hidden |= tag == "dialog" and "open" not in names
        node = Node(tag, hidden, start, names if tag in ("select", "option") else frozenset())
        if tag in ("td", "th"):
            node.columns, node.rows = _span(attrs, "colspan"), _span(attrs, "rowspan")
        if tag in ("text", "option"):
            node.children.append(" ")
        self._add(node, tag)
        if tag not in VOID:
            self.open.append(node)
            self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCK:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "br":
            self._add(Node("br"), "br")
        elif tag != "html":
            scope = set() if tag in ("table", "body") else {"table"} if tag in ("td", "th", "tr") else {"td", "th", "table"}
            self._close_through({tag}, scope)

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self._close_through({"head"}, set())
        self._add(data)


class Page:
    """Lines written so far; blank lines between blocks collapse to one."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.indent, self.marker, self.gap, self.space = 0, "", False, False

    def write(self, text: str) -> None:
        words = BLANKS.sub(" ", text.replace("\xa0", " "))
        if words[:1] == " ":
            self.space = True
        body = words.strip(" ")
        if body:
            self.parts.append((" " if self.space and self.parts else "") + body)
            self.space = words[-1] == " "

    def end_line(self, keep_empty: bool = False) -> None:
        if self.parts or self.marker and keep_empty:
            self.write_line("".join(self.parts))
        elif keep_empty and self.lines and not self.gap:
            self.lines.append("")
        self.parts, self.space = [], False

    def write_line(self, line: str) -> None:
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        room = " " * max(0, self.indent - len(self.marker))
        self.lines.append(room + self.marker + line)
        self.gap, self.marker = False, ""


def _rows(table: Node) -> list[list[tuple[int, Node]]]:
    """Cells of each row with their columns, through row groups; hidden rows and cells are gone.

    A cell over several columns moves the later ones on, and one over several
    rows keeps its columns taken below, up to the end of its row group.
    """
    rows, taken, todo = [], {}, [table]
    while todo:
        node = todo.pop()
        if isinstance(node, str) or node.hidden:
            continue
        if node.tag == "tr":
            row, column = [], 0
            below = {k: left - 1 for k, left in taken.items() if left > 1}
            for cell in node.children:
                if isinstance(cell, Node) and cell.tag in ("td", "th") and not cell.hidden:
                    while column in taken:
                        column += 1
                    row.append((column, cell))
                    if cell.rows > 1:
                        below.update(dict.fromkeys(range(column, column + cell.columns), cell.rows - 1))
                    column += cell.columns
            rows.append(row)
            taken = below
        elif node is table or node.tag in ("tbody", "thead", "tfoot"):
            taken = {}
            todo.extend(reversed(node.children))
    return rows


def _write_table(page: Page, table: Node, depth: int) -> None:
    """Cells start where their column does; a cell of several lines makes a row of several lines.

    A cell wider than WIDEST_COLUMN doesn't widen its column, and columns that
    would start after WIDEST_TABLE characters aren't aligned, so the text stays
    in proportion to the page.  Such cells keep their whole text and move the
    rest of their line.
    """
    rows = [[(column, cell.columns, render(cell, depth + 1).split("\n")) for column, cell in row] for row in _rows(table)]
    widths: dict[int, int] = {}
    for row in rows:
        for column, columns, lines in row:
            width = max(map(len, lines))
            if columns == 1 and width <= WIDEST_COLUMN:
                widths[column] = max(widths.get(column, 0), width)
            else:
                widths.setdefault(column, 0)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column] = min(at, WIDEST_TABLE)
        at += widths[column] + 2
    for row in rows:
        for i in range(max((len(lines) for _, _, lines in row), default=0)):
            parts, length = [], 0
            for column, _, lines in row:
                if i < len(lines) and lines[i]:
                    room = max(starts[column] - length, 2 if length else 0)
                    parts.append(" " * room + lines[i])
                    length += len(parts[-1])
            if parts:
                page.write_line("".join(parts).rstrip())


def render(root: Node, depth: int = 0) -> str:
    """Text of a tree; deeper tables than MAX_NESTED_TABLES are written as plain blocks."""
    page, lists = Page(), []
    todo: list = [(root, False)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            page.write(node)
            continue
        if node.hidden:
            continue
        tag = node.tag
        if leaving:
            page.end_line()
            if tag in ("ul", "ol"):
                lists.pop()
                page.indent -= 4
            elif tag in ("blockquote", "dd"):
                page.indent -= 4
            page.marker = "" if tag == "li" else page.marker
            page.gap |= tag in SPACED and not (tag in ("ul", "ol") and lists)
            continue
        if tag == "br":
            page.end_line(keep_empty=True)
            continue
        if tag in BLOCK:
            page.end_line()
            page.gap |= tag in SPACED and not (tag in ("ul", "ol") and lists)
            todo.append((node, True))
        if tag == "pre":
            text = _plain(node).strip("\n")
            for line in text.split("\n") if text else []:
                page.write_line(line.rstrip())
            continue
        if tag == "table" and depth < MAX_NESTED_TABLES:
            for child in node.children:
                if isinstance(child, Node) and child.tag == "caption" and not child.hidden:
                    page.write(render(child, depth + 1))
                    page.end_line()
            _write_table(page, node, depth)
            continue
        if tag in ("ul", "ol"):
            lists.append(node.start if tag == "ol" else None)
            page.indent += 4
        elif tag in ("blockquote", "dd"):
            page.indent += 4
        elif tag == "li":
            page.marker = "- "
            if lists and lists[-1] is not None:
                page.marker = f"{lists[-1]}. "
                lists[-1] += 1
        todo.extend((child, False) for child in reversed(node.shown()))
    page.end_line()
    return "\n".join(page.lines)


def _plain(node: Node) -> str:
    """Text as it stands, for preformatted blocks."""
    parts, todo = [], [node]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag == "br":
            parts.append("\n")
        elif not node.hidden:
            todo.extend(reversed(node.shown()))
    return "".join(parts)


def page_text(html: str | None) -> str | None:
    """Visible text of one page; null stays null and an empty page has an empty text."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return render(builder.root)


def visible_text(html: str = "html") -> Column:
    """Visible text of each whole page."""
    return F.arrow_udf(lambda pages: pa.array([page_text(p.as_py()) for p in pages], pa.string()), "string")(html)
