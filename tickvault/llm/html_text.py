"""Visible text of HTML pages, laid out as a browser would show it.

The markup is first built into a tree, with the end tags and rows that HTML lets
authors leave out.  The tree is then rendered: what styles and attributes hide is
skipped, blocks start on lines of their own, headings, paragraphs, lists and tables
are set apart by an empty line, list items are marked and indented, and the cells
of a table are aligned in columns.  Both steps keep their own stacks, so nesting
may be of any depth.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that are set apart by an empty line, and those that only start a new line.
APART = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
BLOCKS = APART | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup hr html legend li main nav optgroup option search section summary".split()
)
HIDDEN = frozenset(
    "audio canvas datalist head iframe noembed noframes noscript object script style template title video".split()
)
HIDING_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
#: Unlike the above, this is handed down and can be taken back further in.
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: What a page can end in the middle of; nothing from there on is shown.
UNFINISHED = re.compile("<[a-z/!?]", re.I)
#: An element that starts ends the open ones beside it, up to the element that encloses them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th", "caption"}, {"table", "tr"}),
    "th": ({"td", "th", "caption"}, {"table", "tr"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
#: What can stand in a head; anything else that starts there ends it.
IN_HEAD = frozenset(
    "base basefont bgsound head html link meta noframes noscript script style template title".split()
)
#: Formulas and drawings have elements of their own, which a slash at the end of the start tag closes.
FOREIGN = frozenset({"math", "svg"})
#: Their elements that hold HTML again, those that are never shown, and those of a drawing that start a new line.
HOLD_HTML = frozenset("annotation-xml desc foreignobject mi mn mo ms mtext title".split())
UNSEEN = frozenset("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
LABELS = frozenset({"foreignobject", "text"})
#: HTML elements that end a formula or drawing left open.
LEAVE_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
#: End tags don't reach beyond these.
WALLS = frozenset({"td", "th", "caption", "table"})
#: Lists, quotes and tables within this many others are no longer indented or aligned,
#: and wider cells don't widen their column: both would make a page's text far longer than the page.
DEEPEST, WIDEST = 24, 60
SPACE = " \t\n\r\f"


class Node:
    """An element; children are nodes and strings.

    ``within`` tells what it stands in and ``holds`` what stands in it: HTML (empty),
    a formula (``math``), a drawing (``svg``) or a drawing's label (``text``).
    """

    __slots__ = ("attrs", "children", "holds", "tag", "within")

    def __init__(self, tag: str, attrs: dict[str, str | None], within: str = ""):
        self.tag, self.attrs, self.children, self.within = tag, attrs, [], within
        self.holds = within
        if tag in FOREIGN or within == "svg" and tag == "text":
            self.holds = tag
        elif tag in HOLD_HTML:
            self.holds = ""

    def block(self) -> bool:
        return self.tag in LABELS if self.within else self.tag in BLOCKS

    def hidden(self) -> bool:
        closed = self.tag == "dialog" and "open" not in self.attrs
        unseen = self.tag in HIDDEN or self.within and self.tag in UNSEEN
        return unseen or "hidden" in self.attrs or closed or bool(HIDING_STYLE.search(self.attrs.get("style") or ""))

    def visible(self, around: bool) -> bool:
        """Whether text right inside is visible, given whether it is ``around`` the element."""
        own = VISIBILITY.search(self.attrs.get("style") or "")
        return own[1].lower() == "visible" if own else around

    def shown(self) -> list:
        """The children; of closed details only the first summary."""
        if self.tag != "details" or self.within or "open" in self.attrs:
            return self.children
        return [c for c in self.children if isinstance(c, Node) and c.tag == "summary"][:1]


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, with implied tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", {})
        self.stack, self.open = [self.root], Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pass over ``<![...>`` as a comment, whatever it holds."""
        return self.parse_bogus_comment(i, 0)

    def push(self, tag: str, attrs: dict[str, str | None]) -> None:
        node = Node(tag, attrs, self.stack[-1].holds)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)
            self.open[tag] += 1

    def pop_to(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        """End the outermost open element of ``tags`` that no element of ``within`` encloses."""
        if not any(self.open[t] for t in tags):
            return
        found = None
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                found = i
            if tag in within:
                break
        if found:
            for node in self.stack[found:]:
                self.open[node.tag] -= 1
            del self.stack[found:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in LEAVE_FOREIGN:
            while self.stack[-1].holds:
                self.open[self.stack.pop().tag] -= 1
        if self.stack[-1].holds:
            self.push(tag, dict(attrs))
            return
        if tag in BLOCKS and self.open["p"]:
            self.pop_to({"p"}, WALLS)
        if tag in ENDS:
            self.pop_to(*ENDS[tag])
        if tag in ("td", "th") and self.stack[-1].tag in ("table", "tbody", "thead", "tfoot"):
            self.push("tr", {})
        self.push(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.stack[-1].tag == tag and (tag in FOREIGN or self.stack[-1].within):
            self.open[self.stack.pop().tag] -= 1

    def end_head(self) -> None:
        """End a head whose end tag was left out."""
        while self.stack[-1].tag == "head":
            self.open[self.stack.pop().tag] -= 1

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for node in self.stack[i:]:
                    self.open[node.tag] -= 1
                del self.stack[i:]
                return
            if self.stack[i].tag in WALLS and tag not in WALLS and tag not in ("tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def handle_data(self, data: str) -> None:
        if data.strip(SPACE):
            self.end_head()
        if self.stack[-1].holds != "svg":  # a drawing shows only its labels
            self.stack[-1].children.append(data)


class Flow:
    """Lines of text under way."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.space = self.apart = False

    def write(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *rest = text.split("\n")
            self.inline.append(first)
            for line in rest:
                self.end_line(keep=True)
                self.inline.append(line)
            return
        words = [w for w in re.split("[ \t\n\r\f]+", text) if w]
        if not words:
            self.space = self.space or bool(text)
            return
        if self.inline and (self.space or text[0] in SPACE):
            self.inline.append(" ")
        self.inline.append(" ".join(words))
        self.space = text[-1] in SPACE

    def end_line(self, keep: bool = False) -> None:
        line = "".join(self.inline).rstrip(SPACE)
        if line or keep:
            self.add([line])
        self.inline, self.space = [], False

    def add(self, lines: list[str]) -> None:
        if self.apart and self.lines and self.lines[-1]:
            self.lines.append("")
        self.apart = False
        self.lines += lines

    def block(self, apart: bool) -> None:
        self.end_line()
        self.apart = self.apart or apart

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


class Table:
    """Rows of cells, each a list of lines; cells that reach down keep their columns free below."""

    def __init__(self):
        self.rows: list[list[list[str]]] = []
        self.taken: dict[int, int] = {}

    def new_row(self) -> None:
        done = len(self.rows[-1]) if self.rows else 0
        self.taken = {c: n - (c >= done and bool(self.rows)) for c, n in self.taken.items() if n > (c >= done)}
        self.rows.append([])

    def add(self, lines: list[str], attrs: dict[str, str | None]) -> None:
        row = self.rows[-1]
        while self.taken.get(len(row)):
            self.taken[len(row)] -= 1
            row.append([])
        number = lambda name: int(found) if re.fullmatch("[0-9]{1,5}", found := attrs.get(name) or "") else 1
        wide, high = min(max(1, number("colspan")), 99), number("rowspan") or 65534
        for column in range(len(row), len(row) + wide):
            if high > 1:
                self.taken[column] = high - 1
        row += [lines, *([[]] * (wide - 1))]


def table_lines(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells, each a list of lines, as lines with aligned columns."""
    widths: Counter = Counter()
    for row in rows:
        for column, cell in enumerate(row):
            widths[column] = min(WIDEST, max([widths[column], *map(len, cell)]))
    lines = []
    for row in rows:
        for parts in zip_longest(*row, fillvalue=""):
            lines.append("  ".join(part.ljust(widths[i]) for i, part in enumerate(parts)).rstrip())
    return lines


def render(root: Node) -> str:
    """The visible text below ``root``."""
    flows, tables, counters = [Flow()], [], []
    pre = 0
    stack: list[tuple[Node | str, str | None, bool]] = [(root, None, True)]
    while stack:
        node, leaving, visible = stack.pop()
        if isinstance(node, str):
            if visible:
                flows[-1].write(node, pre > 0)
            continue
        tag, flow = node.tag, flows[-1]
        if leaving is None:
            if node.hidden():
                continue
            leaving = "block" if node.block() else "inline"
            if tag == "br":
                flow.end_line(keep=True)
            if node.block():
                nested = tag in ("ul", "ol", "menu") and counters
                flow.block(tag in APART and not nested)
            if tag in ("ul", "ol", "menu"):
                start = node.attrs.get("start") or "1"
                counters.append(int(start) if tag == "ol" and re.fullmatch(r"-?[0-9]{1,9}", start) else 1 if tag == "ol" else None)
            elif tag == "pre":
                pre += 1
            elif tag == "table" and len(flows) < DEEPEST:
                tables.append(Table())
                leaving = "table"
            elif tag == "tr" and tables:
                tables[-1].new_row()
            if len(flows) < DEEPEST and (tag in ("li", "blockquote", "dd") or tag in ("td", "th") and tables and tables[-1].rows):
                flows.append(Flow())
                leaving = "flow"
            visible = node.visible(visible)
            stack.append((node, leaving, visible))
            stack.extend((child, None, visible) for child in reversed(node.shown()))
            continue
        if leaving == "flow":
            lines = flows.pop().finish()
            flow = flows[-1]
            if tag in ("td", "th"):
                tables[-1].add(lines, node.attrs)
                continue
            mark = "  "
            if tag == "li":
                mark = "- "
                if counters and counters[-1] is not None:
                    mark = f"{counters[-1]}. "
                    counters[-1] += 1
            indent = " " * len(mark)
            if lines:
                first = mark if tag == "li" else indent
                flow.add([(first if i == 0 else indent if line else "") + line for i, line in enumerate(lines)])
        elif leaving == "table":
            flow.end_line()
            if lines := table_lines(tables.pop().rows):
                flow.add(lines)
        elif tag in ("td", "th"):
            flow.write(" ", False)
        if tag in ("ul", "ol", "menu"):
            counters.pop()
        elif tag == "pre":
            pre -= 1
        if node.block():
            flow.block(tag in APART and not (tag in ("ul", "ol", "menu") and counters))
    return "\n".join(flows[0].finish())


def page_text(html: str | None) -> str | None:
    """The page's visible text; null for null, empty for a page that shows none."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    if not UNFINISHED.match(builder.rawdata):
        builder.close()
    return render(builder.root)


def visible_text(html: Column) -> Column:
    """``page_text`` of a string column."""

    @F.pandas_udf("string")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([page_text(p) for p in pages], dtype=object)

    return of_batch(html)
