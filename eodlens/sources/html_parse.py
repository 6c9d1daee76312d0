"""A small, tolerant HTML tree builder on the standard library's parser.

Used inside ``mapInPandas`` tasks: each landed page is parsed on an
executor, and only compact results (element lists of table rows, or a
table's cell grid) return to the JVM. Pages are parsed one at a time, so
memory per task is bounded by the largest single page.

Tolerance rules (the feeds are hand-written HTML): void elements never take
children; an unclosed ``<td>``/``<th>`` is closed by the next cell or row,
an unclosed ``<tr>`` by the next row or section, and an end tag without a
matching open element is ignored.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input",
                       "link", "meta", "param", "source", "track", "wbr"])
_CELL_TAGS = ("td", "th")
_SECTION_TAGS = ("thead", "tbody", "tfoot")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]], parent: "Node | None"):
        self.tag = tag
        self.attrs = [(k, v if v is not None else "") for k, v in attrs]
        self.children: list = []
        self.parent = parent

    def attr(self, name: str) -> str | None:
        for k, v in self.attrs:
            if k == name:
                return v
        return None

    def elements(self):
        """Descendant elements in document order (pre-order)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


def _text_of(node) -> str:
    if isinstance(node, str):
        return node
    parts: list[str] = []
    stack = [node]
    while stack:
        cur = stack.pop()
        if isinstance(cur, str):
            parts.append(cur)
        else:
            stack.extend(reversed(cur.children))
    return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", [], None)
        self.stack = [self.root]

    def _close_until(self, stop_tags, within=("table",)):
        """Pop open elements until the top is one of ``stop_tags``, never
        crossing an element in ``within``."""
        i = len(self.stack) - 1
        while i > 0 and self.stack[i].tag not in stop_tags:
            if self.stack[i].tag in within:
                return
            i -= 1
        if i > 0:
            del self.stack[i + 1:]

    def _has_open(self, tag, within=("table",)) -> bool:
        for node in reversed(self.stack[1:]):
            if node.tag == tag:
                return True
            if node.tag in within:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        if tag in _CELL_TAGS:
            if self._has_open("tr"):
                self._close_until(("tr",))
        elif tag == "tr":
            if self._has_open("tr"):
                self._close_until(("table",) + _SECTION_TAGS)
        elif tag in _SECTION_TAGS:
            if self._has_open("table", within=()):
                self._close_until(("table",))
        node = Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag == "table" and tag != "table":
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def _tables(doc: Node):
    return [n for n in doc.elements() if n.tag == "table"]


def _table_rows(table: Node):
    """(row, section) pairs of a table's own rows, nested tables excluded."""
    out = []
    for child in table.children:
        if isinstance(child, str):
            continue
        if child.tag == "tr":
            out.append((child, None))
        elif child.tag in _SECTION_TAGS:
            for sub in child.children:
                if not isinstance(sub, str) and sub.tag == "tr":
                    out.append((sub, child.tag))
    return out


def _cells(row: Node):
    return [c for c in row.children if not isinstance(c, str) and c.tag in _CELL_TAGS]


def clean_text(text: str) -> str | None:
    """Cell text trimmed of outer white space; empty text is None."""
    t = text.strip()
    return t if t else None


def body_rows(table: Node):
    """A table's body rows: rows inside ``<thead>`` are left out, or, when
    there is no ``<thead>``, the leading rows made only of ``<th>`` cells."""
    rows = _table_rows(table)
    if any(section == "thead" for _, section in rows):
        return [r for r, section in rows if section != "thead"]
    body = []
    leading = True
    for r, _ in rows:
        cells = _cells(r)
        if leading and cells and all(c.tag == "th" for c in cells):
            continue
        leading = False
        body.append(r)
    return body


def table_grid(html: str | None, index: int):
    """The ``index``-th table (0-based, document order) as a rectangular
    grid of cell texts, or None when the page has no such table.

    Spans repeat their text into every covered cell; blank cells are None;
    short rows are padded with None to the widest row. Where malformed
    spans overlap, the cell placed first keeps the slot.
    """
    tables = _tables(parse_html(html))
    if index < 0 or index >= len(tables):
        return None
    grid: list[list] = []
    pending: dict[tuple[int, int], str | None] = {}
    rows = body_rows(tables[index])
    for r, row in enumerate(rows):
        out: dict[int, str | None] = {}
        col = 0
        for cell in _cells(row):
            while (r, col) in pending:
                out[col] = pending.pop((r, col))
                col += 1
            text = clean_text(_text_of(cell))
            colspan = _span(cell.attr("colspan"))
            rowspan = min(_span(cell.attr("rowspan")), len(rows) - r)
            for dc in range(colspan):
                out[col + dc] = text
                for dr in range(1, rowspan):
                    pending.setdefault((r + dr, col + dc), text)
            col += colspan
        for key in [k for k in pending if k[0] == r]:
            out[key[1]] = pending.pop(key)
        width = max(out) + 1 if out else 0
        grid.append([out.get(i) for i in range(width)])
    # Row spans reaching past the last row leave no extra rows.
    width = max((len(row) for row in grid), default=0)
    return [row + [None] * (width - len(row)) for row in grid]


def _span(value: str | None) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return max(1, n)


def titled_table_rows(html: str | None, title: str):
    """Body rows of the first table whose ``title`` attribute equals
    ``title``, each as a list of element records in document order:
    ``(tag, attrs, text, parent, cell)`` where ``parent`` is the index of
    the parent element in the same list (-1 for the row's own cells) and
    ``cell`` the index of the enclosing ``<td>``/``<th>`` (its own index for
    a cell, -1 outside any cell). Returns None when there is no such table.
    """
    doc = parse_html(html)
    table = next((t for t in _tables(doc) if t.attr("title") == title), None)
    if table is None:
        return None
    rows = []
    for row in body_rows(table):
        records = []
        index_of: dict[int, int] = {}
        for node in row.elements():
            parent = index_of.get(id(node.parent), -1)
            if node.tag in _CELL_TAGS:
                cell = len(records)
            elif parent >= 0:
                cell = records[parent]["cell"]
            else:
                cell = -1
            index_of[id(node)] = len(records)
            records.append({
                "tag": node.tag,
                "attrs": [{"name": k, "value": v} for k, v in node.attrs],
                "text": _text_of(node),
                "parent": parent,
                "cell": cell,
            })
        rows.append(records)
    return rows


def drop_empty(grid):
    """A grid without all-None rows, then without all-None columns."""
    if grid is None:
        return None
    rows = [r for r in grid if any(c is not None for c in r)]
    width = max((len(r) for r in rows), default=0)
    keep = [i for i in range(width) if any(i < len(r) and r[i] is not None for r in rows)]
    return [[r[i] if i < len(r) else None for i in keep] for r in rows]
