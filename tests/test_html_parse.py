"""The page parser on hand-written, partly malformed HTML (made up for the
tests)."""

from eodlens.sources.html_parse import drop_empty, table_grid, titled_table_rows


def test_unclosed_cells_and_rows():
    html = "<table><tr><td>a<td>b<tr><td>c<td>d</table>"
    assert table_grid(html, 0) == [["a", "b"], ["c", "d"]]


def test_nested_tables_count_in_document_order_and_stay_out_of_the_outer_grid():
    html = ("<table><tr><td>x<table><tr><td>inner</td></tr></table></td><td>y</td></tr></table>"
            "<table><tr><td>z</td></tr></table>")
    assert table_grid(html, 0) == [["xinner", "y"]]
    assert table_grid(html, 1) == [["inner"]]
    assert table_grid(html, 2) == [["z"]]
    assert table_grid(html, 3) is None


def test_entities_comments_breaks_and_stray_end_tags():
    html = ("<table><tr><th>h</th></tr><tr><td> A&amp;B&nbsp;</td><td>1<br>2</td>"
            "<!-- note --><td></span>  </td></tr></table>")
    assert table_grid(html, 0) == [["A&B", "12", None]]


def test_header_rows_spans_and_padding():
    html = ("<table><thead><tr><td>head</td></tr></thead><tbody>"
            "<tr><td rowspan='2'>p</td><td colspan='2'>q</td></tr>"
            "<tr><td>r</td></tr><tr><td>s</td></tr></tbody></table>")
    assert table_grid(html, 0) == [["p", "q", "q"], ["p", "r", None], ["s", None, None]]


def test_bad_span_values_fall_back_to_one():
    html = "<table><tr><td colspan='x'>a</td><td rowspan='-3'>b</td></tr><tr><td>c</td></tr></table>"
    assert table_grid(html, 0) == [["a", "b"], ["c", None]]


def test_drop_empty_rows_then_columns():
    assert drop_empty([[None, "a", None], [None, None, None], [None, "b", "c"]]) == [["a", None], ["b", "c"]]
    assert drop_empty([]) == []


def test_titled_rows_and_element_records():
    html = ('<table title="other"><tr><td>no</td></tr></table>'
            '<table title="t"><thead><tr><th>h</th></tr></thead><tbody>'
            '<tr><td class="k"><a href="/x">2024/1/5</a></td><td data-table="v">1.5</td></tr>'
            '</tbody></table><table title="t"><tr><td>second</td></tr></table>')
    rows = titled_table_rows(html, "t")
    assert len(rows) == 1
    tags = [(e["tag"], e["parent"], e["cell"]) for e in rows[0]]
    assert tags == [("td", -1, 0), ("a", 0, 0), ("td", -1, 2)]
    assert rows[0][1]["attrs"] == [{"name": "href", "value": "/x"}]
    assert titled_table_rows(html, "missing") is None
    assert titled_table_rows(None, "t") is None


from hypothesis import given, settings, strategies as st

cells = st.tuples(st.integers(1, 3), st.integers(1, 3), st.sampled_from(["a", "b", "c", "", " d "]))


def occupancy_grid(rows):
    """Independent span expansion: place each cell at the first free slot of
    its row in a dict of occupied positions; where spans overlap, the slot
    keeps the cell placed first."""
    taken = {}
    for r, row in enumerate(rows):
        c = 0
        for colspan, rowspan, text in row:
            while (r, c) in taken:
                c += 1
            value = text.strip() or None
            for dr in range(rowspan):
                for dc in range(colspan):
                    taken.setdefault((r + dr, c + dc), value)
            c += colspan
    height = len(rows)
    width = max((c + 1 for (r, c) in taken if r < height), default=0)
    return [[taken.get((r, c)) for c in range(width)] for r in range(height)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(cells, min_size=1, max_size=4), min_size=1, max_size=5))
def test_span_expansion_matches_an_occupancy_grid(rows):
    # Made-up tables with random spans and blank cells.
    html = "<table>" + "".join(
        "<tr>" + "".join(f'<td colspan="{cs}" rowspan="{rs}">{t}</td>' for cs, rs, t in row) + "</tr>"
        for row in rows) + "</table>"
    assert table_grid(html, 0) == occupancy_grid(rows)
