"""HTML page sources: table grids and titled-table rows as Spark columns.

Parsing runs in ``mapInPandas`` (Arrow batches, one Python worker per task)
because Spark has no HTML reader; only ids and the page text cross to
Python, and only the extracted rows come back. Everything after extraction
(cell selection, number parsing, filtering, labelling) is JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from eodlens.sources import html_parse

# Ship the parser with each task by value, so executors need no installed
# copy of this package.
cloudpickle.register_pickle_by_value(html_parse)

GRID_TYPE = "array<array<string>>"
ELEMENT_TYPE = ("array<struct<tag:string,attrs:array<struct<name:string,value:string>>,"
                "text:string,parent:int,cell:int>>")


def _id_schema(df: DataFrame, ids: Sequence[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in ids)


PAGES_PER_TASK = 100  # about a second of parsing


def spread_pages(pages: DataFrame, by: str) -> DataFrame:
    """Deal pages to tasks of about PAGES_PER_TASK pages.

    Parsing costs far more per byte than reading, so a few large files must
    not become a few long parse tasks. Counting reads no page, and an explicit
    number of partitions keeps adaptive execution from merging the parse back
    into one task.
    """
    return pages.repartition(pages.count() // PAGES_PER_TASK + 1, by)


def html_table_grid(pages: DataFrame, html_col: str, ids: Sequence[str], index: int = 2,
                    keep_missing: bool = False, drop_empty: bool = False,
                    spread: bool = True) -> DataFrame:
    """The ``index``-th table of every page as ``grid ARRAY<ARRAY<STRING>>``.

    Tables count in document order from 0; header rows (``<thead>``, or
    leading all-``<th>`` rows) are left out; spans repeat their text; blank
    cells are NULL; short rows are padded. Pages without that table give no
    row, or a NULL grid with ``keep_missing``. With ``drop_empty``, all-NULL
    rows and then all-NULL columns are removed in the same pass.
    Pass ``spread=False`` when the pages are already partitioned for the
    parse by the caller.
    """
    ids = list(ids)
    schema = f"{_id_schema(pages, ids)}, table_index int, grid {GRID_TYPE}"

    grid_of = html_parse.table_grid
    clean = html_parse.drop_empty if drop_empty else (lambda g: g)

    def extract(batches):
        for pdf in batches:
            grids = [clean(grid_of(h, index)) for h in pdf[html_col]]
            out = pdf[ids].copy()
            out["table_index"] = index
            out["grid"] = grids
            if not keep_missing:
                out = out[[g is not None for g in grids]]
            yield out

    source = pages.select(*ids, html_col)
    if spread:
        source = spread_pages(source, ids[0])
    return source.mapInPandas(extract, schema)


def html_table_rows(pages: DataFrame, html_col: str, ids: Sequence[str], title: str) -> DataFrame:
    """Body rows of the first table titled ``title`` on every page.

    One output row per table row: the ids, ``row_pos`` (0-based, page
    order) and ``elements``, the row's descendant elements in document order
    with tag, attributes, text, parent index and enclosing-cell index.
    """
    ids = list(ids)
    schema = f"{_id_schema(pages, ids)}, row_pos int, elements {ELEMENT_TYPE}"

    rows_of = html_parse.titled_table_rows
    frame = pd.DataFrame

    def extract(batches):
        for pdf in batches:
            records = {c: [] for c in ids}
            records["row_pos"] = []
            records["elements"] = []
            for i, h in enumerate(pdf[html_col]):
                rows = rows_of(h, title) or []
                for pos, elements in enumerate(rows):
                    for c in ids:
                        records[c].append(pdf[c].iat[i])
                    records["row_pos"].append(pos)
                    records["elements"].append(elements)
            yield frame(records, columns=ids + ["row_pos", "elements"])

    return spread_pages(pages.select(*ids, html_col), ids[0]).mapInPandas(extract, schema)


# ----------------------------------------------------- element selectors

def attr_value(element: Column, name: str) -> Column:
    """The value of one attribute of an element record, NULL if absent."""
    hits = F.filter(element["attrs"], lambda a: a["name"] == F.lit(name))
    return F.get(hits, 0)["value"]


def has_classes(element: Column, classes: Sequence[str]) -> Column:
    """True when the element's class attribute holds every given class."""
    tokens = F.split(F.trim(F.coalesce(attr_value(element, "class"), F.lit(""))), r"\s+")
    cond = F.lit(True)
    for c in classes:
        cond = cond & F.array_contains(tokens, F.lit(c))
    return cond


def nth_element(elements, predicate, n: int = 0) -> Column:
    """The n-th element (0-based) of a row satisfying ``predicate``."""
    elements = F.col(elements) if isinstance(elements, str) else elements
    return F.get(F.filter(elements, predicate), n)


def with_indexes(elements) -> Column:
    """Elements with their own list position added as ``_index``."""
    elements = F.col(elements) if isinstance(elements, str) else elements
    return F.transform(elements, lambda e, i: e.withField("_index", i))


__all__ = ["html_table_grid", "html_table_rows", "spread_pages", "attr_value", "has_classes", "nth_element",
           "with_indexes"]
