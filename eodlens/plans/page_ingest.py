"""Ingest jobs for the HTML feeds: futures positions and bank cash rates.

Python touches each page once, to turn its HTML into a grid or element
lists (:mod:`eodlens.sources.html`); selection, typing, filtering,
labelling and deduplication are Spark expressions and windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eodlens.functions.dates import slash_date
from eodlens.functions.numbers import decimal_or_null, lenient_long
from eodlens.functions.text import remove_ws
from eodlens.operators.cleaning import keep_latest, require_element
from eodlens.plans.envelope_ingest import Ingested
from eodlens.sources.html import (
    attr_value,
    has_classes,
    html_table_grid,
    html_table_rows,
    nth_element,
    spread_pages,
    with_indexes,
)

# Futures positions table: position of the table on the page, number of
# heading rows, expected width, and column names (seq, product, investor,
# then {traded, open interest} x {long, short, net} x {lots, value}).
FUTURES_TABLE_INDEX = 2
FUTURES_HEADING_ROWS = 5
FUTURES_COLUMNS = [
    "seq", "product", "investor",
    "traded_long_lots", "traded_long_value", "traded_short_lots", "traded_short_value",
    "traded_net_lots", "traded_net_value",
    "oi_long_lots", "oi_long_value", "oi_short_lots", "oi_short_value",
    "net_oi_lots", "net_oi_value",
]
# Rows that are not positions: futures total (期貨合計), futures subtotal
# (期貨小計) and a repeated heading whose first cell is "序 號" (with a space).
FUTURES_NON_POSITION_ROWS = "期貨合計|期貨小計|序 號"
# Investor classes in the order the page lists them within each product.
INVESTOR_ORDER = ["dealer", "trust", "foreign"]
# The main stock-index future (TAIEX futures).
MAIN_INDEX_FUTURE = "臺股期貨"

# Bank rate pages: the board table title, its cash buy / cash sell /
# history-link cell markers, the history table title and the class of its
# cash-rate cells.
BOARD_TITLE = "牌告匯率"
BOARD_CASH_BUY = "本行現金買入"
BOARD_CASH_SELL = "本行現金賣出"
BOARD_HISTORY_LINK = "歷史匯率"
BOARD_LABEL_CLASSES = ["visible-phone", "print_hide"]
HISTORY_TITLE = "歷史本行營業時間牌告匯率"
HISTORY_CASH_CLASSES = ["rate-content-cash", "text-right", "print_table-cell"]


# ---------------------------------------------------------------- futures

def futures_grids(futures_pages: DataFrame, index: int = FUTURES_TABLE_INDEX,
                  keep_missing: bool = False) -> DataFrame:
    """The ``index``-th table of every page as a grid (every fetch)."""
    return html_table_grid(futures_pages, "html", ["page_id", "page_date"], index, keep_missing)


def parsed_futures_pages(futures_pages: DataFrame) -> DataFrame:
    """``page_id, page_date, grid`` of each date's latest page.

    The grid is the page's third table without all-empty rows and then
    all-empty columns, decided per page in the pass that parses it; NULL when
    the page has no such table.
    """
    # The job's only exchange, on page_date: it spreads pages for the parse
    # and holds every fetch of a date for the choice of page; the rest
    # happens inside each page's row.
    by_day = spread_pages(futures_pages, "page_date")
    chosen = keep_latest(by_day, ["page_date"], [F.col("fetched_at").desc(), F.col("page_id").desc()])
    return html_table_grid(chosen, "html", ["page_id", "page_date"], FUTURES_TABLE_INDEX,
                           keep_missing=True, drop_empty=True, spread=False)


def ingest_futures_pages(futures_pages: DataFrame) -> Ingested:
    """Landed futures pages -> ``futures_positions`` and quarantine."""
    return futures_grid_positions(parsed_futures_pages(futures_pages))


def futures_grid_positions(cleaned: DataFrame) -> Ingested:
    """Grids of :func:`parsed_futures_pages` -> ``futures_positions`` and quarantine.

    A grid must be 15 wide. After five heading rows and the total, subtotal and
    repeated heading rows, each product's rows are labelled dealer, trust,
    foreign by their order on the page; a product without exactly three rows
    is quarantined and left out.
    """
    width = F.coalesce(F.size(F.get(F.col("grid"), 0)), F.lit(0))
    cleaned = cleaned.withColumn(
        "_reason", F.when(F.col("grid").isNull(), F.lit("missing_table"))
                    .when(width != len(FUTURES_COLUMNS),
                          F.concat(F.lit("grid_width_"), width.cast("string"))))
    page_quarantine = cleaned.where(F.col("_reason").isNotNull()).select(
        "page_id", F.col("page_date").alias("trade_date"), F.lit(None).cast("string").alias("product"),
        F.col("_reason").alias("reason"))

    good = cleaned.where(F.col("_reason").isNull())
    # Everything below works inside each page's own grid with array
    # functions: the page is one row, so positions within a product need no
    # shuffle. Rows: drop the heading rows, name the cells, drop total,
    # subtotal and repeated heading rows, then number each product's rows.
    body = F.slice("grid", F.lit(FUTURES_HEADING_ROWS + 1), F.size("grid"))
    named = F.transform(body, lambda r, i: F.struct(
        (i + FUTURES_HEADING_ROWS).alias("grid_row"),
        *[F.get(r, j).alias(name) for j, name in enumerate(FUTURES_COLUMNS) if name != "investor"]))
    kept = F.filter(named, lambda x: ~F.coalesce(x["seq"].rlike(FUTURES_NON_POSITION_ROWS), F.lit(False)))
    labelled = F.transform(kept, lambda x, i: x.withField(
        "row_pos", F.size(F.filter(F.slice(kept, 1, i), lambda y: y["product"].eqNullSafe(x["product"]))))
        .withField("_n", F.size(F.filter(kept, lambda y: y["product"].eqNullSafe(x["product"])))))
    rows = good.select("page_id", "page_date", F.explode(labelled).alias("r")).select("page_id", "page_date", "r.*")
    product_quarantine = (rows.where(F.col("_n") != len(INVESTOR_ORDER))
                          .select("page_id", F.col("page_date").alias("trade_date"), "product",
                                  F.concat(F.lit("product_rows_"), F.col("_n").cast("string")).alias("reason"))
                          .distinct())
    labels = F.array(*[F.lit(x) for x in INVESTOR_ORDER])
    table = rows.where(F.col("_n") == len(INVESTOR_ORDER)).select(
        F.col("page_date").alias("trade_date"), "product",
        F.get(labels, F.col("row_pos")).alias("investor"), F.col("row_pos").cast("int").alias("row_pos"),
        lenient_long("net_oi_lots").alias("net_oi_lots"),
        lenient_long("net_oi_value").alias("net_oi_value"))
    return Ingested(table, page_quarantine.unionByName(product_quarantine))


def futures_positions(futures_pages: DataFrame) -> DataFrame:
    return ingest_futures_pages(futures_pages).table


# ------------------------------------------------------------------ rates

def rate_history_rows(rate_pages: DataFrame) -> DataFrame:
    """Rate rows of every history page, typed, with a parse status."""
    hist = rate_pages.where(F.col("kind") == "history")
    rows = html_table_rows(hist, "html", ["page_id", "currency", "fetched_at"], HISTORY_TITLE)
    rows = require_element(rows, "elements", "a")
    link = nth_element("elements", lambda e: e["tag"] == F.lit("a"))
    cash = F.filter("elements", lambda e: e["tag"].isin("td", "th")
                    & has_classes(e, HISTORY_CASH_CLASSES))
    typed = rows.select(
        "page_id", "currency", "fetched_at", "row_pos",
        slash_date(F.trim(link["text"])).alias("rate_date"),
        decimal_or_null(F.get(cash, 0)["text"]).alias("buy_rate"),
        decimal_or_null(F.get(cash, 1)["text"]).alias("sell_rate"))
    return typed.withColumn(
        "reason", F.when(F.col("rate_date").isNull(), F.lit("bad_date"))
                   .when(F.col("buy_rate").isNull() | F.col("sell_rate").isNull(), F.lit("bad_rate")))


def ingest_rate_history_pages(rate_pages: DataFrame) -> Ingested:
    """Landed rate-history pages -> ``fx_rates`` (one value per currency and
    date) and a quarantine of rate rows that fail to parse.

    History pages overlap, so a (currency, rate_date) seen on several pages
    keeps the page with the latest fetch (ties: larger page_id).
    """
    typed = rate_history_rows(rate_pages)
    good = typed.where(F.col("reason").isNull())
    table = keep_latest(good, ["currency", "rate_date"],
                        [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("row_pos").asc()])
    table = table.select("currency", "rate_date", "buy_rate", "sell_rate")
    quarantine = typed.where(F.col("reason").isNotNull()).select(
        "page_id", "row_pos", "currency", "reason")
    return Ingested(table, quarantine)


def fx_rates(rate_pages: DataFrame) -> DataFrame:
    return ingest_rate_history_pages(rate_pages).table


def fx_board(rate_pages: DataFrame) -> DataFrame:
    """Landed rate-board pages -> ``fx_board``: per page and row, the
    currency, cash buy and sell rates and the history link. Every fetch."""
    board = rate_pages.where(F.col("kind") == "board")
    rows = html_table_rows(board, "html", ["page_id", "fetched_at"], BOARD_TITLE)
    els = with_indexes("elements")
    label_div = nth_element(els, lambda e: (e["tag"] == F.lit("div"))
                            & has_classes(e, BOARD_LABEL_CLASSES))
    label = remove_ws(label_div["text"])

    def by_marker(marker):
        return nth_element(els, lambda e: attr_value(e, "data-table") == F.lit(marker))

    hist_cell = by_marker(BOARD_HISTORY_LINK)
    link = nth_element(els, lambda e: (e["tag"] == F.lit("a")) & (e["cell"] == hist_cell["_index"]))
    code = F.regexp_extract(label, r"[(（]\s*([A-Za-z]+)\s*[)）]", 1)
    return rows.select(
        "page_id", F.to_date("fetched_at").alias("board_date"), "row_pos",
        F.when(code != "", code).alias("currency"),
        label.alias("currency_label"),
        decimal_or_null(by_marker(BOARD_CASH_BUY)["text"]).alias("buy_rate"),
        decimal_or_null(by_marker(BOARD_CASH_SELL)["text"]).alias("sell_rate"),
        attr_value(link, "href").alias("history_link"))


def ingest_rate_board_pages(rate_pages: DataFrame) -> DataFrame:
    return fx_board(rate_pages)


def rate_table_rows(rate_pages: DataFrame, title: str | None = None) -> DataFrame:
    """Body rows of the first table titled ``title`` of every rate page, as
    element lists (tag, attributes, text). Without a title, those of the rate
    table that each kind of page has."""
    ids = ["page_id", "kind", "currency"]
    if title is not None:
        return html_table_rows(rate_pages, "html", ids, title)
    history = html_table_rows(rate_pages.where("kind = 'history'"), "html", ids, HISTORY_TITLE)
    return history.unionByName(html_table_rows(rate_pages.where("kind = 'board'"), "html", ids, BOARD_TITLE))
