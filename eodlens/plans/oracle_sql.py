"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<name>.sql`` file computes one report from the landed tables,
registered as views under their own names. A first line ``-- uses: a, b``
names the typed tables it reads; their own ``.sql`` definitions are inlined
as CTEs. ``{round:col}`` expands to the 100-million rounding expression.
These are test oracles, kept independent of the Spark code on purpose.
"""

from __future__ import annotations

import re
from importlib import resources

_TYPED_TABLES = ("security_flows", "investor_totals", "market_daily", "quotes", "quotes_on_time")


def _read(name: str) -> str:
    return resources.files("eodlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def query_sql(name: str) -> str:
    """The complete DuckDB SQL of one report."""
    text = _read(name)
    uses: list[str] = []
    first = text.splitlines()[0] if text else ""
    m = re.match(r"--\s*uses:\s*(.*)", first)
    if m:
        uses = [u.strip() for u in m.group(1).split(",") if u.strip()]
    body = _strip_comments(text)
    rounding = _strip_comments(_read("rounding"))
    body = re.sub(r"\{round:(\w+)\}", lambda mm: "(" + rounding.replace("{n}", mm.group(1)) + ")", body)
    if not uses:
        return body
    ctes = ",\n".join(f"{u} AS (\n{_strip_comments(_read(u))}\n)" for u in uses)
    if re.match(r"(?i)^WITH\s", body):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    names = []
    for entry in resources.files("eodlens.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql"):
            stem = entry.name[:-4]
            if stem not in _TYPED_TABLES and stem != "rounding":
                names.append(stem)
    return sorted(names)


def all_queries() -> dict[str, str]:
    return {name: query_sql(name) for name in available()}
