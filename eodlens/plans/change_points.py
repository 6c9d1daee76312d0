"""When investors changed their behaviour: periods of steady buying or selling."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

SHORTEST_PERIOD = 20  # values
SAME = 1e-9           # costs that differ by less, relative to the uncut series, are equal


def best_cut(values: np.ndarray, shortest: int = SHORTEST_PERIOD) -> list[int]:
    """First places of the periods in the cheapest of all cuttings.

    A cutting costs the squared distances from the periods' means, and
    2 ln(n) v for each boundary, where v is half the mean squared difference of
    neighbours. The cheapest cutting of each beginning of the series is found
    from those of shorter beginnings. Equal costs go to fewer periods, then to
    earlier boundaries.
    """
    n = len(values)
    if n < 2 * shortest or (values == values[0]).all():
        return [0]
    x = values.astype(float) - values.mean()
    penalty = math.log(n) * np.mean(np.diff(x) ** 2)
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (x, x * x))
    tolerance = SAME * squares[-1]
    cost = np.full(n + 1, np.inf)
    cost[0] = -penalty
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        whole = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + whole + penalty
        cheapest = np.flatnonzero(total <= total.min() + tolerance)
        cuts[end] = min((cuts[i] + (int(i),) for i in cheapest), key=lambda cut: (len(cut), cut))
        cost[end] = total[cuts[end][-1]]
    return list(cuts[n])


def flow_change_points(flows: DataFrame) -> DataFrame:
    """Each security's foreign and trust net flows, cut into periods of steady means.

    A series is cut by itself and has one value for each trading day at most, so
    any number of securities is dealt to tasks of small groups. Rows without a
    code, and days without a net, are left out.
    """
    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date", ignore_index=True)
        starts = best_cut(rows["net"].to_numpy())
        ends = [*starts[1:], len(rows)]
        return pd.DataFrame({
            "security_code": rows["security_code"][0], "investor": rows["investor"][0],
            "period": range(1, len(starts) + 1), "from_date": rows["trade_date"][starts].to_list(),
            "to_date": rows["trade_date"][[end - 1 for end in ends]].to_list(),
            "days": [end - start for start, end in zip(starts, ends)],
            "mean_net": [sum(rows["net"][start:end].to_list()) / (end - start) for start, end in zip(starts, ends)]})

    nets = F.inline(F.array(*(F.struct(F.lit(investor).alias("investor"), F.col(f"{investor}_net").alias("net"))
                              for investor in ("foreign", "trust"))))
    return (flows.where("security_code IS NOT NULL AND trade_date IS NOT NULL").select("security_code", "trade_date", nets)
            .where("net IS NOT NULL").groupBy("security_code", "investor").applyInPandas(
                periods, "security_code STRING, investor STRING, period INT, from_date DATE, to_date DATE, "
                         "days INT, mean_net DOUBLE"))
