"""Dates on which a meter's deviation moved to a new level.

A meter's daily values are cut into stretches around their own means.  The cut with the least cost is found by
dynamic programming over its last stretch; starts that can't become best any more are pruned on the way.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.operators.master import DEVIATION, METER, with_day

MIN_DAYS = 7


def cut_points(values: np.ndarray, penalty: float, shortest: int = MIN_DAYS) -> list[int]:
    """Starts of the stretches whose squared distances from their means, plus ``penalty`` for each but the first, are least.

    Every stretch has at least ``shortest`` values.  Of equally good cuts the one with the fewest stretches wins.
    """
    n = len(values)
    if n < 2 * shortest or penalty <= 0:
        return [0]
    centred = values - values.mean()
    sums, squares = np.append(0.0, np.cumsum(centred)), np.append(0.0, np.cumsum(centred**2))
    cost, count, best_start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -penalty
    starts = np.array([0])
    pruned: list[tuple[int, np.ndarray]] = []
    for end in range(shortest, n + 1):
        if end >= 2 * shortest:
            starts = np.append(starts, end - shortest)
        own = cost[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts])**2 / (end - starts)
        best = np.lexsort((count[starts], own))[0]
        cost[end], count[end], best_start[end] = own[best] + penalty, count[starts[best]] + 1, starts[best]
        # A start beaten by a cut at ``end`` stays beaten once a whole stretch fits behind that cut.
        pruned.append((end + shortest, starts[own > cost[end]]))
        if pruned[0][0] <= end + 1:
            starts = np.setdiff1d(starts, pruned.pop(0)[1])
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(best_start[cuts[-1]]))
    return cuts[:0:-1]


def _stretches(days: pd.DataFrame) -> pd.DataFrame:
    """Stretches of one meter's daily values."""
    days = days.sort_values("a_date")
    values = days["value"].to_numpy()
    noise = float(np.mean(np.diff(values)**2)) / 2 if len(values) > 1 else 0.0
    starts = cut_points(values, 3 * math.log(len(values)) * noise)
    ends = [*starts[1:], len(values)]
    means = np.array([values[i:j].mean() for i, j in zip(starts, ends)])
    dates = days["a_date"].tolist()
    return pd.DataFrame({
        METER: days[METER].iloc[0], "start_date": [dates[i] for i in starts], "end_date": [dates[j - 1] for j in ends],
        "n_days": np.diff([*starts, len(values)]), "mean_deviation": means, "shift": np.diff(means, prepend=np.nan)})


def deviation_shifts(master: DataFrame) -> DataFrame:
    """Stretches of days over which each meter's deviation stayed around one level, and the shifts between them.

    A day's value is the median of the meter's finite deviations.  Only these values, one per meter and day,
    reach the search, so a task holds at most the days of one meter at a time.  A stretch has at least
    seven days with a value; each further one must lower the squared distances by ``3 ln(n) v``, where ``v``
    is half the mean squared difference of successive values.
    """
    finite = F.col(DEVIATION).isNotNull() & ~F.isnan(DEVIATION) & (F.abs(DEVIATION) != F.lit(float("inf")))
    days = (with_day(master).filter(finite).groupBy(METER, "day").agg(F.median(DEVIATION).alias("value"))
            .withColumnRenamed("day", "a_date"))
    return days.groupBy(METER).applyInPandas(
        _stretches, f"{METER} bigint, start_date date, end_date date, n_days bigint, mean_deviation double, shift double")
