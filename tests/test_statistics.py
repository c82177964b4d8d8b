"""Approximate and iterative statistics against exact brute-force versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from wattwise.operators import analytics as an

MASTER_SCHEMA = ("settlement_timestamp_utc timestamp_ntz, meter_point_id bigint, "
                 "percentage_of_annual_consumption double, estimated_annual_consumption double, "
                 "is_export boolean, is_charged_half_hourly boolean, is_variable boolean, "
                 "smart_meter_consumption double, estimated_half_hour_consumption double, "
                 "demand_price_elasticity double")


def made_up_master(spark, n_days=3, per_day=400, seed=7):
    """Invented master rows: normal deviations plus a few gross outliers, NULLs and NaN."""
    rnd = random.Random(seed)
    rows = []
    for d in range(n_days):
        day = dt.datetime(2023, 3, 1 + d)
        for i in range(per_day):
            t = day + dt.timedelta(minutes=30 * (i % 48))
            e = rnd.gauss(0.1 * d, 0.2)
            if i % 97 == 0:
                e = 25.0 + i
            if i % 131 == 0:
                e = None
            if i % 151 == 0:
                e = float("nan")
            flags = (i % 2 == 0, i % 3 == 0, i % 5 != 0)
            rows.append((t, 1000 + i % 17, 1e-4, 2000.0, *flags, 0.2, 0.2, e))
    return spark.createDataFrame(rows, MASTER_SCHEMA), rows


def brute_force_clip(values, sigmas=3.0):
    kept = list(values)
    iterations = 0
    while kept:
        mean = sum(kept) / len(kept)
        sd = math.sqrt(sum((x - mean) ** 2 for x in kept) / len(kept))
        nxt = [x for x in kept if abs(x - mean) <= sigmas * sd]
        if len(nxt) == len(kept):
            break
        kept = nxt
        iterations += 1
    return sum(kept) / len(kept), len(kept), len(values) - len(kept), iterations


def test_approximate_quantiles_and_distinct_counts(spark):
    df, rows = made_up_master(spark, n_days=2, per_day=2000)
    q = {r.a_date: r for r in an.daily_elasticity_quantiles_approx(df).collect()}
    counts = {r.a_date: r.n_meters for r in an.daily_distinct_meters_approx(df).collect()}
    for day in q:
        values = sorted(r[-1] for r in rows if r[0].date() == day and r[-1] is not None and not math.isnan(r[-1]))
        n = len(values)
        assert q[day].n_rows == n
        for p, got in ((0.5, q[day].p50), (0.9, q[day].p90)):
            rank = values.index(got)
            assert abs(rank - p * n) <= 0.01 * n + 1
        exact = len({r[1] for r in rows if r[0].date() == day})
        assert abs(counts[day] - exact) <= 0.05 * exact
