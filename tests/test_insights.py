"""Quantile summaries, level shifts, register splits and similar meters against plain versions.  All series are made up."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from wattwise.operators import  shifts, similarity, summaries

DAY = dt.date(2023, 1, 30)


# ---------------------------------------------------------------- quantiles

def assert_rank(values, answer, share):
    """The answer is one of the values and holds a rank within 1% of the wanted one."""
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == answer]
    wanted, allowed = math.ceil(share * len(ordered)), 0.01 * len(ordered)
    assert ranks and ranks[0] - allowed <= wanted <= ranks[-1] + allowed


def test_quantiles_of_any_period_stay_within_one_per_cent(spark):
    draw = random.Random(1)
    values = {DAY + dt.timedelta(i): [draw.choice([draw.gauss(i, 1), 0.5]) for _ in range(n)] for i, n in enumerate([1, 9, 6000, 20_000, 300])}
    rows = [(dt.datetime.combine(day, dt.time(draw.randrange(24))), v) for day, own in values.items() for v in own]
    rows += [(dt.datetime.combine(DAY, dt.time()), v) for v in (None, math.nan)]
    master = spark.createDataFrame(rows, "settlement_timestamp_utc timestamp_ntz, demand_price_elasticity double").repartition(6)
    held = summaries.daily_summaries(master).cache()
    assert held.agg(F.max(F.length("sketch"))).first()[0] < 60_000
    periods = [(DAY, DAY), (DAY, DAY + dt.timedelta(1)), (DAY + dt.timedelta(1), DAY + dt.timedelta(3)), (DAY - dt.timedelta(90), DAY + dt.timedelta(90)),
               (DAY - dt.timedelta(9), DAY - dt.timedelta(1)), (DAY, DAY - dt.timedelta(1))]
    got = summaries.quantiles_by_period(held, spark.createDataFrame(periods, "period_start date, period_end date")).collect()
    assert len(got) == 4
    for r in got:
        own = [v for day, some in values.items() if r.period_start <= day <= r.period_end for v in some]
        assert r.n_rows == len(own)
        assert_rank(own, r.p50, 0.5)
        assert_rank(own, r.p90, 0.9)
    months = summaries.calendar_periods(held, 2023).collect()
    assert sorted(map(tuple, months)) == [(dt.date(2023, 1, 1), dt.date(2023, 1, 31)), (dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
                                          (dt.date(2023, 2, 1), dt.date(2023, 2, 28))]


# ---------------------------------------------------------------- shifts

def best_cut(values, penalty, shortest):
    """Least cost over all cuts, with the number of stretches."""
    n, found = len(values), []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                cost = sum(((values[a:b] - values[a:b].mean())**2).sum() for a, b in zip(edges, edges[1:]))
                found.append((cost + k * penalty, k, list(edges[:-1])))
    return min(found, key=lambda f: (round(f[0], 9), f[1]))


@pytest.mark.parametrize("seed", range(40))
def test_cuts_equal_brute_force(seed):
    draw = np.random.default_rng(seed)
    values = draw.normal(0, 1, draw.integers(6, 17)) + np.repeat(draw.normal(0, 2, 20), draw.integers(1, 6, 20))[:16].mean()
    values[len(values) // 2:] += draw.choice([0, 3])
    penalty = draw.choice([0.3, 1.0, 4.0])
    assert shifts.cut_points(values, penalty, 3) == best_cut(values, penalty, 3)[2]


def test_shifts_name_the_days_of_a_new_level(spark):
    draw = random.Random(4)
    levels = {1: [0.1] * 60 + [0.9] * 40, 2: [0.5] * 13, 3: [0.2] * 90}
    rows = []
    for meter, level in levels.items():
        for i, value in enumerate(level):
            day = dt.datetime(2023, 3, 1) + dt.timedelta(2 * i)
            noise = draw.gauss(0, 0.05) if meter != 3 else 0.0
            rows += [(meter, day + dt.timedelta(hours=h), value + noise + d) for h, d in ((0, -5.0), (1, 0.0), (2, 7.0))]
    rows += [(1, dt.datetime(2023, 3, 2), math.inf), (1, dt.datetime(2023, 3, 2), None)]
    master = spark.createDataFrame(rows, "meter_point_id bigint, settlement_timestamp_utc timestamp_ntz, demand_price_elasticity double")
    got = {(r.meter_point_id, r.start_date): r for r in shifts.deviation_shifts(master).collect()}
    start, second = dt.date(2023, 3, 1), dt.date(2023, 3, 1) + dt.timedelta(120)
    assert set(got) == {(1, start), (1, second), (2, start), (3, start)}
    assert got[1, start].shift is None and abs(got[1, second].shift - 0.8) < 0.05
    assert got[1, start].end_date == second - dt.timedelta(2) and got[1, start].n_days == 60 and got[3, start].n_days == 90


# ---------------------------------------------------------------- registers


# ---------------------------------------------------------------- similar meters

@pytest.fixture(scope="module")
def shapes(spark):
    draw = np.random.default_rng(3)
    kinds = draw.dirichlet(np.ones(48), 30)
    rows = [(i, ((s := kinds[i % 30] * draw.lognormal(0, 0.3, 48)) / s.sum()).tolist()) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 1800)]
    return spark.createDataFrame(rows, "meter_point_id bigint, shares array<double>").repartition(5).cache()


@pytest.mark.parametrize("cell_size, least", [(5000, 1.0), (100, 0.9)])
def test_neighbours_are_the_nearest(shapes, cell_size, least):
    rows = shapes.collect()
    ids, points = np.array([r.meter_point_id for r in rows]), np.array([r.shares for r in rows])
    got = similarity.similar_meters(shapes, cell_size=cell_size, visits=6).collect()
    assert len(got) == 10 * len(rows) and {r.rank for r in got} == set(range(1, 11))
    place = {m: i for i, m in enumerate(ids)}
    tenth = np.sort(np.sqrt(np.maximum(((points[:, None, :] - points[None, :, :])**2).sum(2), 0)) + np.diag(np.full(len(ids), 9.0)), axis=1)[:, 9]
    near = 0
    for r in got:
        distance = math.dist(points[place[r.meter_point_id]], points[place[r.neighbour_id]])
        assert r.meter_point_id != r.neighbour_id and abs(distance - r.distance) < 1e-12
        near += distance <= tenth[place[r.meter_point_id]] + 1e-12
    assert near >= least * len(got)


def test_few_meters_list_every_other_one(spark, shapes):
    got = similarity.similar_meters(shapes.filter("meter_point_id < 4")).collect()
    assert sorted((r.meter_point_id, r.neighbour_id) for r in got) == [(a, b) for a in range(4) for b in range(4) if a != b]
    assert similarity.similar_meters(shapes.filter("meter_point_id < 1")).count() == 0


# ---------------------------------------------------------------- trend and week


# ---------------------------------------------------------------- estimates


# ---------------------------------------------------------------- heavy use
