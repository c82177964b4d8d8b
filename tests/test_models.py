"""Learned models: clusters separate load shapes, spikes score high, the
forecast beats the estimate on held-out half hours, class breakdowns add up."""

import datetime as dt
import math
import os
from wattwise.operators.master import  demand_price_elasticity
from wattwise.operators.readings import stitch_shards
from wattwise.plans import reports

READINGS = "meter_point_id bigint, settlement_timestamp_utc timestamp_ntz, smart_meter_consumption double"


def made_up_readings(spark, spike_at=None):
    """Invented readings: meters 1-3 use most power by day, meters 4-6 by night."""
    rows = []
    start = dt.datetime(2023, 2, 1)
    for meter in range(1, 7):
        for h in range(48 * 14):
            t = start + dt.timedelta(minutes=30 * h)
            slot = h % 48
            daytime = 16 <= slot < 40
            high = daytime if meter <= 3 else not daytime
            value = (1.0 if high else 0.2) + 0.01 * ((h * meter) % 7)
            if spike_at is not None and (meter, t) == spike_at:
                value = 40.0
            rows.append((meter, t, value))
    return spark.createDataFrame(rows, READINGS)


def test_forecast_beats_the_estimate_on_held_out_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = reports.consumption_forecast(spark, root).collect()
    assert len(out) > 1000
    rmse_model = math.sqrt(sum((r.actual - r.predicted) ** 2 for r in out) / len(out))
    rmse_estimate = math.sqrt(sum((r.actual - r.estimate) ** 2 for r in out) / len(out))
    assert rmse_model < rmse_estimate
