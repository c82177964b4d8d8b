"""Stitching against a brute-force set computation on generated extracts."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows
from wattwise.operators.readings import SECOND_SHARD_CUTOFF, stitch_shards
from wattwise.sources.manifest import READING_SHARDS

SCHEMA = "meter_point_id bigint, settlement_timestamp_utc timestamp_ntz, smart_meter_consumption double"
CUTOFF = dt.datetime.fromisoformat(SECOND_SHARD_CUTOFF)
TIMES = [CUTOFF + dt.timedelta(minutes=30 * k) for k in range(-2, 3)] + [None]

# Generated rows: few meters, times around the second extract's cutoff,
# values with NULL, NaN and repeats, so that every rule is exercised.
row = st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(TIMES),
                st.sampled_from([0.0, 1.5, 2.25, None, float("nan")]))
shards = st.lists(st.lists(row, max_size=8), min_size=4, max_size=4)


def _key(r):
    m, t, v = r
    return (m, t, "nan" if isinstance(v, float) and v != v else v)


@settings(max_examples=15, deadline=None)
@given(shards)
def test_stitch_matches_set_semantics(spark_for_hypothesis, parts):
    spark = spark_for_hypothesis
    frames = {name: spark.createDataFrame(rows, SCHEMA) for name, rows in zip(READING_SHARDS, parts)}
    expected = {}
    for i, rows in enumerate(parts):
        for r in rows:
            if i == 1 and (r[1] is None or r[1] <= CUTOFF):
                continue
            expected.setdefault(_key(r), r)
    assert_same_rows(stitch_shards(frames).collect(), list(expected.values()), "stitched")
