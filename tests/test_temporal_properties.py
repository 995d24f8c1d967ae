"""The bucketed time helpers agree with a brute-force computation.

Events are generated with one hot key holding most rows, times clustered on
bucket edges, ties and empty buckets.  All values are made up for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from fleetledger.operators.temporal import band_match, ordered_scan

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)
offsets = st.one_of(st.integers(0, 20000), st.sampled_from([0, 59, 60, 61, 119, 120, 3599, 3600, 3601, 7200]))
events = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), offsets,
                            st.one_of(st.none(), st.sampled_from(["X", "Y", ""]))), min_size=1, max_size=60)
SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
                       T.StructField("v", T.StringType())])


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=events, bucket=st.sampled_from([60, 3600]))
def test_ordered_scan_matches_sorted_walk(spark, rows, bucket):
    uniq = {}
    for k, s, v in rows:
        uniq[(k, s)] = v
    data = [(k, BASE + dt.timedelta(seconds=s), v) for (k, s), v in uniq.items()]
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.k, r.ts): (r.next_ts, r.carried)
           for r in ordered_scan(df, "k", "ts", "v", bucket).collect()}
    expected = {}
    for key in {k for k, _, _ in data}:
        seq = sorted((ts, v) for k, ts, v in data if k == key)
        last = None
        for i, (ts, v) in enumerate(seq):
            last = v if v is not None else last
            expected[(key, ts)] = (seq[i + 1][0] if i + 1 < len(seq) else None, last)
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=events, right=events, width=st.sampled_from([60, 300]))
def test_band_match_matches_pairwise_test(spark, left, right, width):
    lrows = sorted({(k, BASE + dt.timedelta(seconds=s)) for k, s, _ in left})
    rrows = [(k, BASE + dt.timedelta(seconds=s)) for k, s, _ in right]
    ldf = spark.createDataFrame(lrows, "k string, ts timestamp_ntz")
    rdf = spark.createDataFrame(rrows, "k string, rts timestamp_ntz") if rrows else \
        spark.createDataFrame([], "k string, rts timestamp_ntz")
    semi = {(r.k, r.ts) for r in band_match(ldf, rdf, "k", "ts", "rts", width, "left_semi").collect()}
    anti = {(r.k, r.ts) for r in band_match(ldf, rdf, "k", "ts", "rts", width, "left_anti").collect()}
    hit = {(k, ts) for k, ts in lrows
           if any(k == rk and abs((rts - ts).total_seconds()) <= width for rk, rts in rrows)}
    assert semi == hit
    assert anti == set(lrows) - hit


def test_hot_key_across_many_buckets(spark):
    """One made-up key holds most rows over many hour buckets, with gaps and same-bucket bursts."""
    import random

    rnd = random.Random(7)
    data, seen = [], set()
    for i in range(3000):
        key = "hot" if i % 10 else f"k{i % 7}"
        s = rnd.choice([rnd.randint(0, 400000), rnd.randint(0, 50) * 3600, rnd.randint(0, 50) * 3600 + 59])
        if (key, s) in seen:
            continue
        seen.add((key, s))
        data.append((key, BASE + dt.timedelta(seconds=s), rnd.choice([None, None, "X", "Y"])))
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.k, r.ts): (r.next_ts, r.carried) for r in ordered_scan(df, "k", "ts", "v", 3600).collect()}
    expected = {}
    for key in {k for k, _, _ in data}:
        seq = sorted((ts, v) for k, ts, v in data if k == key)
        last = None
        for i, (ts, v) in enumerate(seq):
            last = v if v is not None else last
            expected[(key, ts)] = (seq[i + 1][0] if i + 1 < len(seq) else None, last)
    assert got == expected
    probes = spark.createDataFrame([(k, ts) for k, ts, _ in data[::5]], "k string, ts timestamp_ntz")
    events = spark.createDataFrame([(k, ts) for k, ts, _ in data[1::3]], "k string, rts timestamp_ntz")
    hits = {(r.k, r.ts) for r in band_match(probes, events, "k", "ts", "rts", 300, "left_semi").collect()}
    ev = {}
    for k, ts in [(k, ts) for k, ts, _ in data[1::3]]:
        ev.setdefault(k, []).append(ts)
    brute = {(k, ts) for k, ts, _ in data[::5] if any(abs((e - ts).total_seconds()) <= 300 for e in ev.get(k, []))}
    assert hits == brute
