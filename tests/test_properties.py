"""Distributed folds equal a row-by-row model, whatever the bucket size, on random readings.

Readings are generated with a hot sensor holding most rows, redelivered copies,
NaN and infinite temperatures, and event times out of order.
"""

from __future__ import annotations

import math
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from kelvin.operators import alerts as A
from kelvin.operators import keyed as K
from kelvin.operators import lateness as L

SCHEMA = "seq long, sensor_id string, ts_ms long, temperature double"

temps = st.one_of(
    st.integers(min_value=-50, max_value=50).map(float),
    st.sampled_from([float("nan"), float("inf"), float("-inf"), 30.0, 32.0]),
)
row = st.tuples(st.sampled_from(["hot", "hot", "hot", "c", "d"]), st.integers(0, 40), temps)


def with_seq(rows):
    out = [(i * 3, sid, ts, t) for i, (sid, ts, t) in enumerate(rows)]
    return out + out[: len(out) // 5]  # redelivered copies


def model_jump(rows, threshold=10.0):
    prev, alerts = {}, set()
    for seq, sid, _ts, t in sorted(set(rows), key=lambda r: r[0]):
        p = prev.get(sid)
        if p is not None and not math.isnan(t) and not math.isnan(p) and abs(t - p) > threshold:
            alerts.add((seq, p, t))
        prev[sid] = t
    return alerts


def model_sum(rows):
    acc, out = {}, {}
    for seq, sid, _ts, t in sorted(set(rows), key=lambda r: r[0]):
        dec, nan, pinf, ninf = acc.get(sid, (Decimal(0), 0, 0, 0))
        if math.isnan(t):
            nan += 1
        elif t == math.inf:
            pinf += 1
        elif t == -math.inf:
            ninf += 1
        else:
            dec += Decimal(repr(t))
        acc[sid] = (dec, nan, pinf, ninf)
        out[seq] = "nan" if nan or (pinf and ninf) else (math.inf if pinf else (-math.inf if ninf else float(dec)))
    return out


def model_rising(rows, timer):
    state, fired = {}, []
    for _seq, sid, ts, t in sorted(set(rows), key=lambda r: r[0]):
        prev, armed, due = state.get(sid, (None, False, 0))
        if armed and due <= ts:
            fired.append((sid, due))
            armed = False
        if prev is not None and not math.isnan(t) and not math.isnan(prev):
            if t > prev and not armed:
                armed, due = True, ts + timer
            elif t < prev:
                armed = False
        state[sid] = (t, armed, due)
    fired += [(sid, due) for sid, (_p, armed, due) in state.items() if armed]
    return sorted(fired)


def model_rising_as_written(rows, timer):
    state, fired = {}, []
    for _seq, sid, ts, t in sorted(set(rows), key=lambda r: r[0]):
        prev, flag, due = state.get(sid, (0.0, False, set()))
        if any(d <= ts for d in due):
            fired += [(sid, d) for d in due if d <= ts]
            due, flag = {d for d in due if d > ts}, False
        if t > prev and not flag:
            due, flag = due | {ts + timer}, True
        elif t < prev or prev == 0:
            flag = False
        state[sid] = (t, flag, due)
    return sorted(fired + [(sid, d) for sid, (_p, _f, due) in state.items() for d in due])


def model_watermark(rows, delay):
    seen, out = None, {}
    for seq, _sid, ts, _t in sorted(set(rows), key=lambda r: r[0]):
        wm = None if seen is None else seen - delay
        out[seq] = (wm, wm is not None and ts <= wm)
        seen = ts if seen is None else max(seen, ts)
    return out


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=40), bucket=st.integers(1, 8))
def test_folds_match_model(spark, rows, bucket):
    data = with_seq(rows)
    df = spark.createDataFrame(data, SCHEMA)

    got = {(r["seq"], r["previous"], r["temperature"]) for r in K.jump_alert(df, rows_per_bucket=bucket).collect()}
    assert got == model_jump(data)

    sums = {r["seq"]: r["running_temperature"] for r in K.rolling_sum(df, rows_per_bucket=bucket).collect()}
    want = model_sum(data)
    assert sums.keys() == want.keys()
    for seq, v in want.items():
        assert (math.isnan(sums[seq]) if v == "nan" else sums[seq] == v), (seq, sums[seq], v)

    fired = sorted((r["sensor_id"], r["due_ms"]) for r in A.rising_alert(df, 5, rows_per_bucket=bucket).collect())
    assert fired == model_rising(data, 5)

    fired = sorted((r["sensor_id"], r["due_ms"]) for r in A.rising_alert_as_written(df, 5, rows_per_bucket=bucket).collect())
    assert fired == model_rising_as_written(data, 5)

    audit = {r["seq"]: (r["watermark_ms"], r["is_late"])
             for r in L.lateness_audit(df, 2, rows_per_bucket=bucket).collect()}
    assert audit == model_watermark(data, 2)
