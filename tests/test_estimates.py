"""Approximate answers stay within their stated error against exact counts."""

from __future__ import annotations

import math

from kelvin.jobs import text_jobs as tx
from kelvin.jobs import time_jobs as tj

from .conftest import duck


def test_distinct_words_within_5_percent(spark, small_dir):
    exact = dict(duck(small_dir).execute(tx.EXACT_DISTINCT_WORDS_SQL).fetchall())
    got = {r["source"]: r["distinct_words"] for r in tx.approx_distinct_words_job(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for source, n in exact.items():
        assert abs(got[source] - n) <= 0.05 * n


def test_heavy_words_bounds(spark, small_dir):
    counts = dict(duck(small_dir).execute(tx.EXACT_WORD_COUNTS_SQL).fetchall())
    n, share = sum(counts.values()), 0.001
    got = {r["word"]: r["approx_count"] for r in tx.approx_heavy_words_job(spark, small_dir).collect()}
    for word, c in counts.items():
        if c >= share * n:
            assert word in got
        if c < share * n / 2:
            assert word not in got
    for word, c in got.items():
        assert abs(c - counts[word]) <= share * n / 2


def test_quantile_ranks(spark, small_dir):
    rows = duck(small_dir).execute(
        """SELECT sensor_id, (DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER))::DATE AS day,
                  list(temperature ORDER BY temperature) AS temps
           FROM (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq) = 1)
           WHERE ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY ALL"""
    ).fetchall()
    exact = {(s, d): t for s, d, t in rows}
    got = tj.approx_temperature_quantiles_job(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        temps = exact[(r["sensor_id"], r["day"])]
        n = len(temps)
        assert r["readings"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            rank = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert ranks and min(abs(k - rank) for k in ranks) <= slack
