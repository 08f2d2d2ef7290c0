"""Approximate queries against exact DuckDB answers and their stated error bounds."""

from __future__ import annotations

import math

from stratocast.plans import quality as Q
from stratocast.plans import serving as S


def test_daily_station_count_within_five_percent(spark, mid_dir, duck_mid):
    got = {r["obs_date"]: r["stations"] for r in Q.approx_daily_station_count(spark, mid_dir).collect()}
    exact = dict(
        duck_mid.execute(
            "SELECT CAST(timezone('UTC', obs_ts) AS DATE), count(DISTINCT station_id) FROM readings GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_temperature_quantiles_within_rank_bound(spark, small_dir, duck_small):
    got = Q.approx_temperature_quantiles(spark, small_dir).collect()
    temps = duck_small.execute(
        Q.STATION_LOCATIONS_SQL
        + """
        SELECT c.location, strftime(timezone('UTC', r.obs_ts), '%Y-%m') AS month, list_sort(list(r.temp))
        FROM readings r JOIN chosen c USING (station_id) WHERE r.temp IS NOT NULL GROUP BY 1, 2
        """
    ).fetchall()
    exact = {(loc, m): vals for loc, m, vals in temps}
    assert {(r["location"], r["month"]) for r in got} == set(exact)
    for r in got:
        vals = exact[(r["location"], r["month"])]
        n = len(vals)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert any(abs(k - target) <= slack for k in ranks), (r, target)


def test_top_requested_cities(spark, mid_dir, duck_mid):
    got = {r["city"]: r["n_est"] for r in S.approx_top_requested_cities(spark, mid_dir).collect()}
    exact = dict(
        duck_mid.execute(
            r"""
            SELECT city, count(*) FROM (
              SELECT nullif(upper(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS city
              FROM forecast_requests
            ) WHERE city IS NOT NULL GROUP BY 1
            """
        ).fetchall()
    )
    total = sum(exact.values())
    assert len(got) <= 20
    assert all(abs(got[c] - exact[c]) <= 0.005 * total for c in got)
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert all(c in got for c, n in exact.items() if n > twentieth + 0.01 * total)
