"""The iterative centroid job equals a direct per-prefix loop over the same samples."""

import math
import os

import pytest

from tests.conftest import data_root
from tradewind import jobs
from tradewind.plans.geo import robust_zip_centroids


def _dist(a_lat, a_lng, b_lat, b_lng):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lng - a_lng) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def brute_force(samples, radius=50.0, rounds=20):
    out = {}
    by_prefix = {}
    for prefix, lat, lng in samples:
        by_prefix.setdefault(prefix, []).append((lat, lng))
    for prefix, pts in by_prefix.items():
        kept = [True] * len(pts)
        c = (sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts))
        for _ in range(rounds):
            new = [_dist(p[0], p[1], c[0], c[1]) <= radius for p in pts]
            if not any(new) or new == kept:
                break
            kept = new
            sel = [p for p, k in zip(pts, kept) if k]
            c = (sum(p[0] for p in sel) / len(sel), sum(p[1] for p in sel) / len(sel))
        out[prefix] = (c[0], c[1], sum(kept), len(pts) - sum(kept))
    return out


def _check(got_rows, expected):
    got = {r.zip_code_prefix: (r.lat, r.lng, r.kept, r.dropped) for r in got_rows}
    assert set(got) == set(expected)
    for k, (lat, lng, kept, dropped) in expected.items():
        g = got[k]
        assert g[2] == kept and g[3] == dropped
        assert g[0] == pytest.approx(lat, abs=1e-9) and g[1] == pytest.approx(lng, abs=1e-9)


def test_made_up_outliers(spark):
    # Made-up samples: a tight cluster with one far outlier, a prefix that is all spread
    # out, and exact repeat lines that must count once.
    rows = [
        ("01000", -23.55, -46.63, "sao paulo", "SP"),
        ("01000", -23.56, -46.64, "sao paulo", "SP"),
        ("01000", -23.56, -46.64, "sao paulo", "SP"),
        ("01000", -23.54, -46.62, "Sao Paulo", "SP"),
        ("01000", 40.0, -3.7, "madrid", "SP"),
        ("02000", -10.0, -50.0, "a", "TO"),
        ("02000", -20.0, -40.0, "b", "ES"),
        ("03000", -15.0, -47.0, "c", "DF"),
    ]
    df = spark.createDataFrame(
        rows,
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string",
    )
    distinct = sorted(set(rows))
    expected = brute_force([(r[0], r[1], r[2]) for r in distinct])
    _check(robust_zip_centroids(df).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_tables(spark, folder):
    src = os.path.join(data_root(), folder)
    geo = spark.read.parquet(os.path.join(src, "geolocation.parquet")).distinct().collect()
    expected = brute_force([(r[0], r[1], r[2]) for r in geo])
    _check(jobs.geolocation_robust_centroids(spark, src).collect(), expected)
