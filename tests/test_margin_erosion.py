"""Margin erosion trend against a brute-force least-squares fit."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from marginlens.plans.reporting import typed_fact
from marginlens.plans.trend_jobs import margin_erosion_trend


def _ratio(n, d):
    if n is None or d is None or d == 0:
        return None
    return (Decimal(n) / Decimal(d)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def test_margin_erosion_matches_brute_force(spark, sf001):
    fact = typed_fact(spark, sf001).where(F.col("order_month").isNotNull())
    monthly = defaultdict(lambda: defaultdict(lambda: [Decimal(0), Decimal(0), 0]))
    for r in fact.select("product_line", "market", "order_month", "sales", "profit").collect():
        cell = monthly[(r.product_line, r.market)][r.order_month]
        if r.sales is not None:
            cell[0] += r.sales
            cell[2] |= 1
        if r.profit is not None:
            cell[1] += r.profit
            cell[2] |= 2
    got = {(r.product_line, r.market): r for r in margin_erosion_trend(spark, sf001).collect()}
    assert set(got) == set(monthly)
    for key, months in monthly.items():
        idx = {m: m.year * 12 + m.month for m in months}
        pts = []
        for m, (s, p, seen) in months.items():
            ratio = _ratio(p if seen & 2 else None, s if seen & 1 else None)
            if ratio is not None:
                pts.append((idx[m], float(ratio)))
        row = got[key]
        assert row.months == len(months)
        if len(pts) >= 2 and len({x for x, _ in pts}) > 1:
            slope = np.polyfit([x for x, _ in pts], [y for _, y in pts], 1)[0] * 12
            assert abs(row.slope_per_year - slope) <= 1e-6 * max(1.0, abs(slope))
        lo, hi = min(idx.values()), max(idx.values())
        fs = sum((v[0] for m, v in months.items() if idx[m] < lo + 12 and v[2] & 1), Decimal(0))
        fp = sum((v[1] for m, v in months.items() if idx[m] < lo + 12 and v[2] & 2), Decimal(0))
        if any(idx[m] < lo + 12 and v[2] & 1 for m, v in months.items()) and any(
            idx[m] < lo + 12 and v[2] & 2 for m, v in months.items()
        ):
            assert row.first_year_margin == _ratio(fp, fs)
        assert hi - lo + 1 >= row.months
