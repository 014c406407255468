"""Distinct customers of any period from stored daily sketches, against exact counts."""

from __future__ import annotations

from lakeledger import jobs
from lakeledger.plans import summaries

from .conftest import duck, folder


def test_estimates_stay_close_to_exact_counts(spark):
    for name in ("sf0.01", "odd"):
        exact = dict(duck(folder(name)).execute(summaries.ACTIVE_CUSTOMERS_SQL).fetchall())
        found = {r.order_date: r.active_customers for r in jobs.active_customers_30d(spark, folder(name)).collect()}
        assert found.keys() == exact.keys()
        off = [abs(found[d] - n) / max(n, 40) for d, n in exact.items()]
        assert max(off) <= 0.05
