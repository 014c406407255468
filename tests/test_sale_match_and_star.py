"""Sales matched to orders in any batching, and star schema keys that last."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeledger.plans import current, star
from lakeledger.sources.landed import read_landed
from lakeledger.sources.store import TableStore

from .conftest import as_bag, folder


def test_rerun_keeps_dimension_keys_and_old_facts(spark, scratch):
    land = {t: read_landed(spark, folder("sf0.001"), t) for t in ("customers", "sales", "orders")}
    store = TableStore(spark, scratch)

    def build(customers):
        orders = current.orders_current(land["orders"])
        curated = current.curated_sales(current.sales_current(land["sales"]), orders, current.customers_current(customers))
        star.build_star(store, curated, orders, current.customer_history(customers))
        return {t: store.read(star.LAYER, t) for t in ("customer", "product", "calendar", "sales")}

    before = build(land["customers"])
    # Made up for the test: every customer moves, long after the last sale.
    moved = land["customers"].withColumns({"country": F.lit("Elsewhere"), "load_date": F.lit("2031-01-01"),
                                           "source_file": F.concat(F.lit("moved-"), "source_file")})
    after = build(land["customers"].unionByName(moved))
    for name in ("customer", "product", "calendar"):
        key = f"{name}_key"
        assert before[name].join(after[name], key, "left_anti").count() == 0
        assert after[name].count() == after[name].select(key).distinct().count()
    assert after["customer"].count() > before["customer"].count()
    assert as_bag(before["sales"].collect()) == as_bag(after["sales"].collect())
