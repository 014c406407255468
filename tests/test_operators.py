"""Operators against brute-force answers, with one key holding a third of the rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from lakeledger.operators.components import connected_components
from lakeledger.operators.latest import winner_per_key


def skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        who = "hot" if i % 3 == 0 else f"c{rnd.randint(1, 300)}"
        day = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        amount = None if rnd.random() < 0.05 else Decimal(rnd.randint(0, 5000)) / 100
        rows.append((f"{rnd.getrandbits(64):016x}-{i}", who, day, amount, rnd.randint(0, 20)))
    return rows


SCHEMA = "id string, who string, day date, amount decimal(18,2), score int"


def test_winner_per_key(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.who: r.id for r in winner_per_key(df, ["who"], ["score", "id"], ["id"]).collect()}
    best = {}
    for r in rows:
        if r[1] not in best or (r[4], r[0]) > best[r[1]]:
            best[r[1]] = (r[4], r[0])
    assert got == {k: v[1] for k, v in best.items()}


def test_connected_components_long_chain_and_hub(spark):
    # A chain of 40 nodes linked pairwise, a hub key shared by 30 nodes, and a loner.
    edges = [(f"n{i:03d}", f"k{i}") for i in range(40)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(39)]
    edges += [(f"m{i:03d}", "hub") for i in range(30)] + [("z", None)]
    df = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert {got[f"n{i:03d}"] for i in range(40)} == {"n000"}
    assert {got[f"m{i:03d}"] for i in range(30)} == {"m000"}
    assert got["z"] == "z"


def test_rounds_of_components_leave_out_what_nobody_shares(spark, monkeypatch):
    frame, kept = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def counted(df, *args, **kwargs):
        kept.append((out := checkpoint(df, *args, **kwargs)).count())
        return out

    monkeypatch.setattr(frame, "checkpoint", counted)
    edges = [(n, f"own-{n}") for n in range(100)] + [(1, "both"), (2, "both"), (200, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "node int, key string")).collect()}
    assert got == {n: n for n in (*range(100), 200)} | {2: 1}
    assert max(kept) == 2
