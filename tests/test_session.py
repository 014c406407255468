"""Partition sizing grows with the input."""

from __future__ import annotations

from lakeledger.session import recommended_conf, shuffle_partitions_for


def test_partitions_scale_with_input():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 20_000
    conf = recommended_conf(50 * 1024 ** 3)
    assert conf["spark.sql.shuffle.partitions"] == "40"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
