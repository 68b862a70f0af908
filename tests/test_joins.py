"""Lookup joins: a hot key is split when both sides are shuffled."""

from __future__ import annotations

from test_plans import plan_text

from adlens.operators.joins import lookup_business_areas


def test_hot_key_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    old = {k: spark.conf.get(k, None) for k in settings}
    cells = spark.range(0, 60_000, 1, 6).selectExpr("id", "if(id % 3 > 0, 'hot', concat('c', id % 90)) AS geohash")
    cache = spark.createDataFrame([("hot", ["a"]), ("c3", ["b"])], "geohash string, areas array<string>")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = lookup_business_areas(cells, cache)
        rows = joined.collect()
        assert "skew=true" in plan_text(joined)
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == 60_000 and sum(r.areas == ["a"] for r in rows) == 40_000
