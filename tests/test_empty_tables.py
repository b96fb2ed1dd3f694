"""Jobs on a log without any call give their columns and no rows."""

import os

import pytest

from emberlens.plans import  station_planning


@pytest.fixture(scope="module")
def empty(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("fire_calls", "call_drops", "call_updates", "neighborhoods", "stations"):
        rows = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        kept = rows if table in ("neighborhoods", "stations") else rows.limit(0)
        kept.write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_every_site_is_ranked_without_calls(spark, empty):
    sites = station_planning.new_station_benefit(spark, empty).collect()
    assert sites and all(s["n_locations"] == 0 and s["saved_km"] == 0 for s in sites)
    assert [s["site_rank"] for s in sites] == list(range(1, len(sites) + 1))
