"""Benefit of new stations: which places count, and that distances are measured per place."""

import re

import pytest

from emberlens.plans import station_planning


@pytest.fixture()
def small_city(spark, tmp_path):
    """One station and two neighborhood centers; the calls are made up for the tests."""
    calls = [
        ("Alarms", "-122.40", "37.78"),
        ("Alarms", "-122.40", "37.78"),
        ("Structure Fire", "-122.45", "37.70"),
        ("Medical Incident", "-122.40", "37.78"),
        (None, "-122.40", "37.78"),
        ("Alarms", "-121.00", "37.78"),
        ("Alarms", None, "37.78"),
        ("Alarms", "unknown", "37.78"),
        ("Alarms", "", None),
    ]
    tables = {
        "fire_calls": (calls, "call_type string, x string, y string"),
        "stations": ([("01", -122.45, 37.70)], "station_area string, station_x double, station_y double"),
        "neighborhoods": (
            [("North", -122.40, 37.78), ("South", -122.45, 37.60), ("East", -121.00, 37.78)],
            "neighborhood string, center_x double, center_y double",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_places_outside_the_city_or_without_coordinates_gain_nothing(spark, small_city):
    rows = {r["neighborhood"]: r for r in station_planning.new_station_benefit(spark, small_city).collect()}
    assert [(n, r["site_rank"], r["n_locations"], r["n_calls"]) for n, r in sorted(rows.items())] == [
        ("East", 2, 0, 0),
        ("North", 1, 1, 2),
        ("South", 3, 0, 0),
    ]
    assert rows["North"]["saved_km"] == pytest.approx(2 * 9.927, abs=0.01)
    assert rows["East"]["saved_km"] == rows["South"]["saved_km"] == 0


def test_no_distances_are_measured_for_single_calls(spark, small_city):
    benefit = station_planning.new_station_benefit(spark, small_city)
    plan = benefit._jdf.queryExecution().optimizedPlan().toString()
    counted = re.search(r"Aggregate \[x#", plan)
    assert "transform(" in plan
    assert "transform(" not in plan[counted.start():].split("\n", 1)[1]
