"""Dense regions and connected components against plain Python."""

import math
import random

from emberlens.operators.components import connected_components
from emberlens.plans.fire_regions import dense_regions, fire_place_clusters


def km(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def by_hand(places, close_km=0.15, least=10):
    close = {p: [q for q in places if km(p, q) <= close_km] for p in places}
    core = {p for p in places if len(close[p]) >= least}
    region, number = {}, 0
    for p in sorted(core):
        if p not in region:
            number += 1
            region[p], todo = number, [p]
            while todo:
                for q in close[todo.pop()]:
                    if q in core and q not in region:
                        region[q] = number
                        todo.append(q)
    for p in places:
        if p not in core and (near := [q for q in close[p] if q in core]):
            region[p] = region[min(near, key=lambda q: (km(p, q), q))]
    members = {r: [p for p in region if region[p] == r] for r in set(region.values())}
    order = sorted(members, key=lambda r: (-sum(places[p] for p in members[r]), min(members[r])))
    return {(*p, n, p in core, order.index(region[p]) + 1 if p in region else None) for p, n in places.items()}


def test_regions_match_a_search_by_hand(spark):
    draw = random.Random(3)
    ring = [(-122.4 + 0.01 * math.cos(i / 40) + draw.gauss(0, 2e-4), 37.75 + 0.008 * math.sin(i / 40) + draw.gauss(0, 2e-4)) for i in range(250)]
    blobs = [(draw.choice([-122.43, -122.4]) + draw.gauss(0, 8e-4), 37.75 + draw.gauss(0, 8e-4)) for _ in range(150)]
    places = {p: draw.randint(1, 5) for p in ring + blobs + [(-122.5 + 0.01 * i, 37.7) for i in range(20)]}
    found = dense_regions(spark.createDataFrame([(*p, n) for p, n in places.items()], "x double, y double, n_calls bigint"))
    assert {tuple(r) for r in found.collect()} == by_hand(places)


def test_regions_of_the_log(spark, sf0001):
    found = [tuple(r) for r in fire_place_clusters(spark, sf0001).collect()]
    assert set(found) == by_hand({(x, y): n for x, y, n, *_ in found})


def test_components_of_chains_hubs_and_loose_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(400, 440)] + [(7, 7), (9, 8), (8, 9)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 400 for i in [*range(400, 440), 500]} | {8: 8, 9: 8}
