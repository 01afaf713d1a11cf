"""Nearest vehicles against a comparison of every request with every vehicle."""

from __future__ import annotations

import numpy as np
import pytest

from tailpipe.operators import neighbours
from tailpipe.plans.requests import encode_requests
from tailpipe.plans.similar import find_similar
from tailpipe.schema import FEATURES, LABEL
from tailpipe.sources import tables


def plain(requests, vehicles, k: int) -> dict[int, tuple]:
    rows = [[None if r[c] is None else float(r[c]) for c in [*FEATURES, LABEL]] for r in vehicles.collect()]
    known = np.array([v for v in rows if None not in v and np.isfinite(v).all()]).reshape(-1, 11)
    scales = known[:, :5].std(axis=0) if len(known) else np.ones(5)
    scales[scales == 0] = 1
    out = {}
    for r in encode_requests(requests).collect():
        x = np.array(r.features)
        own = known[(known[:, 5:10] == x[5:]).all(axis=1)]
        distance = np.sqrt((((own[:, :5] - x[:5]) / scales) ** 2).sum(axis=1))
        near = distance <= np.sort(distance)[: k][-1:].sum() * (1 + 1e-9)
        labels = own[near, 10]
        out[r.request_id] = (len(labels), distance[near].max(), labels.mean(), labels.min(), labels.max()) if len(labels) else (0, *[None] * 4)
    return out


@pytest.mark.parametrize("size, k", [(2_000, 10), (20, 10), (3, 25)])
def test_equal_to_comparing_all(spark, sf001, monkeypatch, size, k):
    """With one cell, many, and cells that hold fewer than ``k`` vehicles."""
    monkeypatch.setattr(neighbours, "CELL_POINTS", size)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 50)
    requests, vehicles = tables.prediction_requests(spark, sf001), tables.vehicle_rows(spark, sf001)
    # No vehicle of one fuel, and every other vehicle twice.
    vehicles = vehicles.where("Fuel_Type_E is null or not Fuel_Type_E")
    vehicles = vehicles.union(vehicles.where("row_id % 2 = 0"))
    want = plain(requests, vehicles, k)
    found = {r[0]: tuple(r)[1:] for r in find_similar(requests, vehicles, k).collect()}
    assert found.keys() == want.keys()
    for request, (count, *rest) in want.items():
        assert found[request][0] == count, request
        assert (rest[0] is None and found[request][1:] == tuple(rest)) or np.allclose(found[request][1:], rest, rtol=1e-9, atol=1e-12)
    assert any(v[0] == 0 for v in want.values()) and any(v[0] > k for v in want.values())


def test_no_vehicles(spark, sf001):
    requests = tables.prediction_requests(spark, sf001)
    found = find_similar(requests, tables.vehicle_rows(spark, sf001).limit(0)).collect()
    assert len(found) == encode_requests(requests).count()
    assert {tuple(r)[1:] for r in found} == {(0, None, None, None, None)}


def test_only_points_within_reach_are_returned():
    """All equally near ones too, far from the origin as well."""
    points = np.array([[1e3 + i // 2, 5.0] for i in range(40)])
    asked = np.array([[1e3, 5.0], [1e3 + 10, 5.0]])
    query, point = neighbours._candidates(asked, points, np.array([1.0, np.inf]), 5)
    assert sorted(point[query == 0]) == [0, 1, 2, 3]
    assert sorted(point[query == 1]) == [18, 19, 20, 21, 22, 23]


def test_cells_beyond_the_radius_are_left_out():
    """A cell within the radius along each axis alone may still be too far; one at radius 0 is the point's own."""
    cells = neighbours.Cells()
    corners = np.array([[0.0, 0.0], [0.0, 10.0], [10.0, 0.0], [10.0, 10.0]])
    cells.roots["X"] = cells.add(corners, 1)
    asked, radius = np.array([[1.0, 1.0], [1.0, 1.0], [5.0, 5.0]]), np.array([5.0, 6.0, 0.0])
    row, cell = cells.reached(["X"] * 3, asked, radius)
    assert np.bincount(row).tolist() == [3, 4, 1]
    own = cells.reached(["X"], corners[3:], np.zeros(1))[1]
    assert cell[row == 2].tolist() == own.tolist()


def test_nearest_count_repeated_points():
    query, distance, count = np.array([1, 0, 1, 1, 0]), np.array([2.0, 1.0, 1.0, 2.0, 3.0]), np.array([1, 3, 2, 5, 1])
    assert sorted(neighbours._nearest(query, distance, count, 3)) == [0, 1, 2, 3]
    assert len(neighbours._nearest(query[:0], distance[:0], count[:0], 3)) == 0
