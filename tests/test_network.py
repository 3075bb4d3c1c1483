"""Test the graph jobs against reference implementations of standard algorithms."""

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from quayline import network
from tests.compare import assert_same_rows
from tests.snapshots import Rows, small_snapshot, read_snapshot, make_records


@pytest.fixture(params=["whole", "in parts"])
def graph_source(request):
    if request.param == "whole":
        return request.getfixturevalue("sample")
    request.getfixturevalue("small_tasks")
    return request.getfixturevalue("storm")


def itineraries(tables: Rows) -> dict[int, list[int]]:
    ports_by_cruise = defaultdict(list)
    for call in sorted(tables["portincruise"], key=lambda call: call["numberincruise"]):
        ports_by_cruise[call["cruiseid"]].append(call["portid"])
    return ports_by_cruise


def all_pairs_distances(tables: Rows, edge_weight) -> tuple[list[int], np.ndarray]:
    """Compute all-pairs shortest paths with Floyd-Warshall over the edges between consecutive port calls."""
    ports = tables["seaport"]
    index = {port["portid"]: i for i, port in enumerate(ports)}
    distance = np.full((len(ports), len(ports)), np.inf)
    for route in itineraries(tables).values():
        for a, b in pairwise(route):
            if a in index and b in index:
                distance[index[a], index[b]] = edge_weight(
                    ports[index[a]], ports[index[b]]
                )
    np.fill_diagonal(distance, 0)
    for via in range(len(ports)):
        distance = np.minimum(distance, distance[:, [via]] + distance[[via], :])
    return list(index), distance


def busiest_port(portids) -> int:
    return min(Counter(portids).items(), key=lambda item: (-item[1], item[0]))[0]


def great_circle(a: dict, b: dict) -> float:
    lat, lon = np.radians(
        [[float(port[axis]) for port in (a, b)] for axis in ("latitude", "longitude")]
    )
    u, v = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    return 3440.065 * np.arctan2(np.linalg.norm(np.cross(u, v)), u @ v)


def test_hops_match_floyd_warshall(spark, graph_source):
    ports, hops = all_pairs_distances(read_snapshot(graph_source), lambda a, b: 1)
    expected = [
        (ports[a], ports[b], int(hops[a, b]))
        for a, b in np.argwhere(np.isfinite(hops))
        if a != b
    ]
    assert_same_rows(network.port_hops(spark, graph_source), expected)


def test_hops_have_no_depth_limit(spark, snapshot):
    tables = {
        "seaport": [small_snapshot()["seaport"][0] | {"portid": n} for n in range(200)],
        "portincruise": make_records(
            "numberincruise portid", *[(n, n) for n in range(200)], cruiseid=1
        ),
    }
    hops_df = network.port_hops(spark, snapshot(tables))
    assert_same_rows(hops_df, [(a, b, b - a) for b in range(200) for a in range(b)])


def test_sea_distances_match_floyd_warshall(spark, graph_source):
    tables = read_snapshot(graph_source)
    ports, miles = all_pairs_distances(tables, great_circle)
    start = ports.index(
        busiest_port(
            call["portid"] for call in tables["portincruise"] if call["portid"] in ports
        )
    )
    expected = {
        port: distance
        for port, distance in zip(ports, miles[start])
        if np.isfinite(distance)
    }
    assert dict(
        network.port_sea_distances(spark, graph_source).collect()
    ) == pytest.approx(expected, abs=1e-6)


def test_earliest_arrivals_match_connection_scan(spark, graph_source):
    tables = read_snapshot(graph_source)
    known_ports = {port["portid"] for port in tables["seaport"]}
    routes = itineraries(tables)
    sailings = [
        (
            cruise["depdate"],
            cruise["ardate"],
            [port for port in routes[cruise["cruiseid"]] if port in known_ports],
        )
        for cruise in tables["cruise"]
        if cruise["ardate"] > cruise["depdate"]
    ]
    arrival = {
        busiest_port(port for *_, route in sailings for port in route): date(2024, 7, 1)
    }
    for depdate, ardate, route in sorted(sailings):
        boarded = False
        for port in route:
            if boarded:
                arrival[port] = min(arrival.get(port, date.max), ardate)
            boarded |= arrival.get(port, date.max) <= depdate
    assert len(arrival) > 1
    assert_same_rows(network.earliest_arrivals(spark, graph_source), arrival.items())


def test_importance_matches_pagerank(spark, graph_source):
    tables = read_snapshot(graph_source)
    index = {port["portid"]: i for i, port in enumerate(tables["seaport"])}
    port_index_by_call = {
        call["numberincruise"]: index.get(call["portid"])
        for call in tables["portincruise"]
    }
    weights = np.zeros((len(index), len(index)))
    for booking in tables["ticket"] + tables["shipmanifest"]:
        a = port_index_by_call.get(booking["fromport"])
        b = port_index_by_call.get(booking["toport"])
        if booking["paymentdate"] and None not in (a, b) and a != b:
            weights[a, b] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions.T,
        np.full(len(index), 0.15 / len(index)),
    )
    assert dict(
        network.port_importance(spark, graph_source).collect()
    ) == pytest.approx(dict(zip(index, scores)))


def test_contact_groups_match_connected_components(spark, graph_source):
    tables = read_snapshot(graph_source)
    clients = {client["clientid"] for client in tables["shipclient"]}
    tickets = [
        ticket
        for ticket in tables["ticket"]
        if ticket["paymentdate"] and ticket["clientid"] in clients
    ]
    groups, clients_by_cabin_leg = {
        ticket["clientid"]: {ticket["clientid"]} for ticket in tickets
    }, defaultdict(list)
    for ticket in tickets:
        for call in tables["portincruise"]:
            if ticket["fromport"] <= call["numberincruise"] < ticket["toport"]:
                clients_by_cabin_leg[
                    ticket["shipid"], ticket["cabinid"], call["numberincruise"]
                ].append(ticket["clientid"])
    for occupants in clients_by_cabin_leg.values():
        merged = set().union(*(groups[client] for client in occupants))
        groups |= dict.fromkeys(merged, merged)
    expected = [(client, min(group), len(group)) for client, group in groups.items()]
    assert_same_rows(network.cabin_contact_groups(spark, graph_source), expected)
