"""Test that cabin contact edges are built per ticket, regardless of how many legs it covers."""

from datetime import date

import pytest

from quayline.network import contacts
from quayline.operators import steps
from tests.compare import assert_same_rows
from tests.snapshots import make_records


@pytest.mark.parametrize(("block_bits", "blocks"), [(steps.BLOCK_BITS, 1), (8, 4)])
def test_long_routes_produce_at_most_one_edge_per_ticket_and_block(
    spark, snapshot, monkeypatch, block_bits, blocks
):
    routes = [
        (1, 1, 0, 600),
        (2, 1, 10, 20),
        (3, 1, 500, 700),
        (4, 1, 700, 900),
        (5, 1, 700, 701),
        (6, 2, 0, 900),
    ]
    routes += [(7, None, 0, 900), (8, None, 0, 900), (9, 1, 50, 50)]
    tables = {
        "portincruise": [{"numberincruise": call} for call in range(1000)],
        "shipclient": [{"clientid": route[0]} for route in routes],
        "ticket": make_records(
            "clientid cabinid fromport toport",
            *routes,
            shipid=1,
            paymentdate=date(2024, 1, 1)
        ),
    }
    original_connected_components = contacts.connected_components
    edge_counts = []

    def spy_connected_components(edges):
        edge_counts.append(edges.count())
        return original_connected_components(edges)

    monkeypatch.setattr(contacts, "connected_components", spy_connected_components)
    monkeypatch.setattr(steps, "BLOCK_BITS", block_bits)
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 2),
        (5, 4, 2),
        *((clientid, clientid, 1) for clientid in range(6, 10)),
    ]
    assert_same_rows(contacts.cabin_contact_groups(spark, snapshot(tables)), expected)
    assert edge_counts[0] <= blocks * len(routes)
