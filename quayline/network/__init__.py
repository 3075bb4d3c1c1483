"""Graph analyses of ports and passengers."""

from quayline.network.contacts import cabin_contact_groups
from quayline.network.ports import (
    earliest_arrivals,
    port_hops,
    port_importance,
    port_sea_distances,
)

__all__ = [
    "cabin_contact_groups",
    "earliest_arrivals",
    "port_hops",
    "port_importance",
    "port_sea_distances",
]
