"""Reports on the stored tables. Each takes (spark, source) and returns a DataFrame."""

from quayline.reports.captains import (
    available_captains,
    busiest_captains,
    busiest_passenger_captains,
    captain_workload,
)
from quayline.reports.clients import client_activity, client_activity_exact
from quayline.reports.cruises import (
    cruise_itineraries,
    cruise_margin,
    cruise_revenue,
    sailing_load_factors,
)
from quayline.reports.estimates import (
    approx_active_clients,
    approx_heavy_clients,
    approx_port_clients,
    approx_price_quantiles,
)
from quayline.reports.fleet import (
    decommission_summary,
    retired_ship_careers,
    ship_activity,
    ship_activity_exact,
)
from quayline.reports.payments import monthly_revenue, payment_lead_times
from quayline.reports.traffic import (
    cargo_type_volumes,
    country_flows,
    port_throughput,
    top_routes_by_year,
)

__all__ = [
    "approx_active_clients",
    "approx_heavy_clients",
    "approx_port_clients",
    "approx_price_quantiles",
    "available_captains",
    "busiest_captains",
    "busiest_passenger_captains",
    "captain_workload",
    "cargo_type_volumes",
    "client_activity",
    "client_activity_exact",
    "country_flows",
    "cruise_itineraries",
    "cruise_margin",
    "cruise_revenue",
    "decommission_summary",
    "monthly_revenue",
    "payment_lead_times",
    "port_throughput",
    "retired_ship_careers",
    "sailing_load_factors",
    "ship_activity",
    "ship_activity_exact",
    "top_routes_by_year",
]
