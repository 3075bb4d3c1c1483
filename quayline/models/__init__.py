"""Prediction, segmentation and recommendation models trained on the stored tables."""

from quayline.models.demand import forecast_port_demand
from quayline.models.durations import predict_cruise_duration
from quayline.models.recommendations import recommend_destinations
from quayline.models.segments import segment_clients
from quayline.models.unpaid import predict_unpaid_tickets

__all__ = [
    "forecast_port_demand",
    "predict_cruise_duration",
    "predict_unpaid_tickets",
    "recommend_destinations",
    "segment_clients",
]
