"""Native column expressions used by the analyses."""

from vigil.functions.expressions import (
    EARTH_RADIUS_KM,
    elapsed_hours,
    elapsed_micros,
    first_label,
    haversine_km,
    hour_of_day,
    in_values,
    is_true,
    mad_with_fallback,
    midnight,
    naive_timestamp,
    nan_to_null,
    outside_shift,
    robust_z_score,
    travel_speed_kmh,
    whole_days,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "elapsed_hours",
    "elapsed_micros",
    "first_label",
    "haversine_km",
    "hour_of_day",
    "in_values",
    "is_true",
    "mad_with_fallback",
    "midnight",
    "naive_timestamp",
    "nan_to_null",
    "outside_shift",
    "robust_z_score",
    "travel_speed_kmh",
    "whole_days",
]
