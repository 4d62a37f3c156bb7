"""Sun position as Column expressions, so day/night labels stay inside whole-stage codegen.

Declination and the equation of time follow Spencer's Fourier series (Spencer 1971); the hour
angle uses true solar time at the station's longitude. Accuracy is a few hundredths of a
degree, well inside the tolerance needed to label half-hours day or night.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def solar_elevation(ts: Column, lat: Column, lon: Column) -> Column:
    """Elevation of the sun's centre above the horizon in degrees, without refraction."""
    secs = F.unix_seconds(ts)
    day_start = secs - F.pmod(secs, F.lit(86400))
    doy = F.dayofyear(F.timestamp_seconds(day_start)).cast("double")
    hours = F.pmod(secs, F.lit(86400)).cast("double") / 3600.0
    g = F.lit(2.0 * math.pi / 365.0) * (doy - 1.0 + (hours - 12.0) / 24.0)
    decl = (
        F.lit(0.006918)
        - 0.399912 * F.cos(g)
        + 0.070257 * F.sin(g)
        - 0.006758 * F.cos(2 * g)
        + 0.000907 * F.sin(2 * g)
        - 0.002697 * F.cos(3 * g)
        + 0.00148 * F.sin(3 * g)
    )
    eot_min = 229.18 * (
        F.lit(0.000075)
        + 0.001868 * F.cos(g)
        - 0.032077 * F.sin(g)
        - 0.014615 * F.cos(2 * g)
        - 0.040849 * F.sin(2 * g)
    )
    solar_minutes = hours * 60.0 + eot_min + 4.0 * lon
    hour_angle = F.radians(solar_minutes / 4.0 - 180.0)
    phi = F.radians(lat)
    sin_el = F.sin(phi) * F.sin(decl) + F.cos(phi) * F.cos(decl) * F.cos(hour_angle)
    return F.degrees(F.asin(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sin_el))))


def is_daylight(ts: Column, lat: Column, lon: Column) -> Column:
    """True when the sun's centre is above the horizon."""
    return solar_elevation(ts, lat, lon) > 0
