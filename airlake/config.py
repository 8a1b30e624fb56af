"""Parameters of the pipeline and the fixed values it relies on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Pollutant codes kept from the feed, with their labels and WHO 24-hour guidelines (ug/m3).
# P0 has no guideline.
POLLUTANTS: tuple[tuple[int, str, str, Decimal | None], ...] = (
    (1, "P0", "PM1", None),
    (2, "P1", "PM10", Decimal(45)),
    (3, "P2", "PM2.5", Decimal(15)),
)
POLLUTANT_CODES = tuple(code for _, code, _, _ in POLLUTANTS)
PM25_KEY = 3
PM10_KEY = 2
PM25_THRESHOLD = 15

# The five quality rules, in the order their names appear in a reasons list.
RULES = ("completeness", "accuracy", "consistency", "freshness", "uniqueness")

# Ile-de-France box of the public dashboard, edges included.
BBOX_LAT = (Decimal("48.5"), Decimal("49.1"))
BBOX_LON = (Decimal("1.9"), Decimal("2.9"))

# Air bands of the public page: good up to 15, moderate up to 30, poor above; heat scale top.
BAND_GOOD_MAX = 15
BAND_MODERATE_MAX = 30
HEAT_SCALE_MAX = 40

LOCAL_TIMEZONE = "Europe/Paris"
PIPELINE_ID = "air_ingest_15min"
STATUS_LOADED = "loaded"
STATUS_ALERT = "quality_alert"
SLOT_MINUTES = 15


@dataclass(frozen=True)
class QualityParams:
    """Thresholds of the quality rules and of the load gate."""

    value_max: float = 999.0
    max_age_minutes: int = 60
    future_tolerance_minutes: int = 5
    min_conformity_pct: float = 50.0


@dataclass(frozen=True)
class ScopeParams:
    """The dashboard scope: PM2.5, outdoor, inside the box, within a trailing window.

    ``as_of`` None means the latest fact instant.
    """

    as_of: dt.datetime | None = None
    window: dt.timedelta = dt.timedelta(hours=24)


DAY = dt.timedelta(hours=24)
WEEK = dt.timedelta(days=7)
