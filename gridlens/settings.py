"""Frozen run settings shared by every operator."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Clock, slot length and report period.

    zone: local clock of the market (Central European time with daylight saving).
    slot_minutes: length of one reading interval.
    period_start / period_end: inclusive local dates used by the period reports.
    period_label: text label the period reports print.
    """

    zone: str = "Europe/Berlin"
    slot_minutes: int = 15
    period_start: dt.date = dt.date(2019, 1, 1)
    period_end: dt.date = dt.date(2025, 12, 31)
    period_label: str = "2019-2025"


DEFAULT = Settings()
