"""Run date helpers. ``as_of`` defaults to today, and a run for an earlier date is a replay.

A replay excludes traffic and loads that arrived after its date, so its result is reproducible.
A run for today includes all data received so far.
"""

from __future__ import annotations

from datetime import date

_pinned: date | None = None


def today() -> date:
    return _pinned or date.today()


def pin_today(day: date | None) -> None:
    """Override today's date in this process, e.g. for static datasets. Pass None to reset."""
    global _pinned
    _pinned = day


def is_replay(as_of: date) -> bool:
    return as_of < today()
