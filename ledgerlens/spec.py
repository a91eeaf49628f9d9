"""Parameters of the indicator jobs and the names of their output columns.

Every operator takes an :class:`IndicatorSpec`, so the same code serves any
window length, category grid or column naming.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

UTC = _dt.timezone.utc

# Seconds in one day; all durations are whole seconds.
DAY = 86_400


@dataclass(frozen=True)
class IndicatorSpec:
    """Window, state lifetime and the tracked category grid.

    ``types`` and ``directions`` are compared with the message text exactly:
    ``ATM`` or `` atm`` are not ``atm``.
    """

    window_seconds: int = 2 * DAY
    ttl_seconds: int = 2 * DAY
    # Tracked transaction types and directions, in output order.
    types: tuple[str, ...] = ("atm", "check")
    directions: tuple[str, ...] = ("dep", "credit")
    # Allowed event-time disorder of the rolling and the snapshot stream.
    rolling_watermark_seconds: int = 5 * 60
    snapshot_watermark_seconds: int = 10 * 60
    # Time bucket used to split a user's rows for skew-safe rolling windows.
    # It must divide the window.
    bucket_seconds: int = 3_600
    cells: tuple[tuple[str, str], ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "cells", tuple((t, d) for t in self.types for d in self.directions)
        )
        if self.window_seconds % self.bucket_seconds:
            raise ValueError("bucket_seconds must divide window_seconds")

    @property
    def window_label(self) -> str:
        """``2d`` for two days, ``36h`` for 36 hours, ``90s`` otherwise."""
        w = self.window_seconds
        if w % DAY == 0:
            return f"{w // DAY}d"
        if w % 3600 == 0:
            return f"{w // 3600}h"
        return f"{w}s"

    def snapshot_columns(self) -> list[str]:
        """Indicator names of the snapshot job: ``last_2d_tot_atm_dep`` ..."""
        lab = self.window_label
        return [
            f"last_{lab}_{stat}_{t}_{d}"
            for t, d in self.cells
            for stat in ("tot", "avg", "max", "min")
        ]

    def rolling_columns(self) -> list[str]:
        """Indicator names of the rolling job: ``last_2d_atm_dep_sum`` ..."""
        lab = self.window_label
        return [
            f"last_{lab}_{t}_{d}_{stat}"
            for t, d in self.cells
            for stat in ("sum", "avg", "max", "min")
        ]


DEFAULT_SPEC = IndicatorSpec()

# Default evaluation time of the snapshot queries.
DEFAULT_AS_OF = _dt.datetime(2025, 3, 15, 0, 0, 0, tzinfo=UTC)
# Time at which the rolling job loads its history, before any live message.
DEFAULT_HISTORY_ARRIVAL = _dt.datetime(2025, 3, 1, 0, 0, 0, tzinfo=UTC)
# Default processing time of the state-expiry report.
DEFAULT_EXPIRY_CHECK = _dt.datetime(2025, 3, 8, 0, 0, 0, tzinfo=UTC)


def to_utc(ts: _dt.datetime | str) -> _dt.datetime:
    """Read ``YYYY-MM-DD HH:MM:SS`` (or a naive datetime) as UTC."""
    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)
