"""Track which days of the daily marts are complete and up to date."""

import threading
from collections.abc import Iterable
from datetime import date

from tallyhouse.audit.progress import ProgressStore
from tallyhouse.periods import ONE_DAY, Period
from tallyhouse.schemas import BALANCES, TURNOVER

_BALANCES_NOTE = f"marts/{BALANCES.name}"
_TURNOVER_NOTE = f"marts/{TURNOVER.name}"


class IncompleteMartsError(RuntimeError):
    """Raised when a job requires mart data for days that are missing or stale."""


class CompletedDays:
    """Tracks the days for which the marts are complete and up to date.

    Turnover is independent for each day. Balances depend on the previous day, so completed balances form a contiguous
    range from the mart's opening day, and changing one day invalidates all later days.
    """

    # Concurrent loads invalidate the same progress entries.
    _lock = threading.RLock()

    def __init__(self, progress: ProgressStore):
        self._progress = progress

    def period(self) -> Period | None:
        """Return the completed balance period. It is empty, starting on the opening day, if even that day is stale."""
        entry = self._progress.get(_BALANCES_NOTE)
        return Period(*map(date.fromisoformat, entry.split())) if entry else None

    def __contains__(self, day: date) -> bool:
        completed = self.period()
        return completed is not None and completed.first <= day <= completed.last

    def reopen_on(self, day: date) -> None:
        """Reset balance progress before the mart is initialized from this day's snapshot."""
        self._record(day, day - ONE_DAY)

    def extend(self, computed: Period) -> None:
        """Mark newly computed balances as complete, but only if they directly follow the completed period."""
        with self._lock:
            completed = self.period()
            if completed and computed.days() and computed.eve == completed.last:
                self._record(completed.first, computed.last)

    def withdraw(self, days: Iterable[date]) -> None:
        """Invalidate balances for these days, and all later ones, before they change.

        The opening day is ignored because it depends only on the snapshot.
        """
        with self._lock:
            completed = self.period()
            if completed and (
                affected_days := [
                    day for day in days if completed.first < day <= completed.last
                ]
            ):
                self._record(completed.first, min(affected_days) - ONE_DAY)

    def outdate_from(self, day: date, *, turnover: bool) -> None:
        """Invalidate balances, and optionally turnover, from ``day`` onward before their source data changes."""
        with self._lock:
            if (completed := self.period()) and day <= completed.last:
                self._record(completed.first, max(day, completed.first) - ONE_DAY)
            if turnover and (days := self.turnover_days()):
                self.note_turnover(
                    {turnover_day for turnover_day in days if turnover_day < day}
                )

    def turnover_days(self) -> set[date]:
        return set(
            map(date.fromisoformat, (self._progress.get(_TURNOVER_NOTE) or "").split())
        )

    def note_turnover(self, days: set[date]) -> None:
        self._progress.record(_TURNOVER_NOTE, " ".join(map(str, sorted(days))))

    def _record(self, first: date, last: date) -> None:
        self._progress.record(_BALANCES_NOTE, f"{first} {last}")
