"""Job parameters and validation. Invalid values raise ValueError before Spark does any work."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime

DEFAULT_GAP_MINUTES = 5


def gap_seconds(gap_minutes: int) -> int:
    """Validate the session gap, the minimum inactivity that starts a new session, and convert it to seconds."""
    if (
        isinstance(gap_minutes, bool)
        or not isinstance(gap_minutes, int)
        or gap_minutes <= 0
    ):
        raise ValueError(
            f"the session gap must be a whole number of minutes above 0, not {gap_minutes!r}"
        )
    return gap_minutes * 60


def require_non_blank(value: str | None, label: str) -> str:
    """Validate that `value` is a non-blank string and return it."""
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"{label} is required, but got {value!r}")
    return value


def normalize_input_paths(paths: str | list[str] | tuple[str, ...] | None) -> list[str]:
    """Normalize a path or sequence of paths to a list. At least one path is required."""
    if not paths:
        raise ValueError("at least one input path is required")
    return [
        require_non_blank(path, "an input path")
        for path in ([paths] if isinstance(paths, str) else paths)
    ]


def parse_day(value: date | str | None, label: str = "the day") -> date:
    """Parse a string in strict yyyy-MM-dd format. A date is returned unchanged."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if not isinstance(value, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise ValueError(f"{label} is required as yyyy-MM-dd, but got {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError:
        raise ValueError(f"{label} is not a real date: {value!r}") from None


@dataclass(frozen=True)
class DayRange:
    """Inclusive range of Seoul dates from `first` to `last`. Either bound may be a yyyy-MM-dd string."""

    first: date
    last: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "first", parse_day(self.first, "the first day"))
        object.__setattr__(self, "last", parse_day(self.last, "the last day"))
        if self.last < self.first:
            raise ValueError(
                f"the last day ({self.last}) is before the first ({self.first})"
            )

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1
