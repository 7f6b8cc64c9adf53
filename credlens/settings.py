"""Default study settings. Each can be overridden by a parameter of the jobs that use it."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends ({self.end}) before it starts ({self.start})"
            )


STUDY_PERIOD = Period(date(2019, 1, 1), date(2022, 12, 31))

# File number at which an import starts.
FIRST_FILE_NUMBER = 414_700

# A password token is classified as weak when its row count exceeds this threshold.
WEAK_THRESHOLD = 500

FOCUS_COUNTRY = "US"

# Fallback labels for missing values and for domains with no provider ecosystem.
UNKNOWN = "UNKNOWN"
OTHER_ECOSYSTEM = "Other"
