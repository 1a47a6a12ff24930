"""Configuration that varies by survey wave and daily run."""

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Campaign:
    """Settings for one daily run of a fieldwork wave.

    Jobs never read the system clock: ``run_time`` is an input, so a retry writes the same rows.
    """

    wave: str
    run_time: datetime
    field_start: date
    in_house_cutoff: datetime

    @property
    def run_date(self) -> date:
        return self.run_time.date()


CURRENT_CAMPAIGN = Campaign(
    wave="Wave 8",
    run_time=datetime(2024, 3, 12, 6, 27),
    field_start=date(2024, 2, 5),
    in_house_cutoff=datetime(2023, 12, 12),
)
