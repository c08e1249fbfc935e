"""Source-specific settings: ransomware flag values, date formats and window direction."""

from collections.abc import Sequence
from dataclasses import dataclass

from breachlens.functions.dates import DATE_FORMATS
from breachlens.functions.risk import TRUTHY_VALUES

WINDOW_DIRECTIONS = ("forward", "trailing")


@dataclass(frozen=True)
class Settings:
    """Settings for parsing input and building marts, shared by all jobs on a warehouse.

    Attributes:
        ransomware_words: Catalog values that indicate ransomware use (case-insensitive).
        date_formats: Date formats for exports, loads and feeds, tried in order.
        window_direction: Whether a month's 30- and 90-day windows start on its first day
            (``forward``) or end just before it (``trailing``).
    """

    ransomware_words: Sequence[str] = TRUTHY_VALUES
    date_formats: Sequence[str] = DATE_FORMATS
    window_direction: str = "forward"

    def __post_init__(self) -> None:
        if self.window_direction not in WINDOW_DIRECTIONS:
            raise ValueError(f"The window direction must be one of {WINDOW_DIRECTIONS}")
