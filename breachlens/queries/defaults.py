"""Default query dates and settings, fixed so that results are reproducible."""

from datetime import date

from breachlens.functions.dates import DATE_FORMATS
from breachlens.functions.risk import TRUTHY_VALUES
from breachlens.settings import Settings

# The reporting date of the stored tables.
AS_OF = date(2024, 3, 15)
# The latest ingestion date of reports in the stored tables.
STORED_UNTIL = date(2024, 3, 31)
# The reporting date once the landed input is merged.
REFRESHED_AS_OF = date(2024, 6, 15)

# Settings to preview: treat the KEV catalog's usual "known" value as true, parse dot-separated
# dates and use trailing windows.
PROPOSED_SETTINGS = Settings(
    (*TRUTHY_VALUES, "known"), (*DATE_FORMATS, "dd.MM.yyyy"), "trailing"
)
