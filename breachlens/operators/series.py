"""Gap-filled time series and day windows, built from daily or monthly totals without range joins.

Every input has at most one row per group and day or month, so the date range bounds its size.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from breachlens.functions.dates import month_start
from breachlens.functions.numbers import null_to_zero

# A monthly series covers the as-of month plus this many preceding months.
HISTORY_MONTHS = 36

# Named ranges of day offsets from the start of a month: ``range(30)``, ``range(-90, 0)``, or
# ``None`` for the calendar month itself.
Windows = Mapping[str, range | None]

_SHORTEST_MONTH_DAYS = 28


def months_before(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


def fill_missing_months(
    monthly: DataFrame,
    as_of: date,
    history: int = HISTORY_MONTHS,
    group: Sequence[str] = (),
    nullable_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``period_start``, from ``history`` months back to ``as_of``.

    All other columns are measures. Missing months are filled with 0, or null for measures in
    ``nullable_cols``. A group is included even if all its rows fall outside the date range. Without
    group columns, even an empty input produces every month.
    """
    measures = [
        name for name in monthly.columns if name not in (*group, "period_start")
    ]
    start_month = months_before(as_of, history)
    entry = struct("period_start", struct(*measures))
    entry_in_range = when(col("period_start").between(start_month, as_of), entry)
    # Each group's map is bounded by the number of months in the series.
    measures_by_month = map_from_entries(collect_list(entry_in_range))
    grouped = monthly.groupBy(*group).agg(measures_by_month.alias("_rows"))
    month_spine = grouped.withColumn("_step", explode(sequence(lit(0), lit(history))))
    period_start = add_months(lit(start_month), "_step")
    values = try_element_at("_rows", period_start)
    return month_spine.select(
        *group,
        period_start.alias("period_start"),
        *(
            (values[m] if m in nullable_cols else null_to_zero(values[m])).alias(m)
            for m in measures
        ),
    )


def sum_monthly_windows(
    daily: DataFrame, date_col: str, amount_col: str, windows: Windows
) -> DataFrame:
    """Sum a daily amount over windows that are anchored at each ``period_start``.

    Each daily row is exploded to the few months whose windows could include it.
    """
    day_ranges = [days for days in windows.values() if days is not None]
    months_back = math.ceil(
        max([0, *(days.stop for days in day_ranges)]) / _SHORTEST_MONTH_DAYS
    )
    months_ahead = math.ceil(
        max([0, *(-days.start for days in day_ranges)]) / _SHORTEST_MONTH_DAYS
    )
    exploded = daily.withColumn(
        "_step", explode(sequence(lit(-months_back), lit(months_ahead)))
    )
    anchored = exploded.withColumn(
        "period_start", add_months(month_start(col(date_col)), "_step")
    )
    offset = datediff(date_col, "period_start")
    sums = []
    for name, days in windows.items():
        in_window = (
            col("_step") == 0
            if days is None
            else offset.between(days.start, days.stop - 1)
        )
        sums.append(F.sum(when(in_window, col(amount_col)).otherwise(0)).alias(name))
    return anchored.groupBy("period_start").agg(*sums)
