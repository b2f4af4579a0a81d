"""Maintain the calendar dimension."""

from datetime import date

from platebook.functions.dates import FISCAL_OFFSET_MONTHS
from platebook.operators.days import DateWindow, build_calendar
from platebook.schemas import CALENDAR
from platebook.sources.warehouse import Warehouse


def extend_calendar(
    warehouse: Warehouse,
    begin: date,
    end: date,
    fiscal_offset_months: int = FISCAL_OFFSET_MONTHS,
) -> int:
    """Append the missing dates from ``begin`` to ``end`` to the calendar and return the number added.

    Existing dates keep their values, so ranges may overlap.
    """
    days = build_calendar(warehouse.spark, DateWindow(begin, end), fiscal_offset_months)
    with warehouse.change() as change:
        missing_days = days.join(change.read(CALENDAR), "date_key", "left_anti")
        if added_count := missing_days.count():
            change.append(CALENDAR, missing_days)
    return added_count
