"""Store the daily sketches used for approximate distinct plate counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from platebook.functions.dates import month_label
from platebook.operators.days import DateWindow
from platebook.reports.estimates import daily_plate_sketches
from platebook.schemas import BINARY, DATE, FACTS, LONG, STRING, Table, columns
from platebook.sources.warehouse import Change, Warehouse

PLATE_SKETCHES = Table(
    "plate_sketches",
    columns(
        full_date=DATE, location_key=LONG, sightings=LONG, sketch=BINARY, month=STRING
    ),
    partition_by="month",
    sort_by=("full_date",),
)


def refresh_sketches(warehouse: Warehouse, window: DateWindow | None = None) -> None:
    """Replace the sketches for the days in ``window``, or for all days if no window is given."""
    with warehouse.change() as change:
        change.delete(
            PLATE_SKETCHES, col("full_date").between(*window) if window else lit(True)
        )
        change.append(
            PLATE_SKETCHES,
            build_sketches(change, window).withColumn(
                "month", month_label(col("full_date"))
            ),
        )


def build_sketches(change: Change, window: DateWindow | None) -> DataFrame:
    """Build sketches for the days in ``window``, reading only the fact partitions for those days."""
    if not window:
        return daily_plate_sketches(change.read(FACTS))
    start_key, end_key = (int(f"{day:%Y%m%d}") for day in window)
    return daily_plate_sketches(
        change.read(FACTS, range(start_key, end_key + 1))
    ).filter(col("full_date").between(*window))
