"""Naming of camera images."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit

from platebook.functions.clock import format_compact_time

NO_IMAGE = ""
"""Sentinel image name for a sighting with no attached file."""


def image_name(location: Column, plate: Column, seen_at: Column) -> Column:
    """Build ``<location>-<plate>-<yyyyMMddHHmmss>.jpg``, treating a null location or plate as empty.

    The name is built from unvalidated camera input and is not unique across sightings, so it is only
    stored as a value and never used as a path.
    """
    name_parts = [coalesce(part, lit("")) for part in (location, plate)]
    return concat(
        concat_ws("-", *name_parts, format_compact_time(seen_at)), lit(".jpg")
    )
