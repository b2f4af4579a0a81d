"""Convert camera requests and their attached files into raw log rows."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    max_by,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from platebook.functions.clock import Clock, arrival_time
from platebook.functions.images import NO_IMAGE, image_name
from platebook.schemas import STRING, columns

REQUEST_LINE_SCHEMA = columns(
    plate=STRING, location=STRING, area=STRING, received_at=STRING
)
"""Schema of a JSON request. Non-string values are read as their JSON representation."""

ACCEPTED = "accepted"
MALFORMED = "malformed"
BAD_TIME = "bad_time"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An ISO 8601 date and time, in basic or extended format, with Z or an offset.
_ISO_INSTANT_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"

# Captures everything up to the next number outside a JSON string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def only_last_files(files: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``capture_id`` and any extra ``keys``, keeping the highest ``seq``, then the greatest ``path``.

    Columns are aggregated separately so that column pruning can skip the file contents when they are unused.
    """
    value_cols = (name for name in files.columns if name not in ("capture_id", *keys))
    agg_exprs = (max_by(name, struct("seq", "path")).alias(name) for name in value_cols)
    return files.groupBy("capture_id", *keys).agg(*agg_exprs)


def to_sightings(
    requests: DataFrame, files: DataFrame | None, clock: Clock
) -> DataFrame:
    """Add ``created_at`` (local time) and the ``image`` name ('' if there is no file) to each request."""
    timestamped = requests.withColumn(
        "created_at", arrival_time(col("received_at"), clock)
    )
    if files is None:
        return timestamped.withColumn("image", lit(NO_IMAGE))
    file_flags = files.select("capture_id", lit(True).alias("has_file")).distinct()
    filename = image_name(col("location"), col("plate"), col("created_at"))
    return (
        timestamped.join(file_flags, "capture_id", "left")
        .withColumn("image", when(col("has_file"), filename).otherwise(NO_IMAGE))
        .drop("has_file")
    )


def parse_lines(lines: DataFrame, clock: Clock) -> DataFrame:
    """Parse each line's JSON ``body``, adding an ``outcome`` and, for accepted lines, the request fields.

    A line is ``MALFORMED`` unless it is exactly one JSON object, and ``BAD_TIME`` if its timestamp is
    invalid. Missing fields are null, and a missing timestamp defaults to the clock's time. Numbers are
    preserved verbatim, since a plate such as 30E12345 can look like one.
    """
    # Spark would round numbers, so quote them before parsing, with a random marker that won't collide with the input.
    marker = uuid4().hex
    escaped_body = regexp_replace("body", _NEXT_NUMBER_PATTERN, f'$1"#{marker}$2"')
    raw_timestamp = col("request.received_at")
    outcome = (
        when(col("request").isNull(), MALFORMED)
        .when(raw_timestamp.isNotNull() & col("instant").isNull(), BAD_TIME)
        .otherwise(ACCEPTED)
    )
    string_fields = ("plate", "location", "area")
    fields = {
        name: regexp_replace(col("request")[name], f'"?#{marker}([^"]*)"?', "$1")
        for name in string_fields
    }
    fields["created_at"] = arrival_time(col("instant"), clock)
    return (
        _with_parsed_request(lines, escaped_body)
        .withColumn("instant", _parse_iso_instant(raw_timestamp))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: when(col("outcome") == ACCEPTED, value)
                for name, value in fields.items()
            }
        )
        .drop("request", "instant")
    )


def _with_parsed_request(lines: DataFrame, escaped_body: Column) -> DataFrame:
    """Parse ``escaped_body`` into a ``request`` column, which is null unless ``body`` is exactly one JSON object.

    Spark's parser ignores anything after the first value, so the body is wrapped in an array to force a full
    parse. A second array with an extra element detects input that closes the bracket itself.
    """
    parsed = from_json(
        concat(lit("["), escaped_body, lit("]")),
        ArrayType(REQUEST_LINE_SCHEMA),
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = json_array_length(concat(lit("["), "body", lit(",0]"))) == 2
    request = when(is_single_value & (array_size("request") == 1), get("request", 0))
    return lines.withColumn("request", parsed).withColumn("request", request)


def _parse_iso_instant(text: Column) -> Column:
    """Parse ISO 8601 to whole seconds, or null if invalid. A plain cast would also accept dates and zoneless times."""
    extended = regexp_replace(text, _ISO_INSTANT_PATTERN, "$1-$2-$3T$4:$5:$6$7")
    return when(
        text.rlike(_ISO_INSTANT_PATTERN),
        regexp_replace(extended, r":(?!\d)", ":00").try_cast("timestamp"),
    )
