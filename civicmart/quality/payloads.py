"""Per-snapshot structure validation, profiling and detection of values that would fail staging.

These checks require no shuffle and never raise on a malformed payload.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.feeds import FEEDS, INCIDENTS, RECORD_CAP, TRANSIT, WEATHER, Feed
from civicmart.functions import json_sql
from civicmart.functions.json_sql import quote, scalar, shape_from_paths
from civicmart.functions.typed_sql import (
    Parser,
    epoch_time,
    integer,
    minute_time,
    number,
    second_time,
    unreadable,
)
from civicmart.models.versions import WEATHER_MEASURES
from civicmart.operators.combine import union_all

# Required top-level keys in a forecast payload.
WEATHER_ROOT_KEYS = ["current_weather", "hourly"]

# Fields that fail staging if unparseable, mapped to the SQL for their leaf values and their parser.
# Measure arrays are truncated to the length of the time array.
_STRICT_FIELDS = {
    WEATHER: {"hourly.time[]": ("document.hourly.time", minute_time)}
    | {
        f"hourly.{key}[]": (
            f"slice(document.hourly.{key}, 1, array_size(document.hourly.time))",
            number,
        )
        for key in WEATHER_MEASURES.values()
    },
    TRANSIT: {
        "Entities[].TripUpdate.Timestamp": (
            "document.Entities.TripUpdate.Timestamp",
            epoch_time,
        )
    },
    INCIDENTS: {"[].requested_datetime": ("document.requested_datetime", second_time)},
}


def has_entities() -> Column:
    """Check whether a transit payload has the documented ``Entities`` array, which may be empty."""
    return F.expr(json_sql.read("raw_data", shape_from_paths(["Entities[].Id"])))[
        "Entities"
    ].isNotNull()


def check_shape(raw: DataFrame, feed: Feed) -> DataFrame:
    """Validate each snapshot's top-level structure and return its ``problem``, if any, and ``verdict``."""
    problem = F.when(~F.expr(json_sql.is_json("raw_data")), "not_json").otherwise(
        _shape_problem(feed)
    )
    status = (
        F.when(F.isnull("problem"), "ok")
        .when(F.col("problem") == "empty", "warning")
        .otherwise("failed")
    )
    return raw.select("ingested_at", problem.alias("problem")).withColumn(
        "verdict", status
    )


def profile_weather(raw: DataFrame) -> DataFrame:
    """Return each forecast's hour count, current conditions, and first-hour humidity and precipitation."""
    current_paths = (
        f"current_weather.{key}" for key in ("temperature", "windspeed", "weathercode")
    )
    hourly_paths = (
        f"hourly.{key}[]" for key in ("time", "relative_humidity_2m", "precipitation")
    )
    return _with_document(raw, *current_paths, *hourly_paths).selectExpr(
        "ingested_at",
        "bigint(array_size(document.hourly.time)) AS hour_count",
        f"{number('document.current_weather.temperature')} AS temperature_c",
        f"{number('document.current_weather.windspeed')} AS wind_speed_kmh",
        f"{integer('document.current_weather.weathercode')} AS weather_code",
        f"{number('get(document.hourly.relative_humidity_2m, 0)')} AS first_humidity_pct",
        f"{number('get(document.hourly.precipitation, 0)')} AS first_precipitation_mm",
    )


def profile_transit(raw: DataFrame) -> DataFrame:
    """Return each transit snapshot's entity count and its first entity's ids and stop update count."""
    id_paths = [
        f"Entities[].{path}"
        for path in ("Id", "TripUpdate.Trip.TripId", "TripUpdate.Trip.RouteId")
    ]
    first_entity = "get(document.Entities, 0)"
    return _with_document(
        raw, "Entities[].TripUpdate.StopTimeUpdates[].StopId", shown=id_paths
    ).selectExpr(
        "ingested_at",
        "bigint(array_size(document.Entities)) AS entity_count",
        f"{scalar(f'{first_entity}.Id')} AS first_entity_id",
        f"{scalar(f'{first_entity}.TripUpdate.Trip.TripId')} AS first_trip_id",
        f"{scalar(f'{first_entity}.TripUpdate.Trip.RouteId')} AS first_route_id",
        f"bigint(array_size({first_entity}.TripUpdate.StopTimeUpdates)) AS first_stop_updates",
    )


def profile_incidents(raw: DataFrame, record_limit: int = RECORD_CAP) -> DataFrame:
    """Return each incident snapshot's record count, possible truncation flag and first record."""
    fields = {
        "first_request_id": "service_request_id",
        "first_service_name": "service_name",
        "first_status": "status_description",
        "first_requested_text": "requested_datetime",
        "first_neighborhood": "neighborhoods_sffind_boundaries",
    }
    return _with_document(
        raw, shown=[f"[].{key}" for key in fields.values()]
    ).selectExpr(
        "ingested_at",
        "bigint(array_size(document)) AS record_count",
        f"array_size(document) <=> {record_limit:d} AS maybe_truncated",
        *(
            f"{scalar(f'get(document, 0).{key}')} AS {name}"
            for name, key in fields.items()
        ),
    )


def find_unparseable_snapshots(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return snapshots that would fail staging, with each invalid value's path, position and text in ``findings``.

    A measure that overflows a double can also fail staging, but is a valid numeric literal and has no finding.
    """
    fields = _STRICT_FIELDS[feed]

    def build_findings(payload_sql: str) -> Column:
        field_findings = ", ".join(
            _findings_sql(path, *field) for path, field in fields.items()
        )
        document = json_sql.let(
            "text", payload_sql, json_sql.read("text", shape_from_paths(fields))
        )
        return F.expr(json_sql.let("document", document, f"concat({field_findings})"))

    # Reparse only the few invalid snapshots to report their numbers in the original formatting.
    invalid = raw.filter(F.array_size(build_findings("raw_data")) > 0)
    return invalid.withColumn(
        "findings", build_findings(json_sql.quote_numbers("raw_data"))
    )


def find_unparseable_values(payloads: DataFrame) -> DataFrame:
    """Return one row per value that would fail staging, given payloads with a ``feed`` column.

    Replace ``raw_data`` with ``field_path``, ``position`` and ``value_text``, preserving the other columns.
    """
    invalid = union_all(
        find_unparseable_snapshots(payloads.filter(F.col("feed") == feed.name), feed)
        for feed in FEEDS
    )
    return invalid.selectExpr("* EXCEPT (raw_data, findings)", "inline(findings)")


def _with_document(raw: DataFrame, *paths: str, shown: Sequence[str] = ()) -> DataFrame:
    return raw.withColumn(
        "document",
        F.expr(json_sql.read("raw_data", shape_from_paths([*paths, *shown]), shown)),
    )


def _shape_problem(feed: Feed) -> Column:
    """Return the structural error code, or null, for a payload already known to be valid JSON."""
    if feed == WEATHER:
        missing_keys = F.array_except(
            F.lit(WEATHER_ROOT_KEYS), F.json_object_keys("raw_data")
        )
        return F.when(~F.array_size(missing_keys).eqNullSafe(0), "missing_fields")
    if feed == TRANSIT:
        return F.when(~has_entities(), "entities_not_array")
    payload = F.col("raw_data")
    return F.when(~payload.rlike(r"^\s*\["), "not_array").when(
        payload.rlike(r"^\s*\[\s*\]"), "empty"
    )


def _findings_sql(path: str, values_sql: str, parser: Parser) -> str:
    """Build SQL for an array of findings, one per unparseable leaf value; empty if there are none."""
    finding = f"named_struct('field_path', {quote(path)}, 'position', bigint(i), 'value_text', {scalar('leaf')})"
    findings = f"transform({values_sql}, (leaf, i) -> IF({unreadable('leaf', parser)}, {finding}, NULL))"
    return f"coalesce(array_compact({findings}), array())"
