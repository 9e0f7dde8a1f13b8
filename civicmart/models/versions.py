"""SQL builders that flatten snapshots into *versions*: one typed row per record per snapshot.

Each builder takes the name of a relation with the raw columns, and passes through all of its columns
except ``source`` and ``raw_data``. Versions are not filtered here for invalid or missing values.

With ``strict``, an unparseable timestamp or forecast measure fails the job, even in a record that staging
would drop; otherwise it becomes null. An unparseable delay or coordinate always becomes null, and is
counted in the ``nulled_values`` column.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from civicmart.functions import json_sql, typed_sql
from civicmart.functions.json_sql import (
    TEXT,
    get_struct_field,
    quote,
    scalar,
    shape_from_paths,
)
from civicmart.functions.typed_sql import (
    Parser,
    epoch_time,
    integer,
    minute_time,
    number,
    second_time,
)

# Maps each column name to its JSON path and parser.
Fields = Mapping[str, tuple[str, Parser]]

# Maps each staging column to its source array under "hourly".
WEATHER_MEASURES = {
    "temperature_c": "temperature_2m",
    "precipitation_mm": "precipitation",
    "wind_speed_kmh": "wind_speed_10m",
    "humidity_pct": "relative_humidity_2m",
}

# Maps each staging column to its source key in a service request and its parser.
INCIDENT_FIELDS: Fields = {
    "service_request_id": ("service_request_id", scalar),
    "requested_datetime": ("requested_datetime", second_time),
    "status": ("status_description", scalar),
    "service_name": ("service_name", scalar),
    "agency_responsible": ("agency_responsible", scalar),
    "address": ("address", scalar),
    "latitude": ("lat", number),
    "longitude": ("long", number),
    "neighborhood": ("neighborhoods_sffind_boundaries", scalar),
    "source": ("source", scalar),
}


@dataclass(frozen=True)
class TransitKeys:
    """JSON paths of the fields in a trip-update payload. The defaults are the documented names.

    ``entities`` is relative to the root and ``update`` to an entity. The trip paths and ``stops`` are
    relative to the update, and the remaining paths to one of its stops.
    """

    entities: str = "Entities"
    update: str = "TripUpdate"
    trip_id: str = "Trip.TripId"
    route_id: str = "Trip.RouteId"
    timestamp: str = "Timestamp"
    stops: str = "StopTimeUpdates"
    stop_id: str = "StopId"
    arrival_delay: str = "Arrival.Delay"
    departure_delay: str = "Departure.Delay"


DOCUMENTED_KEYS = TransitKeys()


def weather_versions_sql(
    raw: str, strict: bool = True, skip_outdated: bool = False
) -> str:
    """Build SQL that explodes ``hourly.time`` into one version per element, matching measures by array index.

    All of a day's polls forecast the same hours. With ``skip_outdated``, a snapshot is validated but not
    exploded if its partition has a newer one for exactly those hours, which leaves few versions to rank.
    """
    measures_sql = ", ".join(
        f"get(hourly.{key}, position) AS {name}"
        for name, key in WEATHER_MEASURES.items()
    )
    # Ranking within each Spark partition keeps the windows small even when many snapshots are tied.
    latest_forecasts_sql = """(
            SELECT * EXCEPT (task, age)
            FROM (
                SELECT *, rank() OVER (PARTITION BY task, to_json(hourly.time) ORDER BY ingested_at DESC) AS age
                FROM (SELECT *, spark_partition_id() AS task FROM forecasts)
            )
            WHERE age = 1
        )"""
    return f"""
        WITH forecasts AS (
            SELECT * EXCEPT (raw_data, source), {forecast_sql(strict)}.hourly AS hourly
            FROM {raw}
        )
        SELECT * EXCEPT (hourly, position), {measures_sql}, 0 AS nulled_values
        FROM {latest_forecasts_sql if skip_outdated else "forecasts"}
        LATERAL VIEW posexplode({forecast_hours_sql(strict)}) AS position, recorded_at
    """


def forecast_sql(strict: bool = True, **extra_fields: json_sql.Shape) -> str:
    """Build SQL that parses a forecast into a struct of ``hourly`` (string times, double measures) and extra fields.

    Nearly all forecasts contain JSON numbers, which are parsed directly. The rest fall back to string parsing.
    """

    def build_shape(measure_type: str) -> json_sql.Shape:
        return {
            "hourly": {"time": [TEXT]}
            | {key: [measure_type] for key in WEATHER_MEASURES.values()}
        } | extra_fields

    def build_measure_sql(key: str) -> str:
        value_sql = _hourly_value(f"get(texts.hourly.{key}, i)", number, key, strict)
        return f"{quote(key)}, transform(texts.hourly.time, (hour, i) -> {value_sql})"

    hourly_sql = f"named_struct('time', texts.hourly.time, {', '.join(map(build_measure_sql, WEATHER_MEASURES.values()))})"
    fields_sql = ", ".join(
        [
            f"'hourly', {hourly_sql}",
            *(
                f"{quote(key)}, {get_struct_field('texts', key)}"
                for key in extra_fields
            ),
        ]
    )
    fallback_sql = json_sql.let(
        "texts",
        json_sql.read("raw_data", build_shape(TEXT)),
        f"named_struct({fields_sql})",
    )
    return f"coalesce({json_sql.parse_strict('raw_data', build_shape('double'))}, {fallback_sql})"


def forecast_hours_sql(strict: bool = True) -> str:
    """Build SQL that parses a forecast's ``hourly.time`` array into timestamps."""
    return f"transform(hourly.time, hour -> {_hourly_value('hour', minute_time, 'time', strict)})"


def transit_versions_sql(
    raw: str,
    strict: bool = True,
    keys: TransitKeys = DOCUMENTED_KEYS,
    with_delays: bool = True,
    extra_trip_fields: Fields | None = None,
    extra_stop_fields: Fields | None = None,
) -> str:
    """Build SQL that explodes each trip update into one version per stop, with both trip and stop fields.

    Spark cannot prune unused fields from this JSON parse, so pass ``with_delays=False`` if delays are not needed.
    """
    delay_paths = {
        "arrival_delay_seconds": keys.arrival_delay,
        "departure_delay_seconds": keys.departure_delay,
    }
    delay_paths = delay_paths if with_delays else {}
    trip_fields = {
        "trip_id": (keys.trip_id, scalar),
        "route_id": (keys.route_id, scalar),
        "recorded_at": (keys.timestamp, epoch_time),
        **(extra_trip_fields or {}),
    }
    stop_fields = {
        "stop_id": (keys.stop_id, scalar),
        **{name: (path, integer) for name, path in delay_paths.items()},
        **(extra_stop_fields or {}),
    }
    update_path = f"{keys.entities}[].{keys.update}"
    parsers = _parsers_by_path(update_path, trip_fields) | _parsers_by_path(
        f"{update_path}.{keys.stops}[]", stop_fields
    )
    updates_sql = get_struct_field(
        _read_payload(parsers), f"{keys.entities}.{keys.update}"
    )
    timestamp_check_sql = typed_sql.require_parseable(
        get_struct_field("report", keys.timestamp),
        epoch_time,
        f"{update_path}.{keys.timestamp}",
    )
    return f"""
        WITH reports AS (
            SELECT * EXCEPT (raw_data, source), explode({updates_sql}) AS report
            FROM {raw}
        ), trips AS (
            SELECT *, {_columns_sql("report", trip_fields)}
            FROM reports
            WHERE {timestamp_check_sql if strict else "true"}
        )
        SELECT * EXCEPT (report, stop),
               {_columns_sql("stop", stop_fields)},
               {_count_unreadable("stop", integer, *delay_paths.values())} AS nulled_values
        FROM trips
        LATERAL VIEW explode({get_struct_field("report", keys.stops)}) AS stop
    """


def incident_versions_sql(
    raw: str, strict: bool = True, extra_fields: Fields | None = None
) -> str:
    """Build SQL that explodes the root array into versions. ``source`` is the request's reporting channel."""
    fields = {**INCIDENT_FIELDS, **(extra_fields or {})}
    records_sql = _read_payload(_parsers_by_path("[]", fields))
    timestamp_check_sql = typed_sql.require_parseable(
        "record.requested_datetime", second_time, "[].requested_datetime"
    )
    return f"""
        WITH records AS (
            SELECT * EXCEPT (raw_data, source), explode({records_sql}) AS record
            FROM {raw}
        )
        SELECT * EXCEPT (record),
               {_columns_sql("record", fields)},
               {_count_unreadable("record", number, "lat", "long")} AS nulled_values
        FROM records
        WHERE {timestamp_check_sql if strict else "true"}
    """


def _parsers_by_path(parent_path: str, fields: Fields) -> dict[str, Parser]:
    return {f"{parent_path}.{path}": parser for path, parser in fields.values()}


def _read_payload(parsers: Mapping[str, Parser]) -> str:
    """Build SQL that extracts the given paths from the payload. Values that remain strings are read verbatim."""
    return json_sql.read(
        "raw_data",
        shape_from_paths(parsers),
        [path for path, parser in parsers.items() if parser is scalar],
    )


def _hourly_value(value_sql: str, parser: Parser, key: str, strict: bool) -> str:
    return (
        typed_sql.parse_or_fail(value_sql, parser, f"hourly.{key}[]")
        if strict
        else parser(value_sql)
    )


def _columns_sql(struct: str, fields: Fields) -> str:
    return ", ".join(
        f"{parser(get_struct_field(struct, path))} AS {name}"
        for name, (path, parser) in fields.items()
    )


def _count_unreadable(struct: str, parser: Parser, *paths: str) -> str:
    """Build SQL that counts the fields whose scalar value the parser silently converts to null."""
    return (
        " + ".join(
            f"int({typed_sql.unreadable(get_struct_field(struct, path), parser)})"
            for path in paths
        )
        or "0"
    )
