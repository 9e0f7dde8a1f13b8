"""Restage a feed with known key renames applied, without modifying the raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.json_sql import may_have_key
from civicmart.models.staging import STG_INCIDENTS, STG_TRANSIT
from civicmart.models.versions import INCIDENT_FIELDS, TransitKeys
from civicmart.operators.ranking import latest_per_key
from civicmart.quality.payloads import has_entities

# Alternate key names that the transit feed occasionally uses.
SNAKE_CASE_KEYS = TransitKeys(
    entities="entity",
    update="trip_update",
    trip_id="trip.trip_id",
    route_id="trip.route_id",
    timestamp="timestamp",
    stops="stop_time_update",
    stop_id="stop_id",
    arrival_delay="arrival.delay",
    departure_delay="departure.delay",
)

# Maps staging columns to the alternate keys observed in the incident feed.
INCIDENT_RENAMES = {
    "status": "case_state",
    "agency_responsible": "handled_by",
    "neighborhood": "area_name",
    "source": "intake",
}


def restage_transit(
    raw_transit: DataFrame, alternate_keys: TransitKeys = SNAKE_CASE_KEYS
) -> DataFrame:
    """Restage transit data, falling back to ``alternate_keys`` for payloads that lack the documented array.

    ``repaired`` is true if the selected version came from the fallback. Ties prefer the unrepaired version.
    """
    model = STG_TRANSIT
    # Prefilter with a text search so that most payloads skip the second parse.
    drifted = raw_transit.filter(
        may_have_key("raw_data", alternate_keys.entities)
    ).filter(~has_entities())
    original = model.versions(raw_transit).select(
        *model.columns, F.lit(False).alias("repaired")
    )
    recovered = model.versions(drifted, keys=alternate_keys).select(
        *model.columns, F.lit(True).alias("repaired")
    )
    return latest_per_key(
        original.unionByName(recovered),
        model.keys,
        [*model.version_order, "NOT repaired"],
    )


def restage_incidents(
    raw_incidents: DataFrame, renames: Mapping[str, str] = INCIDENT_RENAMES
) -> DataFrame:
    """Restage incidents, filling each version's null columns from alternate keys in the same record.

    ``repaired_fields`` counts the filled columns. Ties prefer the version with fewer repairs.
    """
    model = STG_INCIDENTS
    alternate_fields = {
        f"other_{column}": (key, INCIDENT_FIELDS[column][1])
        for column, key in renames.items()
    }
    coalesced_columns = {
        column: F.coalesce(column, f"other_{column}") for column in renames
    }
    repair_flags = (
        (F.isnull(column) & F.isnotnull(f"other_{column}")).cast("long")
        for column in renames
    )
    versions = (
        model.all_versions(raw_incidents, extra_fields=alternate_fields)
        .withColumns(
            coalesced_columns
            | {"repaired_fields": sum(repair_flags, F.lit(0).cast("long"))}
        )
        .filter(F.isnotnull(model.required))
        .select(*model.columns, "repaired_fields")
    )
    return latest_per_key(
        versions, model.keys, [*model.version_order, "-repaired_fields"]
    )
