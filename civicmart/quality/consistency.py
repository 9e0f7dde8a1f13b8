"""Consistency checks within a feed: corrected reports and spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.models.staging import STG_TRANSIT
from civicmart.operators.ranking import most_frequent


def transit_corrections(transit_versions: DataFrame) -> DataFrame:
    """Find stop updates whose route or delay changed between deliveries, even if later reverted.

    Each row has the original and staged values and the counts of ``deliveries`` and distinct
    ``variants``. Versions within a delivery are deduplicated using the same ordering as staging.
    """
    fields = [name for name in STG_TRANSIT.version_order if name != "ingested_at"]
    keys = STG_TRANSIT.keys
    deliveries = transit_versions.groupBy(*keys, "ingested_at").agg(
        F.max(F.struct(*fields)).alias("said")
    )
    variants = deliveries.groupBy(*keys, "said").agg(
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
        F.count("*").alias("deliveries"),
    )
    return (
        variants.groupBy(*keys)
        .agg(
            F.min(F.struct("first_at", "said")).alias("original"),
            F.max(F.struct("last_at", "said")).alias("staged"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("variants"),
        )
        .filter("variants > 1")
        .selectExpr(
            "trip_id",
            "stop_id",
            "recorded_at",
            *(
                column
                for name in fields
                for column in (
                    f"original.said.{name} AS first_{name}",
                    f"staged.said.{name}",
                )
            ),
            "original.first_at AS first_ingested_at",
            "staged.last_at AS ingested_at",
            "deliveries",
            "variants",
        )
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that differ from a more frequent value only by case, padding or leading zeros.

    Dimensions use exact string matching, so each ``variant`` becomes a separate dimension member.
    """
    values = df.select(F.col(column).alias("variant")).dropna()
    counts = values.groupBy("variant").agg(F.count("*").alias("row_count"))
    spellings = counts.withColumn("plain", _normalize_spelling(F.col("variant")))
    canonical = spellings.groupBy("plain").agg(
        most_frequent("variant", "row_count").alias("usual_spelling")
    )
    variants = spellings.join(canonical, "plain").filter("variant != usual_spelling")
    return variants.select("variant", "usual_spelling", "row_count")


def _normalize_spelling(text: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(text)), r"^0+(?=.)", "")
