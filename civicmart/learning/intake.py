"""Predict a service request's responsible agency and slow-closure risk at intake.

To avoid leakage, features are limited to fields known at intake: never agency, status, notes or update
time. All features are categorical, so requests are pre-aggregated by feature combination and the
models train on the counts, regardless of the number of underlying requests.
"""

import logging
from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.measures import is_closed
from civicmart.operators.combine import broadcast_if_small, null_safe_join
from civicmart.operators.ranking import most_frequent
from civicmart.session import materialize

logger = logging.getLogger(__name__)

SERVICE, SUBTYPE, NEIGHBORHOOD = ROUTING_INPUTS = [
    "service_name",
    "service_subtype",
    "neighborhoods_sffind_boundaries",
]

# Fallback levels from most to least specific, as (grouping keys, minimum number of examples).
ROUTING_LEVELS = (
    (ROUTING_INPUTS, 20),
    ([SERVICE, SUBTYPE], 3),
    ([SUBTYPE], 3),
    ([SERVICE], 1),
)

CLOSURE_FEATURES = [*ROUTING_INPUTS, "source", "is_weekend"]
CLOSURE_DEADLINE = timedelta(hours=72)


def build_routing_table(agency_counts: DataFrame) -> DataFrame:
    """Return the ``predicted_agency`` for each service, subtype and neighborhood in ``agency_counts``.

    The prediction is the most frequent agency at the most specific level that has enough examples.
    """
    total_examples = F.sum("examples").alias("examples")

    def get_top_agency(keys: list[str]) -> DataFrame:
        per_agency = (
            agency_counts.filter("examples > 0")
            .groupBy(*keys, "agency")
            .agg(total_examples)
        )
        return per_agency.groupBy(*keys).agg(
            most_frequent("agency", "examples").alias("agency"), total_examples
        )

    table = agency_counts.select(*ROUTING_INPUTS).distinct()
    for level, (keys, min_examples) in enumerate(ROUTING_LEVELS):
        eligible = get_top_agency(keys).filter(F.col("examples") >= min_examples)
        table = null_safe_join(
            table, eligible.selectExpr(*keys, f"agency AS choice_{level}"), keys, "left"
        )
    choice_cols = [f"choice_{level}" for level in range(len(ROUTING_LEVELS))]
    default_agency = F.lit(get_top_agency([]).first().agency)
    return table.select(
        *ROUTING_INPUTS,
        F.coalesce(*choice_cols, default_agency).alias("predicted_agency"),
    )


def predict_agency(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the actual and predicted agency for each request made at or after ``cutoff``."""
    is_training = F.col("requested_datetime") < F.lit(cutoff)
    label = F.when(is_training, F.col("agency_responsible"))
    counts = materialize(
        requests.groupBy(*ROUTING_INPUTS, label.alias("agency")).agg(
            F.count(label).alias("examples")
        )
    )
    routing_table = broadcast_if_small(materialize(build_routing_table(counts)))
    held_out = null_safe_join(
        requests.filter(~is_training), routing_table, ROUTING_INPUTS, "inner"
    ).select(
        "row_id", F.col("agency_responsible").alias("actual_agency"), "predicted_agency"
    )
    metrics = held_out.agg(
        F.avg(F.expr("int(actual_agency = predicted_agency)")), F.count("actual_agency")
    ).first()
    logger.info(
        "Held-out accuracy of the routing: %s on %d labelled requests", *metrics
    )
    return held_out


def build_closure_examples(
    requests: DataFrame, deadline: timedelta = CLOSURE_DEADLINE
) -> DataFrame:
    """Return requests whose deadline has passed, labelled ``is_slow`` unless they were closed on time."""
    latest_update = requests.agg(F.unix_micros(F.max("updated_datetime"))).first()[0]
    due_at = F.col("requested_datetime") + deadline
    closed_on_time = is_closed("status_description") & (
        F.col("updated_datetime") <= due_at
    )
    return requests.filter(F.unix_micros(due_at) <= F.lit(latest_update)).withColumns(
        {
            "is_slow": ~closed_on_time.eqNullSafe(True),
            "is_weekend": F.weekday("requested_datetime") >= 5,
        }
    )


def predict_slow_closure(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict slow-closure probability with logistic regression for examples at or after ``cutoff``."""
    examples = build_closure_examples(requests)
    is_training = F.col("requested_datetime") < F.lit(cutoff)
    label = F.col("is_slow").cast("double").alias("label")
    training = materialize(
        examples.filter(is_training).groupBy(*CLOSURE_FEATURES, label).count()
    )
    slow_rate = training.agg(
        F.sum(F.col("label") * F.col("count")) / F.sum("count")
    ).first()[0]

    held_out = examples.filter(~is_training).select(
        "row_id", "is_slow", *CLOSURE_FEATURES
    )
    if slow_rate in (None, 0.0, 1.0):
        probability = F.lit(0.5 if slow_rate is None else slow_rate)
    else:
        # Feature hashing keeps the model size fixed and handles unseen categories.
        hasher = FeatureHasher(
            inputCols=CLOSURE_FEATURES, outputCol="features", numFeatures=2**15
        )
        regression = LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=15, tol=1e-4
        )
        held_out = (
            Pipeline(stages=[hasher, regression]).fit(training).transform(held_out)
        )
        probability = vector_to_array("probability")[1]
    held_out = materialize(
        held_out.select("row_id", "is_slow", probability.alias("slow_probability"))
    )
    logger.info(
        "Held-out area under the ROC curve: %s",
        area_under_roc(held_out, "slow_probability", "is_slow"),
    )
    return held_out


def area_under_roc(
    scored: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Compute ROC AUC from a histogram of the predicted probabilities with at most 10,001 bins."""
    bins = scored.groupBy(F.round(probability_col, 4)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
