"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source is upsampled if its target share exceeds its share of the corpus, and downsampled if it is
lower. Each document's copy count is sampled independently, so no source has to be collected, indexed
or sorted, regardless of its size.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.rows import join_lookup, columns_except, unique_column_name, uniform
from civicmart.session import materialize, shuffle_partitions

_BYTES_PER_PARTITION = 128 * 1024 * 1024
# Beyond this many standard deviations from the rate, probabilities are below the uniform sample's resolution.
_MAX_STD_DEVS = 10


def mix(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each ``source``'s share of the text matches its weight, then shuffle them.

    If ``weights`` is omitted, each source is weighted by its size in bytes raised to ``exponent``, which
    boosts small sources, and null is treated as a regular source. Sources with no text or missing from
    ``weights`` produce no rows. The expected output size is ``epochs`` times the corpus size.

    Adds a 1-based ``copy`` number and the ``shuffle_key`` that the output is globally sorted by.
    Sampling is deterministic in the id and text, either of which may be null, so duplicate rows get
    the same samples and are adjacent in the output.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative.")
    sizes = (
        docs.groupBy("source")
        .agg(F.sum(F.octet_length("text")).alias("size"))
        .filter("size > 0")
    )
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    sources = materialize(sizes.withColumn("weight", weight))
    total_size, total_weight = (
        sources.agg(F.sum("size"), F.sum("weight")).fillna(0).first()
    )
    target_size = float(epochs * total_size)

    rate_col = unique_column_name(docs, "rate")
    rates = sources.filter("weight > 0").select(
        F.col("source").alias("key"),
        (F.col("weight") / total_weight * target_size / F.col("size")).alias(rate_col),
    )
    n_copies = poisson_quantile(
        F.col(rate_col), uniform(F.lit("copies"), F.lit(seed), "doc_id", "text")
    )
    copies = join_lookup(docs, F.col("source"), rates, "inner").select(
        *columns_except(docs, ["copy", "shuffle_key"]),
        F.explode(F.sequence(F.lit(0), n_copies)).alias("copy")
    )
    shuffle_key = uniform(F.lit("order"), F.lit(seed), "doc_id", "text", "copy")
    n_partitions = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(target_size / _BYTES_PER_PARTITION),
    )
    # Keys are uniform, so the partition ranges are known without the sampling pass of a global sort.
    return (
        copies.filter("copy > 0")
        .withColumn("shuffle_key", shuffle_key)
        .repartitionById(
            n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF is at least ``probability``. ``rate`` must be positive.

    Probabilities are summed relative to that of the smallest plausible count, because ``exp(-rate)``
    underflows when a small source is upsampled a thousand times.
    """
    margin = _MAX_STD_DEVS * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - margin), F.lit(0))
    counts = F.sequence(min_count, F.ceil(rate + margin))

    def subtract_masses(initial_mass: Column) -> Column:
        """Subtract each count's mass from ``initial_mass`` in order, counting steps with a positive remainder."""

        def step(state: Column, count: Column) -> Column:
            remaining = state["left"] - state["mass"]
            return _state(
                state["mass"] * rate / (count + 1),
                remaining,
                state["count"] + (remaining > 0).cast("long"),
            )

        return F.aggregate(counts, _state(F.lit(1.0), initial_mass, min_count), step)

    total_mass = -subtract_masses(F.lit(0.0))["left"]
    return subtract_masses(probability * total_mass)["count"]


def _state(mass: Column, remaining: Column, count: Column) -> Column:
    return F.struct(mass.alias("mass"), remaining.alias("left"), count.alias("count"))


def _lookup_source_weight(weights: Mapping[str, float]) -> Column:
    weight_map = F.create_map(
        *(
            F.lit(item)
            for source, weight in weights.items()
            for item in (source, float(weight))
        )
    )
    return F.try_element_at(weight_map.cast("map<string, double>"), F.col("source"))
