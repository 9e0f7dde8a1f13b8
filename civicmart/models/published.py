"""Read access to the models for reports and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from civicmart.feeds import FEEDS, Feed
from civicmart.models.staging import STAGING_MODELS
from civicmart.models.warehouse import TABLES_BY_FEED, dim_date
from civicmart.sources.inputs import read_raw
from civicmart.sources.lake import RAW, STAGING, WAREHOUSE, reopen_lake

_FEED_BY_TABLE = {table: feed for feed in FEEDS for table in TABLES_BY_FEED[feed]}


class Models:
    """Read published models from the lake at ``root``, or compute them from the tables in ``data_dir``.

    With a lake, dimensions and facts are read from storage without parsing payloads, and the staging
    models reflect any schema drift repairs and exclude quarantined snapshots. A model missing from the
    lake is computed on demand, or raises an error if ``stored_only`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        stored_only: bool = False,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._stored_only = stored_only
        self._lake = None if root is None else reopen_lake(spark, root)

    def snapshots(self, feed: Feed) -> DataFrame:
        """Return the full snapshot history that the feed's staging model reads."""
        if self._lake and self._lake.has(RAW, feed.name):
            return self._spark.table(STAGING_MODELS[feed].snapshots_in(self._lake))
        return read_raw(self._spark, self._data_dir, feed)

    def staged(self, feed: Feed) -> DataFrame:
        """Return the feed's staging model."""
        model = STAGING_MODELS[feed]
        if self._is_published(STAGING, model.name):
            return self._lake.read(STAGING, model.name)
        return model.build(self.snapshots(feed))

    def table(self, name: str, staged_df: DataFrame | None = None) -> DataFrame:
        """Return a dimension or fact table. If it must be computed, reuse ``staged_df`` when provided."""
        if self._is_published(WAREHOUSE, name):
            return self._lake.read(WAREHOUSE, name)
        if name == "dim_date":
            return dim_date(self._spark)
        feed = _FEED_BY_TABLE[name]
        return TABLES_BY_FEED[feed][name](
            self.staged(feed) if staged_df is None else staged_df
        )

    def _is_published(self, layer: str, model_name: str) -> bool:
        return self._lake is not None and (
            self._stored_only or self._lake.has(layer, model_name)
        )
