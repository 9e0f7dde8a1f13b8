"""A log-frequency Bloom filter: approximate counts for 64-bit hashes, in a few bytes per count.

Each count is quantized to a level, 1 + floor(log2(count)), and its key is inserted once per level up
to that one. A lookup probes successive levels until the first miss. It may overestimate, with
decreasing probability for each extra level, but never underestimates (Talbot and Osborne 2007,
"Smoothed Bloom Filter Language Models"). A key can have one count for each of a few numbered statistics.

The filter is stored as a table of shards, each built by one task and sized to its contents. All bits
of a probe fall in the same 64-bit word, so each probe needs a single memory read.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.rows import (
    coalesce_batches,
    materialize_and_clean_shuffle,
    pack_groups,
    unpack_group,
)
from civicmart.llm.tokens import to_list_array, combine_hashes

# With five bits per probe, this gives a false positive rate of about 1 in 250.
BITS_PER_LEVEL = 16
KEYS_PER_SHARD = 500_000

_QUESTIONS_PER_TASK = 2_000_000
_BITS_PER_PROBE = 5
_LEVELS = 64
# Lookups process keys in chunks that fit in the CPU cache.
_KEYS_PER_CHUNK = 16_384

# The concatenated 64-bit words of a set of shards, and the offsets of the shard boundaries.
Shards = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CountFilter:
    """A sharded filter: a materialized ``table`` of ``words`` per ``shard``, and the shard ``sizes`` in words."""

    table: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        counts: DataFrame,
        bits_per_level: int = BITS_PER_LEVEL,
        keys_per_shard: int = KEYS_PER_SHARD,
    ) -> "CountFilter":
        """Build a filter from rows with a ``key``, a ``statistic`` index and a positive ``count``."""
        n_shards = max(1, math.ceil(counts.count() / keys_per_shard))

        def pack_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches):
                shard_ids = get_shard_ids(
                    batch["key"].to_numpy().view(np.uint64), n_shards
                )
                order = np.argsort(
                    shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
                )
                keys, statistics, counts = (
                    batch[name].to_numpy()[order]
                    for name in ("key", "statistic", "count")
                )
                statistics = statistics.astype(np.int8)
                levels = np.frexp(counts)[1].astype(np.int8)
                yield pa.record_batch(
                    pack_groups(
                        shard_ids[order],
                        keys=keys,
                        statistics=statistics,
                        levels=levels,
                    )
                )

        def build_shard(rows: pa.Table) -> pa.Table:
            keys, statistics, levels = (
                column.astype(np.uint64) for column in unpack_group(rows)
            )
            words = np.zeros(math.ceil(levels.sum() * bits_per_level / 64), np.uint64)
            for level in range(1, levels.max() + 1):
                active = np.flatnonzero(levels >= level)
                np.bitwise_or.at(
                    words,
                    *_get_probe_positions(
                        keys[active], statistics[active], level, len(words)
                    ),
                )
            return pa.table(
                {
                    "shard": rows["group"][:1],
                    "size": [len(words)],
                    "words": [words.tobytes()],
                }
            )

        packed_schema = "group bigint, keys array<bigint>, statistics array<tinyint>, levels array<tinyint>"
        by_shard = counts.mapInArrow(pack_by_shard, packed_schema).groupBy("group")
        table = materialize_and_clean_shuffle(
            by_shard.applyInArrow(
                build_shard, "shard bigint, size bigint, words binary"
            )
        )
        sizes = table.select("shard", "size").toArrow()
        return cls(
            table,
            np.bincount(
                sizes["shard"].to_numpy(), sizes["size"].to_numpy(), n_shards
            ).astype(np.int64),
        )

    @property
    def n_bytes(self) -> int:
        """The total size of the filter in bytes."""
        return 8 * int(self.sizes.sum())

    def broadcast(self) -> "Broadcast[Shards]":
        """Broadcast the whole filter for use with ``query_levels``. The caller must check its size first."""
        offsets = np.append(0, np.cumsum(self.sizes.clip(min=1)))
        words = np.zeros(offsets[-1], np.uint64)
        for row in self.table.toLocalIterator():
            words[offsets[row.shard] : offsets[row.shard + 1]] = np.frombuffer(
                row.words, np.uint64
            )
        return self.table.sparkSession.sparkContext.broadcast((words, offsets))

    def answer(self, queries: DataFrame, n_keys: int, n_statistics: int) -> DataFrame:
        """Look up keys in a filter of any size by cogrouping the queries with its shards.

        Each query has a requester ID in ``asker``, a shard ID in ``group`` and a list of ``keys``. ``n_keys``
        is an upper bound on the total key count. Each result lists the ``levels`` of all statistics, key by
        key. A key missing the first statistic is not probed for the others and gets 0 for all of them.
        """

        def query_shard(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
            words = np.frombuffer(
                shard["words"][0].as_py() if len(shard) else bytes(8), np.uint64
            )
            shard_filter = (words, np.array([0, len(words)]))
            key_lists = shard_queries["keys"].combine_chunks()
            keys = key_lists.flatten().to_numpy().view(np.uint64)
            levels = np.zeros((len(keys), n_statistics), np.int8)
            levels[:, 0] = query_levels(shard_filter, keys, 0)
            present = np.flatnonzero(levels[:, 0])
            for statistic in range(1, n_statistics):
                levels[present, statistic] = query_levels(
                    shard_filter, keys[present], statistic
                )
            offsets = (
                np.append(0, np.cumsum(key_lists.value_lengths().to_numpy()))
                * n_statistics
            )
            return shard_queries.select(["asker", "group"]).append_column(
                "levels", to_list_array(levels.ravel(), offsets)
            )

        n_salts = max(1, math.ceil(n_keys / len(self.sizes) / _QUESTIONS_PER_TASK))
        grouped_queries = queries.withColumn(
            "salt", F.pmod(F.hash("asker"), n_salts)
        ).groupBy("group", "salt")
        salted_shards = self.table.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        cogrouped = grouped_queries.cogroup(salted_shards.groupBy("shard", "salt"))
        return cogrouped.applyInArrow(
            query_shard, "asker bigint, group bigint, levels array<tinyint>"
        )


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard ID within a task. Shards are key ranges, so sorting by key also sorts by shard."""
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


def query_levels(shards: Shards, keys: np.ndarray, statistic: int) -> np.ndarray:
    """Return the number of consecutive successful probes for each key. Runs within a task."""
    words, offsets = shards
    levels = np.zeros(len(keys), np.int8)
    sizes = np.diff(offsets).astype(np.uint64)
    for start in range(0, len(keys), _KEYS_PER_CHUNK):
        chunk = keys[start : start + _KEYS_PER_CHUNK]
        active = np.arange(start, start + len(chunk))
        shard_ids = get_shard_ids(chunk, len(sizes))
        for level in range(1, _LEVELS):
            word_indices, masks = _get_probe_positions(
                chunk, statistic, level, sizes[shard_ids]
            )
            if not len(
                hits := np.flatnonzero(
                    words.take(offsets[shard_ids] + word_indices) & masks == masks
                )
            ):
                break
            active = active[hits]
            chunk = chunk[hits]
            shard_ids = shard_ids[hits]
            levels[active] = level
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric mean of the minimum and maximum counts it covers."""
    upper_bounds = 2.0 ** np.arange(_LEVELS)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[levels]


def _get_probe_positions(
    keys: np.ndarray, statistic: np.ndarray | int, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its shard and its bit mask for the given level."""
    hashes = combine_hashes(keys, statistic * _LEVELS + level)
    masks = np.zeros(len(keys), np.uint64)
    for field in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * field & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks
