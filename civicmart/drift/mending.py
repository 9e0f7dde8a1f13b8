"""Generate SQL that rewrites drifted payloads to conform to the documented schema.

The staging models need no changes to read the result, so this works for any feed and nesting depth.
The expression follows the documented schema and takes alternate keys as array literals, so the
expression tree does not grow with the number of fixes at a given path.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from civicmart.drift.paths import parse_path
from civicmart.functions import json_sql
from civicmart.functions.json_sql import (
    Shape,
    string_array_literal,
    elements,
    is_object,
    let,
    members,
    quote,
    scalar,
)

# The sequence of documented keys leading to an object, array or scalar.
KeyPath = tuple[str, ...]


class FieldMapping(NamedTuple):
    """A mapping from an observed ``field_path`` to its ``documented_path``."""

    documented_path: str
    field_path: str


class PayloadRepairer:
    """Builds the repair SQL for one feed from its fixes, indexed by key path."""

    def __init__(self, documented_paths: Iterable[str], fixes: Iterable[FieldMapping]):
        self._shape = json_sql.shape_from_paths(documented_paths)
        self._other_keys: dict[KeyPath, set[str]] = defaultdict(set)
        self._inner_keys: dict[KeyPath, set[str]] = defaultdict(set)
        self._unlisted: set[KeyPath] = set()
        self._telltale_keys: set[str] = set()
        for fix in fixes:
            self._learn(fix)

    @property
    def symptom_sql(self) -> str:
        """A cheap SQL prefilter that matches every payload any of the fixes would change."""
        prefix_patterns = (
            rf'"{re.escape(key_path[-1])}"\s*:' if key_path else "^"
            for key_path in sorted(self._unlisted)
        )
        non_array_checks = (
            f"raw_data RLIKE {quote(prefix + r'\s*[^\s\[]')}"
            for prefix in prefix_patterns
        )
        return " OR ".join(
            [json_sql.may_have_key("raw_data", *self._telltale_keys), *non_array_checks]
        )

    def view_sql(self, raw_table: str) -> str:
        """Build a query that repairs payloads in ``raw_table``. Those not matching the prefilter pass through unparsed."""
        repaired_sql = json_sql.read_with(
            "raw_data", lambda root: f"to_json({self._rebuild(root, self._shape, ())})"
        )
        # Exploding a single-element array stops Spark from inlining the repair into every reference to raw_data.
        return f"""
            SELECT ingested_at, source,
                   explode(array(IF({self.symptom_sql}, coalesce({repaired_sql}, raw_data), raw_data))) AS raw_data
            FROM {raw_table}
        """

    def _learn(self, fix: FieldMapping) -> None:
        actual_segments = parse_path(fix.field_path)
        expected_segments = parse_path(fix.documented_path)
        new_keys = []
        for depth, (actual, expected) in enumerate(
            zip(actual_segments, expected_segments, strict=False)
        ):
            key_path = tuple(
                segment.key for segment in expected_segments[1 : depth + 1]
            )
            if actual.key != expected.key:
                self._other_keys[key_path].add(actual.key)
                new_keys.append(actual.key)
            if actual.arrays < expected.arrays:
                self._unlisted.add(key_path)
        for inner_segment in actual_segments[len(expected_segments) :]:
            self._inner_keys[key_path].add(inner_segment.key)
            new_keys.append(inner_segment.key)
        self._telltale_keys.update(new_keys[:1])

    def _rebuild(
        self, leaf: str, shape: Shape, key_path: KeyPath, depth: int = 0
    ) -> str:
        """Build SQL that converts the value at ``leaf`` to its documented shape."""
        part_var = f"part{depth}"
        if isinstance(shape, list):
            array_sql = elements(leaf)
            if key_path in self._unlisted:
                array_sql = (
                    f"coalesce({array_sql}, IF({leaf} IS NULL, NULL, array({leaf})))"
                )
            return f"transform({array_sql}, {part_var} -> {self._rebuild(part_var, shape[0], key_path, depth + 1)})"
        if isinstance(shape, dict):
            fields = (
                f"{quote(key)}, {self._member(part_var, shape[key], (*key_path, key), depth + 1)}"
                for key in shape
            )
            return let(
                part_var,
                members(leaf),
                f"IF({part_var} IS NULL, NULL, named_struct({', '.join(fields)}))",
            )
        if key_path not in self._inner_keys:
            return scalar(leaf)
        unwrapped_sql = f"IF({is_object(leaf)}, {_coalesce_keys(members(leaf), self._inner_keys[key_path])}, {leaf})"
        return let(part_var, unwrapped_sql, scalar(part_var))

    def _member(self, map_sql: str, shape: Shape, key_path: KeyPath, depth: int) -> str:
        """Build SQL that repairs one object member. The documented key takes precedence over alternate keys."""
        documented_sql = f"{map_sql}[{quote(key_path[-1])}]"
        value_var = f"found{depth}"
        if key_path not in self._other_keys:
            return self._rebuild(documented_sql, shape, key_path, depth)
        coalesced_sql = f"coalesce({documented_sql}, {_coalesce_keys(map_sql, self._other_keys[key_path])})"
        return let(
            value_var, coalesced_sql, self._rebuild(value_var, shape, key_path, depth)
        )


def _coalesce_keys(map_sql: str, keys: set[str]) -> str:
    """Build SQL that selects an object's first non-null value under any of ``keys``."""
    predicate = f"value IS NOT NULL AND array_contains({string_array_literal(map(json_sql.as_leaf, keys))}, key)"
    return f"get(map_values(map_filter({map_sql}, (key, value) -> {predicate})), 0)"
