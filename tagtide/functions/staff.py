"""Staff rules: which display names belong to the vendor's staff.

A rule of kind ``name`` matches a display name equal to its pattern; a rule of
kind ``marker`` matches a display name containing its pattern.  Matching is
case-sensitive on the stored string.  A null name matches nothing.

The rules table is small configuration, so it is read once and compiled into a
single column expression; the large answer tables are then classified inside
the scan's projection without a join or a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StaffRules:
    names: tuple[str, ...]
    markers: tuple[str, ...]

    @classmethod
    def from_table(cls, rules: DataFrame) -> "StaffRules":
        rows = rules.select("pattern", "rule_kind").collect()
        names = sorted({r["pattern"] for r in rows if r["rule_kind"] == "name" and r["pattern"] is not None})
        markers = sorted({r["pattern"] for r in rows if r["rule_kind"] == "marker" and r["pattern"] is not None})
        return cls(tuple(names), tuple(markers))

    def patterns(self) -> list[tuple[str, str]]:
        return sorted([(p, "name") for p in self.names] + [(p, "marker") for p in self.markers])

    def is_staff(self, name) -> Column:
        """True for staff names, false for community names, null for null names."""
        col = F.col(name) if isinstance(name, str) else name
        cond = F.lit(False)
        if self.names:
            cond = col.isin(list(self.names))
        for marker in self.markers:
            cond = cond | col.contains(marker)
        return F.when(col.isNotNull(), cond)

    def is_community(self, name) -> Column:
        col = F.col(name) if isinstance(name, str) else name
        return F.when(col.isNotNull(), ~self.is_staff(col))

    def matched_pattern(self, name) -> Column:
        """The lexicographically smallest pattern that matches, else null."""
        col = F.col(name) if isinstance(name, str) else name
        result = F.lit(None).cast("string")
        # Patterns are tested from the largest down so the smallest match wins.
        for pattern, kind in sorted(self.patterns(), reverse=True):
            hit = (col == F.lit(pattern)) if kind == "name" else col.contains(pattern)
            result = F.when(hit, F.lit(pattern)).otherwise(result)
        return result

    def rule_matches(self, pattern: str, kind: str, name) -> Column:
        col = F.col(name) if isinstance(name, str) else name
        hit = (col == F.lit(pattern)) if kind == "name" else col.contains(pattern)
        return F.coalesce(hit, F.lit(False))
