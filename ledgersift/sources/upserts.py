"""Upserts for table formats without native MERGE support."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions import key_filter
from ledgersift.sources.scratch import snapshot
from ledgersift.sources.warehouse import Warehouse, range_partition_and_sort

_REVISION = "_revision"
_MAX_REVISIONS = 50
_MAX_LISTED_VALUES = 1_000

Resolver = Callable[[DataFrame, DataFrame], DataFrame]


def _build_pushdown_filter(lookup_df: DataFrame, column: str) -> Column:
    values = [
        row[0]
        for row in lookup_df.select(column)
        .distinct()
        .limit(_MAX_LISTED_VALUES + 1)
        .collect()
    ]
    return (
        F.lit(True)
        if len(values) > _MAX_LISTED_VALUES or None in values
        else F.col(column).isin(values)
    )


def prefilter_by_values(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows matching `lookup_df` on `column`. Small value sets are pushed down to skip files."""
    return df.where(_build_pushdown_filter(lookup_df, column))


@dataclass(frozen=True)
class MergeableTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    It is a view over two plain tables, `<name>_base` and `<name>_changes`. The latest change for a key
    overrides the base row. Changes are compacted into the base once they exceed both a quarter of its size
    and `min_fold_bytes`, which limits write amplification. Only one writer at a time is supported.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    min_fold_bytes: int = 32 << 20

    def read(self) -> DataFrame:
        """Return the current rows. Raises ValueError if the table was not created by `replace`.

        Unlike the view, which is suited to lookups, this excludes unchanged rows from the join with the changes.
        """
        unchanged_df, merged_df = self._settled_and_revised()
        return unchanged_df.union(merged_df)

    def near(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows matching `lookup_df` on `keys`, a subset of the merge key. May include false positives."""
        base, changes = self._parts()
        key_hash = F.xxhash64(
            *(F.col(name).cast(base.schema[name].dataType) for name in keys)
        )
        pushdown_filter = _build_pushdown_filter(lookup_df, keys[0])
        bloom_filter = key_filter.build(lookup_df, key_hash)
        return self._merged(
            *(
                key_filter.filter_possible_matches(
                    df.where(pushdown_filter), key_hash, bloom_filter
                )
                for df in (base, changes)
            )
        )

    def replace(self, df: DataFrame, is_sorted: bool = False) -> DataFrame:
        """Overwrite the whole table. If interrupted, this must be rerun before any upsert.

        Set `is_sorted` to skip the shuffle when `df` is already range-partitioned and sorted by the key.
        """
        base = self.warehouse.replace(
            self._base, df if is_sorted else range_partition_and_sort(df, *self.keys)
        )
        self._clear_changes(base)
        query = self._merged_query(
            base.columns, f"{{{self._base}}}", f"{{{self._changes}}}"
        )
        return self.warehouse.replace_with_view(self.name, query)

    def upsert(self, changes: DataFrame, resolve: Resolver | None = None) -> None:
        """Insert new rows and update existing ones, matching keys with null-safe equality.

        `resolve(matched_df, changes)` receives the existing rows that match the changes and returns the
        rows to write. By default, the changes are written as is. An interrupted upsert never loses existing
        rows, but may be partially applied. Retrying the same upsert writes the remaining rows.
        """
        self._require_view()
        if resolve is None:
            self._append(changes)
            return
        batch = snapshot(changes)
        changed_keys_df = batch.rows.select(
            *(F.col(key).alias(f"changed_{key}") for key in self.keys)
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"changed_{key}")) for key in self.keys
        ]
        matched_df = self.near(batch.rows, self.keys).join(
            changed_keys_df, join_condition, "left_semi"
        )
        self._append(resolve(matched_df, batch.rows))
        batch.discard()

    def compact(self) -> None:
        """Compact the changes into the base. Safe to interrupt, since reapplying the changes is idempotent.

        Unchanged rows are copied in order without a shuffle. The rest are range-partitioned and sorted separately.
        """
        unchanged_df, merged_df = self._settled_and_revised()
        self._clear_changes(
            self.warehouse.replace(
                self._base,
                unchanged_df.union(range_partition_and_sort(merged_df, *self.keys)),
            )
        )

    @property
    def _base(self) -> str:
        return f"{self.name}_base"

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _require_view(self) -> None:
        self.warehouse.table(self.name)
        if (
            self.warehouse.spark.catalog.getTable(
                self.warehouse.qualified(self.name)
            ).tableType
            != "VIEW"
        ):
            raise ValueError(
                f"{self.name} cannot be merged into: it was not built as a mergeable table"
            )

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        self._require_view()
        return self.warehouse.table(self._base), self.warehouse.table(self._changes)

    def _settled_and_revised(self) -> tuple[DataFrame, DataFrame]:
        """Return the base rows known to be unchanged, and the remaining rows merged with the changes."""
        base, changes = self._parts()
        key_hash = F.xxhash64(*self.keys)
        bloom_filter = key_filter.build(changes, key_hash)
        return key_filter.filter_definite_misses(
            base, key_hash, bloom_filter
        ), self._merged(
            key_filter.filter_possible_matches(base, key_hash, bloom_filter), changes
        )

    def _merged(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        query = self._merged_query(base.columns, "{base}", "{changes}")
        return self.warehouse.spark.sql(query, base=base, changes=changes)

    def _merged_query(self, columns: Sequence[str], base: str, changes: str) -> str:
        join_condition = " AND ".join(
            f"base.{key} <=> changed.{key}" for key in self.keys
        )
        unchanged_query = f"SELECT * FROM {base} base LEFT ANTI JOIN {changes} changed ON {join_condition}"
        return f"{unchanged_query} UNION ALL {self._latest_query(columns, changes)}"

    def _latest_query(self, columns: Sequence[str], changes: str) -> str:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {_REVISION} DESC)"
        return f"SELECT {', '.join(columns)} FROM (SELECT *, {row_number_expr} AS _age FROM {changes}) WHERE _age = 1"

    def _clear_changes(self, base: DataFrame) -> None:
        self.warehouse.replace(
            self._changes, base.limit(0).withColumn(_REVISION, F.lit(0).cast("long"))
        )

    def _append(self, df: DataFrame) -> None:
        warehouse = self.warehouse
        last_revision, revision_count = (
            warehouse.table(self._changes)
            .agg(F.max(_REVISION), F.count_distinct(_REVISION))
            .first()
        )
        # Wall-clock time also orders this revision after any interrupted write that is not yet visible.
        revision = F.lit(max((last_revision or 0) + 1, time.time_ns()))
        warehouse.append(self._changes, df.withColumn(_REVISION, revision))
        if warehouse.size(self._changes) > max(
            self.min_fold_bytes, warehouse.size(self._base) / 4
        ):
            self.compact()
        elif revision_count >= _MAX_REVISIONS:
            latest_df = warehouse.spark.sql(
                self._latest_query(
                    self.read().columns, warehouse.qualified(self._changes)
                )
            )
            warehouse.replace(self._changes, latest_df.withColumn(_REVISION, revision))
