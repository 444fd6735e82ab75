"""Idempotent upserts with last-write-wins semantics per key."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ledgerleaf.operators.ordered import top_n_per_key


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in keys))


def get_latest_per_key(
    updates: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return top_n_per_key(updates, keys, [order_by], 1, "_recency").drop("_recency")


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Upsert full rows into ``target``. Nulls in ``updates`` also overwrite existing values."""
    latest = get_latest_per_key(updates, keys, order_by).select(*target.columns)
    unchanged = target.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return unchanged.select(*target.columns).unionByName(latest)


def build_column_update(col_name: str, is_set: Column, order_by: str) -> Column:
    """Build a column update as ``struct(order, value)``, or null if the row does not set the column.

    The maximum struct is the latest update. The struct distinguishes an explicit null from no update.
    """
    return when(
        is_set, struct(col(order_by).alias("order"), col(col_name).alias("value"))
    )


def get_updated_value(update: Column, default: Column | str | None) -> Column:
    """Return a ``build_column_update`` value, even if null, or ``default`` if there is no update."""
    return when(update.isNotNull(), update["value"]).otherwise(default)


def upsert_columns(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: str,
    sets: Mapping[str, Column],
) -> DataFrame:
    """Upsert partial rows into ``target``. ``sets`` maps each column to its update condition.

    Each column is resolved independently and keeps its existing value if no update sets it. Keys
    missing from ``target`` are inserted with nulls in the unset columns.
    """
    latest_updates = updates.groupBy(*keys).agg(
        *(
            F.max(build_column_update(name, is_set, order_by)).alias(f"_write_{name}")
            for name, is_set in sets.items()
        )
    )
    merged = target.join(latest_updates, list(keys), "full").withColumns(
        {name: get_updated_value(col(f"_write_{name}"), col(name)) for name in sets}
    )
    return merged.select(*target.columns)
