"""What changed between two exports of a table, and how to apply it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.plans.cleanup import DEDUPE_KEYS

#: Columns of a list of changes, whatever the table.
KEYS = {"work_id": "bigint", "size_id": "bigint"}


def _matched(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of both tables side by side, as structs ``old`` and ``new``, null where a key is missing."""
    left, right = (df.select(F.struct(*df.columns).alias(name)) for df, name in ((old, "old"), (new, "new")))
    return left.join(right, [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys], "full")


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The changes that turn ``old`` into ``new``; both have one row per key.

    Returns the keys, ``change``, ``column_name``, ``old_value`` and ``new_value``
    (as text).  A key that is only in one table gives a row ``added`` or ``removed`` for
    each other column, a key in both a row ``changed`` for each column that differs.
    Nulls are equal to each other.  Rows are matched by one join on the keys.
    """
    values = [name for name in old.columns if name not in keys]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")

    def entry(name: str):
        before, after = F.col(f"old.{name}"), F.col(f"new.{name}")
        different = F.col("old").isNull() | F.col("new").isNull() | ~before.eqNullSafe(after)
        return F.when(different, F.struct(F.lit(name).alias("column_name"), before.cast("string").alias("old_value"), after.cast("string").alias("new_value")))

    entries = F.explode(F.array_compact(F.array(*map(entry, values)))).alias("entry")
    key = [F.coalesce(f"old.{name}", f"new.{name}").alias(name) for name in keys]
    return _matched(old, new, keys).select(*key, change.alias("change"), entries).select(*keys, "change", "entry.*")


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``old`` with the result of ``table_changes`` applied: the table that it was compared with."""
    values = [name for name in old.columns if name not in keys]
    cells = F.map_from_entries(F.collect_list(F.struct("column_name", "new_value"))).alias("cells")
    new = changes.groupBy(*keys).agg(F.first("change").alias("change"), cells)
    rows = _matched(old, new, keys).where("new IS NULL OR new.change <> 'removed'")
    key = [F.coalesce(f"old.{name}", f"new.{name}").alias(name) for name in keys]

    def value(name: str):
        changed = F.coalesce(F.map_contains_key("new.cells", name), F.lit(False))
        return F.when(changed, F.col("new.cells")[name].cast(old.schema[name].dataType)).otherwise(F.col(f"old.{name}")).alias(name)

    return rows.select(*key, *map(value, values)).select(old.columns)


def export_changes(stored: Catalogue, export: Catalogue) -> DataFrame:
    """Works and prices that a new export adds, removes or changes.

    Both catalogues have one row per key; rows without a work id are left out.
    ``size_id`` is null for works.
    """
    found = []
    for table in ("works", "product_size"):
        old, new = (cat[table].where(F.col("work_id").isNotNull()) for cat in (stored, export))
        changes = table_changes(old, new, DEDUPE_KEYS[table])
        keys = [(F.col(name) if name in changes.columns else F.lit(None).cast(kind)).alias(name) for name, kind in KEYS.items()]
        found.append(changes.select(F.lit(table).alias("table_name"), *keys, "change", "column_name", "old_value", "new_value"))
    return found[0].unionByName(found[1])
