"""Keyed state rebuilt from ordered changes.

Two merge styles:

* ``latest_rows``: the last change of a key wins whole (a delete removes the key).
* ``merge_cells``: a dimension store that puts only non-null cells. A delete removes the
  row and everything before it; a later put starts a fresh row, so a cell written before
  the delete never comes back; a null cell keeps the stored value.

Both are aggregations keyed by the row key with an order struct, so they run the same
whether the changes arrive at once or in many batches: the merge of a new batch into a
stored table is the same function over ``stored rows ∪ new changes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(changes: DataFrame, keys: Sequence[str], order: Column,
                carry: Sequence[str], delete: Column) -> DataFrame:
    """One row per key from its latest change, unless that change is a delete."""
    payload = F.struct(delete.alias("_deleted"), *[F.col(c) for c in carry])
    return (changes.groupBy(*keys)
            .agg(F.max_by(payload, order).alias("_last"))
            .where(~F.col("_last._deleted"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in carry]))


_ROW = "\u0000row"
_DEL = "\u0000del"


def cell_events(changes: DataFrame, keys: Sequence[str], order: Column, cells: Column,
                delete: Column) -> DataFrame:
    """The latest event per (key, column) of a set of changes: ``keys, col, val, _ord``.

    Every put contributes its non-null cells plus a row marker, every delete a delete
    marker. Events of several batches combine by the same aggregation, which makes the
    merge incremental: keep each batch's events, and merge them whenever needed.
    """
    marker = F.create_map(F.lit(_ROW), F.lit(None).cast("string"))
    events = F.when(delete, F.create_map(F.lit(_DEL), F.lit(None).cast("string"))).otherwise(
        F.map_concat(F.map_filter(cells, lambda k, v: v.isNotNull()), marker))
    exploded = changes.select(*keys, order.alias("_ord"), F.explode(events).alias("col", "val"))
    return latest_events(exploded, keys)


def latest_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (events.groupBy(*keys, "col")
            .agg(F.max_by("val", "_ord").alias("val"), F.max("_ord").alias("_ord")))


def rows_from_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows from latest events: cells written after the key's last delete, for
    keys whose last event is a put. Runs over at most a few entries per key."""
    latest = latest_events(events, keys)
    entry = F.struct(F.col("col"), F.col("val"), F.col("_ord"))
    per_key = latest.groupBy(*keys).agg(
        F.max(F.when(F.col("col") == _DEL, F.col("_ord"))).alias("_del"),
        F.max(F.when(F.col("col") == _ROW, F.col("_ord"))).alias("_put"),
        F.collect_list(F.when(~F.col("col").isin(_ROW, _DEL), entry)).alias("_cells"))
    alive = F.col("_put").isNotNull() & (F.col("_del").isNull() | (F.col("_put") > F.col("_del")))
    kept = F.filter("_cells", lambda e: F.col("_del").isNull() | (e["_ord"] > F.col("_del")))
    data = F.map_from_entries(F.array_sort(F.transform(kept, lambda e: F.struct(e["col"].alias("key"),
                                                                                   e["val"].alias("value")))))
    return per_key.where(alive).select(*keys, data.alias("data"))


def merge_cells(changes: DataFrame, keys: Sequence[str], order: Column, cells: Column,
                delete: Column) -> DataFrame:
    """Current cell map per key (``data``) from ordered puts and deletes.

    ``cells`` is the map a put writes (already pruned to the stored columns); null
    values in it are ignored. Keys whose last event is a delete are absent. One pass
    over the changes and two aggregations; no join, and no key's history is ever held
    in one place.
    """
    return rows_from_events(cell_events(changes, keys, order, cells, delete), keys)


def cell_history(changes: DataFrame, keys: Sequence[str], order: Column, time: Column, cells: Column,
                 delete: Column, columns: Sequence[str]) -> DataFrame:
    """Every state that ``merge_cells`` would have held at the end of some second, with the
    seconds ``valid_from`` and ``valid_to`` (null while current) between which it held.

    ``columns`` are the cells to follow. A key's changes are read in order with running values
    per cell, so a long history is sorted, and spilled if need be, but never held whole.
    Changes that leave a row as it was start no state.
    """
    until_now = (Window.unboundedPreceding, Window.currentRow)
    by_key = Window.partitionBy(*keys).orderBy("_ord")
    rows = (changes.select(*keys, order.alias("_ord"), time.alias("valid_from"), delete.alias("_gone"), cells.alias("_cells"))
            .withColumn("_life", F.count_if("_gone").over(by_key.rowsBetween(*until_now))))
    in_life = Window.partitionBy(*keys, "_life").orderBy("_ord").rowsBetween(*until_now)
    put = F.when(~F.col("_gone"), F.col("_cells"))
    running = rows.select("*", *[F.last(put[c], ignorenulls=True).over(in_life).alias(f"_cell_{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("key"), F.col(f"_cell_{i}").alias("value")) for i, c in enumerate(columns)])
    state = F.when(~F.col("_gone"), F.filter(entries, lambda e: e["value"].isNotNull()))
    by_time = Window.partitionBy(*keys).orderBy("valid_from")
    seconds = (running.select(*keys, "_ord", "valid_from", state.alias("_state"))
               .withColumn("_next", F.lead("valid_from").over(by_key))
               .where(F.col("_next").isNull() | (F.col("_next") != F.col("valid_from"))))
    turns = seconds.withColumn("_before", F.lag("_state").over(by_time)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    return (turns.withColumn("valid_to", F.lead("valid_from").over(by_time)).where(F.col("_state").isNotNull())
            .select(*keys, F.map_from_entries("_state").alias("data"), "valid_from", "valid_to"))
