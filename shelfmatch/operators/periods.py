"""As-of join for finding the minimum active value among validity periods that may overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    ceil,
    col,
    explode,
    isnull,
    lit,
    log2,
    struct,
    when,
)

from shelfmatch.functions.columns import ColumnOrName, explode_range
from shelfmatch.operators.ranking import with_group_row_number
from shelfmatch.operators.skew import Lookup
from shelfmatch.settings import DIRECT_GROUP_SIZE
from shelfmatch.sources.workspace import materialize


def point_in_time_join(
    events: DataFrame, periods: DataFrame, key: str, value: str
) -> DataFrame:
    """Join each event on ``key`` to values active at its ``moment``, always including the minimum.

    A period's ``value`` is active from ``valid_from`` (inclusive) to ``valid_until`` (exclusive); a
    null bound is unbounded. Events with no active value are dropped. ``key`` and ``moment`` must
    not be null.

    Keys with up to ``DIRECT_GROUP_SIZE`` periods are joined and filtered. Events for hot keys get
    only the minimum value, so the cost never scales with events times periods.
    """
    limit = DIRECT_GROUP_SIZE.value(periods.sparkSession)
    hot_keys = Lookup(
        periods.groupBy(key).count().filter(col("count") > limit).drop("count")
    )
    direct_periods = Lookup(hot_keys.join(periods, [key], "left_anti"))
    if hot_keys.measured.row_count or not direct_periods.is_small:
        events = materialize(events)

    is_outside = (col("moment") < col("valid_from")) | (
        col("moment") >= col("valid_until")
    )
    direct_matches = direct_periods.join(events, [key]).filter(
        ~is_outside.eqNullSafe(True)
    )
    direct_matches = direct_matches.select(*events.columns, value)
    if not hot_keys.measured.row_count:
        return direct_matches
    events, periods = (
        hot_keys.join(df, [key], "left_semi") for df in (events, periods)
    )
    return direct_matches.unionByName(
        _join_min_active_value(events, periods, key, value)
    )


def _join_min_active_value(
    events: DataFrame, periods: DataFrame, key: str, value: str
) -> DataFrame:
    """Join each event to its minimum active value, computed once per time slot.

    Each key's timeline is split into slots at period boundaries. As in a segment tree, a period is
    decomposed into a logarithmic number of aligned blocks of slots, and each slot takes the minimum
    over the blocks that contain it.
    """
    events = events.withColumn("_instant", _instant("moment"))
    periods = periods.select(
        key,
        value,
        _instant("valid_from").alias("first"),
        _instant("valid_until", null_is_last=True).alias("end"),
    )
    boundaries = periods.select(key, explode(array("first", "end")).alias("_instant"))
    slots = materialize(
        _assign_time_slots(boundaries, events.select(key, "_instant"), key)
    )
    boundary_slots = slots.filter("NOT is_event")
    event_slots = slots.filter("is_event")

    slot_lookup = Lookup(boundary_slots.select(key, "_instant", "slot"))
    for bound in ("first", "end"):
        with_slot = slot_lookup.join(
            periods.withColumnRenamed(bound, "_instant"), [key, "_instant"]
        )
        periods = with_slot.withColumnRenamed("slot", bound).drop("_instant")

    block_keys = [key, "level", "block"]
    min_value = F.min(value).alias(value)
    min_by_block = Lookup(_covering_blocks(periods).groupBy(block_keys).agg(min_value))
    slot_blocks = boundary_slots.select(
        key, "slot", _explode_tree_levels("group_size")
    ).select("*", _block_index(col("slot")).alias("block"))
    min_by_slot = Lookup(
        min_by_block.join(slot_blocks, block_keys).groupBy(key, "slot").agg(min_value)
    )
    min_by_instant = Lookup(
        min_by_slot.join(event_slots, [key, "slot"]).select(key, "_instant", value)
    )
    return min_by_instant.join(events, [key, "_instant"]).drop("_instant")


def _instant(time_col: str, null_is_last: bool = False) -> Column:
    """Wrap a time in a struct so that null (unbounded) values can be sorted and joined on."""
    is_last = isnull(time_col) & lit(null_is_last)
    return struct(is_last.alias("is_last"), col(time_col).alias("time"))


def _assign_time_slots(boundaries: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Assign each distinct boundary and event instant a ``slot``: the running count of boundaries."""
    instants = boundaries.withColumn("is_event", lit(False)).unionByName(
        events.withColumn("is_event", lit(True))
    )
    ranked = with_group_row_number(
        instants.distinct(), [key], ["_instant", "is_event"], "place"
    )
    ranked = ranked.drop("group_size")
    ranked_by_type = with_group_row_number(
        ranked, [key, "is_event"], ["place"], "number"
    )
    slot = when(col("is_event"), col("place") - col("number")).otherwise(col("number"))
    return ranked_by_type.select(
        key, "_instant", "is_event", "group_size", slot.alias("slot")
    )


def _covering_blocks(periods: DataFrame) -> DataFrame:
    """Decompose each slot range ``[first, end)`` into one row per ``block`` of ``2 ** level`` slots."""
    low = _block_index(col("first") - 1) + 1
    high = _block_index(col("end"))
    unpaired_blocks = array_compact(
        array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    )
    return (
        periods.select("*", _explode_tree_levels(col("end") - col("first")))
        .filter(low < high)
        .withColumn("block", explode(unpaired_blocks))
    )


def _explode_tree_levels(slot_count: ColumnOrName) -> Column:
    return explode_range(0, ceil(log2(slot_count)).cast("int")).alias("level")


def _block_index(slot: Column) -> Column:
    return call_function("shiftright", slot, col("level"))
