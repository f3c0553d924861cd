"""Greedy one-to-one assignment between two sets of records.

Records with the same code are interchangeable apart from their ids, so candidate pairs are defined
between codes. They are never expanded to record pairs, however many duplicates share a code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, row_number, when

from shelfmatch.functions.columns import union_by_name
from shelfmatch.kernels.links import assign_greedily
from shelfmatch.operators.ranking import with_group_row_number
from shelfmatch.operators.skew import Lookup
from shelfmatch.settings import ROWS_PER_TASK
from shelfmatch.sources.workspace import materialize

_SIDES = ("left", "right")


def assign_one_to_one(
    left: DataFrame, right: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Greedily link unmatched records, ordering candidates by distance, left id and right id.

    ``left`` has ``block``, ``left_code`` and ``left_id``, and ``right`` likewise. ``candidates``
    has ``block``, both codes and ``distance``. Returns ``left_id``, ``right_id`` and ``distance``.

    A block of at most ``ROWS_PER_TASK`` rows is assigned in one task. Larger blocks are reduced by
    distributed passes until they fit. Both paths accept only links the greedy order would accept.
    """
    links = []
    max_rows = ROWS_PER_TASK.value(left.sparkSession)
    pending = materialize(union_by_name(left, right, candidates))
    while True:
        block_sizes = Lookup(pending.groupBy("block").count(), largest=F.max("count"))
        sized = block_sizes.join(pending, ["block"])
        links.append(_assign_within_blocks(sized.filter(col("count") <= max_rows)))
        if (block_sizes.measured.largest or 0) <= max_rows:
            return union_by_name(*links)
        accepted, remaining = _assign_mutual_best_matches(
            sized.filter(col("count") > max_rows)
        )
        links = [materialize(union_by_name(*links, accepted))]
        pending = materialize(remaining)


def _assign_within_blocks(df: DataFrame) -> DataFrame:
    schema = "left_id bigint, right_id bigint, distance double"
    return df.groupBy("block").applyInArrow(assign_greedily, schema)


def _assign_mutual_best_matches(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link records whose codes are mutual best matches; return the links and the remaining rows.

    The two codes' records are paired in id order, up to the id at which a competing code at the
    same distance would take precedence.
    """
    records = {
        side: df.filter(isnotnull(f"{side}_id")).select(
            "block", f"{side}_code", f"{side}_id"
        )
        for side in _SIDES
    }
    pair_keys = ["block", "left_code", "right_code"]
    pairs = df.filter(isnotnull("distance")).select(*pair_keys, "distance")
    for side in _SIDES:
        join_keys = ["block", f"{side}_code"]
        min_ids = (
            records[side]
            .groupBy(join_keys)
            .agg(F.min(f"{side}_id").alias(f"{side}_head"))
        )
        pairs = pairs.join(min_ids, join_keys)
    pairs = materialize(pairs)

    ranked = pairs
    for side, other in (_SIDES, _SIDES[::-1]):
        window = Window.partitionBy("block", f"{side}_code").orderBy(
            "distance", f"{other}_head"
        )
        is_tie = lead("distance").over(window) == col("distance")
        ranked = ranked.withColumns(
            {
                f"{side}_choice": row_number().over(window),
                f"{other}_rival": when(is_tie, lead(f"{other}_head").over(window)),
            }
        )
    mutual_best = Lookup(ranked.filter("left_choice = 1 AND right_choice = 1"))

    def rank_records(side: str) -> DataFrame:
        eligible = mutual_best.join(records[side], ["block", f"{side}_code"]).filter(
            f"{side}_rival IS NULL OR {side}_id < {side}_rival"
        )
        eligible = eligible.select(*pair_keys, "distance", f"{side}_id")
        return with_group_row_number(eligible, pair_keys, [f"{side}_id"], "turn").drop(
            "group_size"
        )

    accepted = materialize(
        rank_records("left")
        .join(rank_records("right"), [*pair_keys, "distance", "turn"])
        .select("left_id", "right_id", "distance")
    )

    def get_unmatched(side: str) -> DataFrame:
        join_keys = ["block", f"{side}_code"]
        matchable = Lookup(pairs.select(join_keys).distinct()).join(
            records[side], join_keys
        )
        return matchable.join(accepted, f"{side}_id", "left_anti")

    return accepted, union_by_name(
        *map(get_unmatched, _SIDES), pairs.select(*pair_keys, "distance")
    )
