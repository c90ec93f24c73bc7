"""Aggregate at several levels of a hierarchy and fall back to parent-level values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from brokerpulse.operators.joins import join_lookup

LEVEL = "org_level"


def aggregate_by_level(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    shared_keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by each level's ID columns plus ``shared_keys`` in a single shuffle.

    ID columns outside a level's grouping set are null. The ``org_level`` column names the level,
    which distinguishes these nulls from null IDs in the data.
    """
    id_cols = list(
        dict.fromkeys(name for level_ids in levels.values() for name in level_ids)
    )
    grouping_sets = [[*shared_keys, *level_ids] for level_ids in levels.values()]
    when_clauses = []
    for level, level_ids in levels.items():
        grouping_bits = "".join("0" if name in level_ids else "1" for name in id_cols)
        when_clauses.append(f"WHEN {int(grouping_bits, 2)} THEN '{level}'")
    level_name = expr(f"CASE grouping_id() {' '.join(when_clauses)} END AS {LEVEL}")
    return df.groupingSets(grouping_sets, *shared_keys, *id_cols).agg(
        level_name, *aggregates
    )


def fill_zeros_from_parents(
    leaf_df: DataFrame,
    parent_df: DataFrame,
    parent_levels: Mapping[str, str],
    shared_keys: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Replace each metric that is exactly 0 with the nearest non-zero ancestor value.

    ``parent_levels`` maps the parent levels, nearest first, to their ID columns. ``parent_df``
    holds their metrics in the format returned by ``aggregate_by_level``. Each metric falls back
    independently. A null metric stays null, and a null ID has no parent.
    """
    # Using one join key for all levels makes the lookups identical, so Spark computes only one.
    id_exprs = ", ".join(f"string({name})" for name in parent_levels.values())
    lookup_df = parent_df.selectExpr(
        *shared_keys,
        f"{LEVEL} || ':' || coalesce({id_exprs}) AS _unit",
        f"struct({', '.join(metrics)}) AS _metrics",
    )
    joined_df = leaf_df
    for level, name in parent_levels.items():
        joined_df = join_lookup(
            joined_df.withColumn("_unit", expr(f"'{level}:' || {name}")),
            lookup_df.withColumnRenamed("_metrics", f"_{level}"),
            [*shared_keys, "_unit"],
        )

    def fallback_sql(metric: str) -> str:
        when_clauses = [
            f"WHEN _{level}.{metric} <> 0 THEN _{level}.{metric}"
            for level in parent_levels
        ]
        return f"if({metric} = 0, CASE {' '.join(when_clauses)} ELSE {metric} END, {metric}) AS {metric}"

    select_exprs = [
        fallback_sql(name) if name in metrics else name for name in leaf_df.columns
    ]
    return joined_df.selectExpr(*select_exprs)
