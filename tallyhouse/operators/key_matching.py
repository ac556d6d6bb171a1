"""Referential integrity metrics for foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.frames import create_literal_df, union_all


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Single-column DataFrames of foreign keys and referenced keys, with labels for the result."""

    rows: DataFrame
    members: DataFrame
    labels: Mapping[str, object]


def count_key_matches(
    checks: Sequence[ForeignKeyCheck], label_schema: str
) -> DataFrame:
    """Return one row per check with its labels and the following non-null counts.

    ``row_count`` is the sum of ``null_rows``, ``matched_rows`` and ``orphan_rows``, and
    ``orphan_values`` counts distinct orphan keys. In the referenced table, ``unused_members``
    counts unreferenced rows and ``repeated_members`` counts duplicated keys.

    All checks share one aggregation instead of running a join each. Keys are pre-aggregated on
    the map side, so a hot key costs one shuffled row per task.
    """
    tagged_dfs = [
        _tag_keys(df, check_id, is_member)
        for check_id, check in enumerate(checks)
        for df, is_member in ((check.rows, False), (check.members, True))
    ]
    keys = union_all(tagged_dfs)
    per_key = keys.groupBy(*(name for name in keys.columns if name != "is_member")).agg(
        F.count_if(~F.col("is_member")).alias("uses"),
        F.count_if("is_member").alias("members"),
    )
    ref_count = F.col("uses")
    member_count = F.col("members")
    is_null = F.col("is_null")
    is_orphan = ~is_null & (member_count == 0)
    counts = {
        "row_count": F.sum(ref_count),
        "null_rows": F.sum(F.when(is_null, ref_count)),
        "matched_rows": F.sum(F.when(~is_null & (member_count > 0), ref_count)),
        "orphan_rows": F.sum(F.when(is_orphan, ref_count)),
        "orphan_values": F.count_if(is_orphan),
        "unused_members": F.sum(F.when(is_null | (ref_count == 0), member_count)),
        "repeated_members": F.count_if(member_count > 1),
    }
    per_check = per_key.groupBy("link").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    labels = create_literal_df(
        keys.sparkSession,
        ({"link": check_id, **check.labels} for check_id, check in enumerate(checks)),
        f"link int, {label_schema}",
    )
    return labels.join(per_check, "link", "left").drop("link").fillna(0, list(counts))


def _tag_keys(df: DataFrame, check_id: int, is_member: bool) -> DataFrame:
    """Tag keys with their check and side, using one key column per data type to avoid casts."""
    ((column, key_type),) = df.dtypes
    return df.selectExpr(
        f"{check_id} AS link",
        f"{is_member} AS is_member",
        f"`{column}` IS NULL AS is_null",
        f"`{column}` AS `key_{key_type}`",
    )
