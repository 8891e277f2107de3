"""Version-based upsert of source rows into a target table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.operators.lookup import broadcast_if_small
from ochava.sources.scratch import materialize


class UpsertResult(NamedTuple):
    """The merged table, split into unchanged rows and inserted or updated rows."""

    unchanged: DataFrame
    changed: DataFrame
    replaces_rows: bool


def upsert_newer(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version_col: str
) -> UpsertResult:
    """Insert new keys into ``target`` and update its outdated rows. No keys are deleted.

    A target row is outdated if its ``version_col`` is null or lower than the source's, so the merge
    is idempotent. Columns missing from ``source`` keep their target value and are null for new
    keys. Keys must be unique in ``source``. If ``target`` has duplicate keys and no such columns to
    preserve, a key's outdated rows are superseded by the single newer row.

    Matching keys are computed first. As long as they are few enough to broadcast, the target rows
    are never shuffled, which also preserves their order.
    """
    join_key = F.struct(*keys)
    source = materialize(source)
    target_only_cols = [name for name in target.columns if name not in source.columns]
    is_outdated = F.isnull(version_col) | (F.col(version_col) < F.col("_offered"))

    source_versions = source.select(
        join_key.alias("_key"), F.col(version_col).alias("_offered")
    )
    join_conditions = [F.col(name) == F.col("_key")[name] for name in keys]
    matches = materialize(
        target.join(broadcast_if_small(source_versions), join_conditions).select(
            "_key", "_offered", *target_only_cols, is_outdated.alias("_wins")
        )
    )
    update_keys = broadcast_if_small(matches.where("_wins").select("_key", "_offered"))
    if not target_only_cols:
        matches = materialize(
            matches.groupBy("_key").agg(F.bool_and("_wins").alias("_wins"))
        )
    joined = source.join(broadcast_if_small(matches), join_conditions, "left")
    return UpsertResult(
        target.join(update_keys, [*join_conditions, is_outdated], "left_anti"),
        joined.where("_wins IS NOT FALSE").select(*target.columns),
        replaces_rows=not update_keys.isEmpty(),
    )
