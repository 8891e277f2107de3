"""Train/holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(key_col: str) -> Column:
    """Check whether a row is in the holdout set (3/16 of keys), which is excluded from training.

    The split hashes ``key_col``, so it is deterministic and equal keys fall in the same set.
    """
    return F.md5(key_col) < "3"
