"""Find rows with duplicate hash keys in a corpus, even under heavy key skew."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ochava.llm.arrays import find_sorted, iter_text_slices

# Size limit of each task's hot key cache. Evicting a key only sends two more rows to its reducer.
_MAX_CACHED_KEYS = 200_000


def find_duplicate_key_rows(
    texts: DataFrame,
    map_batch: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``map_batch`` to slices of ``texts`` and return output rows with a duplicate ``key``.

    ``schema`` must include the long columns ``key`` and ``doc_id``. Two rows from a task are enough
    for the reducer to detect a duplicate key, so further rows are salted by document to avoid skew.
    """

    def flag_rows_to_salt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hot_keys = np.empty(0, np.int64)
        for batch in iter_text_slices(batches):
            columns = map_batch(batch)
            order = np.argsort(columns["key"])
            keys = columns["key"][order]
            seen_twice = np.zeros(len(keys), bool)
            seen_twice[2:] = keys[2:] == keys[:-2]
            needs_salt = np.empty(len(keys), bool)
            needs_salt[order] = seen_twice | (find_sorted(hot_keys, keys) >= 0)
            cached_keys = hot_keys if len(hot_keys) < _MAX_CACHED_KEYS else hot_keys[:0]
            hot_keys = np.union1d(cached_keys, keys[seen_twice])
            yield pa.record_batch({**columns, "surplus": needs_salt})

    salted_key_window = Window.partitionBy(
        "key", F.when(F.col("surplus"), F.col("doc_id"))
    )
    return (
        texts.mapInArrow(flag_rows_to_salt, f"{schema}, surplus boolean")
        .withColumn("met", F.count("*").over(salted_key_window))
        .where("surplus OR met > 1")
        .drop("surplus", "met")
    )
