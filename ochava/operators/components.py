"""Connected components by iterative graph contraction.

In each iteration, every task contracts its local edges, each node picks the candidate
representative with the lowest hash, and the edges are relabeled to connect representatives. The
hash is reseeded each time, which shrinks even a long chain by a constant factor per iteration
(Bögeholz, Brand and Todor, 2020). Fully contracted components drop out of later iterations.
"""

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.operators.lookup import broadcast_if_small
from ochava.operators.tasks import register_pickle_by_value
from ochava.sources.scratch import materialize, materialized

register_pickle_by_value(__name__)


def _min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index reachable through the edges ``a``-``b``."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _find_local_representatives(edges: pa.Table) -> pa.RecordBatch:
    nodes = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks).dictionary_encode()
    codes = nodes.indices.to_numpy()
    hashes = np.empty(len(nodes.dictionary), dtype=np.int64)
    hashes[codes] = np.concatenate(
        [edges["draw_a"].to_numpy(), edges["draw_b"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    ranks = np.argsort(hash_order)
    roots = hash_order[
        _min_component_labels(*ranks[codes].reshape(2, -1), len(ranks))[ranks]
    ]
    return pa.record_batch(
        {
            "node": nodes.dictionary,
            "leader": nodes.dictionary.take(roots),
            "draw": hashes[roots],
        }
    )


def _find_representatives(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Assign each ``node`` with an edge a representative (``leader``) from its own component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield _find_local_representatives(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield _find_local_representatives(pa.Table.from_batches(buffer))

    node_type = dict(edges.dtypes)["a"]
    return (
        edges.withColumns(
            {f"draw_{side}": F.xxhash64(F.lit(seed), side) for side in "ab"}
        )
        .mapInArrow(
            contract_partition, f"node {node_type}, leader {node_type}, draw bigint"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "draw").alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    mapping = broadcast_if_small(representatives.toDF(column, "_next"))
    relabeled = df.join(mapping, column, "left").withColumn(
        column, F.coalesce("_next", column)
    )
    return relabeled.select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("a != b").select(F.least("a", "b"), F.greatest("a", "b"))
    return ordered.toDF("a", "b").distinct()


def connected_components(edges: DataFrame, chunk_size: int = 250_000) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``, identified by one of its members.

    Args:
        edges: Two columns of the same type, with one undirected edge per row.
        chunk_size: Number of edges a task buffers in memory at a time.
    """
    with ExitStack() as stack:

        def checkpoint(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        edges = checkpoint(_normalize_edges(edges.toDF("a", "b")))
        mappings = []
        while not edges.isEmpty():
            mapping = checkpoint(
                _find_representatives(edges, len(mappings), chunk_size)
            )
            mappings.append(mapping)
            edges = checkpoint(
                _normalize_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
                )
            )

        components = mappings.pop() if mappings else edges
        for i, mapping in enumerate(reversed(mappings)):
            components = _relabel_nodes(
                mapping, "leader", checkpoint(components) if i else components
            )
        return materialize(components.toDF("node", "component"))
