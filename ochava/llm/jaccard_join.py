"""Group near-duplicate documents with an exact Jaccard self-join on their word n-grams.

1. A prefix filter in hash order, which needs no frequency counts, prunes documents that overlap too
   little with the rest of the corpus. It shuffles only a fifth of the n-grams.
2. The remaining candidates' sets are deduplicated, and each is sorted by document frequency.
3. Similar sets share a prefix token. Tokens with the same minimum set id form one *cell*, so a set
   is replicated to a few cells instead of once per token.
4. Cells are split into tiles of bounded size, and each tile is joined using a prefix tree.
5. An oversized cell first joins only adjacent chunks. That connects a large near-duplicate group in
   linear time; only the sets left outside the group are then compared with all other chunks.

No link that could change a group is missed. N-grams are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.llm import arrays
from ochava.llm.frames import (
    Materializer,
    join_lookup,
    make_sliced_udf,
    row_key,
    unique_column_name,
    store,
    to_utf8_bytes,
    workspace,
)
from ochava.llm.prefix_tree import PrefixTree
from ochava.llm.repeats import find_duplicate_key_rows
from ochava.operators.components import connected_components
from ochava.operators.lookup import broadcast_if_small
from ochava.operators.ranking import first_per_group

# Each set counts as at least 1 / _SETS_PER_CHUNK of a chunk, which bounds the sets per tile.
_SETS_PER_CHUNK = 500


def build_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text, along with their offsets."""
    data, offsets = arrays.byte_view(texts)
    lowercased = data | (data - ord("A") < 26).view(np.uint8) << 5
    hashes, offsets = arrays.word_hashes(lowercased, offsets)
    counts = np.diff(offsets)
    shingles = np.append(
        arrays.window_hashes(hashes, words), np.zeros(words, np.uint64)
    )
    is_short = (counts > 0) & (counts < words)
    short_text_hashes = hashes[
        arrays.concat_ranges(offsets[:-1][is_short], counts[is_short])
    ]
    shingles[offsets[:-1][is_short]] = arrays.sequence_hashes(
        short_text_hashes, counts[is_short]
    )

    counts = np.maximum(counts - words + 1, is_short)
    shingles = shingles.view(np.int64)
    values = np.concatenate(
        [np.sort(shingles[start : start + n]) for start, n in zip(offsets, counts)]
    )
    offsets = arrays.lengths_to_offsets(counts)
    is_first_occurrence = values != np.roll(values, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        values[is_first_occurrence],
        arrays.lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _find_candidate_ids(
    texts_df: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return the ids of all documents that may have a near-duplicate.

    If two sets overlap in ``o`` tokens, the first ``k`` of those lie within the first
    ``size - o + k`` tokens of each set. Here ``k`` is a tenth of the smaller set, which is more
    than a common header or footer contributes.
    """

    def emit_prefix_tokens(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        shingles, offsets = build_shingle_sets(batch["text"], words)
        sizes = np.diff(offsets)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.minimum(sizes - min_overlap + (sizes + 9) // 10, sizes)
        return {
            "key": shingles[arrays.concat_ranges(offsets[:-1], prefix_lengths)],
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), prefix_lengths),
            "needed": np.repeat((min_overlap + 9) // 10, prefix_lengths),
        }

    shared_tokens_df = find_duplicate_key_rows(
        texts_df, emit_prefix_tokens, "key long, doc_id long, needed long"
    )
    flagged_df = shared_tokens_df.groupBy("doc_id").agg(
        (F.count("*") >= F.min("needed")).alias("suspect")
    )
    return flagged_df.where("suspect").select("doc_id")


def _with_shingle_sets(texts_df: DataFrame, words: int) -> DataFrame:
    """Return each ``row`` key with its set of ``shingles`` and a ``digest`` identifying the set."""

    def build_shingle_structs(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, words)
        return arrays.struct_array(
            shingles=pa.ListArray.from_arrays(offsets.astype(np.int32), shingles),
            content=arrays.binary_array(shingles.view(np.uint8), 8 * offsets),
        )

    shingle_set = make_sliced_udf(
        build_shingle_structs, "shingles array<long>, content binary"
    )("text")
    return texts_df.select(row_key().alias("row"), shingle_set.alias("set")).select(
        "row", "set.shingles", F.unhex(F.sha2("set.content", 256)).alias("digest")
    )


def _sort_tokens_by_frequency(
    sets_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each set's ``size`` and the ``tokens`` it shares with any other set, rarest first."""
    sized_df = sets_df.withColumn("size", F.size("shingles").cast("long"))
    postings_df = sized_df.select(
        "set_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_tokens_df = materialize(
        postings_df.groupBy("shingle").count().where("count > 1")
    )
    tokens = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    return (
        postings_df.join(shared_tokens_df, "shingle")
        .groupBy("set_id", "size")
        .agg(tokens.alias("tokens"))
    )


def _assign_cells(
    sorted_sets_df: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    """Assign sets to cells so that any two similar sets share at least one cell."""
    numerator, denominator = threshold.as_integer_ratio()
    prefix_length = (
        F.size("tokens")
        - F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
        + 1
    )
    postings_df = sorted_sets_df.where(prefix_length > 0).select(
        "set_id",
        "size",
        F.explode(F.slice("tokens.shingle", 1, prefix_length)).alias("shingle"),
    )
    token_cells_df = postings_df.groupBy("shingle").agg(
        F.min("set_id").alias("cell"), F.count("*").alias("n")
    )
    cells_df = broadcast_if_small(materialize(token_cells_df.where("n > 1").drop("n")))
    return (
        postings_df.join(cells_df, "shingle")
        .select("cell", "set_id", "size")
        .distinct()
    )


def _join_within_tiles(
    tiles_df: DataFrame,
    sorted_sets_df: DataFrame,
    threshold: Fraction,
    every_pair: bool,
) -> DataFrame:
    """Self-join the sets in each ``tile``, skipping pairs already in the same ``group``."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tokens = tile["tokens"].combine_chunks()
        global_counts, shingles = (
            field.to_numpy() for field in tokens.flatten().flatten()
        )
        _, first_indices, codes, tile_counts = np.unique(
            shingles, return_index=True, return_inverse=True, return_counts=True
        )
        # Tokens that occur in only one set in this tile are ranked last, then dropped.
        ranks = np.argsort(np.lexsort((global_counts[first_indices], tile_counts == 1)))
        is_shared = (tile_counts > 1)[codes]
        offsets = arrays.lengths_to_offsets(is_shared)[
            arrays.lengths_to_offsets(tokens.value_lengths().to_numpy())
        ]
        set_ids = tile["set_id"].to_numpy()
        sizes = tile["size"].to_numpy()
        tree = PrefixTree(ranks[codes[is_shared]], offsets, sizes)
        links = list(tree.links(threshold, tile["group"].to_numpy(), every_pair))
        a, b, overlap = np.array(links, np.int64).reshape(-1, 3).T
        similarity = overlap / (sizes[a] + sizes[b] - overlap)
        return pa.table({"a": set_ids[a], "b": set_ids[b], "similarity": similarity})

    tile_sets_df = tiles_df.select("cell", "tile", "set_id", "group").join(
        sorted_sets_df, "set_id"
    )
    return tile_sets_df.groupBy("cell", "tile").applyInArrow(
        join_tile, "a long, b long, similarity double"
    )


def _chunk_count(chunk_shingles: int, condition: Column) -> Column:
    """Build an aggregate counting the chunks needed for a cell's sets that match ``condition``."""
    weight = F.greatest(F.col("size") / chunk_shingles, F.lit(1 / _SETS_PER_CHUNK))
    return F.ceil(F.sum(F.when(condition, F.least(weight, F.lit(1.0))).otherwise(0)))


def _assign_chunk(chunk_count_col: str) -> Column:
    return F.pmod(F.xxhash64("cell", "set_id"), chunk_count_col)


def _build_adjacent_tiles(members_df: DataFrame) -> DataFrame:
    """Assign a cell's chunks ``i`` and ``i + 1`` to tile ``i``; a two-chunk cell is one tile."""
    chunk = _assign_chunk("chunks")
    last_tile = F.greatest(F.least(chunk, F.col("chunks") - 2), F.lit(0))
    tile_ids = F.sequence(F.greatest(chunk - 1, F.lit(0)), last_tile)
    return members_df.withColumns(
        {"tile": F.explode(tile_ids), "group": F.col("set_id")}
    )


def _build_remaining_tiles(
    members_df: DataFrame, chunk_shingles: int, materialize: Materializer
) -> DataFrame:
    """Build tiles that pair each set outside its cell's largest ``group`` with the whole cell."""
    largest_groups = members_df.groupBy("cell", "group").count().groupBy("cell")
    largest_groups = materialize(
        largest_groups.agg(F.max_by("group", "count").alias("largest"))
    )
    members_df = members_df.join(broadcast_if_small(largest_groups), "cell")
    outside_largest = F.col("group") != F.col("largest")
    chunk_counts_df = members_df.groupBy("cell").agg(
        _chunk_count(chunk_shingles, outside_largest).alias("outer"),
        _chunk_count(chunk_shingles, ~outside_largest).alias("inner"),
    )
    total_chunks = F.col("outer") + F.col("inner")
    chunk = F.when(outside_largest, _assign_chunk("outer")).otherwise(
        F.col("outer") + _assign_chunk("inner")
    )
    paired_chunks = F.sequence(
        F.lit(0), F.when(outside_largest, total_chunks).otherwise(F.col("outer")) - 1
    )
    return (
        members_df.join(
            broadcast_if_small(materialize(chunk_counts_df.where(F.col("outer") > 0))),
            "cell",
        )
        .withColumns({"own": chunk, "other": F.explode(paired_chunks)})
        .withColumn(
            "tile", F.least("own", "other") * total_chunks + F.greatest("own", "other")
        )
    )


def _with_group(sets_df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = sets_df.join(
        broadcast_if_small(components_df).toDF("set_id", "group"), "set_id", "left"
    )
    return joined_df.withColumn("group", F.coalesce("group", "set_id"))


def _link_similar_sets(
    sets_df: DataFrame,
    threshold: Fraction,
    every_pair: bool,
    chunk_shingles: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the links between similar sets and the connected components they form."""
    sorted_sets_df = materialize(_sort_tokens_by_frequency(sets_df, materialize))
    members_df = materialize(_assign_cells(sorted_sets_df, threshold, materialize))
    chunk_counts_df = members_df.groupBy("cell").agg(
        _chunk_count(chunk_shingles, F.lit(True)).alias("chunks")
    )
    oversized_cells_df = materialize(chunk_counts_df.where("chunks > 2"))
    members_df = members_df.join(
        broadcast_if_small(oversized_cells_df), "cell", "left"
    ).fillna({"chunks": 1})

    links_df = materialize(
        _join_within_tiles(
            _build_adjacent_tiles(members_df), sorted_sets_df, threshold, every_pair
        )
    )
    components_df = connected_components(links_df.select("a", "b"))
    if oversized_cells_df.isEmpty():
        return links_df, components_df
    known_components_df = components_df.limit(0) if every_pair else components_df
    oversized_members_df = materialize(
        _with_group(members_df.where("chunks > 2"), known_components_df)
    )
    tiles_df = _build_remaining_tiles(oversized_members_df, chunk_shingles, materialize)
    links_df = links_df.union(
        materialize(_join_within_tiles(tiles_df, sorted_sets_df, threshold, every_pair))
    )
    return links_df, connected_components(links_df.select("a", "b"))


def _count_links(
    doc_sets_df: DataFrame, set_ids_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Count, per ``digest``, the other documents with an identical or similar set."""
    doc_counts_df = (
        doc_sets_df.groupBy("digest")
        .count()
        .join(set_ids_df.select("digest", "set_id"), "digest")
    )
    edges_df = links_df.select("a", "b").union(links_df.select("b", "a")).distinct()
    similar_counts = edges_df.join(
        doc_counts_df, F.col("b") == F.col("set_id")
    ).groupBy(F.col("a").alias("set_id"))
    similar_counts = similar_counts.agg(F.sum("count").alias("similar"))
    joined_df = doc_counts_df.join(similar_counts, "set_id", "left")
    return joined_df.selectExpr("digest", "count - 1 + coalesce(similar, 0) AS n_links")


def _to_document_pairs(links_df: DataFrame, set_ids_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        lookup_df = broadcast_if_small(set_ids_df).select(
            F.col("set_id").alias(endpoint), "same_set_id"
        )
        links_df = (
            links_df.join(lookup_df, endpoint)
            .drop(endpoint)
            .withColumnRenamed("same_set_id", endpoint)
        )
    return links_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")


@dataclass(frozen=True)
class NearDuplicateResult:
    """Result of :func:`find_near_duplicates`.

    Attributes:
        docs: The input with ``n_shingles``; ``same_set_id``, the minimum id with an identical set;
            and ``component_id``, the minimum id in the connected component.
        links: ``a``, ``b`` and ``similarity`` for similar pairs of ``same_set_id``.
    """

    docs: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs_df: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    every_pair: bool = False,
    chunk_shingles: int = 200_000,
) -> NearDuplicateResult:
    """Link documents whose sets of ``words``-grams reach a Jaccard similarity of ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A ``text`` shorter than
    ``words`` words forms a single n-gram. Null or blank text has an empty set and is never linked.
    Rows with a null ``doc_id`` are not linked either, and their output ids are null. Rows that
    share an id each get the result for their own text. Existing columns with the output names are
    replaced.

    Args:
        threshold: Interpreted as a decimal number and compared exactly.
        every_pair: Return all links between distinct sets, and add each document's ``n_links``.
            This is quadratic in group size; the default returns enough links to connect each group.
        chunk_shingles: About half the number of n-grams that a task holds in one prefix tree.
    """
    exact_threshold = Fraction(str(threshold)).limit_denominator(1_000_000)
    if words < 1 or not 0 < exact_threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    texts_df = docs_df.where(F.col("doc_id").isNotNull()).select(
        "doc_id", to_utf8_bytes("text")
    )

    with workspace() as materialize:
        long_id_df = texts_df.withColumn("doc_id", F.col("doc_id").cast("long"))
        candidates_df = broadcast_if_small(
            materialize(_find_candidate_ids(long_id_df, words, exact_threshold))
        )
        doc_sets_df = materialize(
            _with_shingle_sets(
                texts_df.join(candidates_df, "doc_id", "left_semi"), words
            )
        )
        sets_df = first_per_group(
            doc_sets_df.where(F.size("shingles") > 0), ["digest"], [F.col("row")]
        )
        sets_df = materialize(
            sets_df.withColumn("set_id", F.monotonically_increasing_id())
        )
        links_df, components_df = _link_similar_sets(
            sets_df, exact_threshold, every_pair, chunk_shingles, materialize
        )

        set_ids_df = sets_df.select(
            "set_id", "digest", F.col("row.doc_id").alias("same_set_id")
        )
        set_ids_df = materialize(_with_group(set_ids_df, components_df))
        component_ids_df = materialize(
            set_ids_df.groupBy("group").agg(F.min("same_set_id").alias("component_id"))
        )
        doc_sets_df = doc_sets_df.select("row", "digest").distinct()
        set_results_df = set_ids_df.join(
            broadcast_if_small(component_ids_df), "group"
        ).drop("group", "set_id")
        if every_pair:
            set_results_df = set_results_df.join(
                _count_links(doc_sets_df, set_ids_df, links_df), "digest"
            )
        results_df = store(doc_sets_df.join(set_results_df, "digest").drop("digest"))
        links_df = store(_to_document_pairs(links_df, set_ids_df))

    count_shingles = make_sliced_udf(
        lambda batch: pa.array(np.diff(build_shingle_sets(batch, words)[1])), "long"
    )
    key_col = unique_column_name(docs_df, "row")
    keyed_df = docs_df.withColumns(
        {"n_shingles": count_shingles(to_utf8_bytes("text")), key_col: row_key()}
    )
    joined_df, result_col = join_lookup(
        keyed_df, F.col(key_col), broadcast_if_small(results_df)
    )
    defaults = {
        "same_set_id": F.col("doc_id"),
        "component_id": F.col("doc_id"),
        "n_links": F.lit(0),
    }
    output_cols = {
        name: F.coalesce(F.col(result_col)[name], defaults[name])
        for name in results_df.columns[1:]
    }
    return NearDuplicateResult(
        joined_df.withColumns(output_cols).drop(key_col, result_col),
        links_df.distinct(),
    )
