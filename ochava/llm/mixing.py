"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of shuffled documents, ordered by epoch. A document's virtual finish time is
the cumulative size of its queue, including the document, divided by the source's target. Sorting
by finish time keeps the sources in proportion in every prefix of the stream, and the mix is the
prefix that fits the budget. Neither a source's documents nor the list of sources is ever collected
to the driver or a single partition.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.llm.frames import (
    WORD_PATTERN,
    Materializer,
    join_lookup,
    row_key,
    unique_column_name,
    store,
    with_struct_fields,
    with_prefix_sums,
    workspace,
)
from ochava.operators.lookup import broadcast_if_small

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY = "struct(source) AS source_key"


def _document_key() -> Column:
    return row_key().withField("source", F.col("source"))


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    ranked = with_prefix_sums(store(sources), ["unnamed", "source"], {"rank": F.lit(1)})
    return ranked.select(
        "source",
        F.get(F.lit(weights), (F.col("rank") % len(weights)).cast("int")).alias(
            "weight"
        ),
    )


def _allocate_source_budgets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    materialize: Materializer,
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's epoch limit.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each source gives a
    candidate level (budget per unit weight) that assumes all earlier sources are saturated. The
    highest candidate is the final level.
    """
    weight = F.greatest(F.coalesce(F.max("weight"), F.lit(0)), F.lit(0)).cast("double")
    weights = weights.groupBy(F.expr(_SOURCE_KEY)).agg(weight.alias("weight"))
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(weights, "source_key", "left").fillna({"weight": 0.0})
    )

    capacity = F.col("source_size") * max_epochs
    weighted = sources.where("weight > 0").withColumn(
        "full_at", capacity / F.col("weight")
    )
    sums = {"filled": capacity, "retired": F.col("weight")}
    weighted = with_prefix_sums(
        weighted, ["full_at", "source_key"], sums, keep=materialize
    )
    total_weight = sources.agg(F.sum("weight")).first()[0] or 0.0
    candidate_levels = F.try_divide(
        budget - F.col("filled"), total_weight - F.col("retired")
    )
    level = weighted.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(capacity.cast("double"), F.col("weight") * level)
    return broadcast_if_small(sources).select(
        "source_key", "source_size", target.alias("target")
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by :func:`mix_sources`.

    Attributes:
        schedule: One narrow row per document and epoch, with its ``finish`` time, its ``offset`` in
            the stream, and whether it is ``chosen``.
    """

    docs: DataFrame
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Return each input row's ``size``, source size, source ``target`` and size ``taken``."""
        per_row = self.schedule.groupBy(
            "serial", "row.doc_id", "size", "source_size", "target", "source_key.source"
        )
        copy_counts = per_row.agg(F.count_if("chosen").alias("copies"))
        return copy_counts.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def stream(self) -> DataFrame:
        """Return the ordered mix: one row per selected copy, with its ``epoch`` and ``offset``.

        Input rows are deduplicated on ID, text and source; the retained row is used for all of
        their copies.
        """
        selected = self.schedule.where("chosen").select("row", "epoch", "offset")
        key_col = unique_column_name(self.docs, "row")
        deduplicated = self.docs.withColumn(key_col, _document_key()).dropDuplicates(
            [key_col]
        )
        joined, match_col = join_lookup(deduplicated, F.col(key_col), selected)
        copies = with_struct_fields(
            joined.where(F.col(match_col).isNotNull()), F.col(match_col)
        )
        return copies.drop(key_col, match_col).orderBy("offset")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Plan a mix that samples each ``source`` in ``docs`` by its ``weight`` in ``weights``.

    The mix is deterministic and never exceeds the budget, and no source falls a whole document
    short of its target. Null is treated as a regular source. Sources without a positive weight and
    zero-size documents, such as null texts, are never selected. Every row is queued, including
    those with null or duplicate IDs. Other columns are ignored.

    Args:
        budget_share: The size of the mix, as a multiple of the total corpus size.
        max_epochs: The maximum number of times a document can be selected.
        size: The document size, such as a column of token counts. Defaults to the word count.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "max_epochs must be positive and budget_share must not be negative"
        )
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    doc_sizes = docs.select(
        F.monotonically_increasing_id().alias("serial"),
        _document_key().alias("row"),
        F.expr(_SOURCE_KEY),
        size.alias("size"),
    )
    with workspace() as materialize:
        doc_sizes = materialize(doc_sizes)
        budget = budget_share * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
        targets = _allocate_source_budgets(
            doc_sizes, weights, budget, max_epochs, materialize
        )

        copies = doc_sizes.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        copies = copies.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "row"))
        sort_cols = ["epoch", "draw", "row", "serial"]
        queued = with_prefix_sums(
            copies, sort_cols, {"ahead": F.col("size")}, ["source_key"], materialize
        )
        finish_time = F.expr(
            "coalesce(try_divide(ahead + size, target), double('inf'))"
        )
        with_finish_time = queued.join(targets, "source_key").withColumn(
            "finish", finish_time
        )

        schedule = with_prefix_sums(
            materialize(with_finish_time),
            ["finish", *sort_cols],
            {"offset": F.col("size")},
        )
    is_selected = (F.col("offset") + F.col("size") <= budget) & F.expr(
        "size > 0 AND target > 0"
    )
    return MixPlan(
        docs, schedule.withColumn("chosen", is_selected).drop("draw", "ahead")
    )
