"""Pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
Rows that a stage does not explicitly filter out pass through, including rows with nulls.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ochava.llm.decontamination import find_leaks
from ochava.llm.frames import WORD_PATTERN, store, workspace
from ochava.llm.jaccard_join import find_near_duplicates
from ochava.llm.queries import TOXICITY_THRESHOLD, standard_mix, standard_toxicity_model
from ochava.llm.suffix_dedup import remove_repeated_passages
from ochava.sources.extracts import read_extract


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("original"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    scored_df = standard_toxicity_model(spark, sf_dir).score(_wrap_input_rows(docs))
    return scored_df.where(F.col("score") < TOXICITY_THRESHOLD).select("original.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ``doc_id`` in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 over 5-word shingles. Rows that
    share the retained id count as the same document and are all kept.
    """
    clustered_df = find_near_duplicates(
        _wrap_input_rows(docs), words=5, threshold=0.8
    ).docs
    return clustered_df.where("doc_id <=> component_id").select("original.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each 100-byte span and drop documents that lose every word."""
    deduped_df = remove_repeated_passages(
        _wrap_input_rows(docs), length=100, whole_characters=True
    )
    text = F.col("kept_bytes").cast("string")
    is_unchanged = F.size("removed_spans") == 0
    updated_row = F.col("original").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(dict(docs.dtypes)["n_chars"])
        )
    row = F.when(is_unchanged, F.col("original")).otherwise(updated_row)
    return deduped_df.where(is_unchanged | text.rlike(WORD_PATTERN)).select(
        F.inline(F.array(row))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    flagged_df = find_leaks(
        _wrap_input_rows(docs), read_extract(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select("original.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training stream: one row per sampled copy, with ``epoch`` and word ``offset``."""
    return standard_mix(docs).stream()


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared scratch directory and read back by the
    next stage, so losing an executor never recomputes an earlier stage. Intermediate output is
    deleted once the next stage's output is written.
    """
    docs = read_extract(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        with cleanup_stack.pop_all():
            materialize = cleanup_stack.enter_context(workspace())
            docs = materialize(stage(spark, docs, sf_dir))
    with cleanup_stack:
        return store(final_stage(spark, docs, sf_dir))
