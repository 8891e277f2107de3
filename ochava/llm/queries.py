"""Run the corpus operators on a folder of tables, with production settings and compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ochava.llm.decontamination import find_leaks
from ochava.llm.frames import to_utf8_bytes
from ochava.llm.html_extraction import extract_main_text
from ochava.llm.jaccard_join import find_near_duplicates
from ochava.llm.licenses import scan_licenses
from ochava.llm.mixing import MixPlan, assign_round_robin_weights, mix_sources
from ochava.llm.quality import fit_language_profiles, evaluate_quality
from ochava.llm.suffix_dedup import remove_repeated_passages
from ochava.llm.toxicity import ToxicityModel, fit_toxicity_model
from ochava.llm.warc import read_archive, resolve_revisits, write_archive
from ochava.sources.extracts import read_extract
from ochava.sources.scratch import scratch_folder

TOXICITY_THRESHOLD = 0.5


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def standard_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity model on labelled documents, excluding the holdout set."""
    labels = read_extract(spark, sf_dir, "labels").where(~held_out())
    return fit_toxicity_model(read_extract(spark, sf_dir, "documents"), labels)


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus in up to two epochs, with round-robin weights 5, 2 and 1."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, [5, 2, 1]),
        budget_share=1.5,
        max_epochs=2,
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents with benchmark contamination and list the matching items."""
    docs, benchmark = (
        read_extract(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edits").alias("least_edits"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return standard_mix(read_extract(spark, sf_dir, "documents")).shares()


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, matched cues and nearest labelled example."""
    model = standard_toxicity_model(spark, sf_dir)
    nearest = F.get("neighbours", 0)
    return model.score(read_extract(spark, sf_dir, "documents")).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("cues", ",").alias("cues"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["similarity"].alias("similarity"),
    )


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.85 on 4-word shingles)."""
    result = find_near_duplicates(
        read_extract(spark, sf_dir, "documents"), words=4, threshold=0.85
    )
    return result.docs.select("doc_id", "n_shingles", "component_id", "same_set_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings across the corpus and report removals per document."""
    n_bytes = F.length(to_utf8_bytes("text")).cast("long")
    return remove_repeated_passages(read_extract(spark, sf_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to a WARC archive in the shared scratch folder and read the records back."""
    folder = scratch_folder(spark, "warc")
    write_archive(read_extract(spark, sf_dir, "pages"), folder)
    records = read_archive(spark, folder)
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    return resolve_revisits(metadata, "payload_bytes").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using profiles fitted on the full corpus."""
    docs = read_extract(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_language_profiles(docs)).drop("text", "lang")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_extract(spark, sf_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices."""
    return scan_licenses(read_extract(spark, sf_dir, "documents")).drop("matches")
