"""Quality rules that compare a document's character and word distributions to language profiles.

Reference profiles are fitted on the corpus itself, using statistics that are robust to a minority
of low-quality documents: the median share of each character class, and the words with the highest
document frequency. Each document is compared with its nearest profile, so a wrong or missing
language label does not penalize it.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ochava.llm import arrays
from ochava.llm.folding import CharNormalizer, decode_code_points
from ochava.llm.frames import make_sliced_udf, to_utf8_bytes, with_struct_fields
from ochava.operators.ranking import top_per_group

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "symbol",
)
# Common words are binned by rank (1, 2-3, 4-7, ... 32-63) so that short texts have enough samples
# per bin. One extra bin holds all other words.
_RANK_BINS = 6

_PROSE_PUNCTUATION = ".,;:?'\"()-¿«»„“”‘’–—。、，"
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])
_SLICES_PER_AGGREGATION = 16

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, nearest_lang string, char_distance double, word_distance double, "
    "kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: The minimum word count needed to pass the base rules.
        max_repeat_percent: The maximum percentage of words in repeated trigrams that the base rules
            allow.
        max_char_distance, max_word_distance: Maximum Jensen-Shannon distances, from 0 to 1, for
            long texts. They are relaxed for short texts to account for sampling noise.
        min_sample: The minimum number of characters or words needed to evaluate a histogram.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.22
    min_sample: int = 25


@dataclass(frozen=True)
class LanguageProfiles:
    """Reference arrays with one row per language. ``word_bins`` maps common words to rank bins."""

    languages: list[str | None]
    char_shares: np.ndarray
    word_shares: np.ndarray
    common_words: list[str]
    word_bins: np.ndarray


def _classify_char(char: str) -> str:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return {"Ll": "lower", "Lu": "upper", "Lt": "upper"}.get(category, "caseless")
    if category[0] == "N":
        return "digit"
    return (
        "space"
        if char.isspace()
        else "punctuation" if char in _PROSE_PUNCTUATION else "symbol"
    )


def _histograms(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


class _TextAnalyzer:
    """Counts character classes and tokenizes texts into alphabetic words."""

    def __init__(self) -> None:
        # Code points beyond the Basic Multilingual Plane are clipped to U+FFFF, classed as a symbol.
        classes = [
            CHARACTER_CLASSES.index(_classify_char(chr(code_point)))
            for code_point in range(0x10000)
        ]
        self._classes = np.array(classes, np.uint8)
        self.words = CharNormalizer(str.isalpha).words

    def class_counts(self, texts: pa.Array) -> np.ndarray:
        code_points, offsets = decode_code_points(texts)
        classes = self._classes.take(code_points, mode="clip")
        return _histograms(
            arrays.offsets_to_row_indices(offsets),
            classes,
            len(texts),
            len(CHARACTER_CLASSES),
        )


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon distance (0 to 1) between distributions along the last axis."""
    stacked = np.stack(np.broadcast_arrays(p, q))
    ratios = np.divide(2 * stacked, p + q, out=np.ones_like(stacked), where=stacked > 0)
    return np.sqrt(np.maximum((stacked * np.log2(ratios)).sum((0, -1)) / 2, 0))


def _select_top_languages(
    texts: DataFrame, reader: _TextAnalyzer, min_docs: int
) -> DataFrame:
    """Return median character class shares for each ``lang`` with at least ``min_docs`` texts."""

    def compute_class_shares(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.rint(1000 * _normalize_counts(reader.class_counts(batch))).tolist()
        )

    per_mille = make_sliced_udf(compute_class_shares, "array<double>")("text").alias(
        "classes"
    )
    # The median aggregate stores a count per distinct value; rounding limits those to 1,001.
    medians = [F.median(F.col("classes")[i]) for i in range(len(CHARACTER_CLASSES))]
    return (
        texts.where(F.length("text") > 0)
        .select("lang", per_mille)
        .groupBy("lang")
        .agg(F.count("*").alias("docs"), F.array(*medians).alias("classes"))
        .where(F.col("docs") >= min_docs)
        .orderBy(F.desc("docs"), "lang")
    )


def _count_words_by_language(
    texts: DataFrame, reader: _TextAnalyzer, languages: list[str | None]
) -> DataFrame:
    """Compute term frequency (``uses``) and document frequency (``users``) per language and word.

    ``language`` is an index into ``languages``. A null ``word`` holds the language's total word
    count, and its ``users`` value exceeds that of any real word so it ranks first.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        language = pc.index_in(batch["lang"], pa.array(languages, pa.string()))
        words, rows = reader.words(batch["text"])
        words = words.dictionary_encode()
        lengths = np.bincount(rows, minlength=len(batch))
        rows, codes, counts = arrays.count_pairs(rows, words.indices.to_numpy())
        word_cols = [
            language.take(rows),
            words.dictionary.take(codes),
            counts,
            np.ones_like(counts),
        ]
        total_cols = [language, pa.nulls(len(batch), pa.string()), lengths, lengths + 1]
        names = ["language", "word", "uses", "users"]
        return merge_counts([pa.table(word_cols, names), pa.table(total_cols, names)])

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["language", "word"], use_threads=False
        )
        sums = grouped.aggregate([("uses", "sum"), ("users", "sum")])
        return sums.rename_columns({"uses_sum": "uses", "users_sum": "users"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in batched(
            map(count_batch, arrays.iter_text_slices(batches)), _SLICES_PER_AGGREGATION
        ):
            yield from merge_counts(tables).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "language int, word string, uses long, users long"
    )
    per_word = partial_counts.where("language IS NOT NULL").groupBy("language", "word")
    return per_word.agg(F.sum("uses").alias("uses"), F.sum("users").alias("users"))


def fit_language_profiles(
    docs: DataFrame, min_docs: int = 10, max_languages: int = 500
) -> LanguageProfiles:
    """Fit a reference profile for each ``lang`` from all of its non-empty texts.

    A language needs at least ``min_docs`` such texts. Only the ``max_languages`` largest are kept,
    which bounds the data sent to executors. Null is treated as its own language.
    """
    texts = docs.select("lang", to_utf8_bytes("text"))
    reader = _TextAnalyzer()
    top_langs = _select_top_languages(texts, reader, min_docs).take(max_languages)
    languages = [row.lang for row in top_langs]
    char_counts = np.array([row.classes for row in top_langs]).reshape(
        -1, len(CHARACTER_CLASSES)
    )

    totals = _count_words_by_language(texts, reader, languages)
    sort_cols = [F.desc("users"), F.col("word")]
    ranked = top_per_group(totals, ["language"], sort_cols, 2**_RANK_BINS).collect()
    word_index = {
        word: i for i, word in enumerate(sorted({row.word for row in ranked} - {None}))
    }
    word_bins = np.full((len(languages), len(word_index) + 1), _RANK_BINS, np.uint8)
    word_counts = np.zeros((len(languages), _RANK_BINS + 1))
    for language, word, count, _, rank in ranked:
        if word is None:
            word_counts[language, -1] += count
        else:
            word_bins[language, word_index[word]] = rank_bin = (
                rank - 1
            ).bit_length() - 1
            word_counts[language, [rank_bin, -1]] += count, -count
    return LanguageProfiles(
        languages,
        _normalize_counts(char_counts),
        _normalize_counts(word_counts),
        list(word_index),
        word_bins,
    )


def _count_repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the number of words in trigrams repeated within it."""
    data, offsets = arrays.byte_view(texts)
    words, offsets = arrays.word_hashes(data, offsets)
    rows = arrays.offsets_to_row_indices(offsets)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    trigram_hashes = arrays.window_hashes(words, 3)[starts] + rows[starts].view(
        np.uint64
    )
    _, inverse, counts = np.unique(
        trigram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(3)] = True
    return np.diff(offsets), np.bincount(rows[is_repeated], minlength=len(texts))


def _compute_basic_counts(data: bytes) -> tuple[int, int, int]:
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(data.translate(None, _SPACES_AND_CONTINUATIONS))
    return (
        word_chars,
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def _compute_language_distances(
    texts: pa.Array, references: LanguageProfiles, reader: _TextAnalyzer
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's character and word distances to every language, and its sample sizes."""
    class_counts = reader.class_counts(texts)
    words, rows = reader.words(texts)
    vocabulary = pa.array(references.common_words, pa.string())
    word_indices = pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()
    distances = np.empty((2, len(texts), len(references.languages)))
    for i, bins in enumerate(references.word_bins):
        bin_counts = _histograms(
            rows, bins.take(word_indices), len(texts), _RANK_BINS + 1
        )
        distances[0, :, i] = jensen_shannon_distance(
            _normalize_counts(class_counts), references.char_shares[i]
        )
        distances[1, :, i] = jensen_shannon_distance(
            _normalize_counts(bin_counts), references.word_shares[i]
        )
    return distances, np.stack(
        [class_counts.sum(1), np.bincount(rows, minlength=len(texts))]
    )


def _evaluate_batch(
    references: LanguageProfiles,
    rules: QualityRules,
    reader: _TextAnalyzer,
    texts: pa.Array,
) -> pa.Array:
    n_words, n_repeat_words = _count_repeated_words(texts)
    word_chars, n_symbols, n_dup_lines = np.transpose(
        list(map(_compute_basic_counts, texts.to_pylist()))
    )
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive

    all_distances, sample_sizes = _compute_language_distances(texts, references, reader)
    is_scorable = (sample_sizes >= rules.min_sample) & bool(references.languages)
    # Append a sentinel column above any real distance so argmin works when there are no languages.
    all_distances = (
        np.pad(all_distances, [(0, 0), (0, 0), (0, 1)], constant_values=2)
        * is_scorable[:, :, None]
    )
    nearest = all_distances.sum(0).argmin(1)
    distances = all_distances[:, np.arange(len(texts)), nearest]

    # Sampling noise adds (bins - 1) / (8 ln 2 * sample size) to a squared distance; allow twice that.
    sampling_bias = [[len(CHARACTER_CLASSES) - 1], [_RANK_BINS]] / (
        8 * math.log(2) * sample_sizes.clip(1)
    )
    limits = (
        np.square([[rules.max_char_distance], [rules.max_word_distance]])
        + 2 * sampling_bias
    )
    languages = pa.array(references.languages, pa.string())
    return arrays.struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        nearest_lang=languages.take(pa.array(nearest, mask=~is_scorable[0])),
        char_distance=pa.array(distances[0], mask=~is_scorable[0]),
        word_distance=pa.array(distances[1], mask=~is_scorable[1]),
        kept=(distances**2 <= limits).all(0) & ~base_failed,
    )


def evaluate_quality(
    docs: DataFrame, references: LanguageProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag for each ``text``, without a shuffle.

    The base metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` flags texts that are too short or too repetitive.
    ``char_distance`` and ``word_distance`` are measured against ``nearest_lang``, the closest
    profile regardless of the text's own ``lang``, so a language without a profile must resemble one
    that has one. If the text is too short or there are no profiles, the distances are null and do
    not cause rejection.

    Null text is treated as empty and fails the base rules. IDs are ignored, and duplicate rows get
    identical results. Existing columns with the same names as the output columns are overwritten.
    """
    quality_udf = make_sliced_udf(
        partial(_evaluate_batch, references, rules, _TextAnalyzer()), _METRICS_SCHEMA
    )
    return with_struct_fields(docs, quality_udf(to_utf8_bytes("text")))
