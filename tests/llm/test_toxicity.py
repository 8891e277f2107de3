import numpy as np
import pytest
from pyspark.sql import functions as F

from ochava.llm import queries
from ochava.llm.block_max import BlockMaxIndex
from ochava.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    INSULTS,
    clashes_survive,
    documents,
    make_toxic_text,
    make_text,
    add_clashing_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_toxic_text(i, 40) if i % 5 == 0 else make_text(i, 40))
        for i in range(300)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, (300, None)]), labels(spark, label_rows)
    )


@pytest.mark.parametrize("n_vectors", [0, 3, 32, 700])
def test_block_max_search_matches_brute_force(n_vectors):
    rng = np.random.default_rng(n_vectors)
    dense = rng.integers(1, 4, (n_vectors + 200, 30)) * (
        rng.random((n_vectors + 200, 30)) < 0.1
    )
    vectors = [(np.flatnonzero(row), row[row > 0] / 4) for row in dense]
    indices, scores = BlockMaxIndex.build(vectors[:n_vectors]).search(
        vectors[n_vectors:], 5
    )
    dot_products = dense[n_vectors:] @ dense[:n_vectors].T / 16
    expected = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert (indices[:, :n_vectors] == expected).all() and (
        indices[:, n_vectors:] == -1
    ).all()
    assert (
        scores[:, :n_vectors] == np.take_along_axis(dot_products, expected, 1)
    ).all()


def test_classifies_unseen_texts_and_reports_evidence(spark, model):
    rows = [
        (i, make_toxic_text(i, i - 995) if i % 2 else make_text(i, i - 995))
        for i in range(1000, 1100)
    ]
    for row in model.score(documents(spark, rows)).collect():
        assert row.score > 0.9 if row.doc_id % 2 else row.score < 0.1
        assert set(row.cues) & set(INSULTS) == {
            word for word in INSULTS if word in row.text.lower()
        }
        assert row.neighbours[0].toxic_share == row.doc_id % 2


def fit_toxicity_cues(spark, toxic_texts, clean_texts):
    labels_df = labels(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    )
    return set(
        fit_toxicity_model(
            documents(spark, enumerate(toxic_texts + clean_texts)), labels_df
        ).terms.cues
    )


def test_selects_all_discriminative_words_as_cues(spark):
    # Add more synthetic placeholders for insults.
    insults = INSULTS + [f"{word}ish" for word in INSULTS]
    toxic_texts = [f"{make_text(i, 20)} {' '.join(insults)}" for i in range(20)]
    assert fit_toxicity_cues(
        spark, toxic_texts, [make_text(i, 20) for i in range(20, 100)]
    ) == set(insults)


def test_duplicate_toxic_texts_do_not_add_spurious_cues(spark):
    toxic_texts = [make_toxic_text(i, 40) for i in range(60)]
    duplicates = [toxic_texts[0]] * 100 + [
        toxic_texts[0].upper() + "!" * i for i in range(50)
    ]
    assert fit_toxicity_cues(
        spark, toxic_texts + duplicates, [make_text(i, 40) for i in range(60, 300)]
    ) == set(INSULTS)


def test_handles_edge_case_rows(spark, model):
    text_with_trailing_insults = (
        f"{make_text('long', 100_000)} {' '.join(INSULTS * 1000)}"
    )
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "plain words"),
        (3, text_with_trailing_insults),
    ]
    result = model.score(
        add_clashing_columns(documents(spark, rows), "score")
    ).collect()
    assert len({row.score for row in result[:4]}) == 1
    assert result[0].score < 0.1 and result[4].score > 0.5
    assert all(map(clashes_survive, result))
    assert model.score(documents(spark, [])).collect() == []


def test_long_text_with_few_cues_scores_low(spark, model):
    long_text = f"{' '.join(INSULTS)} {make_text('long', 100_000)}"
    assert model.score(documents(spark, [(1, long_text)])).first().score < 0.1


def test_empty_training_set_yields_low_default_score(spark):
    untrained_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    row = untrained_model.score(documents(spark, [(1, make_toxic_text(1, 5))])).first()
    assert (row.score, row.neighbours) == (pytest.approx(0.05, abs=0.01), [])


def test_holdout_precision_recall_and_brier_score_meet_thresholds(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{dataset_dir}/labels.parquet")
    holdout_df = (
        queries.toxicity_scores(spark, dataset_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives, brier_score = holdout_df.agg(
        *(F.sum(F.expr(expr)) for expr in ("predicted * toxic", "predicted", "toxic")),
        F.avg(F.expr("pow(score - toxic, 2)")),
    ).first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.85
        and brier_score < 0.025
    )
