import random

import numpy as np
import pyarrow as pa
import pytest

from probeloom.llm.toxicity.label_model import UNLABELLED, fit_label_model
from probeloom.llm.toxicity.linear import Features, fit_classifier
from probeloom.llm.toxicity.model import (
    TrainingLimits,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from probeloom.llm.toxicity.voters import VOTERS, VoterEnsemble
from probeloom.llm.words import Words
from probeloom.sources.tables import create_local_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
)

# The toxic examples are synthetic. The second list is not in any voter's built-in lexicon.
ENGLISH_TOXIC_WORDS = "idiot stupid scum loser pathetic vile".split()
FOREIGN_TOXIC_WORDS = "grozk blurp snarf wumpf zgarb".split()


def make_labels_df(spark, rows):
    return create_local_table(spark, "doc_id bigint, toxic int", rows)


def corpus(lexicons):
    """Generate 1,200 (doc_id, text) rows in which every eighth text is toxic."""
    rng, rows = random.Random(0), []
    for doc_id in range(1200):
        words = generate_text(doc_id, rng.randint(20, 200)).split()
        if doc_id % 8 == 0:
            words += rng.sample(rng.choice(lexicons), 3)
            rng.shuffle(words)
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 8 == 0)) for n in range(500)] + [
        (None, 1),
        (600, None),
        (8, 0),
    ]
    docs_df = documents(
        spark,
        corpus([ENGLISH_TOXIC_WORDS, FOREIGN_TOXIC_WORDS])
        + EDGE_CASE_ROWS[:6]
        + EDGE_CASE_ROWS[9:],
    )
    return train_toxicity_model(
        docs_df, make_labels_df(spark, labels), TrainingLimits(rows=900)
    )


def compute_accuracy(spark, model, rows):
    predictions = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "predicted"
    )
    return np.mean([label == (doc_id % 8 == 0) for doc_id, label in predictions])


def test_classifies_held_out_texts_including_language_without_lexicon(spark, model):
    assert set(FOREIGN_TOXIC_WORDS) <= set(model.panel.learned)
    assert (
        compute_accuracy(
            spark, model, corpus([ENGLISH_TOXIC_WORDS, FOREIGN_TOXIC_WORDS])[500:]
        )
        > 0.99
    )


def test_unsupervised_model_detects_builtin_lexicon_terms(spark):
    rows = corpus([ENGLISH_TOXIC_WORDS])
    unsupervised_model = train_toxicity_model(
        documents(spark, rows), make_labels_df(spark, [])
    )
    assert compute_accuracy(spark, unsupervised_model, rows) > 0.98


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    clean_df = documents(spark, EDGE_CASE_ROWS)
    toxic_df = documents(
        spark,
        [(None, "stupid idiot"), (1, f"{LONG_TEXT} {' '.join(ENGLISH_TOXIC_WORDS)}")],
    )
    assert collect_sorted_rows(
        drop_toxic(clean_df.union(toxic_df), model)
    ) == collect_sorted_rows(clean_df)
    scores = dict(
        collect_sorted_rows(score_toxicity(clean_df, model), "doc_id", "score")
    )
    assert 0 < scores[1] == scores[2] == scores[3] < 0.1 and scores[7] == scores[8]


def test_empty_table(spark):
    untrained_model = train_toxicity_model(
        documents(spark, []), make_labels_df(spark, [(1, 1)])
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
    assert drop_toxic(documents(spark, EDGE_CASE_ROWS), untrained_model).count() == len(
        EDGE_CASE_ROWS
    )


def test_each_voter_fires_only_on_matching_text():
    expected = {
        "A calm text about classes.": set(),
        "You're such a MORON.": {"name_calling", "personal_attack"},
        "sh*t, just shut up": {"masked_word", "dismissal"},
        "STOP THAT!! or I'll hurt you": {"shouting", "threat"},
        "grozk blurping": {"learned_sparse", "learned_dense"},
        "one grozk": set(),
    }
    texts = pa.array(list(expected))
    votes, _ = VoterEnsemble(("grozk", "blurp*")).examine(
        texts, Words.of_letters(texts)
    )
    fired = [
        {name for bit, name in enumerate(VOTERS) if bitmask >> bit & 1}
        for bitmask in votes
    ]
    assert fired == list(expected.values())


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.15
    rates = np.where(
        is_toxic[:, None], [0.8, 0.6, 0.7, 0.5, 0.3], [0.01, 0.02, 0.05, 0.01, 0.03]
    )
    votes = rng.random(rates.shape) < rates
    correlated_votes = votes[:, 4] & (rng.random(len(votes)) < 0.9)
    votes = np.column_stack([votes, correlated_votes])
    patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    fitted = fit_label_model(patterns, np.full(len(patterns), UNLABELLED), counts, 6)

    assert fitted.toxic_share == pytest.approx(0.15, abs=0.005)
    assert fitted.accuracies == pytest.approx(
        [is_toxic[mask].mean() for mask in votes.T], abs=0.01
    )
    assert fitted.correlations[4, 5] > 0.9 and abs(fitted.correlations[0, 1]) < 0.02
    p_single, p_correlated = fitted.posterior(
        np.array([0b010000, 0b110000]), np.full(2, UNLABELLED)
    )
    assert p_correlated == pytest.approx(p_single, abs=0.02)


def test_classifier_reproduces_soft_labels():
    group_ids = np.arange(3000) % 3
    features = Features((group_ids == 1)[:, None], pa.array([[], [], [5]] * 1000), 8)
    targets = np.array([0.05, 0.9, 0.6])[group_ids]
    predictions = fit_classifier(features, targets).probabilities(features)
    assert predictions == pytest.approx(targets, abs=0.01)
