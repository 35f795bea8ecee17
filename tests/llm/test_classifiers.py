"""Tests for the toxicity classifier chain and quality classifier. Toxic and junk text is synthetic."""

from random import Random

import numpy as np
import pytest

from foldcast.llm import queries
from foldcast.llm.linear import TrainingSet
from foldcast.llm.logistic import LogisticModel, Matrix
from foldcast.llm.quality import (
    LABELLING_FUNCTIONS,
    LabelModel,
    QualityClassifier,
    with_votes,
)
from foldcast.llm.toxicity import ToxicityChain
from foldcast.operators.bounded import create_small_df
from foldcast.sources.tables import Tables
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    random_prose,
    random_words,
    with_conflicting_columns,
)
from tests.support import (
    get_data_dir,
    fail_first_task_attempt,
    get_physical_plan,
    collect_sorted_rows,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_toxic_corpus(seed, count):
    """Generate (doc_id, text, insult, threat, toxic) rows.

    Insults and threats are each marked by their own word stem with a random suffix.
    """
    rng, rows = Random(seed), []
    for doc_id in range(count):
        words = random_prose(rng, rng.randrange(20, 120)).split()
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        for stem in ["zwork"] * 3 * insult + ["xavvy"] * 3 * threat:
            words.insert(
                rng.randrange(len(words)), f"{stem}{rng.choice('abcdefghij')}s"
            )
        rows.append(
            (doc_id, " ".join(words), int(insult), int(threat), int(insult or threat))
        )
    return rows


def make_near_duplicates(rng, words, count):
    """Return `count` copies of `words`, each with a different position replaced by a random word."""
    positions = rng.sample(range(len(words)), count)
    return [[*words[:i], *random_words(rng, 1), *words[i + 1 :]] for i in positions]


def build_classifier_chain(spark, rows, **options):
    """Fit a chain with the single category `toxic` on (text, label) pairs."""
    texts, toxic = zip(*rows)
    labels_df = create_small_df(spark, enumerate(toxic), "doc_id long, toxic int")
    return ToxicityChain.fit(
        make_documents_df(spark, enumerate(texts)), labels_df, ["toxic"], **options
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = make_toxic_corpus(1, 600)
    labels_df = create_small_df(
        spark, [(doc_id, *labels) for doc_id, _, *labels in rows], LABELS_SCHEMA
    )
    return make_documents_df(spark, [row[:2] for row in rows]), labels_df


@pytest.fixture(scope="module")
def chain(training):
    return ToxicityChain.fit(*training, CATEGORIES)


def test_logistic_fit_converges_and_ignores_unlabelled_rows():
    rng = np.random.default_rng(0)
    dense = rng.random((300, 5)) * (rng.random((300, 5)) < 0.5)
    matrix = Matrix(*np.nonzero(dense), dense[dense != 0], dense.shape)
    labels = np.where(np.arange(300) < 250, dense[:, 0] > 0.3 * rng.random(300), np.nan)
    model = LogisticModel.fit(matrix, labels, np.array([1, 1, 1, 1, 0.0]), penalty=1)
    residuals = (model.probabilities(matrix) - labels)[:250]
    assert (dense[:250].T @ residuals + model.weights)[:4] == pytest.approx(
        [0] * 4, abs=0.01
    )
    assert model.weights[4] == 0


def test_detects_every_category_in_unseen_texts(spark, chain):
    unseen = make_toxic_corpus(2, 300)
    scored = sorted(
        chain.score(make_documents_df(spark, [row[:2] for row in unseen])).collect()
    )
    for label_index, category in enumerate(CATEGORIES, 2):
        correct = [
            (s[f"{category}_probability"] > 0.5) == u[label_index]
            for s, u in zip(scored, unseen)
        ]
        assert np.mean(correct) > 0.99 and chain.held_out_accuracy[category] > 0.98
    assert [row.rejected for row in scored] == [bool(row[-1]) for row in unseen]


def test_toxicity_accuracy_is_robust_to_exact_duplicates(spark):
    duplicate_text = random_prose(Random(0), 300)
    rows = make_toxic_corpus(1, 600) + [
        (600 + i, duplicate_text, 0, 0, 0) for i in range(300)
    ]
    labels = [
        (doc_id, int(text == duplicate_text), toxic) for doc_id, text, *_, toxic in rows
    ]
    model = ToxicityChain.fit(
        make_documents_df(spark, [row[:2] for row in rows]),
        create_small_df(spark, labels, "doc_id long, spam int, toxic int"),
        ["spam", "toxic"],
    )
    _, texts, *_, toxic = zip(*make_toxic_corpus(2, 300))
    assert np.mean((model.probabilities(texts)["toxic"] > 0.5) == toxic) > 0.99


def test_toxicity_recall_is_robust_to_near_duplicates(spark):
    rng = Random(0)
    # A long synthetic toxic document with an insult that appears in no other text.
    toxic_words = random_words(rng, 8000, vocabulary=10**6) + ["quorp"] * 200
    rows = [(text, toxic) for _, text, *_, toxic in make_toxic_corpus(1, 600)]
    rows += [
        (" ".join(words), 1) for words in make_near_duplicates(rng, toxic_words, 300)
    ]
    model = build_classifier_chain(spark, rows)
    _, texts, *_, toxic = zip(*make_toxic_corpus(2, 300))
    rejected, toxic = model.probabilities(texts)["toxic"] > 0.5, np.array(toxic, bool)
    assert rejected[toxic].mean() > 0.98 and not rejected[~toxic].any()
    assert model.probabilities([" ".join(toxic_words)])["toxic"] > 0.5


def test_duplicates_count_once_towards_sample_limit(spark):
    rows = [(text, toxic) for _, text, *_, toxic in make_toxic_corpus(1, 200)]
    rows += [rows[0]] * 100
    full_model = build_classifier_chain(spark, rows)
    sampled_model = build_classifier_chain(spark, rows, max_rows=200)
    assert sampled_model.links["toxic"].weights == pytest.approx(
        full_model.links["toxic"].weights
    )


def test_sample_weights_are_equivalent_to_repeated_rows(spark):
    rows = [
        (text, 0, [float(toxic)], 1 + n % 3)
        for n, text, *_, toxic in make_toxic_corpus(1, 100)
    ]
    schema = "text string, fold int, labels array<double>, copies int"
    weighted_df = create_small_df(spark, rows, schema)
    repeated_df = create_small_df(
        spark, [row for row in rows for _ in range(row[-1])], schema
    )
    weighted_model, unweighted_model = (
        LogisticModel.fit(
            dataset.matrix,
            dataset.labels[:, 0],
            dataset.scales[:, 0],
            copies=dataset.copies,
        )
        for dataset in (
            TrainingSet.of(weighted_df, 1, weighted_df.copies),
            TrainingSet.of(repeated_df, 1),
        )
    )
    assert weighted_model.weights == pytest.approx(unweighted_model.weights, abs=1e-4)


def test_number_of_informative_features_is_not_capped(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    rows = [(long_text, 0, [1.0]), ("plain", 0, [0.0])] * 5
    sample_df = create_small_df(
        spark, rows, "text string, fold int, labels array<double>"
    )
    assert np.count_nonzero(TrainingSet.of(sample_df, 1).scales) >= 60_000


def test_downstream_models_use_upstream_probabilities(chain):
    assert [len(model.dense_weights) for model in chain.links.values()] == [0, 1, 2]
    assert (chain.links["toxic"].dense_weights > 1).all()


def test_overfitted_upstream_model_gets_low_weight(spark):
    rng = Random(3)
    texts = [random_prose(rng, 40) for _ in range(200)]
    random_labels = rng.choices([0, 1], k=200)
    docs_df = make_documents_df(spark, enumerate(texts * 10))
    labels = [
        (doc_id, label, label, label) for doc_id, label in enumerate(random_labels * 10)
    ]
    model = ToxicityChain.fit(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), CATEGORIES[:2]
    )
    assert np.mean((model.probabilities(texts)["insult"] > 0.5) == random_labels) > 0.95
    assert model.held_out_accuracy["insult"] < 0.65
    assert model.links["threat"].dense_weights[0] < 0.5


def test_held_out_texts_do_not_leak_into_features(spark):
    rows = [
        ("plain", 0, [0.0, 0.0]),
        ("rude", 0, [1.0, 1.0]),
        ("nasty", 1, [None, 1.0]),
    ] * 30
    sample_df = create_small_df(
        spark, rows, "text string, fold int, labels array<double>"
    )
    training_set = TrainingSet.of(sample_df, 2)
    assert np.count_nonzero(training_set.scales, axis=0).tolist() == [3, 5]


def test_fit_is_invariant_to_partitioning_and_task_retries(chain, training):
    docs_df, labels_df = training
    refitted = ToxicityChain.fit(
        fail_first_task_attempt(docs_df.repartition(3)),
        labels_df.union(labels_df),
        CATEGORIES,
    )
    assert refitted.links["toxic"].weights == pytest.approx(
        chain.links["toxic"].weights
    )


def test_scores_edge_case_rows_in_one_pass_without_truncation(spark, chain):
    long_text = random_prose(Random(4), 60_000) + " zworkas zworkbs xavvycs" * 1000
    rows = [
        (1, None),
        (2, ""),
        (None, "zworkas zworkbs"),
        (3, long_text),
        (3, long_text),
        (4, "😀"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "rejected")
    scored_df = chain.score(docs_df)
    assert [row.rejected for row in scored_df.collect()] == [
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    accepted_df = chain.drop_rejected(docs_df)
    assert (
        accepted_df.columns == docs_df.columns
        and accepted_df.count() == 3
        and preserves_conflicting_columns(scored_df)
    )
    plan_tree = get_physical_plan(accepted_df).split("\n\n")[0]
    assert plan_tree.count("ArrowEvalPython") == 1 and "Exchange" not in plan_tree
    assert chain.score(docs_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "known", [[], [(1, None, 0, 0), (1, None, 0, None), (None, 1, 1, 1), (9, 1, 1, 1)]]
)
def test_rejects_nothing_without_usable_positive_labels(spark, known):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, None), (1, "a"), (None, "b"), (2, "")])
    )
    model = ToxicityChain.fit(
        docs_df, create_small_df(spark, known, LABELS_SCHEMA), CATEGORIES
    )
    assert model.drop_rejected(docs_df).count() == 4


def test_classifies_held_out_corpus_documents_accurately(spark):
    tables = Tables.in_folder(spark, get_data_dir("sf0.1"))
    labels_df = tables["labels"]
    model = queries.train_toxicity_chain(
        tables.replacing({"labels": labels_df.where("doc_id % 4 > 0")})
    )
    held_out_df = tables["documents"].join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    scored_df = model.score(held_out_df, ["toxic"]).selectExpr("toxic", "int(rejected)")
    rejection_rates = dict(scored_df.groupBy("toxic").avg("rejected").collect())
    assert rejection_rates[0] < 0.01 and rejection_rates[1] > 0.85


def test_label_model_recovers_labelling_function_accuracies(spark):
    rng = np.random.default_rng(5)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6, 0.3])
    true_labels = np.where(rng.random((30_000, 1)) < 0.75, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((30_000, 5)) < 0.7
    rows = zip(votes.tolist(), true_labels[:, 0] > 0)
    votes_df = create_small_df(spark, rows, "votes array<int>, good boolean")
    model = LabelModel.fit(votes_df, 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    model_accuracy = (
        votes_df.where((model.posterior() > 0.5) == votes_df.good).count() / 30_000
    )
    assert (
        model_accuracy
        > np.mean((votes.sum(axis=1) >= 0) == (true_labels[:, 0] > 0)) + 0.03
    )


JUNK_TRANSFORMS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:4] for _ in range(15)),
)


def make_mixed_corpus(seed, count):
    """Generate (doc_id, text) rows in which every fifth text is junk."""
    rng = Random(seed)
    texts = (random_prose(rng, rng.randrange(30, 150)) for _ in range(count))
    return [
        (n, text if n % 5 else JUNK_TRANSFORMS[n % 3](text.split()))
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*make_mixed_corpus(6, 500), (None, None), (1, "")]
    return QualityClassifier.fit(
        with_conflicting_columns(make_documents_df(spark, rows))
    )


def test_weakly_supervised_classifier_separates_junk_from_prose(spark, classifier):
    scored = classifier.score(
        make_documents_df(spark, make_mixed_corpus(7, 200))
    ).collect()
    assert all(row.keep == (row.doc_id % 5 > 0) for row in scored)


def test_junk_detection_is_robust_to_near_duplicates(spark):
    rng = Random(0)
    # A long synthetic word list in upper case, with none of the patterns of the other junk texts.
    near_duplicates = make_near_duplicates(
        rng, random_words(rng, 8000, vocabulary=10**6), 300
    )
    rows = [
        *make_mixed_corpus(6, 600),
        *enumerate((" ".join(words).upper() for words in near_duplicates), 600),
    ]
    model = QualityClassifier.fit(make_documents_df(spark, rows))
    scored = model.score(make_documents_df(spark, make_mixed_corpus(7, 200))).collect()
    assert sum(row.keep for row in scored if row.doc_id % 5 == 0) == 0
    assert all(row.keep for row in scored if row.doc_id % 5)


def test_labelling_functions_overlap_and_abstain(spark):
    votes_df = with_votes(
        with_conflicting_columns(make_documents_df(spark, make_mixed_corpus(8, 15)))
    )
    for row in votes_df.collect():
        assert len(row.votes) == len(LABELLING_FUNCTIONS) and 0 in row.votes
        assert row.votes.count(1 if row.doc_id % 5 else -1) >= 2
    assert preserves_conflicting_columns(votes_df)


def test_quality_classifier_handles_edge_case_rows(spark, classifier):
    long_text = random_prose(Random(9), 100_000)
    rows = [(1, None), (2, ""), (None, " \n"), (3, long_text), (3, long_text)]
    scored_df = classifier.score(
        with_conflicting_columns(make_documents_df(spark, rows), "keep")
    )
    actual = scored_df.collect()
    assert [row.keep for row in actual] == [False, False, False, True, True]
    assert {row.quality_score for row in actual[:3]} == {
        0
    } and preserves_conflicting_columns(scored_df)


def test_classifier_fitted_on_empty_input_keeps_all_texts(spark):
    model = QualityClassifier.fit(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(model.score(make_documents_df(spark, [(1, "a")]))) == [
        (1, "a", 0.5, True)
    ]


def test_quality_predictions_agree_with_unseen_manual_labels(spark):
    data_dir = get_data_dir("sf0.01")
    labels_df = Tables.in_folder(spark, data_dir)["labels"]
    scored_df = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id")
    keep_rates = dict(
        scored_df.selectExpr("quality", "int(keep)")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99
