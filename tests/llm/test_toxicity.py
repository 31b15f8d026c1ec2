"""Tests for the toxicity classifier. All insults and surrounding text are synthetic test data."""

import random
import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import queries, toxicity
from roadflow.llm.tables import load
from roadflow.llm.text_cnn import CnnSettings, TextCnn, hashed_words
from roadflow.llm.texts import TextBatch
from roadflow.sources.tables import create_literal_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, insulting, prose

LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
DOCS = [
    (doc_id, (insulting if toxic else prose)(doc_id, 20 + doc_id))
    for doc_id, toxic in LABELS
]


def make_texts(texts):
    return TextBatch.of(pa.array(texts, pa.string()))


def make_labels_df(spark, rows=LABELS):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def network(spark):
    edge_case_labels = [(None, 1), (1, None), (0, 0), (900, 0), (901, 1), (10**6, 1)]
    docs_df = documents(spark, DOCS + EDGE_CASE_DOCS)
    return toxicity.fit_network(
        docs_df, make_labels_df(spark, LABELS + edge_case_labels)
    )


def test_classifies_unseen_texts(network):
    clean_scores = network.scores(
        make_texts([prose(-seed, 200) for seed in range(1, 100)])
    )
    toxic_scores = network.scores(
        make_texts([insulting(-seed, 200) for seed in range(1, 100)])
    )
    assert (clean_scores < 0.7).mean() >= 0.98 and (toxic_scores >= 0.7).mean() >= 0.98


def test_detects_toxicity_at_end_of_long_text(network):
    clean_text = "ka lo " * 50_000
    before, after = network.scores(
        make_texts([clean_text, clean_text + insulting(-1, 10)])
    )
    assert before < 0.7 <= after


def test_score_depends_only_on_text(spark, network):
    scored = toxicity.with_scores(
        documents(spark, EDGE_CASE_DOCS + DOCS[:9]), network
    ).collect()
    assert len(scored) == len(EDGE_CASE_DOCS) + 9
    for row in scored:
        assert 0 <= row.score <= 1
        assert row.score == pytest.approx(
            network.scores(make_texts([row.text or ""]))[0], abs=1e-5
        )


def test_wide_filters_learn_word_order():
    rng = random.Random(0)
    labels = np.arange(900) % 2
    phrases = ["sour you", "you sour"]
    texts = [f"{'ka ' * rng.randrange(9)}{phrases[toxic]} lo" for toxic in labels]
    model = TextCnn.fit(
        *hashed_words(make_texts(texts[:600])), labels[:600], CnnSettings()
    )
    assert ((model.scores(make_texts(texts[600:])) > 0.5) == labels[600:]).all()


@pytest.mark.parametrize(
    ("known", "total_bytes"), [([], 10**6), (LABELS[1:4], 10**6), (LABELS, 10)]
)
def test_scores_are_neutral_when_training_sample_lacks_a_class(
    spark, known, total_bytes
):
    limits = toxicity.SampleLimits(total_bytes=total_bytes)
    model = toxicity.fit_network(
        documents(spark, DOCS), make_labels_df(spark, known), limits
    )
    assert model.scores(make_texts(["", insulting(0, 9)])).tolist() == [0.5, 0.5]


def test_oversized_texts_do_not_affect_training_sample(spark):
    oversized = [(doc_id, f"{doc_id} " * 100_000) for doc_id in range(1_000, 1_010)]
    labels_df = make_labels_df(spark, LABELS + [(doc_id, 0) for doc_id, _ in oversized])
    limits = toxicity.SampleLimits(total_bytes=490_000)
    eval_texts = make_texts([insulting(-1, 50), "ka"])
    scores, baseline_scores = (
        toxicity.fit_network(documents(spark, docs), labels_df, limits).scores(
            eval_texts
        )
        for docs in (DOCS + oversized, DOCS)
    )
    assert scores.tolist() == baseline_scores.tolist() and scores[0] >= 0.7


@pytest.fixture
def random_network():
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(9, 2)) * (np.arange(9) > 0)[:, None]
    dense = [rng.normal(size=shape) / 3 for shape in [(4, 6), 4, 4, 1]]
    return TextCnn(rng.integers(0, 9, 1 << 22), embeddings, *dense)


def test_scores_match_reference_forward_pass(random_network):
    slots, embeddings, filters, biases, weights, (intercept,) = vars(
        random_network
    ).values()
    texts = ["", "one", prose(1, 9), prose(2, 17_000)]
    expected = []
    for text in texts:
        vectors = [
            embeddings[slots[hashes]].sum(axis=0)
            for hashes in hashed_words(make_texts([text]))[0]
        ]
        padded = [*np.zeros((3, 2)), *vectors, *np.zeros((2, 2))]
        responses = [
            filters @ np.concatenate(padded[i : i + 3]) for i in range(len(padded) - 2)
        ]
        pooled = np.maximum(np.max(responses, axis=0) + biases, 0)
        expected.append(1 / (1 + np.exp(-(pooled @ weights + intercept))))
    assert random_network.scores(make_texts(texts)) == pytest.approx(expected)


def test_gradients_match_finite_differences(random_network):
    texts = make_texts([prose(seed, 6) for seed in range(4)])
    labels = np.array([0, 1, 0, 1])
    slots, embeddings, *dense = vars(random_network).values()
    hashes, counts = hashed_words(texts)
    indices, sparse_grads, dense_grads = random_network._gradients(
        slots[hashes], counts, labels
    )
    embedding_grad = np.zeros_like(embeddings)
    np.add.at(embedding_grad, indices, sparse_grads)

    def compute_loss(param, index, delta):
        param[index] += delta
        scores = random_network.scores(texts)
        param[index] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, grad in zip(
        [embeddings, *dense], [embedding_grad, *dense_grads], strict=True
    ):
        for index, derivative in np.ndenumerate(np.reshape(grad, param.shape)):
            loss_diff = compute_loss(param, index, 1e-6) - compute_loss(
                param, index, -1e-6
            )
            assert derivative == pytest.approx(loss_diff / 2e-6, abs=1e-6)


def test_calibration_uses_disjoint_labels_and_language_is_optional(spark):
    with (
        patch.object(toxicity, "fit_network", wraps=toxicity.fit_network) as fit,
        patch.object(toxicity, "calibrate", wraps=toxicity.calibrate) as calibrate,
    ):
        classified_df = toxicity.classify(documents(spark, DOCS), make_labels_df(spark))
    train_set, calibration_set = (
        set(collect_rows(spy.call_args.args[1])) for spy in (fit, calibrate)
    )
    assert train_set and calibration_set and not train_set & calibration_set
    assert_rows(
        classified_df.select("threshold").distinct(), [(toxicity.DEFAULT_THRESHOLD,)]
    )


def test_calibrates_threshold_per_language(spark):
    scores = [
        ("strict", 0.1, 0.405),
        ("lax", 0.855, 0.95),
        ("plain", 0.1, 0.9),
        (None, 0.1, 0.4),
    ]
    rows = [
        (lang, pair[toxic], toxic) for lang, *pair in scores for toxic in (0, 1)
    ] * 20
    rows = [(doc_id, *row) for doc_id, row in enumerate([*rows, ("rare", 0.2, 1)])]
    scored_df = create_literal_df(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    classified_df = toxicity.with_verdicts(
        scored_df, toxicity.calibrate(scored_df, scored_df)
    )
    assert_rows(
        classified_df.where("toxic = 1")
        .select("lang", "threshold", "rejected")
        .distinct(),
        [
            ("strict", 0.4, True),
            ("lax", 0.86, True),
            ("plain", 0.7, True),
            ("rare", 0.7, False),
            (None, 0.7, False),
        ],
    )


def test_thresholds_match_brute_force_grid_search(spark):
    rng = random.Random(0)
    midpoints = {"low": 0.3, "even": 0.5, "high": 0.9}
    samples = [(lang, rng.random()) for lang in midpoints for _ in range(400)]
    rows = [
        (doc_id, lang, score, int(rng.gauss(score, 0.1) > midpoints[lang]))
        for doc_id, (lang, score) in enumerate(samples)
    ]

    def compute_cost(language, threshold):
        lang_rows = [
            (score, toxic) for _, lang, score, toxic in rows if lang == language
        ]
        errors = sum((score >= threshold) != toxic for score, toxic in lang_rows)
        return errors + toxicity._ERRORS_PER_UNIT_MOVED * abs(threshold - 0.7)

    scored_df = create_literal_df(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds = dict(collect_rows(toxicity.calibrate(scored_df, scored_df)))
    for lang in midpoints:
        min_cost = min(compute_cost(lang, step / 100) for step in range(1, 100))
        assert compute_cost(lang, thresholds[lang]) == pytest.approx(min_cost)


def test_held_out_labels_have_no_effect(spark):
    docs_df = documents(spark, DOCS).selectExpr("*", "'xx' AS lang")
    flipped = [
        (doc_id, toxic ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, toxic in LABELS
    ]
    expected = collect_rows(toxicity.classify(docs_df, make_labels_df(spark)))
    assert_rows(toxicity.classify(docs_df, make_labels_df(spark, flipped)), expected)


def test_held_out_accuracy_on_sample_documents(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.001", "sf0.1")
    scored_df = queries.toxicity_scores(spark, larger_data_dir).where("held_out")
    labeled_pdf = scored_df.join(
        load(spark, larger_data_dir, "labels"), "doc_id"
    ).toPandas()
    assert labeled_pdf.predicted[labeled_pdf.toxic == 1].mean() >= 0.9
    assert labeled_pdf.predicted[labeled_pdf.toxic == 0].mean() <= 0.02
