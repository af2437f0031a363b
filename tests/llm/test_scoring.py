"""Test language, quality and likelihood scoring: edge-case handling and accuracy on unseen text."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from duewatch.errors import InputError
from duewatch.llm.language import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from duewatch.llm.likelihood import PieceModel, score_likelihood
from duewatch.llm.quality import (
    FtrlOptimizer,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    generate_text,
    collect_multiset,
)
from tests.support import index_by_key, column

LANGUAGES = list(SYLLABLES)
LANGUAGE_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"
PIECES = PieceModel.from_scores(
    {b" ": -1.0, b" k": -2.0, b"ka": -1.5, b" ka": -3.0, b"aro": -2.5, b"z": -6.0}
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80, LANGUAGES[doc_id % 3]),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in range(300)
    ]
    return make_documents(
        spark,
        [*rows, (None, None, "aa"), (1, "123", "digits"), (2, "word", None)],
        LANGUAGE_DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled)


def test_identifies_language_of_unseen_documents_from_full_text(spark, dictionaries):
    rows = [
        (doc_id, generate_text(doc_id, 2 + doc_id % 40, LANGUAGES[doc_id % 3]))
        for doc_id in range(1_000, 1_150)
    ]
    rows.append(
        (2, f"{generate_text(1, 2_000, 'aa')} {generate_text(1, 20_000, 'cc')}")
    )
    predictions = identify_languages(make_documents(spark, rows), dictionaries).where(
        "NOT rejected"
    )
    assert column(predictions, "doc_id", "lang_pred") == {
        doc_id: LANGUAGES[doc_id % 3] for doc_id, _ in rows
    }


def test_language_is_undetermined_for_text_without_letters(spark, dictionaries):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    rows_with_letters = [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ]
    predictions = identify_languages(docs, dictionaries).collect()
    assert [row[1:] for row in predictions if row.lang_pred == "und"] == [
        ("und", 0, True)
    ] * (len(EDGE_CASE_ROWS) - len(rows_with_letters))
    assert all(0 <= row.score <= 1 for row in predictions)
    assert collect_multiset(
        drop_unidentified(docs, dictionaries, min_margin=0)
    ) == collect_multiset(make_documents(spark, rows_with_letters))


def test_identify_languages_handles_tied_single_and_no_dictionaries(
    spark, dictionaries
):
    docs = make_documents(spark, [(1, generate_text(1, 50))])
    dictionary = dictionaries["aa"]
    assert identify_languages(docs, {"y": dictionary, "x": dictionary}).collect() == [
        (1, "x", 0, True)
    ]
    assert identify_languages(docs, {"y": dictionary}).collect() == [(1, "y", 1, False)]
    empty_model = fit_dictionaries(make_documents(spark, [], LANGUAGE_DOCUMENT_SCHEMA))
    assert identify_languages(docs, empty_model).collect() == [(1, "und", 0, True)]


def test_fit_dictionaries_ignores_duplicates_and_enforces_size_limit(
    labelled, dictionaries
):
    assert sorted(dictionaries) == LANGUAGES
    assert fit_dictionaries(labelled.union(labelled).repartition(5)) == dictionaries
    with pytest.raises(InputError, match="max_model_bytes"):
        fit_dictionaries(labelled, max_model_bytes=1_000)


def _make_quality_sample(number):
    text = generate_text(number, 20 + number % 90)
    low_quality_texts = [
        text.replace(" ", " | "),
        text.replace(" ", "$$ "),
        f"word{number} " * 40,
    ]
    return number, text if number % 4 else low_quality_texts[number % 3]


@pytest.mark.parametrize("options", [{}, {"shard_rows": 100, "max_rows": 350}])
def test_quality_model_classifies_holdout_after_save_and_load(spark, tmp_path, options):
    docs = make_documents(
        spark, [*map(_make_quality_sample, range(100, 700)), *EDGE_CASE_ROWS]
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 500)]
    labels += [(None, 1), (4, None), (5, 0), (5, 1), (1, 0), (14, 1), (9_999, 1)]
    fit_quality_model(
        docs, make_documents(spark, labels, LABEL_SCHEMA), **options
    ).save(spark, f"{tmp_path}/model.json")
    scores = score_quality(docs, QualityModel.load(spark, f"{tmp_path}/model.json"))
    holdout = column(scores.where("doc_id BETWEEN 500 AND 699"), "doc_id", "score")
    assert len(holdout) == 200 and all(
        (score >= 0.7) == (doc_id % 4 > 0) for doc_id, score in holdout.items()
    )
    assert scores.where("score BETWEEN 0 AND 1").count() == 600 + len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_quality_score_defaults_to_half_without_labels(spark, rows):
    docs = make_documents(spark, rows)
    scores = score_quality(
        docs, fit_quality_model(docs, make_documents(spark, [], LABEL_SCHEMA))
    ).collect()
    assert [row.score for row in scores] == [0.5] * len(rows)


def test_ftrl_matches_adagrad_unless_regularized():
    optimizer, (z, n), slot, weight, grad_sq_sum = (
        FtrlOptimizer(alpha=0.5, beta=1, l1=0, l2=0),
        np.zeros((2, 1)),
        np.array([0]),
        0,
        0,
    )
    for value, label in [(1, 1), (2, 0), (0.5, 1), (1, 1)]:
        optimizer.learn(z, n, slot, np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        grad_sq_sum += gradient**2
        weight -= 0.5 * gradient / (1 + math.sqrt(grad_sq_sum))
        assert optimizer.weights(z, n) == pytest.approx([weight])
    assert FtrlOptimizer(l1=abs(z[0])).weights(z, n) == [0]


@pytest.mark.parametrize(
    ("rows", "below"),
    [(EDGE_CASE_ROWS, 9), (EDGE_CASE_ROWS[:8], 0), ([(None, None)], 9), ([], 9)],
)
def test_token_counts_and_base_scores(spark, rows, below):
    scored = score_likelihood(
        make_documents(spark, rows), PIECES, col("doc_id") < below, block_bytes=5_000
    ).collect()
    expected = brute_force.base_scores(
        rows, lambda doc_id: doc_id is not None and doc_id < below
    )
    for actual_row, expected_row in zip(
        sorted(map(tuple, scored), key=repr), sorted(expected, key=repr), strict=True
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4] == pytest.approx(
            expected_row[4]
        )
        assert -math.inf < actual_row[5] < 0


def test_likelihood_score_sums_over_all_segmentations(spark):
    probs = dict(zip(PIECES.pieces, np.exp(PIECES.log_probabilities)))
    marginal = sum(
        math.prod(map(probs.get, path))
        for path in brute_force.segmentations(b" karo kaka", probs)
    )
    (actual,) = score_likelihood(
        make_documents(spark, [(1, "Karo\n\tkaka")]), PIECES, em_steps=0
    ).collect()
    assert actual.score == pytest.approx(math.log10(marginal * (3 / 5) ** 2 * (2 / 5)))


def test_em_adaptation_favors_unseen_in_domain_text(spark):
    docs = make_documents(
        spark,
        [
            *((doc_id, generate_text(doc_id, 100)) for doc_id in range(50)),
            (50, generate_text(50, 100, "bb")),
        ],
    )
    before, after = (
        index_by_key(
            score_likelihood(docs, PIECES, col("doc_id") < 49, steps), "doc_id"
        )
        for steps in (0, 1)
    )
    assert (
        after[49]["score"] > before[49]["score"]
        and after[50]["score"] < before[50]["score"]
    )
