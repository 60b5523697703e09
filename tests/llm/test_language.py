"""Test language ID: blockwise Viterbi against a reference implementation, mixed-language spans, and held-out accuracy."""

from zlib import crc32

import numpy as np
import pytest

from claimforge.llm import queries
from claimforge.llm.language import fit_language_model, identify_language
from claimforge.llm.viterbi import best_labels
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words

# Three synthetic languages; the first two share a script and some letters.
ALPHABETS = {"soft": "aeilmnos", "hard": "aektprzu", "cyrillic": "абвгдежз"}


def random_language_text(lang, seed, num_words):
    return " ".join(random_words(seed, num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_language_text(lang, seed, 60), lang)
        for lang in ALPHABETS
        for seed in range(30)
    ]
    rows += [
        (None, "soft"),
        ("", "soft"),
        (random_language_text("hard", 0, 50), None),
        ("123 !", "digits"),
    ]
    return spark.createDataFrame(
        [(*row, 0) for row in rows], "text string, lang string, language int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def predict_languages(spark, model, *texts):
    docs = spark.createDataFrame(enumerate(texts), "score int, text string").coalesce(1)
    return [
        prediction
        for _, prediction in sorted(
            docs.select("score", identify_language("text", model)).collect()
        )
    ]


def best_path_score(scores, penalty):
    totals = scores[:, 0]
    for column in scores.T[1:]:
        totals = np.maximum(totals, totals.max() - penalty) + column
    return totals.max()


@pytest.mark.parametrize("penalty", [0, 3, 40, 5_000])
def test_blockwise_viterbi_finds_optimal_path(penalty):
    rng = np.random.default_rng(penalty)
    scores = rng.integers(-9, 1, (3, 3_000), np.int32)
    is_sequence_start = rng.random(3_000) < 0.003
    is_sequence_start[[0, 128, 129, 2_999]] = True
    labels = best_labels(scores, is_sequence_start, penalty)
    for indices in np.split(np.arange(3_000), np.flatnonzero(is_sequence_start)[1:]):
        total = scores[labels[indices], indices].sum() - penalty * np.count_nonzero(
            np.diff(labels[indices])
        )
        assert total == best_path_score(scores[:, indices], penalty)


def test_detects_spans_in_mixed_language_text(spark, model):
    parts = [
        ("soft", random_language_text("soft", 100, 40)),
        ("hard", random_language_text("hard", 101, 15)),
        ("cyrillic", "жаба"),
    ]
    text = ", ".join(part for _, part in parts)
    [prediction] = predict_languages(spark, model, text)
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert prediction.lang == "soft" and 0.6 < prediction.score < 0.8


def test_single_foreign_word_in_same_script_does_not_switch_language(spark, model):
    [prediction] = predict_languages(
        spark,
        model,
        f"{random_language_text('soft', 100, 10)} kzrptu {random_language_text('soft', 101, 10)}",
    )
    assert [span.lang for span in prediction.spans] == ["soft"]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    unseen_letters, unknown_script = predict_languages(spark, model, "щюя", "λόγος")
    assert (unseen_letters.lang, unseen_letters.score) == ("cyrillic", pytest.approx(1))
    assert unknown_script.lang in model.languages and unknown_script.score == 0


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("cyrillic", "hard", "soft")
    for texts in (EDGE_CASE_TEXTS, [None, "", "12 !"]):
        for text, prediction in zip(
            texts, predict_languages(spark, model, *texts), strict=True
        ):
            has_letter = any(map(str.isalpha, text or ""))
            assert (prediction.lang != "und") == bool(prediction.spans) == has_letter
            assert 0 <= prediction.score <= has_letter


def test_long_text_is_not_truncated_and_duplicates_get_same_prediction(spark, model):
    text = f"{random_language_text('soft', 1, 100_000)} {random_language_text('hard', 2, 150_000)}"
    first, _, second = predict_languages(spark, model, text, "ale", text)
    assert first == second and first.lang == "hard" and first.spans[-1].end == len(text)


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled, model):
    model_a, model_b = (
        fit_language_model(labelled.repartition(num_partitions), texts_per_language=10)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(model_a.gram_scores, model_b.gram_scores)
    assert not np.array_equal(model_a.gram_scores, model.gram_scores)


def test_handles_empty_training_set_and_empty_input(spark, labelled, model):
    [prediction] = predict_languages(
        spark, fit_language_model(labelled.limit(0)), "some words"
    )
    assert tuple(prediction) == ("und", 0, [])
    assert predict_languages(spark, model) == []


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
