"""Language identification for whole texts and for spans within mixed-language texts.

A word's script restricts the candidates to the languages written in that script. A naive Bayes model over character
n-grams scores the word for each candidate, and Viterbi decoding with a language-switch penalty labels the words of
each text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.llm.batches import (
    BATCH_BYTES,
    rebatch_by_bytes,
    build_list_array,
    find_run_starts,
)
from claimforge.llm.viterbi import best_labels
from claimforge.llm.words import (
    NGRAM_HASH_BITS,
    NGRAM_ORDERS,
    NUM_SCRIPTS,
    Words,
    hash_ngrams,
    script_table,
    split_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500
TEXTS_PER_LANGUAGE = 10_000

NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
UNSEEN_NGRAM_SHARE = 0.01
MIN_SCRIPT_SHARE = 0.01

# Scores are fixed-point log-likelihoods in hundredths of a nat, so results do not depend on summation order.
UNITS_PER_NAT = 100
SWITCH_PENALTY_NATS = 12.0
MAX_WORD_NATS = 8.0

RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log-probabilities and script usage for each language, in alphabetical order of language."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a language identification model from labelled texts.

    N-grams and scripts are counted on the executors; only the fixed-size model is collected to the driver. Rows
    with a null text or language are ignored, as are languages whose texts contain no letters. If there are no
    usable rows, the model has no languages.

    Args:
        texts_per_language: Languages with more texts are downsampled by text hash to approximately this many.
            Duplicate texts count once.
    """
    rows = labelled.select(
        F.make_valid_utf8(text).alias("text"), F.col(lang).cast("string").alias("lang")
    ).dropna()
    text_counts = dict(rows.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values.")
    languages = sorted(text_counts)
    scripts = script_table()
    sample_rates = F.lit(
        [texts_per_language / text_counts[name] for name in languages]
    ).cast("array<double>")
    language_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    is_sampled = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) < F.get(
        sample_rates, language_id
    ) * (1 << 52)
    sample = (
        rows.filter(is_sampled).select(language_id.alias("language"), "text").distinct()
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            for language in np.unique(language_ids):
                text_batches = rebatch_by_bytes(
                    [batch["text"].filter(language_ids == language)]
                )
                counts = sum(
                    _count_features(split_words(texts, scripts))
                    for texts in text_batches
                )
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "language": np.full(len(seen), language),
                        "feature": seen,
                        "n": counts[seen],
                    }
                )

    partial_counts = sample.mapInArrow(
        count_features, "language int, feature long, n double"
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), NGRAM_BUCKETS + NUM_SCRIPTS))
    counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    has_data = counts.any(axis=1)
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[has_data], [NGRAM_BUCKETS])
    )
    ngram_scores = (
        np.log(
            (1 - UNSEEN_NGRAM_SHARE) * ngram_freqs + UNSEEN_NGRAM_SHARE / NGRAM_BUCKETS
        )
        * UNITS_PER_NAT
    )
    names = tuple(name for name, has_letters in zip(languages, has_data) if has_letters)
    return LanguageModel(
        names, ngram_scores.round().astype(np.int16), script_freqs >= MIN_SCRIPT_SHARE
    )


def _count_features(words: Words) -> np.ndarray:
    """Return the n-gram bucket counts concatenated with the letter counts per script."""
    ngrams, offsets = hash_ngrams(words.forms)
    occurrences = np.repeat(
        np.bincount(words.form, minlength=len(words.forms)), np.diff(offsets)
    )
    ngram_counts = np.bincount(
        ngrams.ravel(), np.tile(occurrences, NGRAM_ORDERS), NGRAM_BUCKETS
    )
    return np.concatenate(
        [ngram_counts, np.bincount(words.script, words.length, NUM_SCRIPTS)]
    ).astype(float)


def identify_language(
    text: Column | str, model: LanguageModel, switch_nats: float = SWITCH_PENALTY_NATS
) -> Column:
    """Identify the language of each text, returning a struct of ``lang``, ``score`` and ``spans``.

    ``spans`` lists the single-language segments as code point offsets, from the first letter to just past the last.
    ``lang`` is the language whose spans contain the most letters, with ties broken alphabetically. ``score`` is
    that language's fraction of the letters times its probability on those letters, so texts that are short, mixed
    or in an unknown language score low.

    Letters in a script that no language uses count toward no language, and a text with only such letters scores 0.
    Null texts and texts without letters return ``und`` with score 0 and no spans, as do all texts if the model has
    no languages.

    Args:
        switch_nats: Log-likelihood penalty, in nats, for each language switch.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{RESULT_SCHEMA}>"
        )
    scripts = script_table()
    penalty = round(switch_nats * UNITS_PER_NAT)

    @F.arrow_udf(RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*model.languages, UNDETERMINED])
        # Memory use scales with words times languages, so use smaller batches when there are more languages.
        for texts in rebatch_by_bytes(
            batches, BATCH_BYTES // (1 + len(model.languages) // 8)
        ):
            words = split_words(texts, scripts)
            scores = _score_words(words, model, penalty)
            labels = best_labels(scores, np.diff(words.text, prepend=-1) != 0, penalty)
            predicted, confidence = _predict_text_languages(
                words, scores, labels, model, len(texts)
            )
            fields = [
                names.take(predicted),
                pa.array(confidence),
                _build_language_spans(words, labels, names, len(texts)),
            ]
            yield pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])

    # Mark the UDF as nondeterministic, or Spark inlines it into filters on its result and labels every text twice.
    return identify.asNondeterministic()(F.make_valid_utf8(text))


def _score_words(words: Words, model: LanguageModel, penalty: int) -> np.ndarray:
    """Return the log-likelihood for each language and word, relative to the word's best candidate language.

    The gap between candidates is capped at ``MAX_WORD_NATS``, since a word may be a name or a loanword. A
    non-candidate language costs more than switching away and back, so it is never assigned to the word.
    """
    ngrams, offsets = hash_ngrams(words.forms)
    script = np.zeros(len(words.forms), np.uint8)
    script[words.form] = words.script
    is_candidate = model.uses_script[:, script]
    scores = np.full(is_candidate.shape, np.iinfo(np.int64).min // 2)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        letter_scores = (
            model.gram_scores[language].take(ngrams).sum(axis=0, dtype=np.int64)
        )
        mask = is_candidate[language]
        # All n-gram orders cover the same letters, so average their scores instead of summing them.
        scores[language, mask] = (
            np.add.reduceat(letter_scores, offsets[:-1])[mask] // NGRAM_ORDERS
        )
    floor = -round(MAX_WORD_NATS * UNITS_PER_NAT)
    scores = np.maximum(
        scores - scores.max(axis=0),
        np.where(is_candidate, floor, floor - 2 * penalty - 1),
    )
    return scores.astype(np.int32).take(words.form, axis=1)


def _predict_text_languages(
    words: Words,
    scores: np.ndarray,
    labels: np.ndarray,
    model: LanguageModel,
    text_count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index and score. Texts without words get the index ``len(model.languages)``."""
    num_langs = len(model.languages)
    text_ids = np.arange(text_count)
    weights = words.length * model.uses_script.any(axis=0)[words.script]
    letters = np.bincount(
        words.text * num_langs + labels, weights, text_count * num_langs
    ).reshape(-1, num_langs)
    total_letters = np.bincount(words.text, words.length, text_count)
    predicted = letters.argmax(axis=1)
    is_predicted = labels == predicted[words.text]
    nats = (
        np.stack(
            [np.bincount(words.text, row * is_predicted, text_count) for row in scores]
        )
        / UNITS_PER_NAT
    )
    likelihood = np.exp(nats - nats.max(axis=0))
    share = letters[text_ids, predicted] / np.maximum(total_letters, 1)
    return np.where(total_letters > 0, predicted, num_langs), share * likelihood[
        predicted, text_ids
    ] / likelihood.sum(axis=0)


def _build_language_spans(
    words: Words, labels: np.ndarray, names: pa.Array, text_count: int
) -> pa.ListArray:
    first_idx = find_run_starts(words.text * len(names) + labels)
    last_idx = first_idx + np.diff(first_idx, append=len(labels)) - 1
    bounds = [
        pa.array(bound, pa.int32())
        for bound in (
            words.start[first_idx],
            words.start[last_idx] + words.length[last_idx],
        )
    ]
    spans = pa.StructArray.from_arrays(
        [*bounds, names.take(labels[first_idx])], ["start", "end", "lang"]
    )
    return build_list_array(
        spans, np.searchsorted(words.text[first_idx], np.arange(text_count + 1))
    )
