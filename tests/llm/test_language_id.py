"""Tests for language identification: Viterbi decoding, script filtering, and accuracy on held-out and mixed texts."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clickmill.arrays import lengths_to_offsets
from clickmill.llm import language_id, queries, viterbi
from clickmill.llm.corpus import read_corpus_table
from clickmill.llm.language_id import (
    LanguageModel,
    LanguageTrainingConfig,
    fit_language_model,
    identify_languages,
)
from clickmill.llm.scripts import SCRIPTS, CodePointTables
from clickmill.sources.tables import create_local_df
from tests.llm.support import make_documents_df, add_conflicting_columns
from tests.support import collect_sorted_rows

# Synthetic training sentences.
TRAINING_EXAMPLES = [
    (
        "the weather is nice and the children play in the garden with their friends",
        "en",
    ),
    (
        "the weather is nice and the children play in the garden with their friends",
        "en",
    ),
    ("das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten", "de"),
    ("погода хорошая и дети играют в саду", "ru"),
    ("天气很好孩子们在花园里玩", "zh"),
    ("天気がよくて子供たちは庭で遊んでいます", "ja"),
    ("no label", None),
    (None, "fr"),
    ("12 34", "es"),
]


def make_training_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("languages") / "model")
    fit_language_model(make_training_df(spark, TRAINING_EXAMPLES)).save(spark, path)
    return LanguageModel.load(spark, path)


def score_labeling(scores: np.ndarray, labels, penalty: int) -> int:
    return sum(row[label] for row, label in zip(scores, labels)) - penalty * sum(
        a != b for a, b in pairwise(labels)
    )


def predict_word_labels(
    scores: np.ndarray, offsets: np.ndarray, penalty: int, num_chunks: int = 1
) -> np.ndarray:
    spans = viterbi.decode_spans(np.array_split(scores, num_chunks), offsets, penalty)
    assert (spans.firsts >= offsets[spans.texts]).all() and (
        spans.lasts < offsets[spans.texts + 1]
    ).all()
    return np.repeat(spans.labels, spans.lasts - spans.firsts + 1)


@pytest.mark.parametrize("penalty", [0, 3, 8, 100])
def test_viterbi_matches_brute_force_optimum(monkeypatch, penalty):
    monkeypatch.setattr(viterbi, "_LANE_WORDS", 3)
    rng = np.random.default_rng(penalty)
    offsets = lengths_to_offsets(rng.integers(0, 8, 25))
    scores = rng.integers(-6, 1, (offsets[-1], 3)).astype(np.int32)
    labels = predict_word_labels(scores, offsets, penalty)
    assert all(
        (predict_word_labels(scores, offsets, penalty, num_chunks) == labels).all()
        for num_chunks in (2, 13, len(scores))
    )
    for start, stop in pairwise(offsets):
        best_score = max(
            score_labeling(scores[start:stop], candidate, penalty)
            for candidate in product(range(3), repeat=stop - start)
        )
        assert (
            score_labeling(scores[start:stop], labels[start:stop], penalty)
            == best_score
        )


def test_small_score_difference_propagates_across_lanes():
    scores = np.zeros((3000, 2), np.int32)
    scores[0, 0] = -1
    assert (
        predict_word_labels(scores, np.array([0, 2000, 3000]), 10)
        == [1] * 2000 + [0] * 1000
    ).all()


def reference_viterbi_score(scores: np.ndarray, penalty: int) -> int:
    path_scores = [0] * scores.shape[1]
    for row in scores.tolist():
        switch_score = max(path_scores) - penalty
        path_scores = [
            max(path_score, switch_score) + score
            for path_score, score in zip(path_scores, row)
        ]
    return max(path_scores)


@pytest.mark.parametrize(
    "kind", ["silent", "twins", "drifting", "alternating", "patchy"]
)
def test_long_adversarial_inputs_match_reference_viterbi(kind):
    rng = np.random.default_rng(0)
    num_words = 20_000
    penalty = 3000
    scores = np.zeros((num_words, 3), np.int32)
    if kind == "twins":
        scores[:, 2] = rng.integers(-900, 0, num_words)
    elif kind == "drifting":
        scores[:] = rng.integers(-2, 1, scores.shape)
    elif kind == "alternating":
        scores[::2, :2] = scores[1::2, 2] = -8000
    elif kind == "patchy":
        scores[:] = rng.integers(-1500, 1, scores.shape) * (
            rng.random((num_words, 1)) < 0.1
        )
    scores[0, 0] -= 5
    assert score_labeling(
        scores, predict_word_labels(scores, np.array([0, num_words]), penalty), penalty
    ) == reference_viterbi_score(scores, penalty)


def test_viterbi_skips_words_with_all_zero_scores(monkeypatch):
    step_counts, original_lags = [], viterbi._lags
    monkeypatch.setattr(
        viterbi,
        "_lags",
        lambda scores, floors: step_counts.append(len(scores))
        or original_lags(scores, floors),
    )
    scores = np.zeros((1_000_000, 2), np.int32)
    scores[0, 0] = -1
    assert predict_word_labels(
        scores, np.array([0, len(scores)]), 10
    ).all() and step_counts == [3]


def test_slice_size_does_not_affect_spans_or_scores(spark, model, monkeypatch):
    mixed_text = (
        " ".join(text for text, _ in TRAINING_EXAMPLES if text) + " αβγ δεζ " * 20
    )
    docs_df = make_documents_df(
        spark,
        enumerate(
            [mixed_text * 5, None, "x" * 500, TRAINING_EXAMPLES[2][0] * 30, "12"]
        ),
    )
    expected = collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score", "spans"
    )
    monkeypatch.setattr(language_id, "SLICE_BYTES", 16)
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, model), "doc_id", "lang_pred", "score", "spans"
        )
        == expected
    )
    assert len(expected[0][3]) > 15 and np.array_equal(
        fit_language_model(make_training_df(spark, TRAINING_EXAMPLES)).weights,
        model.weights,
    )


def test_words_split_on_script_change_and_keep_combining_marks():
    words = CodePointTables().words(pa.array(["́ CaféДом 7😀", "", "हिन्दी 天気"]))
    assert words.spelt().tobytes().decode("utf-32-le").split("\0") == [
        "café",
        "дом",
        "हिन्दी",
        "天",
        "気",
        "",
    ]
    assert [SCRIPTS[script] for script in words.scripts] == [
        "latin",
        "cyrillic",
        "devanagari",
        "han",
        "han",
    ]
    assert words.word_offsets.tolist() == [0, 2, 2, 5]


def test_script_restricts_candidate_languages(spark, model):
    assert model.languages == ["en", "de", "ru", "ja", "zh"]
    texts = [
        "жужжит шмель",
        "孩子们玩",
        "ネコ",
        "😀 the children щи play in the garden",
        "the κήπος garden",
        "κήπος",
    ]
    predictions = (
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "ru",
        "zh",
        "ja",
        "en",
        "en",
        "en",
    ]
    assert [
        (texts[3][start:stop], lang) for start, stop, lang in predictions[3].spans
    ] == [
        ("the children", "en"),
        ("щи", "ru"),
        ("play in the garden", "en"),
    ]
    assert len(predictions[4].spans) == 1 and [
        predictions[0].score,
        predictions[5].score,
    ] == pytest.approx([1, 1 / 5])


def test_identify_languages_handles_edge_cases(spark, model):
    long_text = "the children play " * 40_000 + "die Kinder spielen " * 60_000
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "12 ?! ́"),
        (3, long_text),
        (4, "д" * 300_000),
    ]
    docs_df = make_documents_df(spark, rows).select(
        "*", lit(1).alias("score"), *[lit(2).alias("twice")] * 2
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.columns == [*docs_df.columns, "lang_pred", "spans"]
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        *zip([None, 1, 1, 2], ["und"] * 4),
        (3, "de"),
        (4, "ru"),
    ]
    assert [
        score for _, score in collect_sorted_rows(predictions_df, "doc_id", "score")
    ] == pytest.approx([0, 0, 0, 0, 96 / 156, 1])
    assert (
        collect_sorted_rows(
            identify_languages(docs_df.where("doc_id < 3"), model), "lang_pred", "spans"
        )
        == [("und", [])] * 3
    )
    assert identify_languages(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("rows", [[], TRAINING_EXAMPLES[-3:]])
def test_predicts_undetermined_without_valid_training_data(spark, rows):
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "some words")]),
        fit_language_model(make_training_df(spark, rows)),
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_fit_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            make_training_df(spark, TRAINING_EXAMPLES),
            LanguageTrainingConfig(max_languages=3),
        )


def test_held_out_accuracy(spark, data):
    predictions_df = queries.document_languages(spark, data).join(
        read_corpus_table(spark, data, "documents"), "doc_id"
    )
    held_out_pdf = (
        predictions_df.where("held_out").select("lang", "lang_pred", "score").toPandas()
    )
    assert (
        len(held_out_pdf) > 250
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98
        and held_out_pdf.score.between(0, 1).all()
    )


def test_detects_language_boundary_in_concatenated_held_out_texts(spark, data):
    docs_df = read_corpus_table(spark, data, "documents")
    model = fit_language_model(docs_df.where("doc_id % 2 = 0"))
    monolingual_df = identify_languages(
        docs_df.where("doc_id % 2 = 1 AND n_chars > 300"), model
    ).where("size(spans) = 1")
    pairs = [
        (a, b)
        for a, b in pairwise(monolingual_df.orderBy("doc_id").collect())
        if a.lang != b.lang
    ]
    bilingual_df = identify_languages(
        make_documents_df(spark, enumerate(f"{a.text} {b.text}" for a, b in pairs)),
        model,
    )
    is_correct = [
        [span.lang for span in spans] == [a.lang, b.lang]
        and abs(spans[1].start - len(a.text)) < 30
        for (a, b), (_, spans) in zip(
            pairs, collect_sorted_rows(bilingual_df, "doc_id", "spans")
        )
    ]
    assert len(pairs) > 100 and np.mean(is_correct) > 0.9
