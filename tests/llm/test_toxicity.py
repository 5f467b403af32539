"""Tests that the severity model recovers ordinal grades and detects held-out toxic documents."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clickmill.llm import queries
from clickmill.llm.corpus import read_corpus_table
from clickmill.llm.toxicity import (
    SeverityModel,
    SeverityTrainingConfig,
    drop_toxic,
    fit_severity,
    score_toxicity,
)
from clickmill.llm.words import find_words
from clickmill.sources.tables import create_local_df
from tests.llm.support import make_documents_df, words
from tests.support import collect_sorted_rows

# Made-up placeholder words for insults, in order of increasing severity.
INSULTS = ["", "blarg", "snorfle", "grumpus"]


def make_grades_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    filler_words = words("w", 300).split()
    grades = rng.choices(range(4), (5, 2, 2, 1), k=800)
    texts = [
        " ".join([*rng.choices(filler_words, k=30), INSULTS[grade]]) for grade in grades
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "blarg"), (900, None)]
    )
    return fit_severity(
        docs_df,
        make_grades_df(
            spark, [*enumerate(grades), (None, 3), (1, None), (900, 0), (901, 3)]
        ),
    )


def test_recovers_ordinal_grades_with_increasing_thresholds(spark, model):
    assert model.grades == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    scored_df = score_toxicity(
        make_documents_df(
            spark, enumerate(f"w1 {insult.upper()}, w2" for insult in INSULTS)
        ),
        model,
    )
    assert [
        severity for _, severity in collect_sorted_rows(scored_df, "doc_id", "severity")
    ] == pytest.approx([0, 1, 2, 3], abs=0.25)


def test_drop_toxic_handles_edge_cases_and_toxic_passage_at_end_of_long_text(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path / "model.json"))
    long_text = words("other", 300_000)
    toxic_passage = f" {words('w', 30)} snorfle" * 15
    docs_df = make_documents_df(
        spark,
        [
            (None, None),
            (1, ""),
            (1, ""),
            (2, long_text),
            (3, long_text + toxic_passage),
            (4, "grumpus"),
        ],
    )
    filtered_df = drop_toxic(
        docs_df, SeverityModel.load(spark, str(tmp_path / "model.json"))
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "severity") == [
        (n, "other") for n in (None, 1, 1, 2)
    ]
    assert collect_sorted_rows(drop_toxic(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("grades", "severity"), [([], 0.0), ([(1, 2)], 2.0), ([(1, 0), (2, 1)], 0.5)]
)
def test_severity_is_constant_without_discriminative_features(spark, grades, severity):
    docs_df = make_documents_df(spark, [(1, "one"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_severity(docs_df, make_grades_df(spark, grades))
    )
    assert [
        value for (value,) in collect_sorted_rows(scored_df, "severity")
    ] == pytest.approx([severity] * 2, abs=0.01)


def test_held_out_accuracy_with_capped_training_sample(spark, large_data):
    docs_df, labels_df = (
        read_corpus_table(spark, large_data, name) for name in ("documents", "labels")
    )
    grades_df = labels_df.select("doc_id", col("toxic").alias("grade"))
    model = fit_severity(
        docs_df,
        grades_df.where("doc_id % 4 > 0"),
        SeverityTrainingConfig(max_labelled=2800),
    )
    holdout_pdf = score_toxicity(
        docs_df.join(grades_df.where("doc_id % 4 = 0"), "doc_id"), model
    ).toPandas()
    assert (
        holdout_pdf.toxic[holdout_pdf.grade == 1].mean() > 0.9
        and holdout_pdf.toxic[holdout_pdf.grade == 0].mean() < 0.005
    )

    # Long texts built from clean held-out documents are not flagged at any length, unless a toxic passage is inserted.
    rng = Random(0)
    clean_texts = (
        holdout_pdf.text[(holdout_pdf.grade == 0) & ~holdout_pdf.toxic]
        .dropna()
        .tolist()
    )
    word_counts = (20_000, 100_000, 400_000) * 2
    long_texts = [
        " ".join(" ".join(rng.choices(clean_texts, k=1500)).split()[:word_cnt])
        for word_cnt in word_counts
    ]
    toxic_passages = holdout_pdf.text[
        (holdout_pdf.grade == 1) & (holdout_pdf.severity > 0.9999)
    ].tolist()[:6]
    toxic_texts = [
        f"{text[:50_000]} {passage} {text[50_000:]}"
        for text, passage in zip(long_texts, toxic_passages, strict=True)
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(long_texts + toxic_texts)), model
    )
    assert len(long_texts[-1].split()) == 400_000
    assert [
        toxic for _, toxic in collect_sorted_rows(scored_df, "doc_id", "toxic")
    ] == [False] * 6 + [True] * 6


def test_fit_maximises_reference_likelihood_over_windows(spark):
    rng = Random(1)
    config = SeverityTrainingConfig(
        window_words=4, min_lift=0.05, steps=3000, learning_rate=0.01
    )
    texts = [
        rng.choices(["a", "b", "blarg", "gruk"], (8, 8, 1, 1), k=rng.randint(1, 11))
        for _ in range(300)
    ]
    grades = [
        min(sum(rng.random() < (0.6 if len(word) > 1 else 0.02) for word in text), 2)
        for text in texts
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    model = fit_severity(docs_df, make_grades_df(spark, enumerate(grades)), config)
    hashes = find_words(pa.array(["blarg gruk"])).hashes().view(np.int64).tolist()
    fitted_params = np.array(
        [
            *(model.weights[model.features.index(word_hash)] for word_hash in hashes),
            *model.thresholds,
        ]
    )

    def compute_exceedance_probs(text: list[str], params: np.ndarray) -> list[float]:
        stride_cnt = max(math.ceil(len(text) / 2), 2)
        odds = []
        for start in range(stride_cnt - 1):
            window = [
                word
                for position, word in enumerate(text)
                if position * stride_cnt // len(text) - start in (0, 1)
            ]
            densities = [
                window.count(word) * 300 / (2 * len(text) / stride_cnt + 100)
                for word in ("blarg", "gruk")
            ]
            odds.append(math.exp(params[:2] @ np.log2(np.add(densities, 1))))
        return [1, *(1 / (1 + np.exp(params[2:]) / np.mean(odds))), 0]

    def objective(params: np.ndarray) -> float:
        likelihoods = (
            -np.diff(compute_exceedance_probs(text, params))[grade]
            for text, grade in zip(texts, grades)
        )
        return sum(map(math.log, likelihoods)) - config.penalty * params[:2].sum()

    assert len(model.features) == 2
    assert all(
        objective(fitted_params + step) < objective(fitted_params)
        for step in 0.05 * np.vstack([np.eye(4), -np.eye(4)])
    )
    severities = [
        severity
        for _, severity in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "severity"
        )
    ]
    assert severities == pytest.approx(
        [sum(compute_exceedance_probs(text, fitted_params)[1:]) for text in texts]
    )


def test_query_scores_every_document(spark, data):
    scored_df = queries.toxicity_scores(spark, data).withColumnRenamed(
        "toxic", "flagged"
    )
    result_pdf = scored_df.join(
        read_corpus_table(spark, data, "labels"), "doc_id", "left"
    ).toPandas()
    assert (
        len(result_pdf) == read_corpus_table(spark, data, "documents").count()
        and result_pdf.severity.between(0, 1).all()
    )
    assert (
        result_pdf.flagged[result_pdf.toxic == 1].mean() > 0.9
        and not result_pdf.flagged[result_pdf.toxic == 0].any()
    )
