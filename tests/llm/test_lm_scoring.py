"""Tests that language model scores match reference PPM and unigram implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from clickmill.llm import queries
from clickmill.llm.lm_scoring import ScoringConfig, count_corpus, score_documents
from tests.llm.support import make_documents_df, words
from tests.support import collect_sorted_rows

END_SYMBOL = 0xFE

TRAINING_TEXTS = [
    "The cat sat on the mat.",
    "the cat ate\tthe RAT\n",
    "the cat ate\tthe RAT\n",
    "Ünï cödé",
    "",
    None,
]
HELD_OUT_TEXTS = ["the rat sat", "zq ✓ ünï", " \n", None, words("the", 30_000)]


def predictions(text: str | None, order: int) -> list[tuple[bytes, int]]:
    symbols = b"\xff" * order + (text or "").encode().lower() + bytes([END_SYMBOL])
    return [(symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))]


def build_trie(texts: list, order: int) -> dict:
    trie = defaultdict(Counter)
    for context, symbol in (
        ngram for text in texts for ngram in predictions(text, order)
    ):
        for backoff in range(order + 1):
            trie[context[backoff:]][symbol] += 1
    return trie


def probability(trie: dict, context: bytes, symbol: int) -> float:
    prob, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        counts = {
            candidate: count
            for candidate, count in trie[context[backoff:]].items()
            if candidate not in excluded
        }
        if counts:
            prob *= counts.get(symbol, len(counts)) / (
                sum(counts.values()) + len(counts)
            )
        if symbol in counts:
            return prob
        excluded |= set(counts)
    return prob / (255 - len(excluded))


def expected_row(text: str | None, training_texts: list, order: int) -> tuple:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token for training_text in training_texts for token in tokenize(training_text)
    )
    trie = build_trie(training_texts, order)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return (
        len(tokenize(text)),
        sum(token in counts for token in tokenize(text)),
        counts.total(),
        sum(
            math.log10((counts[token] + 0.1) / smoothed_total)
            for token in tokenize(text)
        ),
        sum(
            math.log10(probability(trie, *ngram)) for ngram in predictions(text, order)
        ),
    )


def assert_scores(scored_df, texts: list, training_texts: list, order: int) -> None:
    for row, text in zip(collect_sorted_rows(scored_df), texts, strict=True):
        assert row[2:7] == pytest.approx(expected_row(text, training_texts, order))


@pytest.mark.parametrize("context", [b"he c", b"xxat", b"xxxx"])
def test_reference_ppm_probabilities_sum_to_one(context):
    assert sum(
        probability(build_trie(TRAINING_TEXTS, 4), context, symbol)
        for symbol in range(255)
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "broadcast_keys"), [(4, 1 << 20), (6, 20), (1, 0), (0, 20)]
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_keys
):
    docs_df = make_documents_df(
        spark, [(None, "the mat"), *enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS)]
    )
    scored_df = score_documents(
        docs_df,
        col("doc_id") < len(TRAINING_TEXTS),
        ScoringConfig(order, broadcast_keys=broadcast_keys),
    )
    assert_scores(
        scored_df, ["the mat", *TRAINING_TEXTS, *HELD_OUT_TEXTS], TRAINING_TEXTS, order
    )
    assert [row[1] for row in collect_sorted_rows(scored_df)] == [True] + [False] * len(
        TRAINING_TEXTS
    ) + [True] * len(HELD_OUT_TEXTS)


def test_pretrained_model_scores_new_corpus(spark):
    model = count_corpus(make_documents_df(spark, enumerate(TRAINING_TEXTS)), lit(True))
    scored_df = score_documents(
        make_documents_df(spark, enumerate(HELD_OUT_TEXTS[:3])),
        lit(False),
        pretrained=model,
    )
    assert_scores(scored_df, HELD_OUT_TEXTS[:3], TRAINING_TEXTS, 4)


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_empty_training_set(spark, texts):
    assert_scores(
        score_documents(make_documents_df(spark, enumerate(texts)), lit(False)),
        texts,
        [],
        4,
    )


def test_held_out_documents_have_low_bits_per_byte(spark, data):
    scores_pdf = queries.language_model_scores(spark, data).toPandas()
    assert (
        0.05 < scores_pdf.held_out.mean() < 0.15
        and scores_pdf.train_tokens[0]
        == scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    )
    assert scores_pdf.bits_per_byte[scores_pdf.held_out].median() < 3
