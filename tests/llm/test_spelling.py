"""Tests that rotation-based matching finds the same spelling variants as a brute-force pairwise comparison."""

import os
import re
from collections import Counter
from random import Random

from pyspark.sql.functions import explode, lit, sequence

from clickmill.llm.spelling import (
    SpellingConfig,
    count_words,
    group_variants,
    extract_words,
)
from clickmill.sources.tables import create_local_df
from tests.llm.support import make_documents_df, add_conflicting_columns
from tests.support import collect_sorted_rows


def reference_tokenize(text: str | None) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(os.path.commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def brute_force_corrections(
    counts: dict[str, int], config: SpellingConfig
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= config.min_length and n >= config.min_count
    }
    neighbors = {
        word: [
            other
            for other in counts
            if abs(len(word) - len(other)) < 2 and is_one_edit_apart(word, other)
        ]
        for word in counts
    }
    best_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in best_neighbor.items()
        if counts[neighbor] >= config.min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def make_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = create_local_df(spark, counts.items(), "word string, n int")
    return add_conflicting_columns(
        counts_df.withColumn("rank", explode(sequence(lit(1), "n")))
    )


def test_dense_vocabulary_with_repeated_letters_ties_and_long_chains(
    spark, as_if_large
):
    rng = Random(0)
    config = SpellingConfig(min_length=1, min_count=2, min_ratio=2)
    counts = {
        "".join(rng.choices("abé😀", k=rng.randint(1, 5))): 2 ** rng.randint(0, 6)
        for _ in range(700)
    }
    counts |= {"z" * length: 2 ** (length - 8) for length in range(9, 19)}
    expected = brute_force_corrections(counts, config)
    assert ("z" * 9, "z" * 10, "z" * 18, 2, 1, 4) in expected
    assert (
        collect_sorted_rows(
            group_variants(
                make_occurrences_df(spark, counts | {None: 5, "": 5}), config
            )
        )
        == expected
    )


def test_long_words_around_digest_length_threshold(spark):
    rng, counts = Random(1), {}
    for length in (63, 64, 65, 66, 30_000):
        word = "".join(rng.choices("abç", k=length))
        counts |= {
            word[1:]: 2,
            word[:-1]: 3,
            word[:20] + word[21:]: 2,
            word[:20] + "x" + word[21:]: 2,
            word: 25,
        }
        counts |= {word[:30] + word[29:]: 2, word + "x": 2, "x" + word[1:-1] + "x": 2}
    assert collect_sorted_rows(
        group_variants(make_occurrences_df(spark, counts))
    ) == brute_force_corrections(counts, SpellingConfig())


def test_word_extraction_handles_edge_cases(spark):
    texts = [
        None,
        "",
        "ÉCOLIÈRE écolière short",
        "x9Spelling's ж spelling",
        "filler " * 100_000 + "spelling ÉCOLIÈRE",
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (None, texts[2]), (2, texts[2])]
    )
    counts = Counter(
        token
        for text in [*texts, texts[2], texts[2]]
        for token in reference_tokenize(text)
        if len(token) >= 7
    )
    assert (
        dict(collect_sorted_rows(count_words(extract_words(docs_df))))
        == counts
        == {"ÉcoliÈre": 4, "écolière": 3, "spelling": 3}
    )
    assert (
        collect_sorted_rows(group_variants(extract_words(make_documents_df(spark, []))))
        == []
    )
