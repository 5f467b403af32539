"""Tests that winnowing finds exactly the same matching windows as a brute-force comparison."""

import re
from random import Random

import pytest

from clickmill.llm.corpus import with_document_key
from clickmill.llm.decontamination import (
    WinnowingConfig,
    _fingerprints,
    drop_contaminated,
    mark_leaks,
)
from clickmill.sources.tables import create_local_df
from tests.llm.support import make_documents_df, add_conflicting_columns, words
from tests.support import collect_sorted_rows


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text: str | None, items: list, window_size: int) -> tuple:
    doc_words = split(text)
    leaked_positions = set()
    matched_ids = set()
    for item_id, item in items:
        size = min(len(item := split(item)), window_size)
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if item
        }
        for start in (
            i for i in range(len(doc_words)) if tuple(doc_words[i : i + size]) in ngrams
        ):
            leaked_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return len(doc_words), sorted(leaked_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(
    spark, rows: list, items: list, config: WinnowingConfig = WinnowingConfig()
) -> None:
    marked_rows = mark_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), config
    ).collect()
    assert len(marked_rows) == len(rows)
    for row in marked_rows:
        leaked_positions = [
            position for leak in row.leaks for position in range(leak.start, leak.stop)
        ]
        assert (
            row.n_words,
            leaked_positions,
            row.item_ids,
        ) == brute_force_contamination(row.text, items, config.window_words)


def test_handles_edge_case_documents_and_items(spark):
    item = words("q", 14)
    items = [
        (10, item),
        (10, item),
        (9, words("q", 12, 2)),
        (3, "Short one!"),
        (4, "?"),
        (5, None),
        (None, "solo"),
    ]
    texts = [
        None,
        "",
        "...",
        item.upper(),
        words("q", 9),
        f"x {words('q', 13, 3).replace(' ', ',_')}",
        "a SHORT-one",
    ]
    texts += ["solo É solo", f"{words('far', 150_000)} {words('q', 10)}"]
    assert_matches_brute_force(
        spark, [*enumerate(texts), (None, item), (3, item.upper()), (3, "clean")], items
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "settings", [WinnowingConfig(), WinnowingConfig(4, 4)], ids=str
)
def test_handles_hash_ties_in_repetitive_texts(spark, settings):
    rng = Random(5)
    items = [
        (item_id, " ".join(rng.choices("ab", k=size)))
        for item_id, size in enumerate((6, 9, 10, 11, 16))
    ]
    texts = [
        " ".join(rng.choices("abc", (9, 9, 1), k=rng.randrange(120))) for _ in range(80)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "z " * 50])), [*items, (7, "z " * 12)], settings
    )


def test_fingerprint_density_is_about_two_sevenths(spark):
    fingerprints_df = _fingerprints(
        with_document_key(make_documents_df(spark, [(1, words("w", 7000))])),
        WinnowingConfig(),
    )
    assert fingerprints_df.count() == pytest.approx(2000, rel=0.1)


def test_matches_short_items_of_all_lengths_in_one_extra_pass(spark, written_plans):
    items = [(size, words("q", 12, 12 - size)) for size in range(1, 11)]
    texts = [words("q", 12), words("q", 14, 7), words("q", 11, 3), "q10", "q11 q10"]
    assert_matches_brute_force(spark, list(enumerate(texts)), items)
    assert (
        max(len(re.findall("Generate posexplode", plan)) for plan in written_plans) == 2
    )


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some text")], [])
    assert_matches_brute_force(spark, [], [(1, "some item")])


def test_drops_only_contaminated_rows_without_python_udfs(spark, written_plans):
    docs = make_documents_df(spark, [(1, words("q", 30)), (1, "clean"), (None, None)])
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, words("q", 20, 10))])
    )
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == [(None, None), (1, "clean")]
    assert written_plans and not any(
        re.search("Python|Arrow|Pandas", plan) for plan in written_plans
    )
