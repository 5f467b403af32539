"""Near-duplicate groups equal those of comparing every pair."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import near_duplicates
from clickmill.llm.components import connected_components
from clickmill.llm.minhash import (
    CirculantMinHash,
    Similarity,
    confirm,
    confirm_in_tiles,
    shingle_sets,
)
from clickmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from clickmill.sources.tables import create_local_df
from tests.llm.support import make_documents_df, words
from tests.support import collect_sorted_rows


def shingles(text: str | None, width: int) -> set:
    split = (text or "").encode().lower().split()
    return (
        {tuple(split[at : at + width]) for at in range(max(len(split) - width + 1, 1))}
        if split
        else set()
    )


def find_connected_components(ids, links) -> dict:
    groups = {each: {each} for each in ids}
    for left, right in links:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return {each: min(group) for each, group in groups.items()}


def brute_force_duplicate_groups(texts: dict, width: int) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    links = [
        (left, right)
        for (left, one), (right, other) in combinations(sets.items(), 2)
        if one and 100 * len(one & other) >= 80 * len(one | other)
    ]
    return sorted(
        (each, len(sets[each]), root, each == root)
        for each, root in find_connected_components(sets, links).items()
    )


@pytest.fixture
def verified(monkeypatch) -> list[list]:
    """The pairs of every verification that the test makes."""
    calls = []

    def recording(verify):
        def record(pairs, *others):
            calls.append(pairs.collect())
            return verify(pairs, *others)

        return record

    for verify in (confirm, confirm_in_tiles):
        monkeypatch.setattr(near_duplicates, verify.__name__, recording(verify))
    return calls


def test_coordinates_are_one_permutation_shifted_round():
    hasher = CirculantMinHash(6, 8, seed=3)
    hashes = shingle_sets(pa.array([words("w", 3000)]), 5)[0][::200]
    random = np.random.default_rng(3)
    first = random.permutation(256)
    second = random.permutation(256)
    expected = [
        np.roll(second, shift)[first[hashes >> 56]].min() for shift in range(6, 0, -1)
    ]
    assert hasher.signature(hashes).tolist() == expected


def test_signatures_agree_as_often_as_the_sets_overlap():
    hasher = CirculantMinHash(2000, 20, seed=0)
    left, right = map(
        hasher.signature,
        shingle_sets(pa.array([words("w", 4000), words("w", 5000, 1000)]), 1),
    )
    assert (left == right).mean() == pytest.approx(0.6, abs=0.05)
    assert (1 - 0.8**5) ** Similarity().bands <= 1e-7


def test_groups_match_brute_force_on_odd_and_borderline_texts(spark):
    texts = [
        *(None, "", " \t\n", None),
        *(
            "Two  words",
            "two\nWORDS",
            "two words more",
            "É b",
            "é b",
            "a a a a a a",
            "a a a a",
            "a a a",
        ),
        *(words("edge", 103), words("edge", 83), words("miss", 103), words("miss", 82)),
        *(words("chain", 100 + 8 * step, 8 * step) for step in (3, 0, 5, 1, 4, 2)),
        *(
            words("long", 200_000),
            words("long", 100_000) + " " + words("tail", 100_000),
            words("long", 199_000),
        ),
    ]
    texts = {50 - 3 * number: text for number, text in enumerate(texts)}
    odd_rows = [(None, "Two words"), (38, "Two  words")]
    found = find_near_duplicates(
        make_documents_df(spark, [*texts.items(), *odd_rows]),
        Similarity(shingle_words=4),
    )
    assert collect_sorted_rows(found) == [
        (None, 1, None, True),
        *sorted([*brute_force_duplicate_groups(texts, 4), (38, 1, 35, False)]),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_a_bucket_of_all_documents_loses_no_link_and_is_not_expanded(
    spark, monkeypatch, verified
):
    random, passage = Random(1), words("common", 60)
    texts = [
        f"{passage} {words(f'own{number}_', random.randint(6, 60))}"
        for number in range(200)
    ]
    texts += [f"{text} end" for text in texts[100:130]]
    # These differ only in words that many of them have, so that no filter tells them apart.
    texts += [" ".join(random.sample(words("pool", 40).split(), 30)) for _ in range(30)]
    random.shuffle(texts)
    sign = near_duplicates.sign
    monkeypatch.setattr(
        near_duplicates,
        "sign",
        lambda *given: sign(*given).selectExpr(
            "* EXCEPT (buckets)", "array(1L) AS buckets"
        ),
    )
    found = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), Similarity(shingle_words=1)
    )
    assert collect_sorted_rows(found) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 1
    )
    assert len(verified) > 2 and sum(map(len, verified)) < 4 * len(texts)


def test_no_pair_of_templated_texts_is_verified_twice(spark, verified):
    random = Random(2)
    texts = [
        " ".join(
            f"{words(f's{slot}_', 12)} {random.choice('ab')}" for slot in range(12)
        )
        for _ in range(50)
    ]
    found = collect_sorted_rows(
        find_near_duplicates(
            make_documents_df(spark, enumerate(texts)), Similarity(shingle_words=8)
        )
    )
    assert found == brute_force_duplicate_groups(dict(enumerate(texts)), 8) and 1 < sum(
        kept for *_, kept in found
    ) < len(texts)
    assert (
        max(
            Counter(
                frozenset(pair[:2]) for pairs in verified for pair in pairs
            ).values()
        )
        == 1
    )


def test_tiles_stay_small_and_move_far_fewer_texts_than_pairs_would(
    spark, monkeypatch, verified
):
    random = Random(3)
    texts = [
        " ".join(f"{words(f's{slot}_', 9)} {random.choice('ab')}" for slot in range(24))
        for _ in range(160)
    ]
    monkeypatch.setattr(near_duplicates, "_PIVOTS", (512,))
    monkeypatch.setattr(
        near_duplicates, "_SIDE_SHINGLES", 16 * near_duplicates._MIN_WEIGHT
    )
    found = collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, enumerate(texts)))
    )
    assert found == brute_force_duplicate_groups(dict(enumerate(texts)), 5) and 1 < sum(
        kept for *_, kept in found
    ) < len(texts)

    pairs = [pair for pairs in verified[1:] for pair in pairs]
    tiles = Counter(
        tile for tile, _ in {(pair.tile, end) for pair in pairs for end in pair[:2]}
    )
    assert (
        len(pairs) > 3000
        and tiles.total() < 2 * len(pairs) / 4
        and max(tiles.values()) <= 3 * 16
    )


def test_tiles_confirm_the_same_pairs_also_of_an_id_with_two_texts(spark):
    texts = [
        (1, words("a", 50)),
        (1, words("b", 50)),
        (2, words("a", 49)),
        (3, words("b", 49)),
        (4, words("a", 9)),
    ]
    texts = create_local_df(spark, texts, "doc_id bigint, text string")
    pairs = [(1, 2, 7), (3, 1, 7), (2, 3, 7), (4, 1, 8), (2, 4, 9)]
    pairs = create_local_df(spark, pairs, "doc_id bigint, other_id bigint, tile bigint")
    for verify in (confirm, confirm_in_tiles):
        assert sorted(
            map(sorted, collect_sorted_rows(verify(pairs, texts, Similarity())))
        ) == [[1, 2], [1, 3]]


def test_one_row_of_each_group_stays_with_its_columns(spark):
    text = words("w", 60)
    docs = make_documents_df(
        spark,
        [
            (3, text),
            (1, text + " more"),
            (1, text + " more"),
            (None, text),
            (4, None),
            (5, None),
        ],
    )
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and collect_sorted_rows(
        kept, "doc_id", "kept"
    ) == [(n, "other") for n in (None, 1, 4, 5)]


def test_no_documents(spark):
    assert collect_sorted_rows(find_near_duplicates(make_documents_df(spark, []))) == []


def test_components_of_a_graph_too_large_for_one_task(spark):
    ids = Random(0).sample(range(1000), 300)
    links = [
        *zip(ids[:99], ids[1:100]),
        *((ids[100], other) for other in ids[101:200]),
        *zip(ids[200::2], ids[201::2]),
    ]
    found = connected_components(
        create_local_df(spark, links, "one bigint, other bigint"), links_per_task=40
    )
    assert collect_sorted_rows(found) == sorted(
        pair
        for pair in find_connected_components(ids, links).items()
        if pair[0] != pair[1]
    )
