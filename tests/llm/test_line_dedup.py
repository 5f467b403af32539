"""Tests that line deduplication matches a reference implementation and that hash runs stay sorted, disjoint and leveled."""

import re
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from clickmill.llm.line_dedup import drop_repeated_lines, drop_seen_lines
from clickmill.llm.line_runs import LineHashStore
from tests.llm.support import make_documents_df, words
from tests.support import collect_sorted_rows

FOOTER = "all rights are reserved"
TWICE = "only two documents have this"
SHORT = "é" * 19


@pytest.mark.parametrize("batches", [1, 4])
def test_handles_edge_cases_regardless_of_batch_count(spark, batches):
    long_text = "\n".join(f"line number {i} of a very long text" for i in range(50_000))
    cases = [
        (None, f"no id\n{FOOTER}", "no id", 2, 1),
        (1, None, None, 1, 0),
        (2, "", "", 1, 0),
        (3, f" {FOOTER.upper()}\r\n{SHORT}\n{FOOTER}\n", f"{SHORT}\n", 4, 2),
        (4, f"{TWICE}\n{TWICE}\n{SHORT}\n{SHORT}é", f"{TWICE}\n{TWICE}\n{SHORT}", 4, 1),
        *[(5, f"{TWICE}\n{SHORT}é\n{SHORT}É", f"{TWICE}\n{SHORT}É", 3, 1)] * 2,
        (6, FOOTER, "", 1, 1),
        (6, "same id, other text", "same id, other text", 1, 0),
        (
            7,
            f"{FOOTER}\n{SHORT}\n{SHORT}é\n{FOOTER}",
            f"{FOOTER}\n{SHORT}\n{SHORT}é\n{FOOTER}",
            4,
            0,
        ),
        (8, long_text, "", 50_000, 50_000),
        (9, f"{long_text}\nend", "end", 50_001, 50_000),
        (10, long_text, long_text, 50_000, 0),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    deduped_df = drop_repeated_lines(docs_df, batches=batches)
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == [(case[0], *case[2:]) for case in cases]


def test_random_documents_match_reference_implementation(spark):
    rng, doc_ids_by_line = Random(0), defaultdict(set)
    line_pool = [
        f"{padding}{prefix} {n}"
        for padding in ("", " \t")
        for prefix in (TWICE, TWICE.upper(), "")
        for n in range(90)
    ]
    lines_by_doc = {
        doc_id: rng.choices(line_pool, k=rng.randint(1, 6))
        for doc_id in rng.sample(range(-99, 999), 120)
    }

    def normalize(line: str) -> str:
        return line.strip(" \t").lower()

    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    expected = {
        doc_id: [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    deduped_df = drop_repeated_lines(
        make_documents_df(
            spark, zip(lines_by_doc, map("\n".join, lines_by_doc.values()))
        )
    )
    assert expected != lines_by_doc and collect_sorted_rows(
        deduped_df, "doc_id", "text"
    ) == sorted(zip(expected, map("\n".join, expected.values())))


def test_empty_input(spark):
    assert collect_sorted_rows(drop_repeated_lines(make_documents_df(spark, []))) == []


def test_incremental_dedup_does_not_shuffle_stored_runs(spark, tmp_path, written_plans):
    def ingest_batch(doc_id: int) -> list[tuple]:
        batch_df = make_documents_df(
            spark, [(doc_id, f"{words('w', 9, doc_id)}\n{FOOTER}")]
        )
        return collect_sorted_rows(
            drop_seen_lines(
                batch_df, LineHashStore(spark, str(tmp_path), runs_per_level=2), 5
            ),
            "n_dropped",
        )

    assert [ingest_batch(doc_id) for doc_id in (0, 1, 2, 0)] == [
        [(0,)],
        [(1,)],
        [(1,)],
        [(0,)],
    ]
    levels = LineHashStore(spark, str(tmp_path)).levels
    assert list(map(len, levels)) == [0, 0, 1] and not spark.catalog.listTables()
    files = (tmp_path / "runs" / levels[2][0]).glob("part-*")
    buckets = [pq.read_table(path)["hash_high"].to_pylist() for path in files]
    assert sum(map(len, buckets)) == 4 and all(
        hashes == sorted(hashes) for hashes in buckets
    )

    anti_join_plans = [
        plan for plan in written_plans if re.search("SortMergeJoin.*LeftAnti", plan)
    ]
    assert len(anti_join_plans) == 3 and all(
        len(re.findall("Exchange", plan)) == 1 for plan in anti_join_plans
    )
    lookup_plans = [
        plan for plan in written_plans if re.search("SortMergeJoin.*Inner", plan)
    ]
    assert len(lookup_plans) == 4
    for plan in lookup_plans:
        assert (
            plan.count("Exchange")
            == plan.count("SortMergeJoin")
            == plan.count("Bucketed: true")
        )
    assert not any(re.search("Python|Arrow|Pandas", plan) for plan in written_plans)
