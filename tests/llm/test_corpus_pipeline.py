"""Tests that each stage's filtering is applied, clean documents are retained and an interrupted run resumes."""

import pytest

import corpus_pipeline
from clickmill.llm.corpus import TABLES
from clickmill.sources.tables import create_local_df
from tests.llm.support import unpack_sequences, add_conflicting_columns, words
from tests.support import collect_sorted_rows

FOOTER = "this line closes many of the documents"


def write_corpus(spark, corpus_dir, **tables) -> None:
    for name in ("documents", "labels", "benchmark"):
        add_conflicting_columns(
            create_local_df(spark, tables.get(name, []), TABLES[name])
        ).write.parquet(f"{corpus_dir}/{name}.parquet")


def test_drops_expected_documents_and_resumes_after_failure(
    spark, tmp_path, monkeypatch, library_ids
):
    # 'blarg' is a made-up placeholder for a toxic word.
    texts = {
        doc_id: words(f"d{doc_id}x", 40) + " blarg blarg" * (doc_id < 11)
        for doc_id in range(30)
    }
    texts |= {
        40: f"own\n{FOOTER}",
        41: FOOTER,
        42: FOOTER,
        50: words("n", 100),
        51: words("n", 99),
    }
    texts |= {
        60: words("q", 50),
        70: None,
        71: "",
        72: words("long", 5000),
        None: "no id",
    }
    # Near-duplicates; line deduplication leaves only the last one intact.
    texts |= {
        doc_id: f"{words('shared', 90)}\nending {doc_id}" for doc_id in (80, 81, 82)
    }
    write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, None, len(text or ""))
            for doc_id, text in [*texts.items(), (29, texts[29])]
        ],
        labels=[(doc_id, None, int(doc_id < 11)) for doc_id in range(1, 25)],
        benchmark=[(1, words("q", 40, 25))],
    )

    def failing_stage(*_):
        raise OSError("stopped")

    stages = corpus_pipeline.STAGES
    output = str(tmp_path / "output")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    sequences = corpus_pipeline.run(spark, str(tmp_path), output).collect()

    remaining_ids, schema = (
        set(texts),
        spark.read.parquet(f"{tmp_path}/documents.parquet").schema,
    )
    for stage_num, dropped_ids in enumerate(
        [set(range(11)), {41}, {51, 80, 81}, {60}], start=1
    ):
        stage_df, remaining_ids = (
            spark.read.parquet(f"{output}/{stage_num}_*/attempt_1"),
            remaining_ids - dropped_ids,
        )
        assert (
            stage_df.schema == schema
            and {doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")}
            == remaining_ids
        )
    assert collect_sorted_rows(
        stage_df.filter("doc_id IN (40, 42)"), "text", "n_chars"
    ) == [("own", 3), (FOOTER, len(FOOTER))]
    assert collect_sorted_rows(stage_df.filter("doc_id = 82"), "text") == [(texts[82],)]
    assert (
        sum(72 in row.doc_ids for row in sequences) > 1
        and max(row.n_tokens for row in sequences) == 4096
    )

    tokens_by_doc = {doc_id: [] for doc_id in remaining_ids}
    for doc_id, _, ids in sorted(
        unpack_sequences(sequences), key=lambda chunk: chunk[1]
    ):
        tokens_by_doc[doc_id] += ids
    assert tokens_by_doc == {
        doc_id: library_ids(text, 1)
        for doc_id, text in collect_sorted_rows(stage_df, "doc_id", "text")
    }


@pytest.mark.parametrize("stage", ["toxicity", "line_dedup", "near_dedup"])
def test_preserves_extra_columns_with_duplicate_names(spark, tmp_path, stage):
    write_corpus(spark, tmp_path)
    docs = create_local_df(
        spark, [(1, "a text")], "doc_id bigint, text string"
    ).selectExpr("*", "1 AS row", "'two' AS row")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
    assert result_df.columns == docs.columns and result_df.collect() == docs.collect()


def test_handles_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path)
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
