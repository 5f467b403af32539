"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory of the corpus tables. All but the
last preserve their input columns. See each stage's operator for how it handles null, empty and very long texts, null
and duplicate IDs, extra columns and empty tables.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from clickmill.llm.corpus import read_corpus_table, unwrap_row
from clickmill.llm.decontamination import drop_contaminated
from clickmill.llm.line_dedup import drop_repeated_lines
from clickmill.llm.near_duplicates import drop_near_duplicates
from clickmill.llm.packing import pack_sequences
from clickmill.llm.queries import packing_tokenizer, toxicity_model
from clickmill.llm.toxicity import drop_toxic
from clickmill.session import build_session
from clickmill.sources import storage


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a severity model on the labelled documents and drop every document it flags as toxic."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them in one, and drop documents left blank.

    ``n_chars`` is recomputed for documents that lose lines.
    """
    passthrough_struct = struct("*").withField("text", lit("")).alias("row")
    deduped_df = drop_repeated_lines(docs.select("doc_id", "text", passthrough_struct))
    has_dropped_lines = col("n_dropped") > 0
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = when(has_dropped_lines, length("text")).otherwise(
            col("row.n_chars")
        )
    return unwrap_row(
        deduped_df.filter(~has_dropped_lines | col("text").rlike(r"\S")),
        **column_updates,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the most complete one per cluster.

    Documents shortened by line deduplication are also compared on their original text, since the removed lines may
    be what they had in common.
    """
    return drop_near_duplicates(
        docs, uncut=read_corpus_table(spark, sf_dir, "documents")
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences of at most 4096 tokens, each with its token IDs and source documents."""
    return pack_sequences(docs, packing_tokenizer(spark))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to Parquet, and return the final output.

    Stage tables are written to ``output``, which defaults to a scratch directory. Rerunning with the same ``output``
    resumes after the last completed stage.
    """
    output = output or storage.create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_num, (name, stage) in enumerate(STAGES, start=1):
        manifest_path = f"{output}/{stage_num}_{name}.json"
        if not (manifest := storage.read_json_document(spark, manifest_path)):
            # An interrupted attempt may have left partial output, so each attempt writes to its own directory.
            table_dir = f"{stage_num}_{name}/attempt_{len(storage.list_names(spark, f'{output}/{stage_num}_{name}')) + 1}"
            with storage.scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(f"{output}/{table_dir}")
            manifest = {
                "table": table_dir,
                "rows": spark.read.parquet(f"{output}/{table_dir}").count(),
            }
            storage.write_document(spark, manifest_path, manifest)
        docs = spark.read.parquet(f"{output}/{manifest['table']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
