"""Queries that run each corpus operator with its standard settings on the tables in a folder.

Where an operator returns text or token IDs, the query reports digests instead, which are cheap to compare across runs.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.llm.batches import slice_by_bytes
from clickmill.llm.chat import ChatTemplate, format_conversations
from clickmill.llm.corpus import read_corpus_table
from clickmill.llm.decontamination import mark_leaks
from clickmill.llm.html_extraction import extract_main_text, layout_extractor
from clickmill.llm.language_id import fit_language_model, identify_languages
from clickmill.llm.line_dedup import drop_repeated_lines
from clickmill.llm.lm_scoring import score_documents
from clickmill.llm.minhash import Similarity
from clickmill.llm.near_duplicates import find_near_duplicates
from clickmill.llm.packing import PackingConfig, chunk_documents, pack
from clickmill.llm.token_files import read_documents, write_token_files
from clickmill.llm.tokenizing import SharedTokenizer, resolve_tokenizer_path
from clickmill.llm.toxicity import SeverityModel, fit_severity, score_toxicity
from clickmill.llm.vector_codes import encode_vectors, fit_codebooks
from clickmill.llm.vector_search import quantize, top_inner_products
from clickmill.operators.joins import lookup_join
from clickmill.sources.storage import materialize, create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"

_CONVERSATION_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near duplicates (80% Jaccard similarity on four-word shingles) and flag one document to keep in each."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), Similarity(shingle_words=4)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under language models trained on 90% of the corpus."""
    is_train = crc32(col("doc_id").cast("string")) % 10 != 0
    return score_documents(read_corpus_table(spark, folder, "documents"), is_train)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, and report line counts and a digest of the remaining text."""
    deduped_df = drop_repeated_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages_df = extract_main_text(
        read_corpus_table(spark, folder, "pages"), layout_extractor(spark)
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def packing_tokenizer(spark: SparkSession) -> SharedTokenizer:
    """Load the tokenizer used to pack training sequences."""
    return SharedTokenizer.load(spark, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences, and report each chunk's position and token ID checksum."""
    chunks_df = chunk_documents(
        read_corpus_table(spark, folder, "documents"),
        packing_tokenizer(spark),
        PackingConfig().capacity,
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, quantized in steps of 1/256."""
    embeddings_df = read_corpus_table(spark, folder, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(
        vectors_df, vectors_df.where(col("vec_id") % 50 == 0), k=5
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read them back and report each document's offset and checksum."""
    tokenizer = SharedTokenizer.load(
        spark, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    output_dir = create_scratch_folder(spark)
    write_token_files(
        read_corpus_table(spark, folder, "documents"), tokenizer, output_dir
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap a benchmark item's 10-grams, and which items they match."""
    marked_df = mark_leaks(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    n_leaked_words = aggregate(
        "leaks",
        lit(0).cast("bigint"),
        lambda acc, leak: acc + leak["stop"] - leak["start"],
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked_df.select(
        "doc_id",
        "n_words",
        n_leaked_words.alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("leaks") > 0).alias("contaminated"),
    )


def toxicity_model(docs_df: DataFrame, folder: str) -> SeverityModel:
    """Fit a severity model on the documents, using the ``toxic`` column of the labels table as the target grade."""
    labels_df = read_corpus_table(docs_df.sparkSession, folder, "labels")
    return fit_severity(
        docs_df, labels_df.select("doc_id", col("toxic").alias("grade"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected toxicity severity and whether it is flagged as toxic."""
    docs_df = read_corpus_table(spark, folder, "documents")
    return score_toxicity(docs_df, toxicity_model(docs_df, folder)).select(
        "doc_id", "severity", "toxic"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and count its spans, using a model trained on two thirds of the corpus."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    docs_df = read_corpus_table(spark, folder, "documents").select(
        "doc_id", is_held_out, "text", "lang"
    )
    predictions_df = identify_languages(
        docs_df.drop("lang"), fit_language_model(docs_df.where(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode embeddings, quantized in steps of 1/4096, as 8-byte codes, with squared error per vector and label."""
    embeddings_df = read_corpus_table(spark, folder, "embeddings")
    vectors_df = materialize(
        embeddings_df.select(
            "vec_id", "label", quantize(col("embedding"), 4096).alias("vector")
        )
    )
    codebooks = fit_codebooks(vectors_df)
    codes_df = materialize(encode_vectors(vectors_df, codebooks).drop("vector"))
    label_errors_df = materialize(
        codes_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    hex_code = lower(F.hex("code")).alias("code")
    digest = lit(codebooks.sha256).alias("codebooks_sha256")
    joined_df = lookup_join(codes_df, label_errors_df, ["label"], match_nulls=True)
    return joined_df.select("vec_id", hex_code, "error", "label_error", digest)


def conversation_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1024
) -> DataFrame:
    """Format the conversations, parse them back, and report digests of the turns and the text under the loss mask.

    Each digest covers a whole conversation, so the parts of a very long one are streamed through the hash in order.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CONVERSATION_DIGEST_SCHEMA))

    def digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        for part in parts:
            text, parsed_turns = part["text"], template.parse(part["text"])
            loss_text = "".join(
                template.unescape(text[span["start"] : span["stop"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(
                    f"{role}\n{content}\n" for role, content in parsed_turns
                ).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(parsed_turns)
            loss_chars = loss_chars + len(loss_text)
            n_chars = n_chars + len(text)
        return dict(
            zip(
                schema.names,
                (
                    conv_id,
                    n_turns,
                    turns_hash.hexdigest(),
                    loss_chars,
                    loss_hash.hexdigest(),
                    n_chars,
                ),
            )
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in slice_by_bytes(batches, "text")
            for part in batch.to_pylist()
        )
        for rows in batched(
            (
                digest_conversation(*conversation)
                for conversation in groupby(parts, itemgetter("conv_id"))
            ),
            4096,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    formatted_df = format_conversations(turns_df, template, max_turns)
    multipart_df = (
        formatted_df.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted_df.where("is_whole")
        .union(multipart_df)
        .mapInArrow(digest_partition, _CONVERSATION_DIGEST_SCHEMA)
    )
