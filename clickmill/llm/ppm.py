"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat, 1990).

An n-gram is a symbol and the ``order`` bytes before it, packed into one big-endian integer. It is a leaf of the
context trie, and masking off its oldest bytes gives its ancestors, so the leaves and their counts define the trie.
The trie is partitioned into subtrees below its second level. Each subtree's probabilities are computed within one
task, and only the top two levels, a 256 by 256 table, are broadcast.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from clickmill.llm.batches import flatten_text_bytes
from clickmill.llm.words import sliding_uint64

# Sentinel bytes that never occur in UTF-8: one pads the context before a text, the other is the end-of-text symbol.
BEFORE_TEXT, END_OF_TEXT = 0xFF, 0xFE
NUM_SYMBOLS = 255

# A packed n-gram must fit in a bigint without using the sign bit.
MAX_ORDER = 6

_BRANCH_DEPTH = 2


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and per end-of-text symbol, with A-Z lowercased, and each text's offset."""
    padded = pc.binary_join_element_wise(
        bytes([BEFORE_TEXT] * order), texts.cast("binary"), bytes([END_OF_TEXT]), b""
    )
    data, offsets = flatten_text_bytes(padded)
    windows = sliding_uint64(data.tobytes().lower())[: len(data) - order] >> 8 * (
        7 - order
    )
    return windows[data[order:] != BEFORE_TEXT].view(
        np.int64
    ), offsets - order * np.arange(len(offsets))


def ngram_log_probabilities(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Map distinct n-grams ``(key, trained)`` to ``(key, value)``, where ``value`` is the symbol's log10 probability.

    ``trained`` is the training count. It is 0 for n-grams that only need to be scored.
    """
    bigram = col("key").bitwiseAND(_low_bytes_mask(_BRANCH_DEPTH))
    bigram_counts = (
        ngrams_df.groupBy(bigram.alias("pair"))
        .agg(F.sum("trained").alias("trained"))
        .toArrow()
    )
    bigram_table = np.zeros((256, 256))
    bigram_table.flat[bigram_counts["pair"].to_numpy()] = bigram_counts[
        "trained"
    ].to_numpy()
    top_levels_bc = ngrams_df.sparkSession.sparkContext.broadcast(
        [
            (table, table.sum(axis=1), (table > 0).sum(axis=1))
            for table in (bigram_table.sum(axis=0, keepdims=True), bigram_table)
        ]
    )

    def score_subtree(subtree: pa.Table) -> pa.Table:
        keys = subtree["key"].to_numpy()
        counts = subtree["trained"].to_numpy()
        return pa.table(
            {
                "key": keys,
                "value": _log_probabilities(keys, counts, order, top_levels_bc.value),
            }
        )

    keyed_df = ngrams_df.select(
        "key",
        "trained",
        shiftright("key", 8).bitwiseAND(_low_bytes_mask(_BRANCH_DEPTH)).alias("by"),
    )
    return keyed_df.groupBy("by").applyInArrow(
        score_subtree, "key bigint, value double"
    )


def _log_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, order: int, top_levels: list
) -> np.ndarray:
    """Back off from each n-gram's longest context, applying escape probabilities until a context has the symbol."""
    probs = np.ones(len(ngrams))
    is_unresolved = np.ones(len(ngrams), bool)
    # Exclusion state from the context one byte longer: its ID, a mask selecting one n-gram per symbol seen in it,
    # and the number of those symbols.
    prev_context_ids = np.zeros(len(ngrams), int)
    is_excluded = np.zeros(len(ngrams), bool)
    num_excluded = 0
    for depth in range(order, -1, -1):
        nodes = ngrams & _low_bytes_mask(depth + 1)
        _, first_indices, node_ids = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        context_ids = np.unique(nodes >> 8, return_inverse=True)[1]
        if depth >= _BRANCH_DEPTH:
            count = np.bincount(node_ids, counts)[node_ids]
            total = np.bincount(context_ids, counts)[context_ids]
            is_representative = (first_indices[node_ids] == np.arange(len(ngrams))) & (
                count > 0
            )
            num_distinct = np.bincount(context_ids, is_representative)[context_ids]
        else:
            table, totals, distinct_counts = top_levels[depth]
            count = table[nodes >> 8, nodes & 255]
            total = totals[nodes >> 8]
            num_distinct = distinct_counts[nodes >> 8]
            is_representative = is_excluded

        if depth == 0 and order > 0:
            # A one-byte context spans many subtrees, so its symbols are only available from the broadcast table.
            total = (
                total
                - ((top_levels[1][0] > 0) @ top_levels[0][0][0])[ngrams >> 8 & 255]
            )
        else:
            total = (
                total
                - np.bincount(prev_context_ids, count * is_excluded)[prev_context_ids]
            )
        escape_count = num_distinct - num_excluded
        update_mask = is_unresolved & (escape_count > 0)
        probs[update_mask] *= (
            np.where(count > 0, count, escape_count)[update_mask]
            / (total + escape_count)[update_mask]
        )
        is_unresolved &= count == 0
        prev_context_ids = context_ids
        is_excluded = is_representative
        num_excluded = num_distinct
    probs[is_unresolved] /= (NUM_SYMBOLS - num_excluded)[is_unresolved]
    return np.log10(probs)
