"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its n-grams. Identical windows have identical fingerprints, and adjacent
windows usually share one, so only a fraction of a document's hashes is joined with the benchmark without missing any
shared window. Each fingerprint match is expanded to the candidate windows that could have selected it, which are then
verified by exact comparison. Items shorter than a window are matched in one extra pass, anchored on their longest
word. Only DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickmill.functions.text import pushdown_barrier, lower_ascii
from clickmill.llm.corpus import DOCUMENT_KEY, with_document_key, unwrap_row
from clickmill.operators.joins import join_dimension
from clickmill.sources.storage import frees_scratch, materialize

# All non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. Any shared sequence of ``window_words`` words is found via n-grams of ``gram_words``."""

    window_words: int = 10
    gram_words: int = 5

    def __post_init__(self):
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError("a gram needs at least one word, and must fit a window")

    @property
    def grams_per_window(self) -> int:
        return self.window_words - self.gram_words + 1


def mark_leaks(
    docs: DataFrame, items: DataFrame, settings: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Annotate each ``(doc_id, text, ...)`` row with the spans that match benchmark items ``(item_id, text)``.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than a window
    is treated as a single window. The added columns, which overwrite any with the same names, are ``n_words``;
    ``leaks``, the merged spans of matched words as zero-based ``(start, stop)``; and ``item_ids``, the sorted ids of
    the matched items.

    A null text has no words, and an item without words matches nothing. An item with a null id still matches but is
    not listed, and a duplicate item is listed once. Each document row is evaluated on its own text, even if its id is
    null or duplicated. An empty benchmark matches nothing, and empty ``docs`` produce an empty result.
    """
    rows = with_document_key(docs)
    leaks_df = _find_leaks(rows, items, settings)
    marked_df = join_dimension(
        rows.withColumn("n_words", size(_words(col("text")))), leaks_df, DOCUMENT_KEY
    )
    return unwrap_row(
        marked_df,
        n_words=col("n_words").cast("bigint"),
        leaks=coalesce("leaks", array()),
        item_ids=coalesce("item_ids", array()),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return the rows in which ``mark_leaks`` finds no contamination, unchanged."""
    rows = with_document_key(docs)
    contaminated_keys = _find_leaks(rows, items, settings).select(DOCUMENT_KEY)
    return unwrap_row(
        join_dimension(rows, contaminated_keys, DOCUMENT_KEY, "left_anti")
    )


def _words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATOR_PATTERN), "")


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn("words", pushdown_barrier(_words(lower_ascii(col("text")))))


def _run(array_col: str, start: Column, length: int) -> list[Column]:
    return [get(array_col, start + offset) for offset in range(length)]


def _phrase(start: Column, length: Column | int) -> Column:
    return array_join(F.slice("words", start + 1, length), " ").alias("phrase")


def _with_window_minima(rows: DataFrame, settings: WinnowingConfig) -> DataFrame:
    """Filter to rows with at least one full window of ``words``; add n-gram ``hashes`` and per-window ``minima``."""

    def start_indices(width: int) -> Column:
        return sequence(lit(0), size("words") - width)

    def ngram_hash(start: Column) -> Column:
        return xxhash64(*_run("words", start, settings.gram_words))

    def min_hash(start: Column) -> Column:
        hashes = _run("hashes", start, settings.grams_per_window)
        return least(*hashes) if len(hashes) > 1 else hashes[0]

    rows = rows.filter(size("words") >= settings.window_words)
    rows = rows.withColumn(
        "hashes",
        pushdown_barrier(transform(start_indices(settings.gram_words), ngram_hash)),
    )
    return rows.withColumn(
        "minima",
        pushdown_barrier(transform(start_indices(settings.window_words), min_hash)),
    )


def _item_windows(items: DataFrame, settings: WinnowingConfig) -> DataFrame:
    """Return each item window with its ``fingerprint``. Short items use the hash of the word at index ``anchor``."""
    items = _with_words(items.select("item_id", "text").filter(col("text").isNotNull()))
    window_size = settings.window_words
    windows = transform(
        "minima",
        lambda min_hash, start: struct(
            min_hash.alias("fingerprint"), _phrase(start, window_size)
        ),
    )
    full_windows = _with_window_minima(items, settings).select(
        "item_id", lit(window_size).alias("length"), inline(windows)
    )

    word_lengths = transform("words", lambda word: F.length(word))
    anchor = (
        array_position(word_lengths, array_max(word_lengths)).cast("int") - 1
    ).alias("anchor")
    short_windows = items.filter(size("words").between(1, window_size - 1)).select(
        "item_id",
        size("words").alias("length"),
        xxhash64(get("words", anchor)).alias("fingerprint"),
        _phrase(lit(0), window_size),
        anchor,
    )
    return full_windows.unionByName(short_windows, allowMissingColumns=True).distinct()


def _fingerprints(rows: DataFrame, settings: WinnowingConfig) -> DataFrame:
    """Return one row per selected n-gram, with the ``start`` of the first window that selected it."""

    def fingerprint_if_new(min_hash: Column, start: Column) -> Column:
        # Ties go to the rightmost hash, so an n-gram stays selected for at most one window length.
        last_is_min = min_hash == get("hashes", start + settings.grams_per_window - 1)
        return when(
            last_is_min | ~min_hash.eqNullSafe(get("minima", start - 1)), min_hash
        )

    selected = posexplode(transform("minima", fingerprint_if_new)).alias(
        "start", "fingerprint"
    )
    return (
        _with_window_minima(_with_words(rows), settings)
        .select(*DOCUMENT_KEY, selected)
        .dropna(subset="fingerprint")
    )


def _candidate_windows(
    rows: DataFrame, windows: DataFrame, settings: WinnowingConfig
) -> DataFrame:
    """Return the ``start`` and ``length`` of each document span that may match an item window, based on fingerprints."""
    item_fingerprints = materialize(
        windows.filter(col("anchor").isNull())
        .select("length", "fingerprint")
        .distinct()
    )
    candidates = join_dimension(
        _fingerprints(rows, settings), item_fingerprints, ["fingerprint"], "inner"
    )
    candidates = candidates.withColumn(
        "start",
        explode(sequence("start", col("start") + settings.grams_per_window - 1)),
    )

    anchors = windows.select("length", "fingerprint", "anchor").dropna()
    if anchors.isEmpty():
        return candidates
    words = _with_words(rows).select(
        *DOCUMENT_KEY, posexplode("words").alias("start", "fingerprint")
    )
    words = words.withColumn("fingerprint", xxhash64("fingerprint"))
    anchor_matches = join_dimension(
        words, materialize(anchors.distinct()), ["fingerprint"], "inner"
    )
    anchor_matches = anchor_matches.withColumn(
        "start", col("start") - col("anchor")
    ).filter(col("start") >= 0)
    return candidates.unionByName(anchor_matches.drop("anchor"))


@frees_scratch
def _find_leaks(
    rows: DataFrame, items: DataFrame, settings: WinnowingConfig
) -> DataFrame:
    """Return ``leaks`` and ``item_ids`` for each contaminated document."""
    windows = materialize(_item_windows(items, settings))
    candidates = _candidate_windows(rows, windows, settings)
    candidate_docs = candidates.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "length")).alias("spots")
    )
    candidate_docs = _with_words(
        join_dimension(rows, materialize(candidate_docs), DOCUMENT_KEY, "inner")
    )

    def with_phrase(span: Column) -> Column:
        start, length = span["start"], span["length"]
        return struct(
            start.alias("start"), length.alias("length"), _phrase(start, length)
        )

    phrases = candidate_docs.select(
        *DOCUMENT_KEY, inline(transform("spots", with_phrase))
    )
    matches = join_dimension(
        phrases, windows.drop("fingerprint"), ["length", "phrase"], "inner"
    )
    doc_matches = matches.groupBy(*DOCUMENT_KEY).agg(
        flatten(collect_set(sequence("start", col("start") + col("length") - 1))).alias(
            "hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    doc_matches = doc_matches.withColumn(
        "hit", pushdown_barrier(sort_array(array_distinct("hit")))
    )
    span_starts = F.filter(
        "hit", lambda word_pos, i: ~get("hit", i - 1).eqNullSafe(word_pos - 1)
    )
    span_ends = F.filter(
        "hit", lambda word_pos, i: ~get("hit", i + 1).eqNullSafe(word_pos + 1)
    )
    leaks = zip_with(
        span_starts,
        span_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
    )
    return doc_matches.select(*DOCUMENT_KEY, leaks.alias("leaks"), "item_ids")
