"""Encode enriched clicks as a label and the daily model's 30-element feature vector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sequence, transform

from clickmill.functions.encoders import is_positive, rank_score, min_max_scale
from clickmill.functions.vectors import to_libsvm_line
from clickmill.operators.enrichment import AppRanges
from clickmill.schemas import SEGMENTS

DECIMALS = 5

# Connection types with a dedicated one-hot slot, and the width of each hour bucket.
KNOWN_CONNECTIONS = (0, 2, 6)
HOURS_PER_SLOT = 2

_SLOT_START_HOURS = range(0, 24, HOURS_PER_SLOT)
_DEVICE_FLAGS = ("did_last", "did_cnt", "did_conv_app")
_RATE_COLUMNS = tuple(
    f"{segment}_conv_r_f" for segment in SEGMENTS if segment != "advertiser_network_id"
)
_ONE_HOT_NAMES = (
    *(f"con_type_{code}" for code in (*KNOWN_CONNECTIONS, "other")),
    *(f"h_{hour:02d}" for hour in _SLOT_START_HOURS),
)

SLOT_NAMES = (
    "app_plat",
    *_ONE_HOT_NAMES,
    *("app_rank", "app_rate", "app_price", "app_size"),
    *_DEVICE_FLAGS,
    *_RATE_COLUMNS,
)
WIDTH = len(SLOT_NAMES)

# MODEL_INPUTS are the fields encoded into the vector. INPUT_FIELDS adds the label and the fields used only for scaling.
MODEL_INPUTS = (
    *"app_plat con_type h app_rank app_rate app_price app_size".split(),
    *_DEVICE_FLAGS,
    *_RATE_COLUMNS,
)
INPUT_FIELDS = ("convert", *MODEL_INPUTS, "mb_rate", "mb_size")

# Scaled values are first rounded to this precision, so floating-point error cannot change how an exact half rounds.
_NOISE_DECIMALS = 12


def compute_scaling_ranges(df: DataFrame) -> AppRanges:
    """Compute the rating and size ranges of enriched rows, across both the advertised and the publisher app."""
    return AppRanges.measure(df, ["app_rate", "mb_rate"], ["app_size", "mb_size"])


def _build_slot_values(ranges: AppRanges) -> list[Column]:
    connection_type = col("con_type").try_cast("int")
    hour = col("h")
    return [
        is_positive(col("app_plat")),
        *(connection_type.eqNullSafe(code) for code in KNOWN_CONNECTIONS),
        connection_type.isNull() | ~connection_type.isin(*KNOWN_CONNECTIONS),
        *(
            (hour >= start) & (hour < start + HOURS_PER_SLOT)
            for start in _SLOT_START_HOURS
        ),
        F.round(rank_score(col("app_rank")), DECIMALS),
        F.round(
            F.round(min_max_scale(col("app_rate"), ranges.rate), _NOISE_DECIMALS),
            DECIMALS,
        ),
        is_positive(col("app_price")),
        F.round(
            F.round(min_max_scale(col("app_size"), ranges.size), _NOISE_DECIMALS),
            DECIMALS,
        ),
        *(is_positive(col(name)) for name in _DEVICE_FLAGS),
        *(F.round(name, DECIMALS) for name in _RATE_COLUMNS),
    ]


def encode(df: DataFrame, ranges: AppRanges, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, ``label`` and ``features`` in ``SLOT_NAMES`` order. Nulls are treated as 0."""
    inputs = df.select(*passthrough_cols, *INPUT_FIELDS).fillna(0, list(INPUT_FIELDS))
    features = array(*(value.cast("double") for value in _build_slot_values(ranges)))
    return inputs.select(
        *passthrough_cols,
        is_positive(col("convert")).alias("label"),
        features.alias("features"),
    )


def with_sparse_form(encoded: DataFrame, index_base: int = 0) -> DataFrame:
    """Add ``slots``, ``slot_values`` and the LIBSVM ``sparse_line``, whose indices start at ``index_base``.

    Zeros are omitted only for one-hot slots. Other zeros are real measurements, and tree learners that read
    sparse files would treat an omitted slot as a missing value.
    """
    features = col("features")
    first_one_hot, last_one_hot = (SLOT_NAMES.index(_ONE_HOT_NAMES[i]) for i in (0, -1))
    slots = F.filter(
        sequence(lit(0), lit(WIDTH - 1)),
        lambda slot: ~slot.between(first_one_hot, last_one_hot) | (features[slot] != 0),
    )
    return (
        encoded.withColumn("slots", slots)
        .withColumn("slot_values", transform("slots", lambda slot: features[slot]))
        .withColumn(
            "sparse_line",
            to_libsvm_line(col("label"), col("slots"), col("slot_values"), index_base),
        )
    )


def expand_slots_to_columns(encoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, the label and one column per feature slot."""
    slot_exprs = (f"features[{slot}] AS {name}" for slot, name in enumerate(SLOT_NAMES))
    return encoded.selectExpr(*passthrough_cols, "label", *slot_exprs)
