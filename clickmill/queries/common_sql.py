"""DuckDB SQL fragments shared by the reference queries of several modules."""

WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
LABEL = "(coalesce(install_conversion, 0)::BIGINT + coalesce(event_conversion, 0) <> 0)::INT"
TARGET_DAYS = "SELECT DISTINCT ymd FROM market_clicks ORDER BY ymd DESC LIMIT 2"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE})"


def lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def normalize_text_sql(expr: str) -> str:
    return f"coalesce(nullif({lower_sql(expr)}, 'null'), '')"


def parse_int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,9}}') THEN TRY_CAST({expr} AS INT) END"


def is_number_sql(expr: str) -> str:
    return f"(regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND coalesce(isfinite(TRY_CAST({expr} AS DOUBLE)), false))"


def ratio_half_up_sql(dividend: str, divisor: str, decimals: int) -> str:
    """Return SQL that divides two non-negative integers and rounds half up using exact integer arithmetic."""
    scale = 10**decimals
    return f"((2 * {scale} * ({dividend})::HUGEINT + {divisor}) // (2 * {divisor}))::DOUBLE / {scale}"
