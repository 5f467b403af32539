"""DuckDB reference SQL for the ``profiles`` queries."""

from clickmill.queries.common_sql import LABEL, parse_int_sql, normalize_text_sql
from clickmill.queries.export_sql import PARSED_EXPORT
from clickmill.schemas import EXPORT_FIELDS


def _value_counts_sql(source_sql: str) -> str:
    return f"""
    SELECT field_name, field_value, count(*) AS row_cnt, sum(label)::BIGINT AS conv_cnt
    FROM (UNPIVOT ({source_sql}) ON COLUMNS(* EXCLUDE (label)) INTO NAME field_name VALUE field_value)
    GROUP BY ALL
    """


def _is_top_or_missing_sql(top_n: int) -> str:
    rank_expr = (
        "row_number() OVER (PARTITION BY field_name ORDER BY row_cnt DESC, field_value)"
    )
    return f"{rank_expr} <= {top_n} OR field_value IN ('', 'null')"


_EXPORT_COUNTS = _value_counts_sql(f"""
SELECT * EXCLUDE (line_no),
       (coalesce({parse_int_sql("install_conversion")}, 0) + coalesce({parse_int_sql("event_conversion")}, 0) <> 0)::INT
           AS label
FROM ({PARSED_EXPORT})
""")

_MARKET_COUNTS = _value_counts_sql(f"""
SELECT coalesce(COLUMNS(* EXCLUDE (line_no, ymd))::VARCHAR, '') AS '\\0', strftime(ymd, '%Y%m%d') AS ymd,
       {LABEL} AS label
FROM market_clicks
""")

EXPORT_PROFILE = (
    f"SELECT * FROM ({_EXPORT_COUNTS}) QUALIFY {_is_top_or_missing_sql(100)}"
)

EXPORT_DISTINCT_COUNTS = f"""
SELECT field_name, least(count(field_value), 1000) AS distinct_cnt
FROM (SELECT unnest({list(EXPORT_FIELDS)}) AS field_name) LEFT JOIN ({_EXPORT_COUNTS}) USING (field_name) GROUP BY ALL
"""

MARKET_PROFILE = f"""
SELECT *, least(count(*) OVER (PARTITION BY field_name), 100000) AS distinct_cnt
FROM ({_MARKET_COUNTS}) QUALIFY {_is_top_or_missing_sql(1000)}
"""

CATALOG_REPORT = f"""
WITH apps AS (SELECT coalesce(plat, 0) AS plat, category_id, {normalize_text_sql("category")} AS category FROM app_catalog)
SELECT 'platcategory' AS section, plat, category_id, category, count(*) AS app_cnt FROM apps GROUP BY ALL
UNION ALL SELECT 'category', NULL, category_id, category, count(*) FROM apps GROUP BY category_id, category
UNION ALL SELECT 'platform', plat, NULL, NULL, count(*) FROM apps GROUP BY plat
"""
