"""DuckDB reference SQL for the ``export`` queries."""

from clickmill.queries.common_sql import parse_int_sql, lower_sql, trim_sql
from clickmill.schemas import EXPORT_FIELDS, INTEGER_FIELDS, MARKET_FIELDS

_NULL_AS_ZERO = "advertiser_network_id advertiser_id app_platform con_type install_conversion event_conversion"
_NULL_AS_EMPTY = "brand model app_id os_version media_bundle"

_SPLIT_LINES = f"SELECT line_no, string_split({lower_sql(trim_sql('line'))}, chr(1)) AS fields FROM export_lines"


def _export_field_sql(position: int, name: str) -> str:
    fill_value = (
        "0"
        if name in _NULL_AS_ZERO.split()
        else "" if name in _NULL_AS_EMPTY.split() else "null"
    )
    return (
        f"""coalesce(nullif(fields[{position}], 'null'), '{fill_value}') AS "{name}" """
    )


PARSED_EXPORT = f"""
SELECT line_no, {", ".join(_export_field_sql(position, name) for position, name in enumerate(EXPORT_FIELDS, start=1))}
FROM ({_SPLIT_LINES}) WHERE len(fields) = 29
"""

CLEANED_MARKET = f"""
SELECT line_no, {", ".join(f"replace({trim_sql(name)}, ',', '.') AS {name}" for name in MARKET_FIELDS)}
FROM (FROM ({PARSED_EXPORT}) WHERE country = 'sau')
"""

MARKET_DEVICES = (
    f"SELECT DISTINCT device_id FROM ({PARSED_EXPORT}) WHERE country = 'sau'"
)

LINE_AUDIT = f"""
SELECT CASE WHEN len(fields) <> 29 THEN 'malformed' WHEN fields[3] = 'sau' THEN 'kept'
            ELSE 'other_country' END AS outcome,
       len(fields) AS field_cnt, count(*) AS line_cnt, min(line_no) AS first_line_no
FROM ({_SPLIT_LINES}) GROUP BY ALL
"""

SHARD_ASSIGNMENTS = """
SELECT line_no, place // 10240 AS shard, place % 10240 + 1 AS line_in_shard
FROM (SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS place FROM export_lines)
"""


def _cast_field_sql(position: int, name: str) -> str:
    expr = f"fields[{position}]"
    if name == "ymd":
        expr = f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') THEN try_strptime({expr}, '%Y%m%d')::DATE END"
    return f"{parse_int_sql(expr) if name in INTEGER_FIELDS else expr} AS {name}"


MARKET_FILE_ROWS = f"""
SELECT line_no, {", ".join(_cast_field_sql(position, name) for position, name in enumerate(MARKET_FIELDS, start=1))}
FROM (
    SELECT row_number() OVER (ORDER BY line_no) AS line_no, [{", ".join(MARKET_FIELDS)}] AS fields
    FROM ({CLEANED_MARKET})
)
WHERE ymd IS NOT NULL
"""
