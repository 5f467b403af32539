"""DuckDB reference SQL for the ``model_files`` queries."""

from clickmill.queries.common_sql import is_number_sql, trim_sql


def _dated_lines_sql(suffix: str) -> str:
    return f"""
    SELECT *, if(ymd = max(ymd) OVER (), 'test', 'train') AS data_set
    FROM (
        SELECT *, try_strptime(regexp_extract(file_name, '[0-9]{{8}}'), '%Y%m%d')::DATE AS ymd
        FROM training_files WHERE ends_with(file_name, '{suffix}')
    ) WHERE ymd IS NOT NULL
    """


FEATURE_CELLS = f"""
SELECT line_id, ymd, data_set,
       [if({is_number_sql("cell")}, TRY_CAST(cell AS DOUBLE), (cell <> '')::DOUBLE) FOR cell IN fields] AS cells
FROM (
    SELECT *, [{trim_sql("field")} FOR field IN string_split(line, ',')] AS fields
    FROM ({_dated_lines_sql("_combine.csv")})
) WHERE line_in_file <> 1 AND len(fields) = 60
"""


def _round_sql(expr: str) -> str:
    return f"round(({expr})::DECIMAL(38, 12), 5)::DOUBLE"


def _min_max_scale_sql(position: int, paired_position: int) -> str:
    min_expr, max_expr = (
        f"{agg}(list_{agg}([cells[{position}], cells[{paired_position}]])) OVER ()"
        for agg in ("min", "max")
    )
    return _round_sql(
        f"coalesce(2 * (cells[{position}] - {min_expr}) / nullif({max_expr} - {min_expr}, 0) - 1, 0)"
    )


ENCODED_ROWS = f"""
SELECT line_id, ymd, data_set, (cells[1] > 0)::INT AS label, flatten([
    [cells[2] > 0, trunc(cells[3]) = 0, trunc(cells[3]) = 2, trunc(cells[3]) = 6,
     trunc(cells[3]) NOT IN (0, 2, 6)]::DOUBLE[],
    [(floor(cells[4] / 2) = slot)::DOUBLE FOR slot IN range(12)],
    [{_round_sql("(1 + exp(-2)) / (1 + exp((cells[5] - 100) / 50))")}, {_min_max_scale_sql(6, 11)},
     (cells[7] > 0)::DOUBLE, {_min_max_scale_sql(9, 14)}],
    [cells[15] > 0, cells[16] > 0, cells[17] > 0]::DOUBLE[],
    [{_round_sql("cells[place]")} FOR place IN [24, 30, 42, 48, 54, 60]]
]) AS features
FROM ({FEATURE_CELLS})
"""

SPARSE_FORMS = f"""
SELECT line_id, ymd, data_set, label, slots, [features[slot + 1] FOR slot IN slots] AS slot_values
FROM (
    SELECT *, [slot FOR slot IN range(30) IF slot NOT BETWEEN 1 AND 16 OR features[slot + 1] <> 0] AS slots
    FROM ({ENCODED_ROWS})
)
"""

SPARSE_ROWS = rf"""
SELECT line_id, ymd, data_set, tokens[1]::INT AS label,
       [coalesce(TRY_CAST(pairs[list_position(slots, slot)][2] AS DOUBLE), 0) FOR slot IN range(30)] AS features
FROM (
    SELECT *, [TRY_CAST(pair[1] AS BIGINT) FOR pair IN pairs] AS slots
    FROM (
        SELECT *, [string_split(token, ':') FOR token IN tokens[2:]] AS pairs
        FROM (
            SELECT *, regexp_split_to_array({trim_sql("line")}, '[ \t\n\v\f\r]+') AS tokens
            FROM ({_dated_lines_sql(".data")})
        )
    )
)
WHERE tokens[1] IN ('0', '1')
  AND len(pairs) = len([
      pair FOR pair IN pairs IF len(pair) = 2 AND regexp_full_match(pair[1], '[0-9]+') AND {is_number_sql("pair[2]")}
  ])
  AND slots = [slot FOR slot IN list_sort(list_distinct(slots)) IF slot <= 29]
"""
