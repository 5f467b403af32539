"""DuckDB reference SQL for the ``matrix`` queries."""

from clickmill.queries.common_sql import is_number_sql, trim_sql

DENSE_MATRIX = f"""
SELECT line_no, [coalesce(TRY_CAST(cell AS DOUBLE), 0) FOR cell IN fields[2:25]] AS features,
       (fields[26] = '1')::INT AS label, [fields[26] = '0', fields[26] = '1']::INT[] AS label_one_hot
FROM (SELECT line_no, string_split({trim_sql("line")}, ',') AS fields FROM matrix_lines)
WHERE len(fields) = 26 AND fields[26] IN ('0', '1')
  AND len([cell FOR cell IN fields[2:25] IF cell = '' OR {is_number_sql("cell")}]) = 24
"""

_CELLS = f"SELECT line_no, label, unnest(range(24)) AS feature_idx, unnest(features) AS x FROM ({DENSE_MATRIX})"

COLUMN_STATS = f"""
SELECT feature_idx, count(*) AS row_cnt, min(x) + favg(above) AS mean_value, stddev_pop(above) AS std_value
FROM (SELECT *, x - min(x) OVER (PARTITION BY feature_idx) AS above FROM ({_CELLS})) GROUP BY ALL
"""

STANDARDIZED_MATRIX = f"""
SELECT line_no, label, list(if(std_value = 0, 0, (x - mean_value) / std_value) ORDER BY feature_idx) AS z
FROM ({_CELLS}) JOIN ({COLUMN_STATS}) USING (feature_idx) GROUP BY ALL
"""
