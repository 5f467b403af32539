"""DuckDB reference SQL for the ``enrichment`` queries."""

from clickmill.queries.common_sql import (
    LABEL,
    TARGET_DAYS,
    parse_int_sql,
    lower_sql,
    ratio_half_up_sql,
    normalize_text_sql,
    trim_sql,
)
from clickmill.queries.market_statistics_sql import TRAILING_STATS
from clickmill.schemas import SEGMENTS, STATISTICS

_CATALOG = f"""
SELECT row_no, coalesce(plat, 0) AS plat, {normalize_text_sql("app_id")} AS app_id, {normalize_text_sql("category")} AS category,
       coalesce(rating_value, 0) AS rate, coalesce(price, 0) AS price,
       {ratio_half_up_sql("coalesce(file_size, 0)", "1048576", 2)} AS size_mb
FROM app_catalog
"""

APP_LOOKUP = f"""
SELECT plat, app_id, category_idx, rate, price, size_mb
FROM ({_CATALOG}) JOIN (
    SELECT category, row_number() OVER (ORDER BY min(row_no)) - 1 AS category_idx
    FROM ({_CATALOG}) GROUP BY category
) USING (category)
QUALIFY row_no = max(row_no) OVER (PARTITION BY plat, app_id)
"""

RANK_LOOKUP = f"""
SELECT {normalize_text_sql("country")} AS country, {normalize_text_sql("app_id")} AS app_id,
       arg_max(coalesce(app_rank, 0), row_no) AS app_rank
FROM app_ranks GROUP BY 1, 2
"""

_TARGET_CLICKS = (
    f"SELECT *, {LABEL} AS label FROM market_clicks WHERE ymd IN ({TARGET_DAYS})"
)

_APP_REFERENCES = f"""
SELECT country, app_platform AS plat, unnest([app_id, media_bundle]) AS app_id FROM ({_TARGET_CLICKS})
"""

MISSING_APPS = f"""
SELECT 'rank' AS kind, app_id FROM ({_APP_REFERENCES}) ANTI JOIN ({RANK_LOOKUP}) USING (country, app_id)
UNION SELECT 'attributes', app_id FROM ({_APP_REFERENCES}) ANTI JOIN ({APP_LOOKUP}) USING (plat, app_id)
"""

SCALING_RANGES = f"""
WITH found AS (FROM ({_APP_REFERENCES}) JOIN ({APP_LOOKUP}) USING (plat, app_id))
SELECT *, (min_value + max_value) / 2 AS mid_value
FROM (
    SELECT 'app_rate' AS feature, coalesce(min(rate), 0) AS min_value, coalesce(max(rate), 0) AS max_value
    FROM found
    UNION ALL SELECT 'app_size', coalesce(min(size_mb), 0), coalesce(max(size_mb), 0) FROM found
)
"""


def _app_attributes_sql(source_sql: str) -> str:
    def lookup_sql(prefix: str, join_key: str) -> str:
        return f"""
        SELECT c.line_no, coalesce(r.app_rank, 500) AS {prefix}_rank,
               coalesce(a.rate, (SELECT mid_value FROM ranges WHERE feature = 'app_rate')) AS {prefix}_rate,
               coalesce(a.price, 0) AS {prefix}_price,
               coalesce(a.category_idx, (SELECT count(DISTINCT category) FROM ({_CATALOG}))) AS {prefix}_bundle,
               coalesce(a.size_mb, (SELECT mid_value FROM ranges WHERE feature = 'app_size')) AS {prefix}_size
        FROM ({source_sql}) c
        LEFT JOIN ({RANK_LOOKUP}) r ON r.country = c.country AND r.app_id = c.{join_key}
        LEFT JOIN ({APP_LOOKUP}) a ON a.plat = c.app_platform AND a.app_id = c.{join_key}
        """

    return f"""
    WITH ranges AS ({SCALING_RANGES})
    SELECT * FROM ({lookup_sql("app", "app_id")}) JOIN ({lookup_sql("mb", "media_bundle")}) USING (line_no)
    """


def _device_features_sql(source_sql: str) -> str:
    return f"""
    WITH apps AS ({APP_LOOKUP}),
    history AS (SELECT DISTINCT device_id, ymd, CASE WHEN {LABEL} = 1 THEN app_id END AS app_id FROM market_clicks)
    SELECT c.line_no, coalesce(min(c.ymd - p.ymd), 7) AS did_last, count(DISTINCT p.ymd) AS did_cnt,
           coalesce(bool_or(p.app_id = c.app_id), false)::INT AS did_conv_app,
           coalesce(bool_or(own.category_idx = past.category_idx), false)::INT AS did_conv_bundle
    FROM ({source_sql}) c
    LEFT JOIN history p ON p.device_id = c.device_id AND p.ymd BETWEEN c.ymd - 5 AND c.ymd - 1
    LEFT JOIN apps own ON own.plat = c.app_platform AND own.app_id = c.app_id
    LEFT JOIN apps past ON past.plat = c.app_platform AND past.app_id = p.app_id
    GROUP BY c.line_no
    """


def _enrichment_sql(source_sql: str) -> str:
    stat_columns = ", ".join(
        f"coalesce(of_{segment}.{stat}, 0) AS {segment}_{stat}"
        for segment in SEGMENTS
        for stat in STATISTICS
    )
    stat_joins = " ".join(
        f"LEFT JOIN stats of_{segment} ON of_{segment}.seg = '{segment}' "
        f"AND of_{segment}.seg_value = c.{segment} AND of_{segment}.ymd = c.ymd"
        for segment in SEGMENTS
    )
    return f"""
    WITH stats AS MATERIALIZED ({TRAILING_STATS})
    SELECT c.line_no, c.ymd, c.label AS "convert", c.app_platform AS app_plat, c.con_type, c.h,
           a.* EXCLUDE (line_no), d.* EXCLUDE (line_no), {stat_columns}
    FROM ({source_sql}) c
    JOIN ({_app_attributes_sql(source_sql)}) a ON a.line_no = c.line_no
    JOIN ({_device_features_sql(source_sql)}) d ON d.line_no = c.line_no
    {stat_joins}
    """


_CANDIDATES = f"""
SELECT line_no, f[1] AS country, f[2] AS brand, f[3] AS model, f[4] AS advertiser_network_id,
       f[5] AS advertiser_id, {parse_int_sql("f[6]")} AS app_platform, f[7] AS app_id, f[8] AS device_id,
       f[9] AS os_version, f[10] AS media_bundle, {parse_int_sql("f[11]")} AS con_type, t.ymd,
       {parse_int_sql("f[13]")} AS h, 0 AS label
FROM (SELECT line_no, string_split({lower_sql(trim_sql("line"))}, ',') AS f FROM candidate_lines)
JOIN ({TARGET_DAYS}) t ON f[12] = strftime(t.ymd, '%Y%m%d')
WHERE len(f) = 13
"""

APP_ATTRIBUTES = _app_attributes_sql(_TARGET_CLICKS)
DEVICE_FEATURES = _device_features_sql(_TARGET_CLICKS)
ENRICHED_CLICKS = _enrichment_sql(_TARGET_CLICKS)
ENRICHED_CANDIDATES = _enrichment_sql(_CANDIDATES)

SCORING_CANDIDATES = f"""
WITH test_day AS (SELECT max(ymd) FROM market_clicks),
history AS (FROM market_clicks WHERE country = 'sau' AND ymd < (FROM test_day))
SELECT i.country, d.brand, d.model, i.advertiser_network_id, i.advertiser_id, d.app_platform, i.app_id,
       i.device_id, d.os_version, i.media_bundle, n.con_type, (FROM test_day) AS ymd, i.h
FROM (
    FROM history WHERE app_id <> '' AND device_id NOT IN ('', 'null', '00000000-0000-0000-0000-000000000000')
    QUALIFY row_number() OVER (
        PARTITION BY device_id, app_id, advertiser_network_id, advertiser_id ORDER BY ymd DESC, line_no DESC
    ) = 1 AND max({LABEL}) OVER (PARTITION BY device_id, app_id) = 0
) i
JOIN (FROM history QUALIFY line_no = min(line_no) OVER (PARTITION BY device_id)) d ON d.device_id = i.device_id
LEFT JOIN (SELECT DISTINCT device_id, con_type FROM history WHERE con_type IS NOT NULL) n
       ON n.device_id = i.device_id
"""
