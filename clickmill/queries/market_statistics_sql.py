"""DuckDB reference SQL for the ``market_statistics`` queries."""

from clickmill.queries.common_sql import LABEL, TARGET_DAYS, ratio_half_up_sql
from clickmill.schemas import SEGMENTS, STATISTICS

_SEGMENT_ROWS = f"""
SELECT unnest({list(SEGMENTS)}) AS seg, unnest([{", ".join(SEGMENTS)}]) AS seg_value, ymd, {LABEL} AS label
FROM market_clicks
"""

DAILY_COUNTS = f"""
SELECT seg, seg_value, ymd, count(*) AS req, sum(label)::BIGINT AS conv FROM ({_SEGMENT_ROWS}) GROUP BY ALL
"""


def trailing_stats_sql(target_days_sql: str) -> str:
    """Build the trailing statistics query for the given days.

    Weights are scaled by 10,000 to integers, which represents them exactly.
    """
    return f"""
    SELECT seg, seg_value, ymd, count(*) AS req, sum(label)::BIGINT AS conv,
           {ratio_half_up_sql("sum(label)", "count(*)", 6)} AS conv_r,
           sum(weight) / 1e4 AS req_f, sum(weight * label) / 1e4 AS conv_f,
           {ratio_half_up_sql("sum(weight * label)", "sum(weight)", 6)} AS conv_r_f, min(age) AS gap_days
    FROM (
        SELECT seg, seg_value, t.ymd, label, t.ymd - r.ymd AS age,
               round(1e4 * (0.4 + pow(0.6, t.ymd - r.ymd - 1)))::BIGINT AS weight
        FROM ({_SEGMENT_ROWS}) r JOIN ({target_days_sql}) t ON r.ymd BETWEEN t.ymd - 5 AND t.ymd - 1
    ) GROUP BY ALL
    """


TRAILING_STATS = trailing_stats_sql(TARGET_DAYS)
BACKFILLED_STATS = f"SELECT * EXCLUDE (gap_days) FROM ({trailing_stats_sql('SELECT DISTINCT ymd FROM market_clicks')})"


def _bucket_sql(expr: str) -> str:
    thresholds = [
        multiplier * 10**exponent for exponent in range(15) for multiplier in (5, 10)
    ]
    return f"len([threshold FOR threshold IN {thresholds} IF threshold <= {expr}])"


SEGMENT_MAXIMA = f"""
WITH used AS (
    SELECT seg, unnest({list(STATISTICS)}) AS stat, unnest([{", ".join(STATISTICS)}]::DOUBLE[]) AS amount
    FROM ({TRAILING_STATS}) SEMI JOIN ({_SEGMENT_ROWS}) USING (seg, seg_value, ymd)
), wanted AS (SELECT seg, unnest({list(STATISTICS)}) AS stat FROM (SELECT unnest({list(SEGMENTS)}) AS seg))
SELECT *, CASE WHEN max_value > 1 THEN 1 + {_bucket_sql("max_value")} END AS width
FROM (
    SELECT seg, stat, coalesce(max(amount), 0) AS max_value
    FROM wanted LEFT JOIN used USING (seg, stat) GROUP BY ALL
)
"""

MAGNITUDE_BUCKETS = f"""
SELECT * EXCLUDE (widest), [(place = req_bucket)::INT FOR place IN range(widest + 1)] AS req_one_hot
FROM (
    SELECT *, max(req_bucket) OVER (PARTITION BY seg) AS widest
    FROM (
        SELECT seg, seg_value, ymd, {_bucket_sql("req")} AS req_bucket, {_bucket_sql("conv")} AS conv_bucket,
               {_bucket_sql("req_f")} AS req_f_bucket, {_bucket_sql("conv_f")} AS conv_f_bucket
        FROM ({TRAILING_STATS})
    )
)
"""

DEVICE_DAILY_ACTIVITY = f"""
SELECT ymd, device_id, bundles, bundle_clicks, coalesce(converted_apps, []) AS converted_apps
FROM (
    SELECT ymd, device_id, list(media_bundle ORDER BY media_bundle) AS bundles,
           list(clicks ORDER BY media_bundle) AS bundle_clicks
    FROM (SELECT ymd, device_id, media_bundle, count(*) AS clicks FROM market_clicks GROUP BY ALL) GROUP BY ALL
) LEFT JOIN (
    SELECT ymd, device_id, list_sort(list(DISTINCT app_id)) AS converted_apps
    FROM market_clicks WHERE {LABEL} = 1 GROUP BY ALL
) USING (ymd, device_id)
"""

_CLICKS_WITH_AGE = f"""
SELECT t.ymd, device_id, media_bundle, app_id, t.ymd - c.ymd AS age, {LABEL} AS label
FROM market_clicks c JOIN ({TARGET_DAYS}) t ON c.ymd BETWEEN t.ymd - 5 AND t.ymd
"""

DEVICE_LOG = f"""
SELECT ymd, device_id, coalesce(min(nullif(age, 0)), 7) AS did_last, count(DISTINCT nullif(age, 0)) AS did_cnt,
       coalesce(list_sort(list(DISTINCT app_id) FILTER (age > 0 AND label = 1)), []) AS converted_apps
FROM ({_CLICKS_WITH_AGE}) GROUP BY ALL
"""

BUNDLE_SCORES = f"""
SELECT ymd, device_id, media_bundle,
       round(sum(pow(0.4, latest - 1) * if(age = oldest, 1, 0.4) * pow(0.6, age - latest)), 5) AS score
FROM (
    SELECT *, min(age) OVER (PARTITION BY ymd, device_id) AS latest,
           max(age) OVER (PARTITION BY ymd, device_id, media_bundle) AS oldest
    FROM ({_CLICKS_WITH_AGE}) WHERE age > 0
) GROUP BY ALL
"""

DEVICE_DICTIONARY = """
SELECT device_id, row_number() OVER (ORDER BY line_no) - 1 AS device_idx, app_platform, brand, model, os_version
FROM market_clicks WHERE line_no IN (SELECT min(line_no) FROM market_clicks GROUP BY device_id)
"""

CONNECTION_TYPES = """
SELECT row_number() OVER (ORDER BY min(line_no)) - 1 AS idx, con_type, min(line_no) AS first_line_no
FROM market_clicks GROUP BY con_type
"""

OFFER_COUNTS = """
SELECT app_id, advertiser_network_id, advertiser_id, count(*) AS click_cnt FROM market_clicks GROUP BY ALL
"""

STAGE_TOTALS = f"""
SELECT count(*) AS request_cnt, count(*) FILTER ({LABEL} = 1) AS convert_cnt, count(DISTINCT ymd) AS day_cnt,
       max(ymd) FILTER (ymd < (SELECT max(ymd) FROM market_clicks)) AS train_day, max(ymd) AS test_day,
       (SELECT count(*) FROM ({TRAILING_STATS})) AS stat_cnt,
       (SELECT count(*) FROM ({DEVICE_LOG})) AS log_cnt,
       (SELECT count(*) FROM ({BUNDLE_SCORES})) AS score_cnt,
       (SELECT count(*) FROM ({DEVICE_DICTIONARY})) AS device_cnt,
       (SELECT count(*) FROM ({OFFER_COUNTS})) AS offer_cnt,
       (SELECT count(*) FROM ({CONNECTION_TYPES})) AS con_type_cnt
FROM market_clicks
"""
