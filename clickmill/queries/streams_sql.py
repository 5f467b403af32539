"""DuckDB SQL equivalents of the final ``streams`` outputs. See ``export_sql`` for the cleaning stream."""

from clickmill.queries import warehouse_sql
from clickmill.queries.common_sql import LABEL
from clickmill.queries.enrichment_sql import ENRICHED_CANDIDATES
from clickmill.queries.market_statistics_sql import (
    DEVICE_DICTIONARY,
    trailing_stats_sql,
)

ATTRIBUTED_CLICKS = f"""
SELECT c.click_id, c.ymd, c.h, c.device_id, c.app_id, c.media_bundle, b.ymd AS callback_ymd, b.revenue,
       b.install_conversion, b.event_conversion
FROM ({warehouse_sql.TRACKED_CLICKS}) c
LEFT JOIN ({warehouse_sql.TRACKED_CALLBACKS}) b ON b.click_id = c.click_id AND b.ymd BETWEEN c.ymd AND c.ymd + 15
"""

_LATEST_DAY = "(SELECT max(ymd) FROM device_bundle_counts)"

_STATES = warehouse_sql.daily_states_sql(
    _LATEST_DAY,
    first_day="(SELECT min(ymd) - 1 FROM device_bundle_counts)",
    state="SELECT device_id, media_bundle, cnt::DOUBLE, ymd FROM device_bundle_counts WHERE false",
    counts="(FROM device_bundle_counts WHERE device_id IS NOT NULL AND media_bundle IS NOT NULL)",
)

LATEST_STATE = f"SELECT * FROM ({_STATES}) WHERE ymd = {_LATEST_DAY}"

STATE_CHANGES = f"""
WITH states AS MATERIALIZED ({_STATES}),
     days_after AS (SELECT device_id, media_bundle, ymd + 1 AS ymd, cnt AS previous FROM states),
     counted AS (SELECT device_id, media_bundle, ymd, sum(cnt) AS today FROM device_bundle_counts GROUP BY ALL)
SELECT device_id, media_bundle, ymd,
       CASE WHEN previous IS NULL THEN 'insert' WHEN cnt IS NULL THEN 'expire' WHEN today <> 0 THEN 'update' END
           AS change_kind,
       cnt
FROM states FULL JOIN days_after USING (device_id, media_bundle, ymd)
LEFT JOIN counted USING (device_id, media_bundle, ymd)
WHERE change_kind IS NOT NULL AND ymd <= {_LATEST_DAY}
"""

_TARGET_DAYS = "SELECT DISTINCT ymd + unnest([1, 2, 3, 4, 5]) AS ymd FROM market_clicks"

TRAILING_STATS = (
    f"SELECT * EXCLUDE (gap_days) FROM ({trailing_stats_sql(_TARGET_DAYS)})"
)

DEVICE_TABLE = f"""
SELECT * EXCLUDE (device_idx)
FROM ({DEVICE_DICTIONARY}) JOIN (
    SELECT device_id, min(ymd) AS first_day, max(ymd) AS latest_day, count(*) AS click_cnt,
           count(*) FILTER ({LABEL} = 1) AS convert_cnt
    FROM market_clicks GROUP BY ALL
) USING (device_id)
"""

CANDIDATE_FEATURES = f"""
SELECT line_no, ymd, app_plat, con_type, h, app_rank, app_rate, app_price, app_size, did_last, did_cnt,
       did_conv_app, brand_conv_r_f, model_conv_r_f, advertiser_id_conv_r_f, app_id_conv_r_f,
       os_version_conv_r_f, media_bundle_conv_r_f
FROM ({ENRICHED_CANDIDATES})
"""
