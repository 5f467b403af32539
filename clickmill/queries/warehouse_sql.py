"""DuckDB SQL equivalents of the ``warehouse`` queries."""

TRACKED_CLICKS = "SELECT * FROM click_log WHERE click_source IN (2, 5)"
TRACKED_CALLBACKS = "SELECT * FROM callback_log WHERE click_source IN (2, 5)"
RUN_DAY = "(SELECT max(ymd) FROM click_log)"

ATTRIBUTED_CLICKS = f"""
SELECT c.* EXCLUDE (ua, referer, ymd, h), b.revenue, b.install_conversion, b.event_conversion, c.ymd, c.h
FROM ({TRACKED_CLICKS}) c
LEFT JOIN ({TRACKED_CALLBACKS}) b ON b.click_id = c.click_id AND b.ymd BETWEEN c.ymd AND c.ymd + 15
WHERE c.ymd >= {RUN_DAY} - 15
"""

ATTRIBUTED_ENTRIES = f"""
SELECT unnest(['media_bundle', 'model', 'app_id']) AS kind, unnest([media_bundle, model, app_id]) AS entry,
       ymd, coalesce(install_conversion::BIGINT + event_conversion > 0, false) AS converts
FROM ({ATTRIBUTED_CLICKS})
"""

CONVERSION_COUNTS = f"""
SELECT kind, entry, count(*) AS click_cnt, count(*) FILTER (converts) AS convert_cnt
FROM ({ATTRIBUTED_ENTRIES}) GROUP BY ALL
"""


def _nightly_counts_sql(run_day: str) -> str:
    return f"""
    SELECT c.ymd, count(*) AS row_cnt,
           count(*) FILTER (b.install_conversion::BIGINT + b.event_conversion > 0) AS convert_cnt
    FROM ({TRACKED_CLICKS}) c
    LEFT JOIN ({TRACKED_CALLBACKS} AND ymd <= {run_day}) b
           ON b.click_id = c.click_id AND b.ymd BETWEEN c.ymd AND c.ymd + 15
    WHERE c.ymd BETWEEN {run_day} - 15 AND {run_day} GROUP BY ALL
    """


NIGHTLY_MERGE_COMPARISON = f"""
SELECT ymd, coalesce(one.row_cnt, 0) AS rows_before, coalesce(two.row_cnt, one.row_cnt) AS rows_after,
       coalesce(one.convert_cnt, 0) AS converted_before,
       coalesce(two.convert_cnt, one.convert_cnt) AS converted_after
FROM ({_nightly_counts_sql(f"({RUN_DAY} - 1)")}) one FULL JOIN ({_nightly_counts_sql(RUN_DAY)}) two USING (ymd)
"""

ATTRIBUTION_PER_CLICK = f"""
SELECT click_id, ymd, callback_cnt, (delay_days IS NOT NULL)::INT AS converted, delay_days, revenue
FROM (
    SELECT c.click_id, c.ymd, count(b.click_id) AS callback_cnt,
           min(b.ymd - c.ymd) FILTER (b.install_conversion::BIGINT + b.event_conversion > 0) AS delay_days,
           round(coalesce(sum(b.revenue), 0), 6) AS revenue
    FROM (SELECT click_id, min(ymd) AS ymd FROM ({TRACKED_CLICKS}) WHERE click_id IS NOT NULL GROUP BY ALL) c
    LEFT JOIN (SELECT DISTINCT * FROM ({TRACKED_CALLBACKS})) b
           ON b.click_id = c.click_id AND b.ymd BETWEEN c.ymd AND c.ymd + 15
    GROUP BY c.click_id, c.ymd
)
"""

CONVERSION_MATURITY = f"""
SELECT *, convert_cnt / click_cnt AS convert_rate,
       convert_cnt / nullif(max(convert_cnt) OVER (PARTITION BY ymd), 0) AS share_known
FROM (
    SELECT ymd, age_days, count(*) AS click_cnt, count(*) FILTER (delay_days <= age_days) AS convert_cnt
    FROM (SELECT *, unnest(range(16)) AS age_days FROM ({ATTRIBUTION_PER_CLICK})) GROUP BY ymd, age_days
)
"""

CALLBACK_OUTCOMES = f"""
WITH clicks AS ({TRACKED_CLICKS})
SELECT ymd, outcome, count(*) AS callback_cnt, round(coalesce(sum(revenue), 0), 6) AS revenue
FROM (
    SELECT b.ymd, b.revenue, CASE
        WHEN b.click_source IS NULL OR b.click_source NOT IN (2, 5) THEN 'other_source'
        WHEN NOT EXISTS (FROM clicks c WHERE c.click_id = b.click_id) THEN 'no_click'
        WHEN EXISTS (FROM clicks c WHERE c.click_id = b.click_id AND b.ymd - c.ymd BETWEEN 0 AND 15)
            THEN 'attributed'
        WHEN EXISTS (FROM clicks c WHERE c.click_id = b.click_id AND b.ymd - c.ymd > 15) THEN 'late'
        ELSE 'early' END AS outcome
    FROM callback_log b
) GROUP BY ALL
"""

APP_TABLE = "SELECT * EXCLUDE (row_no) FROM app_catalog"

STATE_DAY = "(SELECT max(ymd) FROM device_bundle_state)"
STORED_STATE = f"SELECT device_id, media_bundle, cnt, ymd FROM device_bundle_state WHERE ymd = {STATE_DAY}"


def daily_states_sql(
    last_day: str,
    first_day: str = STATE_DAY,
    state: str = STORED_STATE,
    counts: str = "device_bundle_counts",
) -> str:
    """Build a recursive query for each day's state. A sentinel row keeps empty days from ending the recursion."""
    return f"""
    WITH RECURSIVE nights (device_id, media_bundle, cnt, ymd, is_marker) AS (
        SELECT * FROM (
            SELECT *, false FROM ({state}) UNION ALL SELECT NULL, NULL, NULL, {first_day}, true
        )
        UNION ALL
        SELECT device_id, media_bundle, (2 * today + 14 * previous) / 16, ymd, is_marker
        FROM (
            SELECT device_id, media_bundle, ymd, is_marker,
                   coalesce(sum(today), 0)::DOUBLE AS today, coalesce(sum(previous), 0) AS previous
            FROM (
                SELECT device_id, media_bundle, ymd + 1 AS ymd, is_marker, NULL AS today, cnt AS previous,
                       CASE WHEN device_id IS NULL OR media_bundle IS NULL THEN row_number() OVER () END AS lone
                FROM nights
                UNION ALL
                SELECT c.device_id, c.media_bundle, c.ymd, false, c.cnt, NULL, NULL
                FROM {counts} c JOIN nights n ON n.is_marker AND c.ymd = n.ymd + 1
            ) GROUP BY device_id, media_bundle, ymd, is_marker, lone
        ) WHERE (is_marker OR today > 0 OR previous > 0.01) AND ymd <= {last_day}
    )
    SELECT device_id, media_bundle, cnt, ymd FROM nights WHERE NOT is_marker
    """


def _state_for_day_sql(day: str) -> str:
    return f"SELECT * FROM ({daily_states_sql(day)}) WHERE ymd = {day}"


NEXT_STATE = _state_for_day_sql(f"({STATE_DAY} + 1)")
CAUGHT_UP_STATE = _state_for_day_sql(
    f"greatest({STATE_DAY}, (SELECT max(ymd) FROM device_bundle_counts))"
)
RUN_DAY_STATE = _state_for_day_sql(RUN_DAY)

UNSAMPLED_TRAINING_ROWS = f"""
SELECT a.click_id, a.device_id, a.model, a.app_id, a.country,
       a.install_conversion::BIGINT + a.event_conversion AS conversion,
       coalesce(s.media_bundle, a.media_bundle) AS media_bundle, coalesce(s.cnt, 1) AS cnt, a.ymd
FROM ({ATTRIBUTED_CLICKS}) a
LEFT JOIN ({daily_states_sql(RUN_DAY)}) s ON s.device_id = a.device_id AND s.ymd = a.ymd
WHERE a.device_id IS NOT NULL
"""

CONVERTED_SAMPLE = f"SELECT * FROM ({UNSAMPLED_TRAINING_ROWS}) WHERE conversion > 0"


def _table_totals_sql(table_name: str, column: str, query: str) -> str:
    total = f"coalesce(sum({column}), 0)::DOUBLE"
    return f"SELECT '{table_name}' AS table_name, count(*) AS row_cnt, {total} AS total FROM ({query})"


NIGHTLY_TOTALS = " UNION ALL ".join(
    [
        _table_totals_sql("attributed", "revenue", ATTRIBUTED_CLICKS),
        *(
            _table_totals_sql(
                kind, "convert_cnt", f"FROM ({CONVERSION_COUNTS}) WHERE kind = '{kind}'"
            )
            for kind in ("media_bundle", "model", "app_id")
        ),
        _table_totals_sql("apps", "price", APP_TABLE),
        _table_totals_sql("state", "cnt", RUN_DAY_STATE),
        _table_totals_sql("sample", "cnt", CONVERTED_SAMPLE),
    ]
)


def _partition_totals_sql(
    table_name: str, ymd: str, hour: str, column: str, query: str
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, {ymd}::DATE AS ymd, {hour}::INT AS h, count(*) AS row_cnt,
           coalesce(sum({column}), 0)::DOUBLE AS total
    FROM ({query}) GROUP BY 1, 2, 3
    """


def _extend_lookback_one_day(query: str) -> str:
    return query.replace(f"{RUN_DAY} - 15", f"{RUN_DAY} - 16")


TWO_NIGHT_PARTITION_TOTALS = " UNION ALL ".join(
    [
        _partition_totals_sql(
            "attributed",
            "ymd",
            "h",
            "revenue",
            _extend_lookback_one_day(ATTRIBUTED_CLICKS),
        ),
        *(
            _partition_totals_sql(
                kind,
                "NULL",
                "NULL",
                "convert_cnt",
                f"FROM ({CONVERSION_COUNTS}) WHERE kind = '{kind}'",
            )
            for kind in ("media_bundle", "model", "app_id")
        ),
        _partition_totals_sql("apps", "NULL", "NULL", "price", APP_TABLE),
        _partition_totals_sql(
            "state",
            "ymd",
            "NULL",
            "cnt",
            f"FROM ({daily_states_sql(RUN_DAY)}) WHERE ymd >= {RUN_DAY} - 1",
        ),
        _partition_totals_sql(
            "sample", "ymd", "NULL", "cnt", _extend_lookback_one_day(CONVERTED_SAMPLE)
        ),
    ]
)
