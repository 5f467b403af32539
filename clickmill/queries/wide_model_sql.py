"""DuckDB SQL equivalents of the ``wide_model`` queries. For sampled outputs, only converted clicks are covered."""

from clickmill.queries import warehouse_sql

_THRESHOLD = "CASE kind WHEN 'media_bundle' THEN 45 WHEN 'model' THEN 95 ELSE 20 END"

VOCABULARY = f"""
SELECT kind, row_number() OVER (
           PARTITION BY kind
           ORDER BY CASE WHEN kind = 'media_bundle' THEN convert_cnt / click_cnt ELSE convert_cnt END DESC,
                    entry NULLS FIRST
       ) - 1 AS idx, entry
FROM ({warehouse_sql.CONVERSION_COUNTS}) WHERE convert_cnt > {_THRESHOLD}
UNION ALL
SELECT 'category', row_number() OVER (ORDER BY category_id) - 1, category_id::VARCHAR
FROM (SELECT DISTINCT category_id FROM app_catalog WHERE category_id IS NOT NULL)
"""

COVERAGE = f"""
SELECT kind, ymd, count(*) AS click_cnt, count(*) FILTER (converts) AS convert_cnt,
       count(*) FILTER (NOT known) AS other_click_cnt,
       count(*) FILTER (converts AND NOT known) AS other_convert_cnt,
       count(DISTINCT [entry]) FILTER (NOT known) AS other_value_cnt
FROM (
    SELECT *, sum(converts::INT) OVER (PARTITION BY kind, entry) > {_THRESHOLD} AS known
    FROM ({warehouse_sql.ATTRIBUTED_ENTRIES})
) GROUP BY ALL
"""


def _join_app_details_sql(query: str) -> str:
    latest_categories = (
        "FROM app_catalog QUALIFY row_no = max(row_no) OVER (PARTITION BY app_id)"
    )
    latest_ranks = "FROM app_ranks QUALIFY row_no = max(row_no) OVER (PARTITION BY app_id, country)"
    return f"""
    SELECT r.*, shown.category_id AS bundle_category, offered.category_id AS app_category, chart.app_rank
    FROM ({query}) r
    LEFT JOIN ({latest_categories}) shown ON shown.app_id = r.media_bundle
    LEFT JOIN ({latest_categories}) offered ON offered.app_id = r.app_id
    LEFT JOIN ({latest_ranks}) chart ON chart.app_id = r.app_id AND chart.country = r.country
    """


def _vocabulary_size_sql(kind: str) -> str:
    return f"(SELECT count(*) FROM vocabulary WHERE kind = '{kind}')"


def _vocabulary_index_sql(kind: str, column: str) -> str:
    lookup = f"SELECT idx FROM vocabulary WHERE kind = '{kind}' AND entry IS NOT DISTINCT FROM {column}::VARCHAR"
    return f"coalesce(({lookup}), {_vocabulary_size_sql(kind)})"


_INVERSE_RANK = "1 / CASE WHEN app_rank > 0 THEN app_rank ELSE 200 END"

ENCODED_CLICKS = f"""
WITH vocabulary AS MATERIALIZED ({VOCABULARY})
SELECT click_id, ymd, bundle_idx, model_idx, app_idx,
       [(place = category_idx)::INT FOR place IN range(category_cnt + 1)] AS category_one_hot, inverse_rank
FROM (
    SELECT click_id, ymd, {_vocabulary_index_sql("media_bundle", "media_bundle")} AS bundle_idx,
           {_vocabulary_index_sql("model", "model")} AS model_idx, {_vocabulary_index_sql("app_id", "app_id")} AS app_idx,
           {_vocabulary_index_sql("category", "app_category")} AS category_idx, {_vocabulary_size_sql("category")} AS category_cnt,
           {_INVERSE_RANK} AS inverse_rank
    FROM ({_join_app_details_sql(warehouse_sql.TRACKED_CLICKS)})
)
"""

CONVERTED_TRAINING_ROWS = f"""
SELECT click_id, media_bundle, bundle_category, model, app_id, app_category, app_rank, conversion, cnt
FROM ({_join_app_details_sql(warehouse_sql.CONVERTED_SAMPLE)})
WHERE cnt < 100 AND app_id <> 'example.filedrop.app'
"""


def _vectors(query: str) -> str:
    num_bundles = _vocabulary_size_sql("media_bundle")
    num_categories = _vocabulary_size_sql("category")
    return f"""
    WITH vocabulary AS MATERIALIZED ({VOCABULARY}),
    pairs AS MATERIALIZED (FROM ({query}) WHERE click_id IS NOT NULL),
    heads AS (
        FROM pairs QUALIFY row_number() OVER (
            PARTITION BY click_id ORDER BY model NULLS FIRST, app_id NULLS FIRST, app_rank NULLS FIRST
        ) = 1
    ),
    cells (click_id, slot, amount) AS (
        SELECT click_id, {_vocabulary_index_sql("media_bundle", "media_bundle")}, cnt FROM pairs
        UNION ALL SELECT click_id, {num_bundles} + 1 + {_vocabulary_index_sql("category", "bundle_category")}, cnt FROM pairs
        UNION ALL SELECT click_id, {num_bundles} + {num_categories} + 2, {_vocabulary_index_sql("model", "model")} FROM heads
        UNION ALL SELECT click_id, {num_bundles} + {num_categories} + 3, {_vocabulary_index_sql("app_id", "app_id")} FROM heads
        UNION ALL
        SELECT click_id, {num_bundles} + {num_categories} + 4 + {_vocabulary_index_sql("category", "app_category")}, 1 FROM heads
        UNION ALL SELECT click_id, {num_bundles} + 2 * {num_categories} + 5, {_INVERSE_RANK} FROM heads
    )
    SELECT click_id, {num_bundles} + 2 * {num_categories} + 6 AS slot_cnt,
           list(slot ORDER BY slot) AS slots, list(amount ORDER BY slot) AS slot_values
    FROM (SELECT click_id, slot, sum(amount) AS amount FROM cells GROUP BY ALL)
    WHERE amount <> 0 GROUP BY click_id
    """


CONVERTED_TRAINING_VECTORS = f"""
SELECT click_id, 1 AS label, slot_cnt, slots, slot_values FROM ({_vectors(CONVERTED_TRAINING_ROWS)})
"""

_SCORING_PAIRS = f"""
SELECT c.click_id, c.model, c.app_id, c.country, coalesce(s.media_bundle, c.media_bundle) AS media_bundle,
       CASE WHEN s.cnt >= 100 THEN 0 ELSE coalesce(s.cnt, 1) END AS cnt
FROM (
    {warehouse_sql.TRACKED_CLICKS}
    AND ymd = {warehouse_sql.RUN_DAY} AND click_id IS NOT NULL AND device_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY click_id
        ORDER BY device_id, model NULLS FIRST, app_id NULLS FIRST, country NULLS FIRST,
                 media_bundle NULLS FIRST
    ) = 1
) c LEFT JOIN ({warehouse_sql.RUN_DAY_STATE}) s ON s.device_id = c.device_id
"""

SCORING_VECTORS = _vectors(_join_app_details_sql(_SCORING_PAIRS))

SCORABLE_CLICKS = """
SELECT DISTINCT click_id, ymd FROM click_log
WHERE click_source IN (2, 5) AND click_id IS NOT NULL AND device_id IS NOT NULL
"""
