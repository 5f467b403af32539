"""Schemas of the input tables and field order of the positional text formats."""

TABLES = {
    "click_log": (
        "click_id string, click_source int, country string, sdk_version string, make string, brand string, "
        "model string, request_id string, bid_time timestamp_ntz, advertiser_network_id bigint, "
        "advertiser_id bigint, campaign_id bigint, exchange_id bigint, app_platform int, app_id string, "
        "inner_subid string, position_id string, device_id string, os_version string, carrier string, "
        "ts timestamp_ntz, media_bundle string, con_type int, ua string, referer string, ymd date, h int"
    ),
    "callback_log": (
        "click_id string, click_source int, click_time timestamp_ntz, country string, campaign_id bigint, "
        "app_id string, active_time timestamp_ntz, revenue double, install_conversion int, "
        "event_conversion int, ymd date, h int"
    ),
    "device_bundle_counts": "device_id string, media_bundle string, cnt bigint, ymd date",
    "device_bundle_state": "device_id string, media_bundle string, cnt double, ymd date",
    "app_catalog": (
        "row_no bigint, plat int, app_id string, category string, category_id bigint, rating_value double, "
        "price double, file_size bigint"
    ),
    "app_ranks": "row_no bigint, app_id string, country string, app_rank int",
    "export_lines": "line_no bigint, line string",
    "market_clicks": (
        "line_no bigint, country string, brand string, model string, advertiser_network_id string, "
        "advertiser_id string, app_platform int, app_id string, device_id string, os_version string, "
        "media_bundle string, con_type int, install_conversion int, event_conversion int, ymd date, h int"
    ),
    "candidate_lines": "line_no bigint, line string",
    "training_files": "line_id bigint, file_name string, line_in_file bigint, line string",
    "matrix_lines": "line_no bigint, line string",
    "prediction_log": "prediction_id bigint, model_id string, data_set string, converted int, score double",
}

# Delimiter and field order of the raw click export.
EXPORT_SEPARATOR = "\x01"
EXPORT_FIELDS = tuple("""
    click_id source country sdk_version make brand model request_id bid_time advertiser_network_id
    advertiser_id campaign_id exchange_id app_platform app_id inner_subid position_id device_id os_version
    carrier ts media_bundle con_type revenue install_conversion event_conversion ymd h r
    """.split())

# Field order of the cleaned per-country clicks. Scoring candidates omit the two conversion flags.
MARKET_FIELDS = tuple("""
    country brand model advertiser_network_id advertiser_id app_platform app_id device_id os_version
    media_bundle con_type install_conversion event_conversion ymd h
    """.split())
CONVERSION_FIELDS = ("install_conversion", "event_conversion")
INTEGER_FIELDS = ("app_platform", "con_type", *CONVERSION_FIELDS, "h")
CANDIDATE_FIELDS = tuple(
    name for name in MARKET_FIELDS if name not in CONVERSION_FIELDS
)

# Click columns that trailing statistics are grouped by, and the statistics computed for each.
SEGMENTS = tuple(
    "brand model advertiser_network_id advertiser_id app_id os_version media_bundle".split()
)
STATISTICS = ("req", "conv", "conv_r", "req_f", "conv_f", "conv_r_f")

# The 60 fields of an enriched click, in the order they appear in the daily feature files.
FEATURE_FIELDS = (
    *"convert app_plat con_type h".split(),
    *"app_rank app_rate app_price app_bundle app_size mb_rank mb_rate mb_price mb_bundle mb_size".split(),
    *"did_last did_cnt did_conv_app did_conv_bundle".split(),
    *(f"{segment}_{statistic}" for segment in SEGMENTS for statistic in STATISTICS),
)
