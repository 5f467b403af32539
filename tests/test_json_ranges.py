"""Tests that single-line JSON parsing matches the standard library regardless of byte range boundaries."""

import json
from random import Random

import pytest
from pyspark.errors import PythonException

from clickmill.operators import enrichment
from clickmill.plans.dictionary_files import DICTIONARY_NAMES, DictionaryFiles
from clickmill.plans.lookups import LookupStore
from clickmill.plans.market_statistics import MarketStatistics
from clickmill.queries import market_statistics, market_statistics_sql
from clickmill.sources.dictionaries import write_one_line
from clickmill.sources.json_ranges import read_json_values
from clickmill.sources.tables import create_local_df
from tests.support import (
    assert_same_rows,
    day,
    make_market_clicks_df,
    collect_sorted_rows,
    run_sql,
    table,
)

EDGE_CASE_STRINGS = [
    '"',
    "\\",
    ",",
    ",,",
    ":",
    "{",
    "}",
    "[",
    "]",
    " ",
    "\n",
    "é",
    "😀",
    "~",
    "/",
    "a",
    '\\"',
    '","',
    "1",
]


def leaves(value, path=()):
    """Flatten a JSON value into (path, value) pairs, one per scalar or empty container."""
    if not isinstance(value, dict | list) or not value:
        return [(path, value)]
    children = value.items() if isinstance(value, dict) else enumerate(value)
    return [
        leaf for key, child in children for leaf in leaves(child, (*path, str(key)))
    ]


def random_edge_case_text(rng: Random) -> str:
    return "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.choice([0, 1, 3, 8, 150])))


def random_json_value(rng: Random, depth: int):
    children = [
        random_json_value(rng, depth - 1)
        for _ in range(rng.randrange(5) if depth else 0)
    ]
    scalars = [
        random_edge_case_text(rng),
        rng.choice([-1.5e-9, 0, 2**62 + 1, True, None]),
    ]
    return rng.choice(
        [
            *scalars,
            *[children, {random_edge_case_text(rng): child for child in children}]
            * (1 + 2 * depth),
        ]
    )


def test_splits_inside_strings_keys_and_arrays_do_not_affect_parsing(spark, tmp_path):
    rng, expected = Random(3), []
    for name, dump_options in (
        ("tight", {"separators": (",", ":")}),
        ("wide", {"ensure_ascii": False, "indent": 1}),
    ):
        content = {
            f"{random_edge_case_text(rng)}{i}": random_json_value(rng, 3)
            for i in range(6)
        }
        (tmp_path / name).write_text(
            json.dumps(content | {"long": list(range(150))}, **dump_options),
            encoding="utf-8",
        )
        expected += [
            (name, *leaf) for leaf in leaves(content | {"long": list(range(150))})
        ]

    values_df = read_json_values(spark, str(tmp_path), range_bytes=211)
    actual = [
        (
            file.rpartition("/")[2],
            tuple(path),
            value if value_type == "string" else json.loads(value),
        )
        for file, path, value_type, value in values_df.collect()
    ]
    assert (
        sorted(actual, key=str) == sorted(expected, key=str)
        and len(values_df.inputFiles()) > 25
    )


# These files are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ('{"a": [1, "cut', ValueError, "cut off"),
        ('{"a": 1}}', ValueError, "closes more"),
        ('{"a": word}', PythonException, "not JSON"),
    ],
)
def test_malformed_json_raises_error(spark, tmp_path, text, error, message):
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(error, match=message):
        read_json_values(spark, str(tmp_path))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [0, 300])
def test_parallel_write_produces_single_line_json(spark, tmp_path, count):
    rng, path = Random(1), tmp_path / "one.json"
    keys = {
        (
            rng.choice(["", "hot", "hot", '"']),
            random_edge_case_text(rng),
            random_edge_case_text(rng),
        )
        for _ in range(count)
    }
    rows = [(*key, i) for i, key in enumerate(keys)]
    write_one_line(
        create_local_df(spark, rows, "a string, b string, c string, n int"), str(path)
    )
    text = path.read_text(encoding="utf-8")
    assert "\n" not in text and sorted(leaves(json.loads(text))) == (
        sorted((r[:3], r[3]) for r in rows) or [((), {})]
    )


def test_json_dictionaries_query_matches_reference_sql(
    spark, data, tmp_path, monkeypatch
):
    def fetch_rows(query: str):
        return zip(*run_sql(query, data).to_pydict().values())

    device_indices, device_attributes, offer_counts, device_log = dictionaries = [
        {} for _ in DICTIONARY_NAMES
    ]
    for device_id, device_index, *attributes in fetch_rows(
        market_statistics_sql.DEVICE_DICTIONARY
    ):
        device_indices[device_id] = device_index
        device_attributes[device_index] = dict(
            zip(
                ("pf", "br", "md", "os"),
                ("" if attr is None else str(attr) for attr in attributes),
            )
        )
    for app, network, advertiser, click_cnt in fetch_rows(
        market_statistics_sql.OFFER_COUNTS
    ):
        offer_counts.setdefault(app, {}).setdefault(network, {})[advertiser] = click_cnt
    for ymd, device_id, *history in fetch_rows(market_statistics_sql.DEVICE_LOG):
        device_log.setdefault(f"{ymd:%Y%m%d}", {})[device_indices[device_id]] = [
            *history,
            {},
        ]
    for ymd, device_id, bundle, score in fetch_rows(
        market_statistics_sql.BUNDLE_SCORES
    ):
        device_log[f"{ymd:%Y%m%d}"][device_indices[device_id]][3][bundle] = score

    expected = [
        (
            name,
            pointer,
            *((value, None) if isinstance(value, str) else (None, float(value))),
        )
        for (name, *path), value in leaves(dict(zip(DICTIONARY_NAMES, dictionaries)))
        for pointer in [
            "".join(
                "/" + segment.replace("~", "~0").replace("/", "~1") for segment in path
            )
        ]
        if value not in ([], {})
    ]
    monkeypatch.setattr(market_statistics, "new_folder", lambda *_: str(tmp_path))
    actual_df = market_statistics.read_json_dictionaries(spark, data)
    assert_same_rows(actual_df, create_local_df(spark, expected, actual_df.schema))
    assert json.loads((tmp_path / "device_dict_sau.json").read_text()) == device_indices
    assert json.loads((tmp_path / "reports" / "entries_sau.json").read_text()) == dict(
        zip(DICTIONARY_NAMES, map(len, dictionaries))
    )


def test_enrichment_uses_device_log_from_json_files(spark, tmp_path):
    files = DictionaryFiles(spark, str(tmp_path))
    (tmp_path / "device_dict_sau.json").write_text(json.dumps({'odd "id",': 0, "": 1}))
    device_log = {
        f"{day(0):%Y%m%d}": {
            "0": [2, 3, ["z", "app"], {"bundle": 0.5}],
            "1": [7, 0, [], {}],
        }
    }
    (tmp_path / "device_log_sau.json").write_text(json.dumps(device_log))

    clicks_df = make_market_clicks_df(
        spark, [{"device_id": 'odd "id",'}, {"device_id": ""}], app_id="app"
    )
    app_dfs = (table(spark, name, []) for name in ("app_catalog", "app_ranks"))
    lookups = LookupStore(MarketStatistics(spark, str(tmp_path))).build(
        clicks_df, *app_dfs, device_log=files.device_log()
    )
    enriched_df = enrichment.enrich(clicks_df, lookups)
    assert collect_sorted_rows(
        enriched_df, "line_no", "did_last", "did_cnt", "did_conv_app"
    ) == [(1, 2, 3, 1), (2, 7, 0, 0)]
