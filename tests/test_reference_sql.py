"""Every query with a fixed result agrees with its reference SQL statement run on DuckDB.

The statements live beside the queries (``*_SQL`` constants of
``spendlens.plans.catalog``). Both sides read the same Parquet tables; the
results must be equal as bags of rows, with the same column names. The
``odd`` tables carry NULLs, repeated rows and repeated keys; ``sf0.001`` is
a plain sample.
"""

from __future__ import annotations

import duckdb
import pytest

from spendlens.plans import catalog
from tests.helpers import bag

INPUTS = ["facebook_ads", "google_ads", "tiktok_ads", "campaign_objectives"]

CHECKED = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(catalog)
    if name.endswith("_SQL") and name != "UNIFIED_ADS_SQL" and callable(getattr(catalog, name[:-4].lower(), None))
)

# Queries whose order is part of their result, with the columns that order runs on.
SORTED = {
    "rows_by_platform": ["platform"],
    "platform_totals": ["platform"],
    "blended_cpm_by_platform": ["platform"],
    "video_view_rate_by_platform": ["platform"],
    "objective_coverage": ["campaign_objective", "campaign_name"],
    "kpi_summary_by_date": ["date"],
    "daily_kpi_by_platform": ["date", "platform"],
    "daily_spend_trend": ["date", "platform"],
    "campaign_summary": ["blended_cpa"],
    "ctr_by_day_of_week": ["day_order"],
    "ctr_by_day_of_week_by_platform": ["platform", "day_order"],
    "filtered_ctr_by_day_of_week": ["day_order"],
    "filtered_daily_spend_trend": ["date", "platform"],
    "stream_daily_spend_trend": ["date", "platform"],
    "stream_platform_totals": ["platform"],
}


# A plain sample checks the headline queries once more.
HEADLINE = ["build_unified_ads", "platform_totals", "kpi_summary", "campaign_cpa_ranking", "campaign_outliers"]

CASES = [("odd", name) for name in CHECKED] + [("sf0.001", name) for name in HEADLINE]


@pytest.fixture(scope="module")
def connections(data_dir):
    opened = {}

    def connect(tables: str):
        if tables not in opened:
            con = duckdb.connect()
            for t in INPUTS:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{tables}/{t}.parquet')")
            opened[tables] = con
        return f"{data_dir}/{tables}", opened[tables]

    yield connect
    for con in opened.values():
        con.close()


def test_every_checked_query_has_a_function():
    assert len(CHECKED) >= 60


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(spark, connections, tables, name):
    folder, con = connections(tables)
    result = getattr(catalog, name)(spark, folder)
    rows = result.collect()
    cursor = con.execute(getattr(catalog, f"{name.upper()}_SQL"))
    assert [c[0] for c in cursor.description] == result.columns
    expected = cursor.fetchall()
    assert bag(rows) == bag(expected)
    if name in SORTED:
        at = [result.columns.index(c) for c in SORTED[name]]
        assert [tuple(r[i] for i in at) for r in rows] == [tuple(r[i] for i in at) for r in expected]
