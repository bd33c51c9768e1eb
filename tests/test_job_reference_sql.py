"""Jobs that write tables, compared with reference SQL after reading back."""

from __future__ import annotations

import pytest

from matchday.plans import catalog, changes, direct, history, loads
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "load_matches": (catalog.load_matches, loads.LOAD_MATCHES_SQL),
    "upsert_table": (catalog.upsert_table, loads.UPSERT_TABLE_SQL),
    "overwrite_table": (catalog.overwrite_table, loads.OVERWRITE_TABLE_SQL),
    "load_standings": (catalog.load_standings, loads.LOAD_STANDINGS_SQL),
    "skip_empty_batch": (catalog.skip_empty_batch, loads.SKIP_EMPTY_BATCH_SQL),
    "append_table": (catalog.append_table, loads.APPEND_TABLE_SQL),
    "publish_match_changes": (catalog.publish_match_changes, changes.PUBLISH_MATCH_CHANGES_SQL),
    "count_rows": (catalog.count_rows, loads.COUNT_ROWS_SQL),
    "rebuild_snapshot_history": (catalog.rebuild_snapshot_history, history.REBUILD_SNAPSHOT_HISTORY_SQL),
    "responses_to_matches": (catalog.responses_to_matches, direct.RESPONSES_TO_MATCHES_SQL),
}


@pytest.fixture(scope="module")
def ducks(small_dir, odd_dir):
    return {"small": (small_dir, duck_for(small_dir)), "odd": (odd_dir, duck_for(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, ducks, name, which):
    folder, con = ducks[which]
    query, sql = CASES[name]
    assert_same_rows(query(spark, folder), con, sql)
