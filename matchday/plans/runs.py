"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

# Run timestamp used by the catalog's jobs so that reruns are reproducible:
# the nightly run after the last day of the bundled feed.
CATALOG_RUN_TS = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
