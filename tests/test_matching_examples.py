"""Worked examples of incidents behind reports and of weather-adjusted air. All rows are made up for the test."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from urbansense.plans.danger import distinct_incidents
from urbansense.sources.schemas import INCIDENT_REPORTS


def test_reports_join_through_others(spark, tmp_path):
    start, metre = datetime(2020, 3, 1, 8), 1 / 111_195
    at = [("b", 0, 0), ("a", 20, 0), ("c", 45, 0), ("far", 0, 400), ("late", 76, 0), ("excluded", 60, 0), ("lost", 0, None)]
    # A chain of 40 reports, each 29 minutes and 290 m after the one before.
    at += [(f"k{k:02d}", 10_000 + 29 * k, 290 * k) for k in range(40)]
    # A thousand reports of one spot within a few minutes.
    at += [(f"z{k:04d}", -50_000 + k % 7, k % 3) for k in range(1000)]
    rows = []
    for name, minutes, metres in at:
        issue = "BOAT ACCIDENT" if name == "excluded" else "AUTO/ PED" if name in ("c", "k20") else "x"
        lat = None if metres is None else 30 + metres * metre
        rows.append((name, start + timedelta(minutes=minutes), issue, None, lat, -97.0, "", "ACTIVE", start))
    random.Random(2).shuffle(rows)
    spark.createDataFrame(rows, INCIDENT_REPORTS).write.parquet(str(tmp_path / "incident_reports.parquet"))
    found = {r.incident_id: (r.n_reports, r.severity_level) for r in distinct_incidents(spark, str(tmp_path)).collect()}
    assert found == {"a": (3, 3), "far": (1, 1), "late": (1, 1), "lost": (1, 1), "k00": (40, 3), "z0000": (1000, 1)}
