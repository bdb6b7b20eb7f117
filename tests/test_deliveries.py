"""Deliveries of raw counts are imported month by month. All rows are made up for the test."""

import csv
from datetime import datetime

import pytest

from urbansense.__main__ import main
from urbansense.plans.deliveries import import_counts
from urbansense.sources.schemas import TRAFFIC_COUNTS

AWKWARD = 'Main "A", 1st\nSt \\'
DETECTORS = "detector_id long, detector_status string, latitude double, longitude double"


def deliver(folder, month, rows):
    """Write a delivery the way that other tools do; rows are (device, name, movement, volume)."""
    path = folder / f"month={month}"
    path.mkdir(parents=True, exist_ok=True)
    with open(path / "counts.csv", "w", newline="", encoding="utf-8") as file:
        lines = csv.writer(file, lineterminator="\n")
        lines.writerow(TRAFFIC_COUNTS.names)
        for k, (device, name, movement, volume) in enumerate(rows):
            lines.writerow([k, device, f"{month}-02 08:00:00", name, "NB", movement, "false", volume, 30.5, 1, 1, 1, 900, f"{month}-03 00:00:00"])


def stored(spark, out, table):
    return sorted((r.month, r.atd_device_id, r.intersection_name, r.sum_volume) for r in spark.read.parquet(f"{out}/{table}").collect())


def test_each_import_replaces_its_month_only(spark, tmp_path):
    files, out = tmp_path / "files", str(tmp_path / "out")
    detectors = spark.createDataFrame([(1, "OK", 30.0, -97.0)], DETECTORS)
    deliver(files, "2019-03", [(1, AWKWARD, "THRU", 5), (1, AWKWARD, "THRU", 6), (2, "b", "THRU", ""), (1, "b", "THRU ", 9)])
    deliver(files, "2019-04", [(1, "c", "THRU", 7)])
    deliver(files, "2019-05", [(1, "d", "LEFT TURN", 8)])
    expected = {("2019-03", 4, 3, 2, 1, 11), ("2019-04", 1, 1, 1, 1, 7), ("2019-05", 1, 0, 0, 0, None)}
    for _ in range(2):
        assert {tuple(r) for r in import_counts(spark, str(files), detectors, out).collect()} == expected
        assert stored(spark, out, "clean") == [("2019-03", 1, AWKWARD, 11), ("2019-03", 2, "b", None), ("2019-04", 1, "c", 7)]
        assert stored(spark, out, "enriched") == [("2019-03", 1, AWKWARD, 11), ("2019-04", 1, "c", 7)]

    # A month that is delivered again without through traffic ends up empty; the others stay.
    deliver(files, "2019-03", [(1, "b", "U-TURN", 9)])
    deliver(files, "2019-04", [(1, "c", "THRU", 1000)])
    assert [tuple(r) for r in import_counts(spark, str(files), detectors, out, "2019-03").collect()] == [("2019-03", 1, 0, 0, 0, None)]
    assert stored(spark, out, "clean") == stored(spark, out, "enriched") == [("2019-04", 1, "c", 7)]

    # Only the enriched table loses a month whose devices have left the inventory.
    assert import_counts(spark, str(files), detectors.where("detector_id = 9"), out, "2019-04").first().n_enriched == 0
    assert stored(spark, out, "clean") == [("2019-04", 1, "c", 1000)] and not stored(spark, out, "enriched")
    with pytest.raises(ValueError):
        import_counts(spark, str(files), detectors, out, "2020-01")


def test_one_month_from_the_command_line(spark, tmp_path, capsys):
    deliver(tmp_path / "files", "2019-03", [(1, "a", "THRU", 5)])
    deliver(tmp_path / "files", "2019-04", [(1, "c", "THRU", 7)])
    spark.createDataFrame([(1, "OK", 30.0, -97.0)], DETECTORS).write.parquet(str(tmp_path / "in/detectors.parquet"))
    out = str(tmp_path / "out")
    main(["counts", str(tmp_path / "in"), out, "--deliveries", str(tmp_path / "files"), "--month", "2019-04"])
    assert "|2019-04|1" in capsys.readouterr().out
    assert stored(spark, out, "enriched") == [("2019-04", 1, "c", 7)]
    with pytest.raises(SystemExit):
        main(["counts", str(tmp_path / "in"), out])
