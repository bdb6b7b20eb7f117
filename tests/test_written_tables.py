"""The tables jobs write have the layout their readers rely on."""

from pathlib import Path

import pyarrow.parquet as pq

from urbansense.sources.writers import write_table
from urbansense.plans import climate, danger, traffic
from urbansense.plans.workspace import job_folder


def _parts(folder: Path):
    return sorted(p for p in folder.iterdir() if p.name.startswith("part-"))


def _local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_danger_table_has_one_file_per_year(spark, tables_root):
    folder = str(tables_root / "sf0.01")
    rows = danger.road_danger_scores(spark, folder).collect()
    out = _local(job_folder(spark, "road_danger_scores", folder)) / "danger"
    years = sorted(d.name for d in out.iterdir() if d.name.startswith("year="))
    assert years == sorted({f"year={r['year_month'][:4]}" for r in rows})
    for y in years:
        assert len(_parts(out / y)) == 1


def test_monthly_means_have_one_table_per_variable(spark, tables_root):
    folder = str(tables_root / "sf0.01")
    climate.air_quality_monthly_means(spark, folder).collect()
    out = _local(job_folder(spark, "air_quality_monthly_means", folder)) / "monthly"
    assert sorted(d.name for d in out.iterdir() if d.is_dir()) == ["env=pm25", "env=temperature"]


def test_intersection_day_table_is_ordered_by_device_and_day(spark, tables_root):
    folder = str(tables_root / "sf0.01")
    traffic.intersection_day_scores(spark, folder).collect()
    out = _local(job_folder(spark, "intersection_day_scores", folder)) / "intersection_day"
    keys = []
    for part in _parts(out):
        t = pq.read_table(part, columns=["atd_device_id", "day"])
        keys.extend(zip(t["atd_device_id"].to_pylist(), t["day"].to_pylist()))
    assert keys == sorted(keys)


def test_daily_and_monthly_reports_are_single_ordered_files(spark, tables_root):
    folder = str(tables_root / "sf0.01")
    traffic.daily_traffic_scores(spark, folder).collect()
    traffic.monthly_traffic_scores(spark, folder).collect()
    daily = _parts(_local(job_folder(spark, "daily_traffic_scores", folder)) / "daily")
    monthly = _parts(_local(job_folder(spark, "monthly_traffic_scores", folder)) / "monthly")
    assert len(daily) == 1 and len(monthly) == 1
    days = pq.read_table(daily[0], columns=["day"])["day"].to_pylist()
    assert days == sorted(days)
    ym = list(zip(*(pq.read_table(monthly[0], columns=["year", "month"])[c].to_pylist() for c in ("year", "month"))))
    assert ym == sorted(ym)


def test_a_full_replace_leaves_no_old_partition(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = spark.createDataFrame([(1, 2019), (2, 2020)], "n int, year int")
        write_table(rows, str(tmp_path / "t"), partition_by=["year"])
        write_table(rows.where("year = 2020"), str(tmp_path / "t"), partition_by=["year"])
        assert [row.n for row in spark.read.parquet(str(tmp_path / "t")).collect()] == [2]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
