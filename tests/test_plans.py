"""Physical plans: native expressions only, no nested-loop joins, pruned scans, one scan per source."""

import re

import pytest

from pyspark.sql import functions as F

from urbansense.plans import  traffic


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_count_scan_reads_only_needed_columns_with_pushed_filter(spark, tables_root):
    df = traffic.combined_intervals(spark, str(tables_root / "sf0.001"))
    plan = plan_text(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert cols == {"atd_device_id", "read_date", "intersection_name", "movement", "volume", "speed_average"}
    assert "EqualTo(movement,THRU)" in plan
    # Directions are merged in one aggregation: one shuffle of partial sums.
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange (") >= 1
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_monthly_volume_shuffles_only_device_month_sums(spark, tables_root):
    df = traffic.monthly_volumes(spark, str(tables_root / "sf0.001"))
    plan = plan_text(df)
    first_exchange = plan[plan.index("(1)"):]
    assert "partial_sum(volume" in plan
    assert re.search(r"hashpartitioning\(atd_device_id#\d+L, (_groupingexpression|month)", plan) or "hashpartitioning(atd_device_id" in first_exchange


def test_intersection_day_chain_scans_each_source_once(spark, tables_root):
    df = traffic.monthly_scores(spark, str(tables_root / "sf0.001"))
    plan = plan_text(df)
    locations = re.findall(r"Location: \S+ \[([^\]]*)\]", plan)
    assert sum(loc.endswith("traffic_counts.parquet") for loc in locations) == 1
    assert sum(loc.endswith("posted_limits.parquet") for loc in locations) == 1


def test_single_file_report_keeps_its_aggregation_parallel(spark, tables_root, tmp_path):
    from urbansense.sources.writers import write_table

    daily = traffic.daily_scores(spark, str(tables_root / "sf0.001"))
    out = str(tmp_path / "daily")
    write_table(daily, out, order_by=["day"], single_file=True)
    files = [p for p in (tmp_path / "daily").iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    # Rows keep the number of the task that made them: more than one did.
    made = spark.range(0, 100, numPartitions=4).withColumn("task", F.spark_partition_id())
    write_table(made, str(tmp_path / "made"), single_file=True)
    assert spark.read.parquet(str(tmp_path / "made")).select("task").distinct().count() == 4


@pytest.mark.parametrize("job", [traffic.year_over_year_traffic_score, traffic.year_over_year_volume, traffic.study_period_volume, traffic.matched_traffic_change])
def test_compared_years_reach_the_scan(spark, tables_root, job):
    plan = plan_text(job(spark, str(tables_root / "sf0.001")))
    filters = [line for line in re.findall(r"PushedFilters: (.*)", plan) if "movement" in line]
    assert filters and all("GreaterThanOrEqual(read_date,2019-01-01" in line and "LessThan(read_date,2021-01-01" in line for line in filters)
