"""The command-line entry runs a study from source files to report tables."""

import pytest

from urbansense.__main__ import main


def test_danger_and_limits_studies_to_csv(spark, tables_root, tmp_path, capsys):
    folder = str(tables_root / "sf0.001")
    out = tmp_path / "reports"
    main(["danger", folder, str(out), "--output-format", "csv"])
    main(["limits", folder, str(out), "--output-format", "csv"])
    assert "rows written" in capsys.readouterr().out
    danger = spark.read.option("header", "true").csv(str(out / "danger"))
    assert set(danger.columns) >= {"year_month", "severity_sum", "total_volume_for_month", "safety_score", "year"}
    limits = spark.read.option("header", "true").csv(str(out / "limits"))
    assert limits.count() == spark.read.parquet(f"{folder}/detectors.parquet").count()
    with pytest.raises(Exception):
        main(["limits", folder, str(out)])
    main(["limits", folder, str(out), "--replace"])
