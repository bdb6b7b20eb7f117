"""Run a study from source files to report tables.

    python -m urbansense traffic|danger|climate|limits INPUT OUTPUT [--input-format csv] [--output-format csv] [--replace]
    python -m urbansense climate INPUT OUTPUT --exports FILE...
    python -m urbansense counts INPUT OUTPUT --deliveries FOLDER [--month yyyy-MM]
    python -m urbansense city INPUT OUTPUT --city NAME

INPUT holds the source tables as ``<name>.parquet`` (or ``.csv`` / ``.json`` with
``--input-format``); OUTPUT receives one folder per stage table, and tables
already there are replaced only with ``--replace``. With ``--exports`` the climate
study takes its readings from air-quality export files instead. ``counts`` cleans the
delivered count files of one month, or of all, and adds the detectors; it always
replaces the months that it imports. ``city`` writes the monthly and the daily
table of one city. The session
comes from ``spark-submit`` or the local defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from urbansense.operators import geo as G
from urbansense.plans.climate import run_city_study, run_climate_study
from urbansense.plans.danger import run_danger_study
from urbansense.plans.deliveries import import_counts
from urbansense.plans.traffic import run_traffic_study
from urbansense.plans.workspace import materialize
from urbansense.sources.readers import read_air_quality_export, read_source


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="urbansense", description=__doc__.splitlines()[0])
    parser.add_argument("study", choices=["traffic", "danger", "climate", "limits", "counts", "city"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--input-format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--output-format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--replace", action="store_true", help="replace tables already under OUTPUT")
    parser.add_argument("--exports", nargs="+", metavar="FILE", help="air-quality export files for the climate study")
    parser.add_argument("--deliveries", metavar="FOLDER", help="folder with a delivery of count files for each month")
    parser.add_argument("--month", help="the only month to import, as yyyy-MM")
    parser.add_argument("--city", metavar="NAME", help="the city to write tables of")
    args = parser.parse_args(argv)
    for study, option in (("counts", "deliveries"), ("city", "city")):
        if args.study == study and getattr(args, option) is None:
            parser.error(f"{study} needs --{option}")

    spark = SparkSession.builder.appName(f"urbansense-{args.study}").getOrCreate()

    def src(name: str):
        return read_source(spark, args.input, name, fmt=args.input_format)

    out, fmt, replace = args.output.rstrip("/"), args.output_format, args.replace
    if args.study == "traffic":
        result = run_traffic_study(src("traffic_counts"), src("posted_limits"), out, fmt, replace)
    elif args.study == "danger":
        result = run_danger_study(src("traffic_counts"), src("posted_limits"), src("incident_reports"), out, fmt, replace)
    elif args.study == "climate":
        readings = read_air_quality_export(spark, args.exports) if args.exports else src("air_quality")
        result = run_climate_study(readings, src("places"), out, fmt, replace)
    elif args.study == "counts":
        result = import_counts(spark, args.deliveries, src("detectors"), out, args.month)
        result.show(1000, truncate=False)
    elif args.study == "city":
        readings = read_air_quality_export(spark, args.exports) if args.exports else src("air_quality")
        result = run_city_study(readings, args.city, out, fmt, replace)
    else:
        limits = G.detector_speed_limits(src("detectors"), src("road_ways"))
        result = materialize(limits, f"{out}/limits", fmt, replace=replace)
    print(f"{args.study}: {result.count()} rows written under {out}")


if __name__ == "__main__":
    main()
