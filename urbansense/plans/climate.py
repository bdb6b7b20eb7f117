"""Climate jobs: daily city readings to monthly means, shift confidences and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbansense.operators import changepoint as C
from urbansense.operators import cities
from urbansense.operators import environment as E
from urbansense.operators import maps as M
from urbansense.operators.traffic import THROUGH_MOVEMENT
from urbansense.plans.traffic import counts_table, monthly_scores
from urbansense.plans.workspace import job_folder, materialize
from urbansense.sources.readers import read_source

SERIES_KEYS = ("env", "city")


def air_quality_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "air_quality")


def places_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "places")


def busiest_city(air_quality: DataFrame) -> str | None:
    """The city text with the most readings outside the excluded period (ties to the smallest text).

    Used when a per-city job is given no city. It is one small aggregate whose
    single row reaches the driver.
    """
    top = (
        E.select_readings(air_quality)
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .count()
        .orderBy(F.desc("count"), "city")
        .first()
    )
    return None if top is None else top["city"]


def _city_or_busiest(air_quality: DataFrame, city: str | None) -> str:
    chosen = city if city is not None else busiest_city(air_quality)
    return "" if chosen is None else chosen


def study_monthly_means(air_quality: DataFrame) -> DataFrame:
    """Monthly means of the study variables outside the excluded period."""
    return E.monthly_means(E.select_readings(air_quality))


def study_series(monthly: DataFrame) -> DataFrame:
    """The monthly values that form each city's series: study months with a value."""
    return monthly.where(F.col("month").isin(*C.STUDY_MONTHS) & F.col("avgMedian").isNotNull())


def confidence_of(monthly: DataFrame) -> DataFrame:
    conf = C.change_confidence(study_series(monthly), SERIES_KEYS, "month", "avgMedian")
    return conf.select("env", "city", "mean", "S_diff", "num_bootstraps", "CI")


def year_on_year_change(monthly: DataFrame) -> DataFrame:
    return E.lagged_change(monthly, 12, C.STUDY_MONTHS)


# Jobs ---------------------------------------------------------------------------


def select_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Daily PM2.5 and temperature readings outside November and December 2019."""
    return E.select_readings(air_quality_table(spark, folder))


def study_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily PM2.5 and temperature readings inside the two study periods."""
    return E.study_readings(air_quality_table(spark, folder))


def air_quality_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly PM2.5 and temperature means per city; writes one monthly table per variable."""
    out = job_folder(spark, "air_quality_monthly_means", folder)
    monthly = study_monthly_means(air_quality_table(spark, folder))
    return materialize(monthly, f"{out}/monthly", partition_by=["env"])


def species_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean and day count of every species per city, all dates."""
    return E.monthly_means(E.as_readings(air_quality_table(spark, folder)), with_days=True)


def city_monthly_means(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    """Monthly PM2.5 and temperature of one city; writes one table per variable.

    Without ``city``, the city with the most readings is used.
    """
    aq = air_quality_table(spark, folder)
    city = _city_or_busiest(aq, city)
    out = job_folder(spark, f"city_monthly_means/{_slug(city)}", folder)
    rows = E.select_readings(aq, cities=[city])
    return materialize(E.monthly_means(rows), f"{out}/monthly", partition_by=["env"])


def city_daily_series(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    """Daily PM2.5 and temperature rows of one city as recorded; writes the combined table.

    Without ``city``, the city with the most readings is used.
    """
    aq = air_quality_table(spark, folder)
    city = _city_or_busiest(aq, city)
    out = job_folder(spark, f"city_daily_series/{_slug(city)}", folder)
    return materialize(E.city_daily_series(aq, city), f"{out}/daily")


def cusum_path(spark: SparkSession, folder: str) -> DataFrame:
    """Running CUSUM of every city's monthly study series."""
    series = study_series(study_monthly_means(air_quality_table(spark, folder)))
    return C.cusum_path(series, SERIES_KEYS, "month", "avgMedian").select(
        "env", "city", "month", "avgMedian", "S"
    )


def cusum_range(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and CUSUM range of every city's monthly study series."""
    series = study_series(study_monthly_means(air_quality_table(spark, folder)))
    return C.cusum_range(series, SERIES_KEYS, "month", "avgMedian")


def permuted_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """CUSUM ranges of the 999 reorderings behind each city's confidence."""
    series = study_series(study_monthly_means(air_quality_table(spark, folder)))
    return C.permuted_ranges(series, SERIES_KEYS, "month", "avgMedian")


def city_change_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """CUSUM shift confidence per city and variable; writes one table per variable."""
    out = job_folder(spark, "city_change_confidence", folder)
    conf = confidence_of(study_monthly_means(air_quality_table(spark, folder)))
    return materialize(conf, f"{out}/confidence", partition_by=["env"])


def species_change_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """CUSUM shift confidence for every species and city."""
    monthly = E.monthly_means(E.as_readings(air_quality_table(spark, folder)))
    return confidence_of(monthly)


def paired_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 and temperature confidence side by side for cities with both."""
    return M.paired_confidence(confidence_of(study_monthly_means(air_quality_table(spark, folder))))


def geocode_cities(spark: SparkSession, folder: str) -> DataFrame:
    """One position per city text of the readings; (0, 0) where the gazetteer has none."""
    return M.geocode_cities(air_quality_table(spark, folder), places_table(spark, folder))


def ungeocoded_cities(spark: SparkSession, folder: str) -> DataFrame:
    """City texts of the readings that no place is named after."""
    return M.ungeocoded_cities(air_quality_table(spark, folder), places_table(spark, folder))


def confidence_map_table(spark: SparkSession, folder: str) -> DataFrame:
    """Map table of cities with both confidences and their colours; writes it."""
    out = job_folder(spark, "confidence_map_table", folder)
    aq = air_quality_table(spark, folder)
    conf = materialize(confidence_of(study_monthly_means(aq)), f"{out}/confidence")
    geo = M.geocode_cities(aq, places_table(spark, folder))
    return materialize(M.confidence_map_table(M.paired_confidence(conf), geo), f"{out}/map")


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each study month's mean against the same month a year earlier."""
    return year_on_year_change(study_monthly_means(air_quality_table(spark, folder)))


def month_on_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each monthly mean against the calendar month before."""
    return E.lagged_change(study_monthly_means(air_quality_table(spark, folder)), 1)


def average_change(spark: SparkSession, folder: str) -> DataFrame:
    """Mean year-on-year monthly change per city and variable."""
    return E.average_change(year_on_year_change(study_monthly_means(air_quality_table(spark, folder))))


def change_bubble_table(spark: SparkSession, folder: str) -> DataFrame:
    """Map bubbles of the average change per city and variable; writes the bubble table."""
    out = job_folder(spark, "change_bubble_table", folder)
    aq = air_quality_table(spark, folder)
    monthly = study_monthly_means(aq)
    conf = materialize(confidence_of(monthly), f"{out}/confidence")
    change = E.average_change(year_on_year_change(monthly))
    geo = M.geocode_cities(aq, places_table(spark, folder))
    return materialize(M.change_bubble_table(change, conf, geo), f"{out}/bubbles")


def climate_shift_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The climate study from daily readings and the gazetteer to both maps.

    Writes the monthly, confidence, change, map and bubble tables; each stage
    reads the stored previous one, and both maps use the same stored
    confidences.
    """
    out = job_folder(spark, "climate_shift_end_to_end", folder)
    return run_climate_study(air_quality_table(spark, folder), places_table(spark, folder), out, replace=True)


def run_climate_study(
    air_quality: DataFrame, places: DataFrame, out: str, fmt: str = "parquet", replace: bool = False
) -> DataFrame:
    """Write monthly, confidence, change, map and bubble tables under ``out``; return the map.

    Existing tables under ``out`` make the run fail unless ``replace`` is set.
    """
    # Only the reports are written in ``fmt``; CSV would change city text with line breaks on its way to the next stage.
    opts = dict(replace=replace)
    monthly = materialize(study_monthly_means(air_quality), f"{out}/monthly", partition_by=["env"], **opts)
    conf = materialize(confidence_of(monthly), f"{out}/confidence", partition_by=["env"], **opts)
    change = materialize(year_on_year_change(monthly), f"{out}/monthly_change", **opts)
    avg_change = materialize(E.average_change(change), f"{out}/average_change", **opts)
    geo = materialize(M.geocode_cities(air_quality, places), f"{out}/cities", **opts)
    map_table = materialize(M.confidence_map_table(M.paired_confidence(conf), geo), f"{out}/map", fmt, **opts)
    materialize(M.change_bubble_table(avg_change, conf, geo), f"{out}/bubbles", fmt, **opts)
    return map_table


def run_city_study(air_quality: DataFrame, city: str | None, out: str, fmt: str = "parquet", replace: bool = False) -> DataFrame:
    """Write one city's monthly means, a table per variable, and its daily rows under ``out``; return its report.

    The report compares each month from January to October of 2020 with the same month of 2019, also where
    one of them has no mean. Without ``city``, the city with the most readings is used; an
    unknown one gives no rows. Existing tables under ``out`` make the run fail unless ``replace`` is set.
    """
    city = _city_or_busiest(air_quality, city)
    means = E.monthly_means(E.select_readings(air_quality, cities=[city]))
    monthly = materialize(means, f"{out}/monthly", fmt, partition_by=["env"], replace=replace)
    materialize(E.city_daily_series(air_quality, city), f"{out}/daily", fmt, replace=replace)
    study = monthly.where(F.col("month").isin(*C.STUDY_MONTHS))

    def mean_of(year: str):
        return F.max(F.when(F.col("month").startswith(year), F.col("avgMedian"))).alias(f"mean_{year}")

    report = study.groupBy("env", F.substring("month", 6, 2).cast("int").alias("month")).agg(mean_of("2019"), mean_of("2020"))
    return report.withColumn("change", F.col("mean_2020") - F.col("mean_2019"))


def traffic_air_quality_monthly(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    """Monthly Traffic Score beside one city's monthly PM2.5 and temperature.

    Without ``city``, the city with the most readings is used.
    """
    aq = air_quality_table(spark, folder)
    city = _city_or_busiest(aq, city)
    scores = monthly_scores(spark, folder).select(
        F.format_string("%04d-%02d", "year", "month").alias("month"), "traffic_score"
    )
    air = E.monthly_means(E.select_readings(aq, cities=[city]))
    wide = air.groupBy("month").agg(
        F.max(F.when(F.col("env") == "pm25", F.col("avgMedian"))).alias("pm25"),
        F.max(F.when(F.col("env") == "temperature", F.col("avgMedian"))).alias("temperature"),
    )
    return scores.join(wide, "month", "left").select("month", "traffic_score", "pm25", "temperature")


def reconciled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with one spelling for each city, without repeated rows, placed on the map."""
    return cities.reconcile_readings(air_quality_table(spark, folder), places_table(spark, folder))


def weather_adjusted_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's PM2.5 in 2020 against what its relation to the weather in 2019 predicts."""
    return cities.weather_adjusted_pm25(air_quality_table(spark, folder))


def traffic_air_correlation(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    """How changes of daily traffic go with those of each species in one city's air, up to a week later.

    Without ``city``, the city with the most readings is used.
    """
    aq = air_quality_table(spark, folder)
    own = E.as_readings(aq.where(F.col("city") == F.lit(_city_or_busiest(aq, city))))
    air = own.groupBy("env", F.col("reading_date").alias("day")).agg(F.avg("median").alias("value"))
    through = counts_table(spark, folder).where(F.col("movement") == F.lit(THROUGH_MOVEMENT))
    traffic = through.groupBy(F.to_date("read_date").alias("day")).agg(F.sum("volume").alias("value"))
    return cities.traffic_air_correlation(traffic, air)


def _slug(text: str) -> str:
    """Folder-safe name of a city text; the hash keeps texts that differ only in case or spaces apart."""
    import hashlib

    readable = "".join(ch if ch.isascii() and ch.isalnum() else "_" for ch in text)[:40]
    return f"{readable}-{hashlib.sha1(text.encode('utf-8')).hexdigest()[:8]}"
