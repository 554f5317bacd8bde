"""Weather observations: fixed-width parsing, validation, yearly statistics and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import compact_datetime

# 1-based (position, length) of the fixed-width fields.
STATION = (5, 6)
STATION_SUFFIX = (11, 5)
OBSERVED_AT = (16, 12)
YEAR = (16, 4)
TEMPERATURE = (88, 5)
QUALITY = (93, 1)
MIN_LENGTH = 93

# Missing temperature marker, and the quality codes of a good reading.
MISSING_TEMPERATURE = "+9999"
GOOD_QUALITY = ["0", "1", "4", "5", "9"]

STATUSES = ("malformed", "missing", "bad_quality", "valid")


def _cut(field: tuple[int, int]):
    return F.substring(F.col("line"), field[0], field[1])


def weather_parse(lines: DataFrame, col: str = "line") -> DataFrame:
    """Typed fields and a status per line: malformed, missing, bad_quality or valid, in that order.

    For malformed lines the five parsed columns are null. ``observed_at`` is
    null when characters 16-27 are not a real ``yyyyMMddHHmm`` time; it does
    not affect the status.
    """
    src = lines.select(F.col(col).alias("line"))
    temp_text = _cut(TEMPERATURE)
    malformed = (
        (F.length("line") < MIN_LENGTH)
        | ~_cut(YEAR).rlike(r"^[0-9]{4}\z")
        | ~temp_text.rlike(r"^[+-][0-9]{4}\z")
    )
    quality = _cut(QUALITY)
    status = (
        F.when(malformed, F.lit("malformed"))
        .when(temp_text == MISSING_TEMPERATURE, F.lit("missing"))
        .when(~quality.isin(GOOD_QUALITY), F.lit("bad_quality"))
        .otherwise(F.lit("valid"))
    )
    ok = ~malformed
    return src.select(
        F.when(ok, F.concat(_cut(STATION), F.lit("-"), _cut(STATION_SUFFIX))).alias("station_id"),
        F.when(ok, compact_datetime(_cut(OBSERVED_AT))).alias("observed_at"),
        F.when(ok, _cut(YEAR).try_cast("int")).alias("year"),
        F.when(ok, temp_text.try_cast("int")).alias("temperature"),
        F.when(ok, quality).alias("quality"),
        status.alias("status"),
        F.col("line"),
    )


def valid_readings(lines: DataFrame, col: str = "line") -> DataFrame:
    """Only the valid readings of ``weather_parse``."""
    return weather_parse(lines, col).where(F.col("status") == "valid")


def reading_pairs(readings: DataFrame) -> DataFrame:
    """(temperature, line) pairs of valid readings, for the sort jobs."""
    return readings.select("temperature", "line")


def max_temperature(readings: DataFrame) -> DataFrame:
    """Highest temperature per year."""
    return readings.groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def avg_temperature(readings: DataFrame) -> DataFrame:
    """Readings and the truncated (toward zero) integer mean per year; the sum is 64-bit."""
    agg = readings.groupBy("year").agg(
        F.count("*").alias("readings"), F.sum(F.col("temperature").cast("bigint")).alias("_sum")
    )
    # Spark's integral division truncates toward zero.
    mean = F.expr("_sum div readings").cast("int")
    return agg.select("year", "readings", mean.alias("avg_temperature"))


def temperature_extremes(readings: DataFrame) -> DataFrame:
    """One row: highest and lowest temperature (both null without readings)."""
    return readings.agg(F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature"))


def hottest_reading(readings: DataFrame) -> DataFrame:
    """Per year the reading with the highest temperature; the smallest station id wins ties.

    ``min_by`` over a (-temperature, station_id) key is a map-side combinable
    arg-max, so a year with many readings never gathers them in one task.
    """
    key = F.struct((-F.col("temperature")).alias("t"), F.col("station_id").alias("s"))
    best = readings.groupBy("year").agg(F.min(F.struct(key.alias("k"), F.col("temperature"), F.col("station_id"))).alias("_b"))
    return best.select("year", F.col("_b.temperature").alias("temperature"), F.col("_b.station_id").alias("station_id"))


def station_climate(readings: DataFrame) -> DataFrame:
    """Mean and record temperatures per station and calendar month, all years together, from timed readings.

    A record's date is the earliest on which it was observed. Readings come together by year first, so a
    busy station is no burden to one task.
    """
    day, observed = F.to_date("observed_at"), F.col("observed_at").isNotNull()
    yearly = readings.where(observed).groupBy("station_id", F.month(day).alias("month"), F.year(day).alias("_year")).agg(
        F.count("*").alias("_n"),
        F.sum(F.col("temperature").cast("bigint")).alias("_sum"),
        F.min(F.struct((-F.col("temperature")).alias("t"), day.alias("day"))).alias("_high"),
        F.min(F.struct(F.col("temperature").alias("t"), day.alias("day"))).alias("_low"),
    )
    months = yearly.groupBy("station_id", "month").agg(
        F.sum("_n").alias("readings"), F.count("*").alias("years"), (F.sum("_sum") / F.sum("_n")).alias("mean_temperature"),
        F.min("_high").alias("_high"), F.min("_low").alias("_low"),
    )
    return months.select(
        "station_id", "month", "readings", "years", "mean_temperature",
        (-F.col("_high.t")).alias("record_high"), F.col("_high.day").alias("record_high_date"),
        F.col("_low.t").alias("record_low"), F.col("_low.day").alias("record_low_date"),
    )


def temperature_anomalies(readings: DataFrame) -> DataFrame:
    """``(year, month, stations, cells, anomaly)``: how far each month lay from normal, in tenths of a degree.

    A station is compared with its own mean for that calendar month, so it does not matter which stations
    report. Deviations are averaged within squares of five degrees, and these by the area of their latitude.
    Readings without a time or a place on the globe are ignored; a station that moves to another square is a new one.
    """
    thousandths = lambda first, digits: F.when(
        F.substring("line", first, digits + 1).rlike(f"^[+-][0-9]{{{digits}}}\\z"), F.substring("line", first, digits + 1).try_cast("int")
    )
    placed = readings.select(
        "station_id", "temperature", F.year("observed_at").alias("year"), F.month("observed_at").alias("month"),
        thousandths(29, 5).alias("_lat"), thousandths(35, 6).alias("_lon"),
    ).where(F.col("year").isNotNull() & (F.abs("_lat") <= 90_000) & (F.abs("_lon") <= 180_000))
    square = lambda c: F.floor(c / 5000).cast("int")
    row = F.least(square(F.col("_lat")), F.lit(17))
    column = F.when(F.col("_lon") == 180_000, -36).otherwise(square(F.col("_lon")))
    station = ["station_id", "_row", "_column"]
    months = placed.groupBy("station_id", row.alias("_row"), column.alias("_column"), "year", "month").agg(
        F.avg("temperature").alias("_mean")
    )
    normals = months.groupBy(*station, "month").agg(F.avg("_mean").alias("_normal"))
    squares = months.join(normals, [*station, "month"]).groupBy("year", "month", "_row", "_column").agg(
        F.count("*").alias("_stations"), F.avg(F.col("_mean") - F.col("_normal")).alias("_deviation")
    )
    area = F.cos(F.radians(5 * F.col("_row") + 2.5))
    return squares.groupBy("year", "month").agg(
        F.sum("_stations").alias("stations"), F.count("*").alias("cells"),
        (F.sum(F.col("_deviation") * area) / F.sum(area)).alias("anomaly"),
    )


def secondary_sort_max(readings: DataFrame) -> DataFrame:
    """First reading of each year ordered by temperature descending (a ranking window with a group limit)."""
    from pyspark.sql import Window

    w = Window.partitionBy("year").orderBy(F.col("temperature").desc())
    return (
        readings.select("year", "temperature")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("year", "temperature")
    )


def status_summary(parsed: DataFrame) -> DataFrame:
    """Lines per (year, status); malformed lines have a null year."""
    return parsed.groupBy("year", "status").agg(F.count("*").alias("lines"))


def partial_sort(pairs: DataFrame, n: int = 5, key: str = "temperature") -> DataFrame:
    """Hash-partitions into ``n`` partitions by ``key`` and sorts each partition ascending."""
    return pairs.repartition(n, key).sortWithinPartitions(key)


def total_sort(pairs: DataFrame, n: int = 4, key: str = "temperature") -> DataFrame:
    """Range-partitions into ``n`` sampled key ranges, each sorted: partitions in order are ascending."""
    return pairs.repartitionByRange(n, key).sortWithinPartitions(key)


def sample_stored(rows: DataFrame, rate: float, seed: int) -> DataFrame:
    """Rows of a Parquet table, each kept independently with probability ``rate``.

    The choice is a hash of the seed, the row's file and its place there, so
    the same seed gives the same sample however Spark splits the files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return rows.where(F.pmod(place, F.lit(1 << 53)) < F.lit(int(rate * (1 << 53))))


def temperature_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per year (relative rank error about 1/accuracy)."""
    return readings.groupBy("year").agg(
        F.percentile_approx("temperature", 0.5, accuracy).alias("p50"),
        F.percentile_approx("temperature", 0.9, accuracy).alias("p90"),
    )
