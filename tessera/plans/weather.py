"""Weather jobs over ``weather_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import weather
from tessera.sources.tables import read_table

PARTIAL_SORT_FILES = 5
TOTAL_SORT_FILES = 4
SAMPLE_RATE = 0.1
SAMPLE_SEED = 42


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_lines")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return weather.valid_readings(_lines(spark, root))


def weather_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every line cut into fields and labelled with its status."""
    return weather.weather_parse(_lines(spark, root))


def weather_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """(temperature, line) of every valid line."""
    return weather.reading_pairs(_valid(spark, root))


def max_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Highest valid temperature per year."""
    return weather.max_temperature(_valid(spark, root))


def avg_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Readings and truncated mean valid temperature per year."""
    return weather.avg_temperature(_valid(spark, root))


def temperature_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest valid temperature overall."""
    return weather.temperature_extremes(_valid(spark, root))


def hottest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Each year's hottest reading (smallest station on ties)."""
    return weather.hottest_reading(_valid(spark, root))


def secondary_sort_max(spark: SparkSession, root: str) -> DataFrame:
    """Each year's highest temperature by ordering the year's readings."""
    return weather.secondary_sort_max(_valid(spark, root))


def weather_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines per year and parse status."""
    return weather.status_summary(weather.weather_parse(_lines(spark, root)))


def partial_sort_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Valid pairs in 5 hash partitions by temperature, each sorted ascending."""
    return weather.partial_sort(weather.reading_pairs(_valid(spark, root)), PARTIAL_SORT_FILES)


def total_sort_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Valid pairs in 4 ascending key ranges, each sorted."""
    return weather.total_sort(weather.reading_pairs(_valid(spark, root)), TOTAL_SORT_FILES)


def reading_sample(spark: SparkSession, root: str) -> DataFrame:
    """A 10% Bernoulli sample of the valid pairs."""
    sampled = weather.sample_stored(_lines(spark, root), SAMPLE_RATE, SAMPLE_SEED)
    return weather.reading_pairs(weather.valid_readings(sampled))


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile per year."""
    return weather.temperature_quantiles(_valid(spark, root))



def weather_climate_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean and record temperatures of each calendar month per station."""
    return weather.station_climate(weather.valid_readings(read_table(spark, root, "weather_lines")))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """How far each month lay above or below normal, worldwide."""
    return weather.temperature_anomalies(weather.valid_readings(read_table(spark, root, "weather_lines")))


# Reference SQL (DuckDB) stating what each job returns, for tests.
PARSED_SQL = r"""
WITH l AS (
  SELECT line,
    length(line) < 93
      OR NOT regexp_full_match(substring(line, 16, 4), '[0-9]{4}')
      OR NOT regexp_full_match(substring(line, 88, 5), '[+-][0-9]{4}') AS bad
  FROM weather_lines)
SELECT
  CASE WHEN NOT bad THEN substring(line, 5, 6) || '-' || substring(line, 11, 5) END AS station_id,
  CASE WHEN NOT bad AND regexp_full_match(substring(line, 16, 12), '[0-9]{12}')
       THEN try_strptime(substring(line, 16, 12), '%Y%m%d%H%M') END AS observed_at,
  CASE WHEN NOT bad THEN CAST(substring(line, 16, 4) AS INT) END AS year,
  CASE WHEN NOT bad THEN CAST(substring(line, 88, 5) AS INT) END AS temperature,
  CASE WHEN NOT bad THEN substring(line, 93, 1) END AS quality,
  CASE WHEN bad THEN 'malformed'
       WHEN substring(line, 88, 5) = '+9999' THEN 'missing'
       WHEN substring(line, 93, 1) NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality'
       ELSE 'valid' END AS status,
  line
FROM l
"""

VALID_SQL = f"SELECT * FROM ({PARSED_SQL}) p WHERE status = 'valid'"

PREPROCESS_SQL = f"SELECT temperature, line FROM ({VALID_SQL}) v"

MAX_TEMPERATURE_SQL = f"SELECT year, max(temperature) AS max_temperature FROM ({VALID_SQL}) v GROUP BY year"

AVG_TEMPERATURE_SQL = f"""
SELECT year, count(*)::BIGINT AS readings,
       CAST(trunc(sum(temperature::BIGINT) / count(*)) AS INT) AS avg_temperature
FROM ({VALID_SQL}) v GROUP BY year
"""

EXTREMES_SQL = f"SELECT max(temperature) AS max_temperature, min(temperature) AS min_temperature FROM ({VALID_SQL}) v"

HOTTEST_SQL = f"""
WITH v AS ({VALID_SQL}), m AS (SELECT year, max(temperature) AS t FROM v GROUP BY year)
SELECT m.year, m.t AS temperature, min(v.station_id) AS station_id
FROM m JOIN v ON v.year = m.year AND v.temperature = m.t GROUP BY m.year, m.t
"""

SECONDARY_SORT_SQL = f"SELECT year, max(temperature) AS temperature FROM ({VALID_SQL}) v GROUP BY year"

STATUS_SUMMARY_SQL = f"SELECT year, status, count(*)::BIGINT AS lines FROM ({PARSED_SQL}) p GROUP BY year, status"


# Avro record schema of a weather reading.
WEATHER_RECORD_AVRO = (
    '{"type": "record", "name": "WeatherRecord", "fields": ['
    '{"name": "year", "type": "int"}, '
    '{"name": "temperature", "type": "int"}, '
    '{"name": "stationId", "type": "string"}]}'
)


def weather_records(readings: DataFrame) -> DataFrame:
    """Readings shaped as weather records (year, temperature, stationId)."""
    from pyspark.sql import functions as F

    return readings.select(
        F.col("year").cast("int"), F.col("temperature").cast("int"), F.col("station_id").alias("stationId")
    )


def avro_weather_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings written as Avro records and read back with the same schema."""
    from tessera.session import scratch_path
    from tessera.sources.files import read_avro, write_avro

    path = scratch_path(spark, "weather-avro")
    write_avro(weather_records(_valid(spark, root)), path, WEATHER_RECORD_AVRO)
    back = read_avro(spark, path, WEATHER_RECORD_AVRO)
    return back.withColumnRenamed("stationId", "station_id")


AVRO_RECORDS_SQL = f"SELECT year, temperature, station_id FROM ({VALID_SQL}) v"

CLIMATE_SQL = f"""
WITH r AS (SELECT station_id, temperature AS t, CAST(observed_at AS DATE) AS day FROM ({VALID_SQL}) v
           WHERE observed_at IS NOT NULL)
SELECT station_id, CAST(month(day) AS INT) AS month, count(*)::BIGINT AS readings,
  count(DISTINCT year(day))::BIGINT AS years, sum(t) / count(*) AS mean_temperature,
  max(t) AS record_high, arg_min(day, (-t, day)) AS record_high_date,
  min(t) AS record_low, arg_min(day, (t, day)) AS record_low_date
FROM r GROUP BY station_id, month(day)
"""

ANOMALIES_SQL = f"""
WITH p AS (SELECT *, substring(line, 29, 6) AS a, substring(line, 35, 7) AS o FROM ({VALID_SQL}) v WHERE observed_at IS NOT NULL),
g AS (SELECT station_id, temperature, year(observed_at) AS y, month(observed_at) AS m, CAST(a AS INT) AS lat, CAST(o AS INT) AS lon
      FROM p WHERE regexp_full_match(a, '[+-][0-9]{{5}}') AND regexp_full_match(o, '[+-][0-9]{{6}}')),
c AS (SELECT *, least(floor(lat / 5000.0), 17) AS r, CASE WHEN lon = 180000 THEN -36 ELSE floor(lon / 5000.0) END AS k
      FROM g WHERE abs(lat) <= 90000 AND abs(lon) <= 180000),
s AS (SELECT station_id, r, k, y, m, avg(temperature) AS t FROM c GROUP BY ALL),
d AS (SELECT *, t - avg(t) OVER (PARTITION BY station_id, r, k, m) AS dev FROM s),
q AS (SELECT y, m, r, k, count(*) AS n, avg(dev) AS dev, cos(radians(5 * r + 2.5)) AS w FROM d GROUP BY y, m, r, k)
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month, sum(n)::BIGINT AS stations, count(*)::BIGINT AS cells,
  sum(dev * w) / sum(w) AS anomaly
FROM q GROUP BY y, m
"""
