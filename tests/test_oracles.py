"""Each job compared with reference SQL over the same tables, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from tessera.plans import books, cells, certifications, imports, logins, text, users, weather
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (text.tokenize, text.TOKENS_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.token_counter, text.TOKEN_COUNTER_SQL),
    (weather.weather_parse, weather.PARSED_SQL),
    (weather.weather_preprocess, weather.PREPROCESS_SQL),
    (weather.max_temperature, weather.MAX_TEMPERATURE_SQL),
    (weather.avg_temperature, weather.AVG_TEMPERATURE_SQL),
    (weather.temperature_extremes, weather.EXTREMES_SQL),
    (weather.hottest_reading, weather.HOTTEST_SQL),
    (weather.secondary_sort_max, weather.SECONDARY_SORT_SQL),
    (weather.weather_status_summary, weather.STATUS_SUMMARY_SQL),
    (weather.weather_climate_table, weather.CLIMATE_SQL),
    (weather.temperature_anomalies, weather.ANOMALIES_SQL),
    (logins.rolling_active_users, logins.ROLLING_USERS_SQL),
    (users.user_profile_snapshot, users.USER_PROFILE_SQL),
    (users.user_retention, users.RETENTION_SQL),
    (weather.partial_sort_temperature, weather.PREPROCESS_SQL),
    (weather.total_sort_temperature, weather.PREPROCESS_SQL),
    (logins.login_log_parse, logins.LOG_PARSE_SQL),
    (logins.logins_per_user, logins.LOGINS_PER_USER_SQL),
    (logins.login_totals, logins.LOGIN_TOTALS_SQL),
    (logins.logins_per_device, logins.LOGINS_PER_DEVICE_SQL),
    (logins.login_days, logins.LOGIN_DAYS_SQL),
    (logins.login_normalize, logins.NORMALIZE_SQL),
    (logins.login_text_export, logins.TEXT_EXPORT_SQL),
    (logins.first_per_key, logins.FIRST_PER_KEY_SQL),
    (logins.login_document_scan, logins.DOCUMENT_SCAN_SQL),
    (logins.daily_active_users, logins.DAU_SQL),
    (logins.logins_in_period, logins.LOGINS_IN_PERIOD_SQL),
    (logins.login_streaks, logins.STREAKS_SQL),
    (certifications.school_lookup, certifications.SCHOOL_LOOKUP_SQL),
    (certifications.lookup_join, certifications.LOOKUP_JOIN_SQL),
    (certifications.users_by_province, certifications.USERS_BY_PROVINCE_SQL),
    (certifications.users_by_role, certifications.USERS_BY_ROLE_SQL),
    (certifications.users_by_role_distinct, certifications.USERS_BY_ROLE_DISTINCT_SQL),
    (cells.cell_range, cells.CELL_RANGE_SQL),
    (cells.cell_project, cells.CELL_PROJECT_SQL),
    (cells.cell_versions, cells.CELL_VERSIONS_SQL),
    (cells.row_filter_compare, cells.ROW_FILTER_COMPARE_SQL),
    (cells.row_filter_prefix, cells.ROW_FILTER_PREFIX_SQL),
    (cells.row_filter_regex, cells.ROW_FILTER_REGEX_SQL),
    (cells.family_filter, cells.FAMILY_FILTER_SQL),
    (cells.cell_page, cells.CELL_PAGE_SQL),
    (cells.cell_chunks, cells.CELL_CHUNKS_SQL),
    (cells.retain_families, cells.RETAIN_FAMILIES_SQL),
    (cells.cells_to_rows, cells.CELLS_TO_ROWS_SQL),
    (cells.cell_exists, cells.CELL_EXISTS_SQL),
    (cells.cell_get, cells.CELL_GET_SQL),
    (cells.cell_put, cells.CELL_PUT_SQL),
    (cells.cell_delete, cells.CELL_DELETE_SQL),
    (cells.check_and_put, cells.CHECK_AND_PUT_SQL),
    (cells.check_and_delete, cells.CHECK_AND_DELETE_SQL),
    (cells.cell_increment, cells.CELL_INCREMENT_SQL),
    (cells.family_copy, cells.FAMILY_COPY_SQL),
    (books.book_upsert, books.BOOK_UPSERT_SQL),
    (books.book_delete, books.BOOK_DELETE_SQL),
]

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = data_dir() / request.param
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder, con = scale
    assert_same(job(spark, str(folder)), con, sql)


IMPORT_CASES = [
    (imports.login_import, imports.LOGIN_IMPORT_SQL),
    (imports.login_document_import, imports.DOCUMENT_IMPORT_SQL),
    (imports.login_import_combined, imports.LOGIN_IMPORT_COMBINED_SQL),
    (imports.user_import, imports.USER_IMPORT_SQL),
    (imports.certify_import, imports.CERTIFY_IMPORT_SQL),
    (imports.certify_import_enriched, imports.CERTIFY_IMPORT_ENRICHED_SQL),
    (imports.tsv_import, imports.TSV_IMPORT_SQL),
    (imports.login_secondary_index, imports.SECONDARY_INDEX_SQL),
    (imports.login_ingest_quarantine, imports.QUARANTINE_SQL),
    (imports.login_merge_incremental, imports.WEEKLY_MERGE_SQL),
    (books.book_catalog, books.BOOK_CATALOG_SQL),
    (cells.cell_bulk_load, cells.BULK_LOAD_SQL),
    (weather.avro_weather_records, weather.AVRO_RECORDS_SQL),
    (certifications.table_range_export, certifications.TABLE_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", IMPORT_CASES, ids=[c[0].__name__ for c in IMPORT_CASES])
def test_import_matches_sql(spark, scale, job, sql):
    folder, con = scale
    assert_same(job(spark, str(folder)), con, sql)


ZONE_SENSITIVE = [
    (logins.daily_active_users, logins.DAU_SQL),
    (logins.login_normalize, logins.NORMALIZE_SQL),
    (logins.login_days, logins.LOGIN_DAYS_SQL),
    (logins.logins_in_period, logins.LOGINS_IN_PERIOD_SQL),
    (logins.login_streaks, logins.STREAKS_SQL),
    (certifications.users_by_role, certifications.USERS_BY_ROLE_SQL),
    (certifications.table_range_export, certifications.TABLE_EXPORT_SQL),
    (imports.login_import, imports.LOGIN_IMPORT_SQL),
    (imports.login_document_import, imports.DOCUMENT_IMPORT_SQL),
    (imports.user_import, imports.USER_IMPORT_SQL),
    (imports.certify_import, imports.CERTIFY_IMPORT_SQL),
    (weather.weather_parse, weather.PARSED_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_SENSITIVE, ids=[c[0].__name__ for c in ZONE_SENSITIVE])
def test_results_ignore_session_time_zone(spark, job, sql):
    folder = data_dir() / "odd"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same(job(spark, str(folder)), duck(folder), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
