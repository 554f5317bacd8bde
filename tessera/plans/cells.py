"""Reads, filters and changes over the profile cell table and its change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cells as C
from tessera.operators import changes as M
from tessera.sources.tables import read_table

RANGE = ("0100000100", "0100050000")
PROJECT_FAMILIES = ["jobs"]
PROJECT_COLUMNS = ["info:name"]
VERSIONS = 2
COMPARE = ("LESS", "0100000100")
PREFIX = "01000001"
PATTERN = "2[0-9]1"
FAMILY_COMPARE = ("GREATER_OR_EQUAL", "jobs")
PAGE = ("0100000100", 100)
CHUNK = 10
KEEP_FAMILIES = ["info", "jobs"]

# Typed columns of a profile row: name -> (family, qualifier, type).
PROFILE_COLUMNS = {
    "name": ("info", "name", "string"),
    "age": ("info", "age", "int"),
    "gender": ("info", "gender", "string"),
    "version": ("info", "version", "int"),
    "hits": ("stats", "hits", "long"),
}


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return C.distinct_cells(read_table(spark, root, "profile_cells"))


def _actions(spark: SparkSession, root: str, op: str) -> DataFrame:
    return read_table(spark, root, "cell_actions").where(F.col("op") == op)


def cell_get(spark: SparkSession, root: str) -> DataFrame:
    """Newest cells answering each get request (row, family or column scope)."""
    return C.cell_get(_cells(spark, root), _actions(spark, root, "get"))


def cell_exists(spark: SparkSession, root: str) -> DataFrame:
    """Whether each get request's row key has any cell."""
    return C.cell_exists(read_table(spark, root, "profile_cells"), _actions(spark, root, "get"))


def cell_range(spark: SparkSession, root: str) -> DataFrame:
    """Cells in the half-open key range."""
    return C.cell_range(_cells(spark, root), *RANGE)


def cell_project(spark: SparkSession, root: str) -> DataFrame:
    """The jobs family plus the info:name column."""
    return C.cell_project(_cells(spark, root), PROJECT_FAMILIES, PROJECT_COLUMNS)


def cell_versions(spark: SparkSession, root: str) -> DataFrame:
    """The two newest versions of every column."""
    return C.cell_versions(_cells(spark, root), VERSIONS)


def row_filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose row key is less than the given key."""
    return C.row_filter_compare(_cells(spark, root), *COMPARE)


def row_filter_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose row key starts with the prefix."""
    return C.row_filter_prefix(_cells(spark, root), PREFIX)


def row_filter_regex(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose row key contains a match of the pattern."""
    return C.row_filter_regex(_cells(spark, root), PATTERN)


def family_filter(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose family name sorts at or after jobs."""
    return C.family_filter(_cells(spark, root), *FAMILY_COMPARE)


def cell_page(spark: SparkSession, root: str) -> DataFrame:
    """All cells of the first 100 row keys from the start key on."""
    return C.cell_page(_cells(spark, root), *PAGE)


def cell_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Every cell with its chunk of at most ten cells within its row."""
    return C.cell_chunks(_cells(spark, root), CHUNK)


def cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """One typed profile row per row key."""
    return C.cells_to_rows(read_table(spark, root, "profile_cells"), PROFILE_COLUMNS)


def retain_families(spark: SparkSession, root: str) -> DataFrame:
    """The table without the stats family."""
    return M.retain_families(_cells(spark, root), KEEP_FAMILIES)


def cell_put(spark: SparkSession, root: str) -> DataFrame:
    """The table after the put requests, one version per column."""
    return M.cell_put(_cells(spark, root), _actions(spark, root, "put"), versions=1)


def cell_delete(spark: SparkSession, root: str) -> DataFrame:
    """The table after the row, family and column deletes."""
    return M.cell_delete(read_table(spark, root, "profile_cells"), _actions(spark, root, "delete"))


def check_and_put(spark: SparkSession, root: str) -> DataFrame:
    """The table after the puts whose guard holds."""
    return M.check_and_put(_cells(spark, root), _actions(spark, root, "check_put"))


def check_and_delete(spark: SparkSession, root: str) -> DataFrame:
    """The table after the deletes whose guard holds."""
    return M.check_and_delete(read_table(spark, root, "profile_cells"), _actions(spark, root, "check_delete"))


def cell_increment(spark: SparkSession, root: str) -> DataFrame:
    """New values of the incremented counters."""
    return M.cell_increment(_cells(spark, root), _actions(spark, root, "increment"))


def cell_batch(spark: SparkSession, root: str) -> DataFrame:
    """Get results of the batched puts, deletes and gets; the table after the last batch is written."""
    from tessera.session import scratch_path
    from tessera.sources.cells import bulk_load

    actions = read_table(spark, root, "cell_actions").where(F.col("op").isin("put", "delete", "get"))
    table, results = M.cell_batch(_cells(spark, root), actions)
    bulk_load(table, scratch_path(spark, "cell-batch"))
    return results


def cell_batch_table(spark: SparkSession, root: str) -> DataFrame:
    """The table after the last batch of puts and deletes."""
    actions = read_table(spark, root, "cell_actions").where(F.col("op").isin("put", "delete"))
    table, _ = M.cell_batch(_cells(spark, root), actions)
    return table


def cell_change_replay(spark: SparkSession, root: str) -> DataFrame:
    """The table after the whole change log in order, guards and counters included, published as a new version."""
    from tessera.plans.jobs import replay_job
    from tessera.session import scratch_path
    from tessera.sources.cells import read_cells

    published = scratch_path(spark, "replayed-cells")
    path = replay_job(read_table(spark, root, "profile_cells"), read_table(spark, root, "cell_actions"), published, 1)
    return read_cells(spark, path)


def family_copy(spark: SparkSession, root: str) -> DataFrame:
    """The info family copied into an empty target table."""
    from tessera.sources.cells import empty_cells

    return M.family_copy(read_table(spark, root, "profile_cells"), empty_cells(spark), "info")


# Reference SQL (DuckDB) stating what each job returns, for tests.
DISTINCT_CELLS_SQL = "SELECT DISTINCT row_key, family, qualifier, ts, value FROM profile_cells"

LATEST_CELLS_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS r
  FROM ({DISTINCT_CELLS_SQL}) d) t WHERE r = 1
"""

CELL_RANGE_SQL = f"SELECT * FROM ({DISTINCT_CELLS_SQL}) d WHERE row_key >= '{RANGE[0]}' AND row_key < '{RANGE[1]}'"

CELL_PROJECT_SQL = f"""
SELECT * FROM ({DISTINCT_CELLS_SQL}) d WHERE family = 'jobs' OR (family = 'info' AND qualifier = 'name')
"""

CELL_VERSIONS_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS r
  FROM ({DISTINCT_CELLS_SQL}) d) t WHERE r <= {VERSIONS}
"""

ROW_FILTER_COMPARE_SQL = f"SELECT * FROM ({DISTINCT_CELLS_SQL}) d WHERE row_key < '{COMPARE[1]}'"

ROW_FILTER_PREFIX_SQL = f"SELECT * FROM ({DISTINCT_CELLS_SQL}) d WHERE starts_with(row_key, '{PREFIX}')"

ROW_FILTER_REGEX_SQL = f"SELECT * FROM ({DISTINCT_CELLS_SQL}) d WHERE regexp_matches(row_key, '{PATTERN}')"

FAMILY_FILTER_SQL = f"SELECT * FROM ({DISTINCT_CELLS_SQL}) d WHERE family >= '{FAMILY_COMPARE[1]}'"

CELL_PAGE_SQL = f"""
WITH d AS ({DISTINCT_CELLS_SQL}),
k AS (SELECT DISTINCT row_key FROM d WHERE row_key >= '{PAGE[0]}' ORDER BY row_key LIMIT {PAGE[1]})
SELECT d.* FROM d JOIN k USING (row_key)
"""

CELL_CHUNKS_SQL = f"""
SELECT row_key, family, qualifier, ts, value,
  CAST((row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier, ts DESC) - 1) // {CHUNK} AS INT) AS chunk
FROM ({DISTINCT_CELLS_SQL}) d
"""

RETAIN_FAMILIES_SQL = f"SELECT * FROM ({DISTINCT_CELLS_SQL}) d WHERE family IN ('info', 'jobs')"

CELLS_TO_ROWS_SQL = f"""
WITH l AS ({LATEST_CELLS_SQL}),
k AS (SELECT DISTINCT row_key FROM profile_cells),
v AS (SELECT row_key,
  max(CASE WHEN family = 'info' AND qualifier = 'name' THEN decode(value) END) AS name,
  max(CASE WHEN family = 'info' AND qualifier = 'age' AND octet_length(value) = 4
      THEN CAST(CAST(('x' || hex(value)) AS BIT) AS INT) END) AS age,
  max(CASE WHEN family = 'info' AND qualifier = 'gender' THEN decode(value) END) AS gender,
  max(CASE WHEN family = 'info' AND qualifier = 'version' AND octet_length(value) = 4
      THEN CAST(CAST(('x' || hex(value)) AS BIT) AS INT) END) AS version,
  max(CASE WHEN family = 'stats' AND qualifier = 'hits' AND octet_length(value) = 8
      THEN CAST(CAST(('x' || hex(value)) AS BIT) AS BIGINT) END) AS hits
  FROM l GROUP BY row_key)
SELECT k.row_key, name, age, gender, version, hits FROM k LEFT JOIN v USING (row_key)
"""

CELL_EXISTS_SQL = """
SELECT a.action_id, a.row_key, EXISTS (SELECT 1 FROM profile_cells c WHERE c.row_key = a.row_key) AS found
FROM cell_actions a WHERE a.op = 'get'
"""

CELL_GET_SQL = f"""
SELECT a.action_id, l.row_key, l.family, l.qualifier, l.ts, l.value
FROM cell_actions a JOIN ({LATEST_CELLS_SQL}) l
  ON l.row_key = a.row_key AND (a.family IS NULL OR l.family = a.family)
 AND (a.family IS NULL OR a.qualifier IS NULL OR l.qualifier = a.qualifier)
WHERE a.op = 'get'
"""

CELL_PUT_SQL = f"""
WITH s AS (SELECT *, 0 AS src, NULL::BIGINT AS aid FROM ({DISTINCT_CELLS_SQL}) d),
p AS (SELECT row_key, family, qualifier, ts, value, 1 AS src, action_id AS aid FROM cell_actions
      WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
u AS (SELECT * FROM s UNION ALL SELECT * FROM p)
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, src DESC, aid DESC) AS r
  FROM u) t WHERE r = 1
"""

CELL_DELETE_SQL = f"""
WITH d AS (SELECT * FROM cell_actions WHERE op = 'delete'),
k AS (SELECT row_key, family, qualifier, count(*) AS k FROM d WHERE family IS NOT NULL AND qualifier IS NOT NULL
      GROUP BY ALL),
c AS (SELECT x.*, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS r
      FROM ({DISTINCT_CELLS_SQL}) x)
SELECT c.row_key, c.family, c.qualifier, c.ts, c.value FROM c
LEFT JOIN k ON k.row_key = c.row_key AND k.family = c.family AND k.qualifier = c.qualifier
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.family IS NULL AND d.row_key = c.row_key)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.family = c.family AND d.qualifier IS NULL AND d.row_key = c.row_key)
  AND c.r > coalesce(k.k, 0)
"""

_GUARD_SQL = f"""
SELECT a.* FROM cell_actions a
LEFT JOIN ({LATEST_CELLS_SQL}) g
  ON g.row_key = a.row_key AND g.family = a.guard_family AND g.qualifier = a.guard_qualifier
WHERE a.op = '{{op}}' AND ((a.guard_value IS NULL AND g.value IS NULL) OR g.value = a.guard_value)
"""

CHECK_AND_PUT_SQL = f"""
WITH s AS (SELECT *, 0 AS src, NULL::BIGINT AS aid FROM ({DISTINCT_CELLS_SQL}) d),
p AS (SELECT row_key, family, qualifier, ts, value, 1 AS src, action_id AS aid
      FROM ({_GUARD_SQL.format(op='check_put')}) g
      WHERE family IS NOT NULL AND qualifier IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
u AS (SELECT * FROM s UNION ALL SELECT * FROM p)
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, src DESC, aid DESC) AS r
  FROM u) t WHERE r = 1
"""

CHECK_AND_DELETE_SQL = CELL_DELETE_SQL.replace(
    "WITH d AS (SELECT * FROM cell_actions WHERE op = 'delete')",
    f"WITH d AS ({_GUARD_SQL.format(op='check_delete')})",
)

CELL_INCREMENT_SQL = f"""
WITH i AS (SELECT row_key, family, qualifier, sum(delta) AS d, max(ts) AS ts FROM cell_actions
           WHERE op = 'increment' GROUP BY ALL),
l AS ({LATEST_CELLS_SQL})
SELECT i.row_key, i.family, i.qualifier, i.ts,
  (coalesce(CASE WHEN octet_length(l.value) = 8 THEN CAST(CAST(('x' || hex(l.value)) AS BIT) AS BIGINT) END, 0)
   + i.d)::BIGINT AS value
FROM i LEFT JOIN l ON l.row_key = i.row_key AND l.family = i.family AND l.qualifier = i.qualifier
"""

FAMILY_COPY_SQL = f"SELECT * FROM ({LATEST_CELLS_SQL}) l WHERE family = 'info'"


BULK_FILES_PER_FAMILY = 8
SPLITS = 8


def cell_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Writes the profile cells in the sorted bulk-load layout and reads them back."""
    from tessera.session import scratch_path
    from tessera.sources.cells import bulk_load, read_cells

    path = scratch_path(spark, "cell-bulk-load")
    bulk_load(_cells(spark, root), path, BULK_FILES_PER_FAMILY)
    return read_cells(spark, path)


def cell_split_points(spark: SparkSession, root: str) -> DataFrame:
    """Seven row keys splitting the profile cells into eight ranges of similar size."""
    return C.split_points(_cells(spark, root), SPLITS)


BULK_LOAD_SQL = DISTINCT_CELLS_SQL
