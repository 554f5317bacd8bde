"""Wide-column tables as cell frames, and the reads and filters over them.

A cell frame is a long-format DataFrame
``row_key STRING, family STRING, qualifier STRING, ts BIGINT, value BINARY``,
unique on its first four columns; ``ts`` is the write time in ms and a
missing value is a missing cell. Every filter here is a plain predicate on
``row_key`` or ``family`` so that Parquet scans skip files and row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.binary import bytes_int, bytes_long, bytes_text
from tessera.operators.scan import running_aggregate
from tessera.session import checkpoint_root

CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
COLUMN_KEY = ["row_key", "family", "qualifier"]

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def make_cells(rows: DataFrame, row_key: Column, ts: int | Column, cells: list[tuple[str, str, Column]],
               carry: tuple[str, ...] = ()) -> DataFrame:
    """One cell per (family, qualifier, value) spec and input row; null values make no cell.

    ``carry`` names input columns to keep beside the cell columns.
    """
    specs = [
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), val.cast("binary").alias("value"))
        for fam, qual, val in cells
    ]
    ts_col = ts if isinstance(ts, Column) else F.lit(ts)
    return (
        rows.select(row_key.alias("row_key"), *carry, ts_col.cast("bigint").alias("ts"), F.inline(F.array(*specs)))
        .where(F.col("value").isNotNull())
        .select(*CELL_COLUMNS, *carry)
    )


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Exact repeated cells taken once.

    Cells equal on (row_key, family, qualifier, ts) are copies, so a distinct
    over all five columns removes them; grouping on the value as well keeps
    the de-duplication a hash aggregation (a kept value would need a
    sort-based one).
    """
    return cells.select(*CELL_COLUMNS).distinct()


def newest_values(records: DataFrame, values: Sequence[str], order: Sequence[str], n: int = 1) -> DataFrame:
    """Records without the values that ``n`` later records of the same ``row_key`` have too.

    ``values`` are the columns that cells will be made of, null for no cell, and ``order`` the columns that
    put the records of a row in order of time. What is left makes up to ``n`` cells a column, so that a record
    is shuffled and sorted as one row instead of once for each of its cells. A row should have few records,
    as each is compared with all later ones.
    """
    later = Window.partitionBy("row_key").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    return records.withColumns({v: F.when(F.count(v).over(later) < n, F.col(v)) for v in values})


def cell_versions(cells: DataFrame, n: int | None = 1, values: Sequence[str] = ()) -> DataFrame:
    """The newest ``n`` versions of every column; ``None`` keeps all.

    With ``values``, the columns are still side by side in records of (row_key, ts); see ``newest_values``.
    """
    if n is None:
        return cells
    if values:
        return newest_values(cells, values, ["ts"], n)
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("ts").desc())
    return cells.withColumn("_v", F.row_number().over(w)).where(F.col("_v") <= n).drop("_v")


def latest_cells(cells: DataFrame, values: Sequence[str] = ()) -> DataFrame:
    """The newest version of every column; ``values`` as in ``cell_versions``."""
    return cell_versions(cells, 1, values)


# ------------------------------------------------------------------ key reads


def cell_get_keys(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Latest cells of the listed row keys (a literal ``isin``, pushed into the scan)."""
    return latest_cells(cells.where(F.col("row_key").isin(list(keys))))


def cell_get(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest cells answering get requests ``(action_id, row_key, family, qualifier)``.

    A null family asks for the whole row, a null qualifier for one family.
    The table is read once and narrowed to the requested rows before their
    versions are ranked. Each cell is then offered under its row, its family
    and its column, so all requests are answered by one equi-join and a column
    request never meets the other cells of a wide row.
    """
    family, qualifier = F.col("family"), F.col("qualifier")
    level = F.when(family.isNull(), 0).when(qualifier.isNull(), 1).otherwise(2)
    requested = requests.select(
        "action_id", "row_key", level.alias("_level"),
        F.coalesce(family, F.lit("")).alias("_family"),
        F.when(family.isNull() | qualifier.isNull(), "").otherwise(qualifier).alias("_qualifier"),
    )
    latest = latest_cells(cells.join(requests.select("row_key").distinct(), "row_key", "left_semi"))
    names = [(F.lit(0), F.lit(""), F.lit("")), (F.lit(1), family, F.lit("")), (F.lit(2), family, qualifier)]
    offers = [F.struct(n.alias("_level"), f.alias("_family"), q.alias("_qualifier")) for n, f, q in names]
    offered = latest.select(*CELL_COLUMNS, F.inline(F.array(*offers)))
    return offered.join(requested, ["row_key", "_level", "_family", "_qualifier"]).select("action_id", *CELL_COLUMNS)


def cell_exists(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """``(action_id, row_key, found)``: whether the table holds any cell of each requested key.

    Only the row-key column is read, and only requested keys are de-duplicated.
    """
    wanted = requests.select("row_key").distinct()
    present = cells.select("row_key").join(wanted, "row_key", "left_semi").distinct().withColumn("found", F.lit(True))
    return (
        requests.select("action_id", "row_key")
        .join(present, "row_key", "left")
        .select("action_id", "row_key", F.coalesce(F.col("found"), F.lit(False)).alias("found"))
    )


def cell_range(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` (either bound may be open)."""
    out = cells
    if start is not None:
        out = out.where(F.col("row_key") >= F.lit(start))
    if stop is not None:
        out = out.where(F.col("row_key") < F.lit(stop))
    return out


def cell_project(cells: DataFrame, families: list[str] = (), columns: list[str] = ()) -> DataFrame:
    """Whole families plus single ``family:qualifier`` columns; nothing else."""
    cond = F.col("family").isin(list(families)) if families else F.lit(False)
    for spec in columns:
        fam, qual = spec.split(":", 1)
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return cells.where(cond)


COMPARE_OPS = ("LESS", "LESS_OR_EQUAL", "EQUAL", "NOT_EQUAL", "GREATER_OR_EQUAL", "GREATER", "NO_OP")


def _compare(c: Column, op: str, value: str | None) -> Column:
    if op not in COMPARE_OPS:
        raise ValueError(f"unknown compare operator {op!r}")
    if op == "NO_OP" or value is None:
        return F.lit(False)
    v = F.lit(value)
    return {
        "LESS": c < v,
        "LESS_OR_EQUAL": c <= v,
        "EQUAL": c == v,
        "NOT_EQUAL": c != v,
        "GREATER_OR_EQUAL": c >= v,
        "GREATER": c > v,
    }[op]


def row_filter_compare(cells: DataFrame, op: str, key: str | None) -> DataFrame:
    """Cells whose row key compares to ``key`` (byte order) by ``op``; NO_OP or a null key match nothing."""
    return cells.where(_compare(F.col("row_key"), op, key))


def row_filter_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Cells whose row key starts with ``prefix`` (pushed into the Parquet scan)."""
    return cells.where(F.col("row_key").startswith(prefix))


def row_filter_regex(cells: DataFrame, pattern: str) -> DataFrame:
    """Cells whose row key contains a match of a Java regular expression."""
    return cells.where(F.col("row_key").rlike(pattern))


def family_filter(cells: DataFrame, op: str, family: str | None) -> DataFrame:
    """Cells whose family name compares to ``family`` by ``op``."""
    return cells.where(_compare(F.col("family"), op, family))


def _after_prefix(prefix: str) -> str | None:
    """The least string after all that start with ``prefix``; None if there is none."""
    prefix = prefix.rstrip("\U0010ffff")
    if not prefix:
        return None
    following = ord(prefix[-1]) + 1
    # Surrogates are no characters of their own.
    return prefix[:-1] + chr(0xE000 if following == 0xD800 else following)


def cell_page(cells: DataFrame, start: str | None, size: int) -> DataFrame:
    """All cells of the first ``size`` row keys from ``start`` on; the limit counts rows.

    The page's last key is looked for among the keys that share all but the last
    character of ``start``, then in wider and wider ranges until the page is
    full. Each range is pushed into the scan, so the keys read grow with the
    page and not with the table. This runs at once; the page itself is then a
    key range, read from the files that hold it.
    """
    if start is None:
        start = cells.agg(F.min("row_key")).first()[0] or ""
    for length in range(len(start) - 1, -2, -1):
        stop = _after_prefix(start[:length]) if length > 0 else None
        keys = cell_range(cells, start, stop).select("row_key").distinct().orderBy("row_key").limit(size)
        found, last = keys.agg(F.count("*"), F.max("row_key")).first()
        if found == size or stop is None:
            break
    return cell_range(cells, start, None).where(F.col("row_key") <= F.lit(last))


# Cells of one row that a task can put in order.
WIDE_ROW = 1_000_000


def cell_chunks(cells: DataFrame, n: int, wide_row: int = WIDE_ROW) -> DataFrame:
    """Numbers each row's cells by (family, qualifier, ts descending) and adds
    ``chunk = (number - 1) div n``.

    A row of more than ``wide_row`` cells is numbered by many tasks, which
    see its keys and not its values. Cells are distinct.
    """
    wide = cells.groupBy("row_key").agg(F.count("*").alias("_n")).where(F.col("_n") > wide_row).select("row_key")
    order = [(F.col("family"), False), (F.col("qualifier"), False), (F.col("ts"), True)]
    in_row = Window.partitionBy("row_key").orderBy("family", "qualifier", F.col("ts").desc())
    numbered = cells.join(wide, "row_key", "left_anti").withColumn("_number", F.row_number().over(in_row))
    if not wide.isEmpty():
        spread = cells.join(wide, "row_key", "left_semi")
        keys = [*COLUMN_KEY, "ts"]
        numbers = running_aggregate(spread.select(*keys), ["row_key"], order, F.lit(1).cast("bigint"), "sum", "_number")
        numbered = numbered.unionByName(spread.join(numbers, keys))
    return numbered.withColumn("chunk", ((F.col("_number") - 1) / n).cast("int")).drop("_number")


# ------------------------------------------------------------------ decoding

DECODERS = {"string": bytes_text, "int": bytes_int, "long": bytes_long}


def cells_to_rows(cells: DataFrame, mapping: dict[str, tuple[str, str, str]],
                  defaults: dict[str, object] | None = None) -> DataFrame:
    """One typed row per row key from the newest version of each mapped cell.

    ``mapping`` maps an output column to (family, qualifier, type) with type
    string, int or long. A column is null when its newest value has the wrong
    length for the type, and has its value in ``defaults`` (else null) when the
    cell is absent.
    """
    defaults = defaults or {}
    aggs = []
    for name, (fam, qual, type_) in mapping.items():
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        newest = F.max_by(F.when(hit, F.struct(F.col("value").alias("v"))), F.when(hit, F.col("ts")))
        value = DECODERS[type_](newest["v"])
        if name in defaults:
            value = F.when(newest.isNull(), F.lit(defaults[name])).otherwise(value)
        aggs.append(value.alias(name))
    # One aggregation over all cells: rows without any mapped cell still get a row.
    return cells.groupBy("row_key").agg(*aggs).select("row_key", *mapping.keys())


def split_points(cells: DataFrame, n: int) -> DataFrame:
    """``n - 1`` row keys cutting the table into ``n`` key ranges of nearly equal cell counts.

    Cells are counted per row key; a distributed running sum in key order
    gives each key the number of cells before it, and boundary ``i`` is the
    first key with at least ``i * N / n`` cells before it. A row is never cut:
    one with more cells than a range should hold gets a range of its own, and
    the other keys share the remaining ranges evenly. With fewer than ``n``
    keys, every key but the first is a boundary.
    """
    checkpoint_root(cells.sparkSession)
    per_key = cells.groupBy("row_key").agg(F.count("*").alias("_c")).withColumn("_all", F.lit(0)).checkpoint()
    rest, ranges = per_key.agg(F.coalesce(F.sum("_c"), F.lit(0))).first()[0], n
    for (count,) in per_key.select("_c").orderBy(F.desc("_c")).limit(n - 1).collect():
        if count * ranges <= rest:
            break
        rest, ranges = rest - count, ranges - 1
    # In units of 1 / ranges cells, each range holds ``rest``, and so does a row of its own.
    whole = F.lit(max(rest, 1)).cast("bigint")
    weight = F.least(F.col("_c") * ranges, whole)
    running = running_aggregate(per_key, ["_all"], [(F.col("row_key"), False)], weight, "sum", "_cum")
    firsts = running.withColumn("_slot", F.floor((F.col("_cum") - weight) / whole)).where("_slot >= 1")
    keys = firsts.groupBy("_slot").agg(F.min("row_key").alias("split_key")).select("split_key")
    # At most n - 1 keys: ordering them in one task is bounded by n.
    return keys.select(F.row_number().over(Window.orderBy("split_key")).cast("int").alias("split_no"), "split_key")
