"""Layer storage: Parquet folders of named tables with declared schemas.

A layer is a folder holding one sub-folder per table. Facts are partitioned
by ``month_index`` (bronze: by ``plant_id``); dimensions are unpartitioned.

Writes never gather a partition value into one task: a month-partitioned fact
is rebalanced by month first, and adaptive execution splits any month larger
than the advisory partition size, so each month becomes a few right-sized
files instead of one huge task or thousands of tiny files. Reads always
declare the schema, so partition values keep their string form (``007``).

Overwrite modes are set per write, never on the session: a full rebuild
replaces the whole table; a month refresh replaces only the months it
writes (dynamic partition overwrite) and empties refreshed months that no
longer have rows by overwriting that month's folder with an empty result.
Plain Parquet has no transaction log, so writes to two tables are not atomic
together; every writer here is idempotent, so rerunning after a failure
gives the same stored tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "month_index"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # the folder of rows whose partition column is NULL


def table_dir(layer_dir: str, name: str) -> str:
    return f"{layer_dir.rstrip('/')}/{name}"


def read_stored(spark: SparkSession, layer_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, columns in schema order."""
    df = spark.read.schema(schema).parquet(table_dir(layer_dir, name))
    return df.select(*schema.fieldNames())


def write_table(df: DataFrame, layer_dir: str, name: str, partition_by: str | None = None,
                rebalance: bool = False) -> str:
    """Replace a whole table. Optionally partitioned, optionally rebalanced on the partition column."""
    path = table_dir(layer_dir, name)
    if partition_by and rebalance:
        df = df.hint("rebalance", partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path


def write_fact(df: DataFrame, layer_dir: str, name: str, rebalance: bool = True) -> str:
    """Replace a month-partitioned fact (every month is rewritten; vanished months disappear).

    Without ``rebalance`` each task writes the months it holds, which suits rows that come
    straight from files by month.
    An unfinished merge into the fact is void then.
    """
    if exists(df.sparkSession, table_dir(layer_dir, f"{name}_merging_values")):
        _store_open_values(df.sparkSession, layer_dir, name, MONTH, [])
    return write_table(df, layer_dir, name, MONTH, rebalance)


def overwrite_partitions(df: DataFrame, layer_dir: str, name: str, column: str,
                         values: Iterable, present: Iterable | Callable[[], Iterable] | None = None,
                         rebalance: bool = True) -> None:
    """Replace the given partitions of a table, leaving every other partition's files alone.

    ``df`` must hold only rows of those partition values. Partitions with rows
    are replaced by one dynamic-overwrite write; partitions without rows are
    emptied by overwriting their folder with an empty result. ``present`` (the
    values ``df`` has rows for) may be given when the caller knows it cheaply,
    e.g. from the partition values of the input; otherwise it is computed. A
    function for it runs beside the write.
    Partition values are integers here (months) or NULL.
    """
    values = set(values)
    path = table_dir(layer_dir, name)
    find = present if callable(present) else lambda: present
    if present is None:
        find = lambda: [r[column] for r in df.select(column).distinct().collect()]
    rows = df.hint("rebalance", column) if rebalance else df
    done = run_concurrently({"present": find, "write": lambda: rows.write.mode("overwrite")
                             .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)})
    present = set(done["present"])
    empty = df.limit(0).drop(column)
    for v in values:
        if v not in present:
            empty.write.mode("overwrite").parquet(f"{path}/{column}={NO_VALUE if v is None else v}")


def in_partitions(column: str, values: Iterable) -> Column:
    """Whether a row is in one of the partitions; NULL is a partition like any other."""
    values = set(values)
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def partition_values(spark: SparkSession, layer_dir: str, name: str) -> list[int]:
    """The values of a table's partition folders, NULL aside. Emptied partitions keep their folder."""
    at = spark._jvm.org.apache.hadoop.fs.Path(table_dir(layer_dir, name))
    folders = at.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(at)
    values = [f.getPath().getName().partition("=")[2] for f in folders]
    return sorted(int(v) for v in values if v and v != NO_VALUE)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table or file is there. A failing store raises instead of looking empty."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a single file, not a folder."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return exists(spark, path) and at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder, in any store that Spark reads; 0 if nothing is there."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(at).getLength() if exists(spark, path) else 0


@dataclass(frozen=True)
class Merged:
    """What a merge rewrote: the partition values, those left with rows, and their new rows."""

    values: list
    present: list
    content: DataFrame | None


def merge_by_key(spark: SparkSession, layer_dir: str, name: str, schema: T.StructType, key: str,
                 partition: str, touched: DataFrame, fresh: DataFrame,
                 then: Callable[[Merged], object] | None = None) -> Merged:
    """Replace the stored rows of touched keys by their fresh rows (absent = deleted).

    Only partitions in which a row changes, comes or goes are rewritten.
    Their new contents are first stored beside the table, then the list of their values,
    and only then is the table overwritten and ``then`` called, e.g. to update what is
    derived from these partitions. A merge that is stopped after the list is stored is
    completed by the next one, ``then`` included; one stopped earlier has changed
    nothing. Applying the same merge twice gives the same table.
    """
    complete_merge(spark, layer_dir, name, schema, partition, then)
    stored = read_stored(spark, layer_dir, name, schema)
    fresh = fresh.select(*schema.fieldNames()).checkpoint()
    sides = stored.join(touched, key, "left_semi").withColumn("_sign", F.lit(-1)).unionByName(fresh.withColumn("_sign", F.lit(1)))
    changed = sides.groupBy(*schema.fieldNames()).agg(F.sum("_sign").alias("_sign")).where("_sign != 0")
    values = [r[partition] for r in changed.select(partition).distinct().collect()]
    if not values:
        return Merged([], [], None)
    inside = in_partitions(partition, values)
    kept = stored.where(inside).join(touched, key, "left_anti")
    write_table(kept.unionByName(fresh.where(inside)), layer_dir, f"{name}_merging")
    _store_open_values(spark, layer_dir, name, partition, values)
    return complete_merge(spark, layer_dir, name, schema, partition, then)


def _store_open_values(spark: SparkSession, layer_dir: str, name: str, partition: str, values: list) -> None:
    """The partitions that a merge has yet to overwrite: one small file, so it is there whole or not at all."""
    write_table(spark.createDataFrame([(v,) for v in values], f"{partition} int").coalesce(1), layer_dir, f"{name}_merging_values")


def complete_merge(spark: SparkSession, layer_dir: str, name: str, schema: T.StructType, partition: str,
                   then: Callable[[Merged], object] | None = None) -> Merged:
    """Overwrite the partitions whose new contents are stored, if a merge has left any."""
    at = table_dir(layer_dir, f"{name}_merging_values")
    values = [r[0] for r in spark.read.schema(f"{partition} int").parquet(at).collect()] if exists(spark, at) else []
    if not values:
        return Merged([], [], None)
    content = read_stored(spark, layer_dir, f"{name}_merging", schema)
    present = [r[partition] for r in content.select(partition).distinct().collect()]
    overwrite_partitions(content, layer_dir, name, partition, values, present)
    merged = Merged(values, present, content)
    if then:
        then(merged)
    _store_open_values(spark, layer_dir, name, partition, [])
    return merged


def create_empty(spark: SparkSession, layer_dir: str, name: str, schema: T.StructType,
                 partition_by: str | None = None) -> str:
    """Create a table with no rows (so it can be read and merged into before any data arrives)."""
    return write_table(spark.createDataFrame([], schema), layer_dir, name, partition_by)


def month_counts(fact: DataFrame, label: str) -> DataFrame:
    """Rows per month of a fact, labelled with the fact's name."""
    return fact.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(label).alias("fact"), MONTH, "n_rows")


def month_digest(fact: DataFrame) -> DataFrame:
    """Per month: row count and an order-independent content digest of the rows.

    The digest sums a 64-bit hash of every row as a wide decimal, so it is
    sensitive to how many times a row occurs (a multiset digest); it never
    needs the rows themselves to be compared side by side. Hashes pass over
    NULLs, so whether a column is NULL is hashed too.
    """
    cols = [x for c in fact.columns if c != MONTH for x in (F.col(c), F.col(c).isNull())]
    h = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(*cols).cast("decimal(38,0)")
    return fact.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h1"),
                                   F.sum(h2).alias("h2"))


def run_concurrently(jobs: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent write jobs at the same time and return their results by name.

    Spark schedules jobs submitted from separate threads side by side, so
    small tables (dimensions, copies) do not wait for the large ones and
    a job with few tasks does not leave the rest of the cluster idle. The
    first failure is raised after every job has finished.
    """
    if len(jobs) <= 1:
        return {n: fn() for n, fn in jobs.items()}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {n: pool.submit(fn) for n, fn in jobs.items()}
        wait(list(futures.values()))
        return {n: f.result() for n, f in futures.items()}
