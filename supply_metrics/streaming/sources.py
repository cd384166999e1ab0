"""Streaming reads of extract files as they arrive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics import schemas
from supply_metrics.functions.columns import nan_as_null
from supply_metrics.operators.survivor import EXTRACTED_AT
from supply_metrics.session import recommended_conf
from supply_metrics.sources import storage
from supply_metrics.sources.extracts import table_path


#: Bytes of arrived files whose keys one state partition takes; a task sorts that many rows at once.
STATE_BYTES = 16 << 20


def streaming_session(spark: SparkSession, source_dir: str, names: Iterable[str]) -> SparkSession:
    """A child session (same cluster) whose shuffle partitions size a new stream's state.

    A stateful stream keeps the number of state partitions it started with for
    its whole life. Starting it from a child session sizes that number to the
    files that have arrived for the extracts ``names``, and at least to the cluster's
    parallelism, without changing the caller's session settings. Its state lies on disk, not in the heap.
    """
    child = spark.newSession()
    size = sum(storage.size(spark, table_path(source_dir, name)) for name in names)
    n = max(spark.sparkContext.defaultParallelism, -(-size // STATE_BYTES))
    child.conf.set("spark.sql.shuffle.partitions", str(n))
    for name, value in recommended_conf().items():
        if name.startswith("spark.sql.streaming.stateStore."):
            child.conf.set(name, value)
    return child


def extract_stream(spark: SparkSession, source_dir: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``<source_dir>/<name>.parquet`` as a stream of arriving files.

    A table stored as a folder of part files streams that folder; a table
    stored as a single file streams its parent folder filtered to that file
    name (file streams watch folders).
    """
    schema = schemas.EXTRACTS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source_dir, name)
    if storage.is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)


def survivor_struct(df: DataFrame, key: str, nan_columns: list[str] = ()) -> F.Column:
    """(extracted_at, remaining columns...) as one struct.

    The maximum of this struct over a key's rows is that key's survivor:
    struct comparison is field by field, left to right, with NULL lowest,
    exactly the survivor rule. NaN days are turned into NULL first.
    """
    rest = [c for c in df.columns if c not in (key, EXTRACTED_AT)]
    fields = [F.col(EXTRACTED_AT)] + [
        (nan_as_null(c) if c in nan_columns else F.col(c)).alias(c) for c in rest]
    return F.struct(*fields)
