"""Apply Python functions to a DataFrame in size-bounded Arrow slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.ragged import prefix_sums, find_run_starts
from tallyhouse.session import configure_session
from tallyhouse.sources.files import resolve_hadoop_path
from tallyhouse.sources.scratch import new_scratch_dir

Columns = Mapping[str, Any]

# Bytes of text a task processes at a time. A slice may exceed this by at most one document.
SLICE_BYTES = 2 << 20
# Default Arrow batch size, used unless the session already sets one. Both the executor and the
# Python worker hold several off-heap copies of each batch.
BATCH_BYTES = 8 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "tallyhouse-workers.zip"
_ship_library_lock = Lock()


def document_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the null-filled ``text`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), document_text().alias("text")
    )


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any of the same name."""
    temp_col = get_unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings or lists into slices smaller than ``limit``, excluding their last element.

    Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = prefix_sums(length_fn(values).to_numpy())[:-1]
    boundaries = [*find_run_starts(offsets // limit).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    compute: Callable[[pa.Array], Columns],
    source: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``compute`` to ``source`` (default: ``text``)."""
    schema = prepare_worker_schema(docs.sparkSession, schema_ddl)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, slice_bytes):
                yield pa.record_batch(
                    compute(values[row_slice]), schema=schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its output.
    compute_udf = F.arrow_udf(
        compute_slices, StructType.fromDDL(schema_ddl)
    ).asNondeterministic()
    return with_struct_fields(
        docs, compute_udf(document_text() if source is None else source)
    )


def map_slices(
    df: DataFrame,
    schema_ddl: str,
    compute: Callable[[pa.RecordBatch], Columns],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``compute`` over Arrow slices of ``df``, which must have a non-null ``text`` column."""
    schema = prepare_worker_schema(df.sparkSession, schema_ddl)

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield pa.record_batch(compute(batch[row_slice]), schema=schema)

    return df.mapInArrow(compute_slices, schema_ddl)


def prepare_worker_schema(spark: SparkSession, schema_ddl: str) -> pa.Schema:
    """Configure the session for Python workers and return ``schema_ddl`` as an Arrow schema."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    with _ship_library_lock:
        _ship_library(configure_session(spark))
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library to Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_dir(spark, 'code')}/{_ARCHIVE}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(hadoop_path).toUri().toString())
