"""Helpers for running vectorised operator code in Spark tasks and adding the results to the caller's DataFrame."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.functions.sql import quoted
from millwright.llm.texts import iter_batch_slices
from millwright.sources.filesystem import qualify_path, write_bytes
from millwright.sources.workspace import create_scratch_folder

Columns = Mapping[str, Sequence]

_shipped_applications = WeakSet()


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Return the composite key (``id``, ``text_hash``), which distinguishes rows even when ids are duplicated."""
    return [
        column(id_column).cast("long").alias("id"),
        F.xxhash64(column(text_column)).alias("text_hash"),
    ]


def join_by_row_key(
    docs: DataFrame, lookup_df: DataFrame, name: str, id_column: str, text_column: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``row_key``, adding the matching row as the struct ``name`` (null if unmatched)."""
    doc_id, text_hash = row_key(id_column, text_column)
    join_condition = (doc_id == F.col(name)["id"]) & (
        text_hash == F.col(name)["text_hash"]
    )
    return docs.join(
        lookup_df.select(F.struct("*").alias(name)), join_condition, "left"
    )


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add or replace the columns in ``schema``. The first input is the text column, which determines batch sizes."""
    pa_schema = arrow_schema(df.sparkSession, schema)

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(compute(*(array[part] for array in arrays)), pa_schema)
            for part in iter_batch_slices(arrays[0])
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't duplicate the call in every filter on one of its outputs.
    udf_call = F.arrow_udf(compute_batch, schema).asNondeterministic()(*inputs)
    temp_column = temp_column_name()
    return (
        df.withColumn(temp_column, udf_call)
        .withColumns({name: F.col(temp_column)[name] for name in pa_schema.names})
        .drop(temp_column)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing any number of output rows."""
    pa_schema = arrow_schema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, pa_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    dfs: Sequence[DataFrame],
    key: str,
    func: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func(key, *tables)`` for each group of one or two DataFrames. The caller must bound the group size."""
    pa_schema = arrow_schema(dfs[0].sparkSession, schema)

    def apply_to_group(keys, *tables):
        batches = [
            to_record_batch(columns, pa_schema)
            for columns in func(keys[0].as_py(), *tables)
        ]
        return pa.Table.from_batches(batches, pa_schema)

    first, *others = (df.groupBy(key) for df in dfs)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda keys, left, right: apply_to_group(keys, left, right), schema
        )
    return first.applyInArrow(lambda keys, table: apply_to_group(keys, table), schema)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named lists, NumPy arrays or Arrow arrays."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Convert a task's DDL output schema to Arrow. Also ships the library, since the task is about to run Python."""
    ship_library(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they can import it without installing it."""
    if spark.sparkContext in _shipped_applications:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("millwright"), "millwright"):
            archive.writestr(name, source)
    path = qualify_path(
        spark, f"{create_scratch_folder(spark)}/millwright{temp_column_name()}.zip"
    )
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_applications.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
