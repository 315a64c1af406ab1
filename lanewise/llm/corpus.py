"""Corpus table schemas and shared helpers for processing text in Python via Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from lanewise.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
ROW_KEY = ("_high", "_low")
_CONVERSION_BATCH_ROWS = 256
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the non-null ``ROW_KEY`` columns, which distinguish different texts that share a ``doc_id``."""
    high = coalesce(col("doc_id").cast("long"), lit(0))
    low = xxhash64(isnull("doc_id"), "text")
    return docs.withColumns(dict(zip(ROW_KEY, (high, low))))


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its result is stored, without waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def annotate(
    df: DataFrame, row_func: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Apply ``row_func`` to each row's ``inputs`` and add the results as the columns defined by ``schema``.

    Only the input columns are sent to Python, in Arrow batches. Existing columns with the same names as the
    outputs are replaced.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        results = (row_func(*row) for row in _iter_column_rows(columns))
        arrays = [
            pa.array(chunk, arrow_type)
            for chunk in chunked(results, _CONVERSION_BATCH_ROWS)
        ]
        return pa.concat_arrays(arrays) if arrays else pa.array([], arrow_type)

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in every filter on its result.
    return with_struct_fields(
        df,
        arrow_udf(annotate_batch, struct_type).asNondeterministic()(*inputs),
        struct_type.names,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def preserve_conflicting_columns(
    *reserved: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Decorate an operator to temporarily rename input columns that collide with its ``reserved`` column names."""

    def decorator(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
            aliases = {
                name: unique_column_name(df, name)
                for name in df.columns
                if name.lower() in reserved
            }
            result = operator(df.withColumnsRenamed(aliases), *args, **kwargs)
            return result.withColumnsRenamed(
                {alias: name for name, alias in aliases.items()}
            )

        return wrapper

    return decorator


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "_described")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def chunked(items: Iterator, size: int) -> Iterator[list]:
    while chunk := list(islice(items, size)):
        yield chunk


def _to_python_list(column: pa.Array) -> list:
    """Convert via NumPy, which is much faster than ``to_pylist``, unless it would cast integers with nulls to float."""
    if pa.types.is_integer(column.type) and column.null_count:
        return column.to_pylist()
    values = column.to_numpy(zero_copy_only=False).tolist()
    return (
        [value if value is None else value.tolist() for value in values]
        if pa.types.is_list(column.type)
        else values
    )


def _iter_column_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _CONVERSION_BATCH_ROWS):
        yield from zip(
            *(
                _to_python_list(column.slice(start, _CONVERSION_BATCH_ROWS))
                for column in columns
            )
        )


def iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting them in small chunks."""
    for batch in batches:
        yield from _iter_column_rows(batch.columns)


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Stream each partition's rows through a generator that yields rows matching ``schema``."""
    output_schema = arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunked(transform(iter_batch_rows(batches)), batch_rows):
            yield to_record_batch(chunk, output_schema)

    return df.mapInArrow(transform_batches, schema)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * run_start_mask(values))
