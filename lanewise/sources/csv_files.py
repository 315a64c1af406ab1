"""Parse single-line CSV records, mapping fields by each file's header, or by position for road segments."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    from_csv,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lanewise.functions.parsing import BYTE_ORDER_MARK, evaluate_once, parse_as
from lanewise.schemas import SEGMENT_TYPES

# Quotes inside a quoted field are escaped by doubling; Spark defaults to a backslash.
CSV_OPTIONS = {"escape": '"'}
LINEAGE_COLUMNS = ("file_name", "delivered_at", "record_no")
NEWEST_DELIVERY_FIRST = (
    "delivered_at DESC NULLS LAST",
    "file_name DESC",
    "record_no DESC",
)
LINE_COLUMN = "_line"
MAX_COLUMNS = 10_000
# Columns that jobs add alongside the source columns.
_RESERVED_COLUMNS = (*LINEAGE_COLUMNS, LINE_COLUMN, "_width", "_reason")
_HEADER_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def read_segment_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read road segment files, mapping fields by position regardless of the header."""
    raw_df = spark.read.options(**CSV_OPTIONS, header=True).csv(
        path, schema=_text_schema(list(SEGMENT_TYPES))
    )
    return raw_df.select(*_parse_segment_columns())


def segment_records(files: DataFrame) -> DataFrame:
    """Parse road segment files into typed records with lineage columns. Fields are mapped by position."""
    fields = [
        col("_fields")[index].alias(name) for index, name in enumerate(SEGMENT_TYPES)
    ]
    raw_df = _with_fields(
        _explode_lines(files, LINEAGE_COLUMNS[:2]), len(fields)
    ).select(*LINEAGE_COLUMNS, *fields)
    return raw_df.select(*LINEAGE_COLUMNS, *_parse_segment_columns())


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _header_fields() -> Column:
    """Split ``header`` into unquoted, trimmed fields. Return null for an empty header."""
    line = nullif(btrim("header", lit(f"\r{BYTE_ORDER_MARK}")), lit(""))

    def unquote(field: Column) -> Column:
        unescaped = F.replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))
        return trim(when(field.startswith('"'), unescaped).otherwise(field))

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_HEADER_FIELD_PATTERN), 1),
        unquote,
    )


def header_names() -> Column:
    """Return the names in ``header``, normalized for matching across files: trimmed, with A-Z lowercased."""
    return transform(_header_fields(), _ascii_lower)


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(F.replace(text, lit(character), lit("")))


def has_unclosed_quote(line_column: str) -> Column:
    """Check whether a line has an odd number of quotes."""
    return _count_occurrences(col(line_column), '"') % 2 == 1


def field_count(line_column: str) -> Column:
    """Count the fields in a line as the number of unquoted commas plus one."""
    return _count_occurrences(regexp_replace(line_column, '"[^"]*+"', ""), ",") + 1


@dataclass(frozen=True)
class NamedColumn:
    """A header ``name``, its output ``label``, the number of ``files`` containing it and its max index (``last``)."""

    name: str
    label: str
    files: int
    last: int


@dataclass(frozen=True)
class CsvFiles:
    """CSV files whose fields are mapped by each file's own header, so mixed layouts can be read in one pass.

    ``files`` has one row per file with its ``header``. ``attach_lines`` expands file rows into one row per non-empty
    data line, with ``LINE_COLUMN`` and the requested columns. With ``keeps_all``, fields without a unique name get
    an index suffix instead of being dropped. With ``keeps_spelling``, labels preserve the case used in a header.
    """

    files: DataFrame
    attach_lines: Callable[[DataFrame, list[str]], DataFrame]
    keeps_all: bool = True
    keeps_spelling: bool = False

    @classmethod
    def from_table(cls, files: DataFrame) -> CsvFiles:
        """Build from a table with each file's full content in ``csv_text``. Lines also get a ``record_no``."""
        return cls(
            files.withColumn("header", substring_index("csv_text", "\n", 1)),
            _explode_lines,
        )

    def where(self, condition: Column) -> CsvFiles:
        return replace(self, files=self.files.where(condition))

    def with_columns(self, columns: Mapping[str, Column]) -> CsvFiles:
        return replace(self, files=self.files.withColumns(dict(columns)))

    def lines(self, keep: Sequence[str]) -> DataFrame:
        """Return the raw data lines, preceded by the file-level columns in ``keep``."""
        return self.attach_lines(self.files, list(keep)).select(*keep, LINE_COLUMN)

    def columns(self) -> list[NamedColumn]:
        """Return the union of all header columns, ordered by lowest index. Raise if there are over ``MAX_COLUMNS``.

        Spark treats ``État`` and ``état`` as the same name, so the later label gets a trailing underscore.
        """
        fields = arrays_zip(
            self._names().alias("name"), _header_fields().alias("spelling")
        )
        names_df = self.files.select(posexplode(fields).alias("place", "field")).select(
            "place", "field.*"
        )
        preserve_case = lit(self.keeps_spelling) & (
            _ascii_lower(col("spelling")) == col("name")
        )
        label = coalesce(F.min(when(preserve_case, col("spelling"))), "name")
        agg_df = (
            names_df.dropna(subset="name")
            .groupBy("name")
            .agg(label, count("*"), F.max("place"), F.min("place"))
        )
        if len(column_stats := agg_df.limit(MAX_COLUMNS + 1).collect()) > MAX_COLUMNS:
            raise ValueError(
                f"the headers name more than {MAX_COLUMNS} columns; do the files have headers?"
            )
        columns, used_labels = [], set()
        for name, label, file_count, max_index, _ in sorted(
            column_stats, key=lambda row: (row[-1], row[0])
        ):
            while label.upper().casefold() in used_labels:
                label += "_"
            used_labels.add(label.upper().casefold())
            columns.append(NamedColumn(name, label, file_count, max_index))
        return columns

    def records(
        self, columns: Sequence[NamedColumn], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the records into string ``columns``, preceded by ``keep``. Columns missing from a file are null."""
        column_names = lit([column.name for column in columns]).cast("array<string>")
        indices = transform(
            column_names, lambda name: (array_position("_names", name) - 1).cast("int")
        )
        names_df = self.files.withColumn("_names", evaluate_once(self._names()))
        indexed_df = names_df.withColumn("_places", evaluate_once(indices))
        lines_df = self.attach_lines(
            indexed_df,
            ["_places", *(name for name in keep if name in indexed_df.columns)],
        )
        values = [
            get("_fields", col("_places")[index]).alias(column.label)
            for index, column in enumerate(columns)
        ]
        return _with_fields(
            lines_df, max((column.last for column in columns), default=0) + 1
        ).select(*keep, *values)

    def _names(self) -> Column:
        """Return :func:`header_names`, with empty or duplicate names set to null or suffixed with their index."""

        def deduplicate(names: Column) -> Column:
            def resolve_name(name: Column, i: Column) -> Column:
                is_valid = (name != "") & (array_position(names, name) == i + 1)
                if self.keeps_all:
                    return when(
                        is_valid & ~name.isin(*_RESERVED_COLUMNS), name
                    ).otherwise(concat_ws("_", name, i))
                return when(is_valid, name)

            return transform(names, resolve_name)

        return transform(array(header_names()), deduplicate)[0]


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _parse_segment_columns() -> list[Column]:
    return [
        parse_as(name, data_type).alias(name)
        for name, data_type in SEGMENT_TYPES.items()
    ]


def _explode_lines(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode ``csv_text`` into one row per non-empty line after the header, numbered from 1."""
    body = expr(r"array_remove(slice(split(csv_text, '\r?\n'), 2, 2147483000), '')")
    return files.select(
        *keep, posexplode(body).alias("_place", LINE_COLUMN)
    ).withColumn("record_no", col("_place") + 1)


def _with_fields(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Add ``_fields``, an array of each line's first ``num_fields`` fields."""
    schema = ", ".join(f"_{index} string" for index in range(num_fields))
    parsed_df = lines_df.withColumn(
        "_parsed", evaluate_once(from_csv(LINE_COLUMN, schema, CSV_OPTIONS))
    )
    return parsed_df.withColumn("_fields", evaluate_once(array("_parsed.*")))
