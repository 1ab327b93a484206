"""Read and write daily tables stored as one CSV file per entity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import with_expressions, literal, project, quoted
from rankcast.runtime import get_parallelism
from rankcast.sources.csv_lines import (
    DATE_PATTERN,
    WRITE_OPTIONS,
    finite_double_expr,
    matches,
)
from rankcast.sources.tables import to_ddl

_PARTITION_COLUMN = "entity"
_SAFE_FOLDER_NAME_PATTERN = r"\w[\w .-]{0,60}"


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one row with `file_name` and `file_text` columns."""
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return project(
        spark.read.text(folder, wholetext=True),
        {"file_name": file_name_expr, "file_text": "value"},
    )


def parse_daily_files(
    files_df: DataFrame,
    name_pattern: str,
    entity_column: str,
    date_mapping: tuple[str, str],
    variable_mapping: Mapping[str, str],
) -> DataFrame:
    """Parse the files whose name matches `name_pattern` into one row per dated line.

    The pattern's first capture group is the entity id. Columns are resolved from each file's header:
    `date_mapping` is a (header field, output column) pair, and `variable_mapping` maps the other
    header fields to output columns. Lines with an invalid date, or whose field count differs from the
    header's, are dropped. Non-numeric values and variables missing from a file become null.
    """
    date_field, date_column = date_mapping
    matched_df = project(
        files_df.filter(matches("file_name", name_pattern)),
        {
            entity_column: "regexp_extract(file_name, "
            + literal(rf"\A(?:{name_pattern})\z")
            + ")",
            "_lines": "split(file_text, " + literal(r"\r?\n") + ")",
        },
    )
    with_header_df = project(
        matched_df, entity_column, "_lines", {"_header": "split(_lines[0], ',')"}
    )
    index_exprs = ", ".join(
        f"array_position(_header, {literal(field)}) - 1"
        for field in [date_field, *variable_mapping]
    )
    with_indices_df = project(
        with_header_df,
        entity_column,
        "_lines",
        {"_width": "size(_header)", "_at": f"CAST(array({index_exprs}) AS array<int>)"},
    )
    lines_df = project(
        with_indices_df,
        entity_column,
        "_width",
        "_at",
        {"_line": "explode(slice(_lines, 2, size(_lines)))"},
    )
    records_df = project(
        lines_df, entity_column, "_width", "_at", {"_fields": "split(_line, ',')"}
    )
    raw_values_df = project(
        records_df.filter("size(_fields) = _width"),
        entity_column,
        {
            name: f"get(_fields, _at[{index}])"
            for index, name in enumerate([date_column, *variable_mapping.values()])
        },
    )
    quoted_date = quoted(date_column)
    typed_df = project(
        raw_values_df,
        entity_column,
        {
            date_column: f"IF({matches(quoted_date, DATE_PATTERN)}, try_cast({quoted_date} AS date), NULL)"
        },
        {name: finite_double_expr(quoted(name)) for name in variable_mapping.values()},
    )
    return typed_df.filter(f"{quoted_date} IS NOT NULL")


def write_per_entity(
    df: DataFrame, path: str, entity_column: str, order: Sequence[str]
) -> None:
    """Write one sorted CSV file per entity, in a partition folder named `entity=<id>`.

    An id that is not a safe folder name is replaced by its SHA-256 in the path; the file always
    contains the original id. Each entity is written by a single task, so its row count must be
    bounded (for example, one row per day).
    """
    spark = df.sparkSession
    id_expr = f"string({quoted(entity_column)})"
    keyed_df = with_expressions(
        df,
        {
            _PARTITION_COLUMN: f"IF({matches(id_expr, _SAFE_FOLDER_NAME_PATTERN)}, {id_expr}, sha2({id_expr}, 256))"
        },
    )
    num_partitions = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = keyed_df.repartition(
        num_partitions, _PARTITION_COLUMN
    ).sortWithinPartitions(_PARTITION_COLUMN, *map(quoted, order))
    partitioned_df.write.partitionBy(_PARTITION_COLUMN).options(**WRITE_OPTIONS).csv(
        path
    )


def read_per_entity(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the output of `write_per_entity`, or a single entity's partition of it."""
    return project(
        spark.read.schema(to_ddl(columns)).csv(
            path, header=True, escape='"', multiLine=True
        ),
        *columns,
    )
