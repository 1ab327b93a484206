"""Parse CSV data into typed records.

Use `read_csv` for well-formed files. Use `parse_lines` for concatenated or corrupted exports: it
validates every line and assigns it a status instead of coercing malformed values.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import with_expressions, literal, project, quoted

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
INTEGER_PATTERN = r"-?\d++"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"

# CSV writer options for a lossless round trip: standard quoting, no trimming, microsecond timestamps.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_UNQUOTED_FIELD_PATTERN = r"[^,]*+"
_QUOTABLE_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def matches(string_expr: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether a string expression fully matches a regex."""
    return f"{string_expr} RLIKE " + literal(rf"\A(?:{pattern})\z")


def finite_double_expr(string_expr: str) -> str:
    """Return a SQL expression that casts a string to double, yielding null unless it is a finite decimal number."""
    double_expr = f"try_cast({string_expr} AS double)"
    return f"IF({matches(string_expr, DECIMAL_PATTERN)} AND abs({double_expr}) < double('inf'), {double_expr}, NULL)"


@dataclass(frozen=True)
class LineFormat:
    """Line format of a CSV export: a row index, which is ignored, followed by one field per column.

    `header` is a regex for the start of a header line. `missing` is a regex for null markers, which
    are allowed only in `optional` columns. If `quoting` is set, any field may be double-quoted.
    Timestamps have up to `time_decimals` fractional-second digits.
    """

    columns: Mapping[str, str]
    optional: Collection[str]
    header: str
    missing: str
    quoting: bool = False
    time_decimals: int = 0

    def value_pattern(self, column: str) -> str:
        """Return the regex that the column's values must match."""
        fraction_pattern = (
            rf"(?:\.\d{{1,{self.time_decimals}}})?" if self.time_decimals else ""
        )
        type_pattern = {
            "int": INTEGER_PATTERN,
            "bigint": INTEGER_PATTERN,
            "double": DECIMAL_PATTERN,
            "date": DATE_PATTERN,
            "timestamp_ntz": TIMESTAMP_PATTERN + fraction_pattern,
            "string": "(?s:.+)" if self.quoting else "[^,]++",
        }[self.columns[column]]
        return (
            f"(?:{type_pattern}|{self.missing})"
            if column in self.optional
            else type_pattern
        )


def _with_validated_fields(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Add a `_fields` array of each line's fields, or null if the field count or any field's format is invalid."""
    patterns = [line_format.value_pattern(column) for column in line_format.columns]
    if not line_format.quoting:
        is_well_formed = matches(
            "raw_line", ",".join([_UNQUOTED_FIELD_PATTERN, *patterns])
        )
        return with_expressions(
            lines, {"_fields": f"IF({is_well_formed}, split(raw_line, ','), NULL)"}
        )
    has_valid_field_count = matches(
        "raw_line", ",".join([_QUOTABLE_FIELD_PATTERN] * (len(patterns) + 1))
    )
    raw_fields = f"regexp_extract_all(raw_line || ',', {literal(f'({_QUOTABLE_FIELD_PATTERN}),')})"
    unquote = """f -> IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    split_df = with_expressions(
        lines,
        {
            "_fields": f"IF({has_valid_field_count}, transform({raw_fields}, {unquote}), NULL)"
        },
    )
    is_well_formed = " AND ".join(
        matches(f"_fields[{index}]", pattern)
        for index, pattern in enumerate(patterns, 1)
    )
    return with_expressions(
        split_df, {"_fields": f"IF({is_well_formed}, _fields, NULL)"}
    )


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse the `raw_line` column, adding a `status` column and the typed columns.

    The status is "header", "ok" or "rejected"; the typed columns are null unless it is "ok". A line
    is rejected for a wrong field count, a missing required value, or a value invalid for its type,
    such as an impossible date or a numeric overflow. Whitespace is not trimmed.
    """
    field_exprs = {
        column: f"_fields[{index}]"
        for index, column in enumerate(line_format.columns, 1)
    }
    cast_exprs, checks = {}, ["_fields IS NOT NULL"]
    for column, data_type in line_format.columns.items():
        field_expr = field_exprs[column]
        quoted_column = quoted(column)
        is_missing = (
            matches(field_expr, line_format.missing)
            if column in line_format.optional
            else "FALSE"
        )
        cast_exprs[column] = (
            f"IF({is_missing}, NULL, try_cast({field_expr} AS {data_type}))"
        )
        is_valid = (
            f"abs({quoted_column}) < double('inf')"
            if data_type == "double"
            else f"{quoted_column} IS NOT NULL"
        )
        checks.append(f"({is_valid} OR {is_missing})")
    status_expr = f"""CASE WHEN raw_line RLIKE {literal(line_format.header)} THEN 'header'
                      WHEN {" AND ".join(checks)} THEN 'ok' ELSE 'rejected' END"""
    validated_df = with_expressions(
        with_expressions(_with_validated_fields(lines, line_format), cast_exprs),
        {"status": status_expr},
    )
    output_exprs = {
        column: f"IF(status = 'ok', {quoted(column)}, NULL)"
        for column in line_format.columns
    }
    return project(validated_df, *lines.columns, "status", output_exprs)


def _cast_expr(string_expr: str, data_type: str) -> str:
    return (
        string_expr
        if data_type == "string"
        else f"CAST(nullif({string_expr}, 'NA') AS {data_type})"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header, dropping the unnamed index column that exports often include.

    `columns` maps the columns to select to their SQL types; if omitted, all are kept and the schema is
    inferred. `aliases` renames header fields first. Empty values, NULL and NaN are read as null, as is
    NA in any column declared with a non-string type.
    """
    df = spark.read.csv(
        path, header=True, inferSchema=columns is None, escape='"', nullValue="NULL"
    )
    df = df.withColumnsRenamed(dict(aliases or {}))
    if columns is None:
        df = df.drop(
            "_c0", *(name for name in df.columns if name.startswith("Unnamed: "))
        )
    else:
        df = project(
            df,
            {
                name: _cast_expr(quoted(name), data_type)
                for name, data_type in columns.items()
            },
        )
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return with_expressions(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in double_columns}
    )
