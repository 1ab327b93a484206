"""Build and clean the daily panel, which has one row per person and day and one column per variable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import with_expressions, project
from rankcast.operators.imputation import (
    fill_constants,
    fill_per_entity,
    fill_zero,
    compute_fill_values,
)
from rankcast.operators.panels import align_to_calendar, pivot_means, non_null_count
from rankcast.operators.profiling import find_sparse_columns
from rankcast.runtime import materialize, ensure_min_partitions
from rankcast.sources.entity_files import (
    parse_daily_files,
    read_per_entity,
    read_whole_files,
    write_per_entity,
)
from rankcast.sources.outputs import Outputs
from rankcast.sources.tables import read_table

PERSON, DATE = "person_id", "log_date"

# App categories whose usage is logged, in seconds.
APP_CATEGORIES = (
    "builtin",
    "communication",
    "entertainment",
    "finance",
    "game",
    "office",
    "other",
    "social",
    "travel",
    "unknown",
    "utilities",
    "weather",
)
_RAW_VARIABLE_NAMES = (
    "activity",
    *(f"appCat.{category}" for category in APP_CATEGORIES),
    "call",
    "feel.energy",
    "feel.pleasure",
    "mood",
    "screen",
    "sms",
)
# Maps each known variable's raw name in the log to its panel column name.
VARIABLES = {name: name.lower().replace(".", "_") for name in _RAW_VARIABLE_NAMES}

# A well-observed day has at least two non-null core variables and one non-null informative app variable.
_CORE_VARIABLES = ("activity", "call", "mood", "screen")
_INFORMATIVE_APP_VARIABLES = tuple(
    f"appcat_{category}"
    for category in APP_CATEGORIES
    if category not in ("other", "social")
)
# A null event variable means the event did not occur; a null state variable means it was not measured.
EVENT_VARIABLES = (
    *(
        f"appcat_{category}"
        for category in ("builtin", "communication", "entertainment", "other", "social")
    ),
    "call",
    "sms",
)
STATE_VARIABLES = ("activity", "feel_energy", "feel_pleasure", "mood", "screen")
MODEL_VARIABLES = tuple(sorted((*EVENT_VARIABLES, *STATE_VARIABLES)))

PER_PERSON = "per_person"
PERSON_FILE_PATTERN = r"(?s)out_(.*)\.csv"


def read_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor log and add a `log_date` column."""
    return with_expressions(
        read_table(spark, data_dir, "sensor_log"), {DATE: "date(logged_at)"}
    )


def compute_daily_means(sensor_log: DataFrame, *variables: str) -> DataFrame:
    """Pivot the given variables (default: all known) to mean readings, for each person-day that has any."""
    columns = {name: VARIABLES[name] for name in variables or VARIABLES}
    return pivot_means(sensor_log, [PERSON, DATE], "variable_name", "reading", columns)


def parse_person_files(files_df: DataFrame) -> DataFrame:
    """Parse daily records from `out_<person>.csv` files, given as `file_name` and `file_text` columns."""
    return parse_daily_files(
        ensure_min_partitions(files_df),
        PERSON_FILE_PATTERN,
        PERSON,
        ("time", DATE),
        VARIABLES,
    )


def read_person_files(
    spark: SparkSession, data_dir: str, source: str = "table"
) -> DataFrame:
    """Read per-person daily files into a single panel, which may contain duplicate person-days.

    `source` is "table" (the `person_files` table, one file per row), "folder" (the `person_files`
    directory) or "panel" (the files that `build_daily_panel` wrote to `data_dir`).
    """
    if source == "table":
        return parse_person_files(read_table(spark, data_dir, "person_files"))
    if source == "folder":
        return parse_person_files(read_whole_files(spark, f"{data_dir}/person_files"))
    if source == "panel":
        column_types = {
            PERSON: "string",
            DATE: "date",
            **dict.fromkeys(VARIABLES.values(), "double"),
        }
        return read_per_entity(spark, f"{data_dir}/{PER_PERSON}", column_types)
    raise ValueError(f"unknown source of person files: {source}")


def filter_well_observed_days(daily_df: DataFrame) -> DataFrame:
    """Keep days with enough readings for training, select `MODEL_VARIABLES` and fill null events with 0."""
    filtered_df = daily_df.filter(
        f"{non_null_count(_CORE_VARIABLES)} >= 2 AND {non_null_count(_INFORMATIVE_APP_VARIABLES)} >= 1"
    )
    return fill_zero(
        project(filtered_df, PERSON, DATE, *MODEL_VARIABLES), EVENT_VARIABLES
    )


def clean_days(daily_df: DataFrame) -> DataFrame:
    """Apply `filter_well_observed_days`, then impute missing state variables with the per-person median."""
    return fill_per_entity(
        filter_well_observed_days(daily_df), PERSON, STATE_VARIABLES, "median"
    )


def build_daily_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each person's daily means for every date in the log, as a combined table and as one CSV file per person."""
    outputs = Outputs(spark, output_dir)
    sensor_log = read_sensor_log(spark, data_dir)
    panel = outputs.table(
        "daily_panel",
        align_to_calendar(compute_daily_means(sensor_log), sensor_log, PERSON, DATE),
    )
    write_per_entity(panel, outputs.path(PER_PERSON), PERSON, [DATE])
    return panel


def merge_person_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = "table",
) -> DataFrame:
    """Combine per-person daily CSV files into one panel, extracting the person ID from each file name."""
    return Outputs(spark, output_dir).table(
        "daily_panel", read_person_files(spark, data_dir, source)
    )


def clean_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve model variables for each person's well-observed days, with missing values imputed."""
    return clean_days(compute_daily_means(read_sensor_log(spark, data_dir)))


def panel_fill_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out variables that are missing on at least 25% of days, and impute the rest with their median."""
    daily_df = materialize(compute_daily_means(read_sensor_log(spark, data_dir)))
    columns = list(VARIABLES.values())
    sparse_columns = find_sparse_columns(daily_df, columns, 0.25)
    medians = compute_fill_values(
        daily_df, [name for name in columns if name not in sparse_columns], "median"
    )
    return with_expressions(
        fill_constants(daily_df, medians), dict.fromkeys(sparse_columns, "double(NULL)")
    )


JOBS = (build_daily_panel, merge_person_files, clean_daily_panel, panel_fill_or_drop)
