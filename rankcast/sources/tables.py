"""Input tables and their explicit schemas.

A data folder stores each table as `<name>.parquet`, with `<name>.csv` as a fallback; either may be a
file or a folder. Explicit schemas avoid a schema inference job and keep the training and scoring
columns consistent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.sql import with_expressions, literal, quoted
from rankcast.sources import files
from rankcast.sources.csv_lines import read_csv

COMPETITORS = range(1, 9)

# One row per hotel shown in a search, in the column order of the CSV exports.
IMPRESSION_COLUMNS = {
    "srch_id": "bigint",
    "date_time": "timestamp_ntz",
    "site_id": "bigint",
    "visitor_location_country_id": "bigint",
    "visitor_hist_starrating": "double",
    "visitor_hist_adr_usd": "double",
    "prop_country_id": "bigint",
    "prop_id": "bigint",
    "prop_starrating": "int",
    "prop_review_score": "double",
    "prop_brand_bool": "int",
    "prop_location_score1": "double",
    "prop_location_score2": "double",
    "prop_log_historical_price": "double",
    "display_position": "int",
    "price_usd": "double",
    "promotion_flag": "int",
    "srch_destination_id": "bigint",
    "srch_length_of_stay": "int",
    "srch_booking_window": "int",
    "srch_adults_count": "int",
    "srch_children_count": "int",
    "srch_room_count": "int",
    "srch_saturday_night_bool": "int",
    "srch_query_affinity_score": "double",
    "orig_destination_distance": "double",
    "random_bool": "int",
    **{
        f"comp{competitor}_{suffix}": "int"
        for competitor in COMPETITORS
        for suffix in ("rate", "inv")
    },
    "click_bool": "int",
    "gross_bookings_usd": "double",
    "booking_bool": "int",
}
OPTIONAL_IMPRESSION_COLUMNS = (
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "prop_review_score",
    "prop_location_score2",
    "srch_query_affinity_score",
    "orig_destination_distance",
    *(name for name in IMPRESSION_COLUMNS if name.startswith("comp")),
    "gross_bookings_usd",
)
# Known only after the search results are shown, so absent from the scoring data.
OUTCOME_COLUMNS = (
    "display_position",
    "click_bool",
    "gross_bookings_usd",
    "booking_bool",
)

_RAW_LINE_SCHEMA = {"line_id": "bigint", "raw_line": "string"}
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "train_impressions": IMPRESSION_COLUMNS,
    "score_impressions": {
        name: data_type
        for name, data_type in IMPRESSION_COLUMNS.items()
        if name not in OUTCOME_COLUMNS
    },
    "impression_lines": _RAW_LINE_SCHEMA,
    "hotel_popularity": {
        "prop_id": "bigint",
        "click_hist": "bigint",
        "booking_hist": "bigint",
    },
    "sensor_log": {
        "row_no": "bigint",
        "person_id": "string",
        "logged_at": "timestamp_ntz",
        "variable_name": "string",
        "reading": "double",
    },
    "sensor_lines": _RAW_LINE_SCHEMA,
    "person_files": {"file_name": "string", "file_text": "string"},
}
SIDES = ("train", "score")
# Maps raw CSV export header fields to schema column names. `_c0` is the unnamed row index.
_EXPORT_COLUMN_ALIASES = {
    "position": "display_position",
    "_c0": "row_no",
    "id": "person_id",
    "time": "logged_at",
    "variable": "variable_name",
    "value": "reading",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def get_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table in `TABLE_SCHEMAS`, preferring Parquet over CSV."""
    parquet_path, csv_path = (
        f"{data_dir}/{name}.{suffix}" for suffix in ("parquet", "csv")
    )
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


def compute_table_fingerprint(
    spark: SparkSession, data_dir: str, name: str
) -> int | None:
    """Hash the paths, sizes and modification times of a table's files. Return None if it has no files."""
    path = get_table_path(spark, data_dir, name)
    return (
        files.list_data_files(spark, path).selectExpr("bit_xor(xxhash64(*))").first()[0]
        if files.exists(spark, path)
        else None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from `TABLE_SCHEMAS`."""
    path = get_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv(spark, path, TABLE_SCHEMAS[name], _EXPORT_COLUMN_ALIASES)
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path)


def read_impressions(
    spark: SparkSession, data_dir: str, side: str = "train"
) -> DataFrame:
    """Read the labelled ("train") or unlabelled ("score") impressions."""
    return read_table(spark, data_dir, f"{side}_impressions")


def union_sides(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Union the training and scoring data, adding a `side` column. Missing columns are filled with null.

    Search ids are assigned independently on each side, so the key of a search is (`side`, `srch_id`).
    """
    train_df, score_df = (
        with_expressions(df, {"side": literal(side)})
        for side, df in zip(SIDES, (train_df, score_df))
    )
    return train_df.unionByName(score_df, allowMissingColumns=True)


def read_all_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the labelled and unlabelled impressions; see `union_sides`."""
    return union_sides(*(read_impressions(spark, data_dir, side) for side in SIDES))
