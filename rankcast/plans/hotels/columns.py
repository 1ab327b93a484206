"""Impression column groups shared by several jobs."""

from rankcast.sources.tables import IMPRESSION_COLUMNS

# Price and quality measures that are aggregated per hotel, location and search.
MEASURE_COLUMNS = (
    "price_usd",
    "prop_location_score1",
    "prop_location_score2",
    "prop_starrating",
    "prop_review_score",
)
VISITOR_HISTORY_COLUMNS = ("visitor_hist_starrating", "visitor_hist_adr_usd")
TRIP_COLUMNS = (
    "srch_length_of_stay",
    "srch_room_count",
    "srch_adults_count",
    "srch_children_count",
)
AFFINITY_COLUMN = "srch_query_affinity_score"
IMPRESSION_KEYS = ("srch_id", "prop_id")

# Data for the other four competitors is too sparse to be useful.
SELECTED_COMPETITORS = (2, 3, 5, 8)
COMPETITOR_COLUMNS = tuple(
    f"comp{competitor}_{suffix}"
    for competitor in SELECTED_COMPETITORS
    for suffix in ("rate", "inv")
)
LOW_NULL_COLUMNS = tuple(
    name
    for name in IMPRESSION_COLUMNS
    if name != "gross_bookings_usd"
    and (name in COMPETITOR_COLUMNS or not name.startswith("comp"))
)
NUMERIC_COLUMNS = tuple(
    name
    for name in IMPRESSION_COLUMNS
    if name != "date_time" and not name.endswith("_id")
)

# Must be computed before the visitor history columns are zero-filled.
HISTORY_FLAG = {"srch_hist_bool": "int(visitor_hist_adr_usd IS NOT NULL)"}
