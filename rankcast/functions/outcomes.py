"""SQL expressions for click and booking labels and rates."""

from __future__ import annotations

from rankcast.functions.sql import literal

# Added to the numerator and denominator so that a ratio is defined even with no observations.
EPSILON = 0.0001


def relevance_label(
    click_column: str = "click_bool",
    booking_column: str = "booking_bool",
    booked_grade: int = 2,
) -> str:
    """Return SQL for the relevance label: `booked_grade` for a booking, otherwise the click flag."""
    return f"IF({booking_column} = 1, {booked_grade}, {click_column})"


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for an additively smoothed ratio, where 0 / 0 evaluates to 1."""
    return f"try_divide(({numerator}) + {literal(EPSILON)}, ({denominator}) + {literal(EPSILON)})"


def outcome_rates(impressions: str, clicks: str, bookings: str) -> dict[str, str]:
    """Return SQL for the smoothed click-through, click-to-booking and impression-to-booking rates."""
    return {
        "click_prob": smoothed_ratio(clicks, impressions),
        "book_prob1": smoothed_ratio(bookings, clicks),
        "book_prob2": smoothed_ratio(bookings, impressions),
    }
