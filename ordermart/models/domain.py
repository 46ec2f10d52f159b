"""Business constants: reference data and thresholds."""

from datetime import date

from ordermart.operators.validation import BoundingBox

# Brazil's 27 state codes by region.
REGIONS = {
    "South": ("PR", "RS", "SC"),
    "Southeast": ("SP", "RJ", "MG", "ES"),
    "Central-West": ("DF", "GO", "MT", "MS"),
    "Northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "North": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
}
UNKNOWN_REGION = "Unknown"
STATES = tuple(state for states in REGIONS.values() for state in states)
COUNTRY_BOUNDS = BoundingBox(south=-34, north=6, west=-74, east=-34)

# Minimum order count for each customer segment.
SEGMENT_MIN_ORDERS = {"Casual": 1, "Regular": 3, "Loyal": 6, "VIP": 11}
NO_ORDERS_SEGMENT = "New"

# Date dimension range: start inclusive, end exclusive.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2026, 12, 31)

ORDER_STATUSES = (
    "CREATED",
    "APPROVED",
    "INVOICED",
    "PROCESSING",
    "SHIPPED",
    "DELIVERED",
    "CANCELED",
    "UNAVAILABLE",
)
ABANDONED_STATUSES = ("CANCELED", "UNAVAILABLE")

# Placeholders for missing values.
NO_TITLE = "No_comment_title"
NO_MESSAGE = "No_comment_message"
UNKNOWN_CATEGORY = "unknown"
UNKNOWN_PAYMENT_TYPE = "not_defined"

# Valid review score range, and the highest score that counts as a negative review.
WORST_SCORE, BEST_SCORE = 1, 5
LOW_REVIEW_SCORE = 2

# By default, predictive models train on data before this UTC date, and forecasts start on the following Monday.
TRAINING_CUTOFF = date(2018, 6, 1)
