"""The retailer's business rules: bands, customer types and rule-based labels.

Comparisons with a missing or non-finite number are treated as false throughout, so the rules
return their negative label for such rows rather than null.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column
from tillmine.functions.lookups import Bands, translate
from tillmine.functions.numbers import MEAN_DECIMALS, finite_or_null

LEVELS = ("Low", "Medium", "High")

# Purchase amount bands, in dollars.
PRICE_RANGE = Bands((0, 500, 2000, inf), LEVELS)
PROFIT_MARGIN = Bands((0, 1000, 3000, inf), LEVELS)
PRICE_LEVEL = Bands((0, 1000, 3000, inf), ("Budget", "Mid-Range", "Premium"))
SPEND_BAND = Bands((0, 50, 100, 200, 1000), ("Low", "Medium", "High", "Very high"))
# Review rating bands.
RATING_BAND = Bands((0, 3, 4, 5), LEVELS)

# Labels for December-February, March-May, June-August and September-November.
SEASONS = ("Winter", "Spring", "Summer", "Fall")
TIME_PERIODS = ("Holiday_Season", "Spring_Season", "Summer_Season", "Fall_Season")

GOOD_RATING = 4.0
HIGH_SPEND = 80.0
UNKNOWN = "Unknown"

# Default item categories, used when the caller provides no category table.
ITEMS_BY_CATEGORY = {
    "Clothing": (
        "Camisole",
        "Dress",
        "Jacket",
        "Jeans",
        "Jumpsuit",
        "Leggings",
        "Polo Shirt",
        "Shirt",
        "Skirt",
        "Tank Top",
        "Trousers",
        "Tunic",
    ),
    "Footwear": ("Loafers", "Sandals", "Shoes", "Slippers", "Sneakers"),
    "Accessories": (
        "Bowtie",
        "Gloves",
        "Handbag",
        "Hat",
        "Onesie",
        "Pajamas",
        "Poncho",
        "Raincoat",
        "Trench Coat",
        "Wallet",
    ),
}
DEFAULT_CATEGORY = "Accessories"

# Strategy for each customer segment type, in descending order of priority.
SEGMENT_STRATEGIES = {
    "vip": "premium_service",
    "loyal": "retain",
    "high_spend_unsatisfied": "improve_service",
    "needs_attention": "engage",
}


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_good_review(rating: ColumnOrName = "rating") -> Column:
    """Check whether a rating is at least `GOOD_RATING`."""
    return finite_or_null(rating) >= GOOD_RATING


def demand_tier(rating: ColumnOrName = "rating") -> Column:
    """Derive customer demand from the rating: High if >= 4, Medium if >= 3, otherwise Low."""
    tier = F.when(is_good_review(rating), "High").when(
        finite_or_null(rating) >= 3, "Medium"
    )
    return tier.otherwise("Low")


def customer_type(will_return: ColumnOrName = "will_return") -> Column:
    """Map the return label to Returning (1) or New (0), and any other value to null."""
    return translate(will_return, {1: "Returning", 0: "New"})


def customer_segment(
    rating: ColumnOrName = "rating", will_return: ColumnOrName = "will_return"
) -> Column:
    """Classify a customer as Loyal, Satisfied, Returning or New by rating and return label."""
    is_satisfied = is_good_review(rating)
    is_returning = as_column(will_return) == 1
    return _classify_quadrant(
        is_satisfied, is_returning, ("Loyal", "Satisfied", "Returning", "New")
    )


def segment_type(
    avg_amount: ColumnOrName = "avg_amount",
    avg_rating: ColumnOrName = "avg_rating",
    high_spend: float = HIGH_SPEND,
    good_rating: float = GOOD_RATING,
) -> Column:
    """Classify a segment by its mean amount and rating; both thresholds are inclusive."""
    is_high_spend = F.round(avg_amount, MEAN_DECIMALS) >= high_spend
    is_satisfied = F.round(avg_rating, MEAN_DECIMALS) >= good_rating
    labels = ("vip", "high_spend_unsatisfied", "loyal", "needs_attention")
    return _classify_quadrant(is_high_spend, is_satisfied, labels)


def segment_strategy(segment: ColumnOrName = "segment_type") -> Column:
    """Look up the strategy for a segment type."""
    return translate(segment, SEGMENT_STRATEGIES)


def will_buy(
    rating: ColumnOrName = "rating", amount: ColumnOrName = "amount"
) -> Column:
    """Return 1 for a purchase of at least 100 dollars that is rated at least 3.5, otherwise 0."""
    return flag((finite_or_null(rating) >= 3.5) & (finite_or_null(amount) >= 100))


def likely_to_return(
    amount_threshold: Column | float | None,
    rating: ColumnOrName = "rating",
    amount: ColumnOrName = "amount",
) -> Column:
    """Return 1 for a purchase of at least `amount_threshold` with a good review, otherwise 0."""
    return flag(is_good_review(rating) & (finite_or_null(amount) >= amount_threshold))


def should_restock(*levels: ColumnOrName) -> Column:
    """Return Yes if all levels are Medium or High, otherwise No."""
    n_qualifying = sum(flag(as_column(level).isin(*LEVELS[1:])) for level in levels)
    return F.when(n_qualifying == len(levels), "Yes").otherwise("No")


def seasonal_trend(
    rating: ColumnOrName = "rating",
    price_level: ColumnOrName = "price_level",
    time_period: ColumnOrName = "time_period",
) -> Column:
    """Label the seasonal trend as High or Low.

    High requires a good review of a Mid-Range or Premium item bought in the holidays or in summer.
    """
    is_mid_or_premium = as_column(price_level).isin("Mid-Range", "Premium")
    is_peak = as_column(time_period).isin("Holiday_Season", "Summer_Season")
    return F.when(
        is_good_review(rating) & is_mid_or_premium & is_peak, "High"
    ).otherwise("Low")


def _classify_quadrant(
    first: Column, second: Column, labels: tuple[str, str, str, str]
) -> Column:
    """Select a label by which conditions are true: both, only the first, only the second, neither."""
    both, only_first, only_second, neither = labels
    label = (
        F.when(first & second, both).when(first, only_first).when(second, only_second)
    )
    return label.otherwise(neither)
