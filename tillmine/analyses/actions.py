"""Build the marketing action list, with a strategy and recommended offers for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.analyses.baskets import MIN_CONFIDENCE, MIN_SUPPORT
from tillmine.analyses.features import repair_amounts
from tillmine.analyses.return_models import FEATURES, ReturnModel
from tillmine.analyses.return_rates import LABEL
from tillmine.analyses.segments import customer_means, with_segment_type
from tillmine.operators.baskets import basket_lines
from tillmine.operators.columns import drop_missing, require_columns
from tillmine.operators.itemsets import mine_itemsets
from tillmine.operators.rules import association_rules, recommend
from tillmine.runtime.jobs import run_concurrently
from tillmine.runtime.workspace import scratch_space
from tillmine.sources.feed import get_current_purchases
from tillmine.sources.store import Store

REQUIRED_COLUMNS = ("customer_id", *FEATURES, LABEL)


def write_action_list(
    purchases: DataFrame, feed: DataFrame, store: Store, n_offers: int = 5
) -> DataFrame:
    """Commit the `actions` table (one row per customer) and its return model; return `actions`.

    Uses the latest version of each purchase, with misplaced amounts repaired. Rows without a
    customer ID are used only for model training. `segment_type` is null for customers with no
    purchase that has both a rating and an amount, and `return_probability` is null for customers
    with no scorable purchase.
    """
    for df in (purchases, feed):
        require_columns(df, ["row_id", *REQUIRED_COLUMNS], "action list")
    spark = purchases.sparkSession
    with scratch_space(spark) as materialize:
        current = materialize(
            repair_amounts(get_current_purchases(purchases, feed)).select(
                *REQUIRED_COLUMNS
            )
        )
        model, offers = run_concurrently(
            spark,
            lambda: ReturnModel.fit(current),
            lambda: _recommend_offers(current, n_offers),
        )
        scores = model.score(drop_missing(current, ["customer_id"]), "customer_id")
        customers = scores.groupBy("customer_id").agg(
            F.count("*").alias("n_purchases"),
            F.count("return_probability").alias("n_scored"),
            F.avg("return_probability").alias("return_probability"),
        )
        for enrichment_df in (with_segment_type(customer_means(current)), offers):
            customers = customers.join(
                enrichment_df.hint("merge"), "customer_id", "left"
            )
        actions = customers.select(
            *("customer_id", "n_purchases", "segment_type", "strategy"),
            *("n_scored", "return_probability"),
            F.coalesce("offer_items", F.array()).alias("offer_items"),
        )
        return store.commit({"actions": actions, **model.tables()}).read("actions")


def _recommend_offers(purchases: DataFrame, n_offers: int) -> DataFrame:
    """Return `(customer_id, offer_items)` with association-rule recommendations in rank order."""
    lines = basket_lines(purchases, "customer_id")
    rules = association_rules(mine_itemsets(lines, MIN_SUPPORT), MIN_CONFIDENCE)
    ranked_items = F.sort_array(F.collect_list(F.struct("item_rank", "item")))["item"]
    by_customer = recommend(lines, rules, n_offers).groupBy(
        F.col("basket").alias("customer_id")
    )
    return by_customer.agg(ranked_items.alias("offer_items"))
