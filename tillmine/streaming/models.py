"""Streaming jobs that score incoming purchases and maintain a feature ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmine.analyses.decisions import PURCHASE
from tillmine.analyses.features import Categories, purchase_features
from tillmine.analyses.return_models import FEATURES, ReturnModel
from tillmine.operators.columns import drop_missing
from tillmine.runtime.sizing import measure
from tillmine.sources.store import Append, Change, Store
from tillmine.streaming.job import StreamJob
from tillmine.streaming.state import deduplicate_stream


class ReturnScores(StreamJob):
    """Predicts whether a customer will return, appending one row per distinct message to `scores`.

    The model is trained on `purchases` and saved before the first batch. It is reloaded on
    restart, so all scores in a store come from the same model.
    """

    def __init__(self, store: Store, purchases: DataFrame) -> None:
        super().__init__(store)
        if store.has("model"):
            self.model = ReturnModel.load(store)
        else:
            self.model = ReturnModel.fit(purchases)
            store.commit(self.model.tables())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select("message_id", *FEATURES), ["message_id"]
        )

    def changes(self, batch_df: DataFrame) -> dict[str, Change]:
        return {"scores": Append(self.model.score(batch_df, "message_id"))}


class InformationGain(StreamJob):
    """Maintains the `ranking` of purchase prediction features by information gain over all rows.

    The streaming aggregation keeps one count per combination of feature values, so its state does
    not grow with the number of purchases.
    """

    output_mode = "complete"

    def __init__(self, store: Store, categories: Categories = None) -> None:
        super().__init__(store)
        self.categories = categories

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        features_df = drop_missing(
            purchase_features(stream_df, self.categories), PURCHASE.features
        )
        return features_df.groupBy(*PURCHASE.features, PURCHASE.label).agg(
            F.count("*").alias("n")
        )

    def changes(self, batch_df: DataFrame) -> dict[str, Change]:
        gains = PURCHASE.gains(measure(batch_df)).withColumnRenamed(
            PURCHASE.score, "gain"
        )
        return {"ranking": gains.select("feature", "n", "gain", "feature_rank")}
