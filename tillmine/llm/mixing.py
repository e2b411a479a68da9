"""Mix a corpus to target weights: budget each leaf of a tree, and fill it from seeded epochs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmine.functions import ColumnOrName, as_column
from tillmine.llm.budgets import BudgetLevel, allocate_budgets
from tillmine.llm.documents import filter_by_key, row_key
from tillmine.operators.ordering import with_group_totals, with_running_totals
from tillmine.runtime.sizing import (
    SizedFrame,
    lookup_join,
    measure,
    measure_with_aggregates,
)
from tillmine.runtime.workspace import scratch_table


@dataclass(frozen=True)
class MixtureConfig:
    """The tree of weights, and how much to draw from it.

    The mixture has `total_tokens` or, without them, `corpus_share` times the corpus's tokens. No
    leaf is read more than `max_epochs` times. With `share_remainders`, the tokens that leaves
    cannot spend on a whole document are pooled, and buy one more document for some of them.
    """

    levels: Sequence[BudgetLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 42
    share_remainders: bool = False

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "A recipe needs a level, and no amount in it can be negative"
            )

    def path(self) -> Column:
        """The leaf of a row: its name at each level."""
        return F.array(*(as_column(level.key).cast("string") for level in self.levels))


@dataclass(frozen=True)
class Mixture:
    """How often each document is used. All that is stored of it is one cutoff per leaf."""

    _leaves: SizedFrame
    _counted: DataFrame
    _packed: DataFrame
    _seed: int

    def leaves(self) -> DataFrame:
        """`(path, available, budget, full_epochs, selected)`, all but the epochs in tokens.

        `selected` exceeds `budget` only by what a leaf was given of the shared remainders.
        """
        return self._leaves.frame.drop("cutoff")

    def selection(self) -> DataFrame:
        """`(doc_id, path, epoch, n_tokens, budget)` for each use.

        `budget` is that of the leaf, with what it was given of the shared remainders.
        """
        doc_id = F.col("key.id").alias("doc_id")
        budget = F.greatest("budget", "selected").alias("budget")
        return self._uses(self._counted).select(
            doc_id, "path", "epoch", "n_tokens", budget
        )

    def documents(self) -> DataFrame:
        """The input rows with all their columns, each as often as it is used."""
        return self._uses(self._packed).select("row.*")

    def _uses(self, rows: DataFrame) -> DataFrame:
        in_last_epoch = F.when(_draw(self._seed) <= F.col("cutoff"), 1).otherwise(0)
        n_uses = F.col("full_epochs") + in_last_epoch
        used = lookup_join(rows, self._leaves, ["path"], "inner").where(n_uses > 0)
        return used.withColumn("epoch", F.explode(F.sequence(F.lit(0), n_uses - 1)))


def build_mixture(
    docs: DataFrame,
    recipe: MixtureConfig,
    tokens: ColumnOrName,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Mixture:
    """Budget every leaf (see `budgets.allocate`) and fill it; `tokens` is a document's length.

    A leaf is an endless stream of epochs, each a seeded shuffle of its documents. The selection is
    the longest start of that stream that fits the budget, so it is less than one document short.
    It depends on neither row order nor partitioning, and a larger budget only adds to it. Shared
    remainders then lengthen some of these starts by one document, within the total.

    A null name is a node like any other, with the default weight. A null or negative length counts
    as 0, and a leaf without tokens is left out. Documents are never cut, however long. Rows equal
    in id and text count separately but are drawn together. An empty table gives an empty mixture.
    """
    placed = [recipe.path().alias("path"), row_key(id_column, text_column).alias("key")]
    length = F.greatest(as_column(tokens).cast("long"), F.lit(0))
    counted = scratch_table(docs.select(*placed, length.alias("n_tokens")))
    sizes = counted.groupBy("path").agg(F.sum("n_tokens").alias("available"))
    sizes, (corpus_tokens,) = measure_with_aggregates(
        sizes.where("available > 0"), F.sum("available")
    )

    total = recipe.total_tokens
    if total is None:
        total = int((corpus_tokens or 0) * recipe.corpus_share)
    budgets = allocate_budgets(sizes, recipe.levels, total, recipe.max_epochs)
    epochs = budgets.with_columns(full_epochs=F.expr("budget div available"))
    leaves = measure(_with_cutoffs(counted, epochs, recipe.seed))
    if recipe.share_remainders:
        leaves = measure(_redistribute_remainders(leaves, recipe).frame)
    leaves = leaves.derive(leaves.frame.drop("next_draw", "next_tokens"))
    return Mixture(
        leaves, counted, docs.select(*placed, F.struct("*").alias("row")), recipe.seed
    )


def assign_training_order(
    mixed: DataFrame,
    seed: int = 42,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """`(doc_id, text, place)` for the `documents` of a mixture; `place` is `(epoch, draw)`.

    The rows that are equal in id and text, nulls included, are that document's epochs from 0, and
    the draw is its place in that epoch's seeded shuffle. Only those rows are shuffled to be
    numbered, and each document's in one task, so remove copies before mixing.
    """
    key = row_key(id_column, text_column).alias("key")
    rows = mixed.select(id_column, text_column, key).toDF("doc_id", "text", "key")
    repeated = measure(rows.groupBy("key").count().where("count > 1").select("key"))
    once, again = (
        filter_by_key(rows, F.col("key"), repeated, how) for how in ("anti", "semi")
    )
    use = F.row_number().over(Window.partitionBy("key").orderBy("doc_id")) - 1
    numbered = once.withColumn("epoch", F.lit(0).cast("long")).union(
        again.withColumn("epoch", use)
    )
    place = F.struct("epoch", _draw(seed, "epoch").alias("draw"))
    return numbered.select("doc_id", "text", place.alias("place"))


def _draw(seed: int, epoch: str = "full_epochs") -> Column:
    """A row's place in the shuffle of an epoch, by default its leaf's last, unfinished one."""
    return F.xxhash64(F.lit(seed), epoch, "key")


def _with_cutoffs(counted: DataFrame, leaves: SizedFrame, seed: int) -> DataFrame:
    """Add each leaf's last draw that fits, and the next; a hot leaf is summed in many tasks."""
    remainder = (F.col("budget") % F.col("available")).alias("remainder")
    rows = lookup_join(counted, leaves.where(remainder > 0), ["path"], "inner")
    draws = rows.groupBy("path", remainder, _draw(seed).alias("draw"))
    lengths = draws.agg(F.sum("n_tokens").alias("n_tokens"))
    running = with_running_totals(
        lengths, {"so_far": "n_tokens"}, ["draw"], ["path"]
    ).frame
    reached = running.where("so_far - n_tokens <= remainder").groupBy("path")
    fits = F.col("so_far") <= F.col("remainder")
    last = reached.agg(
        F.max(F.when(fits, F.col("draw"))).alias("cutoff"),
        F.max(F.when(fits, F.col("so_far"))).alias("so_far"),
        F.max(F.when(~fits, F.col("draw"))).alias("next_draw"),
        F.max(F.when(~fits, F.col("n_tokens"))).alias("next_tokens"),
    )
    selected = F.col("full_epochs") * F.col("available") + F.zeroifnull("so_far")
    return (
        leaves.frame.join(last, "path", "left")
        .withColumn("selected", selected)
        .drop("so_far")
    )


def _redistribute_remainders(leaves: SizedFrame, recipe: MixtureConfig) -> SizedFrame:
    """Pool what is unspent under each node, siblings first, and buy next documents with it.

    Leaves queue by the share of that document which their own remainder covers, and then by path,
    and are served while the pool lasts. Each stays within one document of its budget.
    """
    price = F.col("next_tokens")
    unspent = F.col("budget") - F.col("selected")
    has_room = F.col("selected") + price <= F.floor(
        F.col("available") * recipe.max_epochs
    )
    queues = (unspent > 0) & has_room & (price <= F.col("pool"))
    buys = queues & (F.col("spent") <= F.col("pool"))
    columns = leaves.frame.columns
    for depth in reversed(range(len(recipe.levels))):
        placed = leaves.with_columns(
            node=F.slice("path", 1, depth), claim=unspent / price
        )
        pooled = with_group_totals(placed, {"pool": unspent}, ["node"])
        asked = {"spent": F.when(queues, price).otherwise(0)}
        served = with_running_totals(pooled, asked, [F.desc("claim"), "path"], ["node"])
        leaves = served.with_columns(
            cutoff=F.when(buys, F.col("next_draw")).otherwise(F.col("cutoff")),
            selected=F.col("selected") + F.when(buys, price).otherwise(0),
        ).select(*columns)
    return leaves
