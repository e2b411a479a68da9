"""Prebuilt corpus jobs: each takes `(spark, data_dir)` and runs one operator over full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.llm.budgets import BudgetLevel
from tillmine.llm.chat import format_chats, parse_chat, extract_loss_text
from tillmine.llm.covariance import Moments
from tillmine.llm.decontamination import find_leaks
from tillmine.llm.documents import limit_arrow_batch_size
from tillmine.llm.hard_negatives import mine_hard_negatives
from tillmine.llm.jaccard import jaccard_join
from tillmine.llm.language import identify_languages
from tillmine.llm.language_model import train_language_model
from tillmine.llm.licences import BASE_NOTICES, distinct_labels, scan_licences
from tillmine.llm.mixing import Mixture, MixtureConfig, build_mixture
from tillmine.llm.quality_model import classify_quality, train_quality_model
from tillmine.llm.quality_rules import apply_quality_rules
from tillmine.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tillmine.llm.simhash import simhash_groups
from tillmine.llm.token_store import write_tokens
from tillmine.llm.tokenizing import token_count
from tillmine.llm.vectors import quantize
from tillmine.llm.whitening import whiten
from tillmine.runtime.workspace import new_run_folder
from tillmine.sources.tables import read_table

# Curated domains and weights for the standard mixture. Unlisted sources fall under `web`.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "news": 0.25, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55}
OTHER_LANGUAGE_WEIGHT = 0.15


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def audit_chat_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from each one.

    SHA-256 cannot be computed from partial hashes, so this is the only step that collects the parts
    of an oversized conversation into a single row. Unsplit conversations are not shuffled again.
    """
    parsed = format_chats(turns).withColumn("turns", parse_chat("text"))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_part = F.struct(
        "part",
        F.array_join(lines, "").alias("turns"),
        extract_loss_text("text", "loss_spans").alias("loss"),
    )
    n_turns = F.size("turns")
    n_chars = F.length("text")
    split_chats = parsed.where(~F.col("is_whole")).groupBy("conv_id")
    reassembled = split_chats.agg(
        F.sum(n_turns).alias("n_turns"),
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(n_chars).alias("formatted_chars"),
        F.max("escape_level").alias("escape_level"),
    )
    unsplit_columns = (
        "conv_id",
        n_turns,
        F.array(parsed_part),
        n_chars,
        "escape_level",
    )
    all_chats = reassembled.union(parsed.where("is_whole").select(*unsplit_columns))
    loss_text = F.array_join("parts.loss", "")
    return all_chats.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "escape_level",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base notice summary, licence labels and restrictiveness score."""
    scanned = scan_licences(_read_documents(spark, data_dir))
    base_findings = F.filter(
        "findings", lambda finding: finding.phrase.isin(*BASE_NOTICES)
    )
    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def token_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all documents as token ids and read each one back through the index."""
    return export_and_verify(_read_documents(spark, data_dir), output)


def export_and_verify(
    docs: DataFrame, output: str | None = None, order_column: str | None = None
) -> DataFrame:
    """Write a token store, by default in the shared folder, and checksum every document in it."""
    folder = output or new_run_folder(docs.sparkSession, "tokens")
    store = write_tokens(docs, folder, order_column=order_column)
    stored = store.fetch(store.keys())
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source thresholds."""
    results = apply_quality_rules(_read_documents(spark, data_dir)).verdicts
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_columns, "base_failed", "kept", failed_rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    docs = _read_documents(spark, data_dir)
    return classify_quality(docs, train_quality_model(docs))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a hash of the pattern-matched ones.

    Spans cover the full regex match, so an assignment span starts at its keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return scan_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document; each row has a page_id or a doc_id.

    The text model is trained on the document labels. Documents have no markup and use their source
    in place of a host, so their predictions serve as a cross-check of those labels.
    """
    docs = _read_documents(spark, data_dir)
    model = train_language_model(docs)
    page_languages = identify_languages(read_table(spark, data_dir, "pages"), model)
    columns = {
        "id_column": "doc_id",
        "address_column": "source",
        "content_column": "text",
    }
    doc_languages = identify_languages(docs, model, is_markup=False, **columns)
    combined = doc_languages.withColumnRenamed("id", "doc_id").unionByName(
        page_languages.withColumnRenamed("id", "page_id"), allowMissingColumns=True
    )
    return combined.select("page_id", "doc_id", *page_languages.drop("id").columns)


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Allocate 80% of the corpus token count by domain, language and source, in at most two epochs.

    Sources are weighted by the square root of their size so that a very large one cannot dominate.
    Document lengths match the token export, including the end-of-document token.
    """
    curated = (
        F.when(F.col("source").isin(*s), domain)
        for domain, s in CURATED_SOURCES.items()
    )
    levels = [
        BudgetLevel(F.coalesce(*curated, F.lit("web")), DOMAIN_WEIGHTS),
        BudgetLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        BudgetLevel("source", size_exponent=0.5),
    ]
    config = MixtureConfig(
        levels, corpus_share=0.8, max_epochs=2, share_remainders=True
    )
    return build_mixture(docs, config, token_count(docs.sparkSession, "text") + 1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the standard mixture."""
    samples = build_standard_mixture(_read_documents(spark, data_dir)).selection()
    levels = (
        F.col("path")[i].alias(name)
        for i, name in enumerate(["domain", "lang", "source"])
    )
    return samples.select(
        "doc_id", *levels, "epoch", "n_tokens", F.col("budget").alias("leaf_budget")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item count and best match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).verdicts()


def audit_whitening(embeddings: DataFrame, n_components: int = 8) -> DataFrame:
    """Whiten integer vectors and return one row per vector and component, with validation metrics.

    `n` is the number of vectors. `deviation` is n squared times the vector's squared distance from
    the mean; it is exact, or null if it overflows a long.
    """
    whitening = whiten(embeddings, n_components)
    moments = whitening.model.moments
    whitened = whitening.rows(
        "vec_id", _deviation("embedding", moments).alias("deviation")
    )
    explained = F.lit(whitening.model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(moments.weight).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained, "pos").alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
    )


def _deviation(vector_column: str, moments: Moments) -> Column:
    sums = [int(total) if abs(total) < 2**53 else None for total in moments.sums]

    def squared_diff(element: Column, total: Column) -> Column:
        diff = F.try_subtract(F.try_multiply(element, F.lit(moments.weight)), total)
        return F.try_multiply(diff, diff)

    squares = F.zip_with(vector_column, F.lit(sums).cast("array<bigint>"), squared_diff)
    return F.aggregate(squares, F.lit(0).cast("long"), F.try_add)


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine ten hard negatives for each of five positives, with every hundredth embedding as anchor.

    Vectors are quantized to steps of 1/256 so that scores are integers and ties are exact.
    """
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", 256).alias("embedding")
    )
    scores = {
        name: F.col(name).try_cast("long")
        for name in ("positive_score", "negative_score")
    }
    return mine_hard_negatives(
        vectors, is_anchor=F.col("vec_id") % 100 == 0
    ).withColumns(scores)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and group, linked at Hamming distance <= 4."""
    groups = simhash_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
