"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Reads `documents.parquet` and `benchmark.parquet` from `<data>`; writes a token store to `<output>`.

Every stage processes long texts without truncation and returns empty output for empty input. Extra
columns may have any name and are preserved by all stages except the last.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmine.llm.decontamination import find_leaks
from tillmine.llm.documents import limit_arrow_batch_size
from tillmine.llm.jaccard import drop_near_duplicates
from tillmine.llm.mixing import assign_training_order
from tillmine.llm.quality_rules import apply_quality_rules
from tillmine.llm.queries import export_and_verify, build_standard_mixture
from tillmine.runtime.session import build_session
from tillmine.runtime.workspace import scratch_space
from tillmine.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source.

    Null and empty texts are dropped. Null ids are allowed, a null language or source forms its own
    group, thresholds are inclusive, and duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    return apply_quality_rules(docs).kept_documents()


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last. Ties on id are broken by a hash of the text, then by a hash of the whole
    row. Null and empty texts are never treated as duplicates and are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose containment of a benchmark item is at or above the threshold.

    Null and empty texts are kept. Rows with null or duplicate ids are checked independently.
    """
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark")).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture; a document that is used in two epochs appears twice.

    A null language or source gets the default weight, and a null or empty text counts as one
    token. Rows with the same id and text, including nulls, are sampled together.
    """
    limit_arrow_batch_size(spark)
    return build_standard_mixture(docs).documents()


def export_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token store, and return the position, length and checksum of every row in it.

    Epochs are stored sequentially, each with a seeded shuffle; a duplicate row goes into its
    document's next epoch. A null or empty text is stored as the EOS token. Null ids are valid keys.
    """
    limit_arrow_batch_size(spark)
    return export_and_verify(assign_training_order(docs), output, order_column="place")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_export", export_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as Parquet.

    The first stage drops null and empty texts, and the second drops duplicates. Null ids, languages
    and sources, long texts and extra columns pass through. Tie-breaking is deterministic, so two
    runs store the same ids in the same order. Empty input produces an empty store.
    """
    *transforms, (_, export) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as materialize:
        for _, stage in transforms:
            docs = materialize(stage(spark, docs, sf_dir))
        return export(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line, and print the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a token store."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token store")
    args = parser.parse_args()
    exported_df = run(build_session(), args.data, args.output)
    exported_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
