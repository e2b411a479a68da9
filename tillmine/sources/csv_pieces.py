"""Split CSV files into chunks on record boundaries, so that large files are read in parallel.

A line break ends a record only outside quotes, and a task that starts mid-file does not know the
quote state. Lines are therefore grouped into runs, each run is evaluated for both starting states,
and a window over one narrow row per run resolves the actual state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillmine.functions.csv_text import (
    CLOSED_RECORD_PATTERN,
    UNCLOSED_QUOTE_PATTERN,
    split_records,
)
from tillmine.runtime.sizing import SizedFrame, lookup_join, measure
from tillmine.runtime.workspace import scratch_space, scratch_table
from tillmine.sources.line_runs import group_line_runs

RUN_LINES = 10_000


def split_into_chunks(lines: DataFrame) -> DataFrame:
    """Return `(file, content, records_before, csv_text)` chunks from an LF-delimited text scan.

    Each chunk starts with its file's header, and `records_before` counts the data records in
    preceding chunks. `content` is a hash of the file's records, independent of chunk boundaries.
    If a file ends inside quotes, only the opening quote is kept.
    """
    with scratch_space(lines.sparkSession) as materialize:
        runs = materialize(_with_quote_states(group_line_runs(lines, RUN_LINES)))
        chunks = scratch_table(_reassemble_records(runs))
    offset = F.zeroifnull(
        F.sum("n_records").over(_preceding_rows_window("piece"))
    ).alias("start")
    offsets = measure(chunks.select("file", "piece", offset))
    with_offsets = chunks.join(offsets.join_side, ["file", "piece"])

    hashes = F.transform(
        "records", lambda record, i: F.xxhash64(F.col("start") + i, record)
    )
    chunk_hash = F.aggregate(hashes, F.lit(0).cast("long"), _xor)
    files = with_offsets.groupBy("file").agg(
        F.collect_list(F.when(F.col("start") == 0, F.get("records", 0))).alias(
            "header"
        ),
        F.bit_xor(F.when(F.col("n_records") > 0, chunk_hash)).alias("content"),
    )
    csv_rows = F.when(F.col("start") > 0, F.concat("header", "records")).otherwise(
        F.col("records")
    )
    return with_file_columns(with_offsets, measure(files), "file").select(
        "file",
        "content",
        F.greatest(F.col("start") - 1, F.lit(0)).alias("records_before"),
        F.array_join(csv_rows, "\r\n").alias("csv_text"),
    )


def with_file_columns(chunks: DataFrame, files: SizedFrame, key: str) -> DataFrame:
    """Join file-level columns onto each chunk.

    A shuffle join concentrates a large file's chunks in a few tasks, so repartition after one.
    """
    joined = lookup_join(chunks, files, [key])
    if files.fits_broadcast:
        return joined
    return joined.repartition(
        int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _preceding_rows_window(order_col: str) -> WindowSpec:
    return (
        Window.partitionBy("file")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_quote_states(runs: DataFrame) -> DataFrame:
    """Flag runs that end inside quotes when starting outside (`opens`) or inside (`stays_open`).

    If a run starts inside quotes, its first `rest` characters complete the open record.
    """
    quote_prefixed = F.concat(F.lit('"'), "text")
    has_quote = F.col("text").contains('"')
    record_tail = F.when(
        has_quote, F.regexp_extract(quote_prefixed, CLOSED_RECORD_PATTERN, 0)
    )
    return runs.withColumns(
        {
            "opens": (has_quote & F.col("text").rlike(UNCLOSED_QUOTE_PATTERN)).cast(
                "int"
            ),
            "stays_open": (
                ~has_quote | quote_prefixed.rlike(UNCLOSED_QUOTE_PATTERN)
            ).cast("int"),
            "rest": F.nullifzero(F.length(record_tail)) - 1,
        }
    )


def _reassemble_records(runs: DataFrame) -> DataFrame:
    """Return `(file, piece, records, n_records)`, assigning each record to the run it starts in.

    Only runs that start or end inside quotes are shuffled for reassembly.
    """
    resolved = runs.join(
        measure(_find_record_continuations(runs)).join_side, ["file", "run"]
    )
    chunk_id = F.col("piece")
    prefix_len = F.coalesce("lead", F.length("text"))
    is_valid = ~F.col("is_broken")
    is_aligned = F.col("lead").eqNullSafe(0) & ~F.col("ends_inside")
    splits = F.array(
        F.struct(chunk_id, F.left("text", prefix_len).alias("text")),
        F.struct(
            (chunk_id + 1).alias("piece"),
            F.substr("text", prefix_len + 1).alias("text"),
        ),
    )
    fragments = resolved.where(is_valid & ~is_aligned).select(
        "file", "run", F.inline(splits)
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("run", "text")))["text"], ""
    )
    reassembled = (
        fragments.where("text <> ''").groupBy("file", "piece").agg(text.alias("text"))
    )
    aligned = resolved.where(is_valid & is_aligned).select("file", chunk_id + 1, "text")
    malformed = resolved.where(~is_valid & (chunk_id == 0)).select(
        "file", chunk_id, F.lit('"')
    )
    records = split_records("text", starts_file=False).alias("records")
    chunks = (
        reassembled.union(aligned).union(malformed).select("file", "piece", records)
    )
    return chunks.withColumn("n_records", F.size("records"))


def _find_record_continuations(runs: DataFrame) -> DataFrame:
    """Resolve quote states and return `(file, run, lead, piece, ends_inside, is_broken)`.

    The first `lead` characters of a run complete an earlier chunk (`piece`); `lead` is null if the
    record continues past the run. `is_broken` marks files whose last run ends inside quotes.
    """
    # Each run preserves the quote state, toggles it, or resets it to a fixed value.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flips = F.col("flips")
    window = _preceding_rows_window("run")
    with_flips = runs.withColumn("flips", F.count_if(opens > stays_open).over(window))
    last_reset = F.last(
        F.when(opens == stays_open, opens + flips), ignorenulls=True
    ).over(window)
    begins_inside = (F.zeroifnull(last_reset) + flips) % 2 == 1
    prefix_len = F.when(begins_inside, F.col("rest")).otherwise(0)
    ends_inside = F.when(begins_inside, stays_open).otherwise(opens) == 1
    states = with_flips.select(
        "file", "run", prefix_len.alias("lead"), ends_inside.alias("ends_inside")
    )
    is_broken = F.max_by("ends_inside", "run").over(Window.partitionBy("file"))
    return states.withColumns(
        {"piece": F.count("lead").over(window), "is_broken": is_broken}
    )
