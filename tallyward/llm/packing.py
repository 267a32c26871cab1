"""Build training batches using optimal length bucketing.

Every sequence in a batch is padded to the upper boundary of its bucket. Dynamic programming over
the length histogram finds the boundaries that minimise padding, and each bucket is then split
into batches that fit a token budget.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.text import column_named
from tallyward.llm.arrays import parent_indices, positions, iter_slices
from tallyward.llm.frames import unique_column_name
from tallyward.llm.words import WordBatch
from tallyward.sources.storage import materialize

# Number of salt values per bucket, so that row numbering does not run in a single task.
LANES = 4096


def split_texts(docs: DataFrame, max_length: int = 2048) -> DataFrame:
    """Split each text into chunks of at most ``max_length`` words.

    Returns (doc_id, piece, n_tokens, text) rows. Concatenating the chunks in order restores the
    original text. A text that is null or has no words yields one chunk with zero tokens. Null and
    duplicate ids pass through, and other columns are ignored.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            words = WordBatch(rows["text"])
            chunk_counts = np.maximum(-(-words.counts // max_length), 1)
            row_idx, chunk_idx = parent_indices(chunk_counts), positions(chunk_counts)
            word_offsets = np.append(words.starts, 0)[
                words.bounds[row_idx] + chunk_idx * max_length
            ]
            starts = np.where(
                chunk_idx > 0, word_offsets - words.text_bounds[row_idx], 0
            ).tolist()
            chunks = [
                words.texts[i][start : end or None]
                for i, start, end in zip(row_idx.tolist(), starts, [*starts[1:], 0])
            ]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "piece": chunk_idx,
                    "n_tokens": np.minimum(
                        words.counts[row_idx] - chunk_idx * max_length, max_length
                    ),
                    "text": pa.array(chunks, pa.binary()).view(pa.string()),
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        split_partition, "doc_id long, piece long, n_tokens long, text string"
    )


def split_token_ids(encoded_df: DataFrame, max_length: int = 2048) -> DataFrame:
    """Split tokenized (doc_id, ids) rows into chunks, like :func:`split_texts`."""
    ids = F.coalesce("ids", F.array())
    last_chunk_idx = F.floor(F.greatest(F.size(ids) - 1, F.lit(0)) / max_length)
    chunk = F.slice(ids, (F.col("piece") * max_length + 1).cast("int"), max_length)
    chunks_df = encoded_df.select(
        "doc_id", "ids", F.explode(F.sequence(F.lit(0), last_chunk_idx)).alias("piece")
    )
    n_tokens = F.size(chunk).cast("long").alias("n_tokens")
    return chunks_df.select("doc_id", "piece", n_tokens, chunk.alias("ids"))


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` upper boundaries that minimise padding, in ascending order.

    The optimal start of the last bucket is non-decreasing in its end, so each dynamic programming
    layer is solved by divide and conquer. Ties are broken in favour of lower boundaries.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cum_counts * np.array([0, *lengths])
    backpointers = []
    for layer in range(1, min(buckets, len(lengths))):
        prev_cost, cost, starts = cost, cost.copy(), np.zeros(len(cost), int)
        stack = [(layer + 1, len(lengths), layer, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = np.arange(min_start, min(max_start, end - 1) + 1)
                totals = (
                    prev_cost[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                cost[end], starts[end] = totals.min(), candidates[totals.argmin()]
                stack.append((low, end - 1, min_start, starts[end]))
                stack.append((end + 1, high, starts[end], max_start))
        backpointers.append(starts)

    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def batch_by_length(
    sequences: DataFrame, buckets: int = 16, token_budget: int = 65_536, seed: int = 0
) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch_id`` and ``slot`` to (doc_id, piece, n_tokens).

    Each batch holds ``token_budget // padded_length`` sequences from one bucket, shuffled
    deterministically by ``seed``; only a bucket's last batch may be smaller. Batch ids, and the
    slots within a batch, are consecutive from 0.

    All rows are returned. Rows with a null length or no tokens get nulls in the four columns, and
    a sequence longer than the budget raises ``ValueError``. Duplicate rows and null ids are
    assigned slots as usual. Other columns pass through unless they share a name with one of the
    four. Empty input produces no batches.
    """
    if buckets < 1:
        raise ValueError("At least one bucket is needed")
    salt_col, offset_col, size_col, first_batch_col = (
        unique_column_name(sequences, n) for n in ("lane", "first", "size", "base")
    )
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "piece", "n_tokens")
    salted_df = sequences.withColumn(salt_col, F.pmod(row_hash, F.lit(LANES)))

    capped_length = F.when(
        F.col("n_tokens") > 0, F.least("n_tokens", F.lit(token_budget + 1))
    )
    counts_df = materialize(
        salted_df.groupBy(capped_length.alias("n_tokens"), salt_col).count().dropna()
    )
    histogram = dict(counts_df.groupBy("n_tokens").agg(F.sum("count")).collect())
    if token_budget + 1 in histogram:
        raise ValueError(
            f"Split sequences that exceed the budget of {token_budget} tokens first"
        )
    boundaries = find_optimal_boundaries(histogram, buckets)

    batch_sizes = [token_budget // boundary for boundary in boundaries]
    bucket_counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    first_batch_ids = np.cumsum(
        [0, *(-(-n // size) for n, size in zip(bucket_counts, batch_sizes))]
    )

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.get(F.lit(values).cast("array<long>"), F.col("bucket"))

    n_exceeded = sum(
        ((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    bucket = F.when(F.col("n_tokens") > 0, n_exceeded)
    cumulative_window = Window.partitionBy("bucket").orderBy(salt_col)
    # Safe to broadcast: one row per bucket and salt value, regardless of corpus size.
    offsets_df = F.broadcast(
        counts_df.groupBy(bucket.alias("bucket"), salt_col)
        .agg(F.sum("count").alias("count"))
        .select(
            "bucket",
            salt_col,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias(offset_col),
            lookup_by_bucket(boundaries).alias("padded_length"),
            lookup_by_bucket(batch_sizes).alias(size_col),
            lookup_by_bucket(first_batch_ids.tolist()).alias(first_batch_col),
        )
    )
    rank = (
        F.col(offset_col)
        + F.row_number().over(Window.partitionBy("bucket", salt_col).orderBy(row_hash))
        - 1
    )
    passthrough_df = sequences.drop("bucket", "padded_length", "batch_id", "slot")
    ranked_df = (
        salted_df.drop("padded_length", "batch_id")
        .withColumn("bucket", bucket)
        .join(offsets_df, ["bucket", salt_col], "left")
        .withColumn("slot", rank)
    )
    return ranked_df.select(
        *map(column_named, passthrough_df.columns),
        "bucket",
        "padded_length",
        (
            F.col(first_batch_col)
            + F.call_function("div", F.col("slot"), F.col(size_col))
        ).alias("batch_id"),
        (F.col("slot") % F.col(size_col)).alias("slot"),
    )


def build_padded_batches(batched_df: DataFrame, pad_id: int) -> DataFrame:
    """Collate token ids into one padded matrix per batch, as (batch_id, input_ids, lengths)."""
    pad_count = F.col("padded_length") - F.col("n_tokens")
    padding = F.array_repeat(F.lit(pad_id), pad_count.cast("int"))
    padded_row = F.struct("slot", "n_tokens", F.concat("ids", padding).alias("ids"))
    return (
        batched_df.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(padded_row)).alias("rows"))
        .selectExpr("batch_id", "rows.ids AS input_ids", "rows.n_tokens AS lengths")
    )
