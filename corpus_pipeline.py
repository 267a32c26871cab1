"""Pipeline from raw documents to training batches: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm import jaccard, packing, quality, secret_scan, substrings
from tallyward.llm.frames import read_corpus_table, unique_column_name
from tallyward.llm.insults import build_insult_lexicon
from tallyward.session import get_session
from tallyward.sources.storage import materialize, release_materialized


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts.

    If ``sf_dir`` has a ``labels`` table, the abuse rule also uses the insult lexicon built from it.
    """
    return quality.filter_by_policy(
        docs, quality.STANDARD_POLICY, insults=build_insult_lexicon(docs, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id.

    Documents that lose all their words are dropped. Null and empty texts pass through, as do input
    columns whose names collide with the operator's count columns.
    """
    conflicting_cols = [
        name for name in docs.columns if name.lower() in substrings.COUNT_COLUMNS
    ]
    temp_names = {name: unique_column_name(docs, name) for name in conflicting_cols}
    deduped_df = substrings.remove_repeated_passages(
        docs.withColumnsRenamed(temp_names), window=50
    )
    filtered_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    restored_df = filtered_df.drop(*substrings.COUNT_COLUMNS).withColumnsRenamed(
        {v: k for k, v in temp_names.items()}
    )
    return _recompute_char_count(restored_df)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text. No rows are dropped, and null texts stay null."""
    return _recompute_char_count(secret_scan.redact_secrets(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split texts into sequences and assign each to a batch. Texts without words are skipped."""
    return packing.batch_by_length(packing.split_texts(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release_materialized(previous_df)
    return docs


def main() -> None:
    """Turn a table of documents into a table of training batches."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the batches")
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
