"""Predefined ``(spark, data_dir)`` queries that run each operator on its full input table.

Where an operator returns texts or token ids, its query returns their SHA-256 digests, so that two
runs or two implementations can be compared without transferring the corpus.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm import bpe, chat, packing, quality
from tallyward.llm.embeddings import find_near_duplicate_vectors
from tallyward.llm.frames import read_corpus_table
from tallyward.llm.insults import build_insult_lexicon
from tallyward.llm.jaccard import cluster_similar_documents
from tallyward.llm.markup import extract_visible_text
from tallyward.llm.substrings import remove_repeated_passages
from tallyward.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from tallyward.llm.words import split_words
from tallyward.sources.storage import materialize

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
WORD_TOKENIZER = "word_bpe_49k.json"


def _sha256_concat(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts, separator), 256)


def _build_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_corpus_table(spark, data_dir, "documents")
    return quality.build_ledger(
        documents, insults=build_insult_lexicon(documents, data_dir)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask and result under the standard policy."""
    ledger = materialize(_build_quality_ledger(spark, data_dir))
    base_failed = quality.BASE_POLICY.violations(F.col("failures")) != 0
    return quality.apply_policy(ledger).select(
        "doc_id",
        *quality.METRIC_NAMES[:5],
        base_failed.alias("base_failed"),
        "kept",
        "policy",
        "failures",
        *quality.METRIC_NAMES[5:],
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by removing each rule from each policy."""
    return quality.compute_rule_ablations(_build_quality_ledger(spark, data_dir))


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Build examples from conversations, parse them back, and hash the turns and replies."""
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return chat.parse_chat_examples(chat.build_chat_examples(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256_concat(lines, "").alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into word sequences and assign each a length bucket, batch and slot."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return packing.batch_by_length(packing.split_texts(documents))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    text_digest = _sha256_concat(split_words("text"), " ")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and edges at 0.9 Jaccard on 3-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return cluster_similar_documents(documents, width=3, threshold=0.9).drop(
        "text_hash"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash the token ids and decoded text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = bpe.load_tokenizer(os.path.join(resolved_dir, WORD_TOKENIZER))
    encoded_df = bpe.encode_texts(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return bpe.decode_ids(encoded_df, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_concat(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. A page is labelled bad if its text fails the quality rules."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts_df = pages.select("url", extract_visible_text("html").alias("text"))
    quality_df = quality.apply_policy(quality.build_ledger(texts_df, key="url"))
    labels_df = quality_df.select("url", (~F.col("kept")).alias("is_bad"))
    return filter_urls(pages, labels_df, URL_RULES)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges, connected component and keep flag at 0.95 cosine similarity."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )
