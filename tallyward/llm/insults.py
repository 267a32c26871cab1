"""The insult lexicon used by the abuse rule: count its matches and extend it from labelled data."""

import string
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import parent_indices, value_lengths
from tallyward.llm.frames import bounded_sample, read_corpus_table
from tallyward.llm.words import split_words
from tallyward.sources.storage import exists, materialized
from tallyward.sources.tables import get_table_path

# Common English insults. Several have harmless uses, so the rule requires more than one match.
INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

# Latin-1 and typographic punctuation delimit words, as do whitespace and ASCII punctuation.
_UNICODE_PUNCTUATION = r"\x{A0}-\x{BF}\x{2000}-\x{206F}"
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

# The z-score for a 95% confidence interval.
_Z_SCORE = 1.96


def _normalize_texts(texts: Sequence[bytes | None]) -> pa.Array:
    normalized = [(text or b"").translate(_NORMALIZATION_TABLE) for text in texts]
    return pa.array(normalized, pa.binary()).view(pa.string())


def expand_word_variants(insults: Sequence[str]) -> pa.Array:
    """Return the normalised case and plural variants of each word for :func:`count_insults`."""
    case_variants = [
        case_fn(word)
        for word in insults
        if word
        for case_fn in (str.lower, str.title, str.upper)
    ]
    return _normalize_texts(
        [(word + suffix).encode() for word in case_variants for suffix in ("", "s")]
    ).unique()


def count_insults(texts: pa.Array, variants: pa.Array) -> np.ndarray:
    """Count each text's words in ``variants`` (see :func:`expand_word_variants`). Nulls count 0."""
    cleaned_texts = pc.replace_substring_regex(texts, f"[{_UNICODE_PUNCTUATION}]", " ")
    words = pc.ascii_split_whitespace(
        _normalize_texts(cleaned_texts.cast(pa.large_binary()).to_pylist())
    )
    is_insult = pc.is_in(words.flatten(), variants).to_numpy(zero_copy_only=False)
    return np.bincount(
        parent_indices(value_lengths(words))[is_insult], minlength=len(texts)
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = _Z_SCORE * F.sqrt(
        successes * (trials - successes) / trials + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)


def _deduplicated_word_sets(labelled_df: DataFrame) -> DataFrame:
    """Return (toxic, words) rows, deduplicated by label and the MinHash of five-word shingles."""
    words = F.array_remove(
        F.split(F.lower("text"), rf"[\s\p{{Punct}}{_UNICODE_PUNCTUATION}]+"), ""
    )
    shingle_hashes = F.transform(
        "words", lambda _, i: F.xxhash64(*[F.get("words", i + n) for n in range(5)])
    )
    return (
        labelled_df.select("toxic", words.alias("words"))
        .groupBy("toxic", F.array_min(shingle_hashes))
        .agg(F.min(F.array_join(F.array_distinct("words"), " ")).alias("words"))
        .select("toxic", split_words("words").alias("words"))
    )


def learn_insults(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 20_000,
    max_words: int = 1_000,
    max_false_hits_per_doc: float = 0.1,
) -> tuple[str, ...]:
    """Learn the words, in any language, that indicate toxicity from (doc_id, toxic) labels.

    The lexicon is fitted on the full texts of at most ``sample_rows`` labels. A word qualifies if
    the Wilson lower bound of the toxic rate among texts containing it is closer to one than to the
    base rate. Words are ranked by that bound, with ties broken alphabetically. The list stops at
    ``max_words``, or before the average non-toxic text would contain more than
    ``max_false_hits_per_doc`` of its words.

    Exact duplicates and most near duplicates count once per label, so the ordinary words of a
    heavily duplicated toxic text are not learnt as insults. Rows with a null id, text or label are
    dropped, and other columns are ignored. The result is empty unless both classes are present.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col("toxic").cast("boolean")
    ).dropna()
    sample_df = F.broadcast(
        bounded_sample(valid_labels_df, valid_labels_df.count(), sample_rows)
    )
    labelled_df = (
        docs_df.select("doc_id", "text")
        .dropna()
        .join(sample_df, "doc_id")
        .drop("doc_id")
    )
    count_exprs = F.count("*").alias("texts"), F.count_if("toxic").alias("toxic")
    with materialized(_deduplicated_word_sets(labelled_df)) as word_sets_df:
        totals = word_sets_df.agg(*count_exprs).first()
        if totals.toxic in (0, totals.texts):
            return ()
        lower_bound = _wilson_lower_bound(F.col("toxic"), F.col("texts"))
        top_words = (
            word_sets_df.select("toxic", F.explode("words").alias("word"))
            .groupBy("word")
            .agg(*count_exprs)
            .filter(lower_bound > (1 + totals.toxic / totals.texts) / 2)
            .orderBy(lower_bound.desc(), "word")
            .limit(max_words)
            .collect()
        )
    max_false_hits = max_false_hits_per_doc * (totals.texts - totals.toxic)
    cumulative_false_hits = accumulate(row.texts - row.toxic for row in top_words)
    return tuple(
        row.word
        for row, false_hits in zip(top_words, cumulative_false_hits)
        if false_hits <= max_false_hits
    )


def build_insult_lexicon(docs_df: DataFrame, data_dir: str) -> tuple[str, ...]:
    """Return :data:`INSULTS` plus words learnt from the ``labels`` table in ``data_dir``, if any."""
    spark = docs_df.sparkSession
    if not exists(spark, get_table_path(data_dir, "labels")):
        return INSULTS
    return INSULTS + learn_insults(
        docs_df, read_corpus_table(spark, data_dir, "labels")
    )
