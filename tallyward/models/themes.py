"""Recurring themes in patient comments, with satisfaction metrics for each theme.

Every frequent term is linked to its strongest collocate, and a theme is a connected component of
the resulting graph (first-neighbour clustering, Sarfraz et al. 2019). The method is deterministic
and needs no preset number of themes. All steps use exact counts over all comments, so the result
does not depend on how the table is partitioned.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions import measures as M
from tallyward.operators.joins import skew_safe_join
from tallyward.operators.networks import connected_components
from tallyward.sources.storage import Scratch, materialize

# Minimum support: a term or bigram is frequent if at least this many comments contain it.
MIN_COMMENTS = 3
NUM_TOP_TERMS = 8
# Highest score, on the scale from 1 to 10, that counts as low satisfaction.
LOW_SATISFACTION_THRESHOLD = 5
# Standard errors by which a theme's low-score share must exceed the overall share to be flagged.
CONCERN_Z_SCORE = 3.0
# Stop words that are retained because they can signal a complaint.
RETAINED_STOP_WORDS = {"no", "not", "too", "again"}


def _tokenize_sentences(text: Column) -> Column:
    """Split a comment into sentences, each an ordered array of tokens without stop words."""
    stop_words = (
        set(StopWordsRemover.loadDefaultStopWords("english")) - RETAINED_STOP_WORDS
    )

    def tokenize(sentence: Column) -> Column:
        words = F.regexp_extract_all(
            sentence, F.lit(r"\p{L}[\p{L}\p{M}'-]*[\p{L}\p{M}]"), 0
        )
        return F.filter(words, lambda word: ~word.isin(sorted(stop_words)))

    return F.transform(F.split(F.lower(text), r"[.!?;\n]+"), tokenize)


def _unordered_bigrams(terms: Column) -> Column:
    """Return the bigrams of ``terms``, with each pair sorted lexicographically."""
    num_bigrams = F.greatest(F.size(terms) - 1, F.lit(0))
    left_terms = F.slice(terms, 1, num_bigrams)
    right_terms = F.slice(terms, 2, num_bigrams)
    return F.zip_with(left_terms, right_terms, lambda a, b: F.sort_array(F.array(a, b)))


def _explode_distinct(sentence_items: Column | str, output_col: str) -> Column:
    return F.explode(F.array_distinct(F.flatten(sentence_items))).alias(output_col)


def _find_frequent_items(
    texts: DataFrame, sentence_items: Column | str, output_col: str
) -> DataFrame:
    occurrences = texts.select(_explode_distinct(sentence_items, output_col), "answers")
    support_counts = occurrences.groupBy(output_col).agg(
        F.sum("answers").alias("support")
    )
    return support_counts.filter(F.col("support") >= MIN_COMMENTS)


def _find_strongest_collocations(
    texts: DataFrame, terms: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each term's adjacent terms with the highest Dice coefficient, including ties."""
    pair = F.col("pair")
    bigrams = scratch.write(
        _find_frequent_items(
            texts, F.transform("sentences", _unordered_bigrams), "pair"
        )
    )
    edges = (
        bigrams.filter(pair[0] != pair[1])
        .withColumn("pair", F.explode(F.array(pair, F.reverse(pair))))
        .select(
            *M.alias_columns(term=pair[0], other=pair[1], together=F.col("support"))
        )
    )
    for join_key in ("term", "other"):
        edges = skew_safe_join(
            edges, terms.toDF(join_key, f"{join_key}_support"), join_key
        )
    dice = 2 * F.col("together") / (F.col("term_support") + F.col("other_support"))
    rank = F.rank().over(Window.partitionBy("term").orderBy(dice.desc()))
    return (
        edges.withColumn("place", rank)
        .filter(F.col("place") == 1)
        .select("term", "other")
    )


def _build_theme_lexicon(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each frequent ``term`` to its ``theme``, named after the most frequent of ``top_terms``."""
    terms = scratch.write(_find_frequent_items(texts, "sentences", "term"))
    components = connected_components(
        _find_strongest_collocations(texts, terms, scratch)
    ).toDF("term", "group")
    clustered_terms = scratch.write(
        terms.join(components, "term", "left").withColumn(
            "group", F.coalesce("group", "term")
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc("support"), "term")
    )
    top_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    theme_names = (
        clustered_terms.withColumn("place", rank)
        .filter(F.col("place") <= NUM_TOP_TERMS)
        .groupBy("group")
        .agg(
            *M.alias_columns(
                theme=top_terms[0],
                top_terms=F.array_join(top_terms, ", "),
                shown=M.rows(),
            )
        )
    )
    return scratch.write(skew_safe_join(clustered_terms, theme_names, "group"))


def _assign_themes(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Assign themes to each text, picking the main one by most matching terms, then rarest term."""
    text_terms = texts.select("text_id", _explode_distinct("sentences", "term"))
    ranking_window = Window.partitionBy("text_id").orderBy(
        F.desc("hits"), "rarest", "theme"
    )
    return (
        skew_safe_join(text_terms, lexicon, "term")
        .groupBy("text_id", "theme", "top_terms", "shown")
        .agg(*M.alias_columns(hits=M.rows(), rarest=F.min("support")))
        .withColumn("is_main", F.row_number().over(ranking_window) == 1)
        .filter(F.col("is_main") | (F.col("hits") >= F.least("shown", F.lit(2))))
    )


def extract_feedback_themes(feedback: DataFrame) -> DataFrame:
    """Return one row per theme, lowest satisfaction first. Duplicate responses count once.

    ``comments`` counts comments by their main theme, so it sums to the total number of comments;
    those without any frequent term form a row with a null theme. ``mentions`` also counts comments
    that contain at least two of the theme's terms, or its only term, and the satisfaction metrics
    are computed over all mentions. ``low_satisfaction_lift`` is the ratio of a theme's share of low
    scores to that of all comments, and ``is_concern`` flags a statistically significant excess.
    """
    score = M.valid_rating("satisfaction_score")
    text_aggs = {
        "answers": M.rows(),
        "scored": F.count(score),
        "points": F.sum(score),
        "low": F.count_if(score <= LOW_SATISFACTION_THRESHOLD),
    }
    low_share = F.try_divide(F.sum("low"), F.sum("scored"))
    with Scratch() as scratch:
        texts = scratch.write(
            feedback.dropna(subset="comment_text")
            .distinct()
            .groupBy(F.col("comment_text").alias("text"))
            .agg(*M.alias_columns(**text_aggs))
            .withColumn("sentences", _tokenize_sentences(F.col("text")))
            .withColumn("text_id", F.monotonically_increasing_id())
        )
        total_comments, baseline_share = map(
            F.lit, texts.agg(F.sum("answers"), low_share).first()
        )
        standard_error = F.sqrt(
            F.try_divide(baseline_share * (1.0 - baseline_share), F.sum("scored"))
        )
        theme_aggs = {
            "typical_comment": M.top_by_score("text", "answers")["name"],
            "comments": M.sum_or_zero(
                "answers", where=F.coalesce("is_main", F.lit(True))
            ),
            "mentions": F.sum("answers"),
            "mention_share": F.try_divide(F.sum("answers"), total_comments),
            "avg_satisfaction": F.try_divide(F.sum("points"), F.sum("scored")),
            "low_satisfaction_share": low_share,
            "low_satisfaction_lift": F.try_divide(low_share, baseline_share),
            "is_concern": (
                low_share - baseline_share > CONCERN_Z_SCORE * standard_error
            ).eqNullSafe(True),
        }
        mentions = texts.join(
            _assign_themes(texts, _build_theme_lexicon(texts, scratch)),
            "text_id",
            "left",
        )
        themes = materialize(
            mentions.groupBy("theme", "top_terms").agg(*M.alias_columns(**theme_aggs))
        )
    return themes.orderBy(F.asc_nulls_last("avg_satisfaction"), "theme")
