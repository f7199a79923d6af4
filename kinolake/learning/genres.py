"""Genre classification from the text of plot overviews.

The model is naive Bayes, expressed in terms of *lift*: how much more often a word occurs in a genre
than expected by chance. Each word is smoothed with pseudocounts split by each genre's share of all
tokens, so the many words seen only once or twice carry little weight. The lift of a word unseen in
a genre is then the same for all genres and cancels out of the comparison. The model is therefore
a sparse table of observed (word, genre) pairs, which scales to any number of words and genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinolake.functions.text import words
from kinolake.learning.features import held_out
from kinolake.operators.joins import skew_join
from kinolake.plans import movie_facts
from kinolake.sources.schemas import TITLE_ID
from kinolake.sources.scratch import materialize


def predict_genre(
    movies: DataFrame, documents: DataFrame, smoothing: float = 60.0
) -> DataFrame:
    """Predict the most likely genre of each movie with an overview; null without training data.

    All of a movie's distinct overviews are used. A training movie counts as an example of each of
    its genres.
    """
    overviews = materialize(
        skew_join(movie_facts.overviews(documents), movies, TITLE_ID).select(
            TITLE_ID,
            held_out().alias("held_out"),
            "genres",
            words("overview").alias("words"),
        ),
        "overviews",
    )
    training = movie_facts.explode_genres(overviews.where(~F.col("held_out")))
    genre_stats = materialize(
        training.groupBy("genre").agg(
            F.log(F.count_distinct(TITLE_ID)).alias("prior"),
            F.sum(F.size("words")).alias("length"),
        ),
        "genres",
    )
    token_share = F.col("length") / genre_stats.agg(F.sum("length")).scalar()
    occurrences = training.select(F.explode("words").alias("word"), "genre")
    word_counts = occurrences.groupBy("word", "genre").count()
    lifts = skew_join(word_counts, genre_stats, "genre").select(
        "word",
        "genre",
        "prior",
        F.log1p(F.col("count") / (smoothing * token_share)).alias("lift"),
    )

    tokens = overviews.select(TITLE_ID, F.explode("words").alias("word"))
    # Round so that floating-point summation order does not affect tie-breaking.
    cost = F.round(-F.max("prior") - F.sum("lift"), 9).alias("cost")
    costs = skew_join(tokens, lifts, "word").groupBy(TITLE_ID, "genre").agg(cost)
    best_genres = costs.groupBy(TITLE_ID).agg(
        F.min(F.struct("cost", "genre")).alias("best")
    )
    # Among genres with no matching words, only the one with the highest prior can be predicted.
    majority_genre = genre_stats.agg(
        F.min(F.struct((-F.col("prior")).alias("cost"), "genre"))
    ).scalar()
    movies_with_overview = overviews.select(TITLE_ID, "held_out").distinct()
    return movies_with_overview.join(best_genres, TITLE_ID, "left").select(
        TITLE_ID,
        "held_out",
        F.least("best", majority_genre)["genre"].alias("predicted_genre"),
    )
