"""The train/holdout split and the ridge regression shared by the revenue and rating models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinolake.functions.text import unpack
from kinolake.sources.schemas import TITLE_ID
from kinolake.sources.scratch import materialize

_NUM_GENRE_FEATURES = 512


def held_out() -> Column:
    """Return a predicate for the 20% of movies held out of training for evaluation."""
    return F.substring(TITLE_ID, -1, 1).isin("0", "1")


def fit_predict_ridge(
    movies: DataFrame, feature_cols: Sequence[Column], target: Column
) -> DataFrame:
    """Fit a ridge regression on ``feature_cols`` and genres; add ``held_out`` and ``prediction``.

    The model trains on movies that have a ``target`` and are not held out; if there are none, the
    prediction is null. Each numeric feature gets a missing-value indicator, so the model learns
    the effect of missing values and no movie is dropped.
    """
    numeric_features = [
        expr.cast("double")
        for col in feature_cols
        for expr in (F.zeroifnull(col), col.isNull())
    ]
    examples = materialize(
        movies.withColumns(
            {
                "held_out": held_out(),
                "label": F.when(~held_out(), target),
                "numbers": F.array(*numeric_features),
                "genre_list": unpack("genres"),
            }
        ),
        "examples",
    ).withColumn("numbers", array_to_vector("numbers"))
    genre_hasher = HashingTF(
        inputCol="genre_list", outputCol="genre_flags", numFeatures=_NUM_GENRE_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=["numbers", "genre_flags"], outputCol="features"
    )

    if examples.where(F.col("label").isNotNull()).isEmpty():
        predictions = examples.withColumn("prediction", F.lit(None).cast("double"))
    else:
        examples = assembler.transform(genre_hasher.transform(examples))
        ridge = LinearRegression(solver="normal", regParam=0.01)
        predictions = ridge.fit(examples.where(F.col("label").isNotNull())).transform(
            examples
        )
    return predictions.select(*movies.columns, "held_out", "prediction")
