"""Predict a film's site rating from its creators, genres, countries and year.

Each categorical feature is target-encoded as an effect: the mean deviation of its films from the global
mean rating, shrunk towards zero for rare features. Every person has an effect, so effects are stored in a
table and applied with a join. A small ridge regression then learns one weight per feature type. It is
trained on out-of-fold effects, since an effect that includes a film's own rating would leak the target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from reelmill.functions import fields
from reelmill.operators.joins import HotKeys
from reelmill.sources.results import Output, ResultFolder, resolve_result_folder
from reelmill.sources.storage import join_path
from reelmill.sources.tables import read_films
from reelmill.sources.workspace import materialize

# Credits with any other profession, or with none, count as crew.
PROFESSIONS = {"director": "DIRECTOR", "actor": "ACTOR", "writer": "WRITER"}
FEATURE_TYPES = (*PROFESSIONS, "crew", "genre", "country", "decade")

# Smoothing prior: each effect is computed as if this many extra films with the mean rating had the feature.
PRIOR_FILM_COUNT = 3
NUM_FOLDS = 20
RIDGE_REG_PARAM = 0.001
# Films whose id is a multiple of this form the holdout set: they are scored but excluded from training.
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class RatingModel:
    """A trained model: ``effects`` has one row per feature; ``summary`` is one row of weights and training statistics."""

    effects: DataFrame
    summary: DataFrame

    @classmethod
    def train(cls, films: DataFrame) -> RatingModel:
        """Train a model on the rated documents in ``films``."""
        rated_films = films.withColumn("actual", fields.site_rating()).filter(
            col("actual").isNotNull()
        )
        rating_stats = materialize(
            rated_films.agg(
                avg("actual").alias("baseline"),
                F.min("actual").alias("low"),
                F.max("actual").alias("high"),
            )
        )
        baseline = rating_stats.first()["baseline"]
        # Assign duplicates of a film to the same fold to prevent target leakage.
        fold = pmod(F.hash("data.filmId"), lit(NUM_FOLDS)).alias("fold")
        features = _extract_features(
            rated_films, fold, (col("actual") - lit(baseline)).alias("excess")
        )

        feature_window = Window.partitionBy("trait")
        fold_stats = materialize(
            features.groupBy("trait", "fold")
            .agg(count("*").alias("fold_films"), F.sum("excess").alias("fold_total"))
            .withColumns(
                {
                    "films": F.sum("fold_films").over(feature_window),
                    "total": F.sum("fold_total").over(feature_window),
                }
            )
            .withColumn("is_first", col("fold") == F.min("fold").over(feature_window))
        )
        total = col("total")
        smoothed_count = col("films") + PRIOR_FILM_COUNT
        effects = fold_stats.filter("is_first").select(
            "trait", "films", (total / smoothed_count).alias("effect")
        )
        out_of_fold_expr = (total - col("fold_total")) / (
            smoothed_count - col("fold_films")
        )
        out_of_fold_effects = fold_stats.select(
            "trait", "fold", out_of_fold_expr.alias("effect")
        )
        encoded_features = HotKeys.among(effects, "trait", "films").join(
            features, out_of_fold_effects, "doc_id", also_on=["fold"]
        )

        weights = dict.fromkeys(["intercept", *FEATURE_TYPES], 0.0)
        if baseline is not None:
            weights = _fit_weights(
                materialize(_compute_mean_effects(encoded_features, "excess"))
            )
        return cls(
            effects,
            rating_stats.withColumns(
                {name: lit(weight) for name, weight in weights.items()}
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        return cls(
            spark.read.parquet(join_path(path, "effects")),
            spark.read.parquet(join_path(path, "summary")),
        )

    def save(self, path: str) -> None:
        ResultFolder(path).write("effects", self.effects)
        ResultFolder(path).write("summary", self.summary)

    def predict(self, films: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``actual``, ``baseline`` and ``predicted``, which is clipped to the training rating range."""
        summary = self.summary.first()
        features = _extract_features(films, fields.site_rating().alias("actual"))
        encoded_features = HotKeys.among(self.effects, "trait", "films").join(
            features, self.effects, "doc_id", how="left"
        )
        baseline, min_rating, max_rating = (
            lit(summary[name]).cast("double") for name in ("baseline", "low", "high")
        )
        prediction = (
            baseline
            + summary["intercept"]
            + sum(
                summary[feature_type] * col(feature_type)
                for feature_type in FEATURE_TYPES
            )
        )
        return _compute_mean_effects(encoded_features, "actual").select(
            "doc_id",
            "actual",
            baseline.alias("baseline"),
            least(greatest(prediction, min_rating), max_rating).alias("predicted"),
        )


def predict_rating_from_creators(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Train and save a rating model, score the holdout set with the reloaded model, and write the RMSE."""
    films = read_films(spark, data_dir).filter(fields.site_rating().isNotNull())
    is_held_out = col("data.filmId") % HOLDOUT_MODULUS == 0
    result_folder = resolve_result_folder(spark, output)
    RatingModel.train(films.filter(~is_held_out)).save(
        result_folder.location("rating_model")
    )
    model = RatingModel.load(spark, result_folder.location("rating_model"))
    predictions = result_folder.write(
        "predicted_ratings", model.predict(films.filter(is_held_out))
    )
    residuals = {name: col(name) - col("actual") for name in ("predicted", "baseline")}
    rmse_columns = [
        sqrt(avg(residual * residual)).alias(f"{name}_rmse")
        for name, residual in residuals.items()
    ]
    result_folder.write(
        "rating_model_error", predictions.agg(count("*").alias("films"), *rmse_columns)
    )
    return predictions


def _extract_features(films: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return one row per document and feature, with ``doc_id``, ``extra_columns``, ``kind`` and ``trait``.

    ``kind`` is an index into ``FEATURE_TYPES`` and ``trait`` is the feature's 64-bit hash key. An unknown
    decade is also a feature, so every document has at least one row.
    """
    person_ids = {
        feature_type: fields.distinct_person_ids(profession)
        for feature_type, profession in PROFESSIONS.items()
    }
    person_ids["crew"] = fields.distinct_person_ids(*PROFESSIONS.values(), others=True)
    values_by_type = {
        feature_type: ids.cast("array<string>")
        for feature_type, ids in person_ids.items()
    }
    decade = coalesce(
        fields.decade_of(fields.release_year()).cast("string"), lit("unknown")
    )
    values_by_type |= {
        "genre": fields.distinct_genres(),
        "country": fields.distinct_countries(),
        "decade": array(decade),
    }
    feature_arrays = array(
        *[values_by_type[feature_type] for feature_type in FEATURE_TYPES]
    )
    return (
        films.select(
            col("_id").alias("doc_id"),
            *extra_columns,
            posexplode(feature_arrays).alias("kind", "values"),
        )
        .withColumn("value", explode("values"))
        .withColumn("trait", xxhash64("kind", "value"))
        .drop("values", "value")
    )


def _compute_mean_effects(encoded_features: DataFrame, target: str) -> DataFrame:
    """Return each document's ``target`` and mean effect per feature type. Unseen features count as zero."""
    effect = coalesce("effect", lit(0.0))
    means = [
        avg(when(col("kind") == index, effect)).alias(feature_type)
        for index, feature_type in enumerate(FEATURE_TYPES)
    ]
    return (
        encoded_features.groupBy("doc_id", target)
        .agg(*means)
        .fillna(0.0, list(FEATURE_TYPES))
    )


def _fit_weights(training_data: DataFrame) -> dict[str, float]:
    assembled = VectorAssembler(
        inputCols=list(FEATURE_TYPES), outputCol="features"
    ).transform(training_data)
    model = LinearRegression(
        labelCol="excess", regParam=RIDGE_REG_PARAM, solver="normal"
    ).fit(assembled)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURE_TYPES, model.coefficients.toArray().tolist())),
    }
