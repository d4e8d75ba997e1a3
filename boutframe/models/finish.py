"""Multinomial logistic regression that predicts how a bout ends from its division and both fighters' form."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.functions.bouts import FINISH_OUTCOMES
from boutframe.models.features import FORM_FEATURE_NAMES
from boutframe.models.winner import MIN_PROBABILITY, require_training_data

OUTCOMES = list(FINISH_OUTCOMES)

DIVISION_HASH_BUCKETS = 1024
"""Divisions come from free-text titles, so they are hashed. Divisions that collide share the same weights."""


def _with_form_vector(bouts: DataFrame) -> DataFrame:
    return bouts.withColumn("form", array_to_vector(F.col("inputs")))


def fit(
    bouts: DataFrame, penalty: float = 0.03, division_slots: int = DIVISION_HASH_BUCKETS
) -> PipelineModel:
    """Fit a model that predicts ``outcome``, one of :data:`OUTCOMES`, from ``weight_class`` and the ``inputs`` array."""
    require_training_data(bouts)
    stages = [
        VectorSizeHint(
            inputCol="form", size=len(FORM_FEATURE_NAMES), handleInvalid="optimistic"
        ),
        FeatureHasher(
            inputCols=["weight_class"], outputCol="division", numFeatures=division_slots
        ),
        VectorAssembler(inputCols=["form", "division"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=penalty, tol=1e-4),
    ]
    label = F.array_position(F.lit(OUTCOMES), F.col("outcome")) - 1
    return Pipeline(stages=stages).fit(
        _with_form_vector(bouts).withColumn("label", label)
    )


def score(model: PipelineModel, bouts: DataFrame) -> DataFrame:
    """Add ``p_{outcome}`` per outcome. Probabilities sum to 1 and are nonzero even for outcomes unseen in training."""
    raw_probs = vector_to_array(F.col("probability"))
    scale = 1 - MIN_PROBABILITY * len(OUTCOMES)
    smoothed_probs = [
        (F.zeroifnull(F.get(raw_probs, label)) * scale + MIN_PROBABILITY).alias(
            f"p_{outcome}"
        )
        for label, outcome in enumerate(OUTCOMES)
    ]
    return model.transform(_with_form_vector(bouts)).select(
        *bouts.columns, *smoothed_probs
    )
