"""Purchase-intent classifier over staged web sessions.

A gradient-boosted tree model on the 17 session columns other than the
``Revenue`` label.  Text columns are indexed (unseen values get their own
index), missing numbers become -1, and training, scoring and evaluation are
all distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.specs import SESSIONS, TEXT

LABEL = "Revenue"
CATEGORICAL = [c for c, t in SESSIONS.columns if t == TEXT]
NUMERIC = [c for c, t in SESSIONS.columns if t != TEXT and c != LABEL]


def held_out(md5_hash: str = "md5_hash"):
    """Rows kept out of training: fingerprints ending in 0-3."""
    return F.substring(F.col(md5_hash), -1, 1).isin("0", "1", "2", "3")


def features(stage: DataFrame) -> DataFrame:
    return stage.select(
        "md5_hash",
        F.col(LABEL).cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL],
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMERIC],
        held_out().alias("held_out"),
    )


def pipeline(most_categories: int) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL
    ]
    assembler = VectorAssembler(
        inputCols=[f"{c}_idx" for c in CATEGORICAL] + NUMERIC, outputCol="features"
    )
    gbt = GBTClassifier(maxIter=40, maxDepth=4, stepSize=0.1, seed=7, maxBins=max(64, most_categories + 1))
    return Pipeline(stages=[*indexers, assembler, gbt])


def fit(stage: DataFrame) -> PipelineModel:
    data = features(stage)
    train = data.where(~F.col("held_out") & F.col("label").isNotNull())
    spellings = train.agg(*[F.count_distinct(c) for c in CATEGORICAL]).first()
    return pipeline(max(spellings)).fit(train)


def score(model: PipelineModel, stage: DataFrame) -> DataFrame:
    scored = model.transform(features(stage))
    return scored.select(
        "md5_hash",
        "held_out",
        vector_to_array("probability")[1].cast("double").alias("purchase_probability"),
    )
