"""Predict which keys will change again soon, making their state unsafe to expire."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import epoch_micros, to_micros
from wakeline.storage import materialize

# Loss = mean log loss + L2_PENALTY * sum of squared feature weights.
L2_PENALTY = 0.0005


@dataclass(frozen=True)
class KeyActivity:
    """Per-key ``records`` and ``idle_days`` at the end of the log and one horizon earlier."""

    per_key: DataFrame
    key: str

    @classmethod
    def of(
        cls,
        log_df: DataFrame,
        key: str,
        position_col: str,
        time_col: str,
        horizon: timedelta,
    ) -> "KeyActivity":
        events_df = log_df.dropna(subset=time_col).select(
            key, position_col, epoch_micros(time_col).alias("at")
        )
        end_micros = events_df.select(F.max("at")).first()[0] or 0
        cutoff = end_micros - to_micros(horizon)
        micros_per_day = to_micros(timedelta(days=1))
        activity_df = (
            events_df.distinct()
            .groupBy(key)
            .agg(
                F.expr("count(*) AS records"),
                F.expr(f"({end_micros} - max(at)) / {micros_per_day} AS idle_days"),
                F.expr(f"count_if(at <= {cutoff}) AS records_then"),
                F.expr(
                    f"({cutoff} - max(IF(at <= {cutoff}, at, NULL))) / {micros_per_day} AS idle_days_then"
                ),
            )
        )
        return cls(materialize(activity_df), key)

    def examples(self) -> DataFrame:
        """Return features as of one horizon ago, labelled by whether the key has changed since."""
        return self.per_key.where("records_then > 0").selectExpr(
            self.key,
            "records_then AS records",
            "idle_days_then AS idle_days",
            "CAST(records > records_then AS DOUBLE) AS label",
        )

    def at_end(self) -> DataFrame:
        return self.per_key.select(self.key, "records", "idle_days")


def fit(training_df: DataFrame) -> PipelineModel | None:
    """Fit the logistic regression pipeline, or return None if either class is missing."""
    if training_df.select("label").distinct().count() < 2:
        return None
    log_features_sql = "log1p(records) AS log_records, log1p(idle_days) AS log_idle"
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=["log_records", "log_idle"], outputCol="features"),
        # Spark scales the L2 term by regParam / 2.
        LogisticRegression(
            regParam=2 * L2_PENALTY, standardization=False, tol=1e-12, maxIter=200
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def score(model: PipelineModel | None, features_df: DataFrame) -> DataFrame:
    """Add the ``probability`` of another change within the horizon; null without a model."""
    if model is None:
        return features_df.withColumn("probability", F.lit(None).cast("double"))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(features_df).select(*features_df.columns, probability)
