"""The binary classifier shared by the machine learning jobs.

Logistic regression has a single optimum and uses no random sampling, so its scores depend only
on the training rows and not on how they are partitioned.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit

from lineloom.sources.literals import create_single_row_df

logger = logging.getLogger(__name__)

WORD_BUCKETS = 4096
MAX_ITERATIONS = 200
# Digits beyond this precision vary with the floating-point summation order across tasks.
SCORE_DIGITS = 6


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and its ROC AUC on held-out data.

    The AUC is ``None`` unless the held-out data contains both classes.
    """

    rows: DataFrame
    held_out_auc: float | None


@dataclass(frozen=True)
class Classifier:
    """A model saved in ``folder``, with numeric (``measures``) and optional token (``words``) features."""

    folder: str
    measures: list[str]
    words: str | None = None
    regularization: float = 0.001

    def train(self, examples: DataFrame, weight: str | None = None) -> None:
        """Fit the model to the boolean ``label`` and save it. The directory must not exist yet.

        ``weight`` names an optional sample weight column. One all-zero dummy example per class is
        added for smoothing. With few or no real examples this keeps the scores near 0.5, where
        training would otherwise fail or produce an overconfident model.
        """
        zero_features = dict.fromkeys(self.measures, lit(0.0))
        if self.words:
            zero_features[self.words] = array().cast("array<string>")
        dummy_examples = (
            examples.sparkSession.range(2, numPartitions=1)
            .toDF("label")
            .withColumns(zero_features)
        )
        weights = (col(weight) if weight else lit(1)).alias("weight")
        training = examples.select(col("label").cast("long"), *zero_features, weights)
        training = training.unionByName(dummy_examples.withColumn("weight", lit(1)))
        estimator = LogisticRegression(
            regParam=self.regularization, standardization=False, maxIter=MAX_ITERATIONS
        )
        model = estimator.setWeightCol("weight").fit(self._with_features(training))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            logger.warning(
                "%s had not converged after %d iterations", self.folder, MAX_ITERATIONS
            )
        model.save(self.folder)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the saved model's predicted probability of the positive class."""
        predictions = LogisticRegressionModel.load(self.folder).transform(
            self._with_features(rows)
        )
        probability = F.round(vector_to_array(col("probability"))[1], SCORE_DIGITS)
        return predictions.select(*rows.columns, probability.alias("score"))

    def evaluate(self, held_out: DataFrame) -> float | None:
        """Compute the ROC AUC of scored rows, log it and save it with the model."""
        positives, negatives = held_out.agg(
            count_if("label"), count_if(~col("label"))
        ).first()
        auc = None
        if positives and negatives:
            evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
            auc = evaluator.evaluate(
                held_out.select("score", col("label").cast("double"))
            )
        auc_col = lit(auc).cast("double")
        metrics = create_single_row_df(
            held_out.sparkSession, auc=auc_col, positives=positives, negatives=negatives
        )
        metrics.write.json(f"{self.folder}/quality")
        logger.info(
            "%s: AUC %s on %d positive and %d negative",
            self.folder,
            auc,
            positives,
            negatives,
        )
        return auc

    def _with_features(self, rows: DataFrame) -> DataFrame:
        input_columns = list(self.measures)
        if self.words:
            hashing_tf = HashingTF(
                inputCol=self.words, outputCol="bag", numFeatures=WORD_BUCKETS
            )
            rows = hashing_tf.setBinary(True).transform(rows)
            input_columns.append("bag")
        return VectorAssembler(inputCols=input_columns, outputCol="features").transform(
            rows
        )
