"""Training, scoring and evaluation of binary logistic regression models.

Examples have a ``features`` array and a boolean ``outcome``, which is null for unlabelled rows.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Round probabilities to hide floating-point noise from the order in which tasks sum gradients.
_DECIMALS = 6


def feature_array(features: dict[str, str]) -> Column:
    """Build ``features`` from named SQL expressions. True maps to 1; false and null map to 0."""
    values = ", ".join(
        f"nvl(double({expression}), 0)" for expression in features.values()
    )
    return expr(f"array({values})").alias("features")


def fit(examples: DataFrame, feature_count: int) -> LogisticRegressionModel:
    """Fit a regularised logistic regression to the labelled examples."""
    # Add one all-zero example per class as a prior, so that fitting succeeds even on empty input.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {feature_count}) as features", "id = 1 as outcome"
    )
    labelled = (
        examples.where("outcome is not null").select("features", "outcome").union(prior)
    )
    training = labelled.select(
        array_to_vector("features").alias("features"), expr("double(outcome) as label")
    )
    return LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training)


def with_probability(
    examples: DataFrame, model: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Replace ``features`` with the predicted probability that the outcome is true."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    probability = F.round(vector_to_array("probability")[1], _DECIMALS)
    return scored.select(*examples.columns, probability.alias(output_col)).drop(
        "features"
    )


def evaluate_predictions(scored: DataFrame, probability_col: str) -> DataFrame:
    """Return one row with the count, ``accuracy`` and ``roc_area`` of the labelled examples.

    ROC AUC is approximated from a 10,000-bin histogram of the predicted probabilities.
    """
    # Each positive outranks all negatives in lower bins; ties within its own bin count as half.
    concordant_pairs = """
        aggregate(
            sort_array(collect_list(struct(step, trues, falses))),
            struct(0D as pairs, 0D as below),
            (so_far, this) -> struct(
                so_far.pairs + this.trues * (so_far.below + this.falses / 2) as pairs,
                so_far.below + this.falses as below
            )
        ).pairs
    """
    return (
        scored.where("outcome is not null")
        .groupBy(F.round(probability_col, 4).alias("step"))
        .agg(
            expr("count_if(outcome) as trues"),
            expr("count_if(not outcome) as falses"),
            expr(f"count_if(outcome = ({probability_col} >= 0.5)) as hits"),
        )
        .selectExpr(
            "nvl(sum(trues + falses), 0) as examples",
            "sum(hits) / sum(trues + falses) as accuracy",
            f"try_divide({concordant_pairs}, double(sum(trues)) * sum(falses)) as roc_area",
        )
    )
