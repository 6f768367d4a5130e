"""ML jobs trained on past reconciliations and manual review labels."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tieout.models import failure_forecast, invoice_matcher, logistic, segments
from tieout.models.unusual_purchases import score_purchases
from tieout.plans.inputs import read_purchases
from tieout.purchases.check import compute_supplier_gaps
from tieout.rules import PurchaseRules
from tieout.scratch import materialize
from tieout.sinks.output import JobOutput
from tieout.sources.tables import read_table, read_tables
from tieout.suppliers.conduct import compute_failure_rates

__all__ = [
    "learned_invoice_matcher",
    "supplier_behaviour_segments",
    "supplier_failure_forecast",
    "unusual_purchase_scores",
]


def learned_invoice_matcher(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2023, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Train an invoice matcher on pairs reviewed before ``cutoff`` and score the later pairs.

    Writes the scores to ``scored_pairs`` and saves the model for :func:`score_invoice_pairs`.
    Evaluation metrics on the later, held-out reviews are written to ``matcher_quality``.
    """
    output = JobOutput(spark, out_dir)
    reviews = read_table(spark, data_dir, "match_reviews")
    reviews = reviews.withColumnRenamed("same_invoice", "outcome")
    line_dfs = read_tables(spark, data_dir, "purchase_register", "portal_invoices")
    examples = materialize(invoice_matcher.with_pair_features(reviews, *line_dfs))
    is_train = col("reviewed_at") < cutoff
    model = logistic.fit(examples.where(is_train), len(invoice_matcher.FEATURES))
    model_path = output.new_edition("invoice_matcher")
    model.save(model_path)

    predictions = logistic.with_probability(examples.where(~is_train), model, "score")
    scored = output.table("scored_pairs").overwrite(predictions)
    output.table("matcher_quality").overwrite(
        logistic.evaluate_predictions(scored, "score"), model=model_path
    )
    id_columns = ("review_id", "register_line_id", "portal_line_id")
    return scored.select(*id_columns, "score", expr("score >= 0.5 as predicted"))


def supplier_failure_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """Predict the ``risk`` that each supplier booked in the latest month fails the totals check.

    Writes the predictions to ``failure_forecast``. ``forecast_quality`` evaluates them against the
    portal data available so far for that month.
    """
    register = read_table(spark, data_dir, "purchase_register")
    gaps = materialize(
        compute_supplier_gaps(read_purchases(spark, data_dir, rules), rules)
    )
    examples = materialize(
        failure_forecast.build_forecast_examples(gaps, register, rules)
    )
    target_period = lit(register.agg(F.max("tax_period")).first()[0])
    train_df = examples.where(col("tax_period") < target_period)
    model = logistic.fit(train_df, len(failure_forecast.FEATURES))
    predictions = logistic.with_probability(
        examples.where(col("tax_period") == target_period), model, "risk"
    )

    output = JobOutput(spark, out_dir)
    scored = output.table("failure_forecast", ["tax_period"]).replace(predictions)
    output.table("forecast_quality").overwrite(
        logistic.evaluate_predictions(scored, "risk")
    )
    return scored.drop("outcome")


def supplier_behaviour_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """Cluster suppliers into four segments by their reconciliation failure rates.

    Writes the assignments to ``supplier_segments`` and each centroid and size to ``segments``.
    """
    failure_rates = materialize(
        compute_failure_rates(read_purchases(spark, data_dir, rules), rules)
    )
    output = JobOutput(spark, out_dir)
    segmented = output.table("supplier_segments").overwrite(
        segments.assign_segments(failure_rates)
    )
    output.table("segments").overwrite(segments.describe_segments(segmented))
    return segmented


def unusual_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each business's bookings by an anomaly score based on amount, rate and timing."""
    return score_purchases(read_table(spark, data_dir, "purchase_register"))


def score_invoice_pairs(pairs: DataFrame, data_dir: str, out_dir: str) -> DataFrame:
    """Add a ``score`` to pairs of line ids, using the latest matcher saved in ``out_dir``."""
    spark = pairs.sparkSession
    model_path = (
        JobOutput(spark, out_dir).table("matcher_quality").progress().get("model")
    )
    if model_path is None:
        raise FileNotFoundError(f"no invoice matcher has been saved in {out_dir}")
    line_dfs = read_tables(spark, data_dir, "purchase_register", "portal_invoices")
    examples = invoice_matcher.with_pair_features(pairs, *line_dfs)
    return logistic.with_probability(
        examples, LogisticRegressionModel.load(model_path), "score"
    )
