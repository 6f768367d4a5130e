"""Evaluate the machine learning jobs against labels not seen during training."""

from datetime import UTC, date, datetime
from itertools import product
from math import dist
from random import Random
from statistics import mean

import pytest

from tests.support.brute_force import group_rows
from tests.support.compare import run_reference_sql, collect_rows, collect_sorted_tuples
from tests.support.tables import read_rows, write_tables
from tieout.plans import learning
from tieout.sinks.stored_table import StoredTable
from tieout.sources.tables import PURCHASE_TABLES

CUTOFF = datetime(2023, 3, 1, tzinfo=UTC)
SUPPLIER_MONTH_KEYS = ("business_id", "tax_period", "gstin")
SHARE_COLUMNS = ("absent_share", "unbooked_share", "differing_share")


def roc_area(labeled_scores: list[tuple[float, bool]]) -> float:
    positives = [score for score, label in labeled_scores if label]
    negatives = [score for score, label in labeled_scores if not label]
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    )


def test_matcher_on_held_out_reviews(spark, medium_dir, tmp_path, out_dir):
    reviews = read_rows(medium_dir, "match_reviews")
    held_out = [row for row in reviews if row["reviewed_at"] >= CUTOFF]
    labels = {row["review_id"]: row["same_invoice"] for row in held_out}
    scored_df = learning.learned_invoice_matcher(spark, medium_dir, out_dir)
    scores = dict(collect_sorted_tuples(scored_df, "review_id", "score"))
    assert scores.keys() == labels.keys()

    labeled_scores = [
        (scores[review], label) for review, label in labels.items() if label is not None
    ]
    accuracy = mean((score >= 0.5) == label for score, label in labeled_scores)
    assert roc_area(labeled_scores) >= 0.94 and accuracy >= 0.9
    assert collect_sorted_tuples(
        StoredTable(spark, f"{out_dir}/matcher_quality").read()
    ) == [
        pytest.approx(
            (len(labeled_scores), accuracy, roc_area(labeled_scores)), abs=1e-3
        )
    ]

    rescored_df = learning.score_invoice_pairs(
        scored_df.drop("score"), medium_dir, out_dir
    )
    assert dict(collect_sorted_tuples(rescored_df, "review_id", "score")) == scores

    for review in held_out:
        review["same_invoice"] = not review["same_invoice"]
    tables = {name: read_rows(medium_dir, name) for name in PURCHASE_TABLES}
    flipped_dir = write_tables(tmp_path, match_reviews=reviews, **tables)
    flipped_df = learning.learned_invoice_matcher(spark, flipped_dir)
    assert dict(
        collect_sorted_tuples(flipped_df, "review_id", "score")
    ) == pytest.approx(scores, abs=1e-5)


def test_forecast_on_held_out_latest_month(spark, medium_dir, tmp_path, out_dir):
    def predict_risks(data_dir: str, *output_args: str) -> dict:
        forecast_df = learning.supplier_failure_forecast(spark, data_dir, *output_args)
        return {row[:3]: row[3] for row in collect_sorted_tuples(forecast_df)}

    booked_rows = [
        row
        for row in run_reference_sql("supplier_months", medium_dir)
        if row["local_rows"]
    ]
    target_period = max(row["tax_period"] for row in booked_rows)
    actuals = group_rows(
        (row for row in booked_rows if row["tax_period"] == target_period),
        *SUPPLIER_MONTH_KEYS,
    )
    forecast = predict_risks(medium_dir, out_dir)
    assert forecast.keys() == actuals.keys()
    auc = roc_area([(risk, actuals[key][0]["fails"]) for key, risk in forecast.items()])
    assert auc >= 0.7
    [metrics] = collect_rows(StoredTable(spark, f"{out_dir}/forecast_quality").read())
    assert metrics["roc_area"] == pytest.approx(auc, abs=1e-3)

    tables = {name: read_rows(medium_dir, name) for name in PURCHASE_TABLES}
    for name in PURCHASE_TABLES[1:]:
        tables[name] = [
            row for row in tables[name] if row["tax_period"] < target_period
        ]
    assert predict_risks(write_tables(tmp_path, **tables)) == pytest.approx(
        forecast, abs=1e-5
    )


def test_models_score_edge_case_rows(spark, awkward_dir):
    scores = collect_sorted_tuples(
        learning.learned_invoice_matcher(spark, awkward_dir), "score"
    )
    reviews = read_rows(awkward_dir, "match_reviews")
    assert len(scores) == sum(row["reviewed_at"] >= CUTOFF for row in reviews)
    risks = collect_sorted_tuples(
        learning.supplier_failure_forecast(spark, awkward_dir), "risk"
    )
    assert risks and all(0 <= probability <= 1 for (probability,) in scores + risks)


def test_segments_are_compact_and_assign_suppliers_to_nearest_centroid(
    spark, medium_dir, out_dir
):
    by_supplier = group_rows(run_reference_sql("supplier_months", medium_dir), "gstin")
    expected = {
        gstin: (
            mean(row["gov_rows"] == 0 for row in months),
            mean(row["local_rows"] == 0 for row in months),
            mean(
                row["fails"] and min(row["local_rows"], row["gov_rows"]) > 0
                for row in months
            ),
        )
        for (gstin,), months in by_supplier.items()
        if len(months) >= 3
    }
    suppliers = collect_rows(
        learning.supplier_behaviour_segments(spark, medium_dir, out_dir)
    )
    assert {
        row["gstin"]: tuple(row[share] for share in SHARE_COLUMNS) for row in suppliers
    } == expected

    segments = collect_sorted_tuples(StoredTable(spark, f"{out_dir}/segments").read())
    assert [segment for segment, *_ in segments] == [0, 1, 2, 3]
    assert sum(size for _, size, *_ in segments) == len(suppliers)
    centroids = [row[2:] for row in segments]
    global_mean = [mean(c) for c in zip(*expected.values())]
    distances = [
        [dist(expected[row["gstin"]], centroid) for centroid in centroids]
        for row in suppliers
    ]
    assigned_distances = [
        by_segment[row["segment"]] for row, by_segment in zip(suppliers, distances)
    ]
    assert assigned_distances == pytest.approx(list(map(min, distances)))
    assert sum(d**2 for d in assigned_distances) <= 0.4 * sum(
        dist(p, global_mean) ** 2 for p in expected.values()
    )


def test_injected_anomalies_rank_first(spark, tmp_path, hot_groups):
    rng = Random(1)

    def make_purchase(gstin: str, typical_value: int, **overrides) -> dict:
        day = rng.randint(5, 25)
        return {
            "gstin": gstin,
            "taxable_value": round(typical_value * rng.uniform(0.7, 1.4)),
            "tax_rate": 18,
            "invoice_date": str(date(2022, 4, day)),
            "ref_date": f"{day - rng.randint(0, 3)}/4/2022",
        } | overrides

    anomalies = [
        make_purchase("small", 90_000),
        make_purchase("small", 1_000, tax_rate=28),
        make_purchase("large", 90_000, ref_date="2/11/2021"),
    ]
    normal_rows = [
        make_purchase(*supplier)
        for supplier in [("small", 1_000), ("large", 90_000)] * 60
    ]
    edge_cases = [make_purchase("new", 5_000_000), {"gstin": "small"}]
    data_dir = write_tables(
        tmp_path, purchase_register=anomalies + normal_rows + edge_cases
    )
    scored_df = learning.unusual_purchase_scores(spark, data_dir)
    ranked = collect_sorted_tuples(scored_df, "position", "line_id", "reason", "score")
    assert [row[0] for row in ranked] == list(range(1, 126))
    assert {row[1:3] for row in ranked[:3]} == {
        (1, "amount"),
        (2, "rate"),
        (3, "timing"),
    }
    assert [row[1:] for row in ranked[-2:]] == [(124, None, 0), (125, None, 0)]
