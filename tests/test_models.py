"""Test the models for accuracy on held-out data and against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.models import forecast, measures, recommendations, scores, shipping_risk
from starloom.models.linear import LinearModel, fit_logistic
from starloom.plans.shared_sql import CURRENT_LINES
from starloom.schemas import READINGS
from starloom.sources.extracts import Extracts
from tests.comparison import connect, collect_sorted
from tests.conftest import scale_dir

QUERIES = [
    measures.diagnosis_classifier,
    measures.measure_clusters,
    measures.measure_principal_components,
    scores.score_class_cross_validation,
    scores.missing_score_impute,
    shipping_risk.late_shipment_risk,
    recommendations.product_recommendations,
    forecast.category_demand_forecast,
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_complete_readings(data_dir: str, num_features: int) -> pd.DataFrame:
    readings = (
        connect(data_dir)
        .sql("FROM cell_measures")
        .df()
        .set_index("row_index")[list(READINGS[:num_features])]
    )
    return readings[np.isfinite(readings).all(axis=1)].sort_index()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_diagnosis_beats_majority_class_baseline_on_held_out_patients(spark):
    scored = to_pandas(measures.diagnosis_classifier(spark, scale_dir("sf0.01")))
    assert scored.p_malignant.between(0, 1).all() and scored.row_index.is_unique
    labelled = scored.dropna(subset="label")
    held_out = labelled[labelled.held_out]
    majority_class = labelled[~labelled.held_out].label.mode()[0]
    assert (held_out.predicted != held_out.label).sum() <= (
        held_out.label != majority_class
    ).sum() / 4


def test_diagnosis_model_ignores_held_out_labels_and_round_trips(
    spark, rough_dir, warehouse
):
    samples_df = Extracts(spark, rough_dir).read("cell_measures")
    model = measures.train_diagnosis(samples_df)
    relabelled_df = samples_df.selectExpr(
        "* EXCEPT (diag)", "if(sample_id % 5 = 0, 'M', diag) AS diag"
    )
    assert measures.train_diagnosis(relabelled_df).weights == pytest.approx(
        model.weights, abs=1e-6
    )

    table = warehouse.table(measures.DIAGNOSIS_MODEL)
    model.save(table)
    assert LinearModel.load(table) == model
    assert (
        to_pandas(measures.diagnose(samples_df, model)).p_malignant.between(0, 1).all()
    )


def test_single_class_model_predicts_smoothed_prior(spark):
    df, features = spark.range(8), {"id": F.col("id")}
    model = fit_logistic(df, features, F.col("id") >= 0)
    assert df.select(model.probability(features)).first()[0] == pytest.approx(0.9)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_within_cluster_variance_is_low(spark, scale):
    readings = load_complete_readings(scale_dir(scale), 10)
    points = (readings - readings.mean()) / readings.std(ddof=0)
    cluster = (
        to_pandas(measures.measure_clusters(spark, scale_dir(scale)))
        .set_index("row_index")
        .cluster.sort_index()
    )
    assert cluster.index.equals(points.index) and set(cluster) == {0, 1, 2, 3}
    distances = (
        (points.to_numpy()[:, None] - points.groupby(cluster).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), cluster].sum()
        <= 0.65 * (points**2).to_numpy().sum()
    )


def test_principal_components_match_svd(spark, rough_dir):
    readings = load_complete_readings(rough_dir, 30)
    points = (
        ((readings - readings.mean()) / readings.std())
        .loc[:, readings.nunique() > 1]
        .to_numpy()
    )
    components = np.linalg.svd(points, full_matrices=False).Vh[:3]
    actual = (
        to_pandas(measures.measure_principal_components(spark, rough_dir))
        .set_index("row_index")
        .sort_index()
    )
    assert actual.index.equals(readings.index)
    expected = points @ (components.T * np.sign(components[:, 0]))
    np.testing.assert_allclose(actual[["pc1", "pc2", "pc3"]], expected, atol=1e-8)


def test_cross_validation_beats_majority_class_baseline(spark):
    scored = to_pandas(scores.score_class_cross_validation(spark, scale_dir("sf0.01")))
    assert scored.p_malignant.between(0, 1).all() and set(scored.fold) == set(range(5))
    assert (scored.predicted != scored.label).sum() <= (
        scored.label != scored.label.mode()[0]
    ).sum() / 4


def test_cross_validation_has_no_label_leakage(spark, rough_dir):
    samples_df = Extracts(spark, rough_dir).read("cell_scores")
    flipped_df = samples_df.selectExpr(
        "* EXCEPT (s10)", "if(sample_id % 5 = 3, 6 - s10, s10) AS s10"
    )

    def score_fold_3(df):
        return collect_sorted(
            scores.cross_validate_classifier(df)
            .where("fold = 3")
            .select("row_index", "p_malignant")
        )

    assert score_fold_3(samples_df) == score_fold_3(flipped_df) != []


def test_imputation_halves_median_baseline_error(spark):
    filled = to_pandas(scores.missing_score_impute(spark, scale_dir("sf0.01")))
    observed = filled[~filled.imputed]
    held_out = observed[observed.held_out]
    median = observed[~observed.held_out].observed.median()
    assert (held_out.estimate - held_out.observed).abs().mean() <= (
        median - held_out.observed
    ).abs().mean() / 2


def test_imputation_fills_exactly_the_missing_grades(spark, rough_dir):
    filled = to_pandas(scores.missing_score_impute(spark, rough_dir))
    assert filled.estimate.between(1, 10).all()
    assert filled.imputed.equals(filled.observed.isna()) and filled.imputed.any()
    assert (filled.cell_size == filled.observed.fillna(filled.estimate)).all()


def test_late_orders_have_higher_risk_scores(spark):
    scored = to_pandas(shipping_risk.late_shipment_risk(spark, scale_dir("sf0.1")))
    assert scored.risk.between(0, 1).all() and scored.sales_order_id.is_unique
    shipped = scored.dropna(subset="shipped_late")
    is_late = shipped.shipped_late.astype(bool)
    concordant_pairs = (
        shipped.risk.rank()[is_late].sum() - is_late.sum() * (is_late.sum() + 1) / 2
    )
    assert concordant_pairs / (is_late.sum() * (~is_late).sum()) >= 0.7


def test_every_order_has_a_risk_score(spark, rough_dir):
    orders_df = shipping_risk.placed_orders(
        Extracts(spark, rough_dir).read("order_lines")
    )
    scored = to_pandas(
        shipping_risk.score_risk(
            orders_df, shipping_risk.train_risk_model(orders_df, datetime(2024, 1, 1))
        )
    )
    assert len(scored) == orders_df.count() and scored.risk.between(0, 1).all()


def load_purchases_by_customer(
    data_dir: str, comparison_op: str
) -> dict[int, set[int]]:
    purchases = connect(data_dir).sql(
        f"""
        SELECT customer_id, list(product_id) FROM order_lines SEMI JOIN products USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date {comparison_op} '2024-07-01' GROUP BY ALL"""
    )
    return defaultdict(
        set, {customer: set(products) for customer, products in purchases.fetchall()}
    )


def test_recommendations_beat_popularity_baseline_on_future_orders(spark):
    history = load_purchases_by_customer(scale_dir("sf0.1"), "<")
    held_out = load_purchases_by_customer(scale_dir("sf0.1"), ">=")
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            held_out[customer].intersection(
                [p for p in popular[: len(purchased) + 10] if p not in purchased][:10]
            )
        )
        for customer, purchased in history.items()
    )
    recommended = recommendations.product_recommendations(
        spark, scale_dir("sf0.1")
    ).collect()
    assert (
        sum(row.product_id in held_out[row.customer_id] for row in recommended)
        >= 1.25 * baseline_hits
    )


def test_recommendations_match_brute_force_scoring(spark, rough_dir, tiny_tasks):
    history = load_purchases_by_customer(rough_dir, "<")
    category_by_product = dict(
        connect(rough_dir).sql("SELECT product_id, category FROM products").fetchall()
    )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_counts = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )
    expected = []
    for customer, purchased in history.items():
        category_affinity = Counter(
            category_by_product[product] for product in purchased
        )
        score = {
            product: category_affinity[category]
            * (buyer_counts[product] / max(category_counts[category], 1))
            + recommendations.POPULARITY_WEIGHT
            * (buyer_counts[product] / buyer_counts.total())
            for product, category in category_by_product.items()
            if product not in purchased
        }
        top_products = sorted(score, key=lambda product: (-score[product], product))[
            :10
        ]
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]
    assert collect_sorted(
        recommendations.product_recommendations(spark, rough_dir)
    ) == sorted(expected)


def test_forecast_beats_last_years_daily_mean(spark):
    predicted = to_pandas(forecast.category_demand_forecast(spark, scale_dir("sf0.1")))
    assert (predicted.groupby("category").forecast_date.nunique() == 28).all()
    assert predicted.forecast_lines.between(0, np.inf, inclusive="left").all()
    counts = connect(scale_dir("sf0.1")).sql(f"""
        SELECT coalesce(category, 'unknown') AS category,
               count(*) FILTER (order_date::DATE BETWEEN DATE '2024-12-04' - 364 AND '2024-12-03') / 364 AS mean,
               count(*) FILTER (order_date::DATE BETWEEN '2024-12-04' AND '2024-12-31') AS actual
        FROM {CURRENT_LINES} LEFT JOIN products USING (product_id) GROUP BY ALL""")
    counts = counts.df().set_index("category").sort_index()
    assert (predicted.groupby("category").actual_lines.sum() == counts.actual).all()
    baseline_error = (
        (predicted.category.map(counts["mean"]) - predicted.actual_lines).abs().sum()
    )
    assert (
        predicted.forecast_lines - predicted.actual_lines
    ).abs().sum() < 0.9 * baseline_error


def test_forecast_has_no_future_data_leakage(spark, rough_dir):
    extracts = Extracts(spark, rough_dir)
    lines_df = (
        extracts.read("order_lines")
        .dropna()
        .dropDuplicates(["sales_order_detail_id"])
        .cache()
    )

    def run_forecast(df):
        return collect_sorted(
            forecast.forecast_demand(
                df, extracts.read("products"), date(2024, 3, 1)
            ).drop("actual_lines")
        )

    assert run_forecast(lines_df) == run_forecast(
        lines_df.where("order_date < TIMESTAMP_NTZ '2024-03-01'")
    )
    lines_df.unpersist()


def demand(spark, *periods: tuple[str, int, int]) -> dict[str, float]:
    """Return total forecast demand per category, given ten order lines per day in each period.

    Each period is (category, first day, last day), counted in days before the forecast start.
    """
    days = [
        (category, day)
        for category, first, last in periods
        for day in range(last, first + 1)
    ] * 10
    lines_df = spark.createDataFrame(
        pd.DataFrame(days, columns=["product_id", "day"]).reset_index()
    ).selectExpr(
        *(
            "index AS sales_order_detail_id",
            "product_id",
            "DATE '2024-01-01' - int(day) AS order_date",
        ),
        *(
            f"0 AS {name}"
            for name in ("revision_number", "modified_date", "source_file", "record_no")
        ),
    )
    products_df = lines_df.selectExpr("product_id", "product_id AS category").distinct()
    forecast_df = forecast.forecast_demand(lines_df, products_df, date(2024, 1, 1))
    return dict(forecast_df.groupBy("category").sum("forecast_lines").collect())


def test_forecast_handles_short_history_and_uses_old_history(spark):
    assert demand(spark, ("new", 9, 1)) == {"new": pytest.approx(280)}
    totals = demand(spark, ("new", 400, 1), ("old", 2200, 1830))
    assert 5 < totals["old"] < 50 and sum(totals.values()) == pytest.approx(280)


def test_risk_model_distinguishes_rarest_of_many_shipping_methods(spark):
    orders_df = spark.range(2460).selectExpr(
        *(
            "id AS sales_order_id",
            "string(id div 100) AS ship_method",
            "id >= 2400 OR id % 10 = 0 AS shipped_late",
        ),
        *(
            f"TIMESTAMP_NTZ '2023-01-01' AS {name}_date"
            for name in ("order", "due", "ship")
        ),
        *("true AS online_order_flag", "1 AS line_count", "1D AS total_due"),
    )
    scored_df = shipping_risk.score_risk(
        orders_df, shipping_risk.train_risk_model(orders_df, datetime(2024, 1, 1))
    )
    risks = dict(scored_df.select("sales_order_id", "risk").collect())
    assert risks[2450] > 0.7 and risks[2350] < 0.15


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
def test_ranking_parallelism_scales_with_history_size(
    spark, settings, monkeypatch, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 1000)
    products_df = spark.range(30).selectExpr(
        "id AS product_id", "string(id % 3) AS category"
    )
    lines_df = spark.range(900).selectExpr(
        "id DIV 3 AS customer_id", "id % 30 AS product_id"
    )
    recommendations_df = recommendations.recommend(lines_df, products_df).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = Counter(row.task for row in recommendations_df.collect())
    assert rows_per_task.total() == 3000 and max(rows_per_task.values()) < 350
