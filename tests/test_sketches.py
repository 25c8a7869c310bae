"""Check that sketch estimates match exact results within their documented error bounds."""

import pytest

from starloom.plans import sketches
from starloom.plans.shared_sql import CURRENT_ORDERS
from tests.comparison import connect, collect_sorted
from tests.conftest import scale_dir


@pytest.fixture(params=["sf0.1", "rough"])
def data_dir(request, rough_dir) -> str:
    return rough_dir if request.param == "rough" else scale_dir(request.param)


def test_distinct_customers_are_within_five_percent(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT category, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT customer_id, coalesce(category, 'unknown') AS category,
                     unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
              FROM order_lines LEFT JOIN products USING (product_id)
              WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
        GROUP BY ALL ORDER BY ALL""")
    estimates = collect_sorted(sketches.approx_distinct_customers(spark, data_dir))
    for actual, expected in zip(estimates, exact.fetchall(), strict=True):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    exact = connect(data_dir).sql(
        f"""
        SELECT (year(order_date), online_order_flag), list(total_due)
        FROM {CURRENT_ORDERS} WHERE order_date IS NOT NULL AND isfinite(total_due) GROUP BY ALL"""
    )
    values_by_group = dict(exact.fetchall())
    quantiles = sketches.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 3 * len(values_by_group)
    for row in quantiles:
        values = values_by_group[row.order_year, row.online_order_flag]
        assert row.order_count == len(values) and row.total_due in values
        assert sum(value < row.total_due for value in values) <= (
            row.percent + 0.5
        ) / 100 * len(values)
        assert sum(value <= row.total_due for value in values) >= (
            row.percent - 0.5
        ) / 100 * len(values)


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT name, value, count(*), (SELECT count(*) FROM order_lines) AS total
        FROM (UNPIVOT (SELECT customer_id, product_id, ship_to_address_id, bill_to_address_id FROM order_lines) ON *)
        GROUP BY 1, 2 HAVING 100 * count(*) >= total ORDER BY ALL""")
    assert collect_sorted(sketches.approx_hot_keys(spark, data_dir)) == exact.fetchall()
