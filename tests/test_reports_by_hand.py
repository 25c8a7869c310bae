"""Check each report against hand-computed results for four synthetic orders."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starloom.functions.sql import to_ddl
from starloom.plans import (
    customer_reports,
    gold,
    order_history,
    sales_reports,
    shipping_reports,
)
from starloom.plans.dimensions import Dimensions, with_address_key
from starloom.schemas import EXTRACTS, SHIPPED
from tests.comparison import create_df, collect_sorted

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# Fields: order ID, revision, customer ID, bill-to ID, ship-to ID, order day, ship day, line totals by product ID.
# Days are day-of-year numbers in 2024; days 1 and 36 are Mondays. An order is due two days after it is placed.
ORDERS = [
    (1, 0, 1, 1, 1, 1, None, {1: 10, 2: 20}),
    (1, 1, 1, 1, 1, 1, 5, {1: 10, 2: 20}),
    (2, 0, 2, 1, 2, 1, 2, {1: 5, 2: 1}),
    (3, 0, 1, 1, 1, 36, 37, {1: 40}),
    (4, 0, 3, 3, 3, 57, None, {2: 8}),
]


def day(number: int) -> datetime:
    return datetime(2023, 12, 31) + timedelta(number)


def create_extract_df(spark, name: str, rows: list[dict]):
    return create_df(
        spark,
        [tuple(map(row.get, EXTRACTS[name])) for row in rows],
        to_ddl(EXTRACTS[name]),
    )


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        {
            **{
                "sales_order_id": order,
                "revision_number": revision,
                "sales_order_detail_id": 10 * order + product,
            },
            **{
                "customer_id": customer,
                "bill_to_address_id": bill_to,
                "ship_to_address_id": ship_to,
            },
            **{
                "order_date": day(order_day),
                "due_date": day(order_day + 2),
                "ship_date": ship_day and day(ship_day),
            },
            **{
                "status": SHIPPED if ship_day else 1,
                "modified_date": day(ship_day or order_day),
                "ship_method": " post",
            },
            **{
                "product_id": product,
                "order_qty": 2,
                "line_total": Decimal(line_total),
            },
            **{"freight": 1.0, "total_due": sum(line_totals.values()) + 1.0},
        }
        for order, revision, customer, bill_to, ship_to, order_day, ship_day, line_totals in ORDERS
        for product, line_total in line_totals.items()
    ]
    return create_extract_df(spark, "order_lines", rows)


@pytest.fixture(scope="module")
def dimensions(spark) -> Dimensions:
    states = {"1": " north", "02": "South", "3": "South"}
    address_rows = [
        {"address_id": key, "state_province": state} for key, state in states.items()
    ]
    calendar_rows = [
        {
            "calendar_date": dt.date(),
            "month_name": f"{dt:%B}",
            "week_day_name": f"{dt:%A}",
            "calendar_year": 2024,
        }
        for dt in map(day, range(1, 61))
    ]
    return Dimensions(
        create_extract_df(
            spark, "customer_docs", [{"customer_id": key} for key in (1, 2, 3)]
        ),
        with_address_key(create_extract_df(spark, "addresses", address_rows)),
        create_extract_df(
            spark,
            "products",
            [{"product_id": 1, "category": "Bikes"}, {"product_id": 2}],
        ),
        create_extract_df(spark, "calendar_days", calendar_rows),
    )


def test_product_count(lines, dimensions):
    counts_df = gold.count_products_from_lines(lines, dimensions).drop(
        "first_name", "last_name"
    )
    assert collect_sorted(counts_df) == [
        (1, "February", 1),
        (1, "January", 2),
        (2, "January", 2),
    ]


def test_sales_rollup(lines, dimensions):
    assert collect_sorted(
        sales_reports.sales_rollup(lines, dimensions.products).where(
            "detail_level != 2"
        )
    ) == [
        (0, None, None, None, 5, 3, 10, 76),
        (1, "Bikes", None, None, 3, 3, 6, 55),
        (1, "unknown", None, None, 2, 2, 4, 21),
        (3, "Bikes", 2024, 1, 2, 2, 4, 15),
        (3, "Bikes", 2024, 2, 1, 1, 2, 40),
        (3, "unknown", 2024, 1, 2, 2, 4, 21),
    ]


def test_top_products_by_state(lines, dimensions):
    top_df = sales_reports.top_products_by_state(
        lines, dimensions.addresses, dimensions.products, top=1
    )
    assert collect_sorted(top_df.drop("product_number")) == [
        ("NORTH", 2024, 1, 1, 50),
        ("SOUTH", 2024, 1, 1, 5),
    ]


def test_daily_sales_trend(lines, dimensions):
    trend_df = sales_reports.daily_sales_trend(
        lines, dimensions.products, dimensions.calendar
    )
    bike_sales = [
        row[2:] for row in collect_sorted(trend_df.where("category = 'Bikes'"))
    ]
    assert bike_sales == [
        (15, 15, 15),
        *[(0, 15, 15)] * 27,
        *[(0, 0, 15)] * 7,
        (40, 40, 55),
        *[(0, 40, 55)] * 24,
    ]


def test_product_pairs(lines):
    assert collect_sorted(sales_reports.product_pairs(lines, min_orders=2)) == [
        (1, 2, 2, pytest.approx(2 * 4 / (3 * 3)))
    ]


def test_bill_to_ship_flows(lines, dimensions):
    flows_df = shipping_reports.bill_to_ship_flows(lines, dimensions.addresses)
    assert collect_sorted(flows_df) == [
        ("NORTH", "NORTH", 2, 0, 72, 2),
        ("NORTH", "SOUTH", 1, 1, 7, 1),
    ]


def test_shipping_timeliness(lines, dimensions):
    timeliness_df = shipping_reports.shipping_timeliness(lines, dimensions.calendar)
    assert collect_sorted(timeliness_df) == [("POST", 2024, "Monday", 3, 1, 2, 4)]


def test_open_order_backlog(lines, dimensions):
    backlog = [
        row[1:]
        for row in collect_sorted(
            shipping_reports.open_order_backlog(lines, dimensions.calendar)
        )
    ]
    expected_by_day = {
        1: (2, 0),
        **dict.fromkeys([2, 3, 36, 57, 58, 59], (1, 0)),
        4: (1, 1),
        60: (1, 1),
    }
    assert backlog == [
        expected_by_day.get(day_of_year, (0, 0)) for day_of_year in range(1, 61)
    ]


def test_customer_value(lines):
    assert collect_sorted(customer_reports.customer_value(lines)) == [
        (1, 2, JANUARY, date(2024, 2, 5), 70, 3),
        (2, 1, JANUARY, JANUARY, 6, 1),
    ]


def test_customer_cohorts(lines):
    cohorts_df = customer_reports.customer_cohorts(lines)
    assert collect_sorted(cohorts_df) == [
        (JANUARY, 0, 2, 2, 1),
        (JANUARY, 1, 1, 1, 0.5),
        (FEBRUARY, 0, 1, 1, 1),
    ]


def test_customer_groups(lines):
    assert collect_sorted(customer_reports.customer_groups(lines)) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
    ]


def test_order_milestones(lines):
    milestones_df = order_history.order_milestones(lines).select(
        "sales_order_id", "opened_at", "shipped_at", "hours_open"
    )
    assert collect_sorted(milestones_df) == [
        (1, day(1), day(5), 96),
        (2, None, day(2), None),
        (3, None, day(37), None),
        (4, day(57), None, None),
    ]


def test_revision_changes(lines):
    expected = [
        (line, 1, *change)
        for line in (11, 12)
        for change in (("ship_date", "filled"), ("status", "altered"))
    ]
    assert collect_sorted(order_history.revision_changes(lines)) == expected
