"""DuckDB SQL for the silver table."""

from starloom.plans.shared_sql import KEYED_ADDRESSES
from starloom.plans.silver import SILVER_COLUMNS
from starloom.schemas import ADDRESS_TEXTS

# Exclude receipt_time because it differs between runs.
STABLE_SILVER_COLUMNS = ", ".join(
    column for column in SILVER_COLUMNS if column != "receipt_time"
)


def silver_sql(
    lines: str = "order_lines",
    customers: str = "customer_docs",
    addresses: str = KEYED_ADDRESSES,
) -> str:
    """Build a query for all columns of ``lines``, joined with the attributes of the seven dimension roles."""
    date_columns = (
        f"{role}_on.month_name AS {role}_month, {role}_on.week_day_name AS {role}_day_name, "
        f"{role}_on.day_of_month AS {role}_day, {role}_on.calendar_year AS {role}_year"
        for role in ("order", "due", "ship")
    )
    address_columns = (
        f"{role}.{column} AS {role}_{column}"
        for role in ("ship_to", "bill_to")
        for column in ADDRESS_TEXTS
    )
    return f"""
        SELECT line.*, customer.first_name, customer.last_name, product.product_number,
               {", ".join([*date_columns, *address_columns])}
        FROM {lines} line
        JOIN {customers} customer ON line.customer_id = customer.customer_id
        JOIN products product ON line.product_id = product.product_id
        JOIN {addresses} ship_to ON line.ship_to_address_id = ship_to.address_key
        JOIN {addresses} bill_to ON line.bill_to_address_id = bill_to.address_key
        JOIN calendar_days order_on ON line.order_date::DATE = order_on.calendar_date
        JOIN calendar_days due_on ON line.due_date::DATE = due_on.calendar_date
        JOIN calendar_days ship_on ON line.ship_date::DATE = ship_on.calendar_date"""


SILVER_SQL = silver_sql()
