"""DuckDB SQL equivalents of the dimension loads."""

from starloom.plans.shared_sql import (
    ADDRESS_KEY,
    CSV_RECORDS,
    DOCUMENTS,
    KEYED_ADDRESSES,
    json_value,
)
from starloom.schemas import ADDRESS_TEXTS, CUSTOMER_FIELDS, EXTRACTS

CUSTOMER_DIMENSION = f"""
SELECT {", ".join(f"{json_value(field)} AS {field.column}" for field in CUSTOMER_FIELDS[:5])},
       CASE WHEN json_type(item, '$.Phones') = 'ARRAY' THEN item ->> '$.Phones[*]' END AS phones,
       item ->> '$.Address.City' AS city,
       item ->> '$.Address.StateProvince' AS state_province,
       item ->> '$.Address.PostalCode' AS postal_code,
       {json_value(CUSTOMER_FIELDS[-1])} AS modified_date
FROM {DOCUMENTS}
WHERE folder = 'customers'
"""

ADDRESS_DIMENSION = f"""
SELECT {ADDRESS_KEY} AS address_key, *
FROM (SELECT {", ".join(f"nullif(fields[{index}], '') AS {name}" for index, name in enumerate(EXTRACTS["addresses"], 1))}
      FROM {CSV_RECORDS}
      WHERE folder = 'addresses' AND record_no > 1 AND len(fields) = 6)
"""

PRODUCT_DIMENSION = "SELECT * FROM products"

DATE_DIMENSION = "SELECT * FROM calendar_days"

ADDED_DAYS = """
WITH years AS (SELECT DISTINCT year(unnest([order_date, due_date, ship_date])) AS needed FROM order_lines),
days AS (
    SELECT unnest(generate_series(make_date(needed, 1, 1), make_date(needed, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years)
SELECT d AS calendar_date, monthname(d) AS month_name, dayname(d) AS week_day_name,
       day(d)::INT AS day_of_month, year(d)::INT AS calendar_year
FROM days
WHERE d NOT IN (SELECT calendar_date FROM calendar_days)
"""

CANONICAL_ADDRESS_KEYS = rf"""
WITH places AS (
    SELECT DISTINCT address_key,
           [trim(regexp_replace(lower(coalesce(part, '')), '[ \t\r\n]+', ' ', 'g'), ' ')
            FOR part IN [{", ".join(ADDRESS_TEXTS)}]] AS place
    FROM {KEYED_ADDRESSES}
    WHERE address_key IS NOT NULL)
SELECT own.address_key, min(coalesce(other.address_key, own.address_key)) AS canonical_key
FROM places own LEFT JOIN places other ON own.place = other.place AND other.place[1] != ''
GROUP BY ALL
"""

INFERRED_CUSTOMERS = """
SELECT customer_id, min(account_number) AS account_number, min(arrived_at) AS first_seen, count(*) AS record_count
FROM order_lines ANTI JOIN customer_docs USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
"""
