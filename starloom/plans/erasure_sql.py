"""DuckDB SQL equivalent of the silver table after erasing deleted customers."""

from starloom.plans.erasure import REPORTED_COLUMNS
from starloom.plans.shared_sql import DOCUMENTS, json_value
from starloom.plans.silver_sql import SILVER_SQL
from starloom.schemas import CUSTOMER_FIELDS

_KEPT = REPORTED_COLUMNS[:4]
_BLANKED = REPORTED_COLUMNS[4:-3]
_AMOUNTS = REPORTED_COLUMNS[-3:]

ERASED_SILVER = f"""
WITH exported AS (SELECT DISTINCT {json_value(CUSTOMER_FIELDS[0])} AS id FROM {DOCUMENTS} WHERE folder = 'customers')
SELECT {", ".join([*_KEPT, *(f"if(id IS NULL, NULL, {name}) AS {name}" for name in _BLANKED), *_AMOUNTS])}
FROM ({SILVER_SQL}) LEFT JOIN exported ON customer_id = id
"""
