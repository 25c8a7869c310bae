"""DuckDB SQL for the fields that upstream producers added to their order records."""

from starloom.plans.shared_sql import ORDER_RECORDS, json_value
from starloom.schemas import Field

_FIELDS = (
    Field("SalesOrderDetailID", "sales_order_detail_id", "bigint"),
    Field("CurrencyCode", "currency_code", "string"),
    Field("GiftWrap", "gift_wrap", "string"),
    Field("Comment", "comment", "string"),
    Field("Promotion.Code", "promotion_code", "string"),
    Field("Promotion.Percent", "promotion_percent", "double"),
)

ADDED_VALUES = f"""
SELECT file_path AS source_file, {", ".join(f"{json_value(field)} AS {field.column}" for field in _FIELDS)}
FROM {ORDER_RECORDS}
"""
