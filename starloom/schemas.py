"""Explicit schemas for every source, so that regular loads never depend on schema inference."""

from typing import NamedTuple

Columns = dict[str, str]


class Field(NamedTuple):
    """A mapping from a JSON field to its target column name and SQL type."""

    json_name: str
    column: str
    sql_type: str

    @property
    def base_type(self) -> str:
        """The SQL type without its precision and scale."""
        return self.sql_type.partition("(")[0]


# Order record fields, with the names and ordering used by upstream producers.
ORDER_FIELDS = (
    Field("SalesOrderID", "sales_order_id", "bigint"),
    Field("RevisionNumber", "revision_number", "tinyint"),
    Field("OrderDate", "order_date", "timestamp_ntz"),
    Field("DueDate", "due_date", "timestamp_ntz"),
    Field("ShipDate", "ship_date", "timestamp_ntz"),
    Field("Status", "status", "tinyint"),
    Field("OnlineOrderFlag", "online_order_flag", "boolean"),
    Field("SalesOrderNumber", "sales_order_number", "string"),
    Field("PurchaseOrderNumber", "purchase_order_number", "string"),
    Field("AccountNumber", "account_number", "string"),
    Field("CustomerID", "customer_id", "bigint"),
    Field("ShipToAddressID", "ship_to_address_id", "bigint"),
    Field("BillToAddressID", "bill_to_address_id", "bigint"),
    Field("ShipMethod", "ship_method", "string"),
    Field("SubTotal", "sub_total", "double"),
    Field("TaxAmt", "tax_amt", "double"),
    Field("Freight", "freight", "double"),
    Field("TotalDue", "total_due", "double"),
    Field("SalesOrderDetailID", "sales_order_detail_id", "bigint"),
    Field("OrderQty", "order_qty", "smallint"),
    Field("ProductID", "product_id", "bigint"),
    Field("UnitPrice", "unit_price", "double"),
    Field("UnitPriceDiscount", "unit_price_discount", "double"),
    Field("LineTotal", "line_total", "decimal(19,4)"),
    Field("rowguid", "rowguid", "string"),
    Field("ModifiedDate", "modified_date", "timestamp_ntz"),
)
ORDER_COLUMNS = tuple(field.column for field in ORDER_FIELDS)

# The key that identifies an ingested record, and its foreign keys to the dimensions.
RECORD_KEY = ("source_file", "record_no")
ID_KEYS = ("customer_id", "product_id", "ship_to_address_id", "bill_to_address_id")
DATE_KEYS = ("order_date", "due_date", "ship_date")
FOREIGN_KEYS = (*ID_KEYS, *DATE_KEYS)

# Order status codes.
OPEN_STATUSES = (1, 2, 3)
REJECTED, SHIPPED, CANCELLED = 4, 5, 6

CUSTOMER_FIELDS = (
    Field("CustomerID", "customer_id", "bigint"),
    Field("FirstName", "first_name", "string"),
    Field("LastName", "last_name", "string"),
    Field("CompanyName", "company_name", "string"),
    Field("EmailAddress", "email_address", "string"),
    Field("Phones", "phones", "array<string>"),
    Field(
        "Address",
        "address",
        "struct<City:string,StateProvince:string,PostalCode:string>",
    ),
    Field("ModifiedDate", "modified_date", "timestamp_ntz"),
)
CUSTOMER_DETAILS = ("first_name", "last_name", "company_name", "email_address")
ADDRESS_TEXTS = (
    "address_line1",
    "address_line2",
    "city",
    "state_province",
    "postal_code",
)

# The laboratory sources have no usable column names, so their readings are named by position.
GRADES = tuple(f"s{number}" for number in range(1, 11))
READINGS = tuple(f"m{number}" for number in range(1, 31))

# Class labels, stored in the last score column of each sample.
BENIGN, MALIGNANT = 2, 4

SCORE_COLUMNS: Columns = {
    "row_index": "bigint",
    "sample_id": "bigint",
    **dict.fromkeys(GRADES, "int"),
}
MEASURE_COLUMNS: Columns = {
    "row_index": "bigint",
    "sample_id": "bigint",
    "diag": "string",
    **dict.fromkeys(READINGS, "double"),
}

EXTRACTS: dict[str, Columns] = {
    "order_lines": {
        **{field.column: field.sql_type for field in ORDER_FIELDS},
        "source_file": "string",
        "record_no": "int",
        "arrived_at": "timestamp_ntz",
    },
    "order_files": {
        "file_path": "string",
        "arrived_at": "timestamp_ntz",
        "body": "string",
    },
    "batch_files": {
        "file_path": "string",
        "folder": "string",
        "arrived_at": "timestamp_ntz",
        "body": "string",
    },
    "customer_docs": {
        "doc_id": "string",
        "customer_id": "bigint",
        **dict.fromkeys(CUSTOMER_DETAILS, "string"),
        "phones": "array<string>",
        "address": "struct<city:string,state_province:string,postal_code:string>",
        "modified_date": "timestamp_ntz",
    },
    "customer_updates": {
        "update_id": "bigint",
        "customer_id": "bigint",
        "last_name": "string",
        "first_name": "string",
        "email_address": "string",
        "company_name": "string",
        "modified_date": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
    },
    "addresses": {"address_id": "string", **dict.fromkeys(ADDRESS_TEXTS, "string")},
    "products": {
        "product_id": "bigint",
        "product_number": "string",
        "product_name": "string",
        "category": "string",
        "color": "string",
        "list_price": "decimal(19,4)",
    },
    "calendar_days": {
        "calendar_date": "date",
        "month_name": "string",
        "week_day_name": "string",
        "day_of_month": "int",
        "calendar_year": "int",
    },
    "cell_scores": {**SCORE_COLUMNS, "s6": "string"},
    "cell_measures": MEASURE_COLUMNS,
}
