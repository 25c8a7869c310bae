"""DuckDB SQL equivalents of the document collection queries."""

from starloom.plans.shared_sql import DOCUMENTS, PARSED_EXPORTS

COLLECTION_SIZES = f"""
SELECT folder AS collection, count(*) AS files, count(*) - count(items) AS unusable_files,
       coalesce(sum(len(items)), 0)::BIGINT AS documents
FROM {PARSED_EXPORTS}
GROUP BY ALL
"""

RECENT_CUSTOMERS_OF_TWO_STATES = """
SELECT doc_id, customer_id, first_name, last_name, address.city AS city,
       row_number() OVER (ORDER BY last_name NULLS FIRST, modified_date DESC, doc_id) AS position
FROM customer_docs
WHERE address.state_province IN ('Velmark', 'Orvessa') AND modified_date >= TIMESTAMP '2020-01-01'
"""

CUSTOMERS_TO_PHONE = """
FROM customer_docs
WHERE (len(phones) >= 2 OR email_address IS NULL) AND address.state_province IS DISTINCT FROM 'Velmark'
"""


def _typed_json_value_sql(path: str, json_types: str, sql_type: str) -> str:
    return f"if(json_type(item, '$.{path}') IN ({json_types}), try_cast(item ->> '$.{path}' AS {sql_type}), NULL)"


_TEXT = "'VARCHAR'"
_WHOLE = "'BIGINT', 'UBIGINT'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"

RANKED_PROSPECTS = f"""
SELECT {_typed_json_value_sql("id", _WHOLE, "BIGINT")} AS id, {_typed_json_value_sql("name", _TEXT, "VARCHAR")} AS name,
       {_typed_json_value_sql("active", "'BOOLEAN'", "BOOLEAN")} AS active, {_typed_json_value_sql("budget", _NUMBER, "DOUBLE")} AS budget,
       if(json_type(item, '$.interests') = 'ARRAY'
          AND list_has_all(['VARCHAR', 'NULL'], json_type(item, '$.interests[*]')),
          item ->> '$.interests[*]', NULL) AS interests,
       {_typed_json_value_sql("address.city", _TEXT, "VARCHAR")} AS city,
       {_typed_json_value_sql("address.zone.code", _WHOLE, "BIGINT")} AS zone_code,
       {_typed_json_value_sql("rating", _NUMBER, "DOUBLE")} AS rating_number, {_typed_json_value_sql("rating", _TEXT, "VARCHAR")} AS rating_text,
       rank() OVER (ORDER BY rating_text DESC NULLS LAST, rating_number DESC NULLS LAST,
           {_typed_json_value_sql("id", _TEXT, "VARCHAR")} NULLS FIRST, {_typed_json_value_sql("id", _NUMBER, "DOUBLE")} NULLS FIRST) AS position
FROM {DOCUMENTS}
WHERE folder = 'prospects' AND (rating_number > 3 OR active
    OR json_keys(item, '$.address.zone') = ['code'] AND {_typed_json_value_sql("address.zone.code", _NUMBER, "DOUBLE")} = 4)
"""
