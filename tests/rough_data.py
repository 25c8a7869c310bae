"""Generate dirty copies of the extracts that satisfy only the constraints the sources guarantee."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.schemas import EXTRACTS

_NON_NULL_COLUMNS = {
    "order_lines": {"source_file", "record_no", "arrived_at"},
    "order_files": set(EXTRACTS["order_files"]),
    "batch_files": set(EXTRACTS["batch_files"]),
    "customer_docs": {"doc_id"},
    "customer_updates": {"update_id", "arrived_at"},
    "addresses": set(),
    "products": {"product_id"},
    "calendar_days": {"calendar_date"},
    "cell_scores": {"row_index"},
    "cell_measures": {"row_index"},
}
# Rows that share these keys must remain exact duplicates.
_DEDUP_KEYS = {
    "order_lines": ("source_file", "record_no"),
    "customer_updates": ("update_id",),
}

_CUSTOMER = 40007
_ADDRESS = 300007
_PATIENT = 3000000007
# Each entry is (fraction of rows, column overrides to apply to those rows).
_HOT_VALUES = {
    "order_lines": [
        (1 / 3, {"customer_id": _CUSTOMER, "bill_to_address_id": _ADDRESS}),
        (0.1, {"sales_order_id": 5000001}),
        (0.1, {"sales_order_detail_id": 100000001}),
        (
            0.01,
            {
                "sales_order_id": -(2**62),
                "sales_order_detail_id": 2**62,
                "customer_id": -5,
            },
        ),
    ],
    "customer_docs": [(0.05, {"customer_id": _CUSTOMER})],
    "customer_updates": [
        (0.4, {"customer_id": _CUSTOMER}),
        (0.05, {"customer_id": 2**40}),
    ],
    "addresses": [
        (0.02, {"address_id": f" 0{_ADDRESS}"}),
        (0.02, {"address_id": "99999999999999999999"}),
        (0.02, {"address_id": f"+{_ADDRESS}"}),
        (
            0.2,
            {
                **dict.fromkeys(list(EXTRACTS["addresses"])[1:]),
                "address_line1": "1  Same\tPlace ",
            },
        ),
    ],
    "cell_scores": [
        (1 / 3, {"sample_id": _PATIENT}),
        (0.02, {"s6": "00000000007"}),
        (0.02, {"s6": "7\n"}),
    ],
    "cell_measures": [(0.05, {"sample_id": _PATIENT}), (1, {"m29": 0.1})],
}

# Synthetic test files, most of them intentionally malformed.
_DIRTY_ORDER_BODIES = [
    "",
    " \r\n\t",
    "[]",
    "[{}]",
    "[{}, null]",
    '[{"Status": 1}, 3]',
    '[{"Status": 1}] trailing',
    '[{"Status": 1}]]',
    '[{"Status": 1}], [{"Status": 2}]',
    '{"Status": 1} {"Status": 2}',
    '{"Status": 1},\n{"Status": 2}',
    '{"Status": 1}\r\n\r\n {"Status": 200, "OrderQty": "3", "LineTotal": "4.5"}\r\n',
    '{"Status": 1}\n{"Status": 2',
    '{"Status": 1}\n[{"Status": 2}]',
    '{\n"Status": 1\n}\n{"Status": 2}',
    "{'Status': 1}",
    '{"ShipMethod": "no closing quote\n}',
    '{"OrderDate": "2023-02-30T01:02:03", "DueDate": "2023-03-12T02:30:00.000001", "ShipDate": 5, "Freight": "NaN"}',
    '{"OnlineOrderFlag": "true", "CustomerID": 9223372036854775808, "ProductID": true, "OrderQty": 2.5}',
    '{"comment": "a", "Comment": "b", "status": 7, "odd `name`.1": [1], "": 0, "GiftWrap": false, "Promotion": 3}',
    "null",
    '"text"',
]
_DIRTY_EXPORT_FILES = [
    (
        "customers/a.json",
        '[{"CustomerID": "7", "Phones": [], "Address": 3, "ModifiedDate": "soon"}, {}]',
    ),
    ("customers/b.json", '{"CustomerID": 1}'),
    (
        "customers/c.json",
        '[{"CustomerID": 1, "FirstName": "Zoë \\"Z\\"\\n", "Phones": ["1", null]}, {"CustomerID"',
    ),
    (
        "customers/d.json",
        '[{"CustomerID": 1, "FirstName": "Zoë \\"Z\\"\\n", "Phones": ["1", null]}]',
    ),
    (
        "hourly leads/a.json",
        '[{"a": {"b": {"c": {"d": {"e": 1.0, "E": 1}}}}, "n": null, "m": {}}, {"m": 1}]',
    ),
    ("unusable/a.json", "[1]"),
    (
        "addresses/a.csv",
        '\r\nh,h,h,h,h,h\r\n 7 ,"a ""b"", c","",NULL,"x\r\ny",\r\n\r\n"8",,,,,\n1,2\n,,,,,',
    ),
    (
        "scores/a.csv",
        "\nindex,7,1,1.1,?,10.2,x,3,4,5,6,2\n0,7,-1, 2 ,+3,4.0,99999999999,?,,1,1,2\n \n",
    ),
    ("scores/b.csv", "index,8,1,2,3,4,5,6,7,8.1,9,4.1"),
    (
        "measures/a.csv",
        "index,9,M,?,1.5," + ",".join(f"1.5.{repeat}" for repeat in range(1, 29)),
    ),
]
# Boundary values for each type, plus values that are commonly misinterpreted.
_EXTREME_VALUES = {
    "bigint": [0, -1, 2**31, 2**62, -(2**62)],
    "int": [0, -1, 2**31 - 1, -(2**31)],
    "smallint": [32767, -32768],
    "tinyint": [0, 127, -128],
    "double": [0.0, -0.0, 1e-300, -1e6, float("nan"), float("inf")],
    "decimal(19,4)": [
        Decimal("999999999999999.9999"),
        Decimal("-999999999999999.9999"),
    ],
    "timestamp_ntz": [
        datetime(1500, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(9999, 12, 1),
    ],
    "string": [
        "",
        " ",
        "unknown",
        "NULL",
        "0",
        "\t5",
        "m ",
        "\u00e9",
        "e\u0301",
        "𠮷",
        "\uffff",
        "'\"\\",
        "${a}",
    ],
}


def write_dirty_extracts(source: Path, target: Path) -> None:
    """Inject dirty data into each extract in ``source`` and write it as a directory of three Parquet files."""
    rng = random.Random(7)
    for name in EXTRACTS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = _inject_dirty_data(name, table.to_pylist(), rng)
        (target / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(
                rows[part::3], pa.schema(f.with_nullable(True) for f in table.schema)
            )
            pq.write_table(
                part_table, target / f"{name}.parquet" / f"part-{part}.parquet"
            )


def write_extreme_extracts(source: Path, target: Path) -> None:
    """Write each extract in ``source`` with an extreme value injected into roughly every other row."""
    rng = random.Random(11)
    for name, columns in EXTRACTS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = _deduplicate(name, table.to_pylist())
        eligible_columns = [
            column
            for column in columns
            if column not in _NON_NULL_COLUMNS[name]
            and columns[column] in _EXTREME_VALUES
        ]
        for row in rows[::2] if eligible_columns else ():
            column = rng.choice(eligible_columns)
            row[column] = rng.choice(_EXTREME_VALUES[columns[column]])
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def write_empty_extracts(source: Path, target: Path) -> None:
    """Write an empty copy of each extract in ``source``, preserving its schema."""
    for name in EXTRACTS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )


def _deduplicate(name: str, rows: list[dict]) -> list[dict]:
    if name not in _DEDUP_KEYS:
        return rows
    return list(
        {
            tuple(row[column] for column in _DEDUP_KEYS[name]): row for row in rows
        }.values()
    )


def _inject_dirty_data(name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if name == "order_files":
        bodies = [*_DIRTY_ORDER_BODIES, *(row["body"] for row in rows[:2] * 2)]
        return rows + [
            {**rows[1], "file_path": f"odd/{i}.json", "body": body}
            for i, body in enumerate(bodies)
        ]
    if name == "batch_files":
        return rows + [
            {**rows[0], "file_path": p, "folder": p.split("/")[0], "body": body}
            for p, body in _DIRTY_EXPORT_FILES
        ]
    if name == "calendar_days":
        rows = [row for row in rows if rng.random() > 0.02]
    rows = _deduplicate(name, rows)
    for row in rows:
        for fraction, overrides in _HOT_VALUES.get(name, ()):
            if rng.random() < fraction:
                row.update(overrides)
        for column in [
            column for column in row if column not in _NON_NULL_COLUMNS[name]
        ]:
            if rng.random() < 0.03:
                row[column] = None
            elif isinstance(row[column], float) and rng.random() < 0.005:
                row[column] = rng.choice([float("nan"), float("inf"), -float("inf")])
    if name in (*_DEDUP_KEYS, "addresses"):
        rows += rng.sample(rows, len(rows) // 20) + [rows[0]] * 20
    return rows
