"""Many-to-many joins where both sides may have duplicate or null join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import quote
from starloom.operators.columns import rename_columns, select_columns
from starloom.operators.skew import SaltingGrids


def merge_right(
    left: DataFrame,
    right: DataFrame,
    key: str,
    null_safe: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Return the right outer join of ``left`` and ``right`` on ``key``.

    The output has the key first, then the left columns, then the right columns. Overlapping names get
    ``suffixes``. With ``null_safe``, null keys match each other, as in an in-memory merge.

    Spark cannot split skewed partitions on the left side of this join, and doesn't detect keys with few
    input rows but high fan-out. Keys are therefore counted up front, and the hot ones are salted.
    """
    overlapping_cols = set(left.columns) & set(right.columns) - {key}
    left = rename_columns(
        left,
        {key: "_left_key", **{name: name + suffixes[0] for name in overlapping_cols}},
    )
    right = rename_columns(
        right, {name: name + suffixes[1] for name in overlapping_cols}
    )
    output_cols = [
        key,
        *(
            name
            for name in left.columns + right.columns
            if name not in ("_left_key", key)
        ),
    ]
    left_key = F.col("_left_key")
    right_key = F.col(quote(key))
    if null_safe:
        join_condition = left_key.eqNullSafe(right_key)
    else:
        left, join_condition = left.where(left_key.isNotNull()), left_key == right_key

    grids = SaltingGrids.of(left.select(left_key), right.select(right_key))
    if grids is None:
        return select_columns(left.join(right, join_condition, "right"), output_cols)
    left, right = grids.scatter(left, left_key, "left"), grids.scatter(
        right, right_key, "right"
    )
    joined = left.join(
        right, join_condition & (F.col("_left_cell") == F.col("_right_cell")), "right"
    )
    # Drop unmatched replicas: a key salted on the left always has a match, even if one of its cells has no left rows.
    return select_columns(
        joined.where(F.isnotnull("_left_cell") | (F.col("_right_copies") == 1)),
        output_cols,
    )
