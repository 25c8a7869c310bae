"""Star schema joins between facts and role-playing dimensions.

Dimensions get no broadcast hints, since they grow with the facts. Spark broadcasts those below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles the rest. If a shuffle join can fan out, its keys
are counted first and the hot ones are salted. The other joins read both sides directly from a
shuffle, so that adaptive query execution (AQE) can split skewed partitions.

To avoid shuffling wide facts for each large dimension, only their distinct key combinations are
joined to the dimensions, and the result is joined back to the facts once.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import quote, quoted
from starloom.functions.values import or_zero
from starloom.operators.gathering import GROUP, LEFT_ROW_COUNT, gathering_join
from starloom.operators.sieve import sparse_left_join
from starloom.operators.skew import (
    SaltingGrids,
    is_broadcastable,
    prepare_for_skew_join,
)
from starloom.storage.folders import materialize


@dataclass(frozen=True, eq=False)
class DimensionRole:
    """A foreign key relationship in which ``fact_key`` references a dimension's ``dimension_key`` column.

    ``attributes`` maps output names to dimension columns. ``unique`` declares that the dimension has no
    duplicate keys, which avoids counting them.
    """

    name: str
    fact_key: Column
    dimension: DataFrame
    dimension_key: str
    attributes: Mapping[str, str]
    unique: bool = False

    @property
    def matches(self) -> str:
        """Name of the match count column that ``count_matches`` adds for this role."""
        return f"{self.name}_matches"


def denormalize(
    facts: DataFrame, roles: Iterable[DimensionRole], gather_by: str | None = None
) -> DataFrame:
    """Inner-join each role's dimension to the facts and add its attributes.

    Unmatched facts are dropped, and duplicate dimension keys cause fan-out. ``gather_by`` names the
    column the result will be partitioned by on write: rows with the same value are then colocated in as
    few tasks as their size allows, and the facts are shuffled only once. With ``gather_by``, the facts must
    be a batch DataFrame that is deterministic across reads; without it, they may be a stream.
    """
    roles = list(roles)
    if gather_by is None:
        return _join_sequentially(facts, roles)
    large_roles = [
        role for role in roles if not is_broadcastable(_select_dimension_columns(role))
    ]
    if not large_roles:
        return _join_sequentially(facts, roles).hint("rebalance", gather_by)
    joined = _join_sequentially(
        _join_on_key_combinations(facts, large_roles, gather_by),
        [role for role in roles if role not in large_roles],
    )
    return joined.select(
        *quoted([*facts.columns, *(name for role in roles for name in role.attributes)])
    )


def _select_dimension_columns(role: DimensionRole) -> DataFrame:
    dimension = role.dimension.select(
        *quoted([role.dimension_key, *role.attributes.values()])
    )
    return dimension.toDF("_key", *role.attributes)


def _key_columns(
    roles: Sequence[DimensionRole],
) -> tuple[dict[str, Column], list[DimensionRole]]:
    """Return a named column for each role's fact key, and copies of the roles that reference those columns."""
    keys = {f"_key_{index}": role.fact_key for index, role in enumerate(roles)}
    return keys, [
        replace(role, fact_key=F.col(name)) for name, role in zip(keys, roles)
    ]


def _join_on_key_combinations(
    facts: DataFrame, roles: Sequence[DimensionRole], gather_by: str
) -> DataFrame:
    keys, keyed_roles = _key_columns(roles)
    keyed_facts = facts.withColumns({**keys, GROUP: F.xxhash64(quote(gather_by))})
    keyed_facts = keyed_facts.where(reduce(operator.and_, map(F.isnotnull, keys)))
    combinations = materialize(
        keyed_facts.groupBy(GROUP, *keys).agg(F.count("*").alias(LEFT_ROW_COUNT)),
        "combinations",
    )
    attribute_lookup = materialize(
        _join_sequentially(combinations, keyed_roles), "resolved"
    )
    return gathering_join(keyed_facts, attribute_lookup, list(keys), combinations)


def _join_sequentially(facts: DataFrame, roles: Sequence[DimensionRole]) -> DataFrame:
    joined = facts
    for role in roles:
        dimension = _select_dimension_columns(role)
        join_condition = role.fact_key == F.col("_key")
        if grids := _build_salting_grids(facts, role.fact_key, dimension):
            joined = grids.scatter(joined, role.fact_key, "left")
            dimension = grids.scatter(dimension, F.col("_key"), "right")
            join_condition &= F.col("_left_cell") == F.col("_right_cell")
        temp_cols = (
            "_key",
            "_left_cell",
            "_left_copies",
            "_right_cell",
            "_right_copies",
        )
        joined = joined.join(dimension, join_condition).drop(*temp_cols)
    return joined


def _build_salting_grids(
    facts: DataFrame, fact_key: Column, dimension: DataFrame
) -> SaltingGrids | None:
    """Build salting grids for a dimension join, or return None if salting doesn't apply.

    A broadcast join doesn't shuffle the facts, so it needs no salting. A stream can't be counted,
    though its micro-batches can.
    """
    if facts.isStreaming or is_broadcastable(dimension):
        return None
    return SaltingGrids.of(
        facts.select(fact_key.alias("_key")).dropna(), dimension.select("_key").dropna()
    )


def count_matches(
    facts: DataFrame, roles: Iterable[DimensionRole], how: str = "left"
) -> DataFrame:
    """Add a column per role with the number of dimension rows each fact matches, without fan-out.

    The count is null for unmatched facts; ``how='inner'`` drops them instead.
    """
    for role in roles:
        facts = facts.join(
            _count_dimension_keys(role), role.fact_key == F.col("_key"), how
        ).drop("_key")
    return facts


def count_wide_matches(facts: DataFrame, roles: Sequence[DimensionRole]) -> DataFrame:
    """Like ``count_matches``, but for wide facts that cost more to shuffle than to rescan.

    For large dimensions, only the key combinations that don't match exactly once are joined back. If
    those are few enough to broadcast, the facts aren't shuffled. Otherwise, only the facts that may
    have such a combination are shuffled.
    """
    large_roles = [
        role for role in roles if not is_broadcastable(_count_dimension_keys(role))
    ]
    if facts.isStreaming or not large_roles:
        return count_matches(facts, roles)
    keys, keyed_roles = _key_columns(large_roles)
    keyed_facts = facts.withColumns(keys)
    match_cols = [role.matches for role in large_roles]
    cardinality_violations = count_matches(
        keyed_facts.select(*keys).distinct(), keyed_roles
    ).where(fan_out_factor(large_roles) != 1)
    cardinality_violations = materialize(
        cardinality_violations.select(F.struct(*keys).alias("_irregular"), *match_cols),
        "irregular",
    )
    match_counts = {
        name: F.when(F.isnull("_irregular"), 1).otherwise(F.col(name))
        for name in match_cols
    }
    with_counts = sparse_left_join(
        keyed_facts, cardinality_violations, F.struct(*keys), F.col("_irregular")
    ).withColumns(match_counts)
    with_counts = count_matches(
        with_counts, [role for role in roles if role not in large_roles]
    )
    return with_counts.select(
        *quoted([*facts.columns, *(role.matches for role in roles)])
    )


def _count_dimension_keys(role: DimensionRole) -> DataFrame:
    keys = role.dimension.select(quote(role.dimension_key)).toDF("_key").dropna()
    counts = (
        keys.select("_key", F.lit(1))
        if role.unique
        else prepare_for_skew_join(keys.groupBy("_key").count(), "_key")
    )
    return counts.toDF("_key", role.matches)


def fan_out_factor(roles: Iterable[DimensionRole]) -> Column:
    """Return the number of rows ``denormalize`` would produce per fact. Requires the ``count_matches`` columns."""
    return or_zero(reduce(operator.mul, (F.col(role.matches) for role in roles)))
