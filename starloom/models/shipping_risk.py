"""Predict the risk that an order ships after its due date, using features available at order time."""

from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.values import (
    timestamp_ntz_literal,
    finite_or_null,
    normalize_code,
)
from starloom.models.linear import Features, LinearModel, fit_logistic
from starloom.plans.facts import get_current_orders
from starloom.plans.shipping_reports import shipped_late
from starloom.schemas import DATE_KEYS
from starloom.sources.extracts import Extracts
from starloom.storage.folders import materialize
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

RISK_MODEL = TableSpec(
    "late_shipment_model", "Log odds of an order shipping after its due date"
)
METHOD_ODDS = TableSpec(
    "late_shipment_methods", "Log odds of shipping late, for each shipping method"
)

# Pseudo-count of orders used to smooth each shipping method's late rate towards the overall rate.
_PRIOR_ORDERS = 10
# Lead times longer than this don't reduce the risk any further.
_LEAD_TIME_CAP_DAYS = 30


def placed_orders(lines: DataFrame) -> DataFrame:
    """Return each current order with its model inputs and, once it has shipped, its label."""
    line_counts = lines.groupBy("sales_order_id").agg(
        F.count_distinct("sales_order_detail_id").alias("line_count")
    )
    return (
        get_current_orders(
            lines, "ship_method", "online_order_flag", *DATE_KEYS, "total_due"
        )
        .join(line_counts, "sales_order_id")
        .withColumns(
            {
                "ship_method": normalize_code("ship_method"),
                "shipped_late": shipped_late(),
            }
        )
    )


class RiskModel(NamedTuple):
    """A logistic model and its target encoding (``method_odds``) for each ``ship_method`` seen in training."""

    methods: DataFrame
    linear: LinearModel

    def save(self, warehouse: Warehouse) -> None:
        """Save the model to the warehouse, overwriting any existing one."""
        warehouse.replace(METHOD_ODDS, self.methods)
        self.linear.save(warehouse.table(RISK_MODEL))

    @classmethod
    def load(cls, warehouse: Warehouse) -> Self:
        """Load the model from the warehouse."""
        return cls(
            warehouse.read(METHOD_ODDS), LinearModel.load(warehouse.table(RISK_MODEL))
        )


def _risk_features() -> Features:
    days = F.datediff(F.to_date("due_date"), F.to_date("order_date"))
    return {
        "method": F.col("method_odds"),
        **{
            f"weekday {day}": (F.weekday("order_date") == day).cast("int")
            for day in range(1, 7)
        },
        "online": F.col("online_order_flag").cast("int"),
        "log days until due": F.log1p(
            F.when(days < 0, 0)
            .when(days > _LEAD_TIME_CAP_DAYS, _LEAD_TIME_CAP_DAYS)
            .otherwise(days)
        ),
        "log lines": F.log1p("line_count"),
        "log total": F.log1p(F.abs(finite_or_null("total_due"))),
    }


def train_risk_model(orders: DataFrame, cutoff_time: datetime) -> RiskModel:
    """Train on the ``placed_orders`` that were both placed and shipped before ``cutoff_time``."""
    cutoff = timestamp_ntz_literal(cutoff_time)
    training = orders.where(
        (F.col("order_date") < cutoff)
        & (F.col("ship_date") < cutoff)
        & F.isnotnull("due_date")
    )
    late_count = F.count_if("shipped_late")
    total = F.count("*")
    base_rate = training.agg((late_count + 1) / (total + 2)).first()[0]
    log_odds = F.log(
        (late_count + _PRIOR_ORDERS * base_rate)
        / (total - late_count + _PRIOR_ORDERS * (1 - base_rate))
    )
    method_odds = materialize(
        training.groupBy("ship_method").agg(log_odds.alias("method_odds")),
        "method_odds",
    )
    encoded = training.join(method_odds, "ship_method", "left")
    return RiskModel(
        method_odds, fit_logistic(encoded, _risk_features(), F.col("shipped_late"))
    )


def score_risk(orders: DataFrame, model: RiskModel) -> DataFrame:
    """Return the ``risk`` and any known label of the ``placed_orders``. Unseen methods use the training mean."""
    encoded = orders.join(model.methods, "ship_method", "left")
    return encoded.select(
        "sales_order_id",
        "shipped_late",
        model.linear.probability(_risk_features()).alias("risk"),
    )


def late_shipment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether an order will ship after its due date, using features available at order time.

    The model is trained on orders shipped before 2024, saved, and used to score orders placed since.
    """
    cutoff = datetime(2024, 1, 1)
    orders = materialize(
        placed_orders(Extracts(spark, data_dir).read("order_lines")), "placed_orders"
    )
    warehouse = Warehouse.scratch(spark, "models")
    train_risk_model(orders, cutoff).save(warehouse)
    return score_risk(
        orders.where(F.col("order_date") >= timestamp_ntz_literal(cutoff)),
        RiskModel.load(warehouse),
    )
