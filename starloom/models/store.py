"""Persist trained models in warehouse tables, so that new rows can be scored without retraining."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import functions as F

from starloom.storage.table import Table


class Storable:
    """Mixin that persists a small dataclass of JSON-serializable parameters as a single row."""

    def save(self, table: Table) -> None:
        """Overwrite ``table`` with this model."""
        one_row = table.spark.range(1, numPartitions=1)
        table.replace(
            one_row.select(F.lit(json.dumps(asdict(self))).alias("parameters"))
        )

    @classmethod
    def load(cls, table: Table) -> Self:
        """Load the model from ``table``."""
        return cls(**json.loads(table.read().first().parameters))
