"""Label encoding: sorted classes fitted on one table, applied to another.

Classes are the distinct values of a column in code-point order; a class's
code is its 0-based position.  Fitting reuses the distributed dictionary of
:func:`spark_demand.operators.panel.item_dictionary`, so no task sorts all
classes.  Numbers are not treated specially: ``"10"`` sorts before ``"2"``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_demand.operators.panel import item_dictionary


@dataclass(frozen=True)
class LabelEncoder:
    """Fitted classes as a DataFrame ``item, item_id``."""

    classes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "LabelEncoder":
        values = df.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
        return cls(item_dictionary(values))

    def encode(self, df: DataFrame, column: str, output: str, strict: bool = False) -> DataFrame:
        """Add ``output`` holding the code of ``column``; unseen values get null.

        With ``strict=True`` the first unseen non-null value fails the job
        with an error naming it.
        """
        classes = self.classes.select(F.col("item").alias("_class"), F.col("item_id").alias(output))
        coded = df.join(classes, df[column] == classes["_class"], "left").drop("_class")
        if strict:
            unseen = F.col(output).isNull() & F.col(column).isNotNull()
            coded = coded.withColumn(
                output,
                F.when(unseen, F.raise_error(F.concat(F.lit("unseen label: "), F.col(column)))).otherwise(
                    F.col(output)
                ),
            )
        return coded

    def decode(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add ``output`` holding the class whose code is in ``column``."""
        classes = self.classes.select(F.col("item").alias(output), F.col("item_id").alias("_code"))
        return df.join(classes, df[column] == classes["_code"], "left").drop("_code")
