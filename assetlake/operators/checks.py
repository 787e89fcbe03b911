"""Data-quality checks over whole tables.

All checks of a dataset are made in one pass over it: each row gives one
value per uniqueness check and one per completeness check that it fails, and
these are counted together.  A check yields one result row
``(dataset, check, tag, severity, failures, status)``.  Checks warn and
never stop a job: status is 'pass' when failures is 0, else the severity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("dataset", "check", "tag", "severity", "failures", "status")


@dataclass(frozen=True)
class Check:
    """One check of a dataset.

    ``not_null_in_columns`` and ``not_null`` count rows where any of the columns is NULL.
    ``unique_combination_of_columns`` counts values held by several rows, where NULL is a value like any other;
    ``unique`` leaves out NULLs.  ``row_condition`` limits the check to some rows, and ``valid_to``, the column
    that ends validity periods, to open ones.
    """

    dataset: str
    check: str
    columns: tuple[str, ...]
    tag: str | None = None
    severity: str = "warn"
    row_condition: str | None = None
    valid_to: str | None = None

    @property
    def of_rows(self) -> bool:
        """Whether rows fail by themselves, and not by other rows' values."""
        return self.check in ("not_null_in_columns", "not_null")

    def value(self) -> Column:
        """What a row adds to the check: '' when it fails by itself, its value when that must be unique, else NULL."""
        nulls = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in self.columns])
        if self.of_rows:
            value, counted = F.lit(""), nulls
        elif self.check in ("unique_combination_of_columns", "unique"):
            value = F.to_json(F.struct(*self.columns), {"ignoreNullFields": "false"})
            counted = ~nulls if self.check == "unique" else F.lit(True)
        else:
            raise ValueError(f"unknown check {self.check}")
        if self.row_condition:
            counted &= F.expr(self.row_condition)
        if self.valid_to:
            counted &= F.col(self.valid_to).isNull()
        return F.when(counted, value)


def check_dataset(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The result rows of all ``checks`` on one dataset, which is read once."""
    values = F.posexplode(F.array(*[check.value() for check in checks])).alias("number", "value")
    held = df.select(values).where(F.col("value").isNotNull()).groupBy("number", "value").count()
    failures = [F.coalesce(F.sum(F.when(F.col("number") == i, F.col("count") if check.of_rows
                                        else (F.col("count") > 1).cast("bigint"))), F.lit(0)).alias(f"_{i}")
                for i, check in enumerate(checks)]
    rows = [F.struct(F.lit(check.dataset).alias("dataset"), F.lit(check.check).alias("check"),
                     F.lit(check.tag).cast("string").alias("tag"), F.lit(check.severity).alias("severity"),
                     F.col(f"_{i}").cast("bigint").alias("failures"),
                     F.when(F.col(f"_{i}") == 0, F.lit("pass")).otherwise(F.lit(check.severity)).alias("status"))
            for i, check in enumerate(checks)]
    return held.agg(*failures).select(F.inline(F.array(*rows)))


def run_checks(checks: Sequence[Check], tables: dict[str, DataFrame], tags: Sequence[str] | None = None) -> DataFrame:
    """The result rows of every check, or of those with one of ``tags``; each dataset is read once."""
    chosen = [check for check in checks if tags is None or check.tag in tags]
    datasets = dict.fromkeys(check.dataset for check in chosen)
    results = [check_dataset(tables[name], [check for check in chosen if check.dataset == name]) for name in datasets]
    return reduce(DataFrame.unionByName, results)
