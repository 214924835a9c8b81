"""Quality rules kept as CSV files, so that they can be edited without code changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galeforce.operators.quality import Rule, rules_of_set, usable_rules

FIELDS = ("name", "constraint", "description")


def _file_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one rule file in the layout of the rule table, with its path as the rule set.

    Each file is read by itself, because its header says where the columns are.
    """
    rows = spark.read.csv(path, header=True, multiLine=True, escape='"', encoding="UTF-8")
    fields = [F.col(c) if c in rows.columns else F.lit(None).cast("string") for c in FIELDS]
    return rows.select(
        F.monotonically_increasing_id().alias("rule_id"),  # a file with quoted line breaks is one partition
        F.lit(path).alias("rule_set"),
        *[field.alias(c) for field, c in zip(fields, FIELDS)],
    )


def read_rule_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The usable rules of several files: ``rule_file``, ``position`` in it, and the rule's fields.

    Files of the same name in different folders stay apart, each with positions of
    its own. Columns bind by header name. Rows without a name or constraint, and rows
    whose name starts with ``#``, are left out.
    """
    rows = reduce(DataFrame.unionByName, [_file_rows(spark, path) for path in paths])
    return usable_rules(rows).select(F.regexp_extract("rule_set", "([^/]*)/*$", 1).alias("rule_file"), "position", *FIELDS)


def load_rule_file(spark: SparkSession, path: str) -> list[Rule]:
    """The rules of one file, ready for the quality gate.

    Raises ``ValueError`` naming the file when it has no usable rule.
    """
    return rules_of_set(_file_rows(spark, path), path)
