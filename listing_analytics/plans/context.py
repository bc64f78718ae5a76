"""Shared inputs of the jobs: table scans and the compiled rule book."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import DEFAULT_AS_OF
from ..functions.rules import RuleBook, load_rules
from ..session import new_run_dir
from ..sources.tables import read_table


class Inputs:
    """Lazily scanned tables of one folder; the rule table is read once per instance."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def rules(self) -> RuleBook:
        return load_rules(self.table("model_rules"))


def attempt_dir(path: str) -> str:
    """A new folder under ``path``, so that a job can run again after another run or a stopped one."""
    return f"{path.rstrip('/')}/run={uuid.uuid4().hex}"


def as_of_or_default(as_of: str | None) -> str:
    return as_of or DEFAULT_AS_OF


def out_or_new(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)
