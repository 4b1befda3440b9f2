"""Tables that grow by whole appends: readers see an append only once its commit record is written.

A table folder holds `commits`, one record per finished append, and one subfolder per part of the table.
Every attempt writes to folders of its own, so an attempt that broke off leaves nothing that a reader sees,
and nothing needs to be removed.  An append may carry a name; a name is committed once, so
repeating an append adds nothing twice.  Appends to one table run one after another.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = "append_no long, name string, attempt string"


@dataclass(frozen=True)
class Append:
    """One append: its number, from 0, its name and the attempt that wrote it."""

    append_no: int
    name: str | None
    attempt: str

    def folder(self, table: str, part: str) -> str:
        return f"{table}/{part}/append_no={self.append_no}/attempt={self.attempt}"


def committed(spark: SparkSession, table: str) -> list[Append]:
    """The finished appends in order; none for a table that does not exist yet."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{table}/commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((Append(**r.asDict()) for r in rows), key=lambda a: a.append_no)


def begin(spark: SparkSession, table: str, name: str | None = None) -> Append | None:
    """A new attempt at the next append, or None if an append of that name is already committed."""
    done = committed(spark, table)
    if name is not None and any(a.name == name for a in done):
        return None
    return Append(done[-1].append_no + 1 if done else 0, name, uuid.uuid4().hex)


def commit(spark: SparkSession, table: str, append: Append) -> None:
    """Make the append visible; a single file appears, so it is there whole or not at all."""
    record = spark.createDataFrame([(append.append_no, append.name, append.attempt)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{table}/commits")


def read_part(spark: SparkSession, table: str, part: str, schema: T.StructType | str | None = None) -> DataFrame:
    """One part of all finished appends, with `append_no`.  Without a schema there must be an append to take it from."""
    folders = [a.folder(table, part) for a in committed(spark, table)]
    schema = schema or spark.read.parquet(folders[0]).schema
    columns = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    whole = T.StructType([*columns.fields, T.StructField("append_no", T.LongType()), T.StructField("attempt", T.StringType())])
    if not folders:
        return spark.createDataFrame([], whole).drop("attempt")
    return spark.read.schema(whole).option("basePath", f"{table}/{part}").parquet(*folders).drop("attempt")
