"""A table of current values by key, kept by a stream as a base and the changes since.

Each micro-batch appends the keys that it changed, tagged with its id.  The current
value of a key is that of its latest batch, so a batch that is replayed after a
restart changes nothing.  ``fold`` writes all current values as a new base and
starts a new folder of changes.  A version record, written last, names both: a
reader sees the old pair or the new one, and reads no more than the base and about
as many changes.  Folders that the newest record doesn't name are no longer read;
how long to keep them is up to the storage's retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

VERSIONS = "version long, base string, changes string"


def _current(spark: SparkSession, table: str) -> tuple[int, str | None, str]:
    """Number, base folder and changes folder of the newest version."""
    records = _stored(spark, f"{table}/versions", VERSIONS, "json")
    newest = records and records.orderBy(F.desc("version"), "changes").first()
    return (newest.version, newest.base, newest.changes) if newest else (0, None, f"{table}/changes-0")


def _stored(spark: SparkSession, folder: str, schema: str | StructType, kind: str = "parquet") -> DataFrame | None:
    """The rows in ``folder``; none if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).format(kind).load(folder)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def append_changes(changed: DataFrame, table: str, batch_id: int) -> None:
    """Add the rows of one micro-batch: each changed key with its new values."""
    folder = _current(changed.sparkSession, table)[2]
    changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(folder)


def _rows(spark: SparkSession, table: str, schema: StructType) -> tuple[int, DataFrame | None, DataFrame | None]:
    version, base, changes = _current(spark, table)
    tagged = StructType([*schema.fields]).add("batch_id", LongType())
    return version, _stored(spark, base, tagged) if base else None, _stored(spark, changes, tagged)


def _latest(parts: Sequence[DataFrame | None], spark: SparkSession, schema: StructType, keys: Sequence[str]) -> DataFrame:
    none = spark.createDataFrame([], StructType([*schema.fields]).add("batch_id", LongType()))
    rows = reduce(DataFrame.unionByName, [part for part in parts if part is not None] or [none])
    values = [c for c in schema.fieldNames() if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_now"), F.max("batch_id").alias("batch_id"))
            .select(*keys, *[F.col(f"_now.{c}").alias(c) for c in values], "batch_id"))


def read_current(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current values of every key; no rows if no batch has been written."""
    return _latest(_rows(spark, table, schema)[1:], spark, schema, keys).select(*schema.fieldNames())


def fold(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str]) -> bool:
    """Make the current values a new base if the changes have at least as many rows as the last one.

    So a value is rewritten only as often as others change.  Call it while no
    stream writes to the table.
    """
    version, base, changes = _rows(spark, table, schema)
    if changes is None or base is not None and changes.count() < base.count():
        return False
    _publish(_latest((base, changes), spark, schema, keys), table, version + 1)
    return True


def _publish(rows: DataFrame, table: str, version: int) -> None:
    """Write ``rows`` as a base, then name it with an empty folder of changes as the newest version."""
    name = f"{version}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{table}/base-{name}")
    record = rows.sparkSession.createDataFrame([(version, f"{table}/base-{name}", f"{table}/changes-{name}")], VERSIONS)
    record.coalesce(1).write.mode("append").json(f"{table}/versions")


def replace(rows: DataFrame, table: str) -> None:
    """Make ``rows`` the whole content of a table that takes no changes."""
    _publish(rows, table, _current(rows.sparkSession, table)[0] + 1)


def read_replaced(spark: SparkSession, table: str) -> DataFrame:
    """What ``replace`` wrote last."""
    return spark.read.parquet(_current(spark, table)[1])
