"""A static table saved in hash buckets of its key, to which batches are joined where it lies.

Only the batch moves: its rows go to the buckets of their keys.  The static table is read
bucket by bucket and never shuffled or sorted again, and a batch of few rows reads only
the buckets that it needs.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.columns import quoted
from parcelframe.operators.small import collect_if_small
from parcelframe.session import files_size, new_version_name

# One bucket for this many bytes of input, at most MOST_BUCKETS.
BYTES_PER_BUCKET = 16 * 1024 * 1024
MOST_BUCKETS = 4096
# Batches of at most this many rows name their keys, so that Spark leaves out the other buckets.
FEW_ROWS = 1000


def _unnamed(spark: SparkSession, name: str) -> DataFrame:
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


@dataclass(frozen=True)
class Buckets:
    table: DataFrame
    key: str
    count: int
    path: str

    @classmethod
    def write(cls, df: DataFrame, key: str, root: str, count: int | None, source: DataFrame) -> "Buckets":
        """Save ``df``, each bucket by one task; without a ``count`` the size of ``source``'s files sets it."""
        spark = df.sparkSession
        count = count or int(min(MOST_BUCKETS, max(1, math.ceil(files_size(spark, source.inputFiles()) / BYTES_PER_BUCKET))))
        path = f"{root}/{new_version_name()}"
        if count == 1:
            df.write.parquet(path)
            return cls(spark.read.schema(df.schema).parquet(path), key, count, path)
        # Spark keeps buckets for named tables only; the name goes at once, the files stay.
        name = f"static_{uuid.uuid4().hex}"
        df.repartition(count, quoted(key)).write.bucketBy(count, key).format("parquet").option("path", path).saveAsTable(name)
        return cls(_unnamed(spark, name), key, count, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str, schema: T.StructType, key: str, count: int) -> "Buckets":
        """The table that ``write`` saved at ``path``."""
        if count == 1:
            return cls(spark.read.schema(schema).parquet(path), key, count, path)
        name = f"static_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {count} BUCKETS "
                  "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'")
        return cls(_unnamed(spark, name), key, count, path)

    def joined(self, batch: DataFrame, how: str) -> DataFrame:
        """``batch`` joined to the table on the key, ``how`` seen from the batch."""
        if self.count == 1:
            return batch.join(self.table, self.key, how)
        rows = collect_if_small(batch.select(self.key), FEW_ROWS)
        table = self.table
        if rows is not None:
            table = table.where(F.col(self.key).isin(sorted({r[0] for r in rows if r[0] is not None})))
        return batch.hint("shuffle_hash").join(table, self.key, how)
