"""Tables stored in buckets by key, so that few keys are looked up without reading the whole table.

Rows lie in ``dest/data/added=<version>/bucket=<number>``; the bucket is a hash of the
primary key.  Each call of :meth:`BucketedTable.add` adds one version, which readers see whole once
it is listed under ``dest/published``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.model import PRIMARY_KEYS, SCHEMAS
from agora.sources.storage import new_version, publish, published_versions

ROWS_PER_BUCKET = 100_000
# Keys looked up are marked in this many words of 64 bits, which bounds what every task gets to know about them.
WORDS = 1 << 19


class BucketedTable:
    """Marketplace table ``name`` in ``n_buckets`` buckets by its primary key, stored under ``dest``.

    The number of buckets is part of the path, so a table opened with another number is not found.
    """

    def __init__(self, spark: SparkSession, name: str, dest: str, n_buckets: int):
        self.spark, self.name, self.n_buckets = spark, name, n_buckets
        self.key = PRIMARY_KEYS[name][0]
        self.dest = f"{dest.rstrip('/')}/{name}-{n_buckets}"

    @classmethod
    def create(cls, rows: DataFrame, name: str, dest: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> BucketedTable:
        """Store ``rows`` in as many buckets as give each about ``rows_per_bucket``."""
        table = cls(rows.sparkSession, name, dest, max(1, math.ceil(rows.count() / rows_per_bucket)))
        table.add(rows)
        return table

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets)).cast("int")

    def add(self, rows: DataFrame) -> None:
        """Add ``rows`` whose keys are not stored yet."""
        version = new_version()
        placed = rows.select(*SCHEMAS[self.name].names).withColumn("bucket", self._bucket())
        placed.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.dest}/data/added={version}")
        publish(self.spark, self.dest, version)

    def matching(self, rows: DataFrame) -> DataFrame:
        """The stored rows whose key is in ``rows``, and few others, for a join with ``rows``.

        Buckets that no key falls into are not read.  Keys that are spread over all buckets need all of
        them, so each key also marks one bit by its hash, and rows without a mark are left out
        where they are read.  A join then moves about as many rows as ``rows`` has, however large the table is.
        Bucket numbers and at most ``WORDS`` words of marks reach the driver.
        """
        versions = published_versions(self.spark, self.dest)
        if not versions:
            raise FileNotFoundError(f"no buckets stored under {self.dest}")
        keys = rows.where(F.col(self.key).isNotNull())
        wanted = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
        # Seeded, so that the marks of one bucket's keys are spread over all words.
        place = F.pmod(F.xxhash64(F.lit("mark"), self.key), F.lit(64 * WORDS))
        word, bit = F.floor(place / 64), (place % 64).cast("int")
        marks = keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark")).groupBy("word").agg(F.bit_or("mark").alias("marks"))
        marked = (word == F.col("word")) & (F.getbit("marks", bit) == 1)
        schema = SCHEMAS[self.name]
        stored = self.spark.read.schema(f"{schema.toDDL()}, added string, bucket int").parquet(f"{self.dest}/data")
        needed = stored.where(F.col("bucket").isin(wanted) & F.col("added").isin(versions))
        return needed.join(F.broadcast(marks), marked, "left_semi").select(*schema.names)
