"""Split documents into contiguous shards of nearly equal size in bytes.

Rows are laid out in key order over range partitions and the layout is
written down. Each partition's rows and bytes are added up, running sums over
those few totals give every partition its offset in the whole table, and a
row's place follows from its offset and its place within the partition. The
byte range is then cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.storage import new_folder

SHARDS = 16
#: Rows that one range partition should hold.
PARTITION_ROWS = 200_000


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, size, text_crc32, shard and slot of every row of docs.

    A row's size is its text's length in UTF-8 bytes plus one; a null text has
    none, and its checksum is that of an empty text. Shards follow the order
    of the key (null first; ties by checksum and size), so each is one range of
    it, and a row belongs to the shard in which its middle byte falls. Slots
    count the rows of a shard from 0. Repeated rows each get a slot of their
    own. With fewer rows than shards, some shards stay empty.
    """
    spark, size = docs.sparkSession, F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    rows = docs.select(F.col(key).alias("key"), size.alias("size"), F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("crc"))
    order = ("key", "crc", "size")
    partitions = max(1, -(-docs.count() // PARTITION_ROWS), spark.sparkContext.defaultParallelism)
    layout = new_folder(spark, "shards")
    # Written down because a range partition's limits come from a sample and could differ in a second run.
    rows.repartitionByRange(partitions, *order).withColumn("part", F.spark_partition_id()).write.parquet(layout)
    laid_out = spark.read.parquet(layout)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = laid_out.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    placed = (
        laid_out.withColumn("place", F.row_number().over(within) - 1)
        .withColumn("start", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(F.broadcast(offsets), "part")  # one row for each partition
        .withColumn("place", F.col("rows_before") + F.col("place"))
        .withColumn("shard", F.expr(f"cast((2 * (bytes_before + start) + size) * {shards} div (2 * all_bytes) as int)"))
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(  # one row for each shard
        F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document of the documents table."""
    sharded = shard_by_bytes(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
