"""Deal rows out into shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinledger.llm.storage import stored

#: Bytes of a shard, at most.
SHARD_BYTES = 64 << 20
#: Bits by which open buckets are looked at together.
STEP = 10
#: Bits of an address: half from the key, half from the row's own number.
BITS = 120


def _address(key: Column) -> Column:
    """The key's hash as a string of bits, followed by that of the row's number.

    Rows with one key share the first half, so only a key that outgrows a shard is split by rows.
    """
    def bits(hashed: Column) -> Column:
        return F.substring(F.lpad(F.bin(hashed), 64, "0"), 1, BITS // 2)
    return F.concat(bits(F.xxhash64(key)), bits(F.xxhash64(F.monotonically_increasing_id())))


def row_bytes(rows: DataFrame) -> Column:
    """Bytes of a whole row: of its texts with their lengths, its numbers, and nested values as JSON."""
    def bytes_of(field: T.StructField) -> Column:
        column = F.col(f"`{field.name.replace('`', '``')}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.coalesce(F.octet_length(column), F.lit(0)) + 4
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
            return F.octet_length(F.to_json(F.struct(column))) + 4
        return F.lit(16 if isinstance(field.dataType, T.DecimalType) else 8)
    return sum((bytes_of(x).cast("long") for x in rows.schema), F.lit(0).cast("long"))


def shards(rows: DataFrame, key: str, size: Column | None = None, limit: int = SHARD_BYTES) -> DataFrame:
    """Return every row with all its columns, its ``n_bytes`` and its ``shard``.

    ``size`` gives the bytes of a row, if not those of all its columns. Own columns with the names of
    the added ones are replaced.
    A shard is named by the leading bits of its rows' addresses. A bucket over ``limit`` is split on
    one more bit, again and again, and all others are left alone; so a shard is over the limit only
    if it consists of a single row. A null size counts as 0 and all null keys as one key. An only
    bucket has the empty name.
    """
    size = row_bytes(rows) if size is None else size
    kept = [F.col(f"`{c.replace('`', '``')}`") for c in rows.columns if c not in ("n_bytes", "shard")]
    rows = stored(rows.select(F.struct(*kept).alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("n_bytes"),
                              _address(F.col(key)).alias("address")), "addresses")
    open_, directory = rows, None
    for depth in range(0, BITS, STEP):
        low = depth + (depth > 0)
        cells = open_.groupBy(F.substring("address", 1, depth + STEP).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n"))
        buckets = (cells.select("n_bytes", "n", F.explode(F.transform(
            F.sequence(F.lit(low), F.lit(depth + STEP)), lambda d: F.col("cell").substr(F.lit(1), d)))
            .alias("shard")).groupBy("shard").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n")))
        fits = buckets.where((F.col("n_bytes") <= limit) | (F.col("n") == 1)).select("shard")
        # a bucket below one that fits is never made
        parent = F.expr("substring(shard, 1, length(shard) - 1)")
        over = buckets.where((F.col("n_bytes") > limit) & (F.col("n") > 1)).select(F.col("shard").alias("up"))
        made = stored(fits.join(over, parent == F.col("up"), "left").where(
            F.col("up").isNotNull() | (F.length("shard") == low)).select("shard"), "directory")
        directory = made if directory is None else directory.union(made)
        left = stored(over.where(F.length("up") == depth + STEP), "oversized")
        if left.isEmpty():
            break
        open_ = rows.join(left, F.substring("address", 1, depth + STEP) == F.col("up"), "left_semi")
    lengths = [r[0] for r in directory.select(F.length("shard")).distinct().collect()]
    prefixes = F.array(*[F.substring("address", 1, n) for n in sorted(lengths)]).cast("array<string>")
    return (rows.withColumn("shard", F.explode(prefixes)).join(directory, "shard")
            .select("row.*", "n_bytes", "shard"))


def write_shards(rows: DataFrame, key: str, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the rows to a new folder of Parquet files, with a folder ``shard=s<name>`` for each shard.

    The letter keeps names such as ``01`` and ``001`` from being read back as one number.
    """
    dealt = shards(rows, key, limit=limit).drop("n_bytes").withColumn("shard", F.concat(F.lit("s"), "shard"))
    dealt.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table dealt out into shards by doc_id."""
    return shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
