"""Building blocks shared by the operators: key filters, counts, first and
latest rows per key, and dense numbering.

All of them are plain DataFrame plans. Counting and picking a first or
latest row use aggregates with a partial (map-side) step, so a key that
holds a large share of the rows is reduced on every executor before the
shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.session import checkpoint_root


def having_key(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals some ``parents.id`` (a semi-join)."""
    keys = parents.select(F.col("id").alias("_key"))
    return df.join(keys, df[column] == keys["_key"], "left_semi")


def lacking_key(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals no ``parents.id`` (null counts as missing)."""
    keys = parents.select(F.col("id").alias("_key"))
    return df.join(keys, df[column] == keys["_key"], "left_anti")


def count_by(df: DataFrame, key: str, name: str, alias: str | None = None) -> DataFrame:
    """Row count per value of ``key``, named ``name``."""
    return df.groupBy(F.col(key).alias(alias or key)).agg(F.count(F.lit(1)).alias(name))


def one_of_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys``, where rows equal in them are copies.

    Text rides along in the rows; only the keys are compared.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("_copy", place).filter(F.col("_copy") == 1).drop("_copy")


def _picked_per_key(df: DataFrame, key: str, order: str, pick) -> DataFrame:
    """Rows of ``df`` whose ``order`` is the one that ``pick`` (a minimum or maximum) finds for their ``key``.

    The aggregate sees numbers only and has a map-side step, so a key with many
    rows isn't gathered on one task; the rows with their text are joined to it.
    """
    picked = df.groupBy(F.col(key).alias("_key")).agg(pick(order).alias("_order"))
    return df.join(picked, (df[key] == picked["_key"]) & (df[order] == picked["_order"])).drop("_key", "_order")


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """For each ``key``, the row with the lowest ``order``, which must be unique."""
    return _picked_per_key(df, key, order, F.min)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """For each ``key``, the row with the highest ``order``; rows equal in both are copies and count once."""
    return one_of_copies(_picked_per_key(df, key, order, F.max), [key, order])


def all_of(conditions: list[Column]) -> Column:
    result = conditions[0]
    for condition in conditions[1:]:
        result = result & condition
    return result


def any_null(columns: list[str]) -> Column:
    result = F.col(columns[0]).isNull()
    for name in columns[1:]:
        result = result | F.col(name).isNull()
    return result


def number_in_order(df: DataFrame, order: str | list[str], name: str = "position", parts: int | None = None) -> DataFrame:
    """Number the rows 1, 2, 3, ... by ascending ``order`` (one column or several; unique).

    A global ``row_number`` would run on a single partition. Instead the rows
    are range-sorted across partitions, each row gets its position inside its
    partition, and a running total of the partition sizes (one row per
    partition, so a bounded table) gives every partition its offset. The
    numbering depends only on the order of ``order``, never on how the data is
    split. The sorted rows are checkpointed so retries see the same layout.

    A task sorts one partition. ``parts`` sets their number, for rows too large
    for the session's usual one.
    """
    checkpoint_root(df.sparkSession)
    mark = "_mark"
    columns = [order] if isinstance(order, str) else list(order)
    ranges = df.orderBy(*columns) if parts is None else df.repartitionByRange(parts, *columns).sortWithinPartitions(*columns)
    sorted_rows = ranges.withColumn(mark, F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col(mark), 33)
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    local = F.col(mark).bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(name, F.col("_offset") + local + F.lit(1)).drop(mark, "_part", "_offset")


def running_total(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: per group of ``keys``, the sum of ``value`` over rows with a smaller ``order``.

    A window partitioned by the group would put a group holding a third of
    the rows on one task. Instead rows are range-sorted by (keys, order), so a
    large group spreads over many partitions; sums run inside each
    (partition, group) chunk, and each chunk adds the totals of the group's
    earlier chunks (a table with one row per chunk). Null keys group
    together.
    """
    checkpoint_root(df.sparkSession)
    mark = "_rt_mark"
    sorted_rows = df.orderBy(*keys, order).withColumn(mark, F.monotonically_increasing_id()).checkpoint()
    chunked = sorted_rows.withColumn("_rt_part", F.shiftright(F.col(mark), 33))
    inside = Window.partitionBy("_rt_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_rt_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    chunks = chunked.groupBy("_rt_part", *keys).agg(F.sum(value).alias("_rt_chunk"))
    earlier = Window.partitionBy(*keys).orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(*[F.col(k).alias(f"_rt_k_{k}") for k in keys], F.col("_rt_part").alias("_rt_p"),
                            F.coalesce(F.sum("_rt_chunk").over(earlier), F.lit(0)).alias("_rt_before"))
    cond = local["_rt_part"] == offsets["_rt_p"]
    for k in keys:
        cond = cond & local[k].eqNullSafe(offsets[f"_rt_k_{k}"])
    joined = local.join(offsets, cond, "inner")
    return joined.withColumn(name, F.col("_rt_before") + F.col("_rt_local")).drop(
        mark, "_rt_part", "_rt_local", "_rt_p", "_rt_before", *[f"_rt_k_{k}" for k in keys])
