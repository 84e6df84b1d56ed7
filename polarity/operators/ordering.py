"""Exact, seeded ranks without putting a whole group into one task.

A seeded 64-bit hash orders the rows of each group.  Its top bits name one of
``2**BUCKET_BITS`` buckets, so the order by hash is the order by (bucket, hash).
Rows are counted per (group, bucket); that table has at most
``groups * 2**BUCKET_BITS`` rows whatever the data size, and a window over it
gives each bucket the number of rows that come before it.  A row's rank is then
that offset plus its rank inside its bucket, which a window partitioned by
(group, bucket) computes on about ``1 / 2**BUCKET_BITS`` of the group.

The result depends only on the seed and the row keys, never on partitioning or
input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.session import cut_lineage

BUCKET_BITS = 16

# Bucket tables up to this many rows are broadcast to the join; larger ones
# take a shuffle join.  At about 40 bytes a row this stays near 80 MB.
BROADCAST_MAX_ROWS = 2_000_000


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the columns that changes with the seed."""
    return F.xxhash64(F.lit(seed), *cols)


def hash_bucket(h: Column) -> Column:
    """Top bits of the hash: monotone in the hash read as unsigned."""
    return F.shiftrightunsigned(h, 64 - BUCKET_BITS)


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS, checkpointed: bool = False) -> DataFrame:
    """Join a derived table whose row count is checked before it is broadcast.

    ``small`` is checkpointed once (it is usually an aggregate of ``big``), its
    rows are counted, and it is broadcast only within ``max_rows``; beyond that
    the planner's shuffle join applies.  ``checkpointed`` says the caller has
    already cut its lineage (needed when ``on`` refers to its columns).
    """
    if not checkpointed:
        small = cut_lineage(small)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str], prefix: str):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[prefix + c])
        cond = term if cond is None else cond & term
    return cond


def bucket_offsets(keyed: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows per (group, bucket) with the count of rows of earlier buckets."""
    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    g = Window.partitionBy(*group_cols)
    before = g.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (counts
            .withColumn("_before", F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)))
            .withColumn("_group_rows", F.sum("_in_bucket").over(g)))


def _attach_offsets(keyed: DataFrame, group_cols: list[str]) -> DataFrame:
    offsets = bucket_offsets(keyed, group_cols)
    prefix = "_o_"
    renamed = offsets.select(*[F.col(c).alias(prefix + c) for c in group_cols],
                             F.col("_bucket").alias(prefix + "_bucket"),
                             "_in_bucket", "_before", "_group_rows")
    small = cut_lineage(renamed)
    cond = _null_safe_on(keyed, small, group_cols, prefix) & \
        (keyed["_bucket"] == small[prefix + "_bucket"])
    joined = join_bounded(keyed, small, cond, checkpointed=True)
    return joined.drop(*[prefix + c for c in group_cols], prefix + "_bucket")


def _keyed(df: DataFrame, seed: int, key_cols: list[str | Column]) -> DataFrame:
    h = seeded_hash(seed, *key_cols)
    return df.withColumn("_hash", h).withColumn("_bucket", hash_bucket(F.col("_hash")))


def seeded_positions(df: DataFrame, group_cols: list[str], key_cols: list[str | Column],
                     seed: int, tie_cols: list[str] | None = None,
                     position_col: str = "position") -> DataFrame:
    """Number the rows of each group 0..n-1 in a seeded hash order.

    ``key_cols`` feed the hash; ``tie_cols`` order rows whose hashes are equal.
    """
    keyed = _attach_offsets(_keyed(df, seed, key_cols), group_cols)
    order = [F.col("_hash")] + [F.col(c) for c in (tie_cols or [])]
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    return (keyed
            .withColumn(position_col, F.col("_before") + F.row_number().over(w) - 1)
            .drop("_hash", "_bucket", "_in_bucket", "_before", "_group_rows"))


def seeded_head_flags(df: DataFrame, group_cols: list[str], key_cols: list[str | Column],
                      seed: int, head_size: Column, flag_col: str = "in_head",
                      tie_cols: list[str] | None = None) -> DataFrame:
    """Flag exactly ``head_size`` rows per group, the first ones in seeded hash order.

    ``head_size`` is an expression of ``_group_rows`` (the group's row count).
    Only the one bucket per group that straddles the cut is ranked row by row;
    all other buckets are decided from their offsets alone.
    """
    keyed = _attach_offsets(_keyed(df, seed, key_cols), group_cols)
    keyed = keyed.withColumn("_head", head_size)
    whole_in = F.col("_before") + F.col("_in_bucket") <= F.col("_head")
    whole_out = F.col("_before") >= F.col("_head")
    decided = (keyed.where(whole_in | whole_out)
               .withColumn(flag_col, whole_in))
    order = [F.col("_hash")] + [F.col(c) for c in (tie_cols or [])]
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    straddling = (keyed.where(~(whole_in | whole_out))
                  .withColumn(flag_col, F.col("_before") + F.row_number().over(w) <= F.col("_head")))
    helper = ["_hash", "_bucket", "_in_bucket", "_before", "_group_rows", "_head"]
    return decided.unionByName(straddling).drop(*helper)


# Distinct keys per range when running sums are split into ranges.
ROWS_PER_RANGE = 1_000_000


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                   descending: bool = True) -> DataFrame:
    """Running sums of ``sum_cols`` over ``order_col`` within each group, current row included.

    Adds ``{c}_running`` and ``{c}_total`` for every summed column.  Rows are
    range-partitioned by (group, order) into pieces of about ``ROWS_PER_RANGE``
    rows and the piece numbers are fixed by a checkpoint.  Each piece's totals
    form a small table whose window gives every piece the sums of the pieces
    before it; a window inside each piece adds the rest.  No task holds more
    than one piece, however many distinct keys a group has.  ``df`` is computed once.
    """
    df = cut_lineage(df)
    n_rows = df.count()
    pieces = max(1, -(-n_rows // ROWS_PER_RANGE))
    order = F.desc(order_col) if descending else F.asc(order_col)
    ranged = (df.repartitionByRange(pieces, *[F.col(c) for c in group_cols], order)
              .withColumn("_piece", F.spark_partition_id()))
    ranged = cut_lineage(ranged)
    piece_sums = ranged.groupBy(*group_cols, "_piece").agg(
        *[F.sum(c).alias(f"_piece_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_piece") \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = piece_sums.select(
        *group_cols, "_piece",
        *[F.coalesce(F.sum(f"_piece_{c}").over(before), F.lit(0)).alias(f"_before_{c}")
          for c in sum_cols],
        *[F.sum(f"_piece_{c}").over(whole).alias(f"{c}_total") for c in sum_cols])
    joined = join_bounded(ranged, offsets, [*group_cols, "_piece"])
    inside = Window.partitionBy(*group_cols, "_piece").orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for c in sum_cols:
        out = out.withColumn(f"{c}_running", F.col(f"_before_{c}") + F.sum(c).over(inside))
    return out.drop("_piece", *[f"_before_{c}" for c in sum_cols])
