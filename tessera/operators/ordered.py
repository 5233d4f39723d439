"""Position and neighbour values along an ordered sequence, skew-safe.

``sequence_window`` gives each row its position in its group (from the start
and from the end), the group size, and columns of the previous and next row.
A plain ``Window.partitionBy(keys)`` would send every row of one key to one
task, and a window with no key at all would send the whole table there. Here
a group with more than ``rows_per_slice`` rows is cut into contiguous slices
at quantiles of its first ordering column, so outliers do not widen them; each
slice is windowed on its own task, and a small per-slice summary (row count,
first and last row) fixes up positions and neighbours across slice borders.
There are fewer large groups than rows divided by ``rows_per_slice``, and at
most about twice as many slices, so their summary is broadcast; everything else
stays partitioned. Finding the large groups is one aggregation whose result
comes to the driver; when no group is too large, the plan is a plain window.
Rows that are equal in the first ordering column stay in one slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = str | Column

_ALL = "_seq_all"
_SLICE = "_seq_slice"
_HOT = "_seq_hot"
# Quantiles kept per large group; between two of them slices have equal widths.
_QUANTILES = 500


def _order_cols(order: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _as_number(df: DataFrame, name: str) -> Column:
    """A number that never decreases when ``name`` increases."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        # From its fields: a cast would go through the session's time zone.
        return (F.unix_date(F.to_date(c)) * 86400.0 + F.hour(c) * 3600 + F.minute(c) * 60
                + F.date_part(F.lit("SECOND"), c).cast("double"))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.NumericType):
        return c.cast("double")
    raise TypeError(f"cannot slice on column {name} of type {dtype}")


def sequence_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    *,
    number: str | None = None,
    number_from_end: str | None = None,
    group_size: str | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    latest_non_null: Mapping[str, str] | None = None,
    first_non_null: Mapping[str, str] | None = None,
    latest_before: Mapping[str, str] | None = None,
    running_sum: Mapping[str, str] | None = None,
    group_sum: Mapping[str, str] | None = None,
    split_on: str | None = None,
    descending: bool = False,
    drop_copies_by: Sequence[str] | None = None,
    rows_per_slice: int = 4_000_000,
) -> DataFrame:
    """Add ordered-sequence columns to ``df``.

    ``keys`` name the groups (empty for the whole table); ``order`` must be a
    total order within a group. ``number`` receives ``row_number`` (from 1),
    ``number_from_end`` the position counted from the last row,
    ``group_size`` the number of rows in the group, ``previous`` maps output
    names to columns taken from the row before (``lag``), ``following`` to
    columns from the row after (``lead``). ``latest_non_null`` and
    ``first_non_null`` map output names to the latest, and the earliest,
    non-null value of a column up to and including the row (fill-forward
    and fill-from-first); ``latest_before`` the latest non-null value of the rows
    before this one; ``running_sum`` maps output names to the sum of a
    column over the rows up to and including this one, ``group_sum`` to its
    sum over the whole group. Across slices they are carried by the summary.

    ``split_on`` names the first ordering column (numeric, date or timestamp);
    when given, large groups are sliced on it as described above. Set
    ``descending`` when that column is sorted descending in ``order``.

    ``drop_copies_by`` names columns that identify exact copies (which the
    total order places next to each other): a row equal in them to the row
    before it is dropped first. This removes repeats inside the same shuffle
    and sort the window needs anyway, instead of a separate shuffle.
    """
    previous = dict(previous or {})
    following = dict(following or {})
    fills = {"last": dict(latest_non_null or {}), "first": dict(first_non_null or {}),
             "before": dict(latest_before or {}),
             "sum": dict(running_sum or {}), "total": dict(group_sum or {})}
    order_cols = _order_cols(order)
    keys = list(keys)
    base = df
    if not keys:
        base = base.withColumn(_ALL, F.lit(0))
        keys = [_ALL]

    copies = list(drop_copies_by or [])
    if split_on is not None:
        pos = _as_number(base, split_on)
        if descending:
            pos = -pos
    if split_on is not None and keys != [_ALL]:
        # One aggregation finds the groups too large for one task; when there
        # are none, the plain window is the whole plan.
        sliced = _slice_hot_groups(base, keys, pos, rows_per_slice)
        if sliced is None:
            split_on = None
        else:
            base = sliced
    elif split_on is not None:
        # The whole table is one group: its row count decides whether it needs
        # slicing at all; if it fits one task the plain window is used.
        n = base.count()
        if n <= rows_per_slice:
            split_on = None
        else:
            base = _slice_whole_table(base, pos, n, rows_per_slice)
    if split_on is None:
        out = _plain(base, keys, order_cols, number, number_from_end,
                     group_size, previous, following, fills, copies)
    else:
        out = _sliced(base, keys, order_cols, number, number_from_end,
                      group_size, previous, following, fills, copies)
    produced = [c for c in (number, number_from_end, group_size) if c]
    produced += [*previous, *following, *fills["last"], *fills["first"],
                 *fills["before"], *fills["sum"], *fills["total"]]
    return out.select(*[c for c in df.columns if c not in produced], *produced)


def _without_copies(df: DataFrame, w, copies: list[str]) -> DataFrame:
    if not copies:
        return df
    ident = F.struct(*[F.col(c) for c in copies])
    same = F.coalesce(F.lag(ident).over(w) == ident, F.lit(False))
    return df.withColumn("_seq_copy", same).where(~F.col("_seq_copy")) \
             .drop("_seq_copy")


def _plain(df, keys, order_cols, number, number_from_end, group_size,
           previous, following, fills, copies) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    df = _without_copies(df, w, copies)
    whole = Window.partitionBy(*keys)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    cols: dict[str, Column] = {}
    for out, src in fills["last"].items():
        cols[out] = F.last(src, ignorenulls=True).over(so_far)
    for out, src in fills["first"].items():
        cols[out] = F.first(src, ignorenulls=True).over(so_far)
    for out, src in fills["before"].items():
        cols[out] = F.last(src, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1))
    for out, src in fills["sum"].items():
        cols[out] = F.sum(src).over(so_far)
    for out, src in fills["total"].items():
        cols[out] = F.sum(src).over(whole)
    for out, src in previous.items():
        cols[out] = F.lag(src).over(w)
    for out, src in following.items():
        cols[out] = F.lead(src).over(w)
    if number or number_from_end:
        cols[number or "_seq_rn"] = F.row_number().over(w)
    if group_size or number_from_end:
        cols[group_size or "_seq_n"] = F.count(F.lit(1)).over(whole)
    out = df.withColumns(cols)
    if number_from_end:
        out = out.withColumn(
            number_from_end,
            F.col(group_size or "_seq_n") - F.col(number or "_seq_rn") + 1)
    return out.drop(*[c for c in ("_seq_rn", "_seq_n") if c in out.columns])


def _quantiles(pos: Column) -> Column:
    return F.percentile_approx(pos, [i / _QUANTILES for i in range(_QUANTILES + 1)], 10_000)


def _slice_hot_groups(df, keys, pos, rows_per_slice):
    """Slice numbers for the rows of groups too large for one task.

    One aggregation finds the groups with more than ``rows_per_slice`` rows, a
    second one takes the quantiles of the slicing column in these groups only.
    Both results are short lists. Returns None when no group needs splitting.
    """
    large = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > rows_per_slice).collect())
    if not large:
        return None
    fields = [df.schema[k] for k in keys]
    same = lambda other: reduce(and_, [F.col(k).eqNullSafe(other[f"_hot_{k}"]) for k in keys])
    schema = T.StructType([*[T.StructField(f"_hot_{f.name}", f.dataType) for f in fields],
                           T.StructField("_n", T.LongType())])
    found = df.sparkSession.createDataFrame([tuple(r) for r in large], schema)
    named = [c for c in found.columns if c != "_n"]
    quantiles = (df.select(*keys, pos.alias("_pos")).join(F.broadcast(found), same(found))
                   .groupBy(*named, "_n").agg(_quantiles(F.col("_pos")).alias("_q")).collect())
    hot = df.sparkSession.createDataFrame(
        [tuple(r) for r in quantiles],
        schema.add("_q", T.ArrayType(T.DoubleType())))
    return (df.join(F.broadcast(hot), same(hot), "left")
              .withColumn(_HOT, F.col("_n").isNotNull())
              .withColumn(_SLICE, F.when(F.col(_HOT), _slice_of(
                  pos, F.col("_q"), F.ceil(F.col("_n") / rows_per_slice)))
                  .otherwise(F.lit(0)))
              .drop(*named, "_n", "_q"))


def _slice_whole_table(df, pos, n, rows_per_slice):
    """Slice numbers when the whole table is one group too large for a task.

    The quantiles enter the plan as literals, which need no join and give the
    same slices in every branch of the plan.
    """
    cuts = df.agg(_quantiles(pos).alias("q")).first()["q"]
    return df.withColumns({_HOT: F.lit(True), _SLICE: _slice_of(
        pos, F.lit(cuts or []).cast("array<double>"), F.lit(-(-n // rows_per_slice)))})


def _slice_of(pos: Column, cuts: Column, slices: Column) -> Column:
    """The slice of ``pos``: its share of the rows, read off the quantiles.

    A binary search finds the last quantile not above ``pos``; between it and
    the next one the share grows evenly. Never decreases when ``pos`` grows.
    """
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(_QUANTILES.bit_length()))])
    last = F.reduce(steps, F.lit(-1), lambda at, step: F.when(
        F.get(cuts, at + step) <= pos, at + step).otherwise(at))
    between = F.when(last < 0, 1.0).otherwise(F.coalesce(
        (pos - F.get(cuts, last)) / (F.get(cuts, last + 1) - F.get(cuts, last)), F.lit(0.0)))
    share = (last + between) / _QUANTILES
    return F.when(pos.isNotNull(), F.least(F.floor(share * slices), slices - 1)).cast("int")


def _sliced(df, keys, order_cols, number, number_from_end, group_size,
            previous, following, fills, copies) -> DataFrame:
    """Windows per slice, fixed up across slices by a per-slice summary."""
    sliced = df  # slice numbers are already attached
    # What came before a slice is what the slices before it end with.
    fills = {**fills, "last": fills["last"] | {
        f"_upto_{o}": s for o, s in fills["before"].items()}}

    part = [*keys, _SLICE]
    w = Window.partitionBy(*part).orderBy(*order_cols)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    local = _without_copies(sliced, w, copies).withColumns({
        "_rn": F.row_number().over(w),
        "_cnt": F.count(F.lit(1)).over(Window.partitionBy(*part)),
        **{f"_lag_{o}": F.lag(s).over(w) for o, s in previous.items()},
        **{f"_lead_{o}": F.lead(s).over(w) for o, s in following.items()},
        **{f"_fl_{o}": F.last(s, ignorenulls=True).over(so_far)
           for o, s in fills["last"].items()},
        **{f"_ff_{o}": F.first(s, ignorenulls=True).over(so_far)
           for o, s in fills["first"].items()},
        **{f"_fb_{o}": F.last(s, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, -1))
           for o, s in fills["before"].items()},
        **{f"_fs_{o}": F.sum(s).over(so_far) for o, s in fills["sum"].items()},
        **{f"_gs_{o}": F.sum(s).over(Window.partitionBy(*part))
           for o, s in fills["total"].items()},
    })

    # One row per slice of a hot group: its size, first and last row.
    first_struct = F.struct(*[F.col(s).alias(o) for o, s in following.items()]
                            or [F.lit(0).alias("_unused")])
    last_struct = F.struct(*[F.col(s).alias(o) for o, s in previous.items()]
                           or [F.lit(0).alias("_unused")])
    # At a slice's last row the running fills hold the slice's latest and
    # earliest non-null values.
    tail_struct = F.struct(*[F.col(f"_fl_{o}").alias(f"l_{o}") for o in fills["last"]],
                           *[F.col(f"_ff_{o}").alias(f"f_{o}") for o in fills["first"]],
                           *[F.col(f"_fs_{o}").alias(f"s_{o}") for o in fills["sum"]],
                           *[F.col(f"_gs_{o}").alias(f"g_{o}") for o in fills["total"]],
                           F.lit(0).alias("_unused"))
    # The hot-group test comes after the aggregation: a filter on it below
    # would let the optimizer turn the slicing join into an inner join, and
    # this branch could then no longer reuse the main branch's shuffle. Only
    # slice edges (at most two rows per slice) are aggregated here.
    edges = (local.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_cnt")))
                  .groupBy(*part)
                  .agg(F.max(_HOT).alias("_is_hot"),
                       F.max("_cnt").alias("_scnt"),
                       F.max(F.when(F.col("_rn") == 1, first_struct)).alias("_first"),
                       F.max(F.when(F.col("_rn") == F.col("_cnt"), last_struct))
                        .alias("_last"),
                       F.max(F.when(F.col("_rn") == F.col("_cnt"), tail_struct))
                        .alias("_tail"))
                  .where(F.col("_is_hot")))
    sw = Window.partitionBy(*keys).orderBy(_SLICE)
    summary = edges.select(
        *part,
        F.coalesce(F.sum("_scnt").over(
            sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         .alias("_sq_offset"),
        F.sum("_scnt").over(Window.partitionBy(*keys)).alias("_sq_total"),
        F.lag("_last").over(sw).alias("_prev_last"),
        F.lead("_first").over(sw).alias("_next_first"),
        *[F.last(F.col("_tail").getField(f"l_{o}"), ignorenulls=True)
          .over(sw.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_cl_{o}")
          for o in fills["last"]],
        *[F.first(F.col("_tail").getField(f"f_{o}"), ignorenulls=True)
          .over(sw.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_cf_{o}")
          for o in fills["first"]],
        *[F.sum(F.col("_tail").getField(f"s_{o}"))
          .over(sw.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_cs_{o}")
          for o in fills["sum"]],
        *[F.sum(F.col("_tail").getField(f"g_{o}"))
          .over(Window.partitionBy(*keys)).alias(f"_ct_{o}")
          for o in fills["total"]])

    # A null-safe condition: a plain equi-join would make the optimizer push
    # "key is not null" into the summary branch, and that branch could then no
    # longer reuse the main branch's shuffle of the rows.
    summary = summary.withColumnsRenamed({c: f"_sum_{c}" for c in part})
    cond = None
    for c in part:
        eq = local[c].eqNullSafe(summary[f"_sum_{c}"])
        cond = eq if cond is None else cond & eq
    out = (local.join(F.broadcast(summary), on=cond, how="left")
                .drop(*[f"_sum_{c}" for c in part]))
    rn = F.col("_rn") + F.coalesce(F.col("_sq_offset"), F.lit(0))
    size = F.coalesce(F.col("_sq_total"), F.col("_cnt"))
    cols: dict[str, Column] = {}
    if number:
        cols[number] = rn
    if group_size:
        cols[group_size] = size
    if number_from_end:
        cols[number_from_end] = size - rn + 1
    for o in previous:
        cols[o] = F.when(F.col(_HOT) & (F.col("_rn") == 1),
                         F.col("_prev_last").getField(o)) \
                   .otherwise(F.col(f"_lag_{o}"))
    for o in following:
        cols[o] = F.when(F.col(_HOT) & (F.col("_rn") == F.col("_cnt")),
                         F.col("_next_first").getField(o)) \
                   .otherwise(F.col(f"_lead_{o}"))
    for o in fills["last"]:
        cols[o] = F.coalesce(F.col(f"_fl_{o}"), F.col(f"_cl_{o}"))
    for o in fills["first"]:
        cols[o] = F.coalesce(F.col(f"_cf_{o}"), F.col(f"_ff_{o}"))
    for o in fills["before"]:
        cols[o] = F.coalesce(F.col(f"_fb_{o}"), F.col(f"_cl__upto_{o}"))
    for o in fills["sum"]:
        carried = F.col(f"_cs_{o}")
        local_sum = F.col(f"_fs_{o}")
        cols[o] = F.when(carried.isNull(), local_sum).when(
            local_sum.isNull(), carried).otherwise(local_sum + carried)
    for o in fills["total"]:
        cols[o] = F.coalesce(F.col(f"_ct_{o}"), F.col(f"_gs_{o}"))
    helper = ["_rn", "_cnt", "_sq_offset", "_sq_total", "_prev_last", "_next_first",
              _HOT, _SLICE,
              *[f"_lag_{o}" for o in previous], *[f"_lead_{o}" for o in following],
              *[f"_{p}_{o}" for o in fills["last"] for p in ("fl", "cl")],
              *[f"_{p}_{o}" for o in fills["first"] for p in ("ff", "cf")],
              *[f"_{p}_{o}" for o in fills["sum"] for p in ("fs", "cs")],
              *[f"_{p}_{o}" for o in fills["total"] for p in ("gs", "ct")]]
    return out.withColumns(cols).drop(*helper)
