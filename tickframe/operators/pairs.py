"""Operators over pairs of symbols: date alignment, per-symbol lookups and correlation.

Pairwise work is quadratic in the number of symbols, so it is split by
symbol *blocks*: every symbol hashes to one of ``NB`` blocks, and each task
handles one pair of blocks. A row is copied once per block pair it takes
part in (``NB`` copies), which bounds every task by the size of two blocks,
however many rows one trading date or one symbol holds.

Correlation does not materialise the aligned pairs at all. Rows are first
reduced to per-(symbol, date) count, sum and sum of squares of the value
centred on the symbol's mean, packed into one row of arrays per symbol; for two
blocks the pair sums over shared dates are then matrix products of dense
(date x symbol) arrays, computed with numpy inside ``applyInArrow``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.stats import join_per_key
from tickframe.session import checkpoint_root

# Symbols per block where a task pairs two blocks over a few years of dates:
# 1,024 symbols over three years are about 6 MB per dense (date x symbol) array.
BLOCK_SIZE = 1024


def _keys(key: str | Sequence[str] | None) -> list[str]:
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


# Fewest symbols per block when blocks are added only to fill idle cores.
MIN_BLOCK_SIZE = 16


def block_count(symbols: DataFrame, sym: str = "sym", block_size: int = BLOCK_SIZE,
                fill_cores: bool = False) -> int:
    """Number of symbol blocks for the pairwise operators.

    Blocks hold at most ``block_size`` symbols. With ``fill_cores``, blocks
    are added until the block pairs can keep every core busy, as long as a
    block keeps at least ``MIN_BLOCK_SIZE`` symbols (each extra block copies
    every row once more, so this pays only for compute-heavy kernels).
    """
    k = symbols.select(sym).distinct().count()
    blocks = max(1, math.ceil(k / block_size))
    if fill_cores:
        cores = symbols.sparkSession.sparkContext.defaultParallelism
        by_cores = 1
        while by_cores * (by_cores + 1) // 2 < cores:
            by_cores += 1
        blocks = max(blocks, min(by_cores, k // MIN_BLOCK_SIZE))
    return blocks


def symbol_block(sym: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(sym), F.lit(blocks)).cast("int")


def _replicate_to_block_pairs(df: DataFrame, blocks: int) -> DataFrame:
    """Copy each row to every unordered block pair (bi <= bj) that contains its block."""
    j = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return (df.select("*", j.alias("_j"))
            .withColumn("_bi", F.least("_b", "_j"))
            .withColumn("_bj", F.greatest("_b", "_j"))
            .drop("_j"))


# Rows of one date that are joined in one task.
DATE_ROWS = 1 << 14


def align_pairs(bars: DataFrame, value: str = "close", group: str | Sequence[str] | None = None,
                date: str = "trade_date", blocks: int | None = None) -> DataFrame:
    """Every combination of two rows of different symbols on the same date.

    Rows with a null value are skipped; ``sym1 < sym2`` by code point.
    ``group`` adds columns that must also match (such as market). Dates are
    joined apart from each other. Only where one holds more than ``DATE_ROWS``
    rows are symbols dealt into blocks, and the date is spread over
    ``blocks * (blocks + 1) / 2`` tasks, to each of which a row is copied.
    """
    groups = _keys(group)
    rows = bars.where(F.col(value).isNotNull()).select(*groups, "sym", date, F.col(value).alias("v"))
    if blocks is None:
        most = rows.groupBy(*groups, date).count().agg(F.max("count")).first()[0] or 0
        blocks = max(1, math.ceil(most / DATE_ROWS))
    nb = blocks
    rows = _replicate_to_block_pairs(rows.withColumn("_b", symbol_block(F.col("sym"), nb)), nb)
    left = rows.select(*[F.col(g) for g in groups], F.col(date), F.col("_bi"), F.col("_bj"),
                       F.col("_b").alias("_b1"), F.col("sym").alias("sym1"), F.col("v").alias("x"))
    right = rows.select(*[F.col(g) for g in groups], F.col(date), F.col("_bi"), F.col("_bj"),
                        F.col("_b").alias("_b2"), F.col("sym").alias("sym2"), F.col("v").alias("y"))
    on = [*groups, date, "_bi", "_bj"]
    joined = left.join(right, on).where(
        (F.col("sym1") < F.col("sym2"))
        & ((F.col("_b1") != F.col("_b2")) | (F.col("_bi") == F.col("_bj"))))
    return joined.select(*groups, "sym1", "sym2", date, "x", "y")


def symbol_moments(bars: DataFrame, value: str, key: str | Sequence[str] = "sym") -> DataFrame:
    """Per-symbol count, min, max, mean and sample deviation of non-null values."""
    keys = _keys(key)
    x = F.col(value).cast("double")
    return bars.where(x.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"))


def attach_stats(bars: DataFrame, value: str = "close", date: str = "trade_date") -> DataFrame:
    """Every non-null value with its symbol's minimum, maximum and mean."""
    stats = symbol_moments(bars, value).select(
        "sym", F.col("min").alias("min_price"), F.col("max").alias("max_price"),
        F.col("mean").alias("mean_price"))
    rows = bars.where(F.col(value).isNotNull()).select("sym", date, F.col(value).alias(value))
    return join_per_key(rows, stats, ["sym"], date, value)


def standardize(bars: DataFrame, value: str = "close", date: str = "trade_date") -> DataFrame:
    """Every non-null value with its z-score against its symbol's mean and sample SD."""
    stats = symbol_moments(bars, value).select("sym", "mean", "sd")
    rows = bars.where(F.col(value).isNotNull()).select("sym", date, F.col(value).alias(value))
    z = F.when(F.col("sd") > 0, (F.col(value) - F.col("mean")) / F.col("sd"))
    return join_per_key(rows, stats, ["sym"], date, value).select("sym", date, value, z.alias("z"))


def pair_stats(bars: DataFrame, value: str = "close", blocks: int | None = None) -> DataFrame:
    """Every ordered pair of symbols (self-pairs included) with both means and SDs.

    The k^2 output is built by an equi-join on (left block, right block):
    each symbol row is copied to the ``blocks`` block pairs it belongs to, so
    the output is spread over ``blocks^2`` tasks.
    """
    stats = symbol_moments(bars, value).select("sym", "mean", "sd")
    if blocks is None:
        checkpoint_root(bars.sparkSession)
        stats = stats.checkpoint(eager=True)
    nb = blocks or block_count(stats)
    stats = stats.withColumn("_b", symbol_block(F.col("sym"), nb))
    other = F.explode(F.sequence(F.lit(0), F.lit(nb - 1)))
    left = stats.select(F.col("sym").alias("sym1"), F.col("mean").alias("mean1"),
                        F.col("sd").alias("sd1"), F.col("_b").alias("_l"), other.alias("_r"))
    right = stats.select(F.col("sym").alias("sym2"), F.col("mean").alias("mean2"),
                         F.col("sd").alias("sd2"), other.alias("_l"), F.col("_b").alias("_r"))
    return (left.join(right, ["_l", "_r"])
            .select("sym1", "sym2", "mean1", "mean2", "sd1", "sd2"))


# ---------------------------------------------------------------------------
# Correlation by block Gram products
# ---------------------------------------------------------------------------

# Share of a sum of squares below which the spread left of it is too inexact.
_CANCELLED = 1e-6
# Symbols per block. Series are copied once per block, so blocks are as large as a task can hold packed.
SERIES_BLOCK = 4096
# Symbols whose series a task unpacks at a time, from either of its blocks.
_SERIES_AT_ONCE = 1024
# Dates whose values a task holds as dense arrays at a time, and symbols whose pairs it returns at a time.
_DATES_AT_ONCE = 256
_SYMBOLS_AT_ONCE = 64


def _pack(values: np.ndarray) -> bytes:
    """Numbers in few bytes, without loss. Prices and volumes are stored as whole numbers of their last decimal."""
    scale = 0
    for decimals in (1, 100, 10_000):
        with np.errstate(over="ignore", invalid="ignore"):
            whole = np.rint(values * decimals)
            if (np.abs(whole) < 2 ** 53).all() and (whole / decimals == values).all():
                scale, values = decimals, whole.astype("int64")
                break
    # Bytes of equal weight lie together, as the high ones hardly differ.
    planes = np.ascontiguousarray(values).view("uint8").reshape(-1, 8).T.tobytes()
    return scale.to_bytes(2, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``_pack`` was given."""
    planes = pa.decompress(packed[2:], 8 * n, "zstd", asbytes=True)
    values = np.ascontiguousarray(np.frombuffer(planes, "uint8").reshape(8, n).T)
    scale = int.from_bytes(packed[:2], "little")
    return values.view("int64").ravel() / scale if scale else values.view("float64").ravel()


def _pack_series(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Each symbol's arrays packed, in order of the day, of which the distance to the day before is kept."""
    for batch in batches:
        columns = {name: batch[name] for name in batch.schema.names if name not in names}
        packed: dict[str, list[bytes]] = {name: [] for name in names}
        for row in range(len(batch)):
            days = batch["day"][row].values.to_numpy()
            order = np.argsort(days)
            packed["day"].append(_pack(np.diff(days[order], prepend=0).astype(float)))
            for name in names[1:]:
                packed[name].append(_pack(batch[name][row].values.to_numpy()[order].astype(float)))
        yield pa.RecordBatch.from_pydict(columns | {"n": pc.list_value_length(batch["day"])}
                                         | {name: pa.array(values, pa.binary()) for name, values in packed.items()})


class _Side:
    """The series of some symbols: for each value its symbol's column, day, count, sum and sum of squares."""

    def __init__(self, rows: pa.Table, metric: int):
        rows = rows.combine_chunks()
        self.syms = rows["sym"].combine_chunks() if rows["sym"].num_chunks != 1 else rows["sym"].chunk(0)
        self.mu, self.sd = (rows[f"{name}{metric}"].to_numpy() for name in ("mu", "sd"))
        lengths = rows["n"].to_numpy()
        column = np.repeat(np.arange(len(rows), dtype=np.int32), lengths)
        day, count, total, squares = (
            [_unpack(packed.as_py(), n) for packed, n in zip(rows[name], lengths, strict=True)]
            for name in ("day", f"c{metric}", f"s{metric}", f"q{metric}"))
        day = np.concatenate([np.cumsum(days) for days in day]).astype("int32")
        count, total, squares = map(np.concatenate, (count, total, squares))
        # A day's only value travels as it is.
        total = np.where(count == 1, total - self.mu[column], total)
        some = count > 0
        self.column, self.day, self.count, self.total = column[some], day[some], count[some], total[some]
        self.squares = np.where(self.count == 1, self.total ** 2, squares[some])
        self.ends = np.searchsorted(self.column, np.arange(len(rows) + 1))
        self.order = np.argsort(self.day, kind="stable")

    def dense(self, days: np.ndarray) -> list[np.ndarray]:
        """Count, sum and sum of squares as (date x symbol) arrays, for the given days in order."""
        low, high = np.searchsorted(self.day, [days[0], days[-1] + 1], sorter=self.order)
        at = self.order[low:high]
        at = at[np.isin(self.day[at], days)]
        place = np.searchsorted(days, self.day[at]), self.column[at]
        arrays = np.zeros((3, len(days), len(self.syms)))
        for array, values in zip(arrays, (self.count, self.total, self.squares), strict=True):
            array[place] = values[at]
        return list(arrays)

    def of(self, column: int) -> tuple[np.ndarray, ...]:
        """One symbol's days, in order, with their counts, sums and sums of squares."""
        at = slice(self.ends[column], self.ends[column + 1])
        order = np.argsort(self.day[at])
        return tuple(values[at][order] for values in (self.day, self.count, self.total, self.squares))


def _shared_correlation(x: tuple, y: tuple) -> float:
    """Correlation of two symbols' daily (day, count, sum, sum of squares), centred on their shared dates.

    NaN if either is constant over these dates.
    """
    _, in_x, in_y = np.intersect1d(x[0], y[0], assume_unique=True, return_indices=True)
    pairs = x[1][in_x] * y[1][in_y]
    centred, spreads = [], []
    for (_, count, total, squares), shared in ((x, in_x), (y, in_y)):
        count, daily = count[shared], total[shared] / count[shared]
        within = np.maximum(squares[shared] / count - daily ** 2, 0.0)
        within[count == 1] = 0.0
        if np.ptp(daily) == 0 and not within.any():
            return np.nan
        daily = daily - daily[0]
        daily -= (pairs * daily).sum() / pairs.sum()
        centred.append(daily)
        spreads.append((pairs * (daily ** 2 + within)).sum())
    return float(np.clip((pairs * centred[0] * centred[1]).sum() / np.sqrt(spreads[0] * spreads[1]), -1.0, 1.0))


def _pair_sums(a: _Side, b: _Side) -> tuple[np.ndarray, ...]:
    """For every two symbols, over the dates they share: pairs, sums of x, y, xy, xx and yy, and the dates."""
    sums = np.zeros((6, len(a.syms), len(b.syms)))
    days = np.intersect1d(a.day, b.day)
    repeated = (a.count > 1).any() or (b.count > 1).any()
    dates = np.zeros(sums.shape[1:]) if repeated else sums[0]
    for first in range(0, len(days), _DATES_AT_ONCE):
        now = days[first:first + _DATES_AT_ONCE]
        (ca, sa, qa), (cb, sb, qb) = a.dense(now), b.dense(now)
        for total, x, y in zip(sums, (ca, sa, ca, sa, qa, ca), (cb, cb, sb, sb, cb, qb), strict=True):
            total += x.T @ y
        if repeated:
            dates += (ca > 0).astype(float).T @ (cb > 0)
    return (*sums, dates)


def _block_pairs(a: _Side, b: _Side) -> Iterator[dict[str, pa.Array]]:
    """Pair sums and correlations between two symbol blocks (or within one, given twice) of one metric."""
    syms = pa.concat_arrays([a.syms, b.syms])
    rank = np.unique(np.array(syms.to_pylist(), object), return_inverse=True)[1]
    rank_a, rank_b = rank[:len(a.syms)], rank[len(a.syms):]
    sums = _pair_sums(a, b)
    for first in range(0, len(a.syms), _SYMBOLS_AT_ONCE):
        rows = slice(first, first + _SYMBOLS_AT_ONCE)
        wanted = sums[0][rows] > 0
        if a is b:
            wanted &= rank_a[rows, None] < rank_b
        ia, ib = np.nonzero(wanted)
        mm, sx, sy, sxy, qx, qy, dates = (values[rows][ia, ib] for values in sums)
        ia += first
        with np.errstate(divide="ignore", invalid="ignore"):
            vx = qx - sx ** 2 / mm
            vy = qy - sy ** 2 / mm
            pcc = np.clip((sxy - sx * sy / mm) / np.sqrt(vx * vy), -1.0, 1.0)
            # A single pair has no spread. Where the shared dates lie far from a symbol's mean
            # for their spread, the sums above cancel; such pairs are centred on their shared dates.
            pcc[mm == 1] = np.nan
            for i in np.flatnonzero((mm > 1) & ~((vx > _CANCELLED * qx) & (vy > _CANCELLED * qy))):
                pcc[i] = _shared_correlation(a.of(ia[i]), b.of(ib[i]))
            a_first = rank_a[ia] < rank_b[ib]
            # Legacy report formula: sum of (x - mean1) * (y - sd2) over the
            # pairs, over sd1 * sd2 * m, with x and y centred on their means.
            shift = np.where(a_first, (b.mu - b.sd)[ib] * sx, (a.mu - a.sd)[ia] * sy)
            literal = (sxy + shift) / (a.sd[ia] * b.sd[ib] * mm)
        ib = ib + len(a.syms)
        yield {"sym1": syms.take(pa.array(np.where(a_first, ia, ib))), "sym2": syms.take(pa.array(np.where(a_first, ib, ia))),
               "n_shared": pa.array(np.rint(mm).astype("int64")), "n_dates": pa.array(np.rint(dates).astype("int64")),
               "pcc": pa.array(pcc, from_pandas=True), "pcc_literal": pa.array(literal)}


def _series_blocks(per_symbol: DataFrame, groups: list[str]) -> int:
    """Blocks for the symbols of the largest group; more of them if the cores would else be idle."""
    sizes = per_symbol.groupBy(*groups).count().agg(F.max("count"), F.count(F.lit(1))).first()
    largest, n_groups = sizes[0] or 0, sizes[1] or 1
    cores, by_cores = per_symbol.sparkSession.sparkContext.defaultParallelism, 1
    while n_groups * by_cores * (by_cores + 1) // 2 < cores:
        by_cores += 1
    return max(1, math.ceil(largest / SERIES_BLOCK), min(by_cores, largest // MIN_BLOCK_SIZE))


def pair_sums(bars: DataFrame, values: str | Sequence[str], group: str | Sequence[str] | None = None,
              date: str = "trade_date", blocks: int | None = None) -> DataFrame:
    """``pair_correlations`` with ``n_dates``, the number of different dates that two symbols share.

    Every symbol's values travel as one packed row, which is copied to the
    tasks of its block. A task unpacks some symbols at a time and adds up their
    products some dates at a time, so its memory depends on the block size and
    not on the pairs.
    """
    groups = _keys(group)
    metrics = [values] if isinstance(values, str) else list(values)
    numbers = range(len(metrics))
    xs = [F.col(v).cast("double").alias(f"x{i}") for i, v in enumerate(metrics)]
    rows = (bars.select(*groups, "sym", date, *xs)
            .where(F.coalesce(*[F.col(f"x{i}") for i in numbers]).isNotNull()))
    moments = []
    for i in numbers:
        moments += [F.avg(f"x{i}").alias(f"mu{i}"), F.sqrt(F.var_pop(f"x{i}") - F.lit(1.0)).alias(f"sd{i}")]
    per_symbol = rows.groupBy(*groups, "sym").agg(*moments)
    if blocks is None:
        # One row per symbol: stored once, it serves both the block count and
        # the centring join without another pass over the rows.
        checkpoint_root(bars.sparkSession)
        per_symbol = per_symbol.checkpoint(eager=True)
    sums = []
    for i in numbers:
        xc = F.col(f"x{i}") - F.col(f"mu{i}")
        count = F.count(f"x{i}")
        # A single value travels as it is, which packs better; the rest follows from it.
        sums += [count.cast("int").alias(f"c{i}"),
                 F.when(count > 1, F.sum(xc)).otherwise(F.coalesce(F.max(f"x{i}"), F.lit(0.0))).alias(f"s{i}"),
                 F.when(count > 1, F.sum(xc * xc)).otherwise(F.lit(0.0)).alias(f"q{i}")]
    names = ["day", *[f"{name}{i}" for i in numbers for name in "csq"]]
    series = rows.where(F.col(date).isNotNull()).join(per_symbol.select(*groups, "sym", *[f"mu{i}" for i in numbers]), [*groups, "sym"]) \
        .groupBy(*groups, "sym", F.unix_date(date).alias("day")).agg(*sums) \
        .groupBy(*groups, "sym").agg(F.collect_list(F.struct(*names)).alias("days")) \
        .select(*groups, "sym", *[F.col("days")[name].alias(name) for name in names]).join(per_symbol, [*groups, "sym"])
    nb = blocks or _series_blocks(per_symbol, groups)
    kept = [field for field in series.schema.fields if field.name not in names]
    packed = series.mapInArrow(lambda batches: _pack_series(batches, names), T.StructType(
        [*kept, T.StructField("n", T.IntegerType()), *[T.StructField(name, T.BinaryType()) for name in names]]))
    spread = _replicate_to_block_pairs(packed.withColumn("_b", symbol_block(F.col("sym"), nb)), nb)
    types = {f.name: f.dataType for f in bars.schema.fields}
    schema = T.StructType(
        [T.StructField("metric", T.StringType())] + [T.StructField(g, types[g]) for g in groups]
        + [T.StructField("sym1", T.StringType()), T.StructField("sym2", T.StringType()),
           T.StructField("n_shared", T.LongType()), T.StructField("n_dates", T.LongType()),
           T.StructField("pcc", T.DoubleType()), T.StructField("pcc_literal", T.DoubleType())])

    def kernel(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        sides = [table.filter(pc.equal(table["_b"], block)).sort_by("sym") for block in dict.fromkeys(key[-2:])]
        parts = [[rows.slice(first, _SERIES_AT_ONCE) for first in range(0, len(rows), _SERIES_AT_ONCE)] for rows in sides]
        for i, metric in enumerate(metrics):
            for at, rows in enumerate(parts[0]):
                one = _Side(rows, i)
                # Within a block, a part meets itself and the parts after it.
                for other in [one, *parts[0][at + 1:]] if len(sides) == 1 else parts[1]:
                    for found in _block_pairs(one, other if other is one else _Side(other, i)):
                        n = len(found["pcc"])
                        same = {"metric": pa.array([metric] * n, pa.string())} | {g: pa.repeat(k, n) for g, k in zip(groups, key, strict=False)}
                        yield pa.RecordBatch.from_pydict(same | found)

    # A fixed number of partitions, so that adaptive coalescing cannot fold the
    # kernel tasks together, and several per block pair, so that few pairs share
    # one; the grouping reuses this partitioning.
    keys = [*groups, "_bi", "_bj"]
    tasks = 4 * (nb * (nb + 1) // 2)
    spread = spread.repartition(max(tasks, spread.sparkSession.sparkContext.defaultParallelism) if groups else tasks, *keys)
    return spread.groupBy(*keys).applyInArrow(kernel, schema)


def pair_correlations(bars: DataFrame, values: str | Sequence[str], group: str | Sequence[str] | None = None,
                      date: str = "trade_date", blocks: int | None = None) -> DataFrame:
    """Pearson correlation (and the legacy report variant) for every symbol pair.

    Several value columns are handled in one pass. For each value, pairs are
    formed from rows with a non-null value, equal ``group`` columns and equal
    date; repeated dates multiply. Returns ``metric, group..., sym1, sym2,
    n_shared, pcc, pcc_literal`` for ``sym1 < sym2`` with at least one shared
    date, where ``metric`` names the value column.

    ``pcc`` is null when either side is constant over the shared dates.
    ``pcc_literal`` uses each symbol's whole-series mean and its deviation
    sqrt(var_pop - 1): sum((x - mean1) * (y - sd2)) / (sd1 * sd2 * m).
    """
    return pair_sums(bars, values, group, date, blocks).drop("n_dates")


def correlation(bars: DataFrame, value: str, literal: bool = False,
                group: str | Sequence[str] | None = None, date: str = "trade_date") -> DataFrame:
    """``(group..., sym1, sym2, n_shared, pcc)`` of one value column in the chosen mode."""
    groups = _keys(group)
    return select_correlation(pair_correlations(bars, value, groups, date), value, literal, groups)


def select_correlation(pairs_out: DataFrame, value: str, literal: bool = False,
                       group: str | Sequence[str] | None = None) -> DataFrame:
    """One metric and mode of a ``pair_correlations`` result."""
    groups = _keys(group)
    pcc = F.col("pcc_literal") if literal else F.col("pcc")
    return (pairs_out.where(F.col("metric") == value)
            .select(*groups, "sym1", "sym2", "n_shared", pcc.alias("pcc")))
