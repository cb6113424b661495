"""Distributed statistics that Spark lacks as single built-ins.

* ``leave_one_out_median``: the median of a group's *other* rows for every row, from ranks and
  conditional window maxima, so no group is ever collected into an array.
* ``exact_column_quantiles``: exact linear-interpolation percentiles without gathering all values in
  one task. An approximate sketch brackets each wanted rank; only a band of bounded size around it is
  collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leave_one_out_median(df: DataFrame, partition_cols: Sequence[str], value_col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_median`` and ``<prefix>_n`` (= other rows in the group).

    Sort a group's n values; for the row of rank r, the k-th remaining value is x[k] when r > k
    and x[k + 1] otherwise. The median of the n - 1 others is the mean of the remaining values
    at k = n div 2 and k = (n + 1) div 2; it is null when the row is alone.
    """
    x = F.col(value_col)
    ordered = Window.partitionBy(*partition_cols).orderBy(x.asc_nulls_last())
    whole = Window.partitionBy(*partition_cols)
    rn, n = f"__{prefix}_rn", f"__{prefix}_cnt"
    out = df.withColumn(rn, F.row_number().over(ordered)).withColumn(n, F.count(F.lit(1)).over(whole))
    k1 = F.floor(F.col(n) / 2)
    k2 = F.floor((F.col(n) + 1) / 2)

    def at(rank: Column) -> Column:
        return F.max(F.when(F.col(rn) == rank, x)).over(whole)

    names = {"a": (k1, False), "b": (k1, True), "c": (k2, False), "d": (k2, True)}
    # one select, so the four maxima share a single Window operator
    out = out.select("*", *[at(k + 1 if plus_one else k).alias(f"__{prefix}_{key}") for key, (k, plus_one) in names.items()])
    m1 = F.when(F.col(rn) > k1, F.col(f"__{prefix}_a")).otherwise(F.col(f"__{prefix}_b"))
    m2 = F.when(F.col(rn) > k2, F.col(f"__{prefix}_c")).otherwise(F.col(f"__{prefix}_d"))
    out = out.withColumn(f"{prefix}_median", F.when(F.col(n) > 1, (m1 + m2) / 2)).withColumn(
        f"{prefix}_n", (F.col(n) - 1).cast("int")
    )
    return out.drop(rn, n, *[f"__{prefix}_{k}" for k in names])


def _value_at(counts: list[tuple[float, int]], rank: int) -> float:
    seen = 0
    for value, c in counts:
        seen += c
        if rank < seen:
            return value
    return counts[-1][0]


def exact_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    *,
    accuracy: int = 10_000,
    band_limit: int = 50_000,
) -> dict[str, list[float | None]]:
    """Exact percentiles of numeric columns with linear interpolation at position q (n - 1).

    Nulls and NaN are ignored. A column without values has None for every probability.
    All columns share each pass over ``df``: one that sketches values close around every wanted rank, one that counts
    the rows between them, until few enough are left. At most ``band_limit`` values reach the driver, whatever the
    input size, or one for each wanted rank if those are more.
    """
    columns = list(dict.fromkeys(columns))
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)])
    sizes = values.agg(*[F.count(v) for v in values.columns]).first()
    found: dict[tuple[int, int], float] = {}
    # (column, low, high) -> values up to low, values strictly between low and high, and the ranks wanted there
    open_bands: dict[tuple, tuple[int, int, list[int]]] = {}
    for i, n in enumerate(sizes):
        floors = {math.floor(q * (n - 1)) for q in probabilities} if n else set()
        if floors:
            open_bands[i, None, None] = 0, n, sorted(floors | {min(r + 1, n - 1) for r in floors})

    def within(i: int, low: float | None, high: float | None) -> Column:
        v = F.col(f"v{i}")
        return F.when((v > low if low is not None else F.lit(True)) & (v < high if high is not None else F.lit(True)), v)

    while open_bands:
        limit = max(1, band_limit // len(open_bands))
        small = [band for band, (_, n, _) in open_bands.items() if n <= limit]
        if small:
            tagged = F.array(*[F.struct(F.lit(k).alias("k"), within(*band).alias("v")) for k, band in enumerate(small)])
            rows = values.select(F.inline(tagged)).where("v IS NOT NULL").groupBy("k", "v").count().collect()
            counts: list[list[tuple[float, int]]] = [[] for _ in small]
            for k, v, c in sorted(rows):
                counts[k].append((v, c))
            for band, counted in zip(small, counts):
                below, _, ranks = open_bands.pop(band)
                found |= {(band[0], r): _value_at(counted, r - below) for r in ranks}
        if not open_bands:
            break
        margin = 3.0 / accuracy
        sketches = []
        for band, (below, n, ranks) in open_bands.items():
            at = [(r - below) / max(n - 1, 1) for r in ranks]
            ends = F.array(*[F.lit(min(max(q + side, 0.0), 1.0)) for q in at for side in (-margin, margin)])
            sketches.append(F.percentile_approx(within(*band), ends, accuracy))
        narrower: dict[tuple, list[int]] = {}
        for (band, (_, _, ranks)), ends in zip(open_bands.items(), values.agg(*sketches).first()):
            for r, low, high in zip(ranks, ends[::2], ends[1::2]):
                narrower.setdefault((band, low, high), []).append(r)
        tallies = []
        for (i, *_), low, high in narrower:
            v = F.col(f"v{i}")
            tallies += [F.count_if(v < low), F.count_if(v <= low), F.count_if(v < high), F.count_if(v <= high)]
        tally = values.agg(*tallies).first()
        wider, open_bands = open_bands, {}
        for k, ((band, low, high), ranks) in enumerate(narrower.items()):
            under_low, to_low, under_high, to_high = tally[4 * k : 4 * k + 4]
            i, outer_low, outer_high = band
            below, n, _ = wider[band]
            for r in ranks:
                if under_low <= r < to_low:
                    found[i, r] = low
                elif under_high <= r < to_high:
                    found[i, r] = high
                else:  # between both ends, or beside them if the sketch was off
                    if r < under_low:
                        part, start, stop = (i, outer_low, low), below, under_low
                    elif r < under_high:
                        part, start, stop = (i, low, high), to_low, under_high
                    else:
                        part, start, stop = (i, high, outer_high), to_high, below + n
                    open_bands.setdefault(part, (start, stop - start, []))[2].append(r)

    result = {}
    for i, (column, n) in enumerate(zip(columns, sizes)):
        result[column] = [None] * len(probabilities)
        for k, q in enumerate(probabilities if n else []):
            at = q * (n - 1)
            r = math.floor(at)
            low, high = found[i, r], found[i, min(r + 1, n - 1)]
            result[column][k] = low + (at - r) * (high - low)
    return result


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    *,
    accuracy: int = 10_000,
    band_limit: int = 50_000,
) -> list[float | None]:
    """``exact_column_quantiles`` of one column."""
    return exact_column_quantiles(df, [column], probabilities, accuracy=accuracy, band_limit=band_limit)[column]


def approx_quantile(df: DataFrame, column: str, probability: float, relative_error: float = 0.001) -> float | None:
    """One approximate percentile; the rank of the answer lies within relative_error * n of the target."""
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    return df.agg(F.percentile_approx(F.col(column).cast("double"), probability, accuracy)).first()[0]
