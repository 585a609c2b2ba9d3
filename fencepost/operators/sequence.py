"""Ordered sequences without one task per sequence.

The patterns compare each event with the events directly before it in its
sequence -- a topic partition in offset order, or one node's events in
(partition, offset) order.  A plain ``Window.partitionBy(key).orderBy(...)``
would put a whole sequence in one task: a topic partition, or a node that
sends a third of all messages.  Instead rows are cut into buckets of
``bucket_width`` consecutive values of the last order column, so no task holds
more than one bucket's rows, and the few rows that need a neighbour from an
earlier bucket get it from a small summary (the first and last ``k`` rows of
every bucket) windowed per key.

Only the bucket summary is ever windowed per whole key, and it has at most
``2k`` rows per bucket.

Buckets of offsets suit sequences that are dense in their last order column.
For any other order, such as one node's events by time, pass ``along``: a
number that never falls along a sequence.  Then only sequences with more than
one task's share of all rows are cut, evenly, and all others stay whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive values of the last order column (offsets) per bucket.  A bucket
# is one task's share of a sequence; the summary holds 2k rows per bucket.
# The session setting BUCKET_WIDTH_CONF overrides it for a whole job.
DEFAULT_BUCKET_WIDTH = 1 << 14
BUCKET_WIDTH_CONF = "fencepost.sequence.bucketWidth"

# Rows that a task puts in order, on average; larger tables get more tasks.
TASK_ROWS = 250_000

BUCKET = "_seq_bucket"
CUT = "_seq_cut"
_RN = "_seq_rn"
_N = "_seq_n"


def _width(df: DataFrame, width: int | None) -> int:
    if width is not None:
        return int(width)
    return int(df.sparkSession.conf.get(BUCKET_WIDTH_CONF, str(DEFAULT_BUCKET_WIDTH)))


def tasks_for(df: DataFrame, rows: int) -> int:
    """Tasks that put ``rows`` rows in order: all shuffle partitions, and more for a large table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def dealt(df: DataFrame, columns: list[str], rows: int = 0) -> DataFrame:
    """Rows with equal ``columns`` together, over all shuffle partitions, or more if ``rows``, their number, needs them.

    Spark would merge partitions until their compressed size fills a task.
    Events are much alike, so millions of them fit, which take gigabytes once
    they are sorted.
    """
    return df.repartition(tasks_for(df, rows), *[F.col(c) for c in columns])


def evenly_cut(df: DataFrame, key: list[str], along: Column, shares: int | None = None, total: int | None = None) -> DataFrame:
    """Add the bucket of each row: 0, or for sequences with over 1/``shares`` of all rows, its part of that sequence.

    The parts are cut at quantiles of ``along``, so each holds about one share
    of all rows (rows with equal ``along`` stay together).  Fewer than
    ``shares`` sequences can be that long, and all cuts together number less
    than twice that, which bounds the broadcast.  ``shares`` defaults to the
    number of tasks for ``total``, the number of rows.  The rows are read twice more, for the key
    columns and ``along`` alone, so pass a stored table.
    """
    total = df.count() if total is None else total
    shares = shares or tasks_for(df, total)
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    long = counts.where(F.col("_rows") * shares > total)
    places = [k / shares for k in range(1, shares)] or [0.5]
    quantiles = F.percentile_approx(along, places, 10 * shares)
    found = df.join(F.broadcast(long), key).groupBy(*key).agg(quantiles.alias("_at"), F.first("_rows").alias("_rows"))
    step = F.greatest(F.lit(1), F.floor(F.lit(total) / F.col("_rows")))
    cuts = found.select(*key, F.filter("_at", lambda _, k: (k + 1) % step == 0).alias("_at"))
    part = F.size(F.filter("_at", lambda at: at < along))
    marked = df.join(F.broadcast(cuts), key, "left")
    return marked.select(*df.columns, F.when(F.col("_at").isNull(), 0).otherwise(part).alias(BUCKET), F.col("_at").isNotNull().alias(CUT))


def _bucketed(
    df: DataFrame, key: list[str], order: list[str], width: int | None, along: Column | None = None, shares: int | None = None,
    rows: int = 0,
) -> tuple[DataFrame, list[str]]:
    """``df`` with its buckets, dealt to tasks by them, and the columns that tell the buckets apart."""
    if along is not None:
        rows = rows or df.count()
        bkey = [*key, BUCKET]
        return dealt(evenly_cut(df, key, along, shares, rows), bkey, rows), bkey
    width = _width(df, width)
    if width < 1:
        raise ValueError("bucket width must be positive")
    last = order[-1]
    bkey = [*key, *order[:-1], BUCKET]
    cut = df.withColumn(BUCKET, F.floor(F.col(last) / F.lit(width))).withColumn(CUT, F.lit(True))
    return dealt(cut, bkey, rows), bkey


def _bucket_window(key: list[str], order: list[str], along: Column | None = None):
    # Buckets of one key in sequence order; used only on per-bucket summaries.
    order_b = [BUCKET] if along is not None else [*order[:-1], BUCKET]
    return Window.partitionBy(*key).orderBy(*order_b) if key else Window.orderBy(*order_b)


def predecessors(
    df: DataFrame,
    key: list[str],
    order: list[str],
    carry: list[str],
    k: int = 1,
    bucket_width: int | None = None,
    drop_copies: bool = False,
    prefix: str = "prev",
    along: Column | None = None,
    shares: int | None = None,
    rows: int = 0,
) -> DataFrame:
    """Attach to each row the ``k`` rows directly before it in its sequence.

    A sequence is the rows with equal ``key`` columns, ordered by ``order``
    (unique within a key; the last order column must be integral, such as an
    offset, unless ``along`` is given as for ``evenly_cut``).  Adds ``{prefix}1`` .. ``{prefix}k``, each a struct of the
    ``carry`` columns of that predecessor, or null when the sequence has fewer
    earlier rows.  With ``drop_copies``, rows identical in every column are
    stored copies of one row and count once; they are dropped right after the
    shuffle that buckets the rows, so removing them costs no extra exchange.
    ``rows``, the number of rows, gives a large table more tasks; with
    ``along`` they are counted.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    base_cols = df.columns
    b, bkey = _bucketed(df, key, order, bucket_width, along, shares, rows)
    if drop_copies:
        # Grouping on whole rows is satisfied by the bucket partitioning: no second shuffle.
        b = b.distinct()
    item = F.struct(*[F.col(c) for c in carry])
    w = Window.partitionBy(*bkey).orderBy(*order)
    w_all = Window.partitionBy(*bkey)
    lags = {f"_lag{j}": F.lag(item, j).over(w) for j in range(1, k + 1)}
    win = b.select("*", F.row_number().over(w).alias(_RN), F.count(F.lit(1)).over(w_all).alias(_N), *[c.alias(n) for n, c in lags.items()])

    # Rows past the first k of their bucket have all k predecessors in the bucket, as have rows of uncut sequences.
    inner = win.where((F.col(_RN) > k) | ~F.col(CUT)).select(
        *base_cols, *[F.col(f"_lag{j}").alias(f"{prefix}{j}") for j in range(1, k + 1)]
    )
    # The first k rows of a bucket look back through the last rows of earlier
    # buckets: window the small summary of bucket heads and tails per key.
    summary = win.where(F.col(CUT) & ((F.col(_RN) <= k) | (F.col(_RN) > F.col(_N) - k)))
    ws = Window.partitionBy(*key).orderBy(*order) if key else Window.orderBy(*order)
    heads = summary.select(
        "*", *[F.lag(item, j).over(ws).alias(f"{prefix}{j}") for j in range(1, k + 1)]
    ).where(F.col(_RN) <= k).select(*base_cols, *[f"{prefix}{j}" for j in range(1, k + 1)])
    return inner.unionByName(heads)


def running_max(
    df: DataFrame,
    key: list[str],
    order: list[str],
    value: Column,
    out: str,
    inclusive: bool = True,
    bucket_width: int | None = None,
    drop_copies: bool = False,
    along: Column | None = None,
    shares: int | None = None,
    rows: int = 0,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the rows up to each row of its sequence.

    With ``inclusive=False`` the row itself is left out (null for the first row).
    Computed per bucket, then combined with a prefix maximum over the small
    table of bucket maxima; ``value`` may be a struct, compared field by field.
    ``rows`` is as for ``predecessors``.
    """
    base_cols = df.columns
    b, bkey = _bucketed(df.withColumn("_rv", value), key, order, bucket_width, along, shares, rows)
    if drop_copies:
        b = b.distinct()
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*bkey).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = b.withColumn("_local", F.max("_rv").over(w))
    per_bucket = b.where(CUT).groupBy(*bkey).agg(F.max("_rv").alias("_bmax"))
    wb = _bucket_window(key, order, along).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*bkey, F.max("_bmax").over(wb).alias("_before"))
    joined = local.join(before, on=bkey, how="left")
    best = F.greatest(F.col("_local"), F.col("_before"))
    return joined.select(*base_cols, best.alias(out))


def running_position(
    df: DataFrame,
    key: list[str],
    order: list[str],
    out: str = "position",
    bucket_width: int | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``out``: each row's 1-based position in its sequence, with no gaps or ties.

    The row number within a bucket plus the number of rows in all earlier
    buckets of the key, taken as a prefix sum over the small table of bucket
    counts -- never one task over the whole sequence.
    """
    base_cols = df.columns
    b, bkey = _bucketed(df, key, order, bucket_width)
    if drop_copies:
        b = b.distinct()
    w = Window.partitionBy(*bkey).orderBy(*order)
    local = b.withColumn("_local", F.row_number().over(w))
    counts = b.groupBy(*bkey).agg(F.count(F.lit(1)).alias("_bn"))
    wb = _bucket_window(key, order).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*bkey, F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_before"))
    joined = local.join(before, on=bkey, how="left")
    return joined.select(*base_cols, (F.col("_local") + F.col("_before")).cast("bigint").alias(out))


def head_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (nulls first): a prefix, not a sample.

    Planned as a top-n sort: each task keeps only its own first n rows, and
    only those meet in the final merge.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def first_distinct_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` distinct rows in ``order``, where copies are identical rows.

    Copies sit next to each other in the order, so if the first ``m`` rows
    hold at least ``n`` distinct ones, those are the first ``n`` distinct
    rows.  A top-m sort (each task keeps m rows; no shuffle of the input) is
    tried with m = 2n and widened only when copies crowd the prefix.  One
    small count per try decides; the data never passes through the driver.
    """
    m = max(2 * n, 1)
    while True:
        top = head_rows(df, order, m)
        stats = top.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct")
        ).first()
        if stats["distinct"] >= n or stats["rows"] < m:
            return head_rows(top.distinct(), order, n)
        m *= 4
