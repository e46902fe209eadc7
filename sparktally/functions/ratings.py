"""Rating predicates, exact means and UTC time buckets.

Time buckets are computed from epoch seconds, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rating scale: 0.5 to 5.0 in half steps.
ON_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Ratings are summed as decimals so the sum is exact and independent of the
# order in which partial sums meet; the mean is then rounded once to a double.
EXACT = "decimal(38,10)"


def has_rating(rating: str = "rating") -> Column:
    """A usable value for counts and means: neither NULL nor NaN (off-scale values count)."""
    return F.col(rating).isNotNull() & ~F.isnan(F.col(rating))


def on_scale(rating: str = "rating") -> Column:
    return F.coalesce(F.col(rating).isin(ON_SCALE), F.lit(False))


def usable_rating() -> Column:
    """A row that can be someone's current rating: movie, event time and an on-scale value."""
    return F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull() & on_scale("rating")


def exact_sum(rating: Column | str = "rating") -> Column:
    col = F.col(rating) if isinstance(rating, str) else rating
    return F.sum(col.cast(EXACT))


def mean_of(total: Column | str, count: Column | str, empty: float | None = None) -> Column:
    """Exact decimal total over a count, rounded once to a double; ``empty`` when count is 0.

    The quotient keeps 24 fractional digits until it becomes a double. Totals of
    10^14 and counts of 10^13 or more fail the cast.
    """
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    value = (t.cast("decimal(24,10)") / F.nullif(n.cast("decimal(13,0)"), F.lit(0))).cast("double")
    return F.when(n > 0, value).otherwise(F.lit(empty).cast("double"))


def utc_date(ts: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def utc_month(ts: str) -> Column:
    return F.trunc(utc_date(ts), "month")


# Microsecond timestamps are shifted by this much to make them non-negative; it
# covers about 1,141 years either side of 1970.
_TIME_OFFSET = 2**55


def latest_order_key() -> Column:
    """An exact DECIMAL(38,0) that orders rows by (rated_at, loaded_at, rating).

    Struct ordering would force Spark's sort-based aggregate; a decimal key is
    fixed-width, so ``max_by`` over it stays in the hash aggregate with
    partial aggregation. The key packs both timestamps (56 bits each) and the
    on-scale rating (its half-step index, 4 bits) without loss.
    """
    def shifted(ts: str) -> Column:
        us = F.unix_micros(F.col(ts))
        guarded = F.when(F.abs(us) < F.lit(_TIME_OFFSET), us).otherwise(
            F.raise_error(F.lit(f"{ts} outside the supported range"))
        )
        return guarded.cast("decimal(38,0)") + F.lit(_TIME_OFFSET)

    step = (F.col("rating") * 2).cast("int")
    return (shifted("rated_at") * F.lit(2**56) + shifted("loaded_at")) * F.lit(16) + step


def latest_per_user_movie(rows: DataFrame) -> DataFrame:
    """Per (user_id, movie_id), the row with the greatest (rated_at, loaded_at, rating).

    Rows must be usable (on-scale rating, non-null times). The greatest key holds
    all three values, so it is all that is shuffled, and they are read back from it.
    """
    best = rows.select("user_id", "movie_id", latest_order_key().alias("_k")).groupBy("user_id", "movie_id").agg(F.max("_k").alias("_k"))
    whole = lambda over, under: F.call_function("div", over, F.lit(under).cast("decimal(20,0)"))
    moment = lambda shifted: F.timestamp_micros(shifted - F.lit(_TIME_OFFSET))
    rest = F.col("_k") % F.lit(2**60).cast("decimal(20,0)")
    return best.select(
        "user_id", "movie_id",
        ((F.col("_k") % F.lit(16).cast("decimal(20,0)")).cast("double") / 2).alias("rating"),
        moment(whole(F.col("_k"), 2**60)).alias("rated_at"), moment(whole(rest, 16)).alias("loaded_at"),
    )
