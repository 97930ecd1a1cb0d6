"""Dashboard filters over the aggregate (or over response facts, which give
the same rows of text without one-value-per-group strings)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cap_amount(df: DataFrame, cap: int = 1000, keep_null: bool = True) -> DataFrame:
    """Rows with usdollar below ``cap``; NULL amounts kept unless ``keep_null`` is False."""
    below = F.col("usdollar") < F.lit(cap)
    return df.filter(below | F.col("usdollar").isNull()) if keep_null else df.filter(below)


def filter_facets(df: DataFrame, genders: Sequence[str] = (), questions: Sequence[str] = (),
                  campaigns: Sequence[str] = ()) -> DataFrame:
    """AND of exact IN-lists; an empty list means no restriction."""
    for column, values in (("gender", genders), ("question", questions), ("campaign", campaigns)):
        if values:
            df = df.filter(F.col(column).isin(list(values)))
    return df


def amount_top(df: DataFrame) -> Column:
    """The largest non-NULL usdollar of ``df`` as a scalar subquery."""
    return df.select(F.max("usdollar")).scalar()


def filter_amount(df: DataFrame, min_amount: int | None, max_amount: int | None,
                  domain: DataFrame | None = None, compat: bool = False) -> DataFrame:
    """Keep ``min <= usdollar <= max`` only when the range narrows the domain.

    The range is active when ``min > 1`` or ``max`` is below the largest
    amount of ``domain`` (default ``df``); then NULL amounts drop.  The
    largest amount is a scalar subquery, computed once by Spark.
    ``compat=True`` lowers the bound to ``min - 1``.
    """
    if min_amount is None and max_amount is None:
        return df
    domain = df if domain is None else domain
    top = amount_top(domain)
    lo = F.lit(min_amount if min_amount is not None else 1)
    hi = F.lit(max_amount) if max_amount is not None else top
    active = (lo > F.lit(1)) | F.coalesce(hi < top, F.lit(False))
    low_bound = lo - F.lit(1) if compat else lo
    inside = F.col("usdollar").between(low_bound, hi)
    return df.filter(~active | F.coalesce(inside, F.lit(False)))


@dataclass(frozen=True)
class Selection:
    """A dashboard filter setting."""

    genders: tuple[str, ...] = field(default_factory=tuple)
    questions: tuple[str, ...] = field(default_factory=tuple)
    campaigns: tuple[str, ...] = field(default_factory=tuple)
    min_amount: int | None = None
    max_amount: int | None = None
    cap: int = 1000

    def apply(self, df: DataFrame, compat: bool = False) -> DataFrame:
        """cap_amount, then filter_facets, then filter_amount (domain: the capped rows)."""
        capped = cap_amount(df, self.cap, keep_null=not compat)
        faceted = filter_facets(capped, self.genders, self.questions, self.campaigns)
        return filter_amount(faceted, self.min_amount, self.max_amount, domain=capped, compat=compat)

    def as_dict(self) -> dict:
        return {
            "genders": sorted(set(self.genders)), "questions": sorted(set(self.questions)),
            "campaigns": sorted(set(self.campaigns)), "min_amount": self.min_amount,
            "max_amount": self.max_amount, "cap": self.cap,
        }


def facet_values(df: DataFrame) -> DataFrame:
    """Distinct (facet, value) of gender, question and campaign, in one scan."""
    stacked = df.select(F.explode(F.array(
        F.struct(F.lit("gender").alias("facet"), F.col("gender").alias("value")),
        F.struct(F.lit("question").alias("facet"), F.col("question").alias("value")),
        F.struct(F.lit("campaign").alias("facet"), F.col("campaign").alias("value")),
    )).alias("f")).select("f.facet", "f.value")
    return stacked.filter(F.col("value").isNotNull()).distinct()


def amount_domain(df: DataFrame) -> DataFrame:
    """Distinct non-NULL usdollar values with their maximum on every row.

    The maximum is taken over the distinct values (a window over one small
    partition: capped amounts have at most ``cap`` distinct values).
    """
    from pyspark.sql import Window

    d = df.select("usdollar").filter(F.col("usdollar").isNotNull()).distinct()
    return d.withColumn("max_usdollar", F.max("usdollar").over(Window.partitionBy()))
