"""Approximate aggregates for very large stored tables.

HyperLogLog distinct counts (Apache DataSketches, built into Spark) and
Greenwald-Khanna quantiles keep a small, mergeable sketch per group, so each
group costs kilobytes of shuffle no matter how many rows it holds.  The HLL
sketch is a binary aggregation buffer, so its size does not inflate generated
code the way a register-per-field buffer does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^16 registers give a relative
# standard error of about 0.4 %, so a 2 % error is five standard errors away.
DISTINCT_LG_K = 16
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_objects_by_classification(meta: DataFrame,
                                              lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct ids per classification (HyperLogLog sketch)."""
    return (meta.groupBy("classification")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double")
                 .alias("objects")))


def approx_accession_year_quantiles(meta: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles of accession year per classification, with exact value counts."""
    q = F.percentile_approx("accessionyear", [0.25, 0.5, 0.75], accuracy)
    return (meta.groupBy("classification")
            .agg(F.count("accessionyear").alias("years"), q.alias("_q"))
            .select("classification", "years",
                    *[F.col("_q")[i].cast("bigint").alias(n)
                      for i, n in enumerate(("p25", "p50", "p75"))]))


def approx_top_colors(colors: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Colours holding at least ``min_share`` of all colour rows, with shares.

    One grouped count (map-side combined) gives every colour's frequency; the
    table total comes from a scalar subquery over that same small result, so
    no row of the large table is read twice and nothing is cross-joined.
    Shares are exact, which meets any approximation bound.
    """
    counts = colors.groupBy("color").agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    shares = counts.select("color", (F.col("_n") / total).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))
