"""What changed at the source from one complete fetch of a classification to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.history import STATE_COLUMNS
from vitrine.operators.pages import FETCH_KEYS
from vitrine.sources.tables import COLOR_COLUMNS

#: What is compared, by name; the colours as one field, whatever their order.
FIELDS = tuple(sorted((*STATE_COLUMNS, "colors")))


def changes_between_fetches(fetches: DataFrame, kept: DataFrame) -> DataFrame:
    """The ids that each of the complete ``fetches`` added, removed or revised.

    ``kept`` has the first record of every id of a fetch.  Each record meets the record of
    its id in the next fetch, so no classification is ever gathered in one task.
    """
    in_time = Window.partitionBy("classification_name").orderBy("fetched_at", *FETCH_KEYS)
    steps = fetches.select("classification_name", *FETCH_KEYS,
                           *[F.lag(k).over(in_time).alias(f"previous_{k}") for k in FETCH_KEYS])
    colors = F.array_sort(F.transform("colors", lambda e: F.struct(
        *[e[c].alias(c) for c in COLOR_COLUMNS[1:]])))
    values = {"mediarank": F.col("rank"), "colors": colors}
    states = kept.select(*FETCH_KEYS, "id", F.struct(
        *[values.get(f, F.col(f)).alias(f) for f in FIELDS]).alias("state"))
    new = states.join(steps.select(*FETCH_KEYS), FETCH_KEYS).withColumnRenamed("state", "new")
    old = (states.toDF(*[f"previous_{k}" for k in FETCH_KEYS], "id", "old")
           .join(steps, [f"previous_{k}" for k in FETCH_KEYS]).select(*FETCH_KEYS, "id", "old"))
    differing = F.filter(F.array(*[
        F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in FIELDS]),
        lambda f: f.isNotNull())
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .otherwise("revised"))
    return (new.join(old, [*FETCH_KEYS, "id"], "full")
            .select(*FETCH_KEYS, "id", change.alias("change"), differing.alias("differing"))
            .where("change != 'revised' OR size(differing) > 0")
            .join(steps, FETCH_KEYS)
            .select("classification_name", *FETCH_KEYS, *[f"previous_{k}" for k in FETCH_KEYS],
                    "id", "change", F.when(F.col("change") == "revised", F.col("differing"))
                    .otherwise(F.array().cast("array<string>")).alias("fields")))
