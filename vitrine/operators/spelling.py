"""Stored values that are the same text but for case, accents or white space."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ("culture", "century", "period", "medium", "department", "classification")

#: The characters with the Unicode property White_Space.
_WHITE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded(text: str) -> str:
    """The text without accents, capitals and extra white space; punctuation stays."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return _WHITE.sub(" ", plain.lower()).strip(" ")


def spelling_variants(metadata: DataFrame) -> DataFrame:
    """Every value with a variant in its column, its objects, and the variant most objects have.

    Only distinct values are folded, not the rows that hold them.
    """
    @F.pandas_udf("string")
    def fold(values: pd.Series) -> pd.Series:
        return values.map(folded)

    cells = metadata.select("id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COLUMNS])))
    values = (cells.where(F.col("value").isNotNull()).distinct().groupBy("column_name", "value")
              .agg(F.count("*").alias("objects")).withColumn("folded", fold("value")))
    groups = (values.groupBy("column_name", "folded")
              .agg(F.count("*").alias("n"),
                   F.min(F.struct(-F.col("objects"), F.col("value"))).alias("first"))
              .where("n > 1").select("column_name", "folded", F.col("first.value").alias("preferred")))
    return values.join(groups, ["column_name", "folded"]).select(
        "column_name", "value", "objects", "preferred")
