"""Small reference lookups: countries, currencies and manufacturers.

Each master carries a sentinel "unknown" row with id 0, which the lookups
leave out (a NULL id goes with it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmart.operators.filters import drop_sentinel

SENTINEL_ID = 0


def ref_country(staged: DataFrame) -> DataFrame:
    return drop_sentinel(staged, "country_id", SENTINEL_ID).select(
        "country_id", "country_name", "two_letter_iso_code", "three_letter_iso_code", "ingested_at"
    )


def ref_currency(staged: DataFrame) -> DataFrame:
    return drop_sentinel(staged, "currency_id", SENTINEL_ID).select("currency_id", "currency_code", "currency_name", "ingested_at")


def int_manufacturer(staged: DataFrame) -> DataFrame:
    return drop_sentinel(staged, "manufacturer_id", SENTINEL_ID)


def dim_manufacturer(int_manufacturer_df: DataFrame) -> DataFrame:
    return int_manufacturer_df.select(
        "manufacturer_id",
        "manufacturer_name_long",
        "manufacturer_name_short",
        "abbreviation",
        F.col("manufacturer_key").alias("manufacturer_business_key"),
        "org_key",
        "industry_id",
        "is_phoenix_published_inv",
        "ingested_at",
    )
