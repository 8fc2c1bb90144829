"""VIN signature catalogue, vehicle entity and dimension, vehicle analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmart.functions import standardize as S
from partsmart.operators.joins import signature_join
from partsmart.operators.survivorship import latest_per_key, prefer_matched

# A VIN signature: characters 1-8 and 10-11 (position 9, the check digit, is ignored).
SIGNATURE_SPANS = ((1, 8), (10, 2))

DIM_VEHICLE_COLUMNS = (
    "vin", "vehicle_id", "transaction_id", "vehicle_type_id", "status_id", "vehicle_year",
    "vehicle_make", "vehicle_model", "vin_pattern_mask", "vin_decoded_correctly", "created_at",
    "updated_at", "ingested_at",
)

# Relative standard deviation for approximate distinct counts (2^13 registers,
# about 1.15%): a 5% error bound sits more than four deviations out.
APPROX_RSD = 0.0125


def _signature(col) -> list:
    sig8, sig2 = S.positional_signature(col, SIGNATURE_SPANS)
    return [sig8.alias("sig8"), sig2.alias("sig2")]


def vin_signature_catalogue(patterns: DataFrame) -> DataFrame:
    """One decoding pattern per signature, with how many patterns and makes share it.

    The winner per signature is the lowest make (NULL last), then mask, then
    model.  One aggregation: ``min`` over an ordered struct picks the winner
    while the counts are taken, with partial aggregation before the shuffle.
    """
    keyed = patterns.select(*_signature("vin_signi_pattrn_mask"), "vin_signi_pattrn_mask", "mak_nm", "mdl_desc")
    order_key = F.struct(
        F.col("mak_nm").isNull().alias("k1"),
        F.col("mak_nm").alias("k2"),
        F.col("vin_signi_pattrn_mask").isNull().alias("k3"),
        F.col("vin_signi_pattrn_mask").alias("k4"),
        F.col("mdl_desc").isNull().alias("k5"),
        F.col("mdl_desc").alias("k6"),
    )
    agg = keyed.groupBy("sig8", "sig2").agg(
        F.min(order_key).alias("w"),
        F.count(F.lit(1)).alias("n_patterns"),
        F.count_distinct("mak_nm").alias("n_makes"),
    )
    return agg.select(
        "sig8",
        "sig2",
        F.col("w.k4").alias("vin_signi_pattrn_mask"),
        F.col("w.k2").alias("mak_nm"),
        F.col("w.k6").alias("mdl_desc"),
        "n_patterns",
        "n_makes",
    )


def dedupe_patterns(patterns: DataFrame) -> DataFrame:
    """One decoding pattern per complete signature, the catalogue's choice: one with a make before one without."""
    columns = ["vin_signi_pattrn_mask", "mak_nm", "mdl_desc"]
    keyed = patterns.select(*_signature("vin_signi_pattrn_mask"), *columns).where(F.col("sig8").isNotNull() & F.col("sig2").isNotNull())
    order = [F.col(c).asc_nulls_last() for c in ("mak_nm", "vin_signi_pattrn_mask", "mdl_desc")]
    return prefer_matched(keyed, ["sig8", "sig2"], F.col("mak_nm").isNotNull(), order)


def int_vehicle(vehicles: DataFrame, patterns: DataFrame) -> DataFrame:
    """Newest record per VIN, decoded against the signature catalogue.

    VINs group as recorded but match trimmed; make and model fall back to the
    recorded values one column at a time.  "Decoded" means the matched
    pattern carries a make.
    """
    newest = latest_per_key(
        vehicles.where(F.col("vin").isNotNull()),
        ["vin"],
        "updated_at",
        [F.col("vehicle_id").desc_nulls_last(), F.col("ingested_at").desc_nulls_last()],
    )
    cat = dedupe_patterns(patterns).withColumnRenamed("vin_signi_pattrn_mask", "vin_pattern_mask")
    matched = signature_join(newest.drop("vin_decoded_correctly"), cat, "vin", SIGNATURE_SPANS, ["sig8", "sig2"])
    return matched.select(
        "vin",
        "vehicle_id",
        "transaction_id",
        "vehicle_type_id",
        "status_id",
        "vehicle_year",
        S.prefer_with_fallback("mak_nm", "vehicle_make").alias("vehicle_make"),
        S.prefer_with_fallback("mdl_desc", "vehicle_model").alias("vehicle_model"),
        "vin_pattern_mask",
        F.col("mak_nm").isNotNull().alias("vin_decoded_correctly"),
        "created_at",
        "updated_at",
        "ingested_at",
    )


def dim_vehicle(int_vehicle_df: DataFrame) -> DataFrame:
    return int_vehicle_df.select(*DIM_VEHICLE_COLUMNS)


def decode_coverage(dim: DataFrame) -> DataFrame:
    """Per published make: decoded, matched without a make, and unmatched VINs."""
    decoded = F.col("vin_decoded_correctly") == F.lit(True)
    return dim.groupBy("vehicle_make").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(decoded).alias("decoded"),
        F.count_if(F.col("vin_pattern_mask").isNotNull() & ~decoded).alias("matched_without_make"),
        F.count_if(F.col("vin_pattern_mask").isNull()).alias("unmatched"),
        (F.count_if(decoded) / F.count(F.lit(1))).cast("double").alias("decoded_share"),
    )


def unmatched_vin_signatures(dim: DataFrame) -> DataFrame:
    """VIN signatures with no catalogue pattern: how many vehicles carry each, under how many makes.

    The signatures carried by the most vehicles are the catalogue entries most
    worth adding.  Grouping by signature combines map-side, so a signature
    shared by many vehicles costs one row per task before the shuffle.
    """
    sig8, sig2 = S.positional_signature(F.trim(F.col("vin")), SIGNATURE_SPANS)
    return (
        dim.where(F.col("vin_pattern_mask").isNull())
        .groupBy(sig8.alias("sig8"), sig2.alias("sig2"))
        .agg(
            F.count(F.lit(1)).alias("vehicles"),
            F.count_distinct("vehicle_make").alias("makes"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def vehicle_repair_history(vehicles: DataFrame) -> DataFrame:
    """Per vehicle (VIN ignoring case and padding): records, repairs, first and last seen."""
    return (
        vehicles.where(F.col("vin").isNotNull())
        .groupBy(S.code("vin").alias("vin_key"))
        .agg(
            F.count_distinct("vehicle_id").alias("vehicle_records"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def distinct_vins_per_make_approx(vehicles: DataFrame) -> DataFrame:
    """Approximate distinct vehicles per recorded make (HyperLogLog++ sketch)."""
    return vehicles.groupBy(S.code("vehicle_make").alias("make")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(S.code("vin"), APPROX_RSD).alias("approx_vins"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------

VIN_SIGNATURE_CATALOGUE_SQL = """
WITH p AS (SELECT substr(vin_signi_pattrn_mask, 1, 8) AS sig8, substr(vin_signi_pattrn_mask, 10, 2) AS sig2, *
           FROM vin_pattern),
w AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY sig8, sig2
        ORDER BY mak_nm ASC NULLS LAST, vin_signi_pattrn_mask ASC NULLS LAST, mdl_desc ASC NULLS LAST) = 1),
c AS (SELECT sig8, sig2, count(*) AS n_patterns, count(DISTINCT mak_nm) AS n_makes FROM p GROUP BY sig8, sig2)
SELECT w.sig8, w.sig2, w.vin_signi_pattrn_mask, w.mak_nm, w.mdl_desc, c.n_patterns, c.n_makes
FROM w JOIN c ON c.sig8 IS NOT DISTINCT FROM w.sig8 AND c.sig2 IS NOT DISTINCT FROM w.sig2
"""

DIM_VEHICLE_SQL = f"""
WITH v AS (SELECT * FROM vehicle WHERE _fivetran_deleted = false AND vinnumber IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY vinnumber ORDER BY updatedon DESC NULLS LAST, vehicleid DESC NULLS LAST, _fivetran_synced DESC NULLS LAST) = 1),
cat AS ({VIN_SIGNATURE_CATALOGUE_SQL})
SELECT v.vinnumber AS vin, v.vehicleid AS vehicle_id, v.transactionid AS transaction_id,
       v.vehicletypeid AS vehicle_type_id, v.statusid AS status_id, v.vehicleyear AS vehicle_year,
       upper(ltrim(coalesce(cat.mak_nm, v.vehiclemake))) AS vehicle_make,
       upper(ltrim(coalesce(cat.mdl_desc, v.vehiclemodel))) AS vehicle_model,
       cat.vin_signi_pattrn_mask AS vin_pattern_mask, cat.mak_nm IS NOT NULL AS vin_decoded_correctly,
       v.createdon AS created_at, v.updatedon AS updated_at, v._fivetran_synced AS ingested_at
FROM v LEFT JOIN cat ON cat.sig8 = substr(trim(v.vinnumber), 1, 8) AND cat.sig2 = substr(trim(v.vinnumber), 10, 2)
"""

DECODE_COVERAGE_SQL = f"""
SELECT vehicle_make, count(*) AS vehicles, count(*) FILTER (WHERE vin_decoded_correctly) AS decoded,
       count(*) FILTER (WHERE vin_pattern_mask IS NOT NULL AND NOT vin_decoded_correctly) AS matched_without_make,
       count(*) FILTER (WHERE vin_pattern_mask IS NULL) AS unmatched,
       CAST(count(*) FILTER (WHERE vin_decoded_correctly) AS DOUBLE) / count(*) AS decoded_share
FROM ({DIM_VEHICLE_SQL}) GROUP BY vehicle_make
"""

VEHICLE_REPAIR_HISTORY_SQL = """
SELECT upper(trim(vinnumber)) AS vin_key, count(DISTINCT vehicleid) AS vehicle_records,
       count(DISTINCT transactionid) AS transactions, min(createdon) AS first_seen, max(createdon) AS last_seen
FROM vehicle WHERE _fivetran_deleted = false AND vinnumber IS NOT NULL GROUP BY 1
"""

UNMATCHED_VIN_SIGNATURES_SQL = f"""
SELECT substr(trim(vin), 1, 8) AS sig8, substr(trim(vin), 10, 2) AS sig2, count(*) AS vehicles,
       count(DISTINCT vehicle_make) AS makes, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM ({DIM_VEHICLE_SQL}) WHERE vin_pattern_mask IS NULL GROUP BY 1, 2
"""
