"""Contact survivorship and contact history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmart.functions import standardize as S
from partsmart.operators.filters import require_all, require_any
from partsmart.operators.history import scd2_versions
from partsmart.operators.survivorship import best_record
from partsmart.sources.specs import DELETED_COL, SYNC_COL

# Fields whose presence makes one contact record more complete than another.
COMPLETENESS_FIELDS = ("first_name", "last_name", "email", "phone_business", "address_line_1")

SURVIVOR_COLUMNS = (
    "org_key", "contact_type_id", "org_name", "name_title", "first_name", "middle_name",
    "last_name", "last_name_2", "name_suffix", "nickname", "email", "phone_business",
    "phone_mobile", "phone_fax", "address_line_1", "address_line_2", "address_line_3", "city",
    "state", "postal_code", "country_code", "latitude", "longitude", "locale_code", "website",
    "created_at", "updated_at", "ingested_at",
)


def named_contacts(staged: DataFrame) -> DataFrame:
    """Contacts that carry a key and some name, the key cleaned."""
    named = require_any(require_all(staged, ["org_key"]), ["first_name", "last_name", "org_name"])
    return named.withColumn("org_key", S.code("org_key"))


def clean_contacts(contacts: DataFrame) -> DataFrame:
    """Names and addresses cleaned; no value becomes NULL by it."""
    return contacts.withColumns(
        {
            "org_name": S.code("org_name"),
            "city": S.code("city"),
            "state": S.code("state"),
            "first_name": S.name_case("first_name"),
            "last_name": S.name_case("last_name"),
            "address_line_2": S.address_line("address_line_2"),
        }
    )


def contact_survivors(staged_contacts: DataFrame) -> DataFrame:
    """One best contact per (organisation key, contact type).

    Newest update wins (undated last); equal times go to the most complete
    record, then the highest contact id.  A whole row survives: fields are
    never merged across records.  Cleaning names and addresses is costly and
    does not change which record wins, so only survivors are cleaned.
    """
    best = best_record(
        named_contacts(staged_contacts).withColumn("__score", S.completeness_score(COMPLETENESS_FIELDS)),
        ["org_key", "contact_type_id"],
        "updated_at",
        F.col("__score"),
        [F.col("contact_id").desc_nulls_last(), F.col("ingested_at").desc_nulls_last()],
    )
    return clean_contacts(best).select(*SURVIVOR_COLUMNS)


# Raw contact columns whose change opens a new version, with their staged names.
HISTORY_TRACKED = {
    "orgkey": "org_key",
    "contacttypeid": "contact_type_id",
    "namefirst": "first_name",
    "namelast1": "last_name",
    "email": "email",
    "phonebusiness": "phone_business",
    "addressline2": "address_line_2",
}


def contact_history_scd2(raw_contacts: DataFrame) -> DataFrame:
    """Every version of each contact with its validity interval (type-2 history).

    A live row opens a version unless the row before it is live with equal
    tracked values; the version ends at the next row that opens a version or
    deletes the contact.
    """
    versions = scd2_versions(raw_contacts, "contactid", SYNC_COL, DELETED_COL, list(HISTORY_TRACKED))
    return versions.select(
        F.col("contactid").alias("contact_id"),
        "valid_from",
        "valid_to",
        "is_current",
        *[F.col(raw).alias(staged) for raw, staged in HISTORY_TRACKED.items()],
    )


def key_case_conflicts(staged_contacts: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """Organisation keys recorded in several spellings (case or surrounding spaces)."""
    values = (
        staged_contacts.select(F.col("org_key").alias("raw"))
        .unionByName(staged_transactions.select(F.col("org_key_buyer").alias("raw")))
        .unionByName(staged_transactions.select(F.col("org_key_seller").alias("raw")))
        .where(F.col("raw").isNotNull())
    )
    per_spelling = values.groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy(S.code("raw").alias("normalized_key"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("occurrences"))
        .where(F.col("variants") > 1)
    )


# --- reference SQL (DuckDB) ------------------------------------------------

def _survivors_cte() -> str:
    from partsmart.functions.standardize import sql_address_line, sql_code, sql_name_case

    score = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in COMPLETENESS_FIELDS)
    return (
        "contact_survivors AS (SELECT " + ", ".join(SURVIVOR_COLUMNS) + " FROM ("
        " SELECT *, " + score + " AS score FROM ("
        "  SELECT * REPLACE ("
        f"   {sql_code('org_key')} AS org_key, {sql_code('org_name')} AS org_name,"
        f"   {sql_code('city')} AS city, {sql_code('state')} AS state,"
        f"   {sql_name_case('first_name')} AS first_name, {sql_name_case('last_name')} AS last_name,"
        f"   {sql_address_line('address_line_2')} AS address_line_2)"
        "  FROM stage_contact WHERE org_key IS NOT NULL"
        "   AND (first_name IS NOT NULL OR last_name IS NOT NULL OR org_name IS NOT NULL)))"
        " QUALIFY row_number() OVER (PARTITION BY org_key, contact_type_id"
        "  ORDER BY updated_at DESC NULLS LAST, score DESC, contact_id DESC, ingested_at DESC NULLS LAST) = 1)"
    )


SURVIVORS_CTE = _survivors_cte()


def _contact_survivors_sql() -> str:
    from partsmart.sources.specs import CONTACT
    from partsmart.sources.staging import staged_cte

    return f"WITH {staged_cte(CONTACT)}, {SURVIVORS_CTE} SELECT * FROM contact_survivors"


CONTACT_SURVIVORS_SQL = _contact_survivors_sql()

KEY_CASE_CONFLICTS_SQL = """
WITH v AS (
  SELECT orgkey AS raw FROM contact WHERE _fivetran_deleted = false
  UNION ALL SELECT orgkeybuyer FROM trx WHERE _fivetran_deleted = false
  UNION ALL SELECT orgkeyseller FROM trx WHERE _fivetran_deleted = false)
SELECT upper(trim(raw)) AS normalized_key, count(DISTINCT raw) AS variants, count(*) AS occurrences
FROM v WHERE raw IS NOT NULL GROUP BY 1 HAVING count(DISTINCT raw) > 1
"""

_PREV = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in HISTORY_TRACKED)
_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in HISTORY_TRACKED)
_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM p_{c}" for c in HISTORY_TRACKED)

CONTACT_HISTORY_SCD2_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM contact WHERE _fivetran_deleted IS NOT NULL),
m AS (SELECT *, lag(_fivetran_deleted) OVER w AS pd, {_PREV} FROM r
      WINDOW w AS (PARTITION BY contactid ORDER BY _fivetran_synced, _fivetran_deleted, {_ORDER})),
b AS (SELECT *, (NOT _fivetran_deleted) AND NOT (coalesce(pd = false, false) AND {_SAME}) AS starts FROM m),
v AS (SELECT *, lead(_fivetran_synced) OVER (PARTITION BY contactid ORDER BY _fivetran_synced, _fivetran_deleted, {_ORDER}) AS valid_to
      FROM b WHERE starts OR _fivetran_deleted)
SELECT contactid AS contact_id, _fivetran_synced AS valid_from, valid_to, valid_to IS NULL AS is_current,
       {", ".join(f"{raw} AS {staged}" for raw, staged in HISTORY_TRACKED.items())}
FROM v WHERE starts
"""
