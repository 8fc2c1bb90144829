"""Who buys what: parts bought together and per vehicle model, the way of a purchase
through its documents, shops under common management, and sales per supplier.

All of these read current rows, the live version of each id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsmart.functions import standardize as S
from partsmart.operators.graph import connected_components
from partsmart.operators.medians import exact_medians
from partsmart.plans import facts, vehicles
from partsmart.sources import specs
from partsmart.sources.staging import staged_cte

#: Contact roles that belong to shops.
SHOP_CONTACT_TYPES = (100, 103)

MINUTE = 60 * 1_000_000
HOUR = 60 * MINUTE


def _filled(c: Column) -> Column:
    return F.when(c != "", c)


def _party(c: str) -> Column:
    """The organisation behind a full key; NULL for a blank key."""
    return _filled(S.parent_key(S.code(c)))


def parts_bought(lines: DataFrame, documents: DataFrame, parts: DataFrame) -> DataFrame:
    """``(transaction_id, part_no)``, once each: parts that a line item of the transaction names."""
    line = lines.select("document_id", "part_pool_id")
    document = documents.where(F.col("transaction_id").isNotNull()).select("document_id", "transaction_id")
    part = parts.where(F.col("part_no") != "").select("part_pool_id", "part_no")
    return line.join(document, "document_id").join(part, "part_pool_id").select("transaction_id", "part_no").distinct()


def parts_bought_together(bought: DataFrame) -> DataFrame:
    """Pairs of parts bought on the same transaction, and how much more often than chance.

    ``bought`` holds each part of a transaction once.  ``lift`` is 1 for parts
    that meet as often as their frequencies alone suggest.
    """
    def side(x: str) -> DataFrame:
        return bought.select("transaction_id", F.col("part_no").alias(f"part_no_{x}"))

    def frequency(x: str) -> DataFrame:
        return side(x).groupBy(f"part_no_{x}").agg(F.count(F.lit(1)).alias(f"transactions_{x}"))

    pairs = (
        side("a").join(side("b"), "transaction_id").where("part_no_a < part_no_b")
        .groupBy("part_no_a", "part_no_b").agg(F.count(F.lit(1)).alias("transactions"))
    )
    total = bought.agg(F.count_distinct("transaction_id").cast("double")).scalar()
    by_chance = F.col("transactions_a").cast("double") * F.col("transactions_b")
    return pairs.join(frequency("a"), "part_no_a").join(frequency("b"), "part_no_b").select(
        "part_no_a", "part_no_b", "transactions", "transactions_a", "transactions_b", (F.col("transactions") * total / by_chance).alias("lift")
    )


def parts_by_vehicle_model(bought: DataFrame, visits: DataFrame, cars: DataFrame) -> DataFrame:
    """Parts bought for each make and model, with the model years of the repaired cars.

    ``visits`` names the car of each transaction by ``vin``; ``cars`` holds each car once.
    """
    year = F.when(F.col("vehicle_year") != 0, F.col("vehicle_year"))
    car = cars.select("vin", S.text("vehicle_make").alias("vehicle_make"), S.text("vehicle_model").alias("vehicle_model"), year.alias("year"))
    return (
        visits.select("transaction_id", "vin").distinct().join(car, "vin").join(bought, "transaction_id")
        .groupBy("vehicle_make", "vehicle_model", "part_no")
        .agg(
            F.count_distinct("transaction_id").alias("transactions"),
            F.count_distinct("vin").alias("vehicles"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def document_steps(documents: DataFrame) -> DataFrame:
    """``(transaction_id, source, target)``: each document of a transaction and the one opened next.

    The first document has no source and the last one no target.  Documents are
    ordered within each month; months are then joined end to end by their first
    and last documents, so a transaction of any length is spread over many tasks.
    """
    document = F.struct("doc_opened_at", "document_id", "document_type_id")
    rows = documents.dropna(subset=["transaction_id", "document_type_id", "doc_opened_at"]).select(
        "transaction_id", document.alias("source"), F.trunc(F.col("doc_opened_at").cast("date"), "month").alias("month")
    )
    following = F.lead("source").over(Window.partitionBy("transaction_id", "month").orderBy("source"))
    within = rows.withColumn("target", following).where(F.col("target").isNotNull())
    months = rows.groupBy("transaction_id", "month").agg(F.min("source").alias("first"), F.max("source").alias("last"))
    order = Window.partitionBy("transaction_id").orderBy("month")
    months = months.withColumns({"source": F.lag("last").over(order), "after": F.lead("first").over(order)})
    between = months.select("transaction_id", "source", F.col("first").alias("target"))
    ends = months.where(F.col("after").isNull()).select("transaction_id", F.col("last").alias("source"), F.col("after").alias("target"))
    return within.select("transaction_id", "source", "target").unionByName(between).unionByName(ends)


def document_flow(steps: DataFrame) -> DataFrame:
    """Which document type follows which, how often, on how many transactions, and after how many hours."""
    ends = ["from_document_type_id", "to_document_type_id"]
    took = F.unix_micros(F.col("target.doc_opened_at").cast("timestamp")) - F.unix_micros(F.col("source.doc_opened_at").cast("timestamp"))
    steps = steps.select(
        "transaction_id", F.col("source.document_type_id").alias(ends[0]), F.col("target.document_type_id").alias(ends[1]), took.alias("took")
    )
    counts = steps.groupBy(*ends).agg(F.count(F.lit(1)).alias("steps"), F.count_distinct("transaction_id").alias("transactions"))
    return counts.join(exact_medians(steps, ends, "took", MINUTE), ends, "left").select(
        *ends, "steps", "transactions", (F.col("median") / HOUR).alias("median_hours")
    )


def buying_groups(contacts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Shops that share email addresses, directly or through other shops, and what each such group buys.

    ``contacts`` may hold several versions of a contact; every address counts.
    """
    known = (
        contacts.where(F.col("contact_type_id").isin(*SHOP_CONTACT_TYPES))
        .select(_party("org_key").alias("shop_id"), _filled(S.code("email")).alias("email"))
        .dropna()
        .distinct()
    )
    least = known.groupBy("email").agg(F.min("shop_id").alias("least"))  # one link per shop and address, not one per pair
    groups = connected_components(known.join(least, "email"), "shop_id", "least").select(
        F.col("node").alias("shop_id"), F.col("comp").alias("group_id"), F.col("component_size").alias("group_shops")
    )
    emails = known.groupBy("shop_id").agg(F.count(F.lit(1)).alias("emails"))
    bought = (
        transactions.groupBy(_party("org_key_buyer").alias("shop_id"), _party("org_key_seller").alias("dealer_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(groups.select("shop_id", "group_id"), "shop_id")
    )
    by_shop = bought.groupBy("shop_id").agg(F.sum("n").alias("transactions"))
    by_group = bought.groupBy("group_id").agg(F.sum("n").alias("group_transactions"), F.count_distinct("dealer_id").alias("group_dealers"))
    joined = groups.join(emails, "shop_id").join(by_shop, "shop_id", "left").join(by_group, "group_id", "left")
    return joined.select(
        "shop_id", "group_id", "group_shops", "emails",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("transactions", "group_transactions", "group_dealers")],
    )


def supplier_sales(transactions: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Sales per supplier number and currency, through every dealer that carries the number.

    ``suppliers`` maps ``seller_org_key`` to ``supplier_number``.  A dealer with
    several numbers counts for each, so suppliers don't add up.  Sales of dealers
    without one stand under a NULL number.  Transactions are summed per dealer,
    shop and currency before they meet the map.
    """
    sales = transactions.groupBy(_party("org_key_seller").alias("seller"), _party("org_key_buyer").alias("shop"), "currency_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amt_trx_total").alias("amount"),
        F.min("trx_opened_at").alias("first"),
        F.max("trx_opened_at").alias("last"),
    )
    numbers = suppliers.select(_party("seller_org_key").alias("seller"), "supplier_number").dropna().distinct()
    return (
        sales.join(numbers, "seller", "left")
        .groupBy("supplier_number", "currency_id")
        .agg(
            F.count_distinct("seller").alias("sellers"),
            F.count_distinct("shop").alias("shops"),
            F.sum("n").alias("transactions"),
            F.sum("amount").cast("decimal(38,4)").alias("total_amount"),
            F.min("first").alias("first_opened"),
            F.max("last").alias("last_opened"),
        )
    )


# --- reference SQL (DuckDB) ------------------------------------------------

_BOUGHT_SQL = (
    f"{facts.current_cte(facts.LINEITEM_FACT, 'l')}, {facts.current_cte(facts.DOCUMENT_FACT, 'd')}, {facts.current_cte(facts.PARTPOOL_FACT, 'p')},"
    " bought AS (SELECT DISTINCT d.transaction_id, p.part_no FROM l, d, p WHERE l.document_id = d.document_id"
    " AND l.part_pool_id = p.part_pool_id AND p.part_no <> '' AND d.transaction_id IS NOT NULL)"
)

PARTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BOUGHT_SQL}, one AS (SELECT part_no, count(*) AS n FROM bought GROUP BY part_no)
SELECT a.part_no AS part_no_a, b.part_no AS part_no_b, count(*) AS transactions, any_value(x.n) AS transactions_a, any_value(y.n) AS transactions_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.transaction_id = b.transaction_id AND a.part_no < b.part_no
JOIN one x ON x.part_no = a.part_no JOIN one y ON y.part_no = b.part_no
GROUP BY a.part_no, b.part_no
"""

PARTS_BY_VEHICLE_MODEL_SQL = f"""
WITH {_BOUGHT_SQL}, car AS ({vehicles.DIM_VEHICLE_SQL}),
visit AS (SELECT * FROM vehicle WHERE NOT _fivetran_deleted
          QUALIFY row_number() OVER (PARTITION BY vehicleid ORDER BY _fivetran_synced DESC, updatedon DESC NULLS LAST) = 1)
SELECT trim(car.vehicle_make) AS vehicle_make, trim(car.vehicle_model) AS vehicle_model, part_no,
       count(DISTINCT bought.transaction_id) AS transactions, count(DISTINCT car.vin) AS vehicles,
       min(nullif(car.vehicle_year, 0)) AS first_year, max(nullif(car.vehicle_year, 0)) AS last_year
FROM bought JOIN visit ON visit.transactionid = bought.transaction_id JOIN car ON car.vin = visit.vinnumber
GROUP BY ALL
"""

DOCUMENT_FLOW_SQL = f"""
WITH {facts.current_cte(facts.DOCUMENT_FACT, 'd')},
named AS (SELECT * FROM d WHERE transaction_id IS NOT NULL AND document_type_id IS NOT NULL AND doc_opened_at IS NOT NULL),
step AS (
  SELECT transaction_id, document_type_id AS t, lead(document_type_id) OVER w AS u, lag(document_type_id) OVER w IS NULL AS opens,
         date_diff('microsecond', doc_opened_at, lead(doc_opened_at) OVER w) / 3.6e9 AS hours
  FROM named WINDOW w AS (PARTITION BY transaction_id ORDER BY doc_opened_at, document_id)),
every AS (SELECT transaction_id, t, u, hours FROM step UNION ALL SELECT transaction_id, NULL, t, NULL FROM step WHERE opens)
SELECT t AS from_document_type_id, u AS to_document_type_id, count(*) AS steps, count(DISTINCT transaction_id) AS transactions, median(hours) AS median_hours
FROM every GROUP BY t, u
"""

BUYING_GROUPS_SQL = f"""
WITH RECURSIVE {facts.current_cte(facts.TRANSACTION_FACT, 't')}, {staged_cte(specs.CONTACT)},
known AS (SELECT DISTINCT nullif(left(upper(trim(org_key)), 11), '') AS shop, nullif(upper(trim(email)), '') AS email
          FROM stage_contact WHERE contact_type_id IN (100, 103)),
link AS (SELECT DISTINCT a.shop AS x, b.shop AS y FROM known a JOIN known b USING (email) WHERE a.shop IS NOT NULL AND b.shop IS NOT NULL),
reach AS (SELECT x, y FROM link UNION SELECT reach.x, link.y FROM reach JOIN link ON link.x = reach.y),
member AS (SELECT x AS shop, min(y) AS g, count(*) AS n FROM reach GROUP BY x),
sale AS (SELECT nullif(left(org_key_buyer, 11), '') AS shop, nullif(left(org_key_seller, 11), '') AS dealer FROM t)
SELECT m.shop AS shop_id, m.g AS group_id, m.n AS group_shops,
       (SELECT count(email) FROM known WHERE known.shop = m.shop) AS emails,
       (SELECT count(*) FROM sale WHERE sale.shop = m.shop) AS transactions,
       (SELECT count(*) FROM sale JOIN member o ON o.shop = sale.shop WHERE o.g = m.g) AS group_transactions,
       (SELECT count(DISTINCT dealer) FROM sale JOIN member o ON o.shop = sale.shop WHERE o.g = m.g) AS group_dealers
FROM member m
"""
