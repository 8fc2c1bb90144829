"""Declared column specs of the replicated source tables.

Each spec lists the staged columns in published order with their Spark
type.  The raw column is the staged name with its underscores removed,
unless the spec names it explicitly.  One spec yields both the schema the
raw table is read with and the projection that stages it, so names and
types are declared exactly once.

The replication tool adds ``_fivetran_synced`` (UTC instant of the copy,
staged as ``ingested_at``) and ``_fivetran_deleted`` (tombstone flag, not
staged) to every table except the contact-type enumeration and the VIN
pattern catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SYNC_COL = "_fivetran_synced"
DELETED_COL = "_fivetran_deleted"
INGESTED_AT = "ingested_at"

_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "decimal": T.DecimalType(38, 4),
    "ts_ntz": T.TimestampNTZType(),
    "ts": T.TimestampType(),
}


@dataclass(frozen=True)
class Column:
    name: str
    type_name: str
    raw: str | None = None

    @property
    def raw_name(self) -> str:
        return self.raw if self.raw is not None else self.name.replace("_", "")

    @property
    def spark_type(self) -> T.DataType:
        return _TYPES[self.type_name]


@dataclass(frozen=True)
class SourceSpec:
    """A replicated table: its raw name, staged name, key and columns."""

    raw_table: str
    staged_table: str
    key: tuple[str, ...]
    columns: tuple[Column, ...]
    replicated: bool = True
    # Columns written to the staged table but left out of the rows a
    # staging job returns (wide payloads nobody downstream reads by default).
    unreturned: tuple[str, ...] = field(default_factory=tuple)
    # Staged columns with no raw counterpart: always a typed NULL.
    absent: tuple[str, ...] = field(default_factory=tuple)

    @property
    def staged_columns(self) -> list[Column]:
        cols = list(self.columns)
        if self.replicated:
            cols.append(Column(INGESTED_AT, "ts", SYNC_COL))
        return cols

    @property
    def returned_names(self) -> list[str]:
        return [c.name for c in self.staged_columns if c.name not in self.unreturned]

    def raw_schema(self) -> T.StructType:
        """Schema the raw table is read with (only the columns staging uses)."""
        fields = [
            T.StructField(c.raw_name, c.spark_type, True)
            for c in self.columns
            if c.name not in self.absent
        ]
        if self.replicated:
            fields.append(T.StructField(SYNC_COL, T.TimestampType(), True))
            fields.append(T.StructField(DELETED_COL, T.BooleanType(), True))
        return T.StructType(fields)

    def staged_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, True) for c in self.staged_columns]
        )


def _cols(spec: str, **raw: str) -> tuple[Column, ...]:
    """Parse ``"name type, name type, ..."``; keyword args give raw names."""
    out = []
    for item in spec.split(","):
        name, type_name = item.split()
        out.append(Column(name, type_name, raw.get(name)))
    return tuple(out)


CONTACT = SourceSpec(
    "contact",
    "stage_contact",
    ("contact_id",),
    _cols(
        "contact_id bigint, transaction_id bigint, document_id bigint, contact_type_id bigint,"
        " status_id bigint, org_name string, org_key string, name_title string, first_name string,"
        " middle_name string, last_name string, last_name_2 string, name_suffix string,"
        " nickname string, email string, phone_business string, phone_mobile string,"
        " phone_fax string, address_line_1 string, address_line_2 string, address_line_3 string,"
        " city string, state string, postal_code string, country_code string, locale_code string,"
        " website string, comment string, created_by string, updated_by string, latitude double,"
        " longitude double, created_at ts_ntz, updated_at ts_ntz",
        first_name="namefirst",
        middle_name="namemiddle",
        last_name="namelast1",
        last_name_2="namelast2",
        nickname="namenick",
        country_code="country",
        created_at="createdon",
        updated_at="updatedon",
    ),
)

DEALER_LINK = SourceSpec(
    "dealer_link",
    "stage_dealer_link",
    ("fivetran_id",),
    _cols(
        "group_id bigint, status bigint, fivetran_id string, dealer_id string,"
        " connected_dealer_id string, created_by string, updated_by string, distance_km double,"
        " created_at ts_ntz, updated_at ts_ntz",
        fivetran_id="_fivetran_id",
        distance_km="distance_km",
        created_at="createdon",
        updated_at="updatedon",
    ),
)

ENROLLMENT = SourceSpec(
    "dealer_enrollment",
    "stage_enrollment",
    ("dealer_oem_enrollment_id",),
    _cols(
        "dealer_oem_enrollment_id bigint, oem_id bigint, dealer_id string, oem_name string,"
        " is_active boolean, created_at ts_ntz, updated_at ts_ntz",
        dealer_oem_enrollment_id="id",
        created_at="createdonutc",
        updated_at="updatedonutc",
    ),
)

DEALER_TRIAL = SourceSpec(
    "dealer_trial",
    "stage_dealer_trial",
    ("dealer_trial_id",),
    _cols(
        "dealer_trial_id bigint, status_id bigint, dealer_id string, trial_started_at ts_ntz,"
        " trial_ended_at ts_ntz, created_at ts_ntz, updated_at ts_ntz",
        trial_started_at="trialstartatutc",
        trial_ended_at="trialendatutc",
        created_at="createdonutc",
        updated_at="updatedonutc",
    ),
)

SHOP_CONFIG = SourceSpec(
    "shop_config",
    "stage_shop_config",
    ("shop_config_id",),
    _cols(
        "shop_config_id bigint, order_type bigint, shop_id string, location_code string,"
        " created_by string, updated_by string, created_at ts_ntz, updated_at ts_ntz",
        shop_config_id="id",
        created_at="createddate",
        updated_at="updateddate",
    ),
)

VEHICLE = SourceSpec(
    "vehicle",
    "stage_vehicle",
    ("vehicle_id",),
    _cols(
        "vehicle_id bigint, transaction_id bigint, document_id bigint, vehicle_type_id bigint,"
        " status_id bigint, owner_id bigint, vehicle_year bigint, plate_country_code_id bigint,"
        " vin string, vin_source string, vehicle_make string, vehicle_model string,"
        " body_trim_code string, paint_exterior_color_code string, odometer_reading string,"
        " plate_number string, plate_type string, plate_state_province string,"
        " created_by string, updated_by string, vin_decoded_correctly boolean,"
        " plate_expiration_date ts_ntz, auto_pickup_at ts_ntz, auto_dropoff_at ts_ntz,"
        " created_at ts_ntz, updated_at ts_ntz",
        vin="vinnumber",
        odometer_reading="vehicleodometerreading",
        auto_pickup_at="timeautopickup",
        auto_dropoff_at="timeautodropoff",
        created_at="createdon",
        updated_at="updatedon",
    ),
)

TRANSACTION = SourceSpec(
    "trx",
    "stage_transaction",
    ("transaction_id",),
    _cols(
        "transaction_id bigint, transaction_parent_id bigint, workflow_id bigint,"
        " transaction_type_id bigint, transaction_subtype_id bigint, transaction_state_id bigint,"
        " transaction_substate_id bigint, transmission_type_id bigint, status_id bigint,"
        " currency_id bigint, supplement_level bigint, transaction_event_log_id bigint,"
        " transaction_no string, org_key_buyer string, org_key_seller string,"
        " org_key_initiator string, org_key_responder string, org_key_integrator string,"
        " repair_order_number string, repair_order_type string, claim_number string,"
        " insurance_company_name string, external_insurance_id string,"
        " external_insurance_branch_id string, external_id string, external_xml string,"
        " external_ird string, external_field_1 string, external_field_2 string,"
        " external_field_3 string, external_field_4 string, external_field_5 string,"
        " created_by string, updated_by string, amt_parts decimal, amt_labor decimal,"
        " amt_materials decimal, amt_sublet decimal, amt_deductible decimal,"
        " amt_trx_subtotal decimal, amt_trx_tax decimal, amt_trx_shipping decimal,"
        " amt_trx_adjustment decimal, amt_trx_total decimal, trx_opened_at ts_ntz,"
        " trx_closed_at ts_ntz, trx_posted_at ts_ntz, trx_voided_at ts_ntz,"
        " appointment_at ts_ntz, complete_estimate_at ts_ntz, complete_actual_at ts_ntz,"
        " customer_pickup_at ts_ntz, vehicle_dropoff_at ts_ntz, created_at ts_ntz,"
        " updated_at ts_ntz",
        trx_opened_at="datetrxopen",
        trx_closed_at="datetrxclose",
        trx_posted_at="datetrxpost",
        trx_voided_at="datetrxvoid",
        appointment_at="timeappointment",
        complete_estimate_at="timecompleteestimate",
        complete_actual_at="timecompleteactual",
        customer_pickup_at="timecustomerpickup",
        vehicle_dropoff_at="timevehicledropoff",
        created_at="createdon",
        updated_at="updatedon",
    ),
)

DOCUMENT = SourceSpec(
    "trx_document",
    "stage_document",
    ("document_id",),
    _cols(
        "document_id bigint, transaction_id bigint, document_parent_id bigint,"
        " document_type_id bigint, document_subtype_id bigint, document_state_id bigint,"
        " document_substate_id bigint, status_id bigint, sourcing_type bigint,"
        " manufacturer_id bigint, payment_method_id bigint, ship_carrier_type_id bigint,"
        " ship_service_type_id bigint, ship_bill_type_id bigint, ship_dropoff_type_id bigint,"
        " ship_strategy_type_id bigint, ship_weight_uom_id bigint, document_event_log_id bigint,"
        " document_no string, org_key_doc_source string, org_key_doc_target string,"
        " ship_tracking_no string, ship_bill_act_shipper string, ship_bill_act_recipient string,"
        " ship_bill_act_third_party string, external_id string, external_xml string,"
        " external_ird string, external_field_1 string, external_field_2 string,"
        " external_field_3 string, external_field_4 string, external_field_5 string,"
        " created_by string, updated_by string, amt_doc_subtotal decimal, amt_doc_tax decimal,"
        " amt_doc_shipping decimal, amt_doc_handling decimal, amt_doc_adjustment decimal,"
        " amt_doc_core_total decimal, amt_doc_total decimal, ship_weight decimal,"
        " ship_est_value decimal, doc_opened_at ts_ntz, doc_closed_at ts_ntz,"
        " doc_posted_at ts_ntz, doc_voided_at ts_ntz, requested_delivery_at ts_ntz,"
        " ship_at ts_ntz, ship_delivery_at ts_ntz, ship_expected_at ts_ntz, created_at ts_ntz,"
        " updated_at ts_ntz",
        doc_opened_at="datedocopen",
        doc_closed_at="datedocclose",
        doc_posted_at="datedocpost",
        doc_voided_at="datedocvoid",
        requested_delivery_at="daterequesteddelivery",
        ship_at="shipdate",
        ship_delivery_at="shipdeliverydate",
        ship_expected_at="shipexpecteddate",
        created_at="createdon",
        updated_at="updatedon",
    ),
    absent=("ship_strategy_type_id",),
)

_LINEITEM_PAYLOAD = (
    "external_xml",
    "external_ird",
    "external_field_1",
    "external_field_2",
    "external_field_3",
    "external_field_4",
    "external_field_5",
)

LINEITEM = SourceSpec(
    "line_item",
    "stage_lineitem",
    ("line_item_id",),
    _cols(
        "line_item_id bigint, line_item_parent_id bigint, document_id bigint,"
        " part_pool_id bigint, line_item_type_id bigint, line_item_sort bigint,"
        " line_item_state_id bigint, line_item_substate_id bigint, status_id bigint,"
        " manufacturer_id bigint, unit_of_measure_id bigint, package_type_id bigint,"
        " package_weight_uom_id bigint, package_uom_id bigint, line_item_event_log_id bigint,"
        " line_item_no string, item_name string, item_description string,"
        " package_tracking_no string, part_pool_data_source string, external_id string,"
        " external_xml string, external_ird string, external_field_1 string,"
        " external_field_2 string, external_field_3 string, external_field_4 string,"
        " external_field_5 string, created_by string, updated_by string, qty decimal,"
        " qty_available decimal, qty_on_hand decimal, qty_on_order decimal,"
        " qty_each_per_unit decimal, amt_unit_cost decimal, amt_unit_list decimal,"
        " amt_unit_wholesale decimal, amt_unit_trade decimal, amt_unit_core decimal,"
        " amt_unit_base decimal, amt_unit_net decimal, amt_unit_final decimal,"
        " amt_unit_adjust decimal, amt_ext_cost decimal, amt_ext_list decimal,"
        " amt_ext_wholesale decimal, amt_ext_trade decimal, amt_ext_core decimal,"
        " amt_ext_base decimal, amt_ext_net decimal, amt_ext_final decimal,"
        " amt_ext_adjust decimal, amt_tax decimal, amt_shipping decimal, package_weight decimal,"
        " package_height decimal, package_width decimal, package_length decimal,"
        " package_ship_cost decimal, package_est_value decimal, amt_baf_source decimal,"
        " part_avail_at ts_ntz, created_at ts_ntz, updated_at ts_ntz",
        package_weight_uom_id="packagewgtuomid",
        item_description="itemdesc",
        part_avail_at="partavaildate",
        created_at="createdon",
        updated_at="updatedon",
    ),
    unreturned=_LINEITEM_PAYLOAD + ("package_height", "package_width", "package_length"),
)

PARTPOOL = SourceSpec(
    "part_pool",
    "stage_partpool",
    ("part_pool_id",),
    _cols(
        "part_pool_id bigint, transaction_id bigint, part_pool_parent_id bigint,"
        " part_pool_type_id bigint, manufacturer_id bigint, part_type_external_id bigint,"
        " part_type_internal_id bigint, status_id bigint, scrub_validity_mask bigint,"
        " part_no string, part_description string, locale_code string, part_no_dlr string,"
        " part_no_apm string, part_no_dms string, part_no_epc string,"
        " part_description_dlr string, part_description_apm string,"
        " part_description_dms string, part_description_epc string, external_id string,"
        " external_xml string, external_ird string, external_field_1 string,"
        " external_field_2 string, external_field_3 string, external_field_4 string,"
        " external_field_5 string, created_by string, updated_by string, part_usage decimal,"
        " part_usage_dlr decimal, part_usage_apm decimal, part_usage_dms decimal,"
        " part_usage_epc decimal, amt_unit_cost decimal, amt_unit_list decimal,"
        " amt_unit_wholesale decimal, amt_unit_trade decimal, amt_unit_core decimal,"
        " amt_unit_cost_dlr decimal, amt_unit_list_dlr decimal, amt_unit_wholesale_dlr decimal,"
        " amt_unit_trade_dlr decimal, amt_unit_core_dlr decimal, amt_unit_cost_apm decimal,"
        " amt_unit_list_apm decimal, amt_unit_wholesale_apm decimal, amt_unit_trade_apm decimal,"
        " amt_unit_core_apm decimal, amt_unit_cost_dms decimal, amt_unit_list_dms decimal,"
        " amt_unit_wholesale_dms decimal, amt_unit_trade_dms decimal, amt_unit_core_dms decimal,"
        " amt_unit_cost_epc decimal, amt_unit_list_epc decimal, amt_unit_wholesale_epc decimal,"
        " amt_unit_trade_epc decimal, amt_unit_core_epc decimal, is_validate_pass boolean,"
        " is_scrub_vin_pass boolean, scrub_validated_at ts_ntz, created_at ts_ntz,"
        " updated_at ts_ntz",
        part_description="partdesc",
        part_description_dlr="partdescdlr",
        part_description_apm="partdescapm",
        part_description_dms="partdescdms",
        part_description_epc="partdescepc",
        is_validate_pass="validatepass",
        is_scrub_vin_pass="scrubvinpass",
        scrub_validated_at="scrubvaldate",
        created_at="createdon",
        updated_at="updatedon",
    ),
    unreturned=_LINEITEM_PAYLOAD
    + ("part_usage_dlr", "part_usage_apm", "part_usage_dms", "part_usage_epc"),
)

CONTACT_TYPE = SourceSpec(
    "contact_type",
    "stage_contact_type",
    (),
    _cols(
        "contact_type_id bigint, contact_type_name string, contact_type_remark string",
        contact_type_id="contacttypeid",
        contact_type_name="contacttypekey",
        contact_type_remark="remark",
    ),
    replicated=False,
)

# Masters and maps the marketplace replicates besides the transactional log.
COUNTRY = SourceSpec(
    "countrymaster",
    "stage_country",
    ("country_id",),
    _cols(
        "country_id bigint, country_name string, two_letter_iso_code string,"
        " three_letter_iso_code string",
        country_name="country",
    ),
)

CURRENCY = SourceSpec(
    "currencymaster",
    "stage_currency",
    ("currency_id",),
    _cols(
        "currency_id bigint, currency_name string, currency_code string",
        currency_name="currency",
        currency_code="threeletterisocode",
    ),
)

MANUFACTURER = SourceSpec(
    "manufacturer",
    "stage_manufacturer",
    ("manufacturer_id",),
    _cols(
        "manufacturer_id bigint, industry_id bigint, manufacturer_name_long string,"
        " manufacturer_name_short string, abbreviation string, manufacturer_key string,"
        " org_key string, is_phoenix_published_inv boolean",
        manufacturer_name_long="namelong",
        manufacturer_name_short="nameshort",
    ),
)

PROGRAM_LINE = SourceSpec(
    "program_line",
    "stage_program_line",
    ("line_item_id", "program_id"),
    _cols(
        "line_item_id bigint, program_id bigint, transaction_id bigint,"
        " comparison_result_id bigint, qualification_type_id bigint,"
        " qualification_status_id bigint, status_id bigint, program_value decimal,"
        " program_match_message string, program_display_text string,"
        " part_num_oe_xref string, is_show_columns boolean, created_by string,"
        " updated_by string, created_at ts_ntz, updated_at ts_ntz",
        is_show_columns="showcolumns",
        created_at="createdon",
        updated_at="updatedon",
    ),
)

SHOP_USER = SourceSpec(
    "shop_user",
    "stage_shop_user",
    ("shop_user_mapper_id",),
    _cols(
        "shop_user_mapper_id bigint, user_id string, external_id string, created_by string,"
        " updated_by string, created_at ts_ntz, updated_at ts_ntz",
        shop_user_mapper_id="id",
        created_at="createddate",
        updated_at="updateddate",
    ),
)

SUPPLIER_MAP = SourceSpec(
    "supplier_map",
    "stage_supplier_map",
    ("supplier_mapper_id",),
    _cols(
        "supplier_mapper_id bigint, supplier_number bigint, seller_org_key string",
        supplier_mapper_id="id",
    ),
)

# Staging order: small masters first, the change logs after.
ALL_SPECS: tuple[SourceSpec, ...] = (
    CONTACT,
    DEALER_TRIAL,
    DEALER_LINK,
    ENROLLMENT,
    SHOP_CONFIG,
    VEHICLE,
    TRANSACTION,
    DOCUMENT,
    LINEITEM,
    PARTPOOL,
    CONTACT_TYPE,
    COUNTRY,
    CURRENCY,
    MANUFACTURER,
    PROGRAM_LINE,
    SHOP_USER,
    SUPPLIER_MAP,
)

# Tables that a warehouse is built from and kept up to date with.
WAREHOUSE_SPECS: tuple[SourceSpec, ...] = tuple(s for s in ALL_SPECS if s.replicated and s not in (SHOP_USER, SUPPLIER_MAP))

SPECS_BY_RAW = {s.raw_table: s for s in ALL_SPECS}
SPECS_BY_STAGED = {s.staged_table: s for s in ALL_SPECS}

# The ten change-log tables the marketplace replicates and the test data carries.
CHANGE_LOGS: tuple[SourceSpec, ...] = (
    CONTACT,
    DEALER_TRIAL,
    DEALER_LINK,
    ENROLLMENT,
    SHOP_CONFIG,
    VEHICLE,
    TRANSACTION,
    DOCUMENT,
    LINEITEM,
    PARTPOOL,
)

# VIN signature catalogue: read as is, never staged.
VIN_PATTERN_SCHEMA = T.StructType(
    [
        T.StructField("vin_signi_pattrn_mask", T.StringType(), True),
        T.StructField("mak_nm", T.StringType(), True),
        T.StructField("mdl_desc", T.StringType(), True),
    ]
)
