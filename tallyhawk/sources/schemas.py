"""Input table schemas and schema validation."""

from pyspark.sql.types import StructType

from tallyhawk.errors import SchemaMismatchError

# The fields of a published ledger line, in file order.
LEDGER_FIELDS = tuple("""
    spender_name person_id registry_id card_number term_start_year state_code party term
    category_code category_name spec_code spec_name vendor_name vendor_doc invoice_number invoice_type
    issued_at gross_amount disallowed_amount net_amount period_month period_year instalment passenger
    flight_leg batch_number reimbursement_number refunded_at refund_amount spender_id document_id
    document_url
    """.split())

LEDGER_LINE_SCHEMA = ", ".join(f"{name} string" for name in LEDGER_FIELDS)

EXPENSE_ENTRY_SCHEMA = """
    entry_id bigint, document_id bigint, spender_id bigint, payee_id bigint, category_code bigint,
    spec_code int, party string, state_code string, term int, invoice_number string, invoice_type int,
    issued_at timestamp_ntz, gross_amount decimal(12,2), disallowed_amount decimal(12,2),
    net_amount decimal(12,2), period_month int, period_year int, instalment int, passenger string,
    flight_leg string, batch_number int, reimbursement_number string, refunded_on date,
    refund_amount decimal(12,2), document_url string, ingested_at timestamp_ntz"""

_DOWNLOADED_LINE_SCHEMA = (
    f"{LEDGER_LINE_SCHEMA}, file_year int, loaded_at timestamp_ntz"
)
_RESPONSE_SCHEMA = "response_id bigint, registry_id string, run_at timestamp_ntz, attempt int, http_status int, body string"

INPUT_SCHEMAS = {
    "ledger_raw": _DOWNLOADED_LINE_SCHEMA,
    "ledger_reissued": _DOWNLOADED_LINE_SCHEMA,
    "history_responses": _RESPONSE_SCHEMA,
    "history_reissued": _RESPONSE_SCHEMA,
    "category_rules": """
        category_code bigint, category_name string, expense_group string, allows_negative boolean,
        negative_reason string""",
    "publication_breaks": "category_code bigint, break_start date, break_note string, evidence string",
    "expense_entries": EXPENSE_ENTRY_SCHEMA,
    "entry_changes": f"change_seq bigint, changed_at timestamp_ntz, {EXPENSE_ENTRY_SCHEMA}",
    "spenders": """
        spender_id bigint, spender_name string, person_id string, registry_id string, card_number string,
        created_at timestamp_ntz""",
    "payees": "payee_id bigint, vendor_doc string, vendor_name string, created_at timestamp_ntz",
    "companies": """
        company_id string, company_root string, legal_name string, trade_name string,
        activity_code string, activity_name string, share_capital double, opened_on string,
        state_code string, city string""",
    "company_partners": """
        company_id string, partner_type string, partner_doc string, partner_name string,
        partner_role string, share_pct double""",
    "alert_snapshots": """
        data_as_of timestamp_ntz, spender_id bigint, spender_name string, current_party string,
        state_code string, deviation_rank int, deviation_sum decimal(18,2),
        relative_deviation decimal(10,4), months_above int, months_spent int, window_start date,
        window_end date, published_at timestamp_ntz""",
    "audit_decisions": """
        decision_id bigint, spender_id bigint, data_as_of timestamp_ntz, verdict string, note string,
        recorded_by string, recorded_at timestamp_ntz""",
    "known_cases": "case_id bigint, registry_id string, change_date date, party_before string, party_after string",
}


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """Describe each missing column, undeclared column and type mismatch, ignoring order and nullability."""
    actual_types, expected_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (actual, expected)
    )
    return [
        *(f"{name} is missing" for name in expected_types if name not in actual_types),
        *(
            f"{name} is not declared"
            for name in actual_types
            if name not in expected_types
        ),
        *(
            f"{name} is {actual_types[name]}, not {dtype}"
            for name, dtype in expected_types.items()
            if actual_types.get(name, dtype) != dtype
        ),
    ]


def require_schema(actual: StructType, expected: StructType, dataset_name: str) -> None:
    if mismatches := find_schema_mismatches(actual, expected):
        raise SchemaMismatchError(f"{dataset_name}: {'; '.join(mismatches)}")
