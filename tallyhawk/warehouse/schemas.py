"""Declared schemas for warehouse tables and views. Data that does not match its schema is never published."""

from tallyhawk.sources.frames import parse_schema

_SPENDER_DEVIATION_SCHEMA = """
    spender_id bigint, months_spent bigint, months_above bigint, spend decimal(38,2),
    mean_spend decimal(18,2), mean_median decimal(18,2), deviation_sum decimal(38,2),
    relative_deviation double, mean_z double, deviation_rank bigint"""

_CATEGORY_SCHEMA = """
    category_code bigint, category_name string, expense_group string, allows_negative boolean,
    negative_reason string"""

SCHEMAS = {
    "spender_dimension": """
        version_key string, spender_id bigint, registry_id bigint, version_no int, spender_name string,
        party string, state_code string, is_office boolean, started_at timestamp_ntz, opening_note string,
        valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, version_count int""",
    "vendor_dimension": """
        vendor_key string, vendor_hash string, vendor_doc string, doc_kind string, vendor_name string,
        spelling_count bigint, first_period date, last_period date""",
    "category_dimension": _CATEGORY_SCHEMA,
    "served_categories": _CATEGORY_SCHEMA,
    "calendar_dimension": """
        calendar_day date, calendar_year int, calendar_month int, period date, iso_weekday int,
        is_weekend boolean, is_closed boolean, is_comparable boolean""",
    "fact": """
        entry_hash string, version_key string, vendor_hash string, vendor_key string, spender_id bigint,
        registry_id bigint, category_code bigint, term bigint, period date, issue_date date,
        reference_date date, party_at_spend string, state_at_spend string, published_party string,
        published_state string, document_id bigint, invoice_number string, invoice_type bigint,
        flight_leg string, document_url string, gross_amount decimal(14,2), disallowed_amount decimal(14,2),
        net_amount decimal(14,2), refund_amount decimal(14,2), is_office boolean, is_target_term boolean,
        is_closed boolean, is_comparable boolean, is_credit boolean, is_inconsistent boolean,
        source_file string, loaded_at timestamp_ntz, file_year int""",
    "monthly_deviation": """
        spender_id bigint, version_key string, period date, party string, state_code string,
        is_closed boolean, is_comparable boolean, entry_count bigint, version_spend decimal(38,2),
        month_spend decimal(38,2), peer_median decimal(18,2), peer_count bigint, deviation decimal(38,2),
        z_score double, allocated_deviation decimal(18,4)""",
    "spender_deviation": _SPENDER_DEVIATION_SCHEMA,
    "spender_profile": f"""
        {_SPENDER_DEVIATION_SCHEMA}, spender_name string, state_code string, current_party string,
        trajectory string, has_changed boolean, hhi double""",
    "party_deviation": """
        party string, spender_count bigint, spender_months bigint, spend decimal(38,2),
        deviation_sum decimal(38,4), mean_deviation double, is_ranked boolean, party_rank bigint""",
    "party_misattribution": """
        party string, spend decimal(38,2), deviation_sum decimal(38,4), overwritten_spend decimal(38,2),
        overwritten_deviation decimal(38,4), spend_error decimal(38,2), error_position bigint""",
    "spend_concentration": """
        spender_id bigint, state_code string, category_code bigint, vendor_key string, vendor_name string,
        entry_count bigint, vendor_spend decimal(38,2), category_spend decimal(38,2),
        spender_spend decimal(38,2), vendor_in_category double, vendor_in_spender double,
        category_share double, excess decimal(38,2)""",
    "freshness_report": """
        consumer_table string, built_at timestamp_ntz, newest_load timestamp_ntz, oldest_load timestamp_ntz,
        age_hours decimal(18,2), within_sla boolean, latest_period date, latest_closed date""",
    "spender_metrics": """
        spender_id bigint, spender_name string, state_code string, current_party string, label string,
        trajectory string, has_changed boolean, months_spent bigint, months_above bigint,
        spend decimal(38,2), deviation_sum decimal(38,2), relative_deviation double, hhi double,
        deviation_rank bigint, in_alert boolean""",
    "category_excess": """
        spender_id bigint, state_code string, category_code bigint, spend decimal(38,2),
        excess decimal(38,2), category_share double, excess_rank bigint""",
    "vendor_pareto": """
        spender_id bigint, vendor_key string, vendor_name string, spend decimal(38,2), entry_count bigint,
        vendor_position bigint, spend_share double, running_share double""",
    "metric_basis": """
        window_start date, window_end date, window_months bigint, latest_period date,
        data_as_of timestamp_ntz, misattributed_spend decimal(38,2), break_category bigint, break_start date""",
    "metric_context": """
        window_start date, window_end date, window_months bigint, latest_period date,
        data_as_of timestamp_ntz, age_hours double, within_sla boolean, misattributed_spend decimal(38,2),
        break_category bigint, break_start date""",
}


def column_names(model_name: str) -> list[str]:
    return parse_schema(SCHEMAS[model_name]).names
