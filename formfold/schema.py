"""Table layouts and fixed values of the funding application.

The application table has 56 columns: two keys, 50 payload columns, the
signature URL, the create and update audit times and the review status.
Misspelt column names are part of the export format and stay as they are.
"""

from __future__ import annotations

# The six application forms, in the order an applicant fills them in.
FORMS = (
    "basic",
    "bank_statements_doc_form",
    "business_inform",
    "owner_inform",
    "id_verification_form",
    "voided_check_form",
)

# Step each form redirects to after a submit (the page is /apply/?<step>).
NEXT_STEPS = {
    "basic": "business-revenue-verification",
    "bank_statements_doc_form": "business-info",
    "business_inform": "owner-info",
    "owner_inform": "identity-verification",
    "id_verification_form": "voided-check-verification",
    "voided_check_form": "thank-you-lr",
}

# Label of the browser's form_success analytics event, per form.
SUCCESS_LABELS = {
    "basic": "Basic Information Form",
    "bank_statements_doc_form": "Business Revenue Verification Form",
    "business_inform": "Business Information Form",
    "owner_inform": "Owner Information Form",
    "id_verification_form": "Identity Verification Form",
    "voided_check_form": "Funding Account Information Form",
    "application_form": "Submit application form",
}

# Steps of the step page, in order; the first is the fallback.
STEPS = (
    "business-revenue-verification",
    "business-revenue-verification1",
    "business-info",
    "owner-info",
    "identity-verification",
    "voided-check-verification",
    "application",
    "thank-you-lr",
)

# US states and their postal codes.
STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR", "California": "CA",
    "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE", "Florida": "FL", "Georgia": "GA",
    "Hawaii": "HI", "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA",
    "Kansas": "KS", "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS", "Missouri": "MO",
    "Montana": "MT", "Nebraska": "NE", "Nevada": "NV", "New Hampshire": "NH", "New Jersey": "NJ",
    "New Mexico": "NM", "New York": "NY", "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH",
    "Oklahoma": "OK", "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Vermont": "VT",
    "Virginia": "VA", "Washington": "WA", "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
}

MAX_UPLOAD_BYTES = 10 * 1024 * 1024
SESSION_HOURS = 24
ACCEPTED = "accepted"
DEFAULT_BASE_URL = "https://apply.fundingdesk.test/wp-content/uploads"

# Payload columns as (name, type, VARCHAR limit or None for TEXT/typed).
PAYLOAD = (
    ("basic_purpose_of_funding", "string", 150),
    ("basic_desired_amount", "string", 100),
    ("basic_years_in_business", "string", 100),
    ("basic_business_name", "string", 255),
    ("basic_last_3_months_avg_deposit_volume", "string", 100),
    ("basic_business_type", "string", 100),
    ("basic_industry_parent", "string", 100),
    ("basic_industry_sub", "string", 100),
    ("basic_credit_score", "string", 100),
    ("basic_first_name", "string", 100),
    ("basic_last_name", "string", 100),
    ("basic_email", "string", 150),
    ("basic_phone_number", "string", 30),
    ("basic_how_soon", "string", 100),
    ("last4_bank_statement1", "string", None),
    ("last4_bank_statement2", "string", None),
    ("last4_bank_statement3", "string", None),
    ("last4_bank_statement4", "string", None),
    ("bussiness_address", "string", 255),
    ("bussiness_address2", "string", 255),
    ("business_city", "string", 100),
    ("business_state", "string", 50),
    ("business_zip", "string", 20),
    ("business_type", "string", 100),
    ("business_ein", "string", 30),
    ("business_count", "string", 50),
    ("ownership_start_date", "date", None),
    ("website", "string", 255),
    ("business_description", "string", None),
    ("mca_yes_no", "string", 20),
    ("approximate_existing_balance", "decimal(12,2)", None),
    ("with_which_company", "string", 255),
    ("monthlly_credit_card_volume", "decimal(12,2)", None),
    ("location_rent_own", "string", 20),
    ("monthly_rent_payment_amount", "decimal(12,2)", None),
    ("landlord_contact_name", "string", 100),
    ("landlord_phone_number", "string", 30),
    ("monthly_mortage_payment_amount", "decimal(12,2)", None),
    ("owner_address", "string", 255),
    ("owner_address2", "string", 255),
    ("owner_city", "string", 100),
    ("owner_state", "string", 50),
    ("owner_zip", "string", 20),
    ("owner_birth", "date", None),
    ("owner_credit_score", "string", 20),
    ("owner_title", "string", 100),
    ("owner_ssn", "string", 30),
    ("own_100percent", "string", 20),
    ("signature", "string", None),
    ("driver_license", "string", None),
    ("voided_check", "string", None),
)

PAYLOAD_COLUMNS = tuple(name for name, _, _ in PAYLOAD)
PAYLOAD_TYPES = {name: typ for name, typ, _ in PAYLOAD}
VARCHAR_LIMITS = {name: limit for name, _, limit in PAYLOAD if limit is not None}
KEY_LIMIT = 64  # characters of submission_id
DATE_COLUMNS = tuple(n for n, t, _ in PAYLOAD if t == "date")
DECIMAL_COLUMNS = tuple(n for n, t, _ in PAYLOAD if t.startswith("decimal"))

APPLICATION_COLUMNS = (
    ("id", "bigint"),
    ("submission_id", "string"),
    *((name, typ) for name, typ, _ in PAYLOAD),
    ("created_at", "timestamp_ntz"),
    ("updated_at", "timestamp_ntz"),
    ("status", "string"),
)
APPLICATION_NAMES = tuple(n for n, _ in APPLICATION_COLUMNS)
APPLICATION_DDL = ", ".join(f"{n} {t}" for n, t in APPLICATION_COLUMNS)

# Raw inputs, read with these schemas rather than inferred.
FORM_POSTS_DDL = (
    "seq bigint, ts timestamp, browser_id string, posted_id string, cookie_id string, "
    "is_ajax boolean, action string, form_name string, page_path string, "
    "post_form_fields map<string,string>, post_fields map<string,string>, "
    "request_fields map<string,string>, terms_accepted boolean, ca_ny boolean, "
    "files_nested struct<name: map<string,string>, type: map<string,string>, "
    "tmp_name: map<string,string>, error: map<string,int>, size: map<string,bigint>>, "
    "files_single map<string, struct<name: string, tmp_name: string, error: int, size: bigint>>, "
    "files_multi map<string, struct<name: array<string>, tmp_name: array<string>, "
    "error: array<int>, size: array<bigint>>>"
)
ACCEPT_BODIES_DDL = "seq bigint, ts timestamp, body string"
TEMP_FILES_DDL = "tmp_name string, content binary"
PLACE_LOOKUPS_DDL = (
    "lookup_id bigint, ts timestamp, submission_id string, form_name string, "
    "formatted_address string, address_components array<struct<types: array<string>, "
    "long_name: string, short_name: string>>"
)
PAGE_VIEWS_DDL = "view_id bigint, ts timestamp, browser_id string, url string"
INDUSTRY_CODES_DDL = "parent string, position int, sub string"
FORM_FIELDS_DDL = "form_name string, position int, field string"

TABLE_DDL = {
    "applications": APPLICATION_DDL,
    "form_posts": FORM_POSTS_DDL,
    "accept_bodies": ACCEPT_BODIES_DDL,
    "temp_files": TEMP_FILES_DDL,
    "place_lookups": PLACE_LOOKUPS_DDL,
    "page_views": PAGE_VIEWS_DDL,
    "industry_codes": INDUSTRY_CODES_DDL,
    "form_fields": FORM_FIELDS_DDL,
}
