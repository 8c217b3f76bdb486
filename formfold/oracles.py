"""Reference SQL for the jobs whose result plain SQL can state.

Each ``.sql`` file sits beside the code of its job and runs on DuckDB over
the input tables registered as views under their table names. The tests
compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources

# Job name -> (package, SQL file named for what it computes).
ORACLE_FILES = {
    "pending_applications": ("formfold.operators", "pending_applications.sql"),
    "industry_taxonomy": ("formfold.operators", "industry_taxonomy.sql"),
    "match_industries": ("formfold.operators", "industry_matches.sql"),
    "audit_conditional_fields": ("formfold.operators", "conditional_field_audit.sql"),
    "extract_addresses": ("formfold.operators", "address_parts.sql"),
    "resolve_steps": ("formfold.operators", "page_steps.sql"),
    "success_events": ("formfold.operators", "success_events.sql"),
    "route_submissions": ("formfold.operators", "next_steps.sql"),
    "filter_known_forms": ("formfold.sources", "known_form_posts.sql"),
    "standardize_phones": ("formfold.operators", "standardized_phones.sql"),
    "standardize_zips": ("formfold.operators", "standardized_zips.sql"),
    "standardize_eins": ("formfold.operators", "standardized_eins.sql"),
    "standardize_ssns": ("formfold.operators", "standardized_ssns.sql"),
    "standardize_birth_dates": ("formfold.operators", "birth_dates.sql"),
    "standardize_start_dates": ("formfold.operators", "start_dates.sql"),
    "validate_contacts": ("formfold.operators", "contact_checks.sql"),
    "statement_months": ("formfold.operators", "statement_slots.sql"),
}


def oracle_sql(name: str) -> str:
    """The SQL text for job ``name``."""
    package, file = ORACLE_FILES[name]
    return resources.files(package).joinpath(file).read_text()


def oracle_queries() -> dict[str, str]:
    """All reference SQL by job name."""
    return {name: oracle_sql(name) for name in ORACLE_FILES}
