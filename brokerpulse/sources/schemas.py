"""Input table schemas, declared as ordered mappings from column name to SQL type.

Root, advisor and tax ids are strings because their leading zeros matter. ``ref_month`` is always
the first day of a month.
"""

from collections.abc import Mapping

from brokerpulse.functions.numbers import COUNT, MONEY

Columns = Mapping[str, str]


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


def pick_columns(columns: Columns, *names: str) -> dict[str, str]:
    return {name: columns[name] for name in names}


def add_suffix(columns: Columns, suffix: str) -> dict[str, str]:
    return {name + suffix: data_type for name, data_type in columns.items()}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def build_cast_exprs(columns: Columns, literal: str | None = None) -> list[str]:
    """Build SQL expressions casting each column, or ``literal`` if given, to the declared type."""
    return [
        f"cast({literal or name} AS {data_type}) AS {name}"
        for name, data_type in columns.items()
    ]


# A broker's position in the hierarchy: root (a group of brokers), advisor, branch and territory.
PLACEMENT = {
    **columns_of_type("string", "root_id", "advisor_id", "advisor_name"),
    "branch_id": "bigint",
    "branch_name": "string",
    "territory_id": "bigint",
    "territory_name": "string",
}
ORG = {"broker_name": "string", **PLACEMENT}

# The four channel levels: channel, group, manager and agreement.
CHANNEL = {
    f"channel{level}_{suffix}": data_type
    for level in (1, 2, 3, 4)
    for suffix, data_type in (("id", "bigint"), ("name", "string"))
}
SERVICE = {"service_type_id": "bigint", "service_name": "string"}

PREMIUM = {
    **columns_of_type(MONEY, "new_policy_premium", "new_endorsement_premium"),
    **columns_of_type(
        MONEY, "renewal_policy_premium", "renewal_endorsement_premium", "premium_total"
    ),
    **columns_of_type(COUNT, "new_policies", "new_endorsements"),
    **columns_of_type(
        COUNT, "renewal_policies", "renewal_endorsements", "policies_total"
    ),
}
FORECAST = {
    **columns_of_type(
        MONEY, "forecast_first_week", "forecast_no_monday", "forecast_with_monday"
    ),
    **columns_of_type(
        MONEY,
        "forecast_individual",
        "forecast_truck",
        "forecast_fleet",
        "forecast_total",
    ),
}
QUOTE = {
    **columns_of_type(
        MONEY, "quote_premium_refused", "quote_premium_net", "quote_premium_total"
    ),
    **columns_of_type(COUNT, "quotes_refused", "quotes_net", "quotes_total"),
    **columns_of_type(COUNT, "effort_refused", "effort_net", "effort_total"),
    **columns_of_type(
        COUNT, "multi_effort_refused", "multi_effort_net", "multi_effort_total"
    ),
    **columns_of_type(
        COUNT,
        "proposals_issued",
        "proposals_pending",
        "proposals_total",
        "quote_policies",
    ),
}
RENEWAL_COUNTS = columns_of_type(COUNT, "expected", "offered", "renewed")
RENEWAL = {
    **RENEWAL_COUNTS,
    **add_suffix(RENEWAL_COUNTS, "_partial"),
    **columns_of_type(MONEY, "expected_premium", "offered_premium", "renewed_premium"),
}
PORTFOLIO = {
    "policies": COUNT,
    **columns_of_type(MONEY, "premium", "cancelled", "last_year", "budget", "forecast"),
}

_BROKER_MONTH_KEY = {"broker_id": "bigint", "ref_month": "date"}
_MOTOR_KEY = {**_BROKER_MONTH_KEY, "line": "string", "sector": "string"}

INPUT_SCHEMAS: dict[str, Columns] = {
    "quote_daily": {
        **_MOTOR_KEY,
        "issue_date": "date",
        "loaded_at": "timestamp_ntz",
        **pick_columns(ORG, "broker_name", "root_id", "advisor_id", "advisor_name"),
        **QUOTE,
    },
    "premium_monthly": {
        **_MOTOR_KEY,
        **ORG,
        **CHANNEL,
        **SERVICE,
        **PREMIUM,
        **FORECAST,
    },
    "renewal_monthly": {**_MOTOR_KEY, **RENEWAL},
    "broker_budget": {
        **_BROKER_MONTH_KEY,
        "unit": "string",
        "sector": "string",
        "budget": MONEY,
    },
    "portfolio_broker": {
        **_BROKER_MONTH_KEY,
        "root_name": "string",
        **PLACEMENT,
        **CHANNEL,
        **SERVICE,
        **PORTFOLIO,
        **add_suffix(PORTFOLIO, "_ytd"),
    },
    "proposal_fact": {
        **columns_of_type("bigint", "proposal_no", "quote_no"),
        "snapshot_key": "int",
        **columns_of_type("string", "source_system", "business_line"),
        **columns_of_type("bigint", "document_key", "state_key", "supplement_key"),
        "issued_at": "timestamp_ntz",
        "broker_id": "bigint",
        "premium": MONEY,
    },
    "broker_hierarchy": {
        "broker_id": "bigint",
        **ORG,
        "agreement_id": "bigint",
        "rating": "string",
    },
    "hierarchy_history": {**_BROKER_MONTH_KEY, **ORG, "agreement_id": "bigint"},
    "staff_users": {
        "user_id": "bigint",
        **columns_of_type("string", "user_name", "tax_id", "phone"),
        **columns_of_type("int", "active", "role_code"),
        "service_type_id": "bigint",
    },
    "alert_publications": {
        "publication_id": "string",
        "alert_id": "bigint",
        **columns_of_type("string", "title", "template"),
        "user_id": "bigint",
        **columns_of_type("timestamp_ntz", "created_at", "due_at"),
        "active": "int",
    },
    "alert_rules": {
        "alert_id": "bigint",
        "active": "int",
        **columns_of_type("string", "title", "template"),
        "schedules": (
            "array<struct<weekday:int,day_of_month:int,period_type:int,deadline_minute:int>>"
        ),
        "variables": "array<struct<variable_id:bigint,variable_name:string,check_empty:int>>",
        "images": "array<struct<image_id:bigint,url:string>>",
    },
    "code_lists": {
        "code": "bigint",
        **columns_of_type("string", "list_name", "code_name", "supplement_type"),
        **CHANNEL,
        "territory_id": "bigint",
        "year_month": "int",
        "renewal_pct": MONEY,
        "holiday_date": "date",
    },
}
