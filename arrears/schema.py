"""Names and schemas of the lender's tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
TARGET = "target"


class HistoryTables(NamedTuple):
    """The four history tables; each field is named after its table."""

    bureau: DataFrame
    bureau_balance: DataFrame
    previous_application: DataFrame
    installments_payments: DataFrame


# Schemas of the five training tables, used to parse the raw CSV files.
TRAINING_TABLES: dict[str, dict[str, str]] = {
    "application_train": {
        APPLICANT_ID: "bigint",
        TARGET: "bigint",
        "amt_credit": "double",
        "amt_income_total": "double",
        "amt_annuity": "double",
        "amt_goods_price": "double",
        "cnt_fam_members": "double",
        "days_birth": "bigint",
        "days_employed": "bigint",
        "ext_source_1": "double",
        "ext_source_2": "double",
        "ext_source_3": "double",
        "contract_kind": "string",
        "cnt_children": "bigint",
        "income_kind": "string",
        "education": "string",
        "family_state": "string",
        "housing": "string",
        "days_registered": "bigint",
        "days_phone_change": "bigint",
        "car_age": "double",
        "occupation": "string",
        "employer_sector": "string",
        "branch_region": "string",
        "region_rating": "bigint",
        "region_density": "double",
        "apply_hour": "bigint",
        **{f"home_score_{number}": "double" for number in range(1, 11)},
        **{f"doc_flag_{number}": "bigint" for number in range(1, 11)},
        "enquiries_month": "double",
        "enquiries_quarter": "double",
        "enquiries_year": "double",
        "legacy_rating": "double",
        "paperless": "boolean",
    },
    "bureau": {
        APPLICANT_ID: "bigint",
        CREDIT_ID: "bigint",
        "days_credit": "bigint",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
        "amt_credit_sum_overdue": "double",
        "credit_day_overdue": "bigint",
        "credit_active": "string",
        "lender_note": "string",
    },
    "bureau_balance": {
        CREDIT_ID: "bigint",
        "months_balance": "bigint",
    },
    "previous_application": {
        APPLICANT_ID: "bigint",
        "sk_id_prev": "bigint",
        "amt_application": "double",
        "amt_credit": "double",
        "amt_annuity": "double",
        "days_decision": "bigint",
        "cnt_payment": "double",
        "name_contract_status": "string",
    },
    "installments_payments": {
        APPLICANT_ID: "bigint",
        "sk_id_prev": "bigint",
        "amt_payment": "double",
        "amt_instalment": "double",
        "days_entry_payment": "bigint",
        "days_instalment": "bigint",
    },
}
