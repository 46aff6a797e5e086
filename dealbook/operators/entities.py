"""Typed entity tables parsed from the raw JSON payloads.

Each function takes the stored ``records`` table, keeps one module's live rows
and parses the payload once with ``from_json`` and an explicit per-module
schema.  Every field is read as text (numbers and nested values keep their JSON
text) and converted with the strict rules of :mod:`dealbook.functions.parsing`;
lookups such as ``Owner`` are read as ``{id, name}`` structs.  No view joins:
references carry their names with them.

Every table takes ``columns``, which limits the output to those columns and the
parse to the JSON keys they read; parsing is most of the cost of a report over
raw payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dealbook.config import DEFAULT_CONFIG, CrmConfig
from dealbook.functions import (
    clean_stage, field_fallback, fiscal_year, json_boolean, json_number, json_whole_number, month_label,
    stage_flags, stage_order, to_home_currency, utc_date, utc_timestamp,
)
from dealbook.sources.records import live_records

LOOKUP = StructType([StructField("id", StringType()), StructField("name", StringType())])


def payload_schema(text: list[str], lookups: list[str] = ()) -> StructType:
    """Struct with text fields and ``{id, name}`` lookup fields."""
    fields = [StructField(k, StringType()) for k in text]
    fields += [StructField(k, LOOKUP) for k in lookups]
    return StructType(fields)


DEALS_PAYLOAD = payload_schema(
    ["Deal_Name", "Stage", "Pipeline", "Currency", "Financial_Year", "Lead_Source",
     "Opportunity_Type", "Trial_Status", "Hold_Reason", "Lost_Reason", "Next_Step", "Amount",
     "Exchange_Rate", "Probability", "Sales_Cycle_Duration", "Overall_Sales_Duration",
     "Closing_Date", "Trial_End_Date", "Subscription_Start_Date", "Subscription_End_Date",
     "Proposal_Sent_Date", "Expected_Closure_Date", "Last_Activity_Time"],
    ["Owner", "Account_Name", "Contact_Name"])

DEAL_HISTORY_PAYLOAD = payload_schema(
    ["Stage", "Moved_To__s", "Stage_Duration_Calendar_Days", "Amount", "Exchange_Rate",
     "Probability", "Closing_Date", "Modified_Time"],
    ["Potential_Name", "Modified_By"])

LEADS_PAYLOAD = payload_schema(
    ["Full_Name", "Company", "Email", "Lead_Status", "Lead_Source", "Industry", "City",
     "Country", "Converted__s", "Converted_Date_Time", "Created_Time"],
    ["Owner", "Converted_Deal", "Converted_Account", "Converted_Contact"])

ACCOUNTS_PAYLOAD = payload_schema(
    ["Account_Name", "Industry", "Account_Type", "Billing_City", "Billing_Country", "Website",
     "Created_Time"],
    ["Owner"])

CONTACTS_PAYLOAD = payload_schema(
    ["Full_Name", "Email", "Title", "Department", "Lead_Source", "Created_Time"],
    ["Account_Name", "Owner"])

ACTIVITIES_PAYLOAD = payload_schema(
    ["Subject", "Event_Title", "Status", "Due_Date", "Call_Start_Time", "Start_DateTime",
     "Call_Duration", "Created_Time"],
    ["Owner", "Who_Id", "What_Id"])

CAMPAIGNS_PAYLOAD = payload_schema(
    ["Campaign_Name", "Type", "Status", "Expected_Revenue", "Budgeted_Cost", "Actual_Cost",
     "Start_Date", "End_Date"],
    ["Owner"])

MARKETING_EXPENSE_PAYLOAD = payload_schema(["Name"], ["Owner"])

USERS_PAYLOAD = payload_schema(["full_name", "email", "status"], ["role", "profile"])


def parse_once(df: DataFrame, schema: StructType, column: str = "payload") -> DataFrame:
    """Add the parsed payload as struct ``p``, parsed exactly once per row.

    The parse sits in a one-element ``explode``: a filter on a parsed field
    cannot be pushed below a generator, so the optimizer does not copy the
    parse into the filter (which would parse the payload again per field).
    """
    return df.select("*", F.explode(F.array(F.from_json(column, schema))).alias("p"))


def _typed(records: DataFrame, modules: list[str], payload: StructType, made: dict[str, str | tuple],
           columns: Sequence[str] | None, config: CrmConfig) -> DataFrame:
    """The live rows of ``modules`` with the ``columns`` of ``made``, or all of them.

    Each output column is made from a payload key or a column of the stored
    row, or is a tuple of a function and the keys that it takes.
    """
    names = list(made if columns is None else columns)
    if unknown := [name for name in names if name not in made]:
        raise ValueError(f"unknown column(s) {unknown}")
    sources = {name: made[name] if isinstance(made[name], tuple) else (lambda c: c, made[name]) for name in names}
    read = {path.split(".")[0] for _, *paths in sources.values() for path in paths}
    schema = StructType([f for f in payload.fields if f.name in read] or payload.fields[:1])

    def column(path: str) -> Column:
        return F.col(f"p.{path}" if path.split(".")[0] in payload.names else path)

    return parse_once(live_records(records, modules, config), schema).select(
        [function(*map(column, paths)).alias(name) for name, (function, *paths) in sources.items()])


def _home_amount(amount: Column, rate: Column) -> Column:
    return to_home_currency(json_number(amount), json_number(rate))


def _deal_columns(config: CrmConfig) -> dict[str, str | tuple]:
    return {
        "id": "id",
        "deal_name": "Deal_Name",
        "stage": (lambda stage: clean_stage(stage, config), "Stage"),
        "stage_raw": "Stage",
        "stage_order": (lambda stage: stage_order(stage, config), "Stage"),
        "is_won": (lambda stage: stage_flags(stage, config)[0], "Stage"),
        "is_lost": (lambda stage: stage_flags(stage, config)[1], "Stage"),
        "is_open": (lambda stage: stage_flags(stage, config)[2], "Stage"),
        "pipeline": "Pipeline",
        "owner_name": "Owner.name",
        "owner_id": "Owner.id",
        "account_name": "Account_Name.name",
        "account_id": "Account_Name.id",
        "contact_name": "Contact_Name.name",
        "currency": "Currency",
        "amount_original": (json_number, "Amount"),
        "exchange_rate": (json_number, "Exchange_Rate"),
        "amount_inr": (_home_amount, "Amount", "Exchange_Rate"),
        "probability": (json_number, "Probability"),
        "closing_date": (utc_date, "Closing_Date"),
        "closing_month": (lambda day: month_label(utc_date(day)), "Closing_Date"),
        "fiscal_year": (lambda day: fiscal_year(utc_date(day), config.fiscal_start_month), "Closing_Date"),
        "fiscal_year_field": "Financial_Year",
        "lead_source": "Lead_Source",
        "opportunity_type": "Opportunity_Type",
        "trial_status": "Trial_Status",
        "trial_end_date": (utc_date, "Trial_End_Date"),
        "subscription_start_date": (utc_date, "Subscription_Start_Date"),
        "subscription_end_date": (utc_date, "Subscription_End_Date"),
        "proposal_sent_date": (utc_date, "Proposal_Sent_Date"),
        "expected_closure_date": (utc_date, "Expected_Closure_Date"),
        "sales_cycle_days": (json_whole_number, "Sales_Cycle_Duration"),
        "overall_sales_days": (json_whole_number, "Overall_Sales_Duration"),
        "hold_reason": "Hold_Reason",
        "lost_reason_misused": "Lost_Reason",
        "next_step": "Next_Step",
        "last_activity_time": (utc_timestamp, "Last_Activity_Time"),
        "modified_time": "modified_time",
        "extracted_at": "extracted_at",
    }


def deals(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
          columns: Sequence[str] | None = None) -> DataFrame:
    """Typed deals: cleaned stage, funnel order, flags, rupee amount, fiscal year.

    ``Created_Time`` is left out on purpose (a migration stamp), and
    ``Lost_Reason`` is exposed as ``lost_reason_misused`` because it holds the
    billing frequency.  ``closing_date_text``, the closing date as stored, is
    there only if ``columns`` names it.
    """
    made = _deal_columns(config)
    columns = list(made) if columns is None else columns
    return _typed(records, ["Deals"], DEALS_PAYLOAD, made | {"closing_date_text": "Closing_Date"}, columns, config)


def deal_history(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Stage-change history; stages are not cleaned, the year comes from the change time."""
    def year_of(changed_at: Column) -> Column:
        return fiscal_year(utc_timestamp(changed_at).cast("date"), config.fiscal_start_month)

    return _typed(records, ["DealHistory"], DEAL_HISTORY_PAYLOAD, {
        "id": "id",
        "deal_id": "Potential_Name.id",
        "deal_name": "Potential_Name.name",
        "stage_raw": "Stage",
        "stage_duration_days": (json_whole_number, "Stage_Duration_Calendar_Days"),
        "amount_original": (json_number, "Amount"),
        "exchange_rate": (json_number, "Exchange_Rate"),
        "amount_inr": (_home_amount, "Amount", "Exchange_Rate"),
        "probability": (json_number, "Probability"),
        "closing_date": (utc_date, "Closing_Date"),
        "moved_to": "Moved_To__s",
        "changed_by": "Modified_By.name",
        "changed_at": (utc_timestamp, "Modified_Time"),
        "fiscal_year": (year_of, "Modified_Time"),
    }, columns, config)


def leads(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
          columns: Sequence[str] | None = None) -> DataFrame:
    """Typed leads with conversion links and the month of creation."""
    return _typed(records, ["Leads"], LEADS_PAYLOAD, {
        "id": "id",
        "full_name": "Full_Name",
        "company": "Company",
        "email": "Email",
        "lead_status": "Lead_Status",
        "lead_source": "Lead_Source",
        "industry": "Industry",
        "city": "City",
        "country": "Country",
        "owner_name": "Owner.name",
        "owner_id": "Owner.id",
        "is_converted": (lambda flag: json_boolean(flag, default=False), "Converted__s"),
        "converted_date": (utc_date, "Converted_Date_Time"),
        "converted_deal_id": "Converted_Deal.id",
        "converted_account_id": "Converted_Account.id",
        "converted_contact_id": "Converted_Contact.id",
        "created_time": (utc_timestamp, "Created_Time"),
        "created_month": (lambda time: month_label(utc_timestamp(time)), "Created_Time"),
        "modified_time": "modified_time",
        "extracted_at": "extracted_at",
    }, columns, config)


def accounts(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Typed accounts; ``Account_Name`` is plain text in this module."""
    return _typed(records, ["Accounts"], ACCOUNTS_PAYLOAD, {
        "id": "id",
        "account_name": "Account_Name",
        "industry": "Industry",
        "account_type": "Account_Type",
        "billing_city": "Billing_City",
        "billing_country": "Billing_Country",
        "website": "Website",
        "owner_name": "Owner.name",
        "owner_id": "Owner.id",
        "created_time": (utc_timestamp, "Created_Time"),
        "modified_time": "modified_time",
        "extracted_at": "extracted_at",
    }, columns, config)


def contacts(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Typed contacts with their account lookup."""
    return _typed(records, ["Contacts"], CONTACTS_PAYLOAD, {
        "id": "id",
        "full_name": "Full_Name",
        "email": "Email",
        "title": "Title",
        "department": "Department",
        "account_name": "Account_Name.name",
        "account_id": "Account_Name.id",
        "lead_source": "Lead_Source",
        "owner_name": "Owner.name",
        "created_time": (utc_timestamp, "Created_Time"),
        "modified_time": "modified_time",
        "extracted_at": "extracted_at",
    }, columns, config)


def activities(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Tasks, calls and events in one table, read in one scan.

    ``subject`` falls back from ``Subject`` to ``Event_Title`` (an empty
    subject is kept); ``activity_date`` is the first non-NULL date of
    ``Due_Date``, ``Call_Start_Time`` and ``Start_DateTime``.  ``related_id``,
    the id of the related record, is there if ``columns`` name it.
    """
    return _typed(records, list(config.activity_modules), ACTIVITIES_PAYLOAD, {
        "activity_type": "module",
        "id": "id",
        "subject": (field_fallback, "Subject", "Event_Title"),
        "status": "Status",
        "owner_name": "Owner.name",
        "related_contact": "Who_Id.name",
        "related_record": "What_Id.name",
        "activity_date": (lambda *days: field_fallback(*map(utc_date, days)),
                          "Due_Date", "Call_Start_Time", "Start_DateTime"),
        "call_duration": "Call_Duration",
        "created_time": (utc_timestamp, "Created_Time"),
        "modified_time": "modified_time",
        **({} if columns is None else {"related_id": "What_Id.id"}),
    }, columns, config)


def campaigns(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Typed campaigns; money stays in the campaign's own currency."""
    return _typed(records, ["Campaigns"], CAMPAIGNS_PAYLOAD, {
        "id": "id",
        "campaign_name": "Campaign_Name",
        "campaign_type": "Type",
        "status": "Status",
        "expected_revenue": (json_number, "Expected_Revenue"),
        "budgeted_cost": (json_number, "Budgeted_Cost"),
        "actual_cost": (json_number, "Actual_Cost"),
        "start_date": (utc_date, "Start_Date"),
        "end_date": (utc_date, "End_Date"),
        "owner_name": "Owner.name",
        "modified_time": "modified_time",
    }, columns, config)


def marketing_expense(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Marketing expenses; the whole payload is kept for fields with no column."""
    return _typed(records, ["Marketing_Expense"], MARKETING_EXPENSE_PAYLOAD, {
        "id": "id",
        "name": "Name",
        "owner_name": "Owner.name",
        "raw_payload": "payload",
        "modified_time": "modified_time",
    }, columns, config)


def users(raw_users: DataFrame) -> DataFrame:
    """Typed users from the stored user payloads (lower-case keys), any status."""
    return parse_once(raw_users.select("id", "payload"), USERS_PAYLOAD).select(
        "id", "p.full_name", "p.email", F.col("p.role.name").alias("role"),
        F.col("p.profile.name").alias("profile"), "p.status",
    )


def pipeline_snapshot(snapshots: DataFrame) -> DataFrame:
    """The stored daily snapshots without the deal name."""
    return snapshots.select("snapshot_date", "deal_id", "stage", "pipeline", "amount_inr",
                            "probability", "closing_date", "owner_name")


TYPED_TABLES = {
    "typed_deals": deals,
    "typed_deal_history": deal_history,
    "typed_leads": leads,
    "typed_accounts": accounts,
    "typed_contacts": contacts,
    "typed_activities": activities,
    "typed_campaigns": campaigns,
    "typed_marketing_expense": marketing_expense,
}
