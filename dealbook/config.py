"""Organisation-specific rules, kept in one frozen object.

Every report reads its stage names, fiscal calendar and module list from a
``CrmConfig``; the defaults below are the CRM's own values.  A team with other
spellings or another fiscal start passes its own instance.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping


# Raw stage spellings that are renamed for reporting.  The misspellings are the
# CRM's own stage names and must match exactly.
STAGE_RENAMES: Mapping[str, str] = MappingProxyType({
    "Need Analysis": "Needs Analysis",
    "Demo (Pipleline)": "Demo",
    "Proposal / Pricing Quote (Qualified)": "Proposal / Pricing Quote",
    "Negotation / Contract Finalization (Commit)": "Negotiation / Contract Finalization",
})

# Funnel position of each raw stage spelling; any other spelling sorts at 999.
STAGE_ORDER: Mapping[str, int] = MappingProxyType({
    "Prospects": 10,
    "Need Analysis": 20,
    "Demo (Pipleline)": 30,
    "Trial": 40,
    "Proposal / Pricing Quote (Qualified)": 50,
    "Negotation / Contract Finalization (Commit)": 60,
    "Renewal": 70,
    "OnHold": 90,
    "Closed Won": 100,
    "Closed Lost": 110,
})

# Modules pulled from the CRM, in sync order.
SYNCED_MODULES = (
    "Leads", "Contacts", "Accounts", "Deals", "DealHistory", "Tasks", "Calls",
    "Events", "Campaigns", "Notes", "Marketing_Expense",
)

# Modules whose records the source never deletes; tombstones for them are ignored.
DELETE_EXEMPT_MODULES = ("DealHistory",)

# Activity modules shown together in one activities table.
ACTIVITY_MODULES = ("Tasks", "Calls", "Events")


@dataclass(frozen=True)
class CrmConfig:
    stage_renames: Mapping[str, str] = field(default_factory=lambda: STAGE_RENAMES)
    stage_order: Mapping[str, int] = field(default_factory=lambda: STAGE_ORDER)
    unknown_stage_order: int = 999
    won_stage: str = "Closed Won"
    lost_stage: str = "Closed Lost"
    fiscal_start_month: int = 4
    modules: tuple = SYNCED_MODULES
    delete_exempt: tuple = DELETE_EXEMPT_MODULES
    activity_modules: tuple = ACTIVITY_MODULES
    home_currency: str = "INR"
    amount_field: str = "amount_inr"

    @property
    def fiscal_calendar(self) -> str:
        months = ["January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December"]
        start = months[self.fiscal_start_month - 1]
        end = months[(self.fiscal_start_month - 2) % 12]
        return f"{start}-{end}"


DEFAULT_CONFIG = CrmConfig()
