"""Domain constants and row-level business rules for order fulfilment."""

from collections.abc import Mapping
from typing import NamedTuple

from dockclock.functions.text import sql_in_list

# ERP codes for the sales order type, inactive record states and exchange line flags.
SALE_TYPE_CODE = 3
INACTIVE_STATES = (0, 9)
EXCHANGE_FLAGS = ("D", "J")

# The account number is the last ten digits of the customer number.
ACCOUNT_MODULUS = 10**10
KEY_ACCOUNT = 64356

# Order types keyed by route type code.
ROUTE_ORDER_TYPES = {
    "C": "StoreFulfillment",
    "H": "HotShot",
    "T": "Transfer",
    "R": "Route",
}
BACKORDER = "BO"

# Order type name overrides for the fulfilment reports and the legacy production rules.
REPORT_TYPE_NAMES = {
    "StoreFulfillment": "Store Fulfillment",
    "Regular": "Regular Order",
}
LEGACY_TYPE_NAMES = {"Regular": "Ecommerce"}

DELAYED = "Delayed"
SLOW = "Moving Slow"
SLA_MET = "SLA Met"

# Status thresholds in seconds per target minute: slow at 80% of the target, delayed at 100%.
THRESHOLD_SECONDS_PER_TARGET_MINUTE = {SLOW: 48, DELAYED: 60}
# The status history uses a lower threshold: a stage is slow once it exceeds 25% of the target.
HISTORY_SLOW_SECONDS_PER_TARGET_MINUTE = 15


class Milestone(NamedTuple):
    """An order lifecycle milestone with its timestamp column, event codes and resulting status."""

    name: str
    column: str
    codes: tuple[str, ...]
    status: str

    @property
    def is_event(self) -> str:
        """SQL predicate that matches the event log rows for this milestone."""
        return f"oltran IN {sql_in_list(self.codes)}"


CREATED = Milestone("created", "order_created_ts", ("CRT", "Q2O"), "Created")
PICK_START = Milestone("pick_start", "pick_start_ts", ("RLS",), "PickS")
PICK_COMPLETE = Milestone("pick_complete", "pick_complete_ts", ("PCK",), "PickC")
STAGE_START = Milestone("stage_start", "stage_start_ts", ("OSC",), "StageS")
STAGE_COMPLETE = Milestone("stage_complete", "stage_complete_ts", ("SPK",), "StageC")
SHIP = Milestone("ship", "ship_ts", ("SVC", "SHV"), "Ship")
MILESTONES = (CREATED, PICK_START, PICK_COMPLETE, STAGE_START, STAGE_COMPLETE, SHIP)


class SlaTargets(NamedTuple):
    """SLA targets in minutes for each fulfilment step."""

    pick: int
    stage: int
    stage_complete: int
    pack: int
    ship: int


# Company-wide standard SLA targets. Site-specific targets are in the site's configuration table.
STANDARD_TARGETS = {
    "KeyAccount": SlaTargets(60, 60, 60, 20, 120),
    "StoreFulfillment": SlaTargets(15, 15, 15, 10, 0),
    "HotShot": SlaTargets(20, 20, 20, 10, 10),
    "Transfer": SlaTargets(30, 30, 30, 10, 10),
    "Route": SlaTargets(30, 30, 30, 10, 10),
    "Ecommerce": SlaTargets(120, 120, 120, 40, 240),
    "Regular": SlaTargets(120, 120, 120, 40, 240),
    BACKORDER: SlaTargets(9999, 9999, 9999, 9999, 9999),
}
STANDARD_HOUR_RULES = {
    "KeyAccount": {
        "order_time_before_hour": 13,
        "then": {"pick": 45, "stage": 45},
        "else": {"pick": 60, "stage": 60},
    },
}


def order_type(customer_number: str, route_type: str) -> str:
    """Classify an order, ignoring backorders. The key account takes precedence over the route."""
    route_cases = " ".join(
        f"WHEN {route_type} = '{code}' THEN '{name}'"
        for code, name in ROUTE_ORDER_TYPES.items()
    )
    return f"""CASE WHEN {customer_number} % {ACCOUNT_MODULUS} = {KEY_ACCOUNT} THEN 'KeyAccount'
        {route_cases} WHEN {route_type} IS NULL THEN 'Ecommerce' ELSE 'Regular' END"""


def map_order_type(type_name: str, mapping: Mapping[str, str]) -> str:
    """Rename an order type using ``mapping``, leaving unmapped types unchanged."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{new_name}'" for name, new_name in mapping.items()
    )
    return f"CASE {type_name} {cases} ELSE {type_name} END"


def standard_minutes(type_name: str, step: str) -> str:
    """Look up an order type's standard target for ``step``, a field of :class:`SlaTargets`."""
    cases = " ".join(
        f"WHEN '{name}' THEN {getattr(targets, step)}"
        for name, targets in STANDARD_TARGETS.items()
    )
    return f"CASE {type_name} {cases} END"


def route_label(route_type: str) -> str:
    """Return the label for an automatically created route."""
    return f"coalesce(concat({route_type}, '-Route'), 'Ecom')"


def breach_state(seconds: str, target_minutes: str) -> str:
    """Classify a duration as delayed (>= 100% of target), slow (>= 80%) or otherwise null."""
    return f"""CASE WHEN {seconds} >= {THRESHOLD_SECONDS_PER_TARGET_MINUTE[DELAYED]}L * {target_minutes} THEN '{DELAYED}'
        WHEN {seconds} >= {THRESHOLD_SECONDS_PER_TARGET_MINUTE[SLOW]}L * {target_minutes} THEN '{SLOW}' END"""


def sla_status(seconds: str, target_minutes: str) -> str:
    """Return the :func:`breach_state`, defaulting to SLA met when the duration is not null."""
    return f"coalesce({breach_state(seconds, target_minutes)}, nvl2({seconds}, '{SLA_MET}', NULL))"


def history_status(seconds: str, target_minutes: str) -> str:
    """Apply the stricter legacy rule used by the status history: slow above 25% of the target."""
    return f"""CASE WHEN {seconds} >= {THRESHOLD_SECONDS_PER_TARGET_MINUTE[DELAYED]}L * {target_minutes} THEN '{DELAYED}'
        WHEN {seconds} > {HISTORY_SLOW_SECONDS_PER_TARGET_MINUTE}L * {target_minutes} THEN '{SLOW}'
        ELSE '{SLA_MET}' END"""


def severity_rank(status: str) -> str:
    """Return a sort key that puts the most severe status first."""
    return f"CASE {status} WHEN '{DELAYED}' THEN 1 WHEN '{SLOW}' THEN 2 ELSE 3 END"
