"""Configurable business rules."""

from dataclasses import dataclass, field
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from funnelworks.functions.dates import UTC
from funnelworks.operators.ranking import DEDUP_BUCKET_MINUTES

# Billable add-on features, in report order.
FEATURE_NAMES = (
    "marketing",
    "booking_widget",
    "time_tracking",
    "service_agreements",
    "employee_default_report",
    "additional_employee",
    "hide_time_tracking_card",
    "old_mobile_billing",
    "tags_report",
    "unlimited_employees",
    "add_employee",
    "card_terminal",
    "employee_custom_report",
    "accounting_sync",
    "employee_time_tracking",
    "automation_hooks",
    "employee_report",
    "inter_company_chat",
    "employee_live_map",
    "mobile_intercom_support",
    "intercom",
    "sms_number",
)


def _rule_field(default: object, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Rules:
    """Business rules for the KPI, attribution and upsell reports; omitted fields use their defaults.

    ``zone`` only affects the conversion of UTC timestamps to dates. Date columns are not shifted, and timestamps
    are still ordered, bucketed and matched as stored.
    """

    zone: str = _rule_field(UTC, "time zone in which times are dated")
    burst_minutes: int = _rule_field(
        DEDUP_BUCKET_MINUTES,
        "touches within one clock slot of so many minutes count once",
    )
    internal_tags: tuple[str, ...] = _rule_field(
        ("internal",), "tags that mark an organization as no customer"
    )
    test_emails: tuple[str, ...] = _rule_field(
        ("%testaccount%", "%@staff.example%"),
        "LIKE patterns, in any case, for the emails of test organizations",
    )
    test_entry_points: tuple[str, ...] = _rule_field(
        ("%sandbox%",),
        "LIKE patterns, in any case, for the entry points of test changes",
    )
    unreported_tiers: tuple[str, ...] = _rule_field(
        ("free", "trial", "partner"), "tiers that subscription metrics leave out"
    )
    exit_entry_points: tuple[str, ...] = _rule_field(
        ("cancellation",), "whole entry points, in any case, of a real exit"
    )
    demo_types: tuple[str, ...] = _rule_field(
        ("Sales Demo",), "record types of the demos that count"
    )
    enrollment_types: tuple[str, ...] = _rule_field(
        ("Enrollment",), "record types of the deals that enroll an account"
    )
    upsell_types: tuple[str, ...] = _rule_field(
        ("Upsell",), "record types of the deals that show sales behind an upsell"
    )
    project_types: tuple[str, ...] = _rule_field(
        ("Upsell",), "record types of the completed engagements that do so"
    )
    features: tuple[str, ...] = _rule_field(
        FEATURE_NAMES, "the add-on catalog, in the order in which reports list it"
    )
    untracked_features: tuple[str, ...] = _rule_field(
        ("sms_number",), "add-ons whose changes do not count; all others' do"
    )
    side_families: tuple[str, ...] = _rule_field(
        ("hardware", "services", "fees"),
        "product families, in any case, that are sold without a subscription",
    )

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.zone)
        except (ZoneInfoNotFoundError, ValueError, OSError) as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error
        if not 1 <= self.burst_minutes <= 60:
            raise ValueError("a burst spans 1 to 60 minutes")


RULES = Rules()
