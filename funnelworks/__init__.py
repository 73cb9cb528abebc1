"""Marketing, subscription and payment analytics on Apache Spark."""

from funnelworks.reporting_calendar import CALENDAR, Calendar
from funnelworks.results import read_result
from funnelworks.rules import Rules
from funnelworks.session import build_session
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import work_scope

__all__ = [
    "CALENDAR",
    "Calendar",
    "Rules",
    "Tables",
    "build_session",
    "read_result",
    "work_scope",
]
