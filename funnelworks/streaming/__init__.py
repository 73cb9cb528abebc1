"""Tables maintained incrementally by Structured Streaming.

None of the streams uses a watermark: CRM and billing rows can arrive weeks late and must still be included.
Regardless of arrival order and batch size, each table converges to the result of a full batch computation.
"""

from funnelworks.streaming.billing import ExitMatches, FeatureDeltas, PaymentTotals
from funnelworks.streaming.catalog import LiveCatalog
from funnelworks.streaming.costs import ChannelCosts
from funnelworks.streaming.live_table import LiveTable
from funnelworks.streaming.todos import TodoLists
from funnelworks.streaming.touches import (
    CategoryTouches,
    FirstAndLastTouch,
    TouchBursts,
    TouchSessions,
)

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "touch_bursts": TouchBursts,
    "last_touch": FirstAndLastTouch,
    "category_touches": CategoryTouches,
    "channel_costs": ChannelCosts,
    "touch_sessions": TouchSessions,
    "payment_totals": PaymentTotals,
    "feature_deltas": FeatureDeltas,
    "exit_matching": ExitMatches,
    "catalog_upsert": LiveCatalog,
    "todo_lists": TodoLists,
}
