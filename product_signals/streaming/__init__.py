"""The streaming jobs. Each takes a session and a data folder, and returns its stored result once it stops.

Running a job again with the same ``output_dir`` resumes it, with no row lost or counted twice.
"""

from product_signals.streaming.advertising import (
    stream_cpc_alerts,
    stream_search_cpc_join,
)
from product_signals.streaming.ingest import stream_ingest_feed
from product_signals.streaming.latest import (
    stream_latest_costs,
    stream_review_last_delta,
)
from product_signals.streaming.totals import (
    stream_daily_search_volume,
    stream_sliding_mentions,
    stream_trend_momentum,
)

__all__ = [
    "stream_cpc_alerts",
    "stream_daily_search_volume",
    "stream_ingest_feed",
    "stream_latest_costs",
    "stream_review_last_delta",
    "stream_search_cpc_join",
    "stream_sliding_mentions",
    "stream_trend_momentum",
]
