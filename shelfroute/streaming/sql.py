"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from shelfroute.plans.changes.sql import (
    APPLY_COPY_CHANGES,
    BOOK_READ_COUNTS,
    GATE_POSTS,
)
from shelfroute.plans.desk.sql import PROCESS_RETURNS
from shelfroute.plans.loading.sql import LOAD_BOOKS

STREAM_READ_COUNTS = BOOK_READ_COUNTS
STREAM_GATE_POSTS = GATE_POSTS
STREAM_COPY_CHANGES = APPLY_COPY_CHANGES
STREAM_RETURNS = PROCESS_RETURNS
STREAM_CATALOG_BOOKS = f"{LOAD_BOOKS} WHERE title IS NOT NULL AND author IS NOT NULL"

STREAM_DESK_TRAFFIC = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS hour_start, province,
       kind, count(DISTINCT request_id) AS n_requests, count(DISTINCT user_id) AS n_users
FROM desk_requests LEFT JOIN library_users USING (user_id) GROUP BY ALL
"""

STREAM_RESERVATION_PICKUPS = """
WITH checkouts AS (
    SELECT request_id, requested_at, user_id, copies.isbn
    FROM desk_requests JOIN copies USING (signature) WHERE kind = 'checkout'
)
SELECT r.request_id, first(c.request_id ORDER BY c.requested_at, c.request_id) AS checkout_id,
       min(c.requested_at) AS collected_at
FROM desk_requests r LEFT JOIN checkouts c
  ON c.user_id = r.user_id AND c.isbn = r.isbn AND c.requested_at >= r.requested_at
 AND timezone('UTC', c.requested_at)::DATE = r.pickup_date
WHERE r.kind = 'reserve' GROUP BY r.request_id
"""
