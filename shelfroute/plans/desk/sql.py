"""DuckDB reference queries that the tests compare the desk jobs against.

Sequential checkouts and reservations have no reference query; the tests replay them one at a time.
"""

from shelfroute.plans.loading.sql import CLEAN_FEEDS

_REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT *, timezone('UTC', requested_at)::DATE AS today FROM desk_requests
), held AS (
    FROM loans WHERE returned_at IS NULL AND loan_type IN ('L', 'R')
)"""

REQUEST_USERS = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, user_id, user_type IS NOT NULL AS user_known, town, province,
       (ban_up2 >= today) IS TRUE AS banned
FROM requests LEFT JOIN library_users USING (user_id)
"""

CHECKOUT_PRECHECK = f"""
WITH {_REQUESTS_CTE}
SELECT *,
       CASE WHEN NOT user_known THEN -20010 WHEN has_reservation THEN NULL
            WHEN copy_blocked THEN -20004 WHEN at_quota THEN -20005 WHEN banned THEN -20002
            WHEN NOT in_service THEN -20009 END AS error_code
FROM (
    SELECT request_id, EXISTS (FROM library_users WHERE user_id = r.user_id) AS user_known,
           EXISTS (FROM held WHERE signature = r.signature AND user_id = r.user_id
                               AND loan_type = 'R' AND stopdate = today) AS has_reservation,
           EXISTS (FROM held WHERE signature = r.signature AND loan_type = 'L'
                               AND stopdate BETWEEN today AND today + 14) AS copy_blocked,
           (SELECT count(*) FROM held WHERE user_id = r.user_id) >= 2 AS at_quota,
           EXISTS (FROM library_users WHERE user_id = r.user_id AND ban_up2 >= today) AS banned,
           EXISTS (FROM copies WHERE signature = r.signature AND deregistered IS NULL) AS in_service
    FROM requests r WHERE kind = 'checkout'
)
"""

AVAILABLE_COPIES = f"""
WITH {_REQUESTS_CTE}, offers AS (
    SELECT request_id, c.signature,
           NOT EXISTS (FROM held WHERE signature = c.signature
                                   AND stopdate BETWEEN pickup_date AND pickup_date + 14) AS is_free
    FROM requests r LEFT JOIN (FROM copies WHERE deregistered IS NULL) c USING (isbn)
    WHERE kind = 'reserve'
)
SELECT request_id, count(signature) AS n_in_service,
       count(signature) FILTER (is_free) AS n_available,
       min(signature) FILTER (is_free) AS first_signature
FROM offers GROUP BY request_id
"""

USER_STANDING = """
SELECT user_id, count(*) FILTER (loan_type = 'L') AS n_open_loans,
       count(*) FILTER (loan_type = 'R') AS n_open_reservations,
       n_open_loans + n_open_reservations >= 2 AS at_quota,
       (ban_up2 >= DATE '2025-03-03') IS TRUE AS banned, NOT (at_quota OR banned) AS may_borrow
FROM library_users LEFT JOIN (FROM loans WHERE returned_at IS NULL) USING (user_id)
GROUP BY user_id, ban_up2
"""

COPY_SHELF_STATUS = """
SELECT *, in_service AND NOT blocked AS lendable FROM (
    SELECT signature, isbn, deregistered IS NULL AS in_service,
           EXISTS (FROM loans WHERE signature = c.signature AND loan_type = 'L'
                                AND returned_at IS NULL
                                AND stopdate BETWEEN '2025-03-03' AND '2025-03-17') AS blocked
    FROM copies c
)
"""

EDITION_SHELF_STATUS = f"""
SELECT isbn, count(signature) AS n_copies, count(*) FILTER (in_service) AS n_in_service,
       count(*) FILTER (in_service AND blocked) AS n_blocked, n_in_service - n_blocked AS n_lendable
FROM editions LEFT JOIN ({COPY_SHELF_STATUS}) USING (isbn) GROUP BY isbn
"""

PROCESS_RETURNS = f"""
WITH {_REQUESTS_CTE}, open_rows AS (
    SELECT signature, count(*) AS n_open, any_value(user_id) AS holder, any_value(stopdate) AS dated
    FROM loans WHERE returned_at IS NULL GROUP BY signature
), alone AS (
    SELECT request_id, signature, holder, dated,
           CASE WHEN n_open IS NULL THEN 'nothing_open' WHEN n_open > 1 THEN 'ambiguous'
                WHEN holder NOT IN (SELECT user_id FROM library_users) THEN 'unknown_user'
                WHEN timezone('UTC', requested_at) <= dated THEN 'before_stopdate'
                ELSE 'returned' END AS verdict
    FROM requests LEFT JOIN open_rows USING (signature) WHERE kind = 'return'
), in_turn AS (
    SELECT *, if(bool_or(verdict = 'returned') OVER earlier, 'nothing_open', verdict) AS outcome
    FROM alone WINDOW earlier AS (
        PARTITION BY signature ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT request_id, outcome,
       if(outcome IN ('nothing_open', 'ambiguous'), NULL, holder) AS holder_id,
       if(outcome IN ('nothing_open', 'ambiguous'), NULL, dated) AS stopdate
FROM in_turn
"""

CONVERT_RESERVATIONS = f"""
WITH {CLEAN_FEEDS}, {_REQUESTS_CTE}, picked_up AS (
    SELECT h.signature, h.user_id, h.stopdate AS reserved_for, min(request_id) AS request_id,
           h.stopdate + 14 AS stopdate, u.town, u.province
    FROM held h JOIN library_users u USING (user_id) JOIN requests r USING (signature, user_id)
    WHERE loan_type = 'R' AND kind = 'checkout' AND today = h.stopdate GROUP BY ALL
)
SELECT *,
       CASE WHEN EXISTS (FROM loans WHERE signature = p.signature AND user_id = p.user_id
                                      AND stopdate = p.stopdate)
                THEN 'duplicate_key'
            WHEN (town, province, stopdate) NOT IN (SELECT (town, province, stopdate) FROM visits)
                THEN 'no_service'
            WHEN EXISTS (FROM posts WHERE signature = p.signature AND user_id = p.user_id
                                      AND stopdate = p.reserved_for) THEN 'has_post'
            ELSE 'converted' END AS outcome
FROM picked_up p
"""
