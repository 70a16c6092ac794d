"""DuckDB reference queries that the tests use to verify the maintenance jobs' output."""

from shelfroute.plans.loading.sql import (
    CLEAN_FEEDS,
    REQUIRED,
    STAGED_TABLES,
    any_null_sql,
    get_width_checks,
)


def _fits_widths_sql(table: str) -> str:
    return " AND ".join(
        f"({size} <= {width}) IS NOT FALSE"
        for _, width, size in get_width_checks(table)
    )


UPSERT_EDITIONS = f"""
WITH {STAGED_TABLES}, accepted AS (
    SELECT * FROM staged_editions i
    WHERE NOT {any_null_sql("isbn title author national_lib_id")} AND {_fits_widths_sql("editions")}
      AND NOT EXISTS (FROM staged_editions o
                      WHERE o.national_lib_id = i.national_lib_id
                        AND o.isbn IS DISTINCT FROM i.isbn)
      AND NOT EXISTS (FROM editions o
                      WHERE o.national_lib_id = i.national_lib_id AND o.isbn <> i.isbn)
)
SELECT *, if(isbn IN (SELECT isbn FROM editions), 'updated', 'inserted') AS outcome
FROM (FROM accepted EXCEPT FROM editions)
UNION ALL SELECT *, 'unchanged' FROM (FROM accepted INTERSECT FROM editions)
UNION ALL SELECT *, 'kept' FROM editions ANTI JOIN accepted USING (isbn)
"""

UPSERT_USERS = f"""
WITH {STAGED_TABLES}, accepted AS (
    SELECT i.* REPLACE (coalesce(s.user_type, i.user_type) AS user_type, s.ban_up2 AS ban_up2)
    FROM (FROM staged_users
          WHERE NOT {any_null_sql("user_id " + REQUIRED["users"])} AND {_fits_widths_sql("users")}
            AND phone > 99999999) i
    LEFT JOIN library_users s USING (user_id)
)
SELECT *, if(user_id IN (SELECT user_id FROM library_users), 'updated', 'inserted') AS outcome
FROM (FROM accepted EXCEPT FROM library_users)
UNION ALL SELECT *, 'unchanged' FROM (FROM accepted INTERSECT FROM library_users)
UNION ALL SELECT *, 'kept' FROM library_users ANTI JOIN accepted USING (user_id)
"""

APPEND_NEW_COPIES = f"""
WITH {STAGED_TABLES}
SELECT *, if(outcome = 'inserted', 'G', NULL) AS copy_condition FROM (
    SELECT signature, isbn,
           CASE WHEN signature IN (SELECT signature FROM copies) THEN 'already_stored'
                WHEN length(signature) > 5 THEN 'too_wide'
                WHEN count(*) OVER (PARTITION BY signature) > 1 THEN 'conflicting'
                WHEN isbn IN (SELECT isbn FROM editions) THEN 'inserted'
                ELSE 'unknown_edition' END AS outcome
    FROM staged_copies
)
"""

MERGE_LOAN_FEED = f"""
WITH {CLEAN_FEEDS}, reported AS (
    SELECT signature, user_id, stopdate, coalesce(min(loan_minute), 0) AS loan_minute,
           max(returned_at) FILTER (timezone('UTC', returned_at) > stopdate) AS returned_at
    FROM loan_feed WHERE NOT {any_null_sql("signature user_id stopdate")}
    GROUP BY signature, user_id, stopdate
)
SELECT r.*,
       CASE WHEN l.town IS NOT NULL
                THEN if(l.returned_at IS NULL AND r.returned_at IS NOT NULL, 'closed', 'unchanged')
            WHEN r.signature IN (SELECT signature FROM copies) AND v.town IS NOT NULL
                THEN 'inserted'
            ELSE 'rejected' END AS outcome
FROM reported r LEFT JOIN loans l USING (signature, user_id, stopdate)
LEFT JOIN library_users u ON u.user_id = r.user_id
LEFT JOIN visits v ON v.town = u.town AND v.province = u.province AND v.stopdate = r.stopdate
"""

BAN_OVERDUE_USERS = """
SELECT user_id, count(signature) AS n_overdue, u.ban_up2 AS old_ban_up2,
       if(count(signature) > 0, greatest(u.ban_up2, DATE '2025-03-17'), u.ban_up2) AS ban_up2
FROM library_users u LEFT JOIN (
    FROM loans WHERE loan_type = 'L' AND returned_at IS NULL AND stopdate + 14 < DATE '2025-03-03'
) USING (user_id)
GROUP BY user_id, u.ban_up2
"""

PURGE_RETURNED_LOANS = """
WITH expired AS (
    SELECT signature, user_id, stopdate FROM loans
    WHERE timezone('UTC', returned_at) < DATE '2024-03-01'
)
SELECT 'loans' AS table_name, * FROM expired
UNION ALL SELECT 'posts', * FROM expired SEMI JOIN posts USING (signature, user_id, stopdate)
"""

DELETE_DEREGISTERED_COPIES = """
SELECT signature, isbn, count(user_id) AS n_loans, if(n_loans > 0, 'blocked', 'deleted') AS outcome
FROM copies LEFT JOIN loans USING (signature)
WHERE deregistered IS NOT NULL GROUP BY signature, isbn
"""

CLOSE_SMALL_MUNICIPALITIES = f"""
WITH {CLEAN_FEEDS}, small AS (
    SELECT town, province, min(population) AS population, count(DISTINCT stopdate) AS n_services
    FROM busstops WHERE NOT {any_null_sql("town province")}
    GROUP BY town, province HAVING min(busstops.population) < 500
), served AS (
    FROM loans SEMI JOIN visits USING (town, province, stopdate)
)
SELECT *, if(n_users + n_loans > 0, 'blocked', 'deleted') AS outcome FROM (
    SELECT *,
           (SELECT count(*) FROM library_users WHERE town = m.town AND province = m.province)
               AS n_users,
           (SELECT count(*) FROM served WHERE town = m.town AND province = m.province) AS n_loans
    FROM small m
)
"""

RETIRE_UNUSED_ROUTES = f"""
WITH {CLEAN_FEEDS}, in_use AS (
    SELECT town, province FROM library_users
    UNION SELECT town, province FROM loans JOIN visits USING (town, province, stopdate)
), remaining AS (
    FROM busstops SEMI JOIN in_use USING (town, province)
), marked AS (
    SELECT *, EXISTS (FROM in_use WHERE town = b.town AND province = b.province) AS remains,
           EXISTS (FROM remaining WHERE stopdate = b.stopdate AND plate = b.plate)
           OR EXISTS (FROM remaining WHERE stopdate = b.stopdate AND lib_passport = b.lib_passport)
               AS needed
    FROM busstops b WHERE route_id IS NOT NULL
)
SELECT route_id, count(DISTINCT (town, province)) FILTER (remains) AS n_towns_left,
       count(DISTINCT stopdate || lib_passport) AS n_driver_days,
       count(DISTINCT stopdate || plate) AS n_bus_days,
       CASE WHEN bool_or(remains) THEN 'blocked_by_stop'
            WHEN bool_or(needed) THEN 'blocked_by_service' ELSE 'deleted' END AS outcome
FROM marked GROUP BY route_id
"""

RESET_CIRCULATION_TABLES = """
SELECT 'posts' AS table_name, 1 AS step_number, count(*) AS rows_before, 0::BIGINT AS rows_after
FROM posts
UNION ALL SELECT 'loans', 2, count(*), 0 FROM loans
UNION ALL SELECT 'copies', 3, count(*), 0 FROM copies
UNION ALL SELECT 'library_users', 4, count(*), 0 FROM library_users
"""


def _repair_text_sql(column: str) -> str:
    characters = rf"regexp_extract_all({column}, '(?s)[\xC2\xC3][\x80-\xBF]|.')"
    decoded = "if(length(c) = 2, chr(64 * (unicode(c) - 192) + unicode(c[2]) - 128), c)"
    text = f"coalesce(array_to_string([{decoded} FOR c IN {characters}], ''), '')"
    return (
        rf"trim(regexp_replace(nfc_normalize({text}), '[ \t\r\n\xA0]+', ' ', 'g'), ' ')"
    )


UNIFY_BOOK_SPELLINGS = f"""
WITH spellings AS (
    SELECT title, author, bool_or(is_stored) AS is_stored,
           {_repair_text_sql("title")} AS mended_title, {_repair_text_sql("author")} AS mended_author
    FROM (
        SELECT title, author, true AS is_stored FROM books
        UNION ALL
        SELECT nullif(trim(title, ' '), ''), nullif(trim(main_author, ' '), ''), false
        FROM raw_catalog
    )
    WHERE title IS NOT NULL AND author IS NOT NULL
    GROUP BY title, author
)
SELECT title, author, is_stored,
       first(mended_title) OVER book AS new_title, first(mended_author) OVER book AS new_author,
       count(*) OVER book AS n_spellings
FROM spellings
WINDOW book AS (
    PARTITION BY lower(mended_title), lower(mended_author)
    ORDER BY is_stored DESC, mended_title DESC, mended_author DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""
