"""DuckDB reference queries for the reports. Tests compare job output against them."""

from shelfroute.plans.loading.sql import CLEAN_FEEDS

LANGUAGE_SLOTS = """
SELECT isbn, title, author, nullif(main_language[1:3], '') AS lang1,
       nullif(regexp_extract(alt_languages, '^(...)', 1, 's'), '') AS lang2,
       nullif(regexp_extract(alt_languages, '^.{3}(...)', 1, 's'), '') AS lang3,
       nullif(regexp_extract(alt_languages, '^.{6}(...)', 1, 's'), '') AS lang4
FROM editions
"""

EDITION_LANGUAGES = f"""
SELECT isbn, language_code, title, author, min(right(slot, 1))::INT AS first_slot
FROM (UNPIVOT ({LANGUAGE_SLOTS}) ON lang1, lang2, lang3, lang4 INTO NAME slot VALUE language_code)
GROUP BY ALL
"""

MULTILINGUAL_BOOKS = f"""
SELECT title, author, count(DISTINCT language_code) AS language_count
FROM ({EDITION_LANGUAGES}) GROUP BY ALL HAVING language_count >= 3
"""

LENT_BOOKS = """
SELECT loans.*, isbn, title, author
FROM loans JOIN copies USING (signature) JOIN editions USING (isbn)
"""

UNLENT_MULTILINGUAL_BOOKS = f"""
SELECT * FROM ({MULTILINGUAL_BOOKS}) ANTI JOIN ({LENT_BOOKS}) USING (title, author)
ORDER BY title, author
"""

NEVER_LENT_BOOKS = f"""
SELECT title, author, count(DISTINCT isbn) AS n_editions, count(signature) AS n_copies
FROM editions LEFT JOIN copies USING (isbn)
ANTI JOIN (SELECT title, author FROM ({LENT_BOOKS})) USING (title, author)
GROUP BY ALL
"""

LANGUAGE_DEMAND = f"""
SELECT language_code, count(DISTINCT isbn) AS n_editions,
       count(DISTINCT (title, author)) AS n_books,
       count(DISTINCT signature) AS n_copies, count(user_id) AS n_loans,
       count(DISTINCT isbn) - count(DISTINCT isbn) FILTER (user_id IS NOT NULL) AS n_unlent_editions
FROM ({EDITION_LANGUAGES}) LEFT JOIN copies USING (isbn) LEFT JOIN loans USING (signature)
GROUP BY language_code
"""

AWARD_LOOKUP = f"""
WITH {CLEAN_FEEDS}
SELECT award, count(title) AS n_books,
       if(count(title) = 1 AND length(award) <= 100, award, 'error') AS answer
FROM (SELECT DISTINCT awards AS award FROM catalog) LEFT JOIN books ON awards = award
GROUP BY award
"""

CIRCULATION_TOTALS = """
SELECT ['month', 'town', 'province', 'total'][1 + bit_count(grouping(province, town, month_start))]
           AS grain,
       province, town, month_start, count(*) FILTER (loan_type = 'L') AS n_loans,
       count(*) FILTER (loan_type = 'R') AS n_reservations,
       count(*) FILTER (returned_at IS NULL) AS n_open, count(DISTINCT user_id) AS n_users
FROM (SELECT *, date_trunc('month', stopdate)::DATE AS month_start FROM loans)
GROUP BY ROLLUP (province, town, month_start)
"""

DAILY_OPEN_LOANS = """
WITH lent AS (
    SELECT province, stopdate, timezone('UTC', returned_at)::DATE AS back
    FROM loans WHERE loan_type = 'L' AND (back >= stopdate) IS NOT FALSE
), calendar AS (
    SELECT province,
           unnest(generate_series(
               min(stopdate), max(coalesce(back, stopdate)), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM lent GROUP BY province
)
SELECT province, calendar_day, count(*) FILTER (stopdate = calendar_day) AS n_lent,
       count(*) FILTER (back = calendar_day) AS n_returned,
       count(*) FILTER (stopdate <= calendar_day AND (back > calendar_day) IS NOT FALSE) AS n_out
FROM calendar JOIN lent USING (province) GROUP BY ALL
"""

TOP_BOOKS_BY_PROVINCE = f"""
SELECT province,
       (row_number() OVER (
           PARTITION BY province ORDER BY count(*) DESC, title, author))::INT AS place,
       title, author, count(*) AS n_loans, count(DISTINCT user_id) AS n_readers
FROM ({LENT_BOOKS}) WHERE loan_type = 'L' GROUP BY province, title, author QUALIFY place <= 10
"""

READER_RETENTION = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT user_id, date_trunc('month', min(stopdate))::DATE AS cohort
          FROM loans WHERE loan_type = 'L' GROUP BY user_id)
)
SELECT *, n_active / cohort_size AS retention FROM (
    SELECT cohort, date_diff('month', cohort, stopdate)::INT AS months_later, cohort_size,
           count(DISTINCT user_id) AS n_active
    FROM members JOIN loans USING (user_id) WHERE loan_type = 'L' GROUP BY ALL
)
"""

BOOK_POST_SCORES = """
SELECT title, author, count(*) AS n_posts, count(DISTINCT user_id) AS n_reviewers,
       sum(p.likes)::BIGINT AS likes, sum(p.dislikes)::BIGINT AS dislikes,
       sum(p.likes) / nullif(sum(p.likes) + sum(p.dislikes), 0) AS approval,
       first(post_text ORDER BY p.likes DESC, post_date, signature, user_id, stopdate) AS top_post
FROM posts p JOIN copies USING (signature) JOIN editions USING (isbn) GROUP BY title, author
"""

LOAN_PERIODS = """
SELECT *, epoch_us(stopdate::TIMESTAMP) + loan_minute::BIGINT * 60000000 AS began,
       epoch_us(returned_at) AS ended
FROM loans WHERE loan_type = 'L'
"""

OVERLAPPING_LOANS = f"""
WITH periods AS ({LOAN_PERIODS})
SELECT a.signature, a.user_id, a.stopdate, count(*) AS n_still_out,
       timezone('UTC', make_timestamp(min(b.began))) AS out_since
FROM periods a JOIN periods b
  ON a.signature = b.signature AND b.began < a.began AND (b.ended > a.began) IS NOT FALSE
GROUP BY ALL
"""

QUOTA_BREACHES = f"""
WITH periods AS ({LOAN_PERIODS}), starts AS (
    SELECT a.signature, a.user_id, a.stopdate, count(b.began) AS held
    FROM periods a LEFT JOIN periods b
      ON a.user_id = b.user_id AND b.began < a.began AND coalesce(b.ended, 1e18::BIGINT) > a.began
    GROUP BY ALL
)
SELECT user_id, count(*) AS n_loans, count(*) FILTER (held >= 2) AS n_breaches,
       max(held) AS most_held, min(stopdate) FILTER (held >= 2) AS first_breach
FROM starts GROUP BY user_id HAVING n_breaches > 0
"""

OLDEST_OVERDUE_LOANS = """
SELECT (row_number() OVER (ORDER BY stopdate, signature, user_id))::INT AS place,
       signature, user_id, stopdate,
       (DATE '2025-03-03' - (stopdate + 14))::INT AS days_overdue, title, email
FROM loans LEFT JOIN copies USING (signature) LEFT JOIN editions USING (isbn)
LEFT JOIN library_users USING (user_id)
WHERE loan_type = 'L' AND returned_at IS NULL AND days_overdue > 0 QUALIFY place <= 100
"""

ROUTE_COUNT = f"""
WITH {CLEAN_FEEDS}
SELECT count(DISTINCT route_id) AS n_routes, 'NÚMERO DE RUTAS: ' || n_routes AS message
FROM busstops
"""

SERVICE_USAGE = f"""
WITH {CLEAN_FEEDS}
SELECT town, province, stopdate AS taskdate, count(*) FILTER (loan_type = 'L') AS n_loans,
       count(*) FILTER (loan_type = 'R') AS n_reservations, count(DISTINCT user_id) AS n_users,
       (stopdate - lag(stopdate) OVER (PARTITION BY town, province ORDER BY stopdate))::INT
           AS days_since_previous
FROM visits LEFT JOIN loans USING (town, province, stopdate) GROUP BY town, province, stopdate
"""

DRIVER_WORKLOAD = f"""
WITH {CLEAN_FEEDS}, shifts AS (
    SELECT *, count(DISTINCT route_id) OVER (PARTITION BY lib_passport, stopdate) AS n_routes
    FROM busstops WHERE lib_passport IS NOT NULL AND stopdate IS NOT NULL
)
SELECT lib_passport AS passport, date_trunc('month', stopdate)::DATE AS month_start,
       count(DISTINCT stopdate) AS n_days,
       count(DISTINCT (town, province, stopdate)) FILTER (town || province IS NOT NULL) AS n_stops,
       count(DISTINCT stopdate) FILTER (n_routes > 1) AS n_double_booked,
       count(DISTINCT stopdate) FILTER (stopdate < cont_start OR stopdate > cont_end)
           AS n_off_contract,
       count(DISTINCT stopdate) FILTER (stopdate > next_itv) AS n_uninspected
FROM shifts GROUP BY ALL
"""

LINKED_USER_ACCOUNTS = """
WITH RECURSIVE traits AS (
    SELECT user_id, unnest([
        'card ' || nullif(id_card, ''),
        'phone ' || phone,
        'email ' || translate(nullif(email, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz')]) AS trait
    FROM library_users
), reach (user_id, other) AS (
    SELECT user_id, user_id FROM library_users
    UNION
    SELECT r.user_id, b.user_id
    FROM reach r JOIN traits a ON a.user_id = r.other JOIN traits b USING (trait)
)
SELECT r.user_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(signature) AS group_open
FROM reach r
LEFT JOIN (FROM loans WHERE returned_at IS NULL AND loan_type IN ('L', 'R')) l ON l.user_id = other
GROUP BY r.user_id
"""

WORK_FAMILIES = """
WITH RECURSIVE named AS (
    SELECT a.author, a.title AS here, b.title AS there
    FROM books a JOIN books b ON a.author = b.author AND a.alt_title = b.title
), links AS (
    SELECT * FROM named UNION ALL SELECT author, there, here FROM named
), reach (title, author, other) AS (
    SELECT title, author, title FROM books
    UNION
    SELECT title, r.author, there FROM reach r JOIN links l ON l.author = r.author AND here = other
)
SELECT title, author, min(other) AS family_title, count(*) AS family_size FROM reach GROUP BY ALL
"""

PERSONAL_READS = f"""
SELECT user_id, stopdate, title, author
FROM ({LENT_BOOKS}) JOIN library_users USING (user_id) WHERE loan_type = 'L' AND user_type = 'P'
"""

CO_BORROWED_BOOKS = f"""
WITH readers AS (SELECT DISTINCT user_id, title, author FROM ({PERSONAL_READS}))
SELECT a.title, a.author,
       (row_number() OVER (
           PARTITION BY a.title, a.author ORDER BY count(*) DESC, b.title, b.author))::INT AS place,
       b.title AS other_title, b.author AS other_author, count(*) AS n_shared
FROM readers a JOIN readers b USING (user_id) WHERE a.title <> b.title OR a.author <> b.author
GROUP BY a.title, a.author, b.title, b.author HAVING count(*) >= 2 QUALIFY place <= 5
"""

EXACT_MONTHLY_READERS = """
SELECT province, month_start, count(*) AS n_loans, count(DISTINCT user_id) AS n_readers
FROM (SELECT *, date_trunc('month', stopdate)::DATE AS month_start FROM loans WHERE loan_type = 'L')
GROUP BY GROUPING SETS ((province, month_start), (province))
"""

ALL_LOAN_DURATIONS = f"""
SELECT province, list_sort(list((ended - began) // 1000000)) AS seconds
FROM ({LOAN_PERIODS}) WHERE ended > began GROUP BY province
"""

APPROX_POPULAR_AUTHORS = f"""
SELECT author, count(*) AS approx_loans, (sum(count(*)) OVER ())::BIGINT AS total_loans
FROM ({LENT_BOOKS}) WHERE loan_type = 'L' GROUP BY author QUALIFY count(*) * 1000 >= total_loans
"""
