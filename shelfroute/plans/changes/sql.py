"""DuckDB reference queries for the change-driven jobs. Tests compare job output against them."""

BOOK_READ_COUNTS = """
SELECT title, author, count(user_id) AS read_count
FROM books LEFT JOIN editions USING (title, author) LEFT JOIN copies USING (isbn)
LEFT JOIN loans USING (signature) GROUP BY ALL
"""

GATE_POSTS = """
SELECT DISTINCT submission_id, user_id,
       CASE WHEN user_type IS NULL THEN 'unknown_user'
            WHEN user_type = 'L' THEN 'institutional' ELSE 'passed' END AS outcome,
       CASE WHEN user_type IS NULL THEN -20002 WHEN user_type = 'L' THEN -20001 END AS error_code
FROM new_posts LEFT JOIN library_users USING (user_id)
"""

SUBMIT_POSTS = f"""
WITH alone AS (
    SELECT n.*, error_code,
           CASE WHEN g.outcome <> 'passed' THEN g.outcome
                WHEN n.signature IS NULL OR n.stopdate IS NULL OR n.post_date IS NULL
                     OR n.likes IS NULL OR n.dislikes IS NULL OR coalesce(n.post_text, '') = ''
                    THEN 'missing_value'
                WHEN length(n.post_text) > 2000 OR abs(n.likes::BIGINT) > 9999999
                     OR abs(n.dislikes::BIGINT) > 9999999 THEN 'too_wide'
                WHEN timezone('UTC', n.post_date) <= n.stopdate THEN 'bad_date'
                WHEN p.post_text IS NOT NULL THEN 'duplicate_key'
                WHEN l.town IS NULL THEN 'no_loan'
                ELSE 'accepted' END AS verdict
    FROM (SELECT DISTINCT * FROM new_posts) n
    LEFT JOIN posts p USING (signature, user_id, stopdate)
    LEFT JOIN loans l USING (signature, user_id, stopdate)
    JOIN ({GATE_POSTS}) g USING (submission_id)
)
SELECT submission_id,
       if(verdict = 'accepted' AND 1 < row_number() OVER (
              PARTITION BY signature, user_id, stopdate, verdict ORDER BY submission_id),
          'duplicate_key', verdict) AS outcome,
       error_code
FROM alone
"""

_ACCEPTED_CHANGES = """
accepted AS (
    SELECT DISTINCT * FROM copy_changes SEMI JOIN copies USING (signature)
    WHERE (copy_condition IN ('N', 'G', 'W', 'V', 'D') AND length(remarks) <= 20) IS NOT FALSE
), moves AS (
    SELECT a.* FROM accepted a JOIN copies c USING (signature) WHERE a.copy_condition IS NOT NULL
    QUALIFY a.copy_condition <> lag(a.copy_condition, 1, c.copy_condition) OVER (
        PARTITION BY signature ORDER BY changed_at, change_id)
)"""

APPLY_COPY_CHANGES = f"""
WITH {_ACCEPTED_CHANGES}
SELECT signature, isbn,
       coalesce((SELECT last(copy_condition ORDER BY changed_at, change_id) FROM moves
                 WHERE signature = c.signature), copy_condition) AS copy_condition,
       coalesce((SELECT last(remarks ORDER BY changed_at, change_id) FROM accepted
                 WHERE signature = c.signature AND remarks IS NOT NULL), remarks) AS remarks,
       coalesce((SELECT max(changed_at) FROM moves
                 WHERE signature = c.signature AND copy_condition = 'D'),
                deregistered) AS deregistered
FROM copies c
"""

COPY_CONDITION_HISTORY = f"""
WITH {_ACCEPTED_CHANGES}
SELECT signature, (row_number() OVER in_turn)::INT AS period_number, copy_condition,
       changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to
FROM (FROM moves UNION ALL BY NAME SELECT signature, copy_condition FROM copies)
WINDOW in_turn AS (PARTITION BY signature ORDER BY changed_at NULLS FIRST, change_id)
"""

CONDITION_AT_CHECKOUT = f"""
WITH {_ACCEPTED_CHANGES}
SELECT request_id, r.signature, change_id,
       coalesce(a.copy_condition, c.copy_condition) AS copy_condition
FROM desk_requests r JOIN copies c ON c.signature = r.signature
LEFT JOIN (FROM accepted WHERE copy_condition IS NOT NULL) a
       ON a.signature = r.signature AND changed_at <= requested_at
WHERE kind = 'checkout'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, change_id DESC) = 1
"""
