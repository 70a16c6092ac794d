"""DuckDB reference queries for the storage layout jobs. Tests compare job output against them."""

LAY_OUT_HISTORY = """
SELECT part, month, count(*) AS n_rows FROM (
    SELECT if(returned_at IS NULL, 'open_loans', 'closed_loans') AS part,
           date_trunc('month', timezone('UTC', returned_at))::DATE AS month
    FROM loans
    UNION ALL
    SELECT 'posts', date_trunc('month', timezone('UTC', post_date))::DATE FROM posts
)
GROUP BY part, month
"""

LOOK_UP_LOANS = """
FROM loans SEMI JOIN new_posts USING (signature, user_id, stopdate)
"""
