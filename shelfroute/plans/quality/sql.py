"""DuckDB reference queries for the data quality checks. Tests compare job output against them."""

from collections.abc import Iterable

from shelfroute.plans.loading.sql import (
    CLEAN_FEEDS,
    FOREIGN_KEYS,
    KEYS,
    LOAN_DAY,
    LOAN_MINUTE,
    REQUIRED,
    STAGED_TABLES,
    any_null_sql,
    day,
    has_parent_sql,
    minute_of_day_sql,
    moment,
    number,
    text,
    get_width_checks,
)


def _text_keys_sql(columns: str) -> str:
    parts = (columns.split() + ["NULL"] * 3)[:3]
    return ", ".join(
        f"{part}::TEXT AS key{index}" for index, part in enumerate(parts, 1)
    )


def _union_over_staged_sql(queries: Iterable[str]) -> str:
    return f"WITH {STAGED_TABLES} " + " UNION ALL ".join(queries)


CHECK_PRIMARY_KEYS = _union_over_staged_sql(f"""
    SELECT * FROM (
        SELECT '{table}' AS table_name, {_text_keys_sql(key)},
               if({any_null_sql(key)}, 'null_key', 'repeated') AS problem, count(*) AS n_rows
        FROM staged_{table} GROUP BY ALL
    ) WHERE problem = 'null_key' OR n_rows > 1""" for table, key in KEYS.items())

CHECK_UNIQUE_KEYS = f"""
WITH {STAGED_TABLES}
SELECT 'editions' AS table_name, national_lib_id AS key1, NULL::TEXT AS key2, count(*) AS n_rows
FROM staged_editions WHERE national_lib_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'assign_bus', taskdate::TEXT, route_id, count(*)
FROM staged_assign_bus WHERE NOT {any_null_sql("taskdate route_id")} GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = f"WITH {CLEAN_FEEDS} " + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, {_text_keys_sql(columns)}, count(*) AS n_rows
    FROM {child} ANTI JOIN {parent} USING ({columns.replace(" ", ", ")}) GROUP BY ALL"""
    for rule, child, columns, parent in [
        ("editions_books", "editions", "title author", "books"),
        ("copies_editions", "copies", "isbn", "editions"),
        ("users_municipalities", "library_users", "town province", "busstops"),
        ("loans_users", "loans", "user_id", "library_users"),
        ("loans_copies", "loans", "signature", "copies"),
        ("loans_services", "loans", "town province stopdate", "busstops"),
        ("posts_loans", "posts", "signature user_id stopdate", "loans"),
    ]
)

CHECK_STAGED_FOREIGN_KEYS = _union_over_staged_sql(
    f"""
    SELECT '{child}_{parent}' AS rule_name, {_text_keys_sql(columns)}, count(*) AS n_rows
    FROM staged_{child} c
    WHERE NOT {any_null_sql(columns)} AND NOT {has_parent_sql(columns, parent, "staged")} GROUP BY ALL"""
    for child, columns, parent in FOREIGN_KEYS
)

CHECK_REQUIRED_VALUES = _union_over_staged_sql(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({name} IS NULL) AS n_null
    FROM staged_{table}"""
    for table, columns in REQUIRED.items()
    for name in columns.split()
)

CHECK_WIDTHS = _union_over_staged_sql(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {width} AS declared_width,
           count(*) AS n_rows, max({width_expr})::INT AS widest
    FROM staged_{table} WHERE {width_expr} > {width} HAVING count(*) > 0"""
    for table in KEYS
    for name, width, width_expr in get_width_checks(table)
)

CHECK_ROW_RULES = f"WITH {STAGED_TABLES} " + " UNION ".join(
    f"SELECT '{rule}' AS rule_name, {_text_keys_sql(key)} FROM {table} WHERE {failure_condition}"
    for rule, table, key, failure_condition in [
        (
            "copy_condition",
            "copies",
            "signature",
            "copy_condition NOT SIMILAR TO '[NGWVD]'",
        ),
        ("user_phone", "library_users", "user_id", "phone <= 99999999"),
        (
            "loan_dates",
            "loans",
            KEYS["loans"],
            "timezone('UTC', returned_at) <= stopdate",
        ),
        (
            "post_dates",
            "posts",
            KEYS["posts"],
            "timezone('UTC', post_date) <= stopdate",
        ),
        ("driver_phone", "busstops", "lib_passport", "lib_phone <= 99999999"),
        ("driver_dates", "busstops", "lib_passport", "cont_end <= cont_start"),
        (
            "bus_dates",
            "staged_bibuses",
            "plate",
            "timezone('UTC', last_itv) >= next_itv",
        ),
    ]
)

CHECK_FEED_FORMATS = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{name}' AS column_name, {text(name)} AS bad_value, count(*) AS n_rows
    FROM {feed} WHERE {text(name)} IS NOT NULL AND ({parse_expr}) IS NULL GROUP BY ALL"""
    for feed, name, parse_expr in [
        ("raw_catalog", "pub_date", number("pub_date")),
        ("raw_busstops", "population", number("population")),
        ("raw_busstops", "stopdate", day("stopdate", "-")),
        ("raw_busstops", "stoptime", minute_of_day_sql("stoptime", 1, 4)),
        ("raw_busstops", "last_itv", moment("last_itv", ".", " +// +")),
        ("raw_busstops", "next_itv", day("next_itv", ".")),
        ("raw_busstops", "lib_birthdate", day("lib_birthdate", "-")),
        ("raw_busstops", "lib_phone", number("lib_phone")),
        ("raw_busstops", "cont_start", day("cont_start", ".")),
        ("raw_busstops", "cont_end", day("cont_end", ".")),
        ("raw_loans", "birthdate", day("birthdate", "/")),
        ("raw_loans", "phone", number("phone")),
        ("raw_loans", "date_time", f"{LOAN_DAY} + {LOAN_MINUTE}"),
        ("raw_loans", "returned_at", moment("returned_at", "/")),
        ("raw_loans", "post_date", moment("post_date", "/")),
        ("raw_loans", "likes", number("likes")),
        ("raw_loans", "dislikes", number("dislikes")),
    ]
)

CATALOG_CONFLICTS = f"WITH {CLEAN_FEEDS} " + " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {key}, '{name}' AS column_name, count(DISTINCT {name}) AS n_values,
           min({name})::TEXT AS kept_value
    FROM catalog GROUP BY ALL HAVING n_values > 1"""
    for entity, key, attributes in [
        (
            "book",
            "title AS key1, main_author AS key2",
            "pub_country original_language pub_date alt_title topic content_notes awards",
        ),
        (
            "edition",
            "isbn AS key1, NULL AS key2",
            "title main_author main_language other_languages edition publisher extent series"
            " copyright pub_place dimensions physical_features attached_materials notes"
            " national_lib_id url",
        ),
    ]
    for name in attributes.split()
)

USERS_IN_SEVERAL_TOWNS = f"""
WITH {CLEAN_FEEDS}
SELECT user_id, town, count(*) OVER (PARTITION BY user_id) AS n_towns,
       count(DISTINCT stopdate) AS n_days, min(stopdate) AS first_day, max(stopdate) AS last_day
FROM loan_feed WHERE user_id IS NOT NULL AND town IS NOT NULL
GROUP BY user_id, town QUALIFY n_towns > 1
"""

LOAN_FEED_LOSSES = f"""
WITH {STAGED_TABLES}, fates AS (
    SELECT date_trunc('month', l.stopdate)::DATE AS month_start,
           CASE WHEN l.user_id IS NULL THEN 'no_user_id'
                WHEN l.stopdate IS NULL THEN 'bad_day'
                WHEN u.user_id IS NULL THEN 'user_not_loaded'
                WHEN v.stopdate IS NULL THEN 'no_service'
                WHEN NOT EXISTS (FROM catalog c WHERE c.signature = l.signature) THEN 'unknown_copy'
                WHEN l.town IS DISTINCT FROM u.town THEN 'moved'
                ELSE 'loaded' END AS fate
    FROM loan_feed l
    LEFT JOIN staged_users u ON u.user_id = l.user_id
    LEFT JOIN visits v ON v.town = u.town AND v.province = u.province AND v.stopdate = l.stopdate
)
SELECT month_start, fate, count(*) AS n_rows FROM fates GROUP BY ALL
"""

EXACT_FEED_PROFILE = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, column_name, count(*) AS n_rows,
           count(*) FILTER (cell = '') AS n_blank,
           max(length(cell)) AS longest, count(DISTINCT nullif(cell, '')) AS n_values
    FROM (UNPIVOT (SELECT coalesce(trim(COLUMNS(*), ' '), '') FROM {feed})
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY ALL""" for feed in ("raw_catalog", "raw_busstops", "raw_loans"))
