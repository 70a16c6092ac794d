"""DuckDB reference queries that the tests compare the load jobs against.

The rules are deliberately duplicated here rather than imported from :mod:`shelfroute.model`, so
that the tests catch a mistake in either definition.
"""


def text(expr: str) -> str:
    return f"nullif(trim({expr}, ' '), '')"


def number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *-?[0-9]{{1,9}} *') THEN {expr}::INT END"


def day(expr: str, separator: str) -> str:
    pattern = f"[{separator}]".join(["[0-9]{1,2}", "[0-9]{1,2}", "[0-9]{4}"])
    date_format = separator.join(["%d", "%m", "%Y"])
    return (
        f"CASE WHEN regexp_full_match({text(expr)}, '{pattern}')"
        f" AND {text(expr)} NOT LIKE '%0000'"
        f" THEN try_strptime({text(expr)}, '{date_format}')::DATE END"
    )


def moment(expr: str, separator: str, gap: str = " +") -> str:
    pattern = f"'^ *([^ ]+){gap}(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]) *$'"
    date_part = day(f"regexp_extract({expr}, {pattern}, 1)", separator)
    return f"timezone('UTC', {date_part} + try_cast(regexp_extract({expr}, {pattern}, 2) AS TIME))"


def minute_of_day_sql(expr: str, hour_at: int, minute_at: int) -> str:
    hours, minutes = (
        f"substr({text(expr)}, {position}, 2)" for position in (hour_at, minute_at)
    )
    return (
        f"CASE WHEN {hours} SIMILAR TO '[0-9][0-9]' AND {minutes} SIMILAR TO '[0-9][0-9]'"
        f" THEN {hours}::INT * 60 + {minutes}::INT END"
    )


def _clean_text_sql(columns: str) -> str:
    return ", ".join(f"{text(name)} AS {name}" for name in columns.split())


def _min_columns_sql(columns: str) -> str:
    return ", ".join(f"min({name}) AS {name}" for name in columns.split())


LOAN_DAY = day("left(trim(date_time, ' '), 10)", "/")
LOAN_MINUTE = minute_of_day_sql("date_time", 13, 16)

CLEAN_FEEDS = f"""
catalog AS (
    SELECT {_clean_text_sql("title main_author pub_country original_language alt_title topic awards")},
           {_clean_text_sql("content_notes other_authors mention_authors isbn main_language edition")},
           {_clean_text_sql("other_languages publisher extent series copyright pub_place dimensions")},
           {_clean_text_sql("physical_features attached_materials notes national_lib_id url signature")},
           {number("pub_date")} AS pub_date
    FROM raw_catalog
), busstops AS (
    SELECT {_clean_text_sql("town province address has_library route_id plate")},
           {_clean_text_sql("lib_passport lib_email lib_fullname lib_birthdate lib_address")},
           {number("population")} AS population, {number("lib_phone")} AS lib_phone,
           {day("stopdate", "-")} AS stopdate, {minute_of_day_sql("stoptime", 1, 4)} AS stoptime,
           {moment("last_itv", ".", " +// +")} AS last_itv, {day("next_itv", ".")} AS next_itv,
           {day("cont_start", ".")} AS cont_start, {day("cont_end", ".")} AS cont_end
    FROM raw_busstops
), loan_feed AS (
    SELECT {_clean_text_sql("user_id passport first_name surname1 surname2 town address email")},
           {_clean_text_sql("signature post")}, {day("birthdate", "/")} AS birthdate,
           {number("phone")} AS phone, {number("likes")} AS likes, {number("dislikes")} AS dislikes,
           {LOAN_DAY} AS stopdate, {LOAN_MINUTE} AS loan_minute,
           {moment("returned_at", "/")} AS returned_at, {moment("post_date", "/")} AS post_date
    FROM raw_loans
), visits AS (
    SELECT DISTINCT town, province, stopdate FROM busstops
    WHERE town IS NOT NULL AND province IS NOT NULL AND stopdate IS NOT NULL
)"""

STAGED_TABLES = f"""{CLEAN_FEEDS},
staged_books AS (
    SELECT title, main_author AS author, min(pub_country) AS country,
           {_min_columns_sql("original_language pub_date alt_title topic content_notes awards")}
    FROM catalog GROUP BY title, main_author
), staged_more_authors AS (
    SELECT title, main_author, other_authors AS alt_authors, max(mention_authors) AS mentions
    FROM catalog WHERE other_authors IS NOT NULL GROUP BY ALL
), staged_editions AS (
    SELECT isbn, min(title) AS title, min(main_author) AS author,
           coalesce(min(main_language), 'Spanish') AS main_language,
           min(other_languages) AS alt_languages,
           {_min_columns_sql("edition publisher extent series copyright pub_place dimensions")},
           min(physical_features) AS phy_features, min(attached_materials) AS materials,
           {_min_columns_sql("notes national_lib_id url")}
    FROM catalog GROUP BY isbn
), staged_copies AS (
    SELECT DISTINCT signature, isbn, 'G' AS copy_condition, NULL::TEXT AS remarks,
           NULL::TIMESTAMPTZ AS deregistered
    FROM catalog WHERE signature IS NOT NULL
), staged_municipalities AS (
    SELECT DISTINCT town, province, population FROM busstops
), staged_routes AS (
    SELECT DISTINCT route_id FROM busstops
), staged_drivers AS (
    SELECT DISTINCT lib_passport AS passport, lib_email AS email, lib_fullname AS fullname,
           if(lib_birthdate = '29-02-1970', DATE '1970-03-01', {day("lib_birthdate", "-")})
               AS birthdate,
           lib_phone AS phone, lib_address AS address, cont_start, cont_end
    FROM busstops WHERE lib_birthdate IS NOT NULL
), staged_bibuses AS (
    SELECT plate, max(last_itv) AS last_itv, min(next_itv) AS next_itv FROM busstops GROUP BY plate
), staged_assign_drv AS (
    SELECT DISTINCT lib_passport AS passport, stopdate AS taskdate, route_id FROM busstops
), staged_assign_bus AS (
    SELECT DISTINCT plate, stopdate AS taskdate, route_id FROM busstops
), staged_stops AS (
    SELECT DISTINCT town, province, address, route_id, stoptime FROM busstops
), staged_services AS (
    SELECT DISTINCT town, province, plate AS bus, stopdate AS taskdate, lib_passport AS passport
    FROM busstops
), staged_users AS (
    SELECT user_id, passport AS id_card, first_name, surname1, surname2, birthdate, town, province,
           l.address, email, phone,
           CASE has_library WHEN 'Y' THEN 'L' WHEN 'N' THEN 'P' END AS user_type,
           NULL::DATE AS ban_up2
    FROM loan_feed l JOIN busstops USING (town, stopdate)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id
        ORDER BY stopdate, id_card, first_name, surname1, surname2, birthdate, town, province,
                 l.address, email, phone, user_type)
), staged_loans AS (
    SELECT DISTINCT l.signature, user_id, l.stopdate, u.town, u.province, 'L' AS loan_type,
           loan_minute, returned_at
    FROM loan_feed l JOIN staged_users u USING (user_id)
    SEMI JOIN visits v ON v.town = u.town AND v.province = u.province AND v.stopdate = l.stopdate
    SEMI JOIN catalog c ON c.signature = l.signature
), staged_posts AS (
    SELECT DISTINCT signature, user_id, stopdate, post_date, post AS post_text, likes, dislikes
    FROM loan_feed SEMI JOIN staged_loans USING (signature, user_id, stopdate)
    WHERE post IS NOT NULL
)"""

LOAD_BOOKS = f"WITH {STAGED_TABLES} SELECT * FROM staged_books"
LOAD_MORE_AUTHORS = f"WITH {STAGED_TABLES} SELECT * FROM staged_more_authors"
LOAD_EDITIONS = f"WITH {STAGED_TABLES} SELECT * FROM staged_editions"
LOAD_COPIES = f"WITH {STAGED_TABLES} SELECT * FROM staged_copies"
LOAD_MUNICIPALITIES = f"WITH {STAGED_TABLES} SELECT * FROM staged_municipalities"
LOAD_ROUTES = f"WITH {STAGED_TABLES} SELECT * FROM staged_routes"
LOAD_DRIVERS = f"WITH {STAGED_TABLES} SELECT * FROM staged_drivers"
LOAD_BIBUSES = f"WITH {STAGED_TABLES} SELECT * FROM staged_bibuses"
LOAD_ASSIGN_DRV = f"WITH {STAGED_TABLES} SELECT * FROM staged_assign_drv"
LOAD_ASSIGN_BUS = f"WITH {STAGED_TABLES} SELECT * FROM staged_assign_bus"
LOAD_STOPS = f"WITH {STAGED_TABLES} SELECT * FROM staged_stops"
LOAD_SERVICES = f"WITH {STAGED_TABLES} SELECT * FROM staged_services"
LOAD_USERS = f"WITH {STAGED_TABLES} SELECT * FROM staged_users"
LOAD_LOANS = f"WITH {STAGED_TABLES} SELECT * FROM staged_loans"
LOAD_POSTS = f"WITH {STAGED_TABLES} SELECT * FROM staged_posts"

KEYS = {
    "books": "title author",
    "more_authors": "title main_author alt_authors",
    "editions": "isbn",
    "copies": "signature",
    "municipalities": "town province",
    "routes": "route_id",
    "drivers": "passport",
    "bibuses": "plate",
    "assign_drv": "passport taskdate",
    "assign_bus": "plate taskdate",
    "stops": "town province",
    "services": "town province taskdate",
    "users": "user_id",
    "loans": "signature user_id stopdate",
    "posts": "signature user_id stopdate",
}
UNIQUE_VALUES = {"editions": "national_lib_id", "assign_bus": "taskdate route_id"}
REQUIRED = {
    "editions": "title author main_language national_lib_id",
    "copies": "isbn copy_condition",
    "municipalities": "population",
    "drivers": "email fullname birthdate phone address cont_start",
    "bibuses": "last_itv next_itv",
    "assign_bus": "route_id",
    "stops": "address route_id stoptime",
    "services": "bus passport",
    "users": "id_card first_name surname1 birthdate town province address phone user_type",
    "loans": "town province loan_type loan_minute",
    "posts": "post_date post_text likes dislikes",
}
WIDTHS = {
    "books": "title:200 author:100 country:50 original_language:50 pub_date:4 alt_title:200"
    " topic:200 content_notes:2500 awards:200",
    "more_authors": "title:200 main_author:100 alt_authors:200 mentions:200",
    "editions": "isbn:20 title:200 author:100 main_language:50 alt_languages:50 edition:50"
    " publisher:100 extent:50 series:50 copyright:20 pub_place:50 dimensions:50 phy_features:200"
    " materials:200 notes:500 national_lib_id:20 url:200",
    "copies": "signature:5 isbn:20 copy_condition:1 remarks:20",
    "municipalities": "town:50 province:22 population:5",
    "routes": "route_id:5",
    "drivers": "passport:17 email:100 fullname:80 phone:9 address:100",
    "bibuses": "plate:8",
    "assign_drv": "passport:17 route_id:5",
    "assign_bus": "plate:8 route_id:5",
    "stops": "town:50 province:22 address:100 route_id:5 stoptime:4",
    "services": "town:50 province:22 bus:8 passport:17",
    "users": "user_id:10 id_card:17 first_name:80 surname1:80 surname2:80 town:50 province:22"
    " address:150 email:100 phone:9 user_type:1",
    "loans": "signature:5 user_id:10 town:50 province:22 loan_type:1 loan_minute:5",
    "posts": "signature:5 user_id:10 post_text:2000 likes:7 dislikes:7",
}
CHECKS = {
    "copies": "copy_condition IN ('N', 'G', 'W', 'V', 'D')",
    "drivers": "phone > 99999999 AND cont_start < cont_end",
    "bibuses": "timezone('UTC', last_itv) < next_itv",
    "users": "phone > 99999999",
    "loans": "timezone('UTC', returned_at) > stopdate",
    "posts": "timezone('UTC', post_date) > stopdate",
}
# (child table, foreign key columns, parent table)
FOREIGN_KEYS = [
    ("more_authors", "title main_author", "books"),
    ("editions", "title author", "books"),
    ("copies", "isbn", "editions"),
    ("assign_drv", "passport", "drivers"),
    ("assign_drv", "route_id", "routes"),
    ("assign_bus", "plate", "bibuses"),
    ("assign_bus", "route_id", "routes"),
    ("stops", "town province", "municipalities"),
    ("stops", "route_id", "routes"),
    ("services", "town province", "stops"),
    ("services", "bus taskdate", "assign_bus"),
    ("services", "passport taskdate", "assign_drv"),
    ("users", "town province", "municipalities"),
    ("loans", "user_id", "users"),
    ("loans", "signature", "copies"),
    ("loans", "town province stopdate", "services"),
    ("posts", "signature user_id stopdate", "loans"),
]


def get_width_checks(table: str) -> list[tuple[str, str, str]]:
    """Return ``(column, maximum width, SQL length expression)`` for each width-limited column."""
    length_template = (
        "length(if(typeof({0}) = 'INTEGER', ltrim({0}::TEXT, '-'), {0}::TEXT))"
    )
    column_widths = (entry.split(":") for entry in WIDTHS[table].split())
    return [
        (name, width, length_template.format(name)) for name, width in column_widths
    ]


def has_parent_sql(columns: str, parent: str, prefix: str) -> str:
    """Build an EXISTS predicate that checks child row ``c`` has a match in ``<prefix>_<parent>``."""
    join_condition = " AND ".join(
        f"c.{fk} = p.{pk}" for fk, pk in zip(columns.split(), KEYS[parent].split())
    )
    return f"EXISTS (SELECT 1 FROM {prefix}_{parent} p WHERE {join_condition})"


def any_null_sql(columns: str) -> str:
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns.split()) + ")"


def _published(table: str) -> str:
    rules = [f"NOT {any_null_sql(KEYS[table] + ' ' + REQUIRED.get(table, ''))}"]
    rules += [
        f"({length} <= {width}) IS NOT FALSE"
        for _, width, length in get_width_checks(table)
    ]
    rules += [f"({CHECKS.get(table, 'TRUE')}) IS NOT FALSE"]
    rules += [
        f"({any_null_sql(key)} OR count(*) OVER (PARTITION BY {key.replace(' ', ', ')}) = 1)"
        for key in filter(None, [KEYS[table], UNIQUE_VALUES.get(table)])
    ]
    rules += [
        f"({any_null_sql(columns)} OR {has_parent_sql(columns, parent, 'published')})"
        for child, columns, parent in FOREIGN_KEYS
        if child == table
    ]
    validation_query = f"SELECT *, {' AND '.join(rules)} AS sound FROM staged_{table} c"
    return f"published_{table} AS MATERIALIZED (SELECT * FROM ({validation_query}) WHERE sound)"


VALID_TABLES = ", ".join([STAGED_TABLES, *map(_published, KEYS)])

LOAD_LIBRARY = f"WITH {VALID_TABLES} " + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, n_candidates, n_candidates - n_published AS n_quarantined,
           n_published
    FROM (SELECT count(*) AS n_candidates FROM staged_{table}),
         (SELECT count(*) AS n_published FROM published_{table})""" for table in KEYS)
