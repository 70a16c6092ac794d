import json

import pyarrow.parquet as pq
import pytest

from shelfroute.model import TABLES, get_child_tables
from shelfroute.plans.changes.read_counts import book_read_counts
from shelfroute.plans.loading.library import create_empty_tables
from shelfroute.plans.loading.sql import VALID_TABLES
from shelfroute.plans.loading.staging import load_services
from shelfroute.plans.maintenance.edits import (
    Delete,
    Insert,
    Update,
    edit_tables,
    load_and_edit_tables,
)
from shelfroute.plans.maintenance.key_edits import apply_key_edits
from shelfroute.plans.reports.collection import unlent_multilingual_books
from shelfroute.sources.database import Database
from tests.support import (
    assert_same_rows,
    timestamp_at,
    book,
    copy,
    day,
    edition,
    loan,
    post,
    query,
    records,
    rows,
    user,
    make_visit,
)


@pytest.fixture(scope="module")
def loaded_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("loaded")
    for name in TABLES:
        statement = (
            f"WITH {VALID_TABLES} SELECT * EXCLUDE (sound) FROM published_{name}"
        )
        valid_rows = query(sample_dir, statement)
        pq.write_table(valid_rows, data_dir / f"{name}.parquet")
    return data_dir


class RowByRowReference:
    """Reference implementation of cascading deletes that traverses foreign keys row by row."""

    def __init__(self, data_dir):
        self.tables = {
            name: records(pq.read_table(data_dir / f"{name}.parquet"))
            for name in TABLES
        }
        self.children = {}
        for table in TABLES.values():
            for foreign_key in table.foreign_keys:
                for row in self.tables[table.name]:
                    parent_key = tuple(row[name] for name in foreign_key.columns)
                    child_keys = self.children.setdefault(
                        (table, foreign_key, parent_key), []
                    )
                    child_keys.append(get_row_key(table, row))

    def casualties(self, table, key):
        """Return the (table name, key) pairs a cascading delete removes, or None if blocked."""
        to_delete = {(table.name, key)}
        for child, foreign_key in get_child_tables(table):
            for child_key in self.children.get((child, foreign_key, key), []):
                cascaded = (
                    self.casualties(child, child_key) if foreign_key.cascades else None
                )
                if cascaded is None:
                    return None
                to_delete |= cascaded
        return to_delete


def get_row_key(table, row):
    return tuple(row[name] for name in table.key)


def get_outcomes_by_key(report_df):
    outcome_rows = rows(report_df, "old_key", "outcome")
    return {tuple(json.loads(key).values()): outcome for key, outcome in outcome_rows}


@pytest.mark.parametrize("name", TABLES)
def test_delete_respects_foreign_keys(spark, loaded_dir, output_dir, name):
    target = TABLES[name]
    reference = RowByRowReference(loaded_dir)
    column = target.key[0]
    selected_keys = [
        get_row_key(target, row)
        for row in reference.tables[name]
        if ord(row[column][-1]) % 2
    ]
    deletes_by_key = {key: reference.casualties(target, key) for key in selected_keys}
    deleted_keys = set().union(*filter(None, deletes_by_key.values()))

    edit = Delete(name, where=f"ascii(right({column}, 1)) % 2 = 1")
    assert get_outcomes_by_key(
        edit_tables(spark, loaded_dir, output_dir, edits=[edit])
    ) == {
        tuple(map(str, key)): "deleted" if deletes else "blocked"
        for key, deletes in deletes_by_key.items()
    }
    output_db = Database(spark, output_dir)
    assert all(table in output_db for table, _ in deleted_keys)
    for table in (table for table in TABLES.values() if table.name in output_db):
        original_rows = reference.tables[table.name]
        remaining_rows = [
            row
            for row in original_rows
            if (table.name, get_row_key(table, row)) not in deleted_keys
        ]
        assert_same_rows(
            rows(output_db[table.name]), [tuple(row.values()) for row in remaining_rows]
        )


def test_rekey_requires_unreferenced_row_and_valid_new_key(spark, library, output_dir):
    key_mapping = {
        "A": "Z",
        "B": "Y",
        "C": "B",
        "D": "X",
        "E": "X",
        "F": "too long",
        "G": "G",
        "H": None,
    }
    data_dir = library(
        editions=[edition()], copies=map(copy, [*key_mapping, "I"]), loans=[loan("B")]
    )
    when_clauses = " ".join(
        f"WHEN '{old}' THEN '{new}'" for old, new in key_mapping.items() if new
    )
    edit = Update(
        "copies",
        "signature <> 'I'",
        {"signature": f"CASE signature {when_clauses} END"},
    )
    assert get_outcomes_by_key(
        edit_tables(spark, data_dir, output_dir, edits=[edit])
    ) == {
        ("A",): "rekeyed",
        ("B",): "blocked",
        ("C",): "duplicate_key",
        ("G",): "updated",
        **{(old,): "breaks_rule" for old in "DEFH"},
    }
    assert rows(Database(spark, output_dir)["copies"], "signature") == [
        (s,) for s in "BCDEFGHIZ"
    ]


def test_rekeyed_row_requires_existing_parent(spark, library):
    data_dir = library(
        loans=[loan("C1"), loan("C1", stopdate=day(-1)), loan("C2")],
        posts=[post("C1"), post("C2")],
    )
    edit = Update("posts", "true", {"stopdate": "date_sub(stopdate, 1)"})
    assert rows(edit_tables(spark, data_dir, edits=[edit]), "outcome", "detail") == [
        ("breaks_rule", "no_parent:loans"),
        ("rekeyed", ""),
    ]
    with pytest.raises(ValueError, match="posts has no column stars"):
        edit_tables(spark, data_dir, edits=[Update("posts", "true", {"stars": "5"})])


def test_update_uses_original_values_and_skips_rows_with_null_predicate(
    spark, library, output_dir
):
    data_dir = library(
        books=[book("1", topic="sea", country="Peru"), book("2", country="Chad")]
    )
    swap = Update("books", "topic <> 'land'", {"topic": "country", "country": "topic"})
    edit_tables(spark, data_dir, output_dir, edits=[swap])
    books_df = Database(spark, output_dir)["books"]
    assert rows(books_df, "title", "topic", "country") == [
        ("1", "Peru", "sea"),
        ("2", None, "Chad"),
    ]


def test_update_enforces_unique_constraint(spark, library):
    data_dir = library(books=[book()], editions=map(edition, ["I1", "I2", "I3"]))
    edit = Update(
        "editions",
        "isbn < 'I3'",
        {"national_lib_id": "if(isbn = 'I1', 'N-I3', 'free')"},
    )
    assert get_outcomes_by_key(edit_tables(spark, data_dir, edits=[edit])) == {
        ("I1",): "duplicate_key",
        ("I2",): "updated",
    }


def test_edits_update_read_counts_validate_posts_and_deregister_copies(
    spark, library, output_dir
):
    data_dir = library(
        raw_busstops=[make_visit()],
        books=[book()],
        editions=[edition()],
        copies=[copy("C1"), copy("C2", copy_condition="D")],
        users=[user(), user("LIB", user_type="L")],
    )
    load_services(spark, data_dir, output_dir)
    book_read_counts(spark, data_dir, output_dir)
    loans_sql = f"""
        SELECT explode(array('C1', 'C9')) AS signature, user_id, DATE '{day()}' AS stopdate,
               town, province, 'L' AS loan_type FROM {{users}}"""
    posts_sql = """
        SELECT signature, user_id, stopdate, stopdate + 9 AS post_date, 'Good.' AS post_text
        FROM {loans}"""
    edits = [
        Insert("loans", loans_sql),
        Insert("posts", posts_sql),
        Insert(
            "books", "VALUES ('Dust', 'Bo'), ('Tides', 'Ann') AS new(title, author)"
        ),
        Update("copies", "true", {"copy_condition": "'D'"}),
    ]
    report_df = edit_tables(
        spark, [output_dir, data_dir], output_dir, edits=edits, today=day(5)
    )
    rejected_df = report_df.filter("outcome NOT IN ('inserted', 'updated')")
    assert rows(rejected_df, "table_name", "outcome", "detail") == [
        ("books", "duplicate_key", ""),
        *[("loans", "breaks_rule", "no_parent:copies")] * 2,
        ("posts", "institutional", ""),
    ]
    db = Database(spark, output_dir)
    assert rows(db["books"], "title", "read_count") == [("Dust", 0), ("Tides", 2)]
    assert rows(db["posts"], "user_id", "likes") == [("U1", 0)]
    assert rows(db["copies"], "signature", "deregistered") == [
        ("C1", timestamp_at(5, 0)),
        ("C2", None),
    ]


def test_user_and_loan_foreign_keys_are_checked_against_bus_stop_feed(
    spark, library, output_dir
):
    data_dir = library(
        raw_busstops=[make_visit(), make_visit(town="Brea")],
        users=[user(), user("U2")],
        copies=[copy()],
        loans=[loan(), loan(user_id="U2", stopdate=day(-1))],
    )
    edits = [
        Update("users", "true", {"town": "if(user_id = 'U1', 'Brea', 'Nowhere')"}),
        Update("loans", "true", {"loan_minute": "5"}),
    ]
    report_df = edit_tables(spark, data_dir, output_dir, edits=edits)
    assert rows(report_df, "step_number", "outcome", "detail") == [
        (1, "breaks_rule", "no_parent:municipalities"),
        (1, "updated", ""),
        (2, "breaks_rule", "no_parent:services"),
        (2, "updated", ""),
    ]
    db = Database(spark, [output_dir, data_dir])
    assert rows(db["users"], "user_id", "town") == [("U1", "Brea"), ("U2", "Alba")]
    assert rows(db["loans"], "user_id", "loan_minute") == [("U1", 5), ("U2", 0)]


def test_insert_rejects_invalid_rows_without_blocking_valid_rows(
    spark, library, output_dir
):
    books_sql = """
        VALUES ('Dust', 'Bo', 'n/a'), ('Dust', 'Bo', '1999'), ('Rain', 'Cy', NULL)
        AS new(title, author, pub_date)"""
    posts_sql = """
        SELECT signature, user_id, stopdate, stopdate + 9 AS post_date,
               explode(array('', ' ')) AS post_text FROM {loans}"""
    edits = [Insert("books", books_sql), Insert("posts", posts_sql)]
    report_df = edit_tables(
        spark, library(users=[user()], loans=[loan()]), output_dir, edits=edits
    )
    assert rows(report_df.filter("outcome <> 'inserted'"), "outcome", "detail") == [
        ("breaks_rule", "invalid:pub_date"),
        ("breaks_rule", "missing:post_text"),
    ]
    db = Database(spark, output_dir)
    assert rows(db["books"], "title", "pub_date") == [("Dust", 1999), ("Rain", None)]
    assert rows(db["posts"], "post_text") == [(" ",)]


def test_key_edits_are_applied_to_child_tables_first(spark, library, output_dir):
    town_key = ["Alba", "Norte"]
    cases = [
        ("books", "delete", ["Tides", "Ann"], None, "deleted"),
        ("editions", "delete", ["I1"], ["ignored"], "deleted"),
        ("copies", "delete", ["C1"], None, "deleted"),
        ("copies", "delete", ["C1"], None, "superseded"),
        ("copies", "rekey", ["C1"], ["C7"], "not_found"),
        ("copies", "rekey", ["C2"], ["C1"], "rekeyed"),
        ("copies", "rekey", ["C3"], ["C4"], "duplicate_key"),
        ("copies", "rekey", ["C4"], ["too long"], "breaks_rule"),
        ("editions", "delete", ["I2"], None, "blocked"),
        ("editions", "rekey", ["I2"], ["I3"], "blocked"),
        ("services", "delete", [*town_key, "2025-03-03"], None, "deleted"),
        ("services", "delete", [*town_key, "2025-3-4"], None, "malformed"),
        ("services", "delete", [*town_key, "2025-02-29"], None, "malformed"),
        ("copies", "delete", [" C2"], None, "not_found"),
        ("copies", "delete", ["C2", "C3"], None, "malformed"),
        ("copies", "delete", [""], None, "malformed"),
        ("copies", "delete", None, None, "malformed"),
        ("copies", "rekey", ["C2"], ["C2"], "malformed"),
        ("copies", "rekey", ["C2"], [None], "malformed"),
        ("Copies", "delete", ["C2"], None, "malformed"),
        ("copies", None, ["C2"], None, "malformed"),
    ]
    catalog_entries = [
        ("Tides", "I1", "C1"),
        *(("Dust", "I2", f"C{n}") for n in (2, 3, 4)),
    ]
    data_dir = library(
        raw_busstops=[make_visit(), make_visit(day(1))],
        raw_catalog=[
            dict(
                title=title,
                main_author="Ann",
                isbn=isbn,
                national_lib_id=isbn,
                signature=signature,
            )
            for title, isbn, signature in catalog_entries
        ],
        key_edits=[
            dict(
                edit_id=n, table_name=table, kind=kind, row_key=old_key, new_key=new_key
            )
            for n, (table, kind, old_key, new_key, _) in [*enumerate(cases)] * 2
        ],
    )
    report_df = apply_key_edits(spark, data_dir, output_dir)
    assert rows(report_df, "edit_id", "outcome") == [
        (n, edit[-1]) for n, edit in enumerate(cases)
    ]
    db = Database(spark, output_dir)
    assert rows(db["copies"], "signature", "isbn") == [
        ("C1", "I2"),
        ("C3", "I2"),
        ("C4", "I2"),
    ]
    assert rows(db["books"], "title") == [("Dust",)]
    assert rows(db["services"], "taskdate") == [(day(1),)]


def test_inserts_populate_empty_tables(spark, output_dir):
    create_empty_tables(spark, output_dir)
    editions_sql = """
        SELECT 'I1' AS isbn, title, author, 'engfreger' AS alt_languages, 'N1' AS national_lib_id
        FROM {books}"""
    edits = [
        Insert("books", "SELECT 'Tides' AS title, 'Ann' AS author"),
        Insert("editions", editions_sql),
    ]
    edit_tables(spark, output_dir, output_dir, edits=edits)
    assert rows(Database(spark, output_dir)["editions"], "main_language") == [
        ("Spanish",)
    ]
    assert rows(unlent_multilingual_books(spark, output_dir)) == [("Tides", "Ann", 4)]


def test_edits_are_applied_sequentially(spark, library, output_dir):
    edits = [
        Delete("routes", "true"),
        Delete("municipalities", "true"),
        Delete("routes", "true"),
    ]
    report_df = load_and_edit_tables(
        spark, library(raw_busstops=[make_visit()]), output_dir, edits=edits
    )
    step_outcomes = rows(report_df, "step_number", "outcome")
    assert step_outcomes == [(1, "blocked"), (2, "deleted"), (3, "deleted")]
    db = Database(spark, output_dir)
    assert {name for name in TABLES if not db[name].isEmpty()} == {"drivers", "bibuses"}
