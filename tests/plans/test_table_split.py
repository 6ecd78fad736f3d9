import random
from collections import defaultdict

from accessio.jobs.profiling import propose_table_split
from accessio.model.specimens import GATHERING, SITE, TAXON
from accessio.plans.table_split import propose_split


def columns_by_table(proposal):
    tables = defaultdict(list)
    for row in proposal:
        tables[row.table_name].append(row.column_name)
    return tables


def test_infers_known_schema_from_dirty_data(spark):
    rng, rows = random.Random(6), []
    for loan_id in range(2000):
        book_id = rng.randrange(200)
        title = None if loan_id % 100 == 0 else f"title {book_id}"
        rows.append(
            (loan_id, book_id, title, f"{book_id % 20}", f"{book_id % 4}", None)
        )
    schema = "loan_id int, book_id int, title string, shelf string, room string, remark string"

    proposal = propose_split(spark.createDataFrame(rows + rows[1:50], schema)).collect()
    assert columns_by_table(proposal) == {
        "book": ["book_id", "title", "shelf", "room"],
        "loan": ["loan_id", "book_id", "remark"],
    }
    book_columns = {
        row.column_name: row for row in proposal if row.table_name == "book"
    }
    assert (book_columns["title"].minority_rows, book_columns["shelf"].strength) == (
        20,
        1.0,
    )
    assert book_columns["room"].also_follows_from == "shelf"


def test_proposes_one_table_for_repeating_four_column_group(spark):
    rng = random.Random(7)
    sessions = [[rng.randrange(12) for _ in range(4)] for _ in range(300)]
    rows = [(n, *rng.choice(sessions), rng.randrange(400)) for n in range(3000)]
    denormalized_df = spark.createDataFrame(
        rows, "ticket_id int, hall int, day int, slot int, host int, seat int"
    )
    assert columns_by_table(propose_split(denormalized_df).collect()) == {
        "hall_day_slot_host": ["hall_day_slot_host_id", "hall", "day", "slot", "host"],
        "ticket": ["ticket_id", "seat", "hall_day_slot_host_id"],
    }


def test_infers_five_collection_tables_from_staging(spark, larger_dir):
    tables = columns_by_table(propose_table_split(spark, larger_dir).collect())
    assert len(tables) == 5
    assert (tables["taxon"], tables["site"]) == (TAXON.columns, SITE.columns)
    assert GATHERING.match_key in [columns[1:] for columns in tables.values()]


def test_empty_table_is_not_split(spark, empty_dir):
    assert list(columns_by_table(propose_table_split(spark, empty_dir).collect())) == [
        "record"
    ]
