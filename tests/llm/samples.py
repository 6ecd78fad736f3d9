"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Ünïcödé 漢字 😀😀 e\u0301 no\xa0break line\u2028end \x1c\x85 nul\x00nul İΣ ß",
    "  two  spaces, it's   I'll\n\n\ttabs \n <|endoftext|> x<|startoftext|>y 1234567  ",
    "z" * 3000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "bucket count hashes ids kept kind length n_words new_text node payload row span spans start "
    "text_id width words"
).split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat within or across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_passage(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def make_corpus(*texts: str | None) -> dict[int, str | None]:
    """Assign ``texts`` sequential ids from 0 and append ``EDGE_CASE_TEXTS`` with extreme ids."""
    edge_case_ids = [
        -(2**63),
        -5,
        2**63 - 1,
        *range(2**40, 2**40 + len(EDGE_CASE_TEXTS) - 3),
    ]
    return dict(enumerate(texts)) | dict(zip(edge_case_ids, EDGE_CASE_TEXTS))


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of the leading ``SCHEMA`` columns."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def add_edge_cases(docs: DataFrame) -> DataFrame:
    """Add duplicate rows, rows with a null id or text, and columns with clashing names."""
    id_column, *_ = docs.columns
    text_column = "text" if "text" in docs.columns else "html"
    null_id_df = docs.withColumn(id_column, lit(None))
    null_text_df = docs.withColumn(text_column, lit(None))
    df = docs.union(docs).union(null_id_df).union(null_text_df).repartition(3)
    return df.withColumns(
        {name: create_map(lit(1), lit(2)) for name in CLASHING_COLUMNS}
    )


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create documents from texts by id, with other columns null, and apply ``add_edge_cases``."""
    return add_edge_cases(table(spark, texts.items()))


def read_texts(data_dir: str, name: str = "documents") -> dict[int, str | None]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(
        zip(
            arrow_table.column(0).to_pylist(),
            arrow_table["html" if name == "pages" else "text"].to_pylist(),
        )
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each id to its column value, or tuple of values, and assert that ids are unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
