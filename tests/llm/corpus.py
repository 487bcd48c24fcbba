"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df_from_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row rest group kept text_hash words size start key score length offset count block set item label".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "  two  Words ",
    "a\x0bb\x0cc\rd\x1ce\x85f\xa0g h\x00i",
    "İstanbul ΟΔΟΣ Straße é ́a ǅ",
    "😀🙂 𝔘𝔫𝔦 漢字かな ▁low▁ \U000e0001",
    "<|endoftext|> <s> </s> it's 12,345.60",
]


def generate_words(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> list[str]:
    """Generate random words of two or three syllables."""
    rng, parts = Random(seed), syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(2, 3))) for _ in range(num_words)]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns.

    Documents are numbered from 0 unless given as (id, text) tuples.
    """
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], lit("extra"))
    return (
        make_df_from_tuples(spark, rows, "doc_id long, text string")
        .repartition(3)
        .withColumns(extra_columns)
    )


def stored_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_query(sql: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB over the given tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def ids(df: DataFrame) -> list[int | None]:
    """Return the document IDs in ascending order, nulls first."""
    return [row.doc_id for row in df.select("doc_id").orderBy("doc_id").collect()]
