"""Helpers for building small, fully synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "text_hash",
    "key",
    "salt",
    "node",
    "address",
    "position",
    "slice",
    "document",
    "others",
    "odd.name",
)

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "ÉA İ ß 😀　z\r\n\0", "tick " * 3000]


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate seeded random text. Texts with different seeds share words only by chance."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def generate_syllable_text(seed: int, syllables: str, num_words: int = 40) -> str:
    """Generate text in a synthetic language built from the given syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that operators must pass through unchanged."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the pass-through columns are unchanged and return the given columns as sorted rows."""
    rows = df.collect()
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return sorted((tuple(row[name] for name in columns) for row in rows), key=repr)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))
