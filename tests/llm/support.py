"""Helpers for generating synthetic text and small corpora as DataFrames or data directories."""

from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka ri mo ten sul va do ne pi lor at es um bra".split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def words(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(
    seed: object, num_words: int = 100, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(seed, num_words, syllables))


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng, tokens = Random(str(seed)), text.split(" ")
    for position in rng.sample(range(len(tokens)), num_replacements):
        tokens[position] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build a corpus table from tuples, filling missing trailing columns with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name: str, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_documents_df(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "documents", enumerate(texts))


def column(df, name: str, sort_key: str = "doc_id") -> list:
    """Collect one column as a list, ordered by ``sort_key``."""
    return df.toArrow().sort_by(sort_key)[name].to_pylist()


def write_corpus(data_dir: Path, **tables) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
