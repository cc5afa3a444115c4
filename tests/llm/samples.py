"""Small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.schemas import INT, LONG, STRING, schema
from tickloom.session import create_small_dataframe
from tickloom.sources.dataset import get_table_path

DOCUMENTS = schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)
LABELS = schema(doc_id=LONG, toxic=INT)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key size score kept copies group node shard slot class_id n_words clean_text marks version others rank "
    "length id toxic draw _salt _block _group odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['w', 'é', 'longer-word'])}{rng.randrange(vocabulary)}"
        for _ in range(num_words)
    )


def make_doc(doc_id: int | None, text: str | None, source: str | None = "web") -> dict:
    """Build a row for the documents table."""
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def edge_case_docs() -> list[dict]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate texts, rows and IDs."""
    return [
        make_doc(-5, random_text(1, 60)),
        make_doc(1, None, None),
        make_doc(2, "", ""),
        make_doc(3, " \t\r\n\v\f "),
        make_doc(4, random_text(1, 60), "books"),
        *[make_doc(5, random_text(2, 40), "books")] * 2,
        make_doc(6, random_text(3, 30), None),
        make_doc(6, f"{random_text(4, 5)} {random_text(1, 60)}", "Zeitung"),
        make_doc(None, random_text(2, 40)),
        make_doc(7, "naïve İstanbul 世界　🙂 a\x00b <|endoftext|>  \n x"),
        make_doc(2**40, random_text(5, 120_000), "ünï"),
    ]


def make_docs_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in `CONFLICTING_COLUMNS`."""
    return create_small_dataframe(spark, rows, DOCUMENTS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a dataset table as a list of dictionaries, without Spark."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def run_sql(query: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against a single dataset table."""
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(data_dir, table_name)).create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()
