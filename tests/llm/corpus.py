"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, FloatType

from hazecast.schemas import INT, LONG, STRING, build_schema
from hazecast.session import create_small_df
from tests.support import create_arrow_table

TABLES = {
    "documents": build_schema(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "labels": build_schema(doc_id=LONG, quality=INT, toxic=INT),
    "embeddings": build_schema(vec_id=LONG, embedding=ArrayType(FloatType())),
}
_SYLLABLES = "ba ke li mo nu ra se ti vo zu qué ßa".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a a a a",
    "x y z x y z x",
    "line\nline\n\n \nline\r\nline\n \n",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}spaces \x1c\x85 stay\x00within words",
    "\U0001f600 \U0001d4b3\U0001d4b4 é 中文 İstanbul <|endoftext|> #*$%&|<>",
    prose(49, 1),
    prose(50, 2),
    prose(300, 3),
    prose(300, 3),
    prose(300, 3) + " and a tail",
    "ab" * 6_000,
    "again and " * 3_000,
    prose(20_000, 4),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


# Names that operators use for temporary columns, plus one that requires quoting.
PASSTHROUGH_COLUMNS = (
    *("key", "value", "row", "plan", "bucket", "block", "count", "dotted.name"),
    *(
        "_record",
        "_RECORD_",
        "_plan",
        "_last",
        "_place",
        "_part",
        "_first",
        "_origin",
        "_salt",
    ),
)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with temporary columns and with ``output_columns``."""
    return df.withColumns(
        {name: lit("mine") for name in (*PASSTHROUGH_COLUMNS, *output_columns)}
    )


def assert_passthrough_columns_preserved(result_df: DataFrame) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns), result_df.columns
    rows = result_df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in PASSTHROUGH_COLUMNS
    )


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def read_texts(data_dir: str) -> dict[int, str]:
    """Return document texts keyed by ``doc_id``, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def write_corpus(output_dir: Path, texts: Sequence[str | None]) -> str:
    """Write the three corpus tables for ``texts``, including null sources, labels and embeddings."""
    sources = ("web", "Zines", None, "\U0001f600", "～")
    labels = (0, 1, None)
    vectors = (
        [1, 0],
        [1, 0],
        None,
        [0, 0],
        [1, None],
        [float("inf"), 1],
        [-1, 2],
        [3, 0.5],
    )
    records = [
        {
            "doc_id": index,
            "text": text,
            "source": sources[index % len(sources)],
            "n_chars": None if text is None else len(text),
            "toxic": labels[index % len(labels)],
            "vec_id": 10 * index,
            "embedding": vectors[index % len(vectors)],
        }
        for index, text in enumerate(texts)
    ]
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
