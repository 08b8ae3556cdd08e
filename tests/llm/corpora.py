"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "same text in two rows",
    "same text in two rows",
    "Ünïcödé İΣ ΟΔΟΣ é 😀 漢字    wide  　 \x85\n spaces\x00\x1c end ",
    "it's <|endoftext|> and<|startoftext|>, <|ENDOFTEXT|> 1,234.50!, x ,y... we'll\n\n\n  go\n",
    "line a\nline a\n \n \nline a\r\n#*$%&|<> line b",
    "x" * 5000,
    "again and " * 3000,
]

# Column names that the operators also use internally, for testing name collisions.
COLLIDING_COLUMNS = "id row salt count score kept digest spans document text_hash partition place block shard label_".split()

_SYLLABLES = "ba co di fe gu ha jo ki lu me ni po ra su ti vo wé yö".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"extra {name}") for name in COLLIDING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, with up to two partitions and colliding columns."""
    full_rows = [
        (doc_id, text, "en", *(rest or ["web"]), text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in full_rows], schema
    )
    return with_colliding_columns(spark.createDataFrame(table).coalesce(2))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus rows with null or duplicate IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a text without an id"),
        (None, None),
        (3, "one"),
        (-1, generate_text(0, 200)),
    ]


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
