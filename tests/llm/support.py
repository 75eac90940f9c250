"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cleanmart.plain_sql import get_plain_sql

SYLLABLES = "an ble ca der en fo gé hin is lo mü ne or pra sto the un ver".split()

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "block bucket content copies count derived digest given ids keeper kept key label locator"
    " margin n_shingles n_words repeats row score secrets start tile word _salt _metadata"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words. Different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int, str | None]]:
    """Return documents with null, empty, blank, long, repetitive, non-ASCII and overlapping text."""
    shared_text = generate_text(1, 70)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "two words",
        "Two\n\twords ",
        "É é ß İ K \x00 \x1c \x85 a b   😀 漢字 " * 12,
        "é é ß İ K \x00 \x1c \x85 a b   😀 漢字 " * 12,
        shared_text,
        shared_text,
        shared_text.upper(),
        shared_text.replace(" ", "\n  "),
        f"{generate_text(2, 40)} {shared_text} {generate_text(3, 40)}",
        f"{generate_text(4, 30)}\n{generate_text(4, 30)}\n \n \n#*$%&|<>\r\n{generate_text(4, 30)}\r",
        "again " * 700,
        "again " * 300,
        "a" * 3000,
        "a" * 49,
        "a" * 50,
        f"{generate_text(5, 200_000)} {shared_text}",
        None,
    ]
    ids = [-(2**63), -5, *range(len(texts) - 3), 2**63 - 1]
    return list(zip(ids, texts, strict=True))


def make_overlapping_documents(
    seed: int, count: int, alphabet: Sequence[str], separator: str
) -> list[tuple[int, str]]:
    """Generate documents from overlapping excerpts of one another, with IDs in random order."""
    rng = random.Random(seed)
    token_lists = [rng.choices(alphabet, k=200)]
    for _ in range(count - 1):
        tokens = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randrange(len(source := rng.choice(token_lists)) + 1)
            tokens += source[start : start + rng.randint(1, 90)]
            tokens += rng.choices(alphabet, k=rng.choice([0, 0, 1, 30]))
        token_lists.append(tokens)
    return list(
        zip(
            rng.sample(range(10 * count), count),
            map(separator.join, token_lists),
            strict=True,
        )
    )


def _to_arrow_table(rows: Sequence[tuple]) -> pa.Table:
    ids, texts = ([row[column] for row in rows] for column in (0, 1))
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns to test name collisions."""
    extra_columns = {name: lit(name) for name in CLASHING_COLUMNS}
    return (
        spark.createDataFrame(_to_arrow_table(rows))
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


def write_documents(path: Path, rows: Sequence[tuple]) -> None:
    """Write ``(doc_id, text)`` rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows), path)


def read_sample_column(
    input_dir: str, table: str, key_column: str, value_column: str
) -> dict:
    """Read a sample table into a dict from ``key_column`` to ``value_column``, without Spark."""
    rows = pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()
    return {row[key_column]: row[value_column] for row in rows}


def read_sample_texts(input_dir: str) -> dict[int, str]:
    return read_sample_column(input_dir, "documents", "doc_id", "text")


def stated(input_dir: str, job_name: str) -> list[tuple]:
    """Run a job's reference SQL in DuckDB and return the expected rows."""
    connection = duckdb.connect(config={"threads": 2})
    connection.register("documents", pq.read_table(f"{input_dir}/documents.parquet"))
    return connection.execute(get_plain_sql(job_name)).fetchall()
