"""Test that CSV I/O preserves values exactly. The edge-case and corrupted inputs are synthetic."""

import random

import pytest

from cleanmart.cli import main
from cleanmart.operators.rows import literal_rows
from cleanmart.sources.csv import (
    CRLF,
    LF,
    read_export,
    read_raw_csv,
    write_csv,
    write_csv_file,
)
from cleanmart.sources.store import Warehouse
from tests.support import to_multiset, write_csv_sources

EDGE_CASE_VALUES = [
    " x ",
    "a,b",
    '"',
    'say "hi"',
    "\\",
    '\\"',
    "#1",
    "a\nb",
    "a\r\nb",
    "a\rb",
]
EDGE_CASE_VALUES += ["é😀", " ", "\0", "a\0", "\0,\0", "a\r", "\n\n", None]
ROWS = [(value, value, value) for value in EDGE_CASE_VALUES]


def test_round_trip_preserves_all_values(spark, tmp_path):
    df = literal_rows(spark, ROWS, "a string, b string, c string")
    write_csv(df.repartition(3), str(tmp_path), "many")
    write_csv_file(df, str(tmp_path / "one.csv"), max_rows=len(ROWS))
    assert to_multiset(read_raw_csv(spark, str(tmp_path / "many"))) == to_multiset(ROWS)
    assert to_multiset(read_raw_csv(spark, str(tmp_path / "one.csv"))) == to_multiset(
        ROWS
    )


def test_round_trip_preserves_random_special_characters(spark, tmp_path):
    rng = random.Random(0)
    texts = (
        "".join(rng.choices('\0",\r\n\\ a#', k=size % 7)) or None
        for size in range(6000)
    )
    records = list(zip(texts, texts, strict=True))
    df = literal_rows(spark, records, "a string, b string")
    write_csv_file(df, str(tmp_path / "one.csv"), max_rows=len(records))
    assert to_multiset(
        read_export(spark, write_csv(df, str(tmp_path), "many"))
    ) == to_multiset(records)
    assert to_multiset(
        read_export(spark, str(tmp_path / "one.csv"), CRLF)
    ) == to_multiset(records)
    assert to_multiset(read_raw_csv(spark, str(tmp_path / "one.csv"))) == to_multiset(
        records
    )


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    write_csv(spark.range(9, numPartitions=3), str(tmp_path), "ids")
    assert (
        read_raw_csv(spark, write_csv(spark.range(2), str(tmp_path), "ids")).count()
        == 2
    )

    (tmp_path / "ids" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(2), str(tmp_path), "ids")
    assert (tmp_path / "ids" / "notes.txt").exists()


def test_single_file_export_enforces_max_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="over 5 rows"):
        write_csv_file(spark.range(6), str(tmp_path / "one.csv"), max_rows=5)


@pytest.mark.parametrize("end", [CRLF, LF])
def test_columns_bind_by_position_and_empty_fields_are_null(spark, tmp_path, end):
    path = tmp_path / "in.csv"
    path.write_bytes(
        end.join(["\N{BYTE ORDER MARK}b,a", "1,2", '"",', ",", ""]).encode()
    )
    df = read_raw_csv(spark, str(path), ["a", "b"])
    assert to_multiset(df.select("a", "b")) == to_multiset(
        [("1", "2"), (None, None), (None, None)]
    )


@pytest.mark.parametrize(
    "content",
    [
        "a,b\n1,2,3\n",
        "a,b,c,d\r\n",
        "a,b,c\r1,2,3\r",
        'a,b,c\n1,2,"3\n4,5,6\n',
        'a,b,c\n"1"x,2,3',
    ],
)
def test_malformed_header_or_quoting_raises_even_on_count(spark, tmp_path, content):
    (tmp_path / "in.csv").write_bytes(content.encode())
    with pytest.raises(Exception, match="MALFORMED"):
        read_raw_csv(spark, str(tmp_path / "in.csv"), ["a", "b", "c"]).count()


def test_load_command_accepts_lf_and_crlf_and_rejects_unclosed_quote(spark, tmp_path):
    warehouse = Warehouse(spark)
    source_dir = write_csv_sources(tmp_path, projects=[("K1", "a\r\nb", "1")])
    (tmp_path / "employees.csv").write_bytes(b'id,name,role\nW1,"c\r\nd",5" tall\n')
    assert main(["load", source_dir, warehouse.location], spark) == 0
    (tmp_path / "employees.csv").write_bytes(
        b'id,name,role\nW1,a,"b\n' + b"W2,c,d\n" * 20
    )
    assert main(["load", source_dir, warehouse.location], spark) == 1
    assert to_multiset(warehouse.read("raw", "projects")) == to_multiset(
        [("K1", "a\r\nb", "1")]
    )
    assert to_multiset(warehouse.read("raw", "employees")) == to_multiset(
        [("W1", "c\r\nd", '5" tall')]
    )
