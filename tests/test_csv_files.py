"""All awkward and broken file contents here are made up for the tests."""

import csv
import gzip
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from foldcast import Calendar
from foldcast.operators.bounded import create_small_df
from foldcast.sources.csv_files import (
    ONE_LINE_ROWS,
    Dialect,
    append_csv,
    csv_location,
    read_csv,
    read_dated_csv,
    write_csv,
)
from tests.support import collect_sorted_rows

EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    "NA",
    "null",
    '"',
    '""',
    '"a',
    'a"',
    "a,b",
    "\\",
    '\\"',
    "#",
    "\t",
    "😀",
]
LINE_BREAK_STRINGS = [
    "a\nb",
    "a\rb",
    "a\r\nb",
    "\n",
    "\r",
    "a\r",
    "\n\n",
    "first,second",
]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab ,\"\\\r\n\t#'é\x00\ufeff\uffff", max_size=6),
        max_size=60,
    )
)
@example([None, *EDGE_CASE_STRINGS, *LINE_BREAK_STRINGS, "long " * 50_000])
def test_arbitrary_strings_round_trip(spark, tmp_path_factory, texts):
    location = str(tmp_path_factory.mktemp("csv"))
    df = create_small_df(
        spark, [(text, text) for text in texts], "first string, second string"
    )
    write_csv(df, location)
    assert collect_sorted_rows(
        read_csv(spark, location, df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("dialect", "signs"),
    [
        (Dialect(), 'a", \n\r\x00\uffff'),
        (Dialect(";", "ISO-8859-1"), 'é";, \n\xff'),
        (Dialect("\t", "UTF-16"), '😀"\t \n\ufeff\uffff'),
        (ONE_LINE_ROWS, 'a", \x00\uffff'),
    ],
    ids=["default", "latin", "wide", "split"],
)
def test_short_strings_round_trip_in_each_dialect(spark, tmp_path, dialect, signs):
    texts = [
        None,
        *("".join(chars) for n in range(5) for chars in product(signs, repeat=n)),
    ]
    df = create_small_df(
        spark, [(text, text) for text in texts], "first string, second string"
    )
    write_csv(df, str(tmp_path), dialect)
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), df.schema, dialect=dialect)
    ) == collect_sorted_rows(df)


def test_rejects_unencodable_characters_and_unsplittable_encodings(spark, tmp_path):
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING"):
        write_csv(
            spark.sql("SELECT '€' AS sign"),
            str(tmp_path),
            Dialect(encoding="ISO-8859-1"),
        )
    with pytest.raises(ValueError, match="cannot be split"):
        Dialect(encoding="UTF-16", one_line_rows=True)


def test_large_file_of_one_line_rows_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("\n".join(["id", *map(str, range(1_500_000))]))
    ids_df = read_csv(spark, str(tmp_path), "id bigint", dialect=ONE_LINE_ROWS)
    assert ids_df.rdd.getNumPartitions() > 1
    assert ids_df.selectExpr("count(*)", "sum(id)").first() == (
        1_500_000,
        sum(range(1_500_000)),
    )


def test_single_column_write_never_silently_drops_rows(spark, tmp_path):
    for values, schema in [([1, None, None], "n int"), (["a", "", " "], "text string")]:
        df = create_small_df(spark, zip(values), schema)
        write_csv(df.coalesce(1), str(tmp_path))
        assert collect_sorted_rows(
            read_csv(spark, str(tmp_path), schema)
        ) == collect_sorted_rows(df)
    with pytest.raises(Exception, match="lone null"):
        write_csv(create_small_df(spark, [(None,)], "text string"), str(tmp_path))


def test_write_preserves_types_and_overwrites_existing_dataset(spark, tmp_path):
    # This time falls in a daylight saving gap, so it does not exist in the session time zone.
    dst_gap_timestamp = datetime(2017, 3, 12, 2, 30, 0, 1)
    values = (-(2**63), Decimal("-0.05"), 0.1 + 0.2, True, date.min, dst_gap_timestamp)
    schema = "a bigint, b decimal(18,2), c double, d boolean, e date, f timestamp_ntz"
    df = create_small_df(spark, [values, [None] * len(values)], schema)
    location = csv_location(f"{tmp_path}/", "exports", "list.csv")
    assert location == f"{tmp_path}/exports/list.csv"
    write_csv(spark.range(9), location)
    write_csv(df, location)
    assert collect_sorted_rows(
        read_csv(spark, location, schema)
    ) == collect_sorted_rows(df)


def test_output_is_readable_by_stdlib_csv(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, *LINE_BREAK_STRINGS]
    df = create_small_df(spark, enumerate(texts), "id int, text string")
    write_csv(df.coalesce(1), str(tmp_path))
    (part_file,) = tmp_path.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert [row["text"] for row in csv.DictReader(csv_file)] == texts


def test_read_tolerates_short_rows_and_mixed_formats(spark, tmp_path):
    path = tmp_path / "tickets.csv"
    lines = [
        "\ufeffid,text,at",
        "1,  ,2018-01-02T03:04:05",
        "2.0, y",
        "3,z,1/2/2018 03:04:05",
        "4",
    ]
    path.write_bytes("\r\n".join(lines).encode())
    result_df = read_csv(
        spark, str(path), "id int, text string, at timestamp_ntz", blanks_as_null=True
    )
    timestamp = datetime(2018, 1, 2, 3, 4, 5)
    assert collect_sorted_rows(result_df) == [
        (1, None, timestamp),
        (2, " y", None),
        (3, "z", timestamp),
        (4, None, None),
    ]


def test_invalid_value_or_missing_column_raises(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("id,n\n1,3.5\n")
    with pytest.raises(Exception, match="n is not a valid int: 3.5"):
        read_csv(spark, str(path), "n int").collect()
    with pytest.raises(ValueError, match="total"):
        read_csv(spark, str(path), "total int")
    assert read_csv(spark, str(path)).dtypes == [("id", "int"), ("n", "double")]


def test_row_with_too_many_fields_raises(spark, tmp_path):
    path = tmp_path / "tickets.csv"
    path.write_text("id,text\n1,late, and cold\n")
    with pytest.raises(Exception, match=r"(?s)tickets.csv.*TextParsingException"):
        read_csv(spark, str(path), "id int, text string").collect()
    with pytest.raises(Exception, match="tickets.csv"):
        read_csv(
            spark, str(path), "id int, text string", dialect=ONE_LINE_ROWS
        ).collect()


def test_header_mismatch_between_files_raises(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_append_preserves_single_column_null_row(spark, tmp_path):
    df = create_small_df(spark, [(1,), (None,)], "n int")
    append_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), "n int")
    ) == collect_sorted_rows(df)


def test_append_aligns_columns_by_name_and_preserves_existing_files(spark, tmp_path):
    location = str(tmp_path / "ledger.csv")
    append_csv(create_small_df(spark, [(1, "")], "id int, kind string"), location)
    original_contents = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    append_csv(
        create_small_df(spark, [(2.5, "x", 2)], "amount double, kind string, id int"),
        location,
    )
    append_csv(create_small_df(spark, [(None, 1)], "kind string, id int"), location)
    result_df = read_csv(spark, location, "id int, kind string, amount double")
    assert collect_sorted_rows(result_df) == [
        (1, "", None),
        (1, None, None),
        (2, "x", 2.5),
    ]
    assert original_contents == {path: path.read_bytes() for path in original_contents}


def test_append_rejects_unreadable_dataset(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "data"))
    original_paths = sorted(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="header"):
        append_csv(spark.range(3), str(tmp_path / "data"))
    assert sorted(tmp_path.rglob("*")) == original_paths


def test_read_dated_csv_handles_mixed_layouts_and_column_orders(spark, tmp_path):
    base_dir = tmp_path / "1999-01-01"
    (base_dir / "2018-01-21").mkdir(parents=True)
    (base_dir / "2018-01-14.csv").write_text("id,kept,other\n1.0,True,x\n")
    (base_dir / "2018-01-21" / "part.csv").write_text("kept,id\nFalse,2\n")
    (base_dir / "2018-01-28.csv.gz").write_bytes(gzip.compress(b"id,kept\n3,\n"))
    (base_dir / "notes.txt").write_text("not a dataset")
    schema = "id int, kept boolean"
    assert collect_sorted_rows(read_dated_csv(spark, str(base_dir), schema, "day")) == [
        (date(2018, 1, 14), 1, True),
        (date(2018, 1, 21), 2, False),
        (date(2018, 1, 28), 3, None),
    ]
    assert (
        read_dated_csv(
            spark, str(base_dir), schema, "day", Calendar(["2018-01-21"])
        ).count()
        == 1
    )
    with pytest.raises(FileNotFoundError, match="2018-01-07"):
        read_dated_csv(
            spark, str(base_dir), schema, "day", Calendar.ending("2018-01-28", 4)
        )
