"""Tests for CSV parsing and loading. All records are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from ordermart.sources.csv import CsvFiles, CsvLayout, scan_lines
from ordermart.sources.exports import detect_column_types
from ordermart.sources.loader import (
    TooManyBadRecords,
    load_csv,
    load_with_inferred_schema,
    read_csv,
)
from ordermart.sources.warehouse import Warehouse
from tests.support import at, sort_rows, collect_sorted_rows, settings, write_files


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("id long, note string, price decimal(18,2)")


def test_columns_are_mapped_by_each_files_header(spark, tmp_path, schema):
    files = {
        "plain.csv": 'id,note,price\n1,"say ""hi"", ok",9.90\n\n2,"",\n3\n4, \\ ,1\n',
        "windows.csv": '\ufeffprice,extra,id,note\r\n5,x,5,"two\r\n\r\nlines\\"\r\n\r\n,,6,é🙂\r\n',
        "odd header.csv": '\n\n"long\nname",id\nx,7',
        "header alone.csv": "id,note,price\n",
        "blank.csv": "\n\n",
    }
    assert collect_sorted_rows(
        read_csv(spark, write_files(tmp_path, files), schema)
    ) == [
        (1, 'say "hi", ok', Decimal("9.90")),
        (2, None, None),
        (3, None, None),
        (4, " \\ ", 1),
        (5, "two\n\nlines\\", 5),
        (6, "é🙂", None),
        (7, None, None),
    ]


def test_defects_are_reported_at_the_first_line_of_each_record(spark, tmp_path, schema):
    lines = [
        "id,note,price",
        "1,a,1",
        '2,"b',
        'c",2,extra',
        "3,a,1,",
        "zz,a,R$ 9.90",
        '5,a,"12,50"',
        " 6,a,1",
        "7.0",
    ]
    lines += ["9223372036854775808", "8,short", '9,"never closed', "10,a,1"]
    folder = write_files(tmp_path, {"a.csv": "\n".join(lines), "other.csv": "x\n1,2\n"})
    validated_df = CsvFiles.of(scan_lines(spark.read, folder)).judged(
        {"a.csv": CsvLayout(schema)}
    )
    assert collect_sorted_rows(validated_df, "line_no", "defect") == [
        (2, None),
        (3, "extra_field"),
        (5, "extra_field"),
        *((line, "bad_value") for line in range(6, 11)),
        (11, None),
        (12, "unclosed_quote"),
        (13, "unclosed_quote"),
    ]
    assert collect_sorted_rows(
        validated_df.filter("is_short AND defect IS NULL"), "text"
    ) == [("8,short",)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_records_across_block_boundaries(spark, as_if_large, tmp_path, line_end):
    rng = random.Random(6)
    tokens = [
        "a",
        "bc",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\\",
        "ã",
        "🙂",
        "#",
        "\x00",
        "\uffff",
        "\rx",
    ]
    input_rows = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(2))]
        for n in range(400)
    ]
    input_rows.insert(
        200, ["400", "a record that spans several whole blocks\n" * 60, "x" * 20_000]
    )
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([["a", "b", "c"], *input_rows])
    folder = write_files(
        tmp_path, {"big.csv": buffer.getvalue().replace("\n", line_end)}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert scan_lines(spark.read, folder).select("block").distinct().count() > 10
        actual = collect_sorted_rows(
            read_csv(spark, folder, StructType.fromDDL("a string, b string, c string"))
        )
    assert actual == sort_rows([value or None for value in row] for row in input_rows)


def test_compressed_files_are_read(spark, tmp_path, schema):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'id,note\n1,"a\nb"\n'))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), schema)) == [
        (1, "a\nb", None)
    ]


def test_types_are_inferred_from_all_values(spark, tmp_path):
    text = "\ufeffzip,big,real,nan,time,mixed,padded,none\n"
    text += "01037,1,1,1,2018-01-02,2018-01-02,1,\n-5,9223372036854775808,-1.5e3,NaN, 2018-01-02T03:04:05Z ,7, 2\n"
    text += "x,x,x,x,x,x,x,x,too many\n8\n"
    types_df = detect_column_types(
        spark,
        write_files(
            tmp_path, {"3/a b.csv": text, "3/head.csv": "h\n", "3/notes.txt": "x\n"}
        ),
    )
    assert collect_sorted_rows(types_df.filter("file_name = 'head.csv'")) == [
        (3, "head.csv", 1, "h", "string", 0)
    ]
    assert collect_sorted_rows(
        types_df.filter("file_name != 'head.csv'").drop("drop_id")
    ) == [
        ("a b.csv", 1, "zip", "bigint", 0),
        ("a b.csv", 2, "big", "double", 1),
        ("a b.csv", 3, "real", "double", 1),
        ("a b.csv", 4, "nan", "string", 1),
        ("a b.csv", 5, "time", "timestamp", 1),
        ("a b.csv", 6, "mixed", "string", 1),
        ("a b.csv", 7, "padded", "string", 1),
        ("a b.csv", 8, "none", "string", 3),
    ]


def test_inferred_schema_is_merged_across_files(spark, tmp_path):
    result_df = read_csv(
        spark,
        write_files(
            tmp_path, {"a.csv": "n,sold.at\n1,2018-01-02\n", "b.csv": "n\n2.5\n"}
        ),
    )
    assert result_df.dtypes == [("n", "double"), ("sold.at", "timestamp")]
    assert collect_sorted_rows(result_df) == [(1.0, at("2018-01-02")), (2.5, None)]


def test_load_over_bad_record_limit_leaves_table_unchanged(spark, tmp_path, schema):
    warehouse = Warehouse.at(spark, str(tmp_path / "warehouse"))
    folder = write_files(
        tmp_path,
        {
            "old.csv": "id\n1\n",
            "one.csv": "id\n2\n3,extra\n",
            "two.csv": "id\n4\n5,extra\nzz\n",
        },
    )
    load_csv(warehouse, f"{folder}/old.csv", "numbers", schema)
    assert collect_sorted_rows(
        load_csv(warehouse, f"{folder}/one.csv", "numbers", schema), "id"
    ) == [(2,)]
    with pytest.raises(TooManyBadRecords, match="2 bad records"):
        load_csv(warehouse, f"{folder}/two.csv", "numbers", schema)
    assert collect_sorted_rows(spark.table("bronze.numbers"), "id") == [(2,)]


def test_special_characters_do_not_corrupt_other_records(spark, tmp_path):
    text = 'a,b,c\n1,x\uffffy,"q"\n2,t,"second, one"\n3,"x\x00y",z\n'
    result_df = read_csv(
        spark,
        write_files(tmp_path, {"a.csv": text}),
        StructType.fromDDL("a long, b string, c string"),
    )
    assert collect_sorted_rows(result_df) == [
        (1, "x\uffffy", "q"),
        (2, "t", "second, one"),
        (3, "x\x00y", "z"),
    ]


def test_quote_in_unquoted_field_is_literal_across_block_boundaries(
    spark, as_if_large, tmp_path
):
    rng = random.Random(8)
    fields = [
        '5" nail',
        'a"b"c"',
        "plain",
        '"two\nlines"',
        '"a,\n\n""b"",\nc"',
        '"\n"',
        '""""',
        '"x,"',
    ]
    text = "a,b,c\n" + "".join(
        f"{n},{rng.choice(fields)},{rng.choice(fields)}\n" for n in range(600)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        result_df = read_csv(
            spark,
            write_files(tmp_path, {"a.csv": text}),
            StructType.fromDDL("a string, b string, c string"),
        )
    assert collect_sorted_rows(result_df) == sort_rows(
        list(csv.reader(io.StringIO(text)))[1:]
    )


def test_rejects_decimals_that_would_need_rounding(spark, tmp_path, schema):
    prices = ["9.999", "0.004", "1e-3", "9.9900", ".5", "15e-1", "."]
    folder = write_files(
        tmp_path,
        {
            "a.csv": "id,price\n"
            + "".join(f"{n},{price}\n" for n, price in enumerate(prices))
        },
    )
    assert collect_sorted_rows(read_csv(spark, folder, schema), "id", "price") == [
        (3, Decimal("9.99")),
        (4, 0.5),
        (5, 1.5),
    ]


def test_raises_on_files_spark_treats_as_hidden(spark, tmp_path):
    with pytest.raises(ValueError, match="_extra.csv"):
        detect_column_types(
            spark,
            write_files(tmp_path, {"1/a.csv": "x\n1\n", "1/_extra.csv": "x\n1\n"}),
        )


def test_load_with_inferred_schema_enforces_bad_record_limit(spark, tmp_path):
    files = {
        "1/sellers.csv": "n,at\n1,2018-01-02\n2,x,y\n",
        "2/sellers.csv": "n,at\n3,x,y\n4,x,y\n5,\n",
    }
    folder = write_files(tmp_path, files)
    assert collect_sorted_rows(
        load_with_inferred_schema(spark, folder, "raw_sellers")
    ) == [(1, at("2018-01-02"))]
    assert load_with_inferred_schema(spark, folder, "raw_customers").count() == 0
