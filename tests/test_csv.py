"""Tests for CSV validation, type casting and loading. All malformed lines are synthetic."""

import gzip
import math
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id

from tallyfit.plans import deliveries
from tallyfit.sources.csv_layout import CsvLayout
from tallyfit.sources.csv_lines import drop_headers, read_lines, read_numbered_lines
from tallyfit.sources.csv_load import (
    DELIVERY_TABLE,
    infer_types,
    validate_lines,
    load_csv_with_inferred_schema,
    load_csv,
    get_quarantined_lines,
)
from tallyfit.sources.local import local_table
from tallyfit.sources.tables import read_table
from tests.helpers import assert_same_rows, query

LAYOUT = CsvLayout(
    {"note": "string", "id": "bigint", "n.o": "int", "x": "double", "text": "string"},
    id_field="id",
)


def make_lines_df(spark, lines):
    rows = [
        ("a.csv", line_no, text)
        for line_no, text in enumerate(["header", *lines], start=1)
    ]
    return local_table(spark, rows, "file_name string, line_no int, line_text string")


def split_by_hand(line):
    """Split a CSV line into unquoted fields, or return None if its quoting is malformed."""
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    values = []
    for field in fields:
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        if '"' in (field[1:-1].replace('""', "") if is_quoted else field):
            return None
        value = field[1:-1].replace('""', '"') if is_quoted else field
        values.append(None if value in ("", "NA") else value)
    return values


def type_by_hand(value, field_type):
    if value is None or field_type == "string":
        return value
    if field_type == "double":
        if re.fullmatch(
            r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
        ) and math.isfinite(float(value)):
            return float(value)
    elif re.fullmatch("[+-]?[0-9]+", value):
        limit = 2**31 if field_type == "int" else 2**63
        if -limit <= int(value) < limit:
            return int(value)
    raise ValueError(value)


def reference_validate_line(line):
    null_row = [None] * len(LAYOUT.fields)
    values = split_by_hand(line)
    if values is None or len(values) != len(null_row):
        return *null_row, "bad_quoting" if values is None else "field_count"
    try:
        typed_values = list(map(type_by_hand, values, LAYOUT.fields.values()))
    except ValueError:
        return *null_row, "bad_number"
    return (
        (*null_row, "missing_id") if typed_values[1] is None else (*typed_values, None)
    )


def random_line(rng):
    def make_text():
        fragments = [
            "a",
            "NA",
            " ",
            "\t",
            ",",
            '"',
            '""',
            "\\",
            "#",
            *"\u00e9\U0001f600\0\x1f\u2028\ufeff",
        ]
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    def make_number():
        boundary_values = [
            sign * 2**bits + offset
            for sign in (1, -1)
            for bits in (31, 63)
            for offset in (-1, 0)
        ]
        edge_cases = [
            "",
            "NA",
            "na",
            "+0",
            "0" * 25 + "1",
            "1.",
            ".5",
            "1.50",
            "1e3",
            "1E-400",
            "1e309",
            "9" * 310,
        ]
        edge_cases += [" 1", "1f", "NaN", "Inf", "0x1", "\u0661"]
        return str(
            rng.randrange(99)
            if rng.random() < 0.7
            else rng.choice(boundary_values + edge_cases)
        )

    def maybe_quote(value):
        needs_quotes = bool(set(value) & set(',"')) and rng.random() < 0.9
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else value
        )

    return ",".join(
        map(
            maybe_quote,
            [make_text(), make_number(), make_number(), make_number(), make_text()],
        )
    )


def test_validation_and_casting_match_reference(spark):
    rng = random.Random(0)
    lines = [random_line(rng) for _ in range(20_000)]
    validated_rows = (
        validate_lines(make_lines_df(spark, lines), LAYOUT).orderBy("line_no").collect()
    )
    for line, row in zip(lines, validated_rows, strict=True):
        assert (
            *(row[name] for name in LAYOUT.fields),
            row.reject_reason,
        ) == reference_validate_line(line), repr(line)
    assert {row.reject_reason for row in validated_rows} == {
        None,
        "bad_quoting",
        "field_count",
        "bad_number",
        "missing_id",
    }


def test_long_lines_are_not_truncated(spark, out):
    long_text = 'say "this", ' * 100_000
    escaped_text = long_text.replace('"', '""')
    lines = [f',1,2,3,"{escaped_text}"', f',1,2,3,"{escaped_text}', "," * 100_000]
    assert [
        row.text for row in load_csv(make_lines_df(spark, lines), LAYOUT, out).collect()
    ] == [long_text]
    rejected_df = get_quarantined_lines(out.read(DELIVERY_TABLE))
    assert_same_rows(
        rejected_df,
        [("a.csv", 3, lines[1], "bad_quoting"), ("a.csv", 4, lines[2], "field_count")],
    )


def test_rerun_overwrites_valid_and_quarantined_rows(spark, out, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    load_csv(make_lines_df(spark, [",1,,,", "broken"]), LAYOUT, out)
    assert [
        row.id
        for row in load_csv(make_lines_df(spark, [",2,,,"]), LAYOUT, out).collect()
    ] == [2]
    assert get_quarantined_lines(out.read(DELIVERY_TABLE)).isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (deliveries.housing_csv_load, "housing_csv"),
        (deliveries.auction_csv_load, "auction_csv"),
    ],
)
def test_header_loaded_and_quarantined_counts_reconcile_with_input(
    spark, data_dir, out, job, table
):
    lines_df = read_table(spark, data_dir, table)
    n_loaded = job(spark, data_dir, out.path).count()
    n_headers = lines_df.filter("line_no = 1").count()
    assert (
        n_headers + n_loaded + get_quarantined_lines(out.read(DELIVERY_TABLE)).count()
        == lines_df.count()
    )


def test_single_value_widens_inferred_type(spark):
    lines = ["1,1,1,1,1,NA"] * 50 + [
        f'"-2147483648",{2**31},{2**63},1e3, 1,',
        'x,x,x,x,x,"x',
        "x,x",
    ]
    inferred_df = infer_types(
        make_lines_df(spark, lines).repartition(4), list("abcdef")
    ).drop("column_no")
    dtypes = ["int", "bigint", "double", "double", "string"]
    assert_same_rows(
        inferred_df,
        [
            *((name, dtype, 51) for name, dtype in zip("abcde", dtypes)),
            ("f", "string", 0),
        ],
    )


def test_inferred_schema_load_keeps_all_well_formed_lines(spark, data_dir):
    loaded_df = deliveries.csv_inferred_load(spark, data_dir)
    dtypes = [dtype for _, dtype in loaded_df.dtypes[1:]]
    lines_pdf = query(data_dir, "FROM auction_csv WHERE line_no <> 1")
    parsed = zip(lines_pdf.file_name, map(split_by_hand, lines_pdf.line_text))
    expected = [
        (name, *map(type_by_hand, values, dtypes))
        for name, values in parsed
        if values and len(values) == 6
    ]
    assert_same_rows(loaded_df, expected)


@pytest.fixture
def files(tmp_path, configure):
    """Write CSV files that Spark reads as many input splits and return their lines by file name."""
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "1")
    lines_by_file = {
        "long.csv": [
            "id,text",
            *(f"{n},{'x' * (n % 40)}" if n % 50 else "" for n in range(400)),
        ],
        "windows.csv": ['"ID","Text"', "1,a", "2,b"],
        "header.csv": ["id,text"],
        "packed.csv.gz": ["id,text", "3,c"],
    }
    for name, lines in lines_by_file.items():
        data = (
            "\r\n".join(lines).encode("utf-8-sig")
            if name == "windows.csv"
            else "\n".join([*lines, ""]).encode()
        )
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return lines_by_file


def test_lines_are_numbered_across_input_splits(spark, tmp_path, files):
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(read_numbered_lines(spark, str(tmp_path)), expected)


@pytest.mark.usefixtures("many_tasks")
def test_detects_headers_without_line_numbers(spark, tmp_path, files):
    lines_df = read_lines(spark, str(tmp_path), ["id", "text"])
    assert lines_df.select(spark_partition_id()).distinct().count() > len(files)
    expected = [(name, text) for name, lines in files.items() for text in lines[1:]]
    assert_same_rows(drop_headers(lines_df).select("file_name", "line_text"), expected)


def test_rejects_file_with_reordered_columns(spark, tmp_path, out):
    (tmp_path / "swapped.csv").write_text("price,bid\n99,5\n")
    layout = CsvLayout({"bid": "double", "price": "double"})
    with pytest.raises(
        SparkRuntimeException, match="swapped.csv lists its fields in another order"
    ):
        load_csv(
            read_lines(spark, str(tmp_path / "swapped.csv"), layout.fields), layout, out
        )
    assert not out.finished(DELIVERY_TABLE)


def test_only_first_line_is_treated_as_header(spark, tmp_path, out):
    lines = ["bid,price", "1,2", "bid,bid", "bid,price", "price,bid", "", "3,4"]
    (tmp_path / "bids.csv").write_text("\n".join(lines) + "\n")
    layout = CsvLayout({"bid": "int", "price": "int"})
    loaded_df = load_csv(
        read_lines(spark, str(tmp_path / "bids.csv"), layout.fields), layout, out
    )
    assert_same_rows(loaded_df.drop("file_name"), [(1, 2), (3, 4)])
    assert_same_rows(
        get_quarantined_lines(out.read(DELIVERY_TABLE)).select("line_text"),
        zip(lines[2:6]),
    )


@pytest.mark.parametrize(
    ("header", "names"),
    [
        ('"","x","y"', ["column_1", "x", "y"]),
        ("x,X,x", ["x", "X_2", "x_3"]),
        ('file_name,"a ""b"", c",1.5', ["file_name_1", 'a "b", c', "1.5"]),
    ],
    ids=["blank", "repeated", "taken and quoted"],
)
def test_header_yields_valid_column_names_and_is_excluded_from_data(
    spark, tmp_path, out, header, names
):
    (tmp_path / "sheet.csv").write_text(f'{header}\n"1",2,2.5\n"2",3,4\n')
    loaded_df = load_csv_with_inferred_schema(
        read_lines(spark, str(tmp_path / "sheet.csv")), out
    ).drop("file_name")
    assert loaded_df.dtypes == list(zip(names, ["int", "int", "double"]))
    assert_same_rows(loaded_df, [(1, 2, 2.5), (2, 3, 4.0)])


def test_rejects_files_with_mismatched_headers(spark, tmp_path, out):
    for name, header in (("a.csv", "x,y"), ("b.csv", "x,z")):
        (tmp_path / name).write_text(f"{header}\n1,2\n")
    with pytest.raises(SparkRuntimeException, match="another header"):
        load_csv_with_inferred_schema(read_lines(spark, f"{tmp_path}/*.csv"), out)


def test_rejects_unsupported_field_types():
    with pytest.raises(ValueError, match="date"):
        CsvLayout({"day": "date"})
