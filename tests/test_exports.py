"""Tests that exports round-trip losslessly and that records violating the schema are never silently skipped."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from snapdiff.plans.file_comparison import Export, write_export_surplus
from snapdiff.sources.dataset import RECORD_SCHEMA
from snapdiff.sources.exports import FORMATS, read_export, write_export
from snapdiff.sources.literals import create_literal_df
from tests.awkward_data import generate_edge_case_tables
from tests.support import to_multiset

# Synthetic strings that parsers tend to alter.
TEXTS = [
    *(
        None,
        "",
        " ",
        "  a ",
        "\t",
        "\r",
        "\n",
        "\r\n",
        "\n\n",
        "a\r\nb",
        "\u2028",
        "\x85",
        "\x00",
        "\ufeffa",
    ),
    *(
        '"',
        '""',
        '"a"',
        'a"',
        '",\n"',
        "'",
        "\\",
        '\\"',
        "a\\",
        ",",
        "#a",
        "\\N",
        "null",
        "NULL",
        "{}",
        "😀",
    ),
]
SCHEMA = "code STRING, amount DECIMAL(6, 2), day DATE"


@pytest.mark.parametrize("file_format", FORMATS)
@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        ("a STRING, b STRING", list(product(TEXTS, TEXTS))),
        (RECORD_SCHEMA, generate_edge_case_tables()["original_records"]),
        (
            "day DATE, moment TIMESTAMP_NTZ",
            [(date(1, 1, 1), datetime(1, 1, 1)), (date(1582, 10, 10), None)],
        ),
        (SCHEMA, []),
    ],
    ids=["texts", "records", "ancient dates", "no rows"],
)
def test_round_trip_preserves_values(spark, tmp_path, file_format, schema, rows):
    path = str(tmp_path / "export")
    write_export(create_literal_df(spark, rows, schema), path, file_format)

    assert to_multiset(read_export(spark, path, file_format, schema)) == to_multiset(
        rows
    )


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export").write_bytes(b'a,b\r\n"",\r\nx,y\r\n')

    df = read_export(spark, str(tmp_path / "export"), "csv", "a STRING, b STRING")
    assert to_multiset(df) == to_multiset([("", None), ("x", "y")])


def test_rejects_single_column_csv_export(spark, tmp_path):
    with pytest.raises(ValueError, match="one column"):
        write_export(
            create_literal_df(spark, [(None,)], "a STRING"),
            str(tmp_path / "export"),
            "csv",
        )


# Intentionally malformed files.
@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", "code,amount,day\na,much,2024-01-01\n"),
        ("csv", "code,amount,day\na,1.00\n"),
        ("csv", "code,amount,day\na,1.00,2024-01-01,more\n"),
        ("csv", "code,price,day\na,1.00,2024-01-01\n"),
        ("json", '{"code": "a", "day": "soon"}\n'),
        ("json", '{"code": "a", "price": 1}\n'),
        ("json", '{"code": "a", "amount": 123456.78}\n'),
        ("json", '{"code": "a"\n'),
        ("csv", 'code,amount,day\na,"1,50",2024-01-01\n'),
        ("csv", "code,amount,day\na,1.005,2024-01-01\n"),
        ("csv", "code,amount,day\na,1.00,2024\n"),
        ("csv", "code,amount,day\na,1.00,2024-02-30\n"),
        ("json", '{"amount": "1,2"}\n'),
        ("json", '{"amount": 1.005}\n'),
        ("json", '{"amount": 1e-3}\n'),
        ("json", '{"day": "2024-03-01 junk"}\n'),
        ("json", '{"code": {"a": 1}}\n'),
        ("json", '{"code": 7}\n'),
        ("json", '{"code": "a", "code": "b"}\n'),
        ("json", '{"code": "a"} {"code": "b"}\n'),
        ("json", '{"code": "a"}, {"code": "b"}\n'),
        ("json", "null\n"),
    ],
)
def test_malformed_record_fails_job_and_preserves_previous_output(
    spark, tmp_path, workspace, file_format, content
):
    (tmp_path / "bad").write_text(content)
    extract = workspace.extract("surplus")
    previous_rows = [("kept",)]
    extract.replace(create_literal_df(spark, previous_rows, "code STRING"))
    malformed_export = Export(str(tmp_path / "bad"), file_format)

    with pytest.raises(
        Exception,
        match="MALFORMED|FAILED_READ_FILE|outside the declared schema|does not fit",
    ):
        write_export_surplus(extract, malformed_export, malformed_export, SCHEMA)
    assert to_multiset(spark.read.parquet(str(extract.folder))) == to_multiset(
        previous_rows
    )


def test_json_lines_preserves_and_validates_nested_values(spark, tmp_path):
    schema = "box STRUCT<sizes: ARRAY<INT>, tiny: DECIMAL(12, 10)>"
    rows = [
        (None,),
        ({"sizes": [1, None], "tiny": Decimal("1e-10")},),
        ({"sizes": None, "tiny": None},),
    ]
    write_export(
        create_literal_df(spark, rows, schema).coalesce(1),
        str(tmp_path / "good"),
        "json",
    )
    (tmp_path / "bad").write_text('{"box": {"sizes": [1.5]}}')

    valid_rows = read_export(spark, str(tmp_path / "good"), "json", schema).collect()
    assert [(row.asDict(recursive=True)["box"],) for row in valid_rows] == rows
    with pytest.raises(Exception, match="does not fit sizes: 1.5"):
        read_export(spark, str(tmp_path / "bad"), "json", schema).collect()


def test_cross_format_surplus_overwrites_previous_output(spark, tmp_path, workspace):
    shared_row = ("a\n", Decimal("1.50"), date(2024, 1, 1))
    blank_row = ("", None, None)
    null_row = (None, None, None)
    original = Export(str(tmp_path / "old"), "csv")
    replacement = Export(str(tmp_path / "new"), "json")
    write_export(create_literal_df(spark, [shared_row, blank_row], SCHEMA), *original)
    write_export(
        create_literal_df(
            spark, [shared_row, shared_row, shared_row, null_row], SCHEMA
        ),
        *replacement
    )
    extract = workspace.extract("surplus")

    assert to_multiset(
        write_export_surplus(extract, replacement, original, SCHEMA)
    ) == to_multiset([(*blank_row, 1)])
    assert to_multiset(
        write_export_surplus(extract, original, replacement, SCHEMA)
    ) == to_multiset([(*shared_row, 2), (*null_row, 1)])
    assert to_multiset(spark.read.parquet(workspace.path("surplus"))) == to_multiset(
        [(*shared_row, 2), (*null_row, 1)]
    )
