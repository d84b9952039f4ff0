import zipfile
from datetime import date

import pytest
from loadgate.sources.workbooks import (
    get_non_empty_cells,
    get_decode_errors,
    read_workbook_rows,
)
from tests.builders import make_workbook
from tests.helpers import assert_same_rows, make_df


def decode_workbooks(spark, files, sheets="all"):
    return read_workbook_rows(
        make_df(spark, "file_path string, file_bytes binary", *files.items()), sheets
    )


def test_reads_all_cell_types_as_text(spark):
    shared_strings_xml = "<si><t> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" s="1"/></row>
        <row r="4"><c r="AB4" t="str"><f>A1</f><v>result</v></c></row>
        <row><c><v>1.50</v></c><c s="1"><v>44230</v></c><c s="2"><v>44230.4999999</v></c>
             <c s="3"><v>1</v></c><c s="4"><v>3</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c>
             <c t="inlineStr"><is><t>a_x000D__x005F_x0041_</t></is></c><c s="1"><v>1e99</v></c></row>"""
    cells_df = get_non_empty_cells(
        decode_workbooks(
            spark, {"a.xlsx": make_workbook({"s": rows_xml}, shared_strings_xml)}
        )
    )
    expected_row_5 = [
        "1.50",
        "2021-02-03 00:00:00",
        "2021-02-03 12:00:00",
        "1899-12-31 00:00:00",
        "3",
        "TRUE",
    ]
    expected_row_5 += ["#N/A", "a\r_x0041_", "1e99"]
    assert_same_rows(
        cells_df.select("row_no", "column_no", "cell_text"),
        [
            (1, 1, " a "),
            (1, 3, "rich"),
            (4, 28, "result"),
            *((5, *cell) for cell in enumerate(expected_row_5, 1)),
        ],
    )


def test_supports_1904_date_system(spark):
    workbook = make_workbook(
        {"s": '<row><c s="1"><v>1</v></c></row>'},
        properties='<workbookPr date1904="1"/>',
    )
    assert (
        get_non_empty_cells(decode_workbooks(spark, {"a": workbook})).first().cell_text
        == "1904-01-02 00:00:00"
    )


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        ("ALL", "xyz"),
        ("1", "x"),
        (1, "y"),
        (["c", "1"], "xz"),
        ([2, 0], "xz"),
        (["c", "d"], ""),
        (3, ""),
    ],
)
def test_selects_sheets_by_name_or_index(spark, selector, expected):
    rows = decode_workbooks(
        spark,
        {"a": make_workbook({"1": [["x"]], "b": [["y"]], "c": [["z"]]})},
        selector,
    ).collect()
    assert "".join(row.cells[0] for row in rows if row.cells) == expected
    assert any(row.problem for row in rows) == (not expected)


def test_corrupt_files_report_decode_errors_and_yield_no_cells(spark):
    # The corrupt files are synthetic test data.
    valid_workbook = make_workbook({"s": [["fine"]]})
    partially_corrupt_workbook = make_workbook(
        {"s": [["lost"]], "t": '<row><c t="s"><v>9</v></c></row>'}
    )
    decoded_df = decode_workbooks(
        spark,
        {
            "good": valid_workbook,
            "cut": valid_workbook[:99],
            "empty": b"",
            "late": partially_corrupt_workbook,
        },
    )
    assert_same_rows(
        get_decode_errors(decoded_df).select("source"),
        [("cut",), ("empty",), ("late",)],
    )
    assert_same_rows(
        get_non_empty_cells(decoded_df).select("source", "cell_text"),
        [("good", "fine")],
    )
