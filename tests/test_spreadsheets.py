"""Test parsing cell text from individual XLSX and CSV files."""

import io
import tracemalloc
from contextlib import suppress
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.workbooks import build_csv, build_xlsx
from tieout.sources.spreadsheets import CORRUPT_FILE_ERRORS, sheet_rows

text_strategy = st.text(st.sampled_from('ab ,"<&\n₹𝒜'), min_size=1, max_size=5)
grid_strategy = st.lists(st.lists(st.none() | text_strategy, max_size=5), max_size=6)


def read(content: bytes, name: str = "file.xlsx") -> list[tuple]:
    return list(sheet_rows(io.BytesIO(content), name))


def parse_row_cells(row_xml: str, **workbook_options) -> list:
    [(_, _, _, cells)] = read(
        build_xlsx({"only": f'<row r="1">{row_xml}</row>'}, **workbook_options)
    )
    return cells


def get_expected_rows(
    sheet_index: int, sheet_name: str, grid: list[list]
) -> list[tuple]:
    rows = [
        (
            sheet_index,
            sheet_name,
            row_number,
            row[: max(i for i, cell in enumerate(row) if cell) + 1],
        )
        for row_number, row in enumerate(grid, start=1)
        if any(row)
    ]
    return rows or [(sheet_index, sheet_name, 0, [])]


@given(grid_strategy, grid_strategy)
def test_xlsx_round_trip(first_grid, second_grid):
    expected = get_expected_rows(0, "P&L", first_grid) + get_expected_rows(
        1, "खरीद", second_grid
    )
    assert read(build_xlsx({"P&L": first_grid, "खरीद": second_grid})) == expected


@given(grid_strategy, st.sampled_from([b"", b"\xef\xbb\xbf"]))
def test_csv_round_trip(grid, byte_order_mark):
    assert read(byte_order_mark + build_csv(grid), "file.csv") == get_expected_rows(
        0, "b2b", grid
    )


def test_parses_shared_inline_and_rich_text():
    shared_strings = (
        '<si><t xml:space="preserve"> plain </t></si>'
        "<si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>guide</t></rPh></si>"
        "<si><t/></si>"
    )
    row = '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>'
    row += '<c r="E1" t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c><c s="1"/>'
    assert parse_row_cells(row, shared=shared_strings) == [
        " plain ",
        "rich",
        None,
        None,
        "inline",
    ]


def test_other_cell_types_preserve_raw_text():
    row = '<c s="3"><v>20468.630000000001</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c>'
    row += '<c><f>A1*2</f><v>4E1</v></c><c t="str" s="1"><f>B1</f><v>44652</v></c><c><f>C1</f></c>'
    assert parse_row_cells(row) == ["20468.630000000001", "1", "#N/A", "4E1", "44652"]


def test_parses_multi_letter_column_references():
    assert parse_row_cells('<c r="AB1"><v>1</v></c>') == [None] * 27 + ["1"]


def test_handles_unordered_duplicate_and_empty_cells():
    row = (
        '<c r="C1"><v>1</v></c><c r="A1"><v>2</v></c><c><v/></c><c r="C1"><v>3</v></c>'
    )
    row += '<c r="D1"><v>4</v></c><c r="D1"/><c r="E1" t="inlineStr"><is><t/></is></c>'
    assert parse_row_cells(row) == ["2", None, "3"]


def test_handles_duplicate_empty_nested_and_unnumbered_rows():
    # These rows are synthetic; no spreadsheet application writes them.
    rows = '<row r="2"><c><v>a</v></c></row><row r="2"><c><v>b</v></c></row><row/>'
    rows += "<row><c><v>outer</v></c><row><c><v>inner</v></c></row></row>"
    rows += '<x:row xmlns:x="other"><x:c><x:v>c</x:v></x:c></x:row>'
    actual = [
        (row_number, *cells)
        for _, _, row_number, cells in read(build_xlsx({"odd": rows}))
    ]
    assert actual == [(2, "a"), (2, "b"), (4, "inner"), (5, "outer"), (6, "c")]


def test_long_rows_and_strings_are_not_truncated():
    values = [f"{i}{'₹' * length}" for i, length in enumerate([1, 70, 900, 20_000] * 9)]
    shared_strings = "".join(f"<si><t>{value}</t></si>" for value in values)
    rows = "".join(
        f'<row><c t="str"><v>{value}</v></c><c t="s"><v>{i}</v></c></row>'
        for i, value in enumerate(values)
    )
    expected = get_expected_rows(0, "long", [[value, value] for value in values])
    assert read(build_xlsx({"long": rows}, shared=shared_strings)) == expected


def test_small_xml_parts_are_parsed_without_per_element_events(monkeypatch):
    monkeypatch.delattr("xml.etree.ElementTree.XMLPullParser.read_events")
    row = '<c t="s"><v>0</v></c><c><v>1</v></c>'
    assert parse_row_cells(row, shared="<si><t>text</t></si>") == ["text", "1"]


def test_large_sheet_peak_memory_is_below_xml_size():
    rows = f"<row>{'<c><v>1</v></c>' * 30}</row>" * 4_000
    file = io.BytesIO(build_xlsx({"long": rows}))
    tracemalloc.start()
    try:
        assert sum(1 for _ in sheet_rows(file, "file.xlsx")) == 4_000
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(rows)


@pytest.mark.parametrize(
    ("serial", "from_1904", "text"),
    [
        ("44652", False, "2022-04-01"),
        ("43190", True, "2022-04-01"),
        ("44652.3958333", False, "2022-04-01 09:30:00"),
        ("44652.9999999", False, "2022-04-02"),
        ("1", False, "1900-01-01"),
        ("61", False, "1900-03-01"),
        ("1e12", False, "1e12"),
    ],
)
def test_parses_date_cells(serial, from_1904, text):
    row = f'<c s="1"><v>{serial}</v></c><c s="2"><v>{serial}</v></c>'
    assert parse_row_cells(row, from_1904=from_1904) == [text, text]


def test_single_byte_corruption_raises_only_corrupt_file_errors():
    content = build_xlsx({"b2b": [["text", 1]]})
    for offset, byte in product(range(len(content)), (b"\x0c", b"\xff")):
        with suppress(*CORRUPT_FILE_ERRORS):
            read(content[:offset] + byte + content[offset + 1 :])


def test_reports_first_parse_error():
    # This synthetic sheet deliberately contains two errors.
    with pytest.raises(ValueError, match="row 0 has a cell outside the sheet"):
        read(build_xlsx({"twice": '<row r="0"/></unopened>'}))


# These files are deliberately corrupt.
@pytest.mark.parametrize(
    ("content", "name"),
    [
        (build_xlsx({"cut short": [["a"]]})[:300], "file.xlsx"),
        (build_xlsx({"unclosed": "<row>"}), "file.xlsx"),
        (
            build_xlsx({"unknown string": '<row><c t="s"><v>5</v></c></row>'}),
            "file.xlsx",
        ),
        (
            build_xlsx({"far out": '<row><c r="ZZZZZZ1"><v>5</v></c></row>'}),
            "file.xlsx",
        ),
        (build_xlsx({}), "file.xlsx"),
        (b'a,"never closed\n', "file.csv"),
        (b"caf\xe9", "file.csv"),
        (b"a,b", "file.txt"),
    ],
    ids=range(8),
)
def test_corrupt_files_raise(content, name):
    with pytest.raises(CORRUPT_FILE_ERRORS):
        read(content, name)
