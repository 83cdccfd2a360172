"""Test cell decoding and directory tree reads. All workbooks, including corrupt ones, are synthetic."""

import datetime as dt
import io
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from snapledger.operators.joins import local_frame
from snapledger.plans import ingest
from snapledger.plans.divisions import DIVISION_REPORT
from snapledger.sources import sheet_batches, xlsx
from snapledger.sources.sheets import scan_sheets, read_sheet_cells, scan_sheet_metadata
from snapledger.sources.workbook_tree import WorkbookTree
from tests.builders import RawCell, file_name, collect_sorted_rows, workbook

NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
SHARED_STRINGS = [
    "<t> compartido </t>",
    "<r><t>en </t></r><r><rPr><b/></rPr><t>trozos</t></r><rPh><t>guía</t></rPh>",
    "<t/>",
]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (RawCell('t="s"><v>0</v>'), " compartido "),
        (RawCell('t="s"><v>1</v>'), "en trozos"),
        (RawCell('t="s"><v>2</v>'), None),
        ("a_x000D_b _x005F_x000D_", "a\rb _x000D_"),
        (RawCell("><v>1.2E7</v>"), "12000000"),
        (RawCell("><v>40.0</v>"), "40"),
        (RawCell("><v>-0.0</v>"), "0"),
        (RawCell("><v>1E-7</v>"), "0.0000001"),
        (RawCell("><v>1234.5599999999999</v>"), "1234.56"),
        (RawCell('s="3"><v>45000</v>'), "45000"),
        (RawCell('s="2"><v>45000.75</v>'), "2023-03-15 18:00:00"),
        (RawCell('s="1"><v>59</v>'), "1900-02-28 00:00:00"),
        (RawCell('s="1"><v>61</v>'), "1900-03-01 00:00:00"),
        (RawCell('s="1"><v>99999999</v>'), "99999999"),
        (RawCell('t="d"><v>2025-08-27T10:00:00Z</v>'), "2025-08-27 10:00:00"),
        (RawCell("><f>1+1</f><v>2</v>"), "2"),
        (RawCell('t="str"><f>A1</f><v>texto</v>'), "texto"),
        (RawCell('t="b"><v>1</v>'), "TRUE"),
        (RawCell('t="b"><v>0</v>'), "FALSE"),
        (RawCell('t="e"><v>#REF!</v>'), None),
        (RawCell('s="1">'), None),
    ],
)
def test_decodes_cell_to_text(cell, text):
    assert list(
        xlsx.read_sheet(workbook({"S": [[cell, "fin"]]}, SHARED_STRINGS), "S")
    ) == [(1, [text, "fin"])]


def test_preserves_positions_with_sparse_cells_or_omitted_references():
    sparse_workbook = workbook({"Otra": [["x"]], "S": [[], [None] * 27 + ["lejos"]]})
    assert list(xlsx.read_sheet(sparse_workbook, "S")) == [(2, [None] * 27 + ["lejos"])]
    xml_without_refs = f"<worksheet {NAMESPACE}><sheetData><row/><row><c/><c><v>1</v></c></row></sheetData></worksheet>"
    assert list(xlsx.read_sheet(workbook({"S": xml_without_refs}), "S")) == [
        (2, [None, "1"])
    ]


def build_sheet_xml(
    n_rows: int,
    cell_template: str = "<c><v>{}</v></c>",
    ending: str = "</sheetData></worksheet>",
) -> str:
    return f"<worksheet {NAMESPACE}><sheetData>{''.join(map(f'<row>{cell_template}</row>'.format, range(n_rows)))}{ending}"


def create_workbooks_df(spark, *contents: bytes | None):
    return local_frame(
        spark, enumerate(contents), "workbook_id bigint, file_bytes binary"
    )


def corrupt_checksum(content: bytes) -> bytes:
    """Return the workbook with a bad sheet CRC, which is only detected once the sheet is fully decompressed."""
    checksum = zipfile.ZipFile(io.BytesIO(content)).getinfo("xl/sheets/0.xml").CRC
    return content.replace(
        checksum.to_bytes(4, "little"), (checksum ^ 1).to_bytes(4, "little")
    )


def test_corrupt_sheet_yields_no_rows_and_large_sheet_is_fully_read(spark):
    truncated_xml = (
        f'<worksheet {NAMESPACE}><sheetData><row r="2"><c><v>1</v></c></row><row'
    )
    out_of_range_xml = f'<worksheet {NAMESPACE}><sheetData><row r="{10**30}"><c><v>1</v></c></row></sheetData></worksheet>'
    out_of_order_xml = build_sheet_xml(
        3, ending='<row r="2"><c><v>1</v></c></row></sheetData></worksheet>'
    )
    sheets = (
        out_of_range_xml,
        truncated_xml,
        out_of_order_xml,
        build_sheet_xml(60_000, ending="<row"),
        build_sheet_xml(60_000),
    )
    contents = [workbook({"S": sheet}) for sheet in sheets]
    workbooks_df = create_workbooks_df(
        spark, *contents, corrupt_checksum(contents[-1]), workbook({"T": [[1]]}), None
    )

    scan = scan_sheets(workbooks_df, "S")
    assert collect_sorted_rows(scan.rows.groupBy("workbook_id").count()) == [
        (4, 59_999)
    ]
    assert collect_sorted_rows(
        read_sheet_cells(workbooks_df, "S").groupBy("workbook_id", "header").count()
    ) == [(4, "0", 59_999)]
    expected_faults = [
        *["unreadable"] * 4,
        None,
        "unreadable",
        "no_sheet",
        "unreadable",
    ]
    for files_df in (scan.files, scan_sheet_metadata(workbooks_df, "S")):
        assert collect_sorted_rows(
            files_df, "workbook_id", "fault", "header", "n_rows"
        ) == [
            (workbook_id, fault, *(([], 0) if fault else (["0"], 59_999)))
            for workbook_id, fault in enumerate(expected_faults)
        ]
    assert collect_sorted_rows(scan.files.filter("workbook_id = 2"), "detail") == [
        ("after row 3: ValueError('Row 2 cannot follow row 3')",)
    ]


def test_scan_drops_footer_by_row_number_and_uses_leftmost_matching_header(spark):
    sheets = [
        [["b", "A", "a"], [1, 2, 3], [4], ["Aviso"], ["Fuente"]],
        [["a"], [1], [2], [], ["Fuente"], [], []],
        [["a"], ["Fuente"]],
        [[], [1], ["Aviso"], ["Fuente"]],
    ]
    scan = scan_sheets(
        create_workbooks_df(spark, *(workbook({"S": rows}) for rows in sheets)),
        "S",
        {"A": "a"},
        ["a", "b"],
        2,
    )
    assert collect_sorted_rows(scan.rows) == [
        (0, 2, "2", "1"),
        (0, 3, None, "4"),
        (1, 2, "1", None),
        (1, 3, "2", None),
        (3, 2, None, None),
    ]
    assert collect_sorted_rows(scan.files, "workbook_id", "last_row", "n_rows") == [
        (0, 5, 2),
        (1, 5, 2),
        (2, 2, 0),
        (3, 4, 1),
    ]


@pytest.mark.parametrize("is_shared", [False, True])
def test_decoder_memory_overhead_is_bounded_as_sheet_grows(monkeypatch, is_shared):
    # Shrink the buffers so that both sheets fill them.
    monkeypatch.setattr(sheet_batches, "_BATCH_BYTES", 200_000)
    monkeypatch.setattr(xlsx._SharedStrings, "_PLAIN_BYTES", 200_000)
    monkeypatch.setattr(xlsx._SharedStrings, "_OPEN_PAGES", 25)
    text = (
        "Especialización en gestión de un programa de nombre bastante largo, número {}"
    )

    def measure_peak_overhead(n_rows: int) -> int:
        cell_template = (
            '<c t="s"><v>{}</v></c>'
            if is_shared
            else f'<c t="inlineStr"><is><t>{text}</t></is></c>'
        )
        shared_strings = list(
            map(f"<t>{text}</t>".format, range(n_rows if is_shared else 0))
        )
        input_batch = pa.record_batch(
            {
                "workbook_id": [1],
                "file_bytes": [
                    workbook(
                        {"S": build_sheet_xml(n_rows, cell_template)}, shared_strings
                    )
                ],
            }
        )
        n_correct_rows = 0
        tracemalloc.start()
        try:
            for batch in sheet_batches.SheetDecoder("S").decode([input_batch]):
                row_pos, cells = (
                    batch["row_pos"][-1].as_py(),
                    batch["cells"][-1].as_py(),
                )
                n_correct_rows += (
                    len(batch) if row_pos and cells == [text.format(row_pos - 1)] else 0
                )
            assert n_correct_rows == n_rows - 1
            return tracemalloc.get_traced_memory()[1] - input_batch.nbytes
        finally:
            tracemalloc.stop()

    assert measure_peak_overhead(20_000) < 1.25 * measure_peak_overhead(4_000)


def test_workbook_tree_uses_session_hadoop_configuration(spark, tmp_path):
    (tmp_path / "norte").mkdir()
    (tmp_path / "norte" / "lleno.xlsx").write_bytes(b"x")
    (tmp_path / "norte" / "vacío 1+1.xlsx").touch()
    # The viewfs URI can only be resolved through the Hadoop configuration.
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.registry.link./tree", tmp_path.as_uri())
    files_df = WorkbookTree(spark, "viewfs://registry/tree").read()
    assert collect_sorted_rows(files_df, "folder", "file_name", "file_bytes") == [
        ("norte", "lleno.xlsx", b"x"),
        ("norte", "vacío 1+1.xlsx", b""),
    ]


def test_workbook_tree_ingest_is_idempotent_and_applies_header_mapping(
    spark, store, tmp_path
):
    sheet = [
        ["CLAVE", "credits", "ALTA"],
        [7, None, dt.date(2020, 2, 29)],
        ["Aviso"],
        ["Fuente"],
    ]
    files = {
        f"norte/a+b 1%/{file_name(1)}": workbook({"Programas": sheet}),
        f"norte/{file_name(2)}": b"",
        file_name(3): b"",
        "norte/.oculto": b"",
        "notas.txt": b"hola",
    }
    for name, content in files.items():
        path = tmp_path / "mis descargas" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    tree = WorkbookTree(spark, str(tmp_path / "mis descargas"))
    for _ in range(2):
        ingest.ingest_workbooks(
            tree.read(), store, {"CLAVE": "program_code", "ALTA": "registered_on"}
        )
    assert collect_sorted_rows(
        store.read(ingest.LOAD_LOG), "folder", "file_name", "outcome"
    ) == [
        ("", file_name(3), "unreadable"),
        ("", "notas.txt", "undated"),
        ("norte", file_name(2), "unreadable"),
        ("norte/a+b 1%", file_name(1), "loaded"),
    ]
    loaded_rows = collect_sorted_rows(
        store.read(ingest.WORKBOOK_ROWS), "program_id", "credits", "registered_on"
    )
    assert loaded_rows == [(7, 0, dt.date(2020, 2, 29))]
