"""Randomly generated edge-case input tables. All data is synthetic, and much of it is deliberately malformed.

Values are drawn from small pools so that ties, duplicates, reappearing records and conflicts are common.
"""

import datetime as dt
from random import Random

from snapledger.model import (
    ATTRIBUTE_COLUMNS,
    CHANGE_TYPES,
    SHEET_COLUMNS,
    TRACKED_COLUMNS,
)
from tests.builders import day, file_name, make_timestamp, workbook

NO_BREAK_SPACE = "\xa0"
LABELS = [
    "Uno",
    "Uno",
    "uno",
    "Uno ",
    f"{NO_BREAK_SPACE}Dos\t",
    "Dos",
    "Ñu",
    "N\N{COMBINING TILDE}u",
    "N/A",
    "null",
    "",
    " ",
    None,
]
NAMES = [
    "Maestría en gestión pública regional",
    "MAESTRÍA EN GESTIÓN PÚBLICA REGIONAL ",
    "Maestría en gestión pública regionales",
    'Con "comillas", coma y \\ barra',
    "Dos\nlíneas\r\ny\rmás",
    "🎓🎓🎓🎓 grado",
    "ab",
    "x" * 3000,
    "100%_(a.b)",
    "",
    None,
]
NUMBERS = [
    "1000",
    "1000.0",
    "1E3",
    " 1000 ",
    "1200.505",
    "1200.50",
    "0",
    "-5.5",
    ".5",
    "7.",
    "+9",
    "1,040",
    "999999999999999.994",
    "1e15",
    "NaN",
    "Infinity",
    "0x10",
    "1d",
    "٣",
    "sin dato",
    "",
    " ",
    None,
]
DATES = [
    "2023-01-05",
    "5/1/2023",
    "05/01/23",
    "2023-1-5 7:8:9",
    " 2023-02-06 ",
    "29/02/2024",
    "2023-03-07",
    "8/4/2023",
    "9/5/2023",
    "10/6/2022",
    "2023-01-05 24:00:00",
    "2023-01-05T00:00:00",
    "29/02/2023",
    "2023",
    "sin fecha",
    "",
    None,
]
SUMMARIES = [
    "credits: 1 → 2",
    "modality: a → b | credits: 1 → 2",
    "tuition: 1 → 2 | tuition: 2 → 3",
    " credits : x",
    "a mano",
    "nota | credits: 3 → 4",
    ": vacío",
    "credits: 1 → 2 | ",
    " ",
    "",
    None,
]
FIELDS = ["f1", "f2", "f3", "F1", "f4", "f5", "", None]
DIVISIONS = ["Artes", "Ciencias", "Zoología", "Sin clasificar", "", None]
OTHER_TYPES = ["Added", "otro/tipo=ñ", ""]


class EdgeCaseGenerator:
    """Generates a deterministic set of input tables for a given seed."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice

    def tables(self) -> dict[str, list[dict]]:
        catalog = {key: self._program() for key in range(-2, 30)}
        files, rows = self._archive(catalog)
        statuses = ["Activo"] * 12 + ["activo", "Inactivo", None]
        portal_rows = [
            row
            | {
                "institution_status": self._pick(statuses),
                "program_status": self._pick(statuses),
                "academic_level": self._pick(["Posgrado"] * 12 + ["Posgrado ", None]),
            }
            for row in self._numbered(self._next_sheet(catalog))
        ]
        lookup_rows = [
            {
                "field_detailed": self._pick(FIELDS[1:]),
                "division": self._pick(DIVISIONS),
            }
            for _ in range(12)
        ]
        return {
            "archive_files": files,
            "archive_rows": rows,
            "portal_rows": portal_rows,
            "field_divisions": self._numbered(lookup_rows),
            **{
                f"ledger_{name}": self._numbered([self._entry() for _ in range(70)])
                for name in CHANGE_TYPES
            },
            "ledger_batches": self._batches(),
            "legacy_ledger": self._numbered([self._legacy_entry() for _ in range(90)]),
            "listing_views": [self._view(view_id) for view_id in range(40)],
            "workbooks": self._workbooks(catalog),
        }

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _numbered(self, rows: list[dict]) -> list[dict]:
        positions = self._random.sample(range(-50, 10**6), len(rows))
        return [
            row | {"row_pos": position}
            for row, position in zip(rows, positions, strict=True)
        ]

    def _code(self, key: int) -> str | None:
        if self._chance(0.06):
            return self._pick(["s/c", "", "1,0", "1e15", None])
        return self._pick(["{}", "{}", "{}.0", " {} ", "{}.9", "{}e0"]).format(key)

    def _value(self, column: str) -> object:
        pools = {
            "institution_id": [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, -9, None],
            "institution_name": [
                *LABELS,
                *[f"Ateneo {number}" for number in range(60)],
            ],
            "program_name": NAMES,
            "credits": [0, 40, 44, -1, None],
            "duration_periods": [2, 4, None],
            "tuition": NUMBERS,
            "registered_on": DATES,
            "field_detailed": FIELDS,
        }
        return self._pick(pools.get(column, LABELS))

    def _program(self) -> dict:
        return {name: self._value(name) for name in ATTRIBUTE_COLUMNS}

    def _next_sheet(self, catalog: dict[int, dict]) -> list[dict]:
        """Mutate the catalogue in place, re-key a few programmes, and return a snapshot with missing and duplicate rows."""
        for row in catalog.values():
            row |= {
                name: self._value(name)
                for name in ATTRIBUTE_COLUMNS
                if self._chance(0.12 if name in TRACKED_COLUMNS else 0.01)
            }
        for key in self._random.sample(sorted(catalog), 3):
            catalog[
                self._pick([new_key for new_key in range(45) if new_key not in catalog])
            ] = catalog.pop(key)
        rows = []
        for key, row in catalog.items():
            n_copies = self._pick([0, 1, 1, 1, 1, 1, 1, 3])
            rows += [row | {"program_code": self._code(key)} for _ in range(n_copies)]
            if self._chance(0.1):
                rows.append(
                    self._program()
                    | {
                        "institution_id": row["institution_id"],
                        "program_code": str(key),
                    }
                )
        return rows

    def _file_name(self, days: int) -> str:
        name = file_name(
            self._pick(range(1, 20 * days, 20)),
            self._pick(["", "", "__000000", "__101500"]),
        )
        variants = [
            name.replace("-25", "-2025"),
            f"Copia de {name}",
            f"{name}\n",
            "Programas postgrado 30-02-25.xlsx",
        ]
        return self._pick(variants) if self._chance(0.25) else name

    def _archive(self, catalog: dict[int, dict]) -> tuple[list[dict], list[dict]]:
        files, rows = [], []
        for file_id in self._random.sample(range(-5, 100), 22):
            sheet = self._next_sheet(catalog)
            sheet = self._pick([sheet] * 12 + [sheet * 3, sheet[:1], sheet[:2], []])
            rows += [row | {"file_id": file_id} for row in self._numbered(sheet)]
            files.append(
                {
                    "file_id": file_id,
                    "file_name": self._file_name(days=16),
                    "arrived_at": make_timestamp(self._pick(range(12))),
                    "readable": self._chance(0.9),
                    "absent_columns": self._pick(
                        [
                            None,
                            None,
                            [],
                            [],
                            [],
                            ["tuition"],
                            ["modality", None, "sector"],
                        ]
                    ),
                }
            )
        return files[1:], rows

    def _entry(self) -> dict:
        prev_values = {f"{name}_prev": value for name, value in self._program().items()}
        return (
            self._program()
            | prev_values
            | {
                "program_code": self._code(self._pick(range(8))),
                "credits": self._pick(NUMBERS),
                "credits_prev": self._pick(NUMBERS),
                "obtained_on": self._pick([*DATES, "18/05/2026"]),
                "status": self._pick(["Activo", "Inactivo", None]),
                "division": self._pick(DIVISIONS + LABELS),
                "change_summary": self._pick(SUMMARIES),
            }
        )

    def _change_type(self) -> str:
        return self._pick([*CHANGE_TYPES * 8, *OTHER_TYPES])

    def _batches(self) -> list[dict]:
        rows = [
            row
            | {
                "batch_seq": batch_seq,
                "change_type": self._change_type(),
                "sent_at": make_timestamp(self._pick(range(9))),
            }
            for batch_seq in (-1, 0, 1, 7)
            for row in self._numbered([self._entry() for _ in range(40)])
        ]
        return rows + self._random.sample(rows, 30)

    def _legacy_entry(self) -> dict:
        version_key = self._pick(
            [
                None,
                "3.0-40",
                *[f"{self._pick(range(8))}-{self._pick([0, 40, 1000])}"] * 6,
            ]
        )
        return self._entry() | {
            "change_type": self._change_type(),
            "version_key": version_key,
            "credits_new": self._pick(NUMBERS),
        }

    def _view(self, view_id: int) -> dict:
        facets = ("study_level", "sector", "division", "modality", "department")
        filters = {name: self._pick(LABELS) for name in facets}
        filters |= {
            "run_date": dt.date(2023, 1, 5),
            "changed_field": self._pick(["credits", "cred", "tuition", " ", ""]),
            "search_text": self._pick(
                [
                    "GESTIÓN",
                    "gestion",
                    "%_(a.",
                    "  ",
                    "uno uno",
                    "🎓 g",
                    "2023-01",
                    "→",
                    "",
                ]
            ),
        }
        selected = self._random.sample(
            [*filters, "search_text", "changed_field"], self._pick([0, 1, 1, 2])
        )
        return {"view_id": view_id, "change_type": self._change_type()} | {
            name: filters[name] for name in selected
        }

    def _workbook_bytes(self, catalog: dict[int, dict]) -> bytes:
        header = [name for name in SHEET_COLUMNS if self._chance(0.96)] + [
            "nota",
            None,
            "modality",
        ]
        self._random.shuffle(header)
        rows = self._next_sheet(catalog)[: self._pick([0, 1, 2, 12, 12, 12, 12, 12])]
        edge_case_cells = [
            {"tuition": 1.2e7},
            {"registered_on": day(3)},
            {"credits": "40.9"},
            {"duration_periods": 2**40},
        ]
        rows = [row | self._pick([{}] * 8 + edge_case_cells) for row in rows]
        if rows and self._chance(0.15):
            self._pick(rows)["credits"] = self._pick(["cuarenta", " ", 2**31])
        grid = [
            [row.get(name, "x") for name in header] if self._chance(0.9) else []
            for row in rows
        ]
        field_header = self._pick(["field_detailed", "field_detailed", "campo"])
        lookup = [[field_header, "otra", self._pick(["División", "DIVIS", "x"])]]
        lookup += [[self._pick(FIELDS), "x", self._pick(DIVISIONS)] for _ in range(5)]
        sheets = {
            "Hoja3": lookup,
            self._pick(["Programas"] * 12 + ["programas"]): [header, *grid, [], [""]],
        }
        content = workbook(sheets)
        return self._pick([content] * 20 + [b"", b"<html>", content[:200]])

    def _workbooks(self, catalog: dict[int, dict]) -> list[dict]:
        return [
            {
                "workbook_id": workbook_id,
                "folder": self._pick(
                    ["mesa", "mesa/norte", "_oculta", "..", "año 100%+[a]:*", "k=v", ""]
                ),
                "file_name": (
                    self._file_name(days=4)
                    if self._chance(0.95)
                    else self._pick([".~lock", "a/b", ""])
                ),
                "arrived_at": make_timestamp(self._pick(range(5))),
                "file_bytes": self._workbook_bytes(catalog),
            }
            for workbook_id in range(-3, 60)
        ]
