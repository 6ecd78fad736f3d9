"""Generate random collection datasets with frequent edge cases.

Keys are sampled from small ranges to force collisions. All text, including the malformed CSV
lines, is synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta, timezone

from accessio.model.specimens import COLLECTOR, RECORD, TAXON

LOWEST, HIGHEST = -(2**63), 2**63 - 1

SPECIMEN_IDS = [LOWEST, -1, 0, *range(1, 140), HIGHEST]
TAXON_IDS = [-5, 0, *range(1, 25), HIGHEST]
SITE_IDS = [-2, 0, *range(1, 14)]
DATES = [date(1, 1, 1), date(1582, 10, 10), date(1900, 1, 1), date(9999, 12, 31)]
DATES += [date(2020, 2, 20) + timedelta(days) for days in (0, 7, 15, 16)]

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "Ana Mora",
    "ana mora",
    "Ana Mora ",
    " Ana Mora",
    "Aña Mora",
    "An\u0303a Mora",
    "",
    " ",
]
NAMES += [
    "Luis Rey",
    "LUIS REY",
    "Luis Ray",
    "Íñigo",
    "íñigo",
    "n" * 250 + "  ",
    "～",
    "🌿",
]
DESCRIPTIONS = [
    None,
    "",
    " ",
    "leaf",
    "Leaf",
    ' a "b", c\\',
    "x\ny\r\nz\r",
    "\t\\N",
    "～",
    "🌿",
]
COSTS = [
    "10.50",
    "10.5",
    " 7 ",
    "-3.000001",
    "0",
    "999999999999.999999",
    "1234567890123",
    "+1",
]
COSTS += ["", "12,50", "1e3", "5.", "4\n", "\t4", "٤", "é" * 250]
COORDINATES = [
    "10.30",
    "10.3",
    " -84.8 ",
    "0",
    "-0.0",
    "90",
    "180.000001",
    "",
    "9°30'",
    "9" * 250,
]
FILE_NAMES = ["a.csv", "_b c/d=%.csv", "", "ñ" * 300]
RAW_IDS = [
    " 7 ",
    "+7",
    "007",
    "-0",
    "7.5",
    "1e3",
    "pending",
    '""',
    "\t7",
    "٧",
    str(HIGHEST + 1),
]
RAW_DATES = [
    "2020-02-29T23:59:59.9999999",
    " 2020-02-20 10:00:00 ",
    "2021-02-29",
    "0000-01-01",
]
RAW_DATES += [
    "2020-2-3",
    "2020-02-20 24:00:00",
    "2020-02-20 10:00",
    "20/02/2020",
    "2020",
    '""',
]


class EdgeCaseGenerator:
    """Generates random tables for one collection. The stored tables satisfy their constraints."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.taxa = {taxon_id: self.taxon(taxon_id) for taxon_id in TAXON_IDS}
        self.sites = {site_id: self.site(site_id) for site_id in SITE_IDS}
        self.stored = self.stored_tables()

    def tables(self) -> dict[str, list[dict]]:
        return {
            **self.stored,
            "specimen_staging": self.staging(),
            "import_lines": self.import_lines(),
            "specimen_requests": self.calls(self.specimen_arguments),
            "taxon_requests": self.calls(self.taxon_arguments),
            "gathering_requests": self.calls(self.gathering_arguments),
            **self.order_book(),
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_nulls(self, row: dict, null_rate: float) -> dict:
        return {
            name: None if self.chance(null_rate) else value
            for name, value in row.items()
        }

    def taxon(self, taxon_id: int) -> dict:
        names = [
            None,
            None,
            "",
            "a",
            "b",
            "c",
            "B",
            "d",
            "e",
            "🌿" * 50,
            "r" * 50 + " ",
        ]
        return {"taxon_id": taxon_id} | {
            name: self.pick(names) for name in TAXON.attributes
        }

    def site(self, site_id: int) -> dict:
        return {
            "site_id": site_id,
            "latitude": self.pick(COORDINATES),
            "longitude": self.pick(COORDINATES),
            "site_description": self.pick(DESCRIPTIONS[1:]),
        }

    def specimen(self, specimen_id: int) -> dict:
        return {
            "specimen_id": specimen_id,
            "specimen_description": self.pick(DESCRIPTIONS),
            "specimen_cost": self.pick(COSTS),
        }

    def stored_tables(self) -> dict[str, list[dict]]:
        taxon_ids = self.random.sample(TAXON_IDS, 12)
        site_ids = self.random.sample(SITE_IDS, 6)
        collector_ids = self.random.sample(range(1, 12), 7)
        gathering_ids = self.random.sample(range(1, 40), 30)
        return {
            "taxon": [self.taxa[taxon_id] for taxon_id in taxon_ids],
            "site": [self.sites[site_id] for site_id in site_ids],
            "gathering_responsible": [
                {"gathering_responsible_id": collector_id, "name": self.pick(NAMES)}
                for collector_id in collector_ids
            ],
            "gathering": [
                {
                    "gathering_id": gathering_id,
                    "gathering_date": self.pick(DATES),
                    "gathering_responsible_id": self.pick(collector_ids[:5]),
                    "site_id": self.pick(site_ids[:3]),
                }
                for gathering_id in gathering_ids
            ],
            "specimen": [
                self.specimen(specimen_id)
                | {"taxon_id": self.pick(taxon_ids[:7])}
                | {"gathering_id": self.pick(gathering_ids[:9])}
                for specimen_id in self.random.sample(SPECIMEN_IDS[:50], 30)
            ],
        }

    def record(self, error_rate: float) -> dict:
        taxon_id = self.pick(TAXON_IDS)
        site_id = self.pick(SITE_IDS)
        row = {
            **self.specimen(self.pick(SPECIMEN_IDS)),
            **(self.taxon(taxon_id) if self.chance(0.12) else self.taxa[taxon_id]),
            **(self.site(site_id) if self.chance(0.05) else self.sites[site_id]),
            "gathering_date": self.pick(DATES),
            "gathering_responsible": self.pick(NAMES) if error_rate else "Noa Paz",
        }
        if self.chance(error_rate * 20):
            gathering = self.pick(self.stored["gathering"])
            collector_names = dict(
                map(dict.values, self.stored["gathering_responsible"])
            )
            row |= self.sites[gathering["site_id"]] | {
                "gathering_date": gathering["gathering_date"]
            }
            row["gathering_responsible"] = collector_names[
                gathering["gathering_responsible_id"]
            ]
        if self.chance(error_rate * 4):
            length_limited = [
                "specimen_cost",
                "genus_name",
                "gathering_responsible",
                "latitude",
            ]
            row[self.pick(length_limited)] = "x" * self.pick([51, 251])
        return self.with_nulls(row, error_rate)

    def staging(self) -> list[dict]:
        rows = []
        for index, batch_no in enumerate([-1, 2, 3, 9, 10, 11, 40]):
            size, error_rate = (
                self.pick([(60, 0.015), (12, 0), (12, 0)]) if index else (90, 0.015)
            )
            for _ in range(size):
                days = 3 * index - self.pick([0, 0, 3, 9, 10, 11])
                entered_at = datetime(1969, 12, 25, tzinfo=timezone.utc) + timedelta(
                    days
                )
                entered_at -= timedelta(microseconds=self.pick([0, 1]))
                metadata = {"batch_no": batch_no} | self.with_nulls(
                    {"entered_at": entered_at}, 0.1
                )
                rows += [self.record(error_rate) | metadata] * self.pick([1, 1, 1, 2])
        rows += [{"batch_no": batch_no} for batch_no in (-7, 5)]
        self.random.shuffle(rows)
        return rows

    def csv_field(self, value: object) -> str:
        text = "" if value is None else str(value).replace("\r", " ").replace("\n", " ")
        if value is not None and (
            text == "" or {",", '"'} & set(text) or self.chance(0.1)
        ):
            return '"' + text.replace('"', '""') + '"'
        return text

    def import_lines(self) -> list[dict]:
        lines = [",".join(RECORD.columns)] * 3 + ["", " ", "," * 17, "," * 18, '"' * 40]
        for _ in range(120):
            row = self.record(0.01)
            fields = {name: self.csv_field(row[name]) for name in RECORD.columns}
            for name in ("specimen_id", "taxon_id", "site_id", "gathering_date"):
                if self.chance(0.1):
                    fields[name] = self.pick(
                        RAW_IDS if name.endswith("_id") else RAW_DATES
                    )
            line = ",".join(fields.values())
            malformed = [
                line[: len(line) // 2],
                line + ",",
                line + '"',
                '"' + line,
                line + ' "x"',
            ]
            lines.append(self.pick(malformed) if self.chance(0.1) else line)
        return [
            {"line_id": line_id, "file_name": self.pick(FILE_NAMES), "line": line}
            for line_id, line in enumerate(lines)
        ]

    def specimen_arguments(self) -> dict:
        row = self.specimen(self.pick(SPECIMEN_IDS[:50]))
        row["taxon_id"] = self.taxon_arguments()["taxon_id"]
        row["gathering_id"] = self.random.randrange(1, 43)
        return row | ({"specimen_cost": "🌿" * 251} if self.chance(0.1) else {})

    def taxon_arguments(self) -> dict:
        existing_ids = [row["taxon_id"] for row in self.stored["taxon"]]
        row = self.taxon(self.pick(existing_ids * 4 + TAXON_IDS))
        return row | ({"genus_name": "🌿" * 51} if self.chance(0.2) else {})

    def gathering_arguments(self) -> dict:
        row = dict(self.pick(self.stored["gathering"]))
        choices = {
            "gathering_date": DATES,
            COLLECTOR.id: range(12),
            "site_id": SITE_IDS,
        }
        row |= {
            name: self.pick(values)
            for name, values in choices.items()
            if self.chance(0.25)
        }
        time_of_day = self.pick([time.min, time(12), time.max])
        return row | {
            "gathering_date": datetime.combine(row["gathering_date"], time_of_day)
        }

    def calls(self, make_arguments) -> list[dict]:
        ops = ["insert"] * 9 + ["delete"] * 6 + ["lookup"] * 3 + ["update"]
        return [
            self.with_nulls(make_arguments(), 0.04)
            | {"request_seq": seq, "op": self.pick(ops)}
            for seq in [LOWEST, HIGHEST, *self.random.sample(range(-50, 350), 200)]
        ]

    def order_book(self) -> dict[str, list[dict]]:
        def make_line_item() -> dict:
            keys = ("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")
            quantity = self.pick([None, 1.0, 2.5, -1.0, float("nan"), float("inf")])
            ids = {
                name: self.random.randrange(size)
                for name, size in zip(keys, (8, 5, 3, 3))
            }
            return self.with_nulls(ids, 0.05) | {"l_quantity": quantity}

        return {
            "lineitem": [make_line_item() for _ in range(150)],
            "orders": [{"o_orderkey": key} for key in range(1, 8)],
            "part": [{"p_partkey": key} for key in (0, 2)],
            "supplier": [{"s_suppkey": key} for key in (0, 1)],
        }
