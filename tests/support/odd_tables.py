"""Small input tables made up mostly of edge cases, skewed so one key holds a third of the rows.

All names, URLs and corrupted text here are synthetic test data.
"""

import json
import random

from grantlake.sources.tables import AWARD_COLUMNS
from tests.support.tables import make_timestamp

MISSING_VALUES = [None, "", " ", "\t\r\n", "null", " NuLL "]
YEARS = ["2019", "2020", "2020", "2021", "2023", "2020.0", " +2021.00\t", "-5"]
INVALID_YEARS = [
    "2020.5",
    "NA",
    "2020/2021",
    "1234567890",
    "2020.",
    "٢٠٢٠",
    "2020\u00a0",
]
AMOUNTS = [
    "100",
    "100.0",
    "120.50",
    "80.25",
    "4.8e3",
    " 1E+2\n",
    "0",
    "-0",
    "-100",
    "12345678",
]
INVALID_AMOUNTS = [
    "1.234,56",
    "5.0d",
    "NaN",
    "Infinity",
    "1e12",
    "1e999",
    ".5",
    "5.",
    "0x10",
]
INVALID_AMOUNTS += ["R$ 5.0", " R$ -7,5", "R$ 1.234", "1,234"]
DATES = ["2020-12-31", "2021-01-01T25:61:61", "\t2020-02-29 10:00:00.5 ", "2018-11-04"]
INVALID_DATES = [
    "2023-02-29",
    "2024",
    "05/01/2024",
    "2021-01-05 junk",
    "0999-01-01",
    "2021-1-5",
]
ACRONYMS = [
    "ET-QA",
    "et-qa ",
    "ÉT-QA",
    "UFX",
    "ufx",
    "A_B",
    *(f"I{n}" for n in range(14)),
]
INSTITUTIONS = [
    "ESCOLA d'ÁGUA 2A",
    "Escola  d'Agua 2a",
    "Núcleo/Sul",
    "Nu\u0301cleo/Sul",
    "1º É",
]
PROGRAMMES = ["INICIAÇÃO", " iniciação", "(pós) 2A", 'VERÃO "X", Y', "a\0 b"]
NAMES = [
    *(
        "Álvaro Reis",
        "A\u0301lvaro Reis",
        "alvaro  reis ",
        "ALVARO REI",
        "Alvaro Ri",
        "ana",
        "Ana",
    ),
    *(
        "Zélia Dias",
        "Z\ufffdlia Dias",
        "Zelia Diaz",
        "NA",
        "-Bia",
        "9 Bia",
        "Bia 🎓x",
        "Bia x",
    ),
]
REMARKS = [
    None,
    None,
    'a "b", \\c\\',
    "x\r\ny\nz\r",
    "#🎓",
    "\ufeff",
    '"',
    "long " * 9000,
]
MALFORMED_JSON = [
    None,
    "",
    "<html></html>",
    '{"success": true, "result": {',
    "{} x",
    "{'a': 1}",
]
REJECTED_RESPONSES = [
    *MALFORMED_JSON,
    "[]",
    "null",
    '{"success": true, "result": {}}, 1',
    '{"success": false, "result": {}}',
    '{"success": "true", "result": {}}',
    '{"success": 1, "result": {}}',
    '{"Success": true, "result": {}}',
    '{"success": true}',
    '{"success": true, "result": []}',
    '{"success": true, "result": "{}"}',
]
JSON_RECORDS = [
    '{"a": 1.50, "b": "x, \\"y\\"\\n", "c": null}',
    '{"b": "", "a": 1e3, "a.b": true}',
    '{"a": 1, "a": -0, "A": 123456789012345678901}',
    '{"n": {"k": [1.0, {"z": "é ", "y": null}], "e": {}, "m": {"deep": false}}, "n.k": "later"}',
    '{"": "\\ud83c\\udf93"}',
    "{}",
    "7",
]
CSV_FRAGMENTS = [*"abé ,,;\t|:", '"', '""', "\n", "\n", "\r\n", "\r"]
CELL_VALUES_BY_COLUMN = {
    "n": ["1", "007", " -3 ", "+9223372036854775807"],
    "x": ["1.5", "2", "1e3", "9223372036854775808"],
    "d": ["2020-02-29", " 0001-01-01"],
    "t": ["2018-11-04 00:30:00", "2020-01-01T23:59:59"],
    "f": ["true", "FALSE "],
    "s": ["NA", '"a,""b""\n"', "2021-02-29", "2020-01-01 24:00:00", "1d", "yes", '"1"'],
}
AWARDS_RESOURCE_NAME = " Bolsas de cotas – concedidas"


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    urls = [
        f"{rng.choice(['https://', 'HTTP://', 'local/'])}{rng.choice(['A.example', 'b.example:8'])}"
        f"/{number}{rng.choice(['.csv', '.csv', '.csv', '.json', '.JSON', ' x.json?y=1'])}"
        for number in range(150)
    ]
    records = [(*_random_award(rng), rng.choice(REMARKS)) for _ in range(600)]
    changes = [
        (
            n,
            make_timestamp(rng.randrange(40)),
            make_timestamp(rng.choice([0, 1, 2, 5]) * 1441),
            withdrawn,
            *_random_award(rng),
        )
        for n, withdrawn in enumerate(rng.choices([None, False, True], k=200))
    ]
    duplicate_record = (
        "8",
        "2020",
        "UFX",
        "Núcleo/Sul",
        "INICIAÇÃO",
        "07",
        "ana",
        "100",
        "2020-12-31",
    )
    same_key_changes = [
        (200 + n, make_timestamp(n), make_timestamp(), n % 4 == 2, "same", "2020")
        for n in range(12)
    ]
    return {
        "award_records": records
        + records[:20]
        + [duplicate_record] * 300
        + [(None,) * 10],
        "award_changes": changes + changes[:10] + same_key_changes,
        "catalog_responses": _generate_catalog_responses(rng, urls),
        "datastore_pages": _pages(rng),
        "file_payloads": [
            _random_payload(rng, n, _skewed_choice(rng, [*urls, ""]))
            for n in range(500)
        ],
        "landed_files": _generate_landed_files(rng),
        **_generate_endpoint_tables(rng, urls),
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_cell(rng, valid_values, invalid_values=()):
    draw = rng.random()
    return rng.choice(
        MISSING_VALUES
        if draw < 0.12
        else invalid_values if invalid_values and draw < 0.2 else valid_values
    )


def _random_award(rng):
    ids = [
        "7",
        "007",
        " 7.0",
        "7.",
        "-4",
        "9" * 18,
        "1" * 19,
        *map(str, range(0, 400, 2)),
    ]
    random_date = (
        f"{rng.randint(2019, 2021)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"
    )
    return (
        _random_cell(rng, [_skewed_choice(rng, [*ids, *map(str, range(60, 70))])]),
        _random_cell(rng, YEARS, INVALID_YEARS),
        _random_cell(rng, ACRONYMS),
        _random_cell(rng, INSTITUTIONS),
        _random_cell(rng, PROGRAMMES),
        _random_cell(rng, [_skewed_choice(rng, ["07", *map(str, range(120))])]),
        _random_cell(rng, NAMES),
        _random_cell(rng, AMOUNTS, INVALID_AMOUNTS),
        _random_cell(rng, DATES + [random_date] * 8, INVALID_DATES),
    )


def _random_status(rng, failure_rate):
    return rng.choice(
        [None, 400, 503] if rng.random() < failure_rate else [200, 200, 399]
    )


def _generate_catalog_responses(rng, urls):
    def make_resource():
        fields = {
            "id": rng.choice(
                [None, "", 5, *(f"r{rng.randrange(42)}" for _ in range(12))]
            ),
            "name": rng.choice(
                [
                    None,
                    "",
                    2019,
                    "???",
                    "Educação",
                    "DataPackage",
                    "x" * 300,
                    *[AWARDS_RESOURCE_NAME] * 5,
                ]
            ),
            "url": rng.choice([None, "", *rng.sample(urls, 8)]),
            "format": rng.choice([None, "CSV", ""]),
            "encoding": rng.choice([None, "", "Latin-1", ["utf-8"]]),
            "datastore_active": rng.choice([True, True, True, False, None, "true", 1]),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.95}

    def make_body(dataset):
        if rng.random() < 0.2:
            return rng.choice(REJECTED_RESPONSES)
        resources = resources_by_dataset.setdefault(
            dataset, [make_resource() for _ in range(rng.randint(1, 3))]
        )
        resources = [
            {**make_resource(), "id": r.get("id")} if rng.random() < 0.3 else r
            for r in resources
        ]
        resources += rng.choice([[], [], [make_resource()], resources[:1], [None]])
        resources = rng.choice([resources] * 12 + [None, [], "x"])
        return json.dumps(
            {"result": {"resources": resources}, "success": True}, indent=1
        )

    resources_by_dataset = {}
    datasets = ["hot", "", "A/b=ç", "a/b=ç", "007", *(f"d{n}" for n in range(90))]
    return [
        (
            n,
            dataset,
            make_timestamp(rng.randrange(20)),
            _random_status(rng, 0.05),
            make_body(dataset),
        )
        for n, dataset in enumerate(_skewed_choice(rng, datasets) for _ in range(330))
    ]


def _pages(rng):
    def add_page(resource, offset, page_size, total, minute, failure_rate):
        awards = (
            json.dumps(dict(zip(AWARD_COLUMNS, _random_award(rng))))
            for _ in range(page_size)
        )
        records = ", ".join(
            awards if resource % 2 else rng.choices(JSON_RECORDS, k=page_size)
        )
        body = f'{{"success": true, "result": {{"total": {total}, "records": [{records}]}}}}'
        if not page_size and rng.random() < 0.5:
            body = rng.choice(
                ['{"success": true, "result": {}}', body.replace("[]", "null")]
            )
        if rng.random() < failure_rate:
            body = rng.choice(REJECTED_RESPONSES)
        status = _random_status(rng, failure_rate)
        rows.append(
            (len(rows), f"r{resource}", offset, make_timestamp(minute), status, body)
        )

    rows = []
    for resource in range(40):
        page_sizes = rng.choices([1, 2, 3], k=rng.randrange(5) if resource else 70)
        n_records = sum(page_sizes)
        reported_totals = [n_records] * 5 + [
            "null",
            "null",
            f'"{n_records}"',
            "2.5",
            n_records - 2,
            n_records + 9,
            0,
        ]
        offset = 0
        for page_size in [*page_sizes, 0]:
            if rng.random() < 0.2:
                add_page(
                    resource, offset, 2, 1, minute=rng.choice([0, 1]), failure_rate=0.3
                )
            if not resource:
                add_page(
                    resource, offset, page_size, n_records, minute=1, failure_rate=0
                )
            elif rng.random() < 0.96:
                add_page(
                    resource,
                    offset,
                    page_size,
                    rng.choice(reported_totals),
                    minute=1,
                    failure_rate=0.03,
                )
            if page_size > 1 and rng.random() < 0.3:
                invalid_offset = rng.choice([offset + 1, -1, 2**40 - 1])
                add_page(resource, invalid_offset, 3, 99, minute=2, failure_rate=0.1)
            offset += page_size
    return rows + rng.sample(rows, 20)


def _random_payload(rng, payload_id, url):
    content_type = rng.choice(
        [None, None, "text/csv", "text/csv", "Application/JSON", "Text/HTML"]
    )
    declared_encoding, actual_encoding = rng.choice(
        [
            *[(None, "utf-8")] * 3,
            *(
                ("", "utf-8-sig"),
                ("UTF_8", "cp1252"),
                ("Latin-1", "latin1"),
                ("cp1252", "utf-8"),
            ),
            *(
                ("UTF-16", "utf-16"),
                ("utf16", "utf-16-le"),
                ("ebcdic", "utf-8"),
                ("-", "utf-8"),
            ),
        ]
    )
    awards = [dict(zip(AWARD_COLUMNS, _random_award(rng))) for _ in range(3)]
    if url.endswith(".json") or content_type == "Application/JSON":
        json_array = f"[{', '.join(rng.choices(JSON_RECORDS, k=rng.randrange(4)))}]"
        single_record = rng.choice(JSON_RECORDS + MALFORMED_JSON)
        text = rng.choice([json_array, json_array, json.dumps(awards), single_record])
        actual_encoding = "utf-8"
    elif rng.random() < 0.4:
        header = rng.sample(AWARD_COLUMNS, rng.choice([8, 9, 9, 9])) + ["ano", "extra"]
        lines = [header] + [
            [f'"{row[n] or ""}"' for n in header[:-2]] + ["1"] for row in awards
        ]
        text = "\r\n".join(";".join(line) for line in lines)
    else:
        text = rng.choice(
            [None, *["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(40)))] * 20]
        )
    content = None if text is None else text.encode(actual_encoding, "replace")
    fetched_at = make_timestamp(rng.randrange(4) * 800)
    return (
        payload_id,
        url,
        fetched_at,
        _random_status(rng, 0.1),
        content_type,
        declared_encoding,
        content,
    )


def _generate_landed_files(rng):
    def make_content():
        header = rng.choices(list(CELL_VALUES_BY_COLUMN), k=rng.choice([1, 1, 2, 3, 8]))
        lines = [header]
        for _ in range(rng.randrange(6)):
            cell_types = (
                rng.choice(list(CELL_VALUES_BY_COLUMN)) if rng.random() < 0.1 else name
                for name in header
            )
            cells = [
                rng.choice([*CELL_VALUES_BY_COLUMN[cell_type], "", " Null"])
                for cell_type in cell_types
            ]
            lines.append(rng.choice([cells] * 6 + [cells[:-1], [*cells, ""]]))
        return rng.choice(
            ["", "\n", *[rng.choice("\n\r").join(map(",".join, lines))] * 20]
        )

    slugs = ["hot", "", "É", *(f"s{n}" for n in range(50))]
    files = [(_skewed_choice(rng, slugs), make_content()) for _ in range(240)]
    for number in range(60):
        rows = rng.sample(range(8), rng.randint(3, 8)) if number % 3 else range(5)
        files.append(
            (f"copy{number}", "n,s\n" + "".join(f'{row},"x"\n' for row in rows))
        )
    return [
        (n, slug, make_timestamp(rng.randrange(9)), text)
        for n, (slug, text) in enumerate(files)
    ]


def _generate_endpoint_tables(rng, urls):
    path_templates = [
        None,
        "a/{uf}",
        "b/{municipio}/{uf}/{uf}",
        "c/{rede}/{UF}",
        "d",
        "e/{uf}/{rede}",
    ]
    request_paths = [
        "d",
        "a/AA",
        "a/BB",
        "a/{uf}",
        "b/1/AA/AA",
        "b/2/AA/AA",
        "c/federal/{UF}",
    ]
    request_paths += [
        f"e/{uf}/{rede}"
        for uf in ("AA", "BB", "CC")
        for rede in ("estadual", "publica")
    ]
    names = ["hot", None, "", "A/b", "a/b", *(f"n{n}" for n in range(12))]
    bodies = [
        *MALFORMED_JSON,
        *JSON_RECORDS,
        "[]",
        *[f"[{', '.join(JSON_RECORDS)}]"] * 6,
    ]
    flags = [True, True, False, None]
    locations = [None, "", "never", *urls[:20]]
    return {
        "endpoint_templates": [
            (
                n,
                _skewed_choice(rng, names),
                rng.choice(path_templates),
                *rng.choices(flags, k=3),
            )
            for n in range(50)
        ],
        "endpoint_responses": [
            (
                n,
                _skewed_choice(rng, request_paths),
                make_timestamp(rng.randrange(300)),
                _random_status(rng, 0.25),
                body,
            )
            for n, body in enumerate(rng.choices(bodies, k=130))
        ],
        "endpoint_sources": [
            (n, "name", *rng.choices(locations, k=2)) for n in range(40)
        ],
        "federal_states": [("AA", "Um"), ("BB", "Dois"), ("CC", "Três")],
        "municipalities": [
            ("1", "Vila", "AA"),
            ("2", "Vila", "AA"),
            ("3", "Serra", "BB"),
        ],
    }
