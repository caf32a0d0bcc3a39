"""Generate a small synthetic log history with a high rate of edge cases.

Low-cardinality users, ECID families and timestamps make ties and exact window boundaries common.
The malformed lines and unusual file names are deliberate.
"""

from __future__ import annotations

import random

from tests.builders import (
    time_at,
    make_ecid,
    make_event,
    make_log_line,
    make_log_object,
    make_sql_message,
    iso_timestamp,
)

DAY = 86_400
CURSOR = 20 * DAY

USERS = ["ann", "ann", "ann", "Ann", "bo", "7", "é", "", None]
MODELS = ["Shop", "Shop", "Shop", "Fleet", "shop ", "Unlisted", None]
VOTES = [
    "positive",
    "positive",
    "negative",
    "negative",
    "THUMBS_DOWN",
    "unsupported",
    "neutral",
]
REASONS = [
    "TOO_SLOW",
    "too_slow",
    "INCORRECT_ANSWER",
    "FALSE_POSITIVE",
    "NEGATIVE_OTHER",
    "",
    None,
]
QUESTIONS = [
    "show takings by town",
    "Show  takings, by TOWN?",
    "show takings by town please",
    "revenue by area",
    "покажи revenue по area",
    "vans per depot 2024",
    "[draft] vans",
    "{vans}",
    "📊 ?",
]
FEEDBACK_COMMENTS = ["took ages", "Took, AGES!", "numbers are off", "👎", "", None]
STATEMENTS = [
    'SELECT "Shop"."Facts"."Revenue" c_1, "Shop"."Place"."City" FROM "Shop" WHERE y = 2024',
    'SELECT "Shop"."Facts"."Revenue" c_1,\t"Shop"."Place"."City" FROM "Shop" WHERE y = 7\n',
    """SELECT "Shop"."Place"."City" WHERE a IN ('O''Neil', 'x"y' ,3) AND "it's 4" = 4x""",
    """SELECT "Fleet"."Facts"."Vans"."extra", "Shop"."Facts"."Revenue", 1.5, 𝐀9, 'open""",
    "SELECT " + "😀" * 2980 + ' "Shop"."Facts"."Revenue"',
]
SQL_MESSAGES = [
    *(
        make_sql_message(sql_hash, statement)
        for sql_hash in ("a1", "A1", "b_2")
        for statement in STATEMENTS
    ),
    "SQL Request PRESELECTED, logical request hash: (none) LOGICAL REQUEST HASH:\tü3-z SELECT 1",
    "SELECT 1 -- SQL Request",
    "SQL Request: SELECT 1",
]
OTHER_MESSAGES = [
    "error 503: busy",
    "error 42\nat step",
    ":odd",
    "SQL Request select 1",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2025-02-30T10:00:00Z",
    "2025-03-09T02:00:00+02:00",
    "2025-03-09T02:00:00Z\n",
    None,
]
MALFORMED_LINES = [
    '{"id": "cut',
    "null",
    "[{}]",
    "503",
    '{"id": "e1"} tail',
    "{}{}",
    "{'id': 'e1'}",
]
EDGE_CASE_RECORDS = [
    "{}",
    ' {"id": 17, "data": {"additionalDetails": "text", "ecid": "short"}}\r',
    '{"data": {"message": {"text": "SQL Request SELECT"}, "ecid": ["x"]}, "cloud": 3}',
    '{"data": {"additionalDetails": {"f\\u0065edback": true, "userId": 7, "Feedback": "up"}}}',
    '{"a.b": [[1, null], {"k\\"": "v\\\\"}, "s", -2.5e3, false], "": {"x": {}}}',
    '{"data": {"message": "SQL\\u0020Request SELECT 2, logical request hash: esc"}}',
]
FILE_NAMES = [
    "assistant/one/day/a.log",
    "assistant/one/day/b.log.gz",
    "assistant/top.log",
    "assistant/_hidden/.c.log",
    "assistant/one/k=v/10:30 +é%41[x]*.log",
    "assistant/two/d.log._COPYING_",
    "assistant/two/e.log",
    "assistant/two/f.log.gz",
    "assistant-copy/g.log",
    "Assistant/h.log",
]


def _random_fields(rng: random.Random) -> dict[str, object]:
    day = rng.choice([0, 0, 0, 1, 6, 7, 8, 14, 16, 21])
    time_of_day = rng.choice(
        [0, 0.001, 60, 60.001, 600, 600, 600.001, 1200, 2400, 4200.001]
    )
    seconds = day * DAY + time_of_day
    fields = {
        "event_time": (
            iso_timestamp(seconds)
            if rng.random() < 0.93
            else rng.choice(INVALID_TIMESTAMPS)
        ),
        "tenant_id": rng.choice(["t1", "t2", None]),
        "compartment_id": rng.choice(["c1", "c2", ""]),
        "user_id": rng.choice(USERS),
        "ecid": _random_ecid(rng),
    }
    type_draw = rng.random()
    if type_draw < 0.6:
        fields["utterance"] = rng.choice(QUESTIONS)
        fields["datamodel_name"] = rng.choice(MODELS)
    if type_draw < 0.42:
        fields["parent_ecid"] = _random_ecid(rng)
    if type_draw < 0.35:
        fields["feedback"] = rng.choice(VOTES)
        fields["feedback_category"] = rng.choice(REASONS)
        fields["feedback_details"] = rng.choice(FEEDBACK_COMMENTS)
    is_sql = 0.58 < type_draw < 0.9 or type_draw < 0.01
    fields["message"] = rng.choice(SQL_MESSAGES if is_sql else OTHER_MESSAGES)
    return fields


def _random_ecid(rng: random.Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(["", None, "short"])
    return make_ecid(rng.randrange(70), rng.randrange(5))


def _build_file_text(rng: random.Random, lines: list[str]) -> str:
    return "\n".join([*lines[:2], "", " \t\r", *lines[2:]]) + rng.choice(["", "\n"])


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    events = {f"e{i}": _random_fields(rng) for i in range(900)} | {
        "17": _random_fields(rng)
    }

    service_log = []
    for i, (event_id, fields) in enumerate(events.items()):
        received = rng.choice([0, DAY, CURSOR - 300, CURSOR - 299.999, 21 * DAY])
        service_log.append(
            make_event(event_id, received, rng.randrange(1, 8), **fields)
        )
        if i % 9 == 0:
            service_log.append(service_log[-1])
        if i % 6 == 0:
            redelivered_fields = rng.choice([fields, _random_fields(rng), {}])
            service_log.append(
                make_event(
                    event_id, received + 600, rng.randrange(1, 8), **redelivered_fields
                )
            )
    rng.shuffle(service_log)

    lines = [
        make_log_line(id=event_id, **fields) for event_id, fields in events.items()
    ][:850]
    lines += 3 * (MALFORMED_LINES + EDGE_CASE_RECORDS) + rng.choices(lines, k=80)
    rng.shuffle(lines)
    ingested_lines = [("assistant/gone.log", line) for line in lines[400:]]
    log_objects = [make_log_object("assistant/empty.log", "", CURSOR + 1)]
    for i, file_name in enumerate(FILE_NAMES):
        file_lines = lines[40 * i : 40 * i + 40]
        file_lines += file_lines[:3]
        created = [CURSOR - 5, CURSOR + 1, CURSOR][i % 3]
        log_objects.append(
            make_log_object(
                file_name,
                _build_file_text(rng, file_lines),
                created,
                zipped=rng.random() < 0.5,
            )
        )
        if created <= CURSOR:
            ingested_by_file = {
                0: file_lines,
                2: [],
                3: file_lines[:20],
                5: file_lines + file_lines,
                6: file_lines[5:] + lines[-2:],
            }
            ingested_lines += [
                (file_name, line) for line in ingested_by_file.get(i, [])
            ]
    load_times = [0, 300, 21_900, 43_500.000001, DAY + 0.25, 15 * DAY, CURSOR + 5]
    raw_logs = [
        {
            "doc_id": 3 * i - 50,
            "log_id": (log_id := rng.randrange(1, 5)),
            "source_file": file_name,
            "loaded_at": time_at(rng.choice(load_times[: 3 + log_id])),
            "json_document": line,
        }
        for i, (file_name, line) in enumerate(
            rng.sample(ingested_lines, len(ingested_lines))
        )
    ]

    log_sources = [
        (1, "diagnostic", True, "assistant/one/", None),
        (2, "diagnostic", True, "assistant/two", 7),
        (3, "diagnostic", True, "../_odd name//", 181),
        (4, "audit", True, "audit/", 0),
        (5, "diagnostic", False, "assistant/off/", 1),
        (6, "diagnostic", True, "", 14),
    ]
    source_fields = (
        "log_id",
        "category",
        "is_enabled",
        "object_prefix",
        "retention_days",
    )
    terms = [
        ("Shop", "Facts", "Revenue", [" SALES ", None, "sales"]),
        ("Shop", "Place", "City", ["town", "sales"]),
        ("Fleet", "Facts", "Vans", None),
        ("Fleet", "Place", "Depot", []),
    ]
    term_fields = ("datamodel_name", "model_table", "model_column", "synonyms")
    releases = [
        (5, "Shop", time_at(600), "synonym"),
        (2, "Shop", time_at(7 * DAY + 600), None),
        (3, "Shop", time_at(7 * DAY + 600), "instruction"),
        (1, "Shop", time_at(14 * DAY), "knowledge"),
        (4, "Fleet", time_at(-90 * DAY), "synonym"),
        (6, "Unused", time_at(0), "synonym"),
    ]
    release_fields = ("release_id", "datamodel_name", "published_at", "tuned_layer")
    return {
        "service_log": service_log,
        "raw_logs": raw_logs,
        "log_objects": log_objects,
        "ingest_cursor": [
            {"last_processed_time": timestamp}
            for timestamp in (None, time_at(CURSOR), time_at(-DAY))
        ],
        "log_sources": [dict(zip(source_fields, row)) for row in log_sources],
        "model_terms": [dict(zip(term_fields, row)) for row in terms],
        "model_releases": [dict(zip(release_fields, row)) for row in releases],
    }
