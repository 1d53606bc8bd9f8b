"""Small synthetic test tables with many nulls, ties, duplicates and malformed JSON records.

Values are sampled from short lists so that every kind of collision occurs many times.
"""

import json
from datetime import datetime
from decimal import Decimal
from random import Random

from playmart.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from tests.support.rows import LOG_KEYS, make_event, to_epoch_ms, make_song_record

# Case and Unicode normalization variants, plus two names that UTF-8 and UTF-16 sort differently.
NAMES = ["Ana"] * 4 + ["ana", " Ana ", "Zoë", "Zoe\N{COMBINING DIAERESIS}", "ZOË"]
NAMES += ["\N{HALFWIDTH WHITE CIRCLE}", "\N{MUSICAL NOTE}", "", None]
TITLES = ["Tide"] * 3 + ["TIDE", "1:2", "é" * 101, "", None]
LENGTHS = [
    Decimal(n) for n in (-1, 0, 31, 32, 199, 200, 200, 200, 201, 202, 90_000)
] + [None]
PAGES = ["NextSong"] * 9 + ["nextsong", "Plans", "Subscribe", "Like", None]
USERS = ["1"] * 8 + [str(n) for n in range(2, 14)] + [" ", "", None]
USER_AGENTS = [
    "A/1 (Phone; OS 3)",
    '"A/1 ( Phone ) (TV)"',
    "A/1 (TV",
    ") (;",
    "A/1 (tv)",
    None,
]
DAYS = [
    "1970-01-01",
    "2020-12-31",
    "2021-01-04",
    "2021-01-05",
    "2021-01-11",
    "2021-02-01",
]
DAYS += ["2021-03-08", "2021-03-14", "2021-03-15"]
OFFSETS_MS = [
    -1500,
    -1,
    0,
    999,
    100_000,
    30 * MINUTE_MS,
    HOUR_MS + 1,
    150 * MINUTE_MS,
    DAY_MS // 2,
]

# Raw JSON literals, some of them invalid.
JSON_VALUES = (
    '0 -0 7 7.0 7.00 7.5 -0.5 0.49 238.5 59.50 1e3 1E+2 15e-1 70e-1 0e9 1e-400 1e400 "7" "7.0" '
    '"1e2" "07" "+7" "1,5" "" "seven" "\\u0037" "NaN" 2147483647 2147483648 -2147483648 '
    "9223372036854775807 9223372036854775808 999999999999999999.4 999999999999999999.5 "
    '7.0000000000000000000000000000000000000000001 true null [] [1,"]"] {"ts":1} "a}{b" '
    '"\\"\\\\\\/" "\\ud83c\\udfb5" "\\x" NaN 07 +7 .5 7. \'a\''
).split() + ['" 7"', '"7\\n"', '{"a": [1.50, null]}', '"a\tb"']
JSON_VALUES += [
    json.dumps("é" * n, ensure_ascii=escape) for n in (100, 101) for escape in (0, 1)
]

# Templates for raw JSON bodies; "@" is a placeholder for one valid object.
BODY_TEMPLATES = [
    "",
    " \t",
    "@@",
    " @ @\t@ ",
    "@,@",
    "@x",
    "x@",
    "[@]",
    "@}",
    "@{",
    "@ 7",
    "@null",
    "{}",
]
BODY_TEMPLATES += [
    '{"ts":1,}',
    '{"ts" 1}',
    "{ts:1}",
    '{"ts":1,"a":[}',
    '{"t\\u0073":1}',
    '{"TS":1}',
]
BODY_TEMPLATES += [
    '{ "ts" : 1 , "x" : { "ts" : 2 } }',
    '{"ts":1,"ts":1}',
    "\xa0@",
    "@/**/",
    "null",
    "text",
]


def make_nested_json(depth: int, innermost: str = '"]"') -> str:
    """Build a JSON object with alternating arrays and objects nested ``depth`` levels deep."""
    for level in range(depth - 1):
        innermost = f'{{"k": {innermost}}}' if level % 2 else f"[1, {innermost}]"
    return f'{{"extra": {innermost}, "ts": 6, "year": 6, "auth": [ 1.50,"\\"" ], "title": {{ }}}}'


for deep in (64, 65, 2000):
    BODY_TEMPLATES += [
        make_nested_json(deep),
        f"@ {make_nested_json(deep)}@",
        make_nested_json(deep)[:-1],
        f"{make_nested_json(deep)}]",
    ]
    BODY_TEMPLATES += [
        make_nested_json(deep, "x"),
        make_nested_json(deep, "[1}"),
        f"{make_nested_json(deep)} 7",
        f"[{make_nested_json(deep)}]",
    ]
for arrays in ("[" * 99 + "]" * 99, "[" * 101 + "]" * 101):
    BODY_TEMPLATES.append(f'{{"ts":1,"song":{arrays},"artist_id":{arrays}}}')


def events(rng: Random, count: int) -> list[dict]:
    choice = rng.choice
    rows = [
        make_event(
            artist=choice(NAMES),
            song=choice(TITLES),
            length=choice(LENGTHS),
            page=choice(PAGES),
            userid=choice(USERS),
            firstname=choice(["Kim"] * 8 + ["", None]),
            lastname=choice(["Lee"] * 8 + ["Roe", None]),
            gender=choice(["X"] * 8 + ["F", None]),
            level=choice(["free", "free", "paid", "paid", "Paid", None]),
            location=choice(["Hill, North", "hill, North", "", None]),
            sessionid=choice([1, 1, 2, 2**40, None]),
            iteminsession=choice([0, 1, None]),
            status=choice([200, 399, 400, None]),
            ts=to_epoch_ms(choice(DAYS)) + choice(OFFSETS_MS),
            useragent=choice(USER_AGENTS),
        )
        for _ in range(count)
    ]
    near_duplicates = [
        {**row, column: "x"} for row in rows[:20] for column in ("auth", "method")
    ]
    return rows + near_duplicates + rng.choices(rows, k=count // 10)


def make_skewed_events(count: int, seed: int = 2) -> list[dict]:
    """Generate one skewed session, sized by ``count``, with many level changes, plus normal ones."""
    rng = Random(seed)
    skewed_session = [
        row
        | {
            "userid": "1",
            "sessionid": 1,
            "ts": row["ts"] + rng.randrange(1000) * 50_000,
        }
        for row in events(rng, count)
    ]
    return skewed_session + skewed_session[:1] * (count // 2) + events(rng, 500)


def records(rng: Random, count: int, id_prefix: str = "S") -> list[dict]:
    choice = rng.choice
    rows = [
        make_song_record(
            song_id=choice([f"{id_prefix}{n}" for n in range(16)] + ["", None]),
            artist_id=choice([f"A{id_prefix}{n}" for n in range(12)] + ["", None]),
            artist_name=choice(NAMES),
            title=choice(TITLES),
            duration=choice(LENGTHS),
            artist_location=choice(["Hill", "Vale", "", None]),
            artist_latitude=choice(["1.50", "2", "", None]),
            artist_longitude=choice(["-3", "4", "", None]),
            year=choice([-1, 0, 1999, 2000, 2011, None]),
            num_songs=choice([1, None]),
        )
        for _ in range(count)
    ]
    return rows + rng.choices(rows, k=count // 5)


def make_json_bodies(rows: list[dict], keys) -> list[str]:
    """Build JSON bodies from the rows, every key/value combination and every body template."""
    serialized_rows = [
        json.dumps(dict(zip(keys, row.values())), default=float) for row in rows
    ]
    ts_suffixes = {key: "" if key == "ts" else ',"ts":1609459200000' for key in keys}
    edge_cases = [
        f'{{"{key}":{value}{ts_suffixes[key]}}}'
        for key in keys
        for value in JSON_VALUES
    ]
    pairs = [first + second for first, second in zip(edge_cases[::7], edge_cases[3::7])]
    return (
        serialized_rows
        + edge_cases
        + pairs
        + [template.replace("@", '{"ts":5}') for template in BODY_TEMPLATES]
    )


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    staged_events = events(rng, 900)
    staged_records = records(rng, 90)
    incoming_records = records(rng, 30) + records(rng, 40, "N") + staged_records[:10]
    log_dirs = ["logs/2021/01/01/", "logs/2021/01/02/", "logs/2021/", "/", ""]
    short_title_events = [row for row in staged_events if len(row["song"] or "") < 100]
    log_lines = enumerate(make_json_bodies(short_title_events[:200], LOG_KEYS))
    song_files = enumerate(
        make_json_bodies(staged_records, list(staged_records[0]))
        + ['{\n"year":\r\n1\n}\n']
    )
    return {
        "staging_events": staged_events,
        "staging_songs": staged_records,
        "new_events": [row | {"ts": row["ts"] + 1000} for row in events(rng, 100)[:60]]
        + [row for row in staged_events[:80] if row["ts"] > to_epoch_ms("2021-01-10")]
        + [make_event(userid="new", ts=to_epoch_ms("2021-03-22"))] * 2,
        "new_songs": [
            row | {"received_at": datetime(2021, 3, 14, rng.choice([1, 2, 3]), 30)}
            for row in incoming_records
        ],
        "log_lines": [
            {
                "file_path": f"{log_dirs[min(i // 150, 4)]}{i // 50}.json",
                "line_no": i % 50 + 1,
                "body": body,
            }
            for i, body in log_lines
        ],
        "song_files": [
            {"file_path": f"songs/{'A/' * (i % 3)}{i}.json", "body": body}
            for i, body in song_files
        ],
    }
