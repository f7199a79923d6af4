"""Generate a small random catalogue from a few edge-case values to cover their combinations.

All data is synthetic, including the malformed JSON and the corrupt dump lines.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from kinolake.sources.schemas import DOCUMENT
from tests.support import utc

TITLES = [
    *[
        "Night Train",
        "night  train ",
        "NIGHT TRAIN",
        "Night Trains",
        "Nigt Train",
        "Right Train",
    ],
    *[
        '"Unclosed',
        '"Quoted"',
        " padded ",
        "back\\slash",
        "#hash",
        "a",
        "b",
        "ab",
        "...",
        " ",
    ],
    *["Café", "Café", "CAFÉ", "夜行", "\U0001f3ac cut", "～ cut", None],
]
GENRES = [
    "Drama",
    "Drama,Comedy",
    "Comedy,Drama,Drama",
    "Action,,War",
    " Drama",
    ",",
    None,
]
REGIONS = ["US", "US", "US", "GB", "NA", None]
LANGUAGES = ["en", "en", "en", "EN", "fr", None]
YEARS = [2021] * 8 + [2020, 2020, 2019, 2015, 2012, 2011, 1999, None]
RATINGS = [1.0, 6.5, 6.5, 7.1, 10.0, None]
VOTES = [0, 5, 5, 5, 120, 120, 9000, 2**31 - 1, None]
AMOUNTS = [0, 0, -5, 1, 1000, 1000, 250_000, 3 * 2**31, None]
DATES = [
    *[
        "2021-03-04",
        "2021-03-30",
        "2020-02-29",
        "2022-12-31",
        "1582-10-10",
        "0001-01-01",
    ],
    *[
        "2021-02-29",
        "0000-01-01",
        "2021-3-4",
        "2021",
        " 2021-03-04",
        "2021-03-04\n",
        "",
        None,
    ],
]
CHARACTERS = [
    *[
        '["Ann"]',
        '["Ann","Ann",""]',
        ' [ "Ann, Jr." , "\\u0041nn" ] ',
        '["Say \\"hi\\""]',
        "[]",
    ],
    *['["Ann', '["Ann",1]', '"Ann"', "['Ann']", '["Ann"] x', '[["Ann"]]', None],
]
CATEGORIES = [
    "actor",
    "actor",
    "actress",
    "director",
    "director",
    "writer",
    "Actor",
    None,
]
OVERVIEWS = [
    "A train at night.",
    "A plane at night.",
    'Line one\n"two"\t\\',
    "夜",
    "",
    None,
]
MIDNIGHT = utc("2022-05-08 00:00")


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all input tables.

    The first title and the first person are hot keys, each with about a third of the rows.
    """
    rng = Random(seed)
    pick = rng.choice
    title_ids = [f"tt{number}" for number in rng.sample(range(1, 2000), 90)]
    name_ids = [f"nm{number}" for number in rng.sample(range(1, 2000), 40)]

    def pick_skewed_id(ids: list[str]) -> str:
        return ids[0] if rng.random() < 0.3 else pick([*ids, ids[0][:2] + "0"])

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    def make_title(tconst: str) -> tuple:
        title_type = pick(["movie"] * 12 + ["Movie", "short", None])
        adult = pick([0] * 14 + [1, 1992, None])
        runtime = pick([0, 1, 90, 90, 20000, None])
        names = rng.choices(TITLES, k=2)
        return (
            tconst,
            title_type,
            *names,
            adult,
            pick(YEARS),
            None,
            runtime,
            pick(GENRES),
        )

    def make_aka(ordering: int) -> tuple:
        locale = pick(REGIONS), pick(LANGUAGES)
        metadata = pick(["working", "display", None]), None, pick([0, 1, None])
        return (pick_skewed_id(title_ids), ordering, pick(TITLES), *locale, *metadata)

    def make_credit(ordering: int) -> tuple:
        role = pick(CATEGORIES), pick(["story", None]), pick(CHARACTERS)
        return (
            pick_skewed_id(title_ids[:70]),
            ordering,
            pick_skewed_id(name_ids),
            *role,
        )

    def make_person(nconst: str) -> tuple:
        known_for = ",".join(
            pick([*title_ids[:6], "", " tt1", "tt0"]) for _ in range(4)
        )
        name = pick(["Kim Lee", "Kim Lee", '"Ace', " O\\Neil ", None])
        return (
            nconst,
            name,
            pick([1950, 1980, None]),
            None,
            "actor",
            pick([known_for, None]),
        )

    def make_document() -> dict:
        companies = [
            {"id": pick([1, 2, 3, None]), "name": pick("AB")} for _ in range(3)
        ]
        return {
            "id": pick([*range(60), 2**40, None]),
            "imdb_id": pick(
                [pick_skewed_id(title_ids)] * 8 + ["", " tt1", "TT1", None]
            ),
            "revenue": pick(AMOUNTS),
            "budget": pick(AMOUNTS),
            "overview": pick(OVERVIEWS),
            "popularity": pick([0.0, 1e-7, 12.5, None]),
            "release_date": pick(DATES),
            "status": pick(["Released", "", None]),
            "vote_average": pick([0.0, *RATINGS]),
            "vote_count": pick(VOTES),
            "title": pick(TITLES),
            "production_companies": pick([companies, companies, [None], [], None]),
            "belongs_to_collection": (
                companies[0] if companies[0]["name"] == "A" else None
            ),
        }

    def make_crawl_file(number: int) -> tuple:
        fields = {
            name: value for name, value in make_document().items() if rng.random() < 0.9
        }
        fields["extra"] = {"id": 1, "revenue": 2}
        if rng.random() < 0.4:
            fields[pick(DOCUMENT.names)] = pick(
                ["unknown", "12", True, 1.5, [1], {"a": 1}]
            )
        body = json.dumps(
            fields, indent=pick([None, 2]), ensure_ascii=pick([True, False])
        )
        truncated = body[: rng.randrange(len(body))]
        malformed = [truncated, body + "}", f"[{body}]", body * 2, "", "null"]
        body = pick([body] * 20 + malformed + ['{"status_code": 404}'])
        return (
            f"crawl/{number}.json",
            MIDNIGHT + timedelta(hours=pick(range(4))),
            body,
        )

    def make_rating_update(update_id: int) -> tuple:
        day = MIDNIGHT + timedelta(days=pick([0, 0, 0, 1, 1, 15]))
        minutes = 30 * pick(range(-9, 15))
        observed_at = day + timedelta(minutes=minutes, microseconds=pick([0, 0, 0, 1]))
        delay = timedelta(hours=pick([0, 0, 1, 7, 24, 25, 120]))
        tconst = pick_skewed_id(title_ids[: pick([4, 40])])
        return (
            update_id,
            tconst,
            pick(RATINGS),
            pick(VOTES),
            observed_at,
            observed_at + delay,
        )

    def make_dump_line(row: tuple) -> str:
        fields = [pick(["\\N", ""]) if value is None else str(value) for value in row]
        if rng.random() < 0.3:
            fields[pick([0, 2, 4, 5, 7])] = pick(
                ["x", "-1", " 1", "007", "1234567890", "٣", ""]
            )
        return "\t".join(
            pick([fields] * 10 + [fields[:-1], [*fields, ""], [""], ["tconst", "x"]])
        )

    def to_change_events(records: list[tuple]) -> list:
        rows = []
        for change_id, record in enumerate(rng.sample(records, len(records))):
            received_at = MIDNIGHT + timedelta(
                days=pick(range(-6, 1)), hours=pick([5, 7])
            )
            rows.append((change_id, received_at, rng.random() < 0.3, *record))
        return add_duplicates(rows)

    def make_change_feed(
        existing: list[tuple], key_length: int, new: list[tuple]
    ) -> list:
        selected = rng.sample(existing, 25) + new
        updated = [
            row[:key_length] + pick(existing)[key_length:] for row in selected[5:] * 2
        ]
        return to_change_events(selected + updated)

    titles = [(title_ids[0], "movie", "Night Train", None, 0, 2021, None, 90, "Drama")]
    titles += [make_title(tconst) for tconst in title_ids[1:]]
    changed_titles = [
        make_title(tconst) for tconst in [*title_ids[:15], "tt5000", "tt5001"]
    ]
    next_dump = add_duplicates(titles[:80] + changed_titles)
    tables = {
        "title_basics": titles,
        "title_akas": add_duplicates([make_aka(ordering) for ordering in range(400)]),
        "title_ratings": [
            (t, pick(RATINGS), pick(VOTES)) for t in [*title_ids[:75], "tt0"]
        ],
        "title_principals": add_duplicates(
            [make_credit(ordering) for ordering in range(900)]
        ),
        "name_basics": [make_person(nconst) for nconst in name_ids],
        "tmdb_raw": add_duplicates([{}, *[make_document() for _ in range(220)]]),
        "tmdb_files": [make_crawl_file(number) for number in range(150)],
        "rating_updates": add_duplicates(
            [make_rating_update(update_id) for update_id in range(400)]
        ),
        "title_dump_lines": [
            (3 * n, make_dump_line(row)) for n, row in enumerate(next_dump)
        ],
    }
    return tables | {
        "aka_changes": make_change_feed(
            tables["title_akas"], 2, [make_aka(n) for n in range(400, 440)]
        ),
        "credit_changes": make_change_feed(
            tables["title_principals"], 2, [make_credit(n) for n in range(900, 930)]
        ),
        "name_changes": make_change_feed(
            tables["name_basics"], 1, [make_person("nm0"), make_person("nm5000")]
        ),
    }
