"""Generate input tables made up mostly of edge cases: ties, nulls, duplicates, hot keys and malformed JSON.

All data, including the corrupt values, is synthetic.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import timedelta
from pathlib import Path
from random import Random

from catalake.sources.inputs import RECORD_TABLES
from tests.samples import (
    append_input_files,
    day,
    envelope,
    make_hit,
    make_landed_file,
    morning_timestamp,
)

_DAYS = [day(number) for number in (1, 2, 2, 2, 4, 8, 9, 11, 16)]
_NAMES = [
    None,
    "",
    " ",
    "acme",
    "acme",
    "acme",
    " ACME ",
    "\tacme",
    "Zoë",
    "unknown",
    "😀",
    "\uff5e",
    'a,"b"\n\\',
]
_TIMES = [
    None,
    "",
    "n/a",
    "2025",
    "31/01/2025",
    "2025-13-01T00:00:00Z",
    "2025-02-30",
    "2024-12-31",
    "2024-12-31T23:59:59",
    "2024-12-31T23:30:00-01:00",
    "2025-01-01T00:30:00Z",
    "2025-01-01T00:30:00Z",
    "2025-01-01T05:00:00.123456+05:30",
]
_COUNTS = [None, 0, 1, 5, 5, 5, 100, 101, 101, 999, 1000, 10_000, 2**40]
_FLAGS = [None, True, False]
_MODEL_IDS = [
    None,
    "",
    "bare",
    "a/b/c",
    " a/0",
    "m" * 300,
    *["a/0"] * 8,
    *(f"a/{number}" for number in range(12)),
]
_PAPER_IDS = [
    None,
    "",
    "7v",
    "x/1v2",
    *["x/1v1"] * 20,
    *(f"x/{number}v1" for number in range(60)),
]
_CATEGORIES = [
    None,
    "",
    "cs.AI",
    "cs.AI",
    " cs.ai ",
    "cs.LG",
    "cs.CL",
    "cs.CV",
    'a"b\\c',
    "c" * 300,
]
_TASKS = [
    None,
    "",
    "translation",
    "translation",
    " Translation ",
    "text-to-image",
    "robotics",
]


class _ListOf(tuple):
    """Candidate elements for an array field. The generated array may also be null or empty."""


_FIELDS = {
    "repos": {
        "repo_id": [None, 0, -1, 2**40, *[7] * 10, *range(25)],
        "name": _NAMES,
        "full_name": [*_NAMES, "r" * 300],
        "description": _NAMES,
        **dict.fromkeys(
            ("stars", "forks", "watchers", "open_issues", "size_kb"), _COUNTS
        ),
        "language": [
            None,
            "",
            "Python",
            "Python",
            " PYTHON ",
            "Go",
            "Rust",
            "Unknown",
            "Élan",
        ],
        "topics": _ListOf(
            [
                None,
                "",
                "ai",
                "nlp",
                "nlp",
                "NLP",
                " ai",
                "😀😀",
                "😀😀😀",
                "vision",
                "t" * 101,
            ]
        ),
        "owner_login": _NAMES,
        "owner_type": [None, "Organization", "Organization", "organization", "User"],
        **dict.fromkeys(("created_at", "updated_at", "pushed_at"), _TIMES),
        "is_fork": _FLAGS,
        "license": [None, "", "MIT", "MIT"],
    },
    "models": {
        "model_id": _MODEL_IDS,
        "author": _NAMES,
        "model_name": _NAMES,
        "pipeline_tag": _TASKS,
        "downloads": _COUNTS,
        "likes": _COUNTS[:-1],
        "tags": _ListOf(
            [
                None,
                "",
                "en",
                "en",
                "region:us",
                "Region:us",
                "deploy:",
                "paper:",
                "paper:1",
                "paper:7v",
                "paper:404",
            ]
            + [
                f"base_model:{name}"
                for name in ("", "a/0", "a/1", "a/2", "a/3", "gone")
            ]
        ),
        "library_name": _NAMES,
        **dict.fromkeys(("created_at", "last_modified"), _TIMES),
        "private": _FLAGS,
        "gated": [None, "false", "auto"],
    },
    "papers": {
        "paper_id": _PAPER_IDS,
        "title": [
            None,
            "",
            "Ten chars!",
            "Eleven char",
            " $x$ ",
            "On \\emph{two\nlines} $a\nb$ for $5",
            "😀" * 11,
        ],
        "summary": _NAMES,
        "authors": _ListOf([*_NAMES, "Ada", "Bo", "Cy", "a" * 300]),
        "primary_category": _CATEGORIES,
        "categories": _ListOf(_CATEGORIES),
        "published": [*_TIMES, *_TIMES[-6:] * 3],
        "updated": _TIMES,
        "doi": [None, "", "10.1/x"],
    },
}

_PAYLOADS = {
    "repos": {
        "id": [None, "3", 1.5, *[7] * 20, *range(300)],
        "full_name": _NAMES,
        "owner": [
            None,
            {},
            {"login": None},
            {"login": " Acme", "type": "Organization", "id": 1},
        ],
        "license": [None, {}, {"spdx_id": "MIT"}],
        **dict.fromkeys(("stargazers_count", "forks_count", "size"), _COUNTS),
        "fork": _FLAGS,
        "unused": [{"topics": ["nested"], "size": 1}],
        **{key: _FIELDS["repos"][key] for key in ("language", "topics", "created_at")},
    },
    "models": {
        "modelId": [*_MODEL_IDS, *(f"b/{number}" for number in range(300))],
        "id": _MODEL_IDS,
        "createdAt": _TIMES,
        "gated": [None, False, True, "manual"],
        **{
            key: _FIELDS["models"][key]
            for key in ("downloads", "likes", "tags", "private")
        },
    },
    "papers": {
        "entry_id": [*_PAPER_IDS, *(f"y/{number}" for number in range(300))],
        "summary": [None, "", "😀" * 501],
        "authors": _ListOf([{"name": "Ada"}, {"name": "Zoë"}, {"name": None}, {}]),
        **{
            key: _FIELDS["papers"][key]
            for key in (
                "title",
                "primary_category",
                "categories",
                "published",
                "updated",
            )
        },
    },
    "datasets": {"id": [1, 2]},
}


def write_edge_case_inputs(folder: Path, seed: int = 0) -> str:
    """Write all five input tables and return the data directory."""
    rng = Random(seed)
    records_by_table = {
        table: _with_duplicates(rng, _generate_records(rng, source))
        for source, table in RECORD_TABLES.items()
    }
    return append_input_files(
        folder,
        search_hits=_with_duplicates(rng, _generate_hits(rng)),
        landed_files=_generate_landed_files(rng),
        **records_by_table,
    )


def _sample_fields(
    rng: Random, field_choices: Mapping[str, Sequence], missing_rate: float = 0.0
) -> dict:
    def sample_value(choices: Sequence) -> object:
        if isinstance(choices, _ListOf):
            return (
                rng.choices(choices, k=rng.randrange(6)) if rng.random() < 0.9 else None
            )
        return rng.choice(choices)

    if rng.random() < 0.02:
        return {}
    return {
        name: sample_value(choices)
        for name, choices in field_choices.items()
        if rng.random() >= missing_rate
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=30) + [rng.choice(rows)] * 30
    return rng.sample(rows, len(rows))


def _corrupt_json(rng: Random, text: str) -> str:
    return rng.choice(
        [
            "",
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            text * 2,
            f"[{text}]",
            "<html>",
            "null",
        ]
    )


def _generate_records(rng: Random, source: str) -> list[dict]:
    records = []
    for record_id in range(300):
        batch_date = rng.choice(_DAYS)
        ingested_at = morning_timestamp(batch_date) + timedelta(
            minutes=rng.choice([-361, 0, 0, 59, 60, 1079, 1080, 9000])
        )
        records.append(
            {
                "record_id": record_id,
                "batch_date": batch_date,
                "ingested_at": ingested_at,
            }
        )
    return [record | _sample_fields(rng, _FIELDS[source]) for record in records]


def _generate_hits(rng: Random) -> list[dict]:
    hits = []
    for hit_id in range(800):
        source = rng.choice(list(_PAYLOADS))
        batch_date = rng.choice([day(1), day(3), *[day(4)] * 4])
        text = json.dumps(
            _sample_fields(rng, _PAYLOADS[source], 0.1), ensure_ascii=rng.random() < 0.5
        )
        payload = _corrupt_json(rng, text) if rng.random() < 0.1 else text
        if (source, batch_date) != ("models", day(3)):
            hits.append(
                make_hit(
                    hit_id,
                    source,
                    payload,
                    batch_date,
                    rng.choice(["cs.AI", " cs.lg", ""]),
                )
            )
    return hits


def _generate_landed_files(rng: Random) -> list[dict]:
    mixed_type_choices = {
        "stars": [*_COUNTS, "12", "1.2k"],
        "downloads": [*_COUNTS, "1200", "n/a"],
        "gated": [True, False, "auto"],
    }
    file_keys = [
        (collector_id, source, day(n))
        for collector_id in (1, 2, 9)
        for source in _PAYLOADS
        for n in (1, 2, 5)
    ]
    files = []
    for file_id, (collector_id, source, batch_date) in enumerate(
        rng.sample(file_keys, 30)
    ):
        field_choices = _FIELDS.get(source, {}) | mixed_type_choices
        records = [
            _sample_fields(rng, field_choices, 0.1)
            for _ in range(rng.choice([0, 9, 10, 49, 50, 50, 51]))
        ]
        declared_count = rng.choice([len(records), len(records), 3, None, "50", 1.5])
        body = envelope(source, records, batch_date, record_count=declared_count)
        invalid_date_body = envelope(
            source, records, batch_date=rng.choice([None, "n/a"])
        )
        bodies = [
            *[body] * 8,
            *[invalid_date_body] * 2,
            *[_corrupt_json(rng, body)] * 2,
            "{}",
            '{"records": null}',
        ]
        files.append(
            make_landed_file(
                file_id, source, rng.choice(bodies), batch_date, collector_id
            )
        )
    return files
