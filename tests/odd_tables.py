"""Small input tables sampled from edge-case values. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import NOW, sha

SHAS = [
    *map(sha, range(60)),
    None,
    "",
    "abc",
    sha(1).upper(),
    sha(2) + "\n",
    f" {sha(3)}\u00a0",
    sha(4) + "\r",
]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    " ann ",
    "Ann\t",
    "Bo",
    "Cy",
    "Dee",
    "root",
    "Unknown",
    "李\u3000",
    "\x1f",
]
EMAILS = [
    *(
        None,
        "",
        " ",
        "ann@example.com",
        " ANN@example.com ",
        "ann@example.com\n",
        "É@example.org",
        "cy",
        "a@",
    ),
    *(
        "a@b@c",
        "bo@users.noreply.github.com",
        "x@GITHUB.COM",
        "x@pythonXorg",
        "x@python\norg",
        "x[bot]@a.b|c",
    ),
]
MESSAGES = [
    *(
        None,
        "",
        " \u00a0",
        "Merge pull request #12",
        "  EMERGENCY exit  ",
        "Improve #٣",
        "\tFix #x\n",
        "a\u2003b\x1cc",
    ),
    *(
        "PULL REQUEST",
        "🙂" * 49,
        "x" * 50,
        "y " * 100,
        "z" * 199,
        "\u200bzero width\x85",
    ),
]
DATE_STRINGS = [
    *(
        None,
        "",
        "unknown",
        "2025-02-30T10:00:00Z",
        "2025-06-01 10:00:00Z",
        "2025-06-01t10:00:00z",
        "2025-06-01",
    ),
    *(
        "2025-06-01T10:00:00",
        "2025-06-01T24:00:00Z",
        "2025-06-01T10:00:00Z\n",
        "2025-06-01T10:00:00+0200",
    ),
    *(
        "2025-03-09T02:30:00Z",
        "2025-06-30T23:59:59.123456789Z",
        "2025-06-29T00:10:00+05:30",
        "1969-12-31T23:59:59.5Z",
    ),
    *(
        "2025-06-30T16:20:00-07:00",
        "2025-06-23T23:30:00Z",
        "2025-06-23T23:29:59.999999Z",
        "2037-01-01T00:00:00Z",
    ),
]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    datetime(2037, 1, 1, tzinfo=UTC),
    *(
        datetime(2025, 6, day, hour, 59, 59, tzinfo=UTC)
        for day in (6, 7, 8)
        for hour in (0, 8, 9, 17, 18, 23)
    ),
]
LOAD_TIMESTAMPS = [
    *(
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 5, 31, 23, 59, 59, 999_999),
        datetime(2025, 6, 1),
    ),
    *(
        datetime(2025, 6, 29),
        datetime(2025, 6, 29, 0, 0, 0, 1),
        datetime(2025, 6, 30),
        datetime(2025, 7, 1, 1),
    ),
]
REPOSITORIES = [None, "", "unknown", "org/app", "org/app", "org/app", "Org/App"]
SNAPSHOTS = [
    "github-commits-multi/2025-06-01/06-00-00.json",
    "github-commits-multi/2025-06-02/06-00-00.json",
    "github-commits-multi/2025-06-04/06-00-00.json",
    "github-commits-multi/2025-06-04/07-00-00.json",
    "github-commits/2025-06-02/06-00-00.json",
    "github-commits/2025-06-09/06-00-00.json",
    "github-commits-multi-trial/2025-06-30/06-00-00.json",
]
TEXT_LINES = [
    *(
        "",
        "Traceback:",
        "  ERROR in step",
        "[1, 2]",
        "null",
        '{"level": "error", "message": "cut',
    ),
    *(
        "{'level': 'error'}",
        r'{"level": "\u0045rror", "message": "escaped"}',
        '{"level": "error", "n": 01}',
    ),
    *(
        '{"level": "error"} and more',
        '{"level": "error"}{"level": "info"}',
        '{"Level": "error"}',
        " {} ",
    ),
    *(
        "2025-06-30 23:10:00 | INFO | Starting Load",
        "2025-06-31 10:00:00 | ERROR | Starting ",
    ),
    *(
        "2025-06-30 23:10:00 | ERROR | Completed Successfully",
        "2025-03-09 02:30:00 | INFO | a | b\nc",
    ),
    *(
        "2025-06-30 24:00:00 | INFO | Data Quality Validation Completed Successfully",
        "2025-06-30 23:10:00 | X | ",
    ),
    *("2025-06-30 23:10:00 | error | small letters", "2025-06-30 23:10:00 | ERROR |"),
]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    object_names = [*SNAPSHOTS, "github-commits-multi/2025-06-03/00-00-00.json"]
    return {
        "commit_pages": _random_pages(rng),
        "snapshot_objects": [
            {"object_name": name, "last_modified": NOW + timedelta(days=days)}
            for name, days in zip(object_names, [3, 3, 1, 0, 0, 9, 9, 2], strict=True)
        ],
        "commit_docs": [_random_stored_document(rng, index) for index in range(400)],
        "commit_rows": _add_duplicates(
            rng, [_random_flat_commit(rng) for _ in range(300)]
        ),
        "container_logs": _add_duplicates(
            rng, [_random_log_line(rng, entry_id) for entry_id in range(600)]
        ),
        **_random_tracking_tables(rng),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _random_flat_commit(rng: random.Random) -> dict:
    person_fields = {
        f"{role}_{field}": rng.choice(values)
        for role in ("author", "committer")
        for field, values in (("name", NAMES), ("email", EMAILS), ("date", TIMESTAMPS))
    }
    load_index = rng.randrange(len(LOAD_TIMESTAMPS))
    return {
        "commit_sha": rng.choice(SHAS),
        **person_fields,
        "commit_message": rng.choice(MESSAGES),
        "comment_count": rng.choice([None, -1, 0, 0, 3]),
        "source_repository": rng.choice([*REPOSITORIES, f"loaded/{load_index}"]),
        "num_parents": rng.choice([None, 0, 1, 2, 3]),
        "loaded_at": LOAD_TIMESTAMPS[load_index],
        "source": "github_api",
    }


def _random_document(rng: random.Random) -> dict:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def make_person() -> object:
        return maybe_null(
            {
                "name": rng.choice(NAMES),
                "email": rng.choice(EMAILS),
                "date": rng.choice(DATE_STRINGS),
            }
        )

    commit = {
        "author": make_person(),
        "committer": make_person(),
        "message": rng.choice(MESSAGES),
    }
    return {
        "sha": rng.choice(SHAS),
        "commit": maybe_null({**commit, "comment_count": rng.choice([None, -1, 0, 2])}),
        "parents": maybe_null(
            [
                maybe_null({"sha": rng.choice(SHAS)})
                for _ in range(rng.choice([0, 1, 1, 2, 3]))
            ]
        ),
    }


def _random_stored_document(rng: random.Random, index: int) -> dict:
    snapshot = rng.choice([*SNAPSHOTS, "github-commits-multi/2025-07-07/unlisted.json"])
    provenance = {
        "record_id": index - 20,
        "object_name": snapshot,
        "source_repository": rng.choice(REPOSITORIES),
    }
    return {**provenance, **_random_document(rng)}


def _random_pages(rng: random.Random) -> list[dict]:
    invalid_elements = [
        None,
        7,
        "text",
        [{"sha": "inner"}],
        {},
        json.dumps({"sha": "quoted"}),
        {"commit": "x", "sha": "a"},
    ]
    invalid_elements += [
        {"parents": parents, "sha": "b"}
        for parents in ("x", {"sha": "c"}, [1, {"sha": "d"}, [], "e"])
    ]

    def make_body() -> str | None:
        elements = [
            _random_document(rng) for _ in range(rng.randrange(5))
        ] + rng.sample(invalid_elements, rng.randrange(3))
        valid_json = json.dumps(
            elements, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )
        malformed_bodies = [
            None,
            "",
            valid_json[:-1],
            valid_json + "]",
            valid_json + " x",
            '{"sha": "a"}',
            "<html>",
            "null",
            "['a']",
        ]
        return (
            f" {valid_json}\n" if rng.random() < 0.7 else rng.choice(malformed_bodies)
        )

    return [
        {
            "request_id": request_id,
            "repository": f'org/"{rng.randrange(40)}"',
            "fetched_at": rng.choice(TIMESTAMPS[1:]),
            "status_code": rng.choice([200, 200, 200, 200, 304, 399, 400, 503, None]),
            "body": make_body(),
        }
        for request_id in range(120)
    ]


def _random_log_line(rng: random.Random, entry_id: int) -> dict:
    fields = {
        "level": rng.choice(
            [None, "INFO", "error", "Error", "", 3, "3", True, {"level": "error"}]
        ),
        "message": rng.choice(
            [None, 1.5, "1.5", ["x"], "Completed successfully", "é 12", *TEXT_LINES]
        ),
        "time": rng.choice([*DATE_STRINGS, 1751327000]),
        "context": {"level": "error", "time": "2020-01-01T00:00:00Z"},
    }
    json_line = json.dumps(
        dict(rng.sample(list(fields.items()), rng.choice([2, 3, 4])))
    )
    container_names = [
        None,
        "",
        "/Analytics",
        "/kiosk",
        "analytics-dbt",
        "//my-pipeline\n2",
        *["/analytics-pipeline"] * 3,
    ]
    return {
        "entry_id": entry_id,
        "container_id": rng.choice("aaabc"),
        "container_name": rng.choice(container_names),
        "image": rng.choice([None, "jobs:1"]),
        "stream": rng.choice(["stdout", "stderr"]),
        "arrived_at": NOW
        - timedelta(seconds=rng.choice([0, 1800, 1800, 3600, rng.uniform(0, 5000)])),
        "line": rng.choice([json_line, rng.choice(TEXT_LINES)]),
    }


def _random_tracking_tables(rng: random.Random) -> dict[str, list[dict]]:
    def random_timestamp() -> datetime:
        return NOW - timedelta(
            hours=rng.randrange(12) * 7, microseconds=rng.choice([0, 1])
        )

    uuids = [sha(index)[:32] for index in range(90)]
    runs = [
        {
            "run_uuid": uuid,
            "experiment_id": rng.choice([1, 1, 1, 2, 99]),
            "status": rng.choice(
                ["FINISHED", "FINISHED", "FINISHED", "FAILED", "finished"]
            ),
            "start_time": random_timestamp(),
            "end_time": rng.choice([None, random_timestamp()]),
        }
        for uuid in uuids[:80]
    ]
    metric_values = [
        float("nan"),
        -0.0,
        0.0,
        0.5,
        0.52,
        0.5200001,
        0.54,
        0.7,
        0.72,
        1.0,
        7.0,
        -3.0,
    ]
    metric_keys = ["test_f1", "test_f1", "test_accuracy", "train_accuracy", "TEST_F1"]
    metrics = dict.fromkeys(
        (
            rng.choice(uuids),
            rng.choice(metric_keys),
            rng.choice(metric_values),
            random_timestamp(),
        )
        for _ in range(400)
    )
    return {
        "experiments": [
            {"experiment_id": experiment_id, "name": name, "lifecycle_stage": "active"}
            for experiment_id, name in enumerate(["unused", "main", "Main"])
        ],
        "training_runs": runs,
        "run_metrics": [
            dict(zip(["run_uuid", "key", "value", "logged_at"], row, strict=True))
            for row in metrics
        ],
        "run_params": [
            {"run_uuid": uuid, "key": key, "value": rng.choice(["", "None", "10"])}
            for uuid in uuids[5:]
            for key in rng.sample(
                ["model_type", "n_estimators", "max_depth", "note"], 3
            )
        ],
    }
