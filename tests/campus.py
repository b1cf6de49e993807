"""Small test datasets. All names, comments and malformed objects are synthetic."""

from datetime import datetime, timedelta
from random import Random

from peerlake.functions.tsv import HEADER

AS_OF = datetime(2025, 3, 31, 12)
WINDOW_START = datetime(2024, 11, 30, 12)
TICK = timedelta(microseconds=1)
MAX_ID = 2**63 - 1

EDGE_CASE_TEXTS = [
    *(None, "", " ", " \t\r\n", "\u00a0", "NULL", "None", "\\N", '"quoted", it\'s'),
    *(
        "tab\there",
        "line\nbreak",
        "return\r",
        "both\r\n",
        "\n",
        "\u2028\x85\x0b\x0c",
        "nul\x00",
    ),
    *(
        "\\",
        "ends in \\",
        "\\\n",
        "\\\\\n",
        "\\\t\\",
        "\\" * 301,
        "\\n\\t",
        "\x01",
        "\x01m\x01n",
    ),
    *(
        "Looks good",
        "looks   GOOD ",
        "İstanbul \u212aelvin ÉTÉ",
        "e\u0301",
        "😀 \uffff",
        "中文",
    ),
    *(
        "Please add a source to the second part.",
        "please  add a source to the SECOND part.\n",
    ),
]
EDGE_CASE_COURSE_NAMES = [
    *(
        None,
        "",
        " padded ",
        "a/b:c%20\\d",
        "../..",
        "x - y.tsv",
        "two\nlines\t",
        "Écriture 😀",
    ),
    *("*[?]{a,b}", "long " * 90),
]
EDGE_CASE_DUE_DATES = [
    *(None, AS_OF, AS_OF + TICK, WINDOW_START, WINDOW_START - TICK),
    *(
        datetime(2023, 10, 31, 12),
        datetime(2024, 2, 29, 12),
        datetime(2023, 10, 30, 12) + TICK,
    ),
    *(datetime(2024, 10, 31), datetime(2024, 9, 30, 12)),
    *(datetime(2022, 9, 1), datetime(2031, 1, 1)),
]
# The third value falls in the North American daylight saving time gap.
EDGE_CASE_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500),
    datetime(2025, 3, 9, 2, 30),
    AS_OF,
]


def make_simple_campus(comments_per_course: dict[int, int]) -> dict[str, list[tuple]]:
    """Build active courses, each with one prompt, submission and review sharing the course ID."""
    course_ids = list(comments_per_course)
    return {
        "canvas_courses": [(n, f"Course {n}") for n in course_ids],
        "canvas_assignments": [
            (n, n, "Essay", datetime(2025, 3, 1), 1) for n in course_ids
        ],
        "canvas_students": [(1, "Author, A"), (2, "Peer, B")],
        "canvas_submissions": [(n, n, 1) for n in course_ids],
        "peer_reviews": [(n, n, 2) for n in course_ids],
        "criteria": [(1, "Is it clear?")],
        "peer_review_comments": [
            (
                1000 * n + i,
                n,
                1,
                f"comment {i}",
                datetime(2025, 2, 1) + timedelta(minutes=i),
            )
            for n, count in comments_per_course.items()
            for i in range(count)
        ],
    }


def make_warehouse_row(course_id: int, comment_id: int, comment: str = "old") -> tuple:
    """Build a warehouse row with no matching source record."""
    return ("Old", course_id, "Old", course_id, *[None] * 6, comment, comment_id, None)


def tsv_field(value: object) -> str:
    text = (
        value.isoformat(" ", "seconds") if isinstance(value, datetime) else str(value)
    )
    return (
        ""
        if value is None
        else "".join("\\" + c if c in "\\\t\n\r" else c for c in text)
    )


def tsv_text(records: list[tuple]) -> str:
    lines = [HEADER, *("\t".join(map(tsv_field, record)) for record in records)]
    return "".join(line + "\n" for line in lines)


def flatten(tables: dict[str, list[tuple]]) -> list[tuple]:
    """Return denormalized rows for all courses by resolving each comment's foreign keys."""
    by_id = {name: {row[0]: row for row in rows} for name, rows in tables.items()}

    def get_name_and_id(table: str, key: int | None) -> tuple:
        return by_id[table].get(key, (None, None))[::-1]

    flat_rows = []
    for comment_id, review_id, criterion_id, text, commented_at in tables[
        "peer_review_comments"
    ]:
        review = by_id["peer_reviews"].get(review_id)
        submission = review and by_id["canvas_submissions"].get(review[1])
        prompt = submission and by_id["canvas_assignments"].get(submission[1])
        if prompt and prompt[1] in by_id["canvas_courses"]:
            row = (*get_name_and_id("canvas_courses", prompt[1]), prompt[2], prompt[0])
            row += get_name_and_id("canvas_students", submission[2]) + get_name_and_id(
                "canvas_students", review[2]
            )
            row += (
                *get_name_and_id("criteria", criterion_id),
                text,
                comment_id,
                commented_at,
            )
            flat_rows += [row] * max(
                1, sum(key == prompt[0] for _, key in tables.get("rubrics", []))
            )
    return flat_rows


def make_edge_case_campus(seed: int) -> dict[str, list[tuple]]:
    """Build a snapshot with nulls, orphaned rows, ties, hot keys, extreme IDs and unusual text."""
    rng = Random(seed)
    tables = _make_edge_case_sources(rng)
    flat_rows = flatten(tables)
    comment_ids = [row[0] for row in tables["peer_review_comments"]] + [-404]
    return tables | {
        "warehouse_comments": _make_stale_warehouse(rng, flat_rows),
        "course_sync_state": _make_stale_state(rng, flat_rows),
        "bucket_objects": _make_stale_bucket(rng, flat_rows),
        "comment_labels": [
            (rng.choice(comment_ids), "coder", rng.choice([1, 2, 3, 9, None]))
            for _ in range(300)
        ],
    }


def _make_edge_case_sources(rng: Random) -> dict[str, list[tuple]]:
    def make_ids(count: int) -> list[int]:
        return [*range(1, count), 0, -7, MAX_ID]

    def sample_fk(keys: list[int]) -> int | None:
        return rng.choices([rng.choice(keys), keys[0], None, 404_404], [77, 15, 4, 4])[
            0
        ]

    def sample_timestamp(
        edge_cases: list[datetime | None], step: timedelta
    ) -> datetime | None:
        if rng.random() < 0.3:
            return rng.choice(edge_cases)
        return AS_OF - step * rng.randrange(40)

    course_ids = make_ids(12)
    prompt_ids = make_ids(45)
    student_ids = make_ids(9)
    submission_ids = make_ids(90)
    review_ids = make_ids(260)
    criterion_ids = make_ids(4)
    course_names = [*EDGE_CASE_COURSE_NAMES, *(f"Course {n}" for n in course_ids)]
    student_names = [None, "Abe, Z", "abe, a", " Zed", "Éz\t", "Abe, Z", "😀", "\uffff"]
    flags = [1, 1, 1, 0, 2, None]
    gaps = [
        timedelta(minutes=30),
        timedelta(minutes=30) + TICK,
        timedelta(days=11, seconds=0.3),
    ]
    return {
        "canvas_courses": list(zip(course_ids, course_names)),
        "canvas_assignments": [
            (
                n,
                sample_fk(course_ids),
                rng.choice(EDGE_CASE_TEXTS),
                due_date,
                rng.choice(flags),
            )
            for n in prompt_ids
            for due_date in [sample_timestamp(EDGE_CASE_DUE_DATES, timedelta(days=4))]
        ],
        "canvas_students": [(n, rng.choice(student_names)) for n in student_ids],
        "canvas_submissions": [
            (n, sample_fk(prompt_ids), sample_fk(student_ids)) for n in submission_ids
        ],
        "peer_reviews": [
            (n, sample_fk(submission_ids), sample_fk(student_ids)) for n in review_ids
        ],
        "peer_review_comments": [
            (
                n,
                sample_fk(review_ids),
                sample_fk(criterion_ids),
                rng.choice(EDGE_CASE_TEXTS),
                commented_at,
            )
            for n in make_ids(900)
            for commented_at in [sample_timestamp(EDGE_CASE_TIMES, rng.choice(gaps))]
        ],
        "rubrics": [(n, sample_fk(prompt_ids[::-1])) for n in make_ids(40)],
        "criteria": [(n, rng.choice(EDGE_CASE_TEXTS)) for n in criterion_ids],
    }


def _group_by_course(rows: list[tuple]) -> dict[int, list[tuple]]:
    return {
        key: [row for row in rows if row[1] == key]
        for key in sorted({row[1] for row in rows})
    }


def _make_stale_warehouse(rng: Random, flat_rows: list[tuple]) -> list[tuple]:
    def edit_text_column(row: tuple) -> tuple:
        column = rng.choice([0, 2, 4, 6, 8, 10])
        return (*row[:column], rng.choice(EDGE_CASE_TEXTS), *row[column + 1 :])

    warehouse_rows = [make_warehouse_row(555, 1)] * 3
    for i, rows in enumerate(_group_by_course(flat_rows).values()):
        partly_edited = [
            edit_text_column(row) if rng.random() < 0.3 else row for row in rows
        ]
        warehouse_rows += [
            rows,
            rows * 2,
            [],
            partly_edited,
            rows[::2] + partly_edited[5:],
        ][i % 5]
    return warehouse_rows


def _make_stale_state(rng: Random, flat_rows: list[tuple]) -> list[tuple]:
    timestamps = ["2025-03-17T12:00:00", "2025-03-17T12:00:00.000001"]
    state = [(555, "Gone", 3, timestamps[0], False)] * 2
    for i, (course_id, rows) in enumerate(_group_by_course(flat_rows).items()):
        for _ in range(i % 4):
            count = len(rows) + rng.choice([0, 0, 1])
            name = rng.choice([None, "Former"])
            flag = rng.choice([None, False, True])
            state += [
                (course_id, name, count, rng.choice(timestamps), flag)
            ] * rng.choice([1, 2])
    return state


def _make_stale_bucket(rng: Random, flat_rows: list[tuple]) -> list[tuple]:
    fields = "0\tC\t90\tP\t2\tA\t3.0\tR\t\tK\t004\ttext\r\\x\t\\5\t2024-02-29".split(
        "\t"
    )
    faults = [
        (0, ""),
        (2, "90.0"),
        (4, "-2"),
        (6, "3.5"),
        (8, " 1"),
        (12, "1" * 19),
        (12, "١"),
    ]
    faults += [
        (13, t)
        for t in ("2023-02-29", "2024-01-01 24:00:00", "2024-01-01T10:00:00", " ")
    ]
    faults += [
        (13, "2024-01-01 10:00:00\r"),
        (13, "2024-01-01\\\n"),
        (11, "a\tb"),
        (2, "91"),
    ]
    malformed = [
        "\t".join([*fields[:i], value, *fields[i + 1 :]]) for i, value in faults
    ]
    contents = {
        "90 - Damaged.tsv": "\n".join(
            [HEADER, "\t".join(fields), "", *malformed, HEADER, "cut \\"]
        ),
        "91 - Empty.tsv": "",
        "92 - Header only.tsv": tsv_text([]),
        "93 - No line feed.tsv": HEADER,
        "94 - Other header.tsv": "x" + tsv_text([]),
        "95 - Upper case.TSV": tsv_text([]),
        "96 - Trailing.tsv\n": tsv_text([]),
        "0097 - .tsv": tsv_text([(0, *make_warehouse_row(97, 1))]),
        "1" * 19 + " - Long id.tsv": tsv_text([]),
        **dict.fromkeys(["notes.txt", "_SUCCESS", ".", "..", "", "a/b"], "a note"),
    }
    for i, (course_id, rows) in enumerate(_group_by_course(flat_rows).items()):
        text = tsv_text([(index, *row) for index, row in enumerate(rows)])
        if i % 4 != 3:
            contents[f"{course_id} - {rows[0][0]}.tsv"] = text if i % 3 else text[:-9]
        if i % 2:
            contents[f"{course_id} - Former name.tsv"] = text
    return [
        (name, rng.choice(["text/tsv", None]), AS_OF - TICK * rng.randrange(2), content)
        for name, content in contents.items()
    ]
