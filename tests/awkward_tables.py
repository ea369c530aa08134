"""Small edge-case tables. All of their text, including the malformed records, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LINES_SCHEMA = pa.schema(
    [("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
)

EDGE_CASE_FIELDS = (
    *("", "", " ", "\t", "\x00", "\x0b", "\x7f", "\x85", "\xa0", "\N{LINE SEPARATOR}"),
    *(
        "null",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "𝒶",
        "\N{FULLWIDTH TILDE}",
        '"a,b"',
        ":",
        "\\",
    ),
    *(
        "7\x7f",
        "7\x85",
        " 7",
        "7\t",
        "+07",
        "-0",
        "+",
        "7.",
        ".5",
        "7.0",
        "1e2",
        "1E+1",
        "1e",
    ),
    *("1d", "0x1p3", "٧", "NaN", "Infinity", "1e999", "7 7", "\N{BYTE ORDER MARK}7"),
)
EDGE_CASE_DATES = (
    *(
        "2/30/2023",
        "0/0/2024",
        "99/99/2999",
        "0/0/1600",
        "1/1/1599",
        "1/1/3000",
        "1/1/20245",
    ),
    *(
        "1/2/2024 0:00",
        "1/2/2024/7",
        " 3/4/2024\t",
        "2/29/2023",
        "13/13/2023",
        "001/2/2024",
    ),
    *("1/ 2/2024", "1-2-2024", "1/2/24", "1/2/2024٧"),
)
WORDS = (
    *(
        "to",
        "to",
        "to",
        "be",
        "be",
        "or",
        "not",
        "To",
        "be,",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
    *(
        "𝒶𝒶",
        "\N{FULLWIDTH TILDE}",
        "a\xa0b",
        "\x0b",
        "\x00",
        "\x85",
        "\N{LINE SEPARATOR}",
    ),
)
SEPARATORS = (
    " ",
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\f",
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    " \n ",
    "\n\r",
    "\n  \n",
)
BASES = ("B1",) * 6 + (
    "B2",
    "B3",
    "B4",
    "B5",
    "b1",
    "B1 x",
    "B1!",
    "𝒶",
    "\N{FULLWIDTH TILDE}",
)
CODES = ("K1",) * 8 + (
    "K2",
    "K3",
    "K4",
    "k1",
    "K1 ",
    "𝒶",
    "\N{FULLWIDTH TILDE}",
    "null",
)
GENRES = (
    "Drama",
    "Drama",
    "Comedy",
    "Spy",
    "drama",
    " Spy",
    "",
    "𝒶",
    "\N{FULLWIDTH TILDE}",
)


def write_tables(folder: Path, seed: int = 0, empty: Sequence[str] = ()) -> str:
    """Write all tables to ``folder``. Tables listed in ``empty`` are written without rows."""
    for name, table in build_tables(random.Random(seed)).items():
        pq.write_table(
            table[:0] if name in empty else table, folder / f"{name}.parquet", 97
        )
    return str(folder)


def build_tables(rng: random.Random) -> dict[str, pa.Table]:
    """Build tables with 20% corrupted lines and a hot key that holds about a third of the rows."""
    choice, randint = rng.choice, rng.randint

    def make_trip() -> list:
        date = f"{randint(1, 14)}/{randint(1, 31):02}/{randint(2023, 2024)}"
        return [
            choice(BASES),
            choice((date,) * 5 + (choice(EDGE_CASE_DATES),)),
            randint(-2, 9),
            randint(-9, 40),
        ]

    def make_movie() -> list:
        title = choice(("A", "", "B::C", "D:", "E (1999) x")) + choice(
            ("", " (1995)", " (0007)\t")
        )
        return [randint(1, 50), title, "|".join(rng.choices(GENRES, k=randint(0, 4)))]

    def make_video() -> list:
        tags = ["tag"] * randint(0, 3)
        return [
            f"v{randint(1, 60)}",
            choice(BASES),
            9,
            choice(CODES + BASES),
            *tags,
            randint(0, 10) / 2,
        ]

    def make_employee() -> list:
        if rng.random() < 0.02:
            return ["rich", "board", 2**53 + randint(0, 3), "x"]
        salary = choice(
            (3_499_999, 3_500_000, "+03500000", -5, 2**63, randint(0, 7_000_000))
        )
        return [f"e{randint(1, 90)}", choice(BASES), salary, "info"]

    def make_relation() -> list:
        product = [randint(1, 80), randint(1, 30), choice(CODES + ("missing",) * 4)]
        return choice(
            (product,) * 4
            + ([choice(CODES + ("unused",)), choice(("Toys", "A, b", "null"))],)
        )

    def make_cell() -> list:
        return [
            randint(-1, 12),
            choice((0, randint(0, 7), randint(0, 14))),
            randint(-4, 4) * 1000,
        ]

    def make_point() -> list:
        coords = [round(choice((10, 50, 90)) + rng.gauss(0, 7), 3) for _ in "xy"]
        return choice((coords, coords, [0, 0], [50, randint(0, 99)]))

    matrix_files = [f"matrix_{letter}.txt" for letter in "aabbcddw"]
    trips = _build_lines(
        rng, 1500, ["a.csv", "a.csv", "b.csv", "c d.csv"], ",", make_trip
    )
    timestamps = [
        datetime(2023, 1, 1) + timedelta(days=randint(0, 800))
        for _ in range(len(trips))
    ]
    received_at = pa.array(
        [choice((ts,) * 9 + (None,)) for ts in timestamps], pa.timestamp("us")
    )
    relation_files = [
        "relation_a",
        "old_relation_a.txt",
        "relation_a2",
        "Relation_A",
        "relationXa",
    ]
    return {
        "trip_lines": trips.append_column("received_at", received_at),
        "movie_lines": _build_lines(rng, 400, ["movies.dat"], "::", make_movie),
        "video_lines": _build_lines(rng, 500, ["a.txt", "b.txt"], "|", make_video),
        "employee_lines": _build_lines(
            rng, 500, ["a.txt", "b.txt"], "|", make_employee
        ),
        "relation_lines": _build_lines(rng, 500, relation_files, "|", make_relation),
        "dictionary_lines": _build_lines(rng, 60, ["relation_b"], "|", make_relation),
        "matrix_lines": _build_lines(
            rng,
            700,
            [*matrix_files, "matrix_a.txt.bak", "delta_1", "delta_2", "deltaX"],
            " ",
            make_cell,
        ),
        "point_lines": _build_lines(rng, 600, ["a.csv", "b.csv"], ",", make_point),
        "corpus_files": _build_corpus(rng),
        "search_phrases": _build_phrases(rng),
        "start_centres": _build_centres(rng),
        "embeddings": _build_embeddings(rng),
        "dense_lines": _build_lines(
            rng, 500, ["matrix_e.txt", "matrix_f.txt", "matrix_e"], " ", make_cell
        ),
    }


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate edge-case words separated by mixed whitespace and line endings."""
    text = "".join(rng.choice(SEPARATORS) + rng.choice(WORDS) for _ in range(num_words))
    return text[rng.randint(0, 1) :] + rng.choice(("", *SEPARATORS))


def _build_lines(
    rng: random.Random,
    count: int,
    file_names: list[str],
    delimiter: str,
    make_fields: Callable[[], list],
) -> pa.Table:
    lines: list[str | None] = []
    for _ in range(count):
        fields = [str(value) for value in make_fields()]
        roll = rng.random()
        index = rng.randrange(len(fields))
        if roll < 0.1:
            fields[index] = rng.choice(EDGE_CASE_FIELDS)
        elif roll < 0.15:
            fields.insert(
                index + rng.randint(0, 1), rng.choice(("", "", " ", "\t", "\f", "x"))
            )
        elif roll < 0.18:
            fields[index] = f" {fields[index]}\t"
        elif roll < 0.2:
            fields[index:] = [""] * rng.randint(0, 3)
        line = delimiter.join(fields)
        lines.append(rng.choice((line,) * 40 + (None, lines[-1] if lines else "")))
    ids = rng.sample(range(-count, 5 * count), count)
    return pa.table([ids, rng.choices(file_names, k=count), lines], schema=LINES_SCHEMA)


def _build_corpus(rng: random.Random) -> pa.Table:
    bodies = [random_text(rng, rng.randint(0, 60)) for _ in range(30)]
    bodies += [
        random_text(rng, 500),
        bodies[0],
        None,
        "",
        " ",
        "\n",
        "\r\n\r",
        "to to to to",
    ]
    return pa.table(
        {
            "file_id": rng.sample(range(-20, 200), len(bodies)),
            "file_name": [f"{rng.randint(1, 25)}.txt" for _ in bodies],
            "body": bodies,
        }
    )


def _build_phrases(rng: random.Random) -> pa.Table:
    phrases = [random_text(rng, rng.randint(1, 3)) for _ in range(20)]
    phrases += [None, "", " \t", "to to", "to to", "to unheard", "to be or"]
    return pa.table({"search_id": range(len(phrases)), "phrase": phrases})


def _build_centres(rng: random.Random) -> pa.Table:
    rows = []
    for k in (4, 8, 16, 32, 256):
        positions = [(40.0, 50.0), (60.0, 50.0), (60.0, 50.0), (5000.1, -5000.0)]
        positions += [(rng.uniform(0, 99), rng.uniform(0, 99)) for _ in range(k - 4)]
        ids = rng.sample(range(-5, 2**40), k)
        rows += [
            {"centre_set": f"k{k}", "cluster_id": cluster_id, "x": x, "y": y}
            for cluster_id, (x, y) in zip(ids, positions)
        ]
    return pa.Table.from_pylist(rows)


def _build_embeddings(rng: random.Random) -> pa.Table:
    valid = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(60)]
    invalid = [
        None,
        [],
        [0.0] * 65,
        *([value] + [0.0] * 63 for value in (None, 1e999, 1e999 * 0)),
    ]
    vectors = [*invalid, valid[0], *valid]
    embedding = pa.array(vectors[::-1], pa.list_(pa.float32()))
    return pa.table({"vec_id": range(len(vectors), 0, -1), "embedding": embedding})
