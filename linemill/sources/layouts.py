"""Record layouts that define how lines of text are parsed into typed fields."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal


@dataclass(frozen=True)
class Field:
    """One column of a record.

    Attributes:
        position: The 1-based index in the split line; negative positions count from the end.
        kind: The data type. A line is ``bad`` if an integer or decimal field fails to parse.
        through: For text that may contain the delimiter, the negative index of its last part.
        min_pieces: A text field defaults to an empty string on lines with fewer parts than this.
        trim: Overrides the layout's ``trim`` setting.
    """

    name: str
    position: int
    kind: Literal["text", "integer", "decimal"] = "text"
    through: int | None = None
    min_pieces: int = 0
    trim: bool | None = None


@dataclass(frozen=True)
class RecordLayout:
    """The schema and parsing rules for one record type. Parts not mapped to a field are ignored.

    Attributes:
        cut: The split mode. ``tokens`` drops all empty parts and ``fields`` only trailing ones;
            ``words`` splits on runs of whitespace and needs no delimiter.
        min_pieces: A line with fewer parts than this is ``short``.
        trim: Whether to trim each part after splitting.
    """

    name: str
    cut: Literal["tokens", "fields", "words"]
    min_pieces: int
    fields: tuple[Field, ...]
    delimiter: str = " "
    trim: bool = False

    def trims(self, field: Field) -> bool:
        """Return whether the field should be trimmed."""
        return self.trim if field.trim is None else field.trim


MOVIES = RecordLayout(
    "movie",
    cut="fields",
    delimiter="::",
    min_pieces=3,
    fields=(Field("movie_id", 1), Field("title", 2, through=-2), Field("genres", -1)),
)
MOVIES_GENRES_THIRD = replace(
    MOVIES, fields=(Field("movie_id", 1), Field("title", 2), Field("genres", 3))
)

TRIPS = RecordLayout(
    "trip",
    cut="tokens",
    delimiter=",",
    trim=True,
    min_pieces=4,
    fields=(
        Field("base", 1),
        Field("date", 2),
        Field("active_vehicles", 3, "integer"),
        Field("trips", 4, "integer"),
    ),
)
TRIPS_UNPADDED = replace(TRIPS, cut="fields", trim=False)

VIDEOS = RecordLayout(
    "video",
    cut="tokens",
    delimiter="|",
    min_pieces=1,
    fields=(
        Field("video_id", 1),
        Field("uploader", 2, min_pieces=4),
        Field("category", 4, min_pieces=4),
        Field("rating", -1, "decimal", trim=True),
    ),
)

EMPLOYEES = RecordLayout(
    "employee",
    cut="tokens",
    delimiter="|",
    trim=True,
    min_pieces=4,
    fields=(
        Field("emp_id", 1),
        Field("dept_id", 2),
        Field("salary", 3, "integer"),
        Field("emp_info", 4),
    ),
)

PRODUCTS = RecordLayout(
    "product",
    cut="tokens",
    delimiter="|",
    min_pieces=3,
    fields=(Field("product_id", 1), Field("price", 2), Field("code", 3)),
)
PRODUCTS_NUMERIC = replace(
    PRODUCTS,
    cut="fields",
    fields=(
        Field("product_id", 1, "integer"),
        Field("price", 2, "integer"),
        Field("code", 3),
    ),
)

CODES = RecordLayout(
    "code",
    cut="tokens",
    delimiter="|",
    min_pieces=2,
    fields=(Field("code", 1), Field("description", 2)),
)
CODES_POSITIONAL = replace(CODES, cut="fields")

MATRIX = RecordLayout(
    "matrix",
    cut="words",
    min_pieces=3,
    fields=(
        Field("row_id", 1, "integer"),
        Field("col_id", 2, "integer"),
        Field("value", 3, "integer"),
    ),
)
MATRIX_SINGLE_SPACED = replace(MATRIX, cut="fields")

POINTS = RecordLayout(
    "point",
    cut="tokens",
    delimiter=",",
    trim=True,
    min_pieces=2,
    fields=(Field("x", 1, "decimal"), Field("y", 2, "decimal")),
)
