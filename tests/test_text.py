"""Test the inverted index and search operators against pure-Python reference implementations."""

import os
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from linemill.jobs import corpus
from linemill.operators import index, search
from linemill.sources.passages import cut_passages
from linemill.sources.stored import StoredTable
from tests.awkward_tables import random_text
from tests.support import (
    assert_rows,
    with_row_counter,
    frame,
    get_physical_plan,
    settings,
    count_shuffled_rows,
    write_files,
)

FILE_SCHEMA = "file_id bigint, file_name string, body string"
FILES = [(i, f"{i % 7}.txt", random_text(random.Random(i), 15 * i)) for i in range(10)]
# Synthetic single-line files with 10,000 postings in total.
SINGLE_LINE_FILES = [
    (i, f"{i}.txt", " ".join(f"w{j}" for j in range(200))) for i in range(50)
]


def words_of(text: str) -> list[str]:
    return re.findall(r"[^ \t\r\n\f]+", text)


def nominal_postings(files) -> dict[tuple[str, str], list[int]]:
    postings = defaultdict(list)
    for _, name, body in files:
        for line in re.finditer(rb"[^\r\n]+", (body or "").encode()):
            words = words_of(line[0].decode())
            for position, word in enumerate(words):
                utf16_units = len("".join(words[:position]).encode("utf-16-le")) // 2
                postings[word, name].append(line.start() + utf16_units + position)
    return {key: sorted(offsets) for key, offsets in postings.items()}


@pytest.fixture
def passages(spark, as_if_large):
    return cut_passages(frame(spark, FILE_SCHEMA, FILES))


def test_index_lists_every_occurrence(passages):
    expected = [
        (*key, len(offsets), offsets)
        for key, offsets in nominal_postings(FILES).items()
    ]
    assert_rows(index.inverted_index(passages), expected)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_only_long_posting_lists_span_multiple_lines(spark, passages, batch_rows):
    expected = defaultdict(list)
    for file in sorted(FILES, key=lambda file: (file[1], file[0])):
        for (word, name), offsets in nominal_postings([file]).items():
            expected[word] += [f"{name}:{offset} " for offset in offsets]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        lines = index.format_index_lines(
            index.build_partial_postings(passages), per_line=50
        ).collect()
    assert [line.word for line in lines] == sorted(line.word for line in lines)
    assert max(line.n for line in lines) <= 50 < max(map(len, expected.values()))
    for word, postings in expected.items():
        word_lines = [line.postings for line in lines if line.word == word]
        assert "".join(word_lines) == "".join(postings)
        assert len(word_lines) == 1 or len(postings) > 50


def test_phrases_match_across_lines_and_passages(spark, passages):
    phrases = [
        "to",
        "to to",
        "to be to",
        " ".join(words_of(FILES[9][2])[5:60]),
        "to unheard",
    ]
    expected = []
    for search_id, phrase in enumerate(map(words_of, phrases)):
        for file_id, _, body in FILES:
            words = words_of(body)
            positions = [
                i + 1 for i in range(len(words)) if words[i : i + len(phrase)] == phrase
            ]
            if positions:
                expected.append((search_id, file_id, len(positions), positions[0]))
    searches = frame(spark, "search_id bigint, phrase string", enumerate(phrases))
    assert_rows(search.find_phrase_matches(passages, searches), expected)


def test_stored_index_keeps_only_latest_file_versions(spark, tmp_path):
    initial = [(1, "a", "old words"), (2, "b", "kept words"), (3, "c", "gone")]
    updates = [(4, "a", "skipped"), (6, "a", "new words"), (5, "c", None)]
    stored_index = index.StoredIndex(spark, str(tmp_path))
    for batch in (initial, updates, updates, initial):
        stored_index.update(frame(spark, FILE_SCHEMA, batch))
    expected = nominal_postings([initial[1], updates[1]])
    assert_rows(
        stored_index.read(), [(*key, offsets) for key, offsets in expected.items()]
    )


def test_update_does_not_shuffle_postings_of_unchanged_files(
    spark, tmp_path, as_if_large
):
    store = index.StoredIndex(spark, str(tmp_path))
    store.update(frame(spark, FILE_SCHEMA, SINGLE_LINE_FILES))
    updates = [(99, "0.txt", "several passages\n" * 9)]
    assert (
        count_shuffled_rows(
            spark, lambda: store.update(frame(spark, FILE_SCHEMA, updates))
        )
        < 1000
    )
    assert count_shuffled_rows(spark, store.read().collect) < 1000
    expected = nominal_postings(updates + SINGLE_LINE_FILES[1:])
    assert_rows(store.read(), [(*key, offsets) for key, offsets in expected.items()])


def test_large_update_is_sorted_in_bounded_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index, "TASK_TEXT_BYTES", 2000)
    files_df = frame(spark, FILE_SCHEMA, SINGLE_LINE_FILES).coalesce(1)
    index.StoredIndex(spark, str(tmp_path)).update(files_df)
    word_columns = [
        pq.read_table(path)["word"].drop_null() for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, word_columns)) == 10_000 and max(map(len, word_columns)) <= 2000
    assert all(words == words.sort() for words in word_columns)


def test_stored_index_handles_null_empty_and_duplicate_rows(
    spark, tmp_path, as_if_large
):
    initial = [
        (1, "a", "x y x"),
        (1, "a", "x y x"),
        (2, None, "x"),
        (None, "b", "x"),
        (3, "c", "x"),
    ]
    updates = [(4, "c", ""), (None, "d", "x"), (5, "e", None)]
    store = index.StoredIndex(spark, str(tmp_path))
    for batch in (initial, updates, [(6, "d", "z")]):
        store.update(frame(spark, FILE_SCHEMA, batch))
    assert_rows(
        store.read(), [("x", "a", [0, 0, 4, 4]), ("y", "a", [2, 2]), ("z", "d", [0])]
    )


def test_partial_postings_are_merged_when_header_has_no_passage_count(spark, tmp_path):
    schema = index.StoredIndex._SCHEMA
    partial_postings = [("x", "a", 1, 1, [offset], False) for offset in (9, 0)]
    df = frame(spark, schema, [(None, "a", 1, None, None, True), *partial_postings])
    StoredTable(spark, str(tmp_path), schema).replace(df)
    assert_rows(index.StoredIndex(spark, str(tmp_path)).read(), [("x", "a", [0, 9])])


def test_both_index_formats_are_built_from_one_scan(spark, tmp_path, as_if_large):
    files_df, rows_read = with_row_counter(frame(spark, FILE_SCHEMA, FILES))
    index_df = corpus.run_inverted_index(spark, files_df, str(tmp_path))
    assert index_df.count() == len(nominal_postings(FILES)) and rows_read.value == len(
        FILES
    )


def test_postings_of_short_files_are_shuffled_only_to_sort_by_word(spark, tmp_path):
    files_df = frame(spark, FILE_SCHEMA, SINGLE_LINE_FILES).coalesce(1)

    def build_index():
        assert (
            len(corpus.run_inverted_index(spark, files_df, str(tmp_path)).collect())
            == 10_000
        )

    assert 10_000 <= count_shuffled_rows(spark, build_index) < 11_000


def test_index_handles_long_unnamed_empty_and_duplicate_files(
    spark, tmp_path, as_if_large
):
    duplicates = [(20, "twice", "x y x")] * 2
    edge_cases = [
        (21, None, "x"),
        (22, None, "y x"),
        (None, "no id", "x"),
        (23, "a", ""),
        (24, "b", None),
    ]
    files = FILES + duplicates + edge_cases
    index_df = corpus.run_inverted_index(
        spark, frame(spark, FILE_SCHEMA, files), str(tmp_path)
    )
    expected = [
        (*key, len(offsets), offsets)
        for key, offsets in nominal_postings(files).items()
    ]
    assert_rows(index_df, expected)


def test_incremental_update_reads_only_modified_files(spark, tmp_path, as_if_large):
    input_dir = tmp_path / "texts"
    index_dir = str(tmp_path / "index")

    def write_with_mtime(files, mtime):
        write_files(input_dir, files)
        for name in files:
            os.utime(input_dir / name, (mtime, mtime))

    write_with_mtime({"a": "old words", "b": "kept words"}, 1000)
    corpus.run_inverted_index_update(spark, str(input_dir), index_dir)
    write_with_mtime({"b": "would show if it were read"}, 1000)
    write_with_mtime({"a": "new words", "c": "added"}, 2000)
    expected = nominal_postings(
        [(0, "a", "new words"), (0, "b", "kept words"), (0, "c", "added")]
    )
    actual = corpus.run_inverted_index_update(spark, str(input_dir), index_dir)
    assert_rows(actual, [(*key, offsets) for key, offsets in expected.items()])


def test_search_pushes_down_word_filter_and_prunes_offsets(spark, tmp_path):
    stored_index = index.StoredIndex(spark, str(tmp_path))
    stored_index.update(frame(spark, FILE_SCHEMA, FILES))
    searches = frame(spark, "search_id bigint, phrase string", [(1, "be")])
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(search.search_index(stored_index, searches))
    assert "EqualTo(word,be)" in plan and "offsets" not in plan


def test_builds_concordance_from_directory(spark, tmp_path, as_if_large):
    filler = "nothing here\r" * 30
    files = {"a.txt": f"𝒶  be be,\r\n\n{filler}be or be\nbe or be", "b.txt": "Be"}
    in_dir = write_files(tmp_path / "texts", files)
    out_dir = str(tmp_path / "out")
    actual = corpus.run_word_concordance(
        spark, in_dir, str(tmp_path / "index"), "be or x", out_dir
    )
    expected = [
        ("be", 1, "𝒶  be be,", [3]),
        ("be", 33, "be or be", [405, 411]),
        ("or", 33, "be or be", [408]),
        ("be", 34, "be or be", [414, 420]),
        ("or", 34, "be or be", [417]),
    ]
    assert_rows(actual, [(word, "a.txt", *location) for word, *location in expected])
