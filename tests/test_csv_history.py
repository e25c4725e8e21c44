"""Tests for reading CSV exports. Malformed lines are synthetic and intentionally corrupted."""

import csv
from random import Random

import pytest
from cardsieve.sources.csv_history import (
    HeaderError,
    read_history,
    read_history_by_header,
    restore_files,
)
from tests.builders import CSV_HEADER, make_csv_line, make_transaction
from tests.comparison import assert_same_rows, collect_rows


def test_arbitrary_text_round_trips(spark, tmp_path):
    rng = Random(6)
    tokens = [*'"",, \t\\#\'a東😀\x00\x1f\x85\u2028\ufeff', "NULL", "\\N"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(5000)]
    with (tmp_path / "export.csv").open("w", newline="") as file:
        file.write(CSV_HEADER + "\n")
        rows = (
            [row_id, *make_transaction(merchant=text, job=text).values(), 0]
            for row_id, text in enumerate(texts)
        )
        csv.writer(file, lineterminator="\n").writerows(rows)
    loaded_df = read_history(spark, str(tmp_path)).select(
        "row_id", "merchant", "job", "reason"
    )
    assert_same_rows(
        collect_rows(loaded_df),
        [(row_id, text, text, None) for row_id, text in enumerate(texts)],
    )


def test_file_restored_in_parts_matches_unsplit_file(spark, awkward_data, tmp_path):
    def restore_and_read(dir_name: str, lines_per_part: int) -> list[tuple]:
        restore_files(
            awkward_data.csv_archive, str(tmp_path / dir_name), lines_per_part
        )
        return collect_rows(read_history(spark, str(tmp_path / dir_name)))

    assert_same_rows(restore_and_read("parts", 40), restore_and_read("whole", 10_000))
    assert len(list((tmp_path / "parts" / "file_name=train-0.csv").iterdir())) == 7


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    lines = [
        CSV_HEADER,
        make_csv_line(),
        make_csv_line(dob="someday"),
        "\x00" + make_csv_line(),
    ]
    (tmp_path / "plain.csv").write_text("\n".join(lines))
    (tmp_path / "turned.csv").write_text(
        "\n".join(",".join(["note", *line.split(",")[::-1]]) for line in lines)
    )
    (tmp_path / "empty.csv").write_text("nothing")
    by_header_df = read_history_by_header(spark, str(tmp_path)).drop(
        "file_name", "line"
    )
    by_position_df = read_history(spark, str(tmp_path / "plain.csv")).drop(
        "file_name", "line"
    )
    assert_same_rows(collect_rows(by_header_df), collect_rows(by_position_df) * 2)
    assert_same_rows(
        collect_rows(by_position_df.select("bad_columns")),
        [(None,), ("dob",), ("row_id",)],
    )
    assert (
        read_history_by_header(spark, str(tmp_path), checked=["amt"])
        .filter("reason IS NULL")
        .count()
        == 6
    )


def test_header_missing_feature_column_raises(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        f"{CSV_HEADER.replace(',lat,', ',latitude,')}\n{make_csv_line()}\n"
    )
    with pytest.raises(HeaderError, match="export.csv lacks lat$"):
        read_history_by_header(spark, str(tmp_path))
