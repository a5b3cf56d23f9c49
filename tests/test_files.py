"""Tests for reading files from disk. All contents, including malformed lines, are synthetic."""

import gzip
from collections import Counter

from reelwise.jobs import ingest, layout
from reelwise.jobs.text import top_words_in_files
from tests.support.comparison import row_multiset
from tests.support.sessions import settings


def write_files(output_dir, **files):
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (output_dir / f"{name}.csv").write_bytes(text.encode())
    return str(output_dir)


def test_ingest_parses_ratings_and_quarantines_invalid_lines(store, tmp_path):
    input_dirs = {
        "small": write_files(
            tmp_path / "s", a="u,i,r\r\n1,2,3.5,99\r\nu,i,r\r\n1,2,3.5,99", b=""
        ),
        "complete": write_files(
            tmp_path / "c", a="9,9,9\n7.9, 4,.5\nu,i,r\n\n1,x,3\n1,2\n1,2,1e999"
        ),
    }
    for _ in range(2):
        ratings_df = ingest.ingest_ratings(store, input_dirs)
        assert row_multiset(ratings_df) == {
            ("small", 1, 2, 3.5): 2,
            ("complete", 7, 4, 0.5): 1,
        }
    rejected_rows = store.latest().read(layout.REJECTED_RATING_LINES).collect()
    assert all(row.file_name.endswith("/c/a.csv") for row in rejected_rows)
    assert sorted((row.line_text, row.reason) for row in rejected_rows) == [
        ("", "no_user_id"),
        ("1,2", "no_rating"),
        ("1,2,1e999", "rating_not_finite"),
        ("1,x,3", "no_item_id"),
        ("u,i,r", "no_user_id"),
    ]


def test_detects_headers_in_split_and_compressed_files(spark, store, tmp_path):
    records = [f"{n},1,2" for n in range(1, 3000)]
    text = "\n".join(line for record in records for line in ("0,0,0", record))
    input_dir = write_files(tmp_path / "long", plain=text)
    (tmp_path / "long" / "packed.csv.gz").write_bytes(
        gzip.compress(b"5,1,2\n0,0,0\n5,1,2")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        ratings_df = ingest.ingest_ratings(store, {"complete": input_dir})
    assert row_multiset(ratings_df, "user_id") == Counter((n,) for n in range(3000))


def test_preserves_commas_and_quotes_in_titles(store, tmp_path):
    lines = [
        "movieId,title,genres",
        '2,"Harbor, The (1972)",C',
        '3,"Say ""Hi"", Sam (2001)",D',
        '4,"' + "long, " * 50_000 + '"',
        '5, a "b" \\,c',
        "6,",
        '7,"Unclosed,E',
        "8",
        "x,Title",
    ]
    input_dir = write_files(tmp_path / "movies", a="\n".join(lines))
    catalog_df = ingest.ingest_catalog(store, {"complete": input_dir})
    assert dict(row_multiset(catalog_df, "item_id", "title").elements()) == {
        2: "Harbor, The (1972)",
        3: 'Say "Hi", Sam (2001)',
        4: "long, " * 50_000,
        5: ' a "b" \\',
        6: "",
    }
    rejected_df = store.latest().read(layout.REJECTED_CATALOG_LINES)
    assert dict(row_multiset(rejected_df, "line_text", "reason").elements()) == {
        '7,"Unclosed,E': "unclosed_quote",
        "8": "no_title",
        "x,Title": "no_item_id",
    }


def test_top_words_accepts_directory_or_single_file(spark, tmp_path):
    write_files(tmp_path / "texts", a="The  the the,\n\nb \U0001f3ac \uff5e")
    write_files(tmp_path / "texts" / "more", b="THE a\tb \t b")
    assert sorted(
        row_multiset(top_words_in_files(spark, str(tmp_path / "texts"), 5))
    ) == [
        (1, "the", 3),
        (2, "b", 2),
        (3, "a\tb", 1),
        (4, "the,", 1),
        (5, "\uff5e", 1),
    ]
    single_file_df = top_words_in_files(spark, str(tmp_path / "texts" / "a.csv"), 1)
    assert list(row_multiset(single_file_df)) == [(1, "the", 2)]
