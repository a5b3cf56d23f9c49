"""Tests for service requests and CLI commands against a store initialized from files."""

import json
import statistics
from collections import defaultdict
from types import SimpleNamespace

import pytest

from reelwise import cli
from reelwise.jobs import layout
from reelwise.jobs.site import RecommendationService
from reelwise.plans import index, sql
from reelwise.plans.ratings import PROFILE_TO_RATINGS_SQL
from reelwise.sources.store import Store
from tests.support import brute_force
from tests.support.comparison import row_multiset, fetch

OWNER_ID = 1004


@pytest.fixture(scope="module")
def started(spark, odd_dir, tmp_path_factory):
    """Run start-up on edge-case data and return the folder, store, service and recommendations."""
    folder = tmp_path_factory.mktemp("site")
    files = defaultdict(str)
    lines_sql = "FROM rating_lines UNION ALL FROM movie_lines ORDER BY line_no"
    for name, _, _, text in fetch(odd_dir, lines_sql):
        files[name] += f"{text}\n"
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    cli.main(
        [
            *(
                "start-up",
                f"{folder}/store",
                f"{folder}/complete",
                "--small",
                f"{folder}/small",
            ),
            *(
                "--profiles",
                f"{odd_dir}/user_profiles.parquet",
                "--output",
                f"{folder}/result",
            ),
        ]
    )
    store = Store(spark, f"{folder}/store")
    result_df = spark.read.parquet(f"{folder}/result")
    return SimpleNamespace(
        folder=folder, store=store, site=RecommendationService(store), lists=result_df
    )


def accepted(data_dir, parsed_cte, columns):
    from_clause = (
        "FROM parsed WHERE readable AND NOT is_header AND dataset = 'complete'"
    )
    return fetch(data_dir, f"WITH {parsed_cte} SELECT {columns} {from_clause}")


def test_title_search_and_lookup_by_id(started):
    service = started.site
    assert sorted(row_multiset(service.search("Story 2"), "position", "item_id"))[
        :2
    ] == [(1, 20), (2, 22)]
    assert [service.search(text).count() for text in ("", "story", "%")] == [10, 0, 0]
    assert list(row_multiset(service.title(" +03"))) == [(3, 'Say "Hi", Sam (2001)')]
    assert [service.title(text).count() for text in ("3abc", "424242", "")] == [0, 0, 0]


def test_prediction_matches_top_recommendation(started):
    top_item = started.site.top(OWNER_ID).first()
    result = started.site.predict(f"{top_item.item_id}.9", OWNER_ID).first()
    assert result.prediction == pytest.approx(top_item.prediction)
    assert started.site.predict("undefined", OWNER_ID).isEmpty()
    assert started.site.predict("20", 424242).isEmpty()


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["search", "Harbor"], "Harbor, The (1972)"),
        (["title", "2"], "Harbor, The (1972)"),
        (["top", "--user", str(OWNER_ID)], "Story"),
        (["predict", "20", "--user", str(OWNER_ID)], str(OWNER_ID)),
    ],
)
def test_cli_serves_requests(started, capsys, command, expected):
    cli.main([command[0], started.store.root, *command[1:]])
    assert expected in capsys.readouterr().out


def test_cli_runs_queries(odd_dir, store, tmp_path):
    cli.main(["query", "upsert_profiles", odd_dir, "--store", store.root])
    assert store.latest().has(layout.PROFILES)
    with pytest.raises(SystemExit, match="publishes nothing"):
        cli.main(["query", "model_rmse", odd_dir, "--store", store.root])
    cli.main(
        [
            "query",
            "model_rmse",
            odd_dir,
            "--output",
            f"{tmp_path}/out",
            "--format",
            "json",
        ]
    )
    (output_file,) = (tmp_path / "out").glob("*.json")
    assert json.loads(output_file.read_text())["n_ratings"] == len(
        brute_force.read_valid_ratings(odd_dir)
    )


def test_cli_ingests_files_and_reports_top_words(started, store, capsys):
    movies_path = f"{started.folder}/small/movies-0.csv"
    cli.main(["ingest", store.root, "catalog", "--dataset", "small", movies_path])
    assert store.latest().read(layout.INGESTED_TITLES).count() == 5
    cli.main(["top-words", movies_path, "-k", "1"])
    assert "(1990),drama" in capsys.readouterr().out


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    job_names = [line.split()[1] for line in capsys.readouterr().out.splitlines()]
    assert job_names == [*index.queries(), *index.streams()]
