"""Tests for the physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ratingspark.plans import (
    cowatch,
    genres,
    leaderboards,
    matrices,
    profiles,
    recommendations,
    scoring,
)


@pytest.fixture
def plans_of(spark, awkward, monkeypatch):
    """Return a function that captures the plans of a job's actions and writes, then of its result."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(df) -> None:
        execution = df._jdf.queryExecution()
        plans.append(spark._jvm.PythonSQLUtils.explainString(execution, "formatted"))

    def with_plan_capture(action, get_df=lambda df: df):
        def wrapper(self, *args, **kwargs):
            capture_plan(get_df(self))
            return action(self, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    write = with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)

    def explain(job) -> list[str]:
        capture_plan(job(spark, awkward.folder))
        return plans

    return explain


@pytest.fixture
def plan_of(plans_of):
    return lambda job: plans_of(job)[-1]


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("job", "columns", "pushed"),
    [
        (profiles.movie_stats, "movie_id:bigint,rating:double", "IsNotNull(movie_id)"),
        (scoring.predict_dot, "user_id:bigint,movie_id:bigint", "IsNotNull(user_id)"),
        (
            cowatch.title_audiences,
            "user_id:bigint,movie_id:bigint",
            "IsNotNull(user_id)",
        ),
    ],
)
def test_ratings_are_scanned_once_with_column_pruning_and_pushdown(
    plan_of, job, columns, pushed
):
    (scan,) = (
        node for node in plan_of(job).split("\n\n") if "/ratings.parquet" in node
    )
    assert f"ReadSchema: struct<{columns}>" in scan and pushed in scan


@pytest.mark.parametrize("job", [profiles.rated_movies, matrices.encode_ratings])
def test_small_table_joins_do_not_shuffle_ratings(plan_of, job):
    assert "Exchange" not in steps(plan_of(job))


def test_deduplication_pre_aggregates_before_single_shuffle(plan_of):
    nodes = steps(plan_of(profiles.dedup_ratings))
    assert nodes.count("Exchange") == 1 and nodes.index("HashAggregate") < nodes.index(
        "Exchange"
    )


@pytest.mark.parametrize("job", [profiles.ratings_preview, leaderboards.top_movies])
def test_top_n_avoids_global_sort(plan_of, job):
    nodes = steps(plan_of(job))
    assert "TakeOrderedAndProject" in nodes and not {"Sort", "Exchange"} & set(nodes)


@pytest.mark.parametrize(
    "job", [cowatch.cowatch_recommendations, recommendations.favourite_genre_picks]
)
def test_per_user_operations_share_one_shuffle(plan_of, job):
    assert plan_of(job).count("hashpartitioning(user_id") == 1


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(profiles.movie_top_tags))


@pytest.mark.parametrize(
    "job",
    [
        genres.genre_vocabulary,
        leaderboards.top_movies_by_genre,
        recommendations.favourite_genre_picks,
        scoring.model_error_by_genre,
    ],
)
def test_relational_jobs_use_only_equi_joins_and_no_python_udfs(plans_of, job):
    nodes = " ".join(steps("\n".join(plans_of(job))))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", nodes)


def test_encoding_joins_ratings_to_each_index_once(plans_of):
    nodes = steps("\n".join(plans_of(matrices.encode_ratings)))
    assert sum(node.endswith("Join") for node in nodes) == 2


def test_also_watched_semi_joins_audience_before_first_shuffle(plans_of):
    plans = plans_of(cowatch.also_watched)
    (basket_plan,) = (plan for plan in plans if "collect_list" in plan)
    before_shuffle = re.split(r"^\(\d+\) Exchange", basket_plan, flags=re.MULTILINE)[0]
    assert "Join type: LeftSemi" in before_shuffle
    assert not re.search("Cartesian|NestedLoop", "".join(plans))
