"""Evaluate the models on held-out records and against naive baselines."""

import math
from datetime import date
from itertools import product
from statistics import fmean, geometric_mean

import numpy as np
import pytest

from stockpot.plans.models.bands import fitted_difficulty_bands
from stockpot.plans.models.cooking_time import PRIOR_MINUTES, estimate_missing_times
from stockpot.plans.models.difficulty import label_recipes, predict_difficulty
from stockpot.plans.models.families import cluster_recipes
from stockpot.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    change_event,
    record,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)

SPLIT_DAY = date(2019, 10, 25)
TRAINING_FILTER = f"arrival_date < DATE '{SPLIT_DAY}' AND total_cook_time > 0"


@pytest.fixture(scope="module")
def planted_tables(tmp_path_factory):
    """Write synthetic tables where the dish determines the cook time.

    The held-out records and change events include out-of-vocabulary words.
    """
    minutes_by_dish = {"Salad": 10, "Pie": 45, "Stew": 180}

    def make_recipe(dish: str, ingredients: str | None) -> dict:
        return {
            "name": f"Plain  {dish}",
            "ingredients": ingredients,
            "cook_time": f"PT{minutes_by_dish[dish]}M",
        }

    training = [
        make_recipe(dish, text)
        for dish in minutes_by_dish
        for text in ("salt", "oil\nsalt", None)
    ] * 20
    held_out = [
        make_recipe(dish, text)
        for dish in minutes_by_dish
        for text in ("", "味噌 &amp; 🍲", "quince " * 9000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        recipe_archive=[
            record(n, 24 if n < len(training) else 25, **row)
            for n, row in enumerate(training + held_out)
        ],
        recipe_changes=[
            change_event(n, None, None, 0, **row) for n, row in enumerate(held_out)
        ]
        * 2,
    )


def test_time_model_recovers_synthetic_cook_times(spark, planted_tables):
    held_out = estimate_missing_times(spark, planted_tables, SPLIT_DAY).collect()
    assert len(held_out) == 9
    assert all(
        row.estimated_minutes == pytest.approx(row.total_cook_time, rel=0.1)
        for row in held_out
    )


def test_time_model_uses_rare_words_and_is_robust_to_outliers(spark, tmp_path):
    common_words = " ".join(map("".join, product("abcdefghijklmn", repeat=3)))
    training = (
        [(common_words, "PT30M")] * 40
        + [(None, "PT30M")] * 40
        + [("brisket", "PT5H")] * 12
        + [(None, "PT99999999H")]
    )
    archive = [
        record(n, ingredients=text, cook_time=time)
        for n, (text, time) in enumerate(training)
    ]
    data_dir = write_tables(
        tmp_path,
        recipe_archive=[*archive, record(-1, ingredients="brisket"), record(-2)],
    )
    estimates = dict(
        collect_rows(
            estimate_missing_times(spark, data_dir).select(
                "record_id", "estimated_minutes"
            )
        )
    )
    assert estimates[-1] > 150
    assert estimates[-2] < 40


def test_classifier_recovers_synthetic_difficulty_labels(spark, planted_tables):
    predictions = predict_difficulty(spark, planted_tables).collect()
    assert len(predictions) == 9
    assert all(row.predicted_difficulty == row.stated_difficulty for row in predictions)


def test_time_model_beats_median_baseline_on_held_out_records(spark, medium_tables):
    [(median,)] = fetch_sql_rows(
        medium_tables,
        f"SELECT median(total_cook_time) FROM archive WHERE {TRAINING_FILTER}",
    )
    held_out = (
        estimate_missing_times(spark, medium_tables, SPLIT_DAY)
        .filter("record_kind = 'held_out'")
        .collect()
    )
    log_mae = fmean(
        abs(math.log(row.estimated_minutes / row.total_cook_time)) for row in held_out
    )
    assert log_mae <= 0.8 * fmean(
        abs(math.log(median / row.total_cook_time)) for row in held_out
    )


def test_time_estimates_cover_edge_case_records_and_depend_only_on_text(
    spark, odd_tables
):
    texts_by_id = dict(
        fetch_sql_rows(
            odd_tables,
            f"SELECT record_id, (name, ingredients) FROM archive WHERE NOT ({TRAINING_FILTER})",
        )
    )
    estimates = estimate_missing_times(spark, odd_tables, SPLIT_DAY).collect()
    assert sorted(row.record_id for row in estimates) == sorted(texts_by_id)
    assert all(0 < row.estimated_minutes < math.inf for row in estimates)
    assert len(
        {(texts_by_id[row.record_id], row.estimated_minutes) for row in estimates}
    ) == len(set(texts_by_id.values()))


def test_time_estimate_falls_back_to_prior_without_training_data(spark, tmp_path):
    data_dir = write_tables(tmp_path, recipe_archive=[record(1, name="stew")])
    assert_same_rows(
        estimate_missing_times(spark, data_dir), [(1, "missing", 0, PRIOR_MINUTES)]
    )


def test_saved_classifier_beats_majority_class_baseline(
    spark, medium_tables, odd_tables, tmp_path
):
    model_path = str(tmp_path / "model")
    [(majority_class,)] = fetch_sql_rows(
        medium_tables, "SELECT mode(difficulty) FROM archive WHERE total_cook_time > 0"
    )
    predictions = collect_rows(predict_difficulty(spark, medium_tables, model_path))
    expected_labels = fetch_sql_rows(
        medium_tables, "SELECT event_id, difficulty FROM change_events"
    )
    assert sorted(row[:2] for row in predictions) == sorted(expected_labels)
    label_pairs = [
        (actual, predicted)
        for _, actual, predicted, _ in predictions
        if actual != "unknown"
    ]
    assert (
        fmean(a == b for a, b in label_pairs)
        >= fmean(a == majority_class for a, _ in label_pairs) + 0.1
    )

    scored_df = label_recipes(
        read_table(spark, odd_tables, "recipe_changes").select("name", "ingredients"),
        model_path,
    )
    distinct_predictions = set(collect_rows(scored_df))
    assert len(distinct_predictions) == len(
        {prediction[:2] for prediction in distinct_predictions}
    )
    assert all(1 / 3 <= confidence <= 1 for *_, confidence in distinct_predictions)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_eight_clusters_meet_explained_variance_threshold(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    keywords_by_id = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT record_id, list(keyword) FROM keyword_hits GROUP BY record_id",
        )
    )
    assignments = collect_rows(cluster_recipes(spark, data_dir))
    assert sorted(row[:2] for row in assignments) == sorted(
        (record_id, len(matches)) for record_id, matches in keywords_by_id.items()
    )

    keywords = sorted(set().union(*keywords_by_id.values()))
    vectors = np.array(
        [
            [keyword in keywords_by_id[row[0]] for keyword in keywords]
            for row in assignments
        ]
    )
    cluster_ids = np.array([row[2] for row in assignments])
    assert set(cluster_ids) == set(range(8))
    assert len(np.unique(np.column_stack([vectors, cluster_ids]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    within_cluster_variance = sum(
        vectors[cluster_ids == cluster].var(axis=0).sum()
        * np.mean(cluster_ids == cluster)
        for cluster in range(8)
    )
    assert within_cluster_variance <= 0.88 * vectors.var(axis=0).sum()


def test_clustering_is_independent_of_input_partitioning(
    spark, medium_tables, tmp_path
):
    for name in ("recipe_archive", "ingredient_keywords"):
        read_table(spark, medium_tables, name).repartition(7).write.parquet(
            table_path(str(tmp_path), name)
        )
    assert_same_rows(
        cluster_recipes(spark, str(tmp_path)),
        collect_rows(cluster_recipes(spark, medium_tables)),
    )


def fit_reference_bands(
    records: list[tuple[str, float]], max_iterations: int
) -> list[tuple]:
    def group_times_by_band() -> dict[str, list[float]]:
        names = [name for name in ("easy", "medium", "hard") if name in dict(records)]
        return {
            name: [time for band, time in records if band == name] for name in names
        }

    for _ in range(max_iterations):
        centroids = {
            name: fmean(map(math.log, times))
            for name, times in group_times_by_band().items()
        }
        records = [
            (
                min(centroids, key=lambda name: abs(centroids[name] - math.log(time))),
                time,
            )
            for _, time in records
        ]
    return [
        (name, len(times), min(times), max(times), geometric_mean(times))
        for name, times in group_times_by_band().items()
    ]


@pytest.mark.parametrize(
    ("tables", "max_iterations"),
    [("small_tables", 100), ("odd_tables", 100), ("odd_tables", 1)],
)
def test_fitted_bands_match_reference_implementation(
    spark, request, tables, max_iterations
):
    data_dir = request.getfixturevalue(tables)
    records = fetch_sql_rows(
        data_dir,
        "SELECT difficulty, total_cook_time FROM archive WHERE total_cook_time > 0",
    )
    expected = fit_reference_bands(records, max_iterations)
    assert_same_rows(fitted_difficulty_bands(spark, data_dir, max_iterations), expected)


def test_band_left_empty_after_reassignment_is_dropped(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        recipe_archive=[record(n, cook_time=f"PT{n}M") for n in (29, 30, 60, 61)],
    )
    bands_df = fitted_difficulty_bands(spark, data_dir).drop("typical_minutes")
    assert_same_rows(bands_df, [("easy", 2, 29, 30), ("hard", 2, 60, 61)])
