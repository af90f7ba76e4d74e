"""Test the pipeline from raw records to the report against hand-computed results."""

from datetime import date

from stockpot.operators.difficulty import ingredient_report
from stockpot.operators.feed import classify_lines, parse_lines
from stockpot.operators.preprocess import preprocess
from stockpot.plans.records.cleaning import preprocess_recipes
from stockpot.schema import VALIDATED_RECORD_SCHEMA
from tests.support import (
    assert_same_rows,
    feed_line,
    make_df,
    record,
    collect_rows,
    write_tables,
)

RUN_DATE = date(2020, 1, 2)


def test_preprocesses_all_fields(spark):
    raw_record = record(
        1,
        cook_time="PT1H",
        date_published="2011-6-17T10:00",
        description=" Slow &AMP; Low ",
        image="",
        ingredients="Beef\nSalt",
        name="   ",
        prep_time="PT30S",
        url="http://A.example/ ",
    )
    processed_df = preprocess(
        make_df(spark, "recipe_archive", [raw_record]), RUN_DATE
    ).select(*VALIDATED_RECORD_SCHEMA)
    assert dict(processed_df.dtypes) == VALIDATED_RECORD_SCHEMA
    assert collect_rows(processed_df) == [
        (
            60,
            date(2011, 6, 17),
            "slow & low",
            None,
            "beef\nsalt",
            None,
            0.5,
            None,
            "http://A.example/ ",
            60.5,
            RUN_DATE,
        )
    ]


def test_execution_date_defaults_to_current_date(spark):
    processed_df = preprocess(make_df(spark, "recipe_archive", [record(1)]))
    assert not processed_df.schema["execution_date"].nullable
    assert processed_df.filter("execution_date = current_date()").count() == 1


def test_job_processes_all_records_with_current_execution_date(spark, tmp_path):
    soup = {
        "name": "Pea Soup",
        "cook_time": "PT40M",
        "prep_time": "PT5M",
        "date_published": "2008-01-31",
    }
    archive = [
        record(1, **soup),
        record(2, **soup),
        record(
            3,
            name="Cured Ham",
            cook_time="PT170H",
            prep_time="PT10H",
            date_published="2008-02-30",
        ),
        record(
            4, name="Tea", cook_time="", prep_time="PT90S", date_published=" 2009-3-4"
        ),
        record(
            5,
            name="Mac &amp; Cheese",
            cook_time="PT",
            prep_time="soon",
            date_published="",
        ),
        record(6, name="", cook_time="P1DT2H"),
        record(7),
    ]
    processed_df = preprocess_recipes(
        spark, write_tables(tmp_path, recipe_archive=archive)
    )
    assert {field.name for field in processed_df.schema if field.nullable} >= {
        "name",
        "date_published",
        "url",
    }
    assert not processed_df.schema["execution_date"].nullable
    today_df = processed_df.filter("execution_date = current_date()")
    expected = [
        *((n, "pea soup", 40, 5, 45, date(2008, 1, 31)) for n in (1, 2)),
        (3, "cured ham", 10_200, 600, 10_800, None),
        (4, "tea", 0, 1.5, 1.5, date(2009, 3, 4)),
        (5, "mac & cheese", 0, 0, 0, None),
        (6, None, 120, 0, 120, None),
        (7, None, 0, 0, 0, None),
    ]
    columns = [
        "record_id",
        "name",
        "cook_time",
        "prep_time",
        "total_cook_time",
        "date_published",
    ]
    assert_same_rows(today_df.select(columns), expected)


def test_json_numbers_in_string_fields_keep_original_text(spark):
    numbers = [
        "3",
        "1e3",
        "1e400",
        "-1E-400",
        "4.50",
        "0.12345678901234567890123",
        "12345678901234567890123",
    ]
    texts = [
        f'{{"name": 7.0, "name" : {number}, "image": {{"name": 8.5}}, "url": "1.0"}}'
        for number in numbers
    ]
    parsed_df = parse_lines(
        make_df(spark, "feed_lines", [feed_line(1, text) for text in texts])
    )
    assert_same_rows(
        parsed_df.select("name", "url"), [(number, "1.0") for number in numbers]
    )


def test_report_averages_nonzero_times_of_matching_recipes_in_descending_order(spark):
    recipes = [
        ("PT10M", "Beef"),
        ("PT10M", "Chicken"),
        ("PT20M", "Beef"),
        ("PT20M", "beef and chicken"),
        ("PT90M", "Beef"),
        ("PT90H", "beef"),
        ("", "Beef"),
        ("PT5M", None),
    ]
    rows = [
        record(n, cook_time=duration, prep_time=duration, ingredients=text)
        for n, (duration, text) in enumerate(recipes)
    ]
    processed_df = preprocess(make_df(spark, "recipe_archive", rows))
    assert collect_rows(ingredient_report(processed_df, "BEEF")) == [
        ("hard", 5490),
        ("medium", 40),
        ("easy", 20),
    ]
    assert collect_rows(ingredient_report(processed_df, "b%f")) == []


def test_only_malformed_or_empty_records_are_classified_as_corrupt(spark):
    # The malformed lines are synthetic test data.
    expected_reasons = {
        '{"name": "cut': "malformed",
        "null": "malformed",
        '[{"name": "a"}, {"name": "b"}]': "malformed",
        "\r": "malformed",
        "{}": "empty",
        '{"Name": "x", "name": " ", "cookTime": "", "datePublished": "soon"}': "empty",
        '{"prepTime": "PT"}': None,
        '{"url": " "}': None,
    }
    lines_df = make_df(
        spark,
        "feed_lines",
        [feed_line(n, text) for n, text in enumerate([*expected_reasons, "", " \t"])],
    )
    assert_same_rows(
        classify_lines(lines_df).select("line_id", "reason", "corrupt_record"),
        [
            (n, reason, text if reason == "malformed" else None)
            for n, (text, reason) in enumerate(expected_reasons.items())
        ],
    )
