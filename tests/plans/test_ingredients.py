import html
import math
import re

from stockpot.functions.servings import with_servings
from stockpot.operators.keywords import read_vocabulary
from stockpot.plans.ingredients.amounts import ingredient_amounts_per_serving
from stockpot.plans.ingredients.lines import structure_ingredient_lines
from stockpot.plans.ingredients.substitutes import (
    extract_food_swaps,
    ingredient_substitutes,
    rank_substitutes,
)
from stockpot.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    change_event,
    make_df,
    record,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)

KEYWORDS = [
    {"keyword_id": keyword_id, "keyword": keyword}
    for keyword_id, keyword in enumerate(
        [
            "Flour",
            "milk",
            "2% milk",
            "onions",
            "salt",
            "lemon",
            "chili (dried)",
            "oil",
            "beef",
            "crème",
        ]
    )
]
# Maps each input line to its expected (quantity, upper quantity, unit, food, note, keyword).
INGREDIENT_LINE_CASES = {
    "2 to 3 large onions, diced": (2, 3, None, "onions", "large, diced", "onions"),
    "1 1/2 Cups  Flour (Optional)": (1.5, None, "cup", "flour", "optional", "flour"),
    "1&frac12; tbsp. <b>oil</b>": (1.5, None, "tablespoon", "oil", None, "oil"),
    "&amp;frac14;&nbsp;tsp salt": (0.25, None, "teaspoon", "salt", None, "salt"),
    "350g/12oz flour": (350, None, "gram", "flour", None, "flour"),
    "0.5 l 2% milk": (0.5, None, "liter", "2% milk", None, "2% milk"),
    "2% milk": (None, None, None, "2% milk", None, "2% milk"),
    "A pinch of salt": (1, None, "pinch", "salt", None, "salt"),
    "1 lemon": (1, None, None, "lemon", None, "lemon"),
    "2 chili (dried)": (2, None, None, "chili", "dried", "chili (dried)"),
    "4 cloves": (4, None, None, "cloves", None, None),
    "1/0 cup 味噌": (None, None, "cup", "味噌", None, None),
    "1,000 g flour": (1000, None, "gram", "flour", None, "flour"),
    "1,5 kg flour": (1.5, None, "kilogram", "flour", None, "flour"),
    "0,125 l milk": (0.125, None, "liter", "milk", None, "milk"),
    "2 (14 oz) cans tomatoes, drained": (
        2,
        None,
        "can",
        "tomatoes",
        "14 oz, drained",
        None,
    ),
    "1 can (400 g) tomatoes": (1, None, "can", "tomatoes", "400 g", None),
    "two eggs": (2, None, None, "eggs", None, None),
    "one or two dozen eggs": (12, 24, None, "eggs", None, None),
    "half a lemon": (0.5, None, None, "lemon", None, "lemon"),
    "five-spice powder": (None, None, None, "five-spice powder", None, None),
    "1 &#66;eef bone": (1, None, None, "beef bone", None, "beef"),
    "1 cup cre\u0300me": (1, None, "cup", "cre\u0300me", None, "crème"),
}


def test_ingredient_lines_are_parsed_in_order(spark, tmp_path):
    first_line, *other_lines = INGREDIENT_LINE_CASES
    archive = [
        record(1, ingredients=f"{first_line}; " + "\r\n\n".join(other_lines)),
        record(2),
        record(3, ingredients=" \t"),
    ]
    data_dir = write_tables(
        tmp_path, recipe_archive=archive, ingredient_keywords=KEYWORDS
    )
    lines_df = structure_ingredient_lines(spark, data_dir)
    assert_same_rows(
        lines_df.drop("ingredient_line"),
        [(1, n, *fields) for n, fields in enumerate(INGREDIENT_LINE_CASES.values(), 1)],
    )


def test_literal_ampersand_before_semicolon_is_not_parsed_as_html_entity(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        recipe_archive=[record(1, ingredients="salt&pepper; 1 cup M&Ms; 2 eggs")],
    )
    lines_df = structure_ingredient_lines(spark, data_dir).select("line_no", "food")
    assert_same_rows(lines_df, [(1, "salt&pepper"), (2, "m&ms"), (3, "eggs")])


def test_servings_are_parsed_only_from_yields_with_serving_counts(spark):
    expected = {
        "4": 4,
        "Serves 4-6": 5,
        "4&ndash;6": 5,
        "2 to 3 people": 2.5,
        "Serves  two": 2,
        "For 6.": 6,
    }
    expected |= {
        "2 dozen": 24,
        "Makes about\xa012 pieces": 12,
        "8 servings (1 cup each)": 8,
        "6 &nbsp;": 6,
    }
    expected |= dict.fromkeys(
        [
            "One 9-inch tin",
            "1 loaf",
            "1.5 litres",
            "½ batch",
            "Feeds a crowd",
            "0",
            "",
            None,
        ]
    )
    archive_df = make_df(
        spark,
        "recipe_archive",
        [record(1, name=text, recipe_yield=text) for text in expected],
    )
    assert (
        dict(collect_rows(with_servings(archive_df).select("name", "servings")))
        == expected
    )


def test_parsing_preserves_all_lines_of_edge_case_records(spark, odd_tables):
    expected = []
    for record_id, raw_text in fetch_sql_rows(
        odd_tables, "SELECT record_id, coalesce(ingredients, '') FROM recipe_archive"
    ):
        normalized_lines = (
            " ".join(raw_line.split())
            for raw_line in re.split("[;\r\n]", html.unescape(raw_text).lower())
        )
        expected += [
            (record_id, line_no, line)
            for line_no, line in enumerate(filter(None, normalized_lines), 1)
        ]
    lines_df = structure_ingredient_lines(spark, odd_tables)
    assert_same_rows(
        lines_df.select("record_id", "line_no", "ingredient_line"), expected
    )


def test_quantity_and_keyword_are_extracted_from_nearly_all_archive_lines(
    spark, small_tables
):
    lines_df = structure_ingredient_lines(spark, small_tables)
    quantity_coverage, keyword_coverage = lines_df.selectExpr(
        "count(quantity) / count(1)", "count(keyword) / count(1)"
    ).first()
    assert quantity_coverage > 0.95
    assert keyword_coverage > 0.99


def test_amounts_are_converted_to_base_units_per_serving(spark, tmp_path):
    archive = [
        record(
            1,
            recipe_yield="Serves 4",
            ingredients="0.4 kg flour\n1-3 onions\n2 cups milk\nsalt\n0 lemon",
        ),
        record(2, recipe_yield="2 dozen", ingredients="480 g flour\n3 stones"),
        record(
            3, recipe_yield="One 9-inch tin", ingredients="9 kg flour\n2 pinches salt"
        ),
    ]
    data_dir = write_tables(
        tmp_path, recipe_archive=archive, ingredient_keywords=KEYWORDS
    )
    expected = [
        ("flour", "gram", 2, math.sqrt(100 * 20), 1),
        ("onions", "piece", 1, 0.5, 0),
        ("milk", "milliliter", 1, 118.294, 0),
        ("salt", "pinch", 0, None, 1),
    ]
    assert_same_rows(ingredient_amounts_per_serving(spark, data_dir), expected)


def test_swaps_are_deduplicated_and_counted_in_both_directions(spark, tmp_path):
    ingredient_versions = ["flour\nmilk", "flour\noil", "salt\nlemon", None]
    changes = [
        change_event(n, "bread", n, 9 - n, ingredients=text)
        for n, text in enumerate(ingredient_versions)
    ]
    data_dir = write_tables(
        tmp_path, recipe_changes=changes * 2, ingredient_keywords=KEYWORDS
    )
    substitutes_df = ingredient_substitutes(spark, data_dir).select(
        "ingredient", "place", "substitute", "n_swaps"
    )
    assert_same_rows(substitutes_df, [("milk", 1, "oil", 1), ("oil", 1, "milk", 1)])


def test_substitutes_predict_swaps_in_held_out_recipes(spark, medium_tables):
    archive_df, changes_df = (
        read_table(spark, medium_tables, name)
        for name in ("recipe_archive", "recipe_changes")
    )
    vocabulary = read_vocabulary(spark, medium_tables)
    ranked_df = rank_substitutes(
        archive_df, changes_df.filter("hash(url) > 0"), vocabulary
    )
    predicted_swaps = set(collect_rows(ranked_df.select("ingredient", "substitute")))
    held_out_df = extract_food_swaps(changes_df.filter("hash(url) <= 0"), vocabulary)
    actual_swaps = collect_rows(
        held_out_df.select(vocabulary.keyword("removed"), vocabulary.keyword("added"))
    )
    assert len(actual_swaps) > 30
    assert sum(swap in predicted_swaps for swap in actual_swaps) > 0.6 * len(
        actual_swaps
    )
