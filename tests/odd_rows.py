"""Edge-case input tables. All rows, including the malformed JSON and garbled text, are synthetic test data."""

import random
from datetime import datetime

from tests.support import change_event, feed_line, json_line, record

SKEWED_URL = "http://www.one-page.example/view"

_BLANK_VALUES = [None, "", "   "]
_DURATIONS = [
    *_BLANK_VALUES,
    *[
        "PT",
        "PT0M",
        "PT5M",
        "PT15M",
        "PT30M",
        "PT1H",
        "PT90M",
        "PT1H30M",
        "PT45S",
        "PT29M59S",
        "PT007M",
        "PT1H2H",
    ],
    *[
        "P1DT2H",
        "P1M",
        "P0Y2W",
        "PT1.5H",
        "PT0,5M",
        "pt5m",
        "PT5M\n",
        " PT5M",
        "P1DT",
        "20 Min",
        "PT٥M",
    ],
    *["PT40000000H", "PT2147483648M", "PT99999999999H"],
]
_DATES = [
    *_BLANK_VALUES,
    *[
        "2008-06-17",
        "2011-6-7",
        " 2011-06-17T10:00",
        "2011-02-30",
        "2012-02-29",
        "17/06/2011",
        "17-06-2011",
    ],
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "11-6-7",
        "9999-12-31",
        "2011-06-171",
        "2019-10-20",
    ],
]
_TEXTS = [
    *_BLANK_VALUES,
    *[
        "Stew",
        "STEW",
        " Stew ",
        "Beef  Stew",
        "&nbsp;",
        "&#1;",
        "Cr&Egrave;me &amp;amp; Pie",
        "a\tb\n",
        "味噌 🍲",
    ],
    *[
        'Say "when", R&D',
        "&#66;eef &notable; &#x1F372 &bogus;",
        "long " * 4000 + "&amp; end",
    ],
]
_YIELDS = [
    *_BLANK_VALUES,
    "4",
    "Serves 4-6",
    "0",
    "007",
    "10000",
    "2 dozen",
    "&#52; bowls",
    "1  2",
    "many",
]
_URLS = [
    *_BLANK_VALUES,
    *[f"https://pots.example/{number}" for number in range(12)],
    *[
        "HTTP://WWW.Pots.example:80/1",
        "https://pots.example/1 ",
        "https://www.",
        "ftp://pots.example",
        "http://é?x",
    ],
    *["http://far.example/～", "http://far.example/🍲", "http://it's.example/\\"],
]
_INGREDIENT_LINES = [
    *[
        "",
        " ",
        "1 lb Beef",
        "2 beefsteak tomatoes",
        "1 b&#101;ef bone",
        "1 be  ef rib",
        "1 steak",
        "\t2 eggs ",
    ],
    *[
        "1 eggplant",
        "1 egg",
        "½ cup half &amp; half",
        "1 cup 2% milk",
        "2 chili (dried)",
        "1 cup ham",
        "ham",
    ],
    *[
        "graham crackers",
        "Salt & Pepper",
        "salt; oil",
        "2 tbsp olive oil",
        "味噌",
        "1 JALAPEÑO",
        "saltimbocca",
    ],
]
_KEYWORDS = [
    (1, "Meat", None),
    (2, "BEEF", 1),
    (3, "beef", 99),
    (4, "steak", 2),
    (5, "", 1),
    (6, " ham", 5),
    (7, None, 8),
    (8, "egg", 7),
    (9, "eggplant", 9),
    (10, "half & half", 8),
    (11, "2% milk", 10),
    (12, "chili (dried)", None),
    (13, "salt", None),
    (14, "oil", 13),
    (15, "olive oil", 14),
    (16, "味噌", 13),
    (17, "Jalapeño", 12),
    (-18, 'say "when", \\', None),
    (2**40, "ham", 1),
]
_EDGE_CASE_LINES = [
    *[
        "",
        " \t",
        "{}",
        " { } ",
        "null",
        "42",
        '"text"',
        "[]",
        "[1]",
        "502 Bad Gateway",
        '{name: "x"}',
        '{"name":"x",}',
    ],
    *[
        '{"name": "cut',
        'off", "url": "u"}',
        '{"name": NaN}',
        '{"name": "a\ttab"}',
        '{"Name": "x", "extra": 1}',
    ],
    '{"name": "first", "name": "last", "url": "gone", "url": null, "image": 1, "image": "i"}',
    '{"recipeYield": 3, "ingredients": ["Beef",2], "image": {"src":"a: \\"b\\""}, "name": true, "cookTime": 1.5}',
    '{"n\\u0061me": "escaped key", "": "no key", "description": "[1]", "recipeYield": "true"}',
    '{"cookTime": "", "prepTime": null, "name": "  ", "datePublished": "soon"}',
    '{"prepTime": "PT1M"}',
    '{"cookTime": " "}',
    '{"unreadable_text": "a key like any other", "name": "x"}\r',
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the five input tables, with many duplicate rows and about a third of the recipes sharing one URL."""
    rng = random.Random(7)
    recipes = [_generate_recipe(rng) for _ in range(150)] + [{}]
    moved_recipes = [
        recipe | {"url": f"https://moved.example/{rng.randrange(40)}"}
        for recipe in recipes[:25]
    ]
    archive = [
        record(
            n - 5,
            rng.choice([1, 2, 3, 9, 14, 28]),
            **rng.choice(recipes + moved_recipes),
        )
        for n in range(300)
    ]
    return {
        "recipe_archive": archive,
        "recipe_changes": _generate_changes(rng, recipes),
        "feed_lines": _generate_feed_lines(rng, recipes),
        "feed_files": [_generate_file_entry(rng, file_id) for file_id in range(2, 30)],
        "ingredient_keywords": [
            dict(zip(("keyword_id", "keyword", "parent_id"), row)) for row in _KEYWORDS
        ],
    }


def _generate_recipe(rng: random.Random) -> dict:
    ingredients = rng.choice(["\n", "\n", "\r\n", "; "]).join(
        rng.choices(_INGREDIENT_LINES, k=rng.randrange(12))
    )
    return {
        "cook_time": rng.choice(_DURATIONS),
        "date_published": rng.choice(_DATES),
        "description": rng.choice(_TEXTS),
        "image": rng.choice([*_BLANK_VALUES, "http://img.example/a.jpg"]),
        "ingredients": ingredients if rng.random() < 0.9 else None,
        "name": rng.choice(_TEXTS),
        "prep_time": rng.choice(_DURATIONS),
        "recipe_yield": rng.choice(_YIELDS),
        "url": SKEWED_URL if rng.random() < 1 / 3 else rng.choice(_URLS),
    }


def _generate_changes(rng: random.Random, recipes: list[dict]) -> list[dict]:
    events = []
    for event_id in range(-3, 240):
        arrival_minute = (
            rng.choice([0, 1, 8, 9, 18, 26]) * 1440 + rng.randrange(12) * 30
        )
        delay = rng.choice([None, 0, 0, 0, 30, 1e-7, -600, 1440, 1440.5, 12_000])
        fields = dict(rng.choice(recipes[:6] if event_id % 2 else recipes))
        events.append(
            change_event(
                event_id,
                fields.pop("url", None),
                None if delay is None else arrival_minute - delay,
                arrival_minute,
            )
        )
        events[-1] |= fields
    events[10]["changed_at"], events[11]["changed_at"] = datetime(
        1969, 12, 31, 23, 59
    ), datetime(9999, 12, 31)
    deliveries = events + rng.choices(events, k=30) + [events[20]] * 100
    rng.shuffle(deliveries)
    return deliveries


def _generate_feed_lines(rng: random.Random, recipes: list[dict]) -> list[dict]:
    json_lines = [json_line(**recipe) for recipe in recipes]
    files = [
        _EDGE_CASE_LINES,
        json_lines,
        *(
            rng.choices(json_lines + _EDGE_CASE_LINES, k=rng.randrange(1, 5))
            for _ in range(14)
        ),
    ]
    files += [
        json_lines,
        files[2],
        files[2],
        _EDGE_CASE_LINES[::-1],
        ["", "a"],
        ["a", ""],
        ["a", "a"],
        ["b", "b"],
    ]
    lines = []
    for file_id, content in enumerate(files):
        arrival_minute = rng.choice(
            [0, 360, 8 * 1440, 8 * 1440 - 1, 18 * 1440, 26 * 1440]
        )
        lines += [
            feed_line(len(lines) + offset, text, arrival_minute, file_id)
            for offset, text in enumerate(content, 1)
        ]
    return [line | {"line_no": 1 + line["line_no"] // 2} for line in lines]


def _generate_file_entry(rng: random.Random, file_id: int) -> dict:
    return {
        "file_id": file_id,
        "file_path": f"recipe_changes/2019/11/03/{file_id}.json",
        "sent_at": rng.choice(
            [None, datetime(2019, 11, 2, 23), datetime(2019, 11, 11)]
        ),
        "declared_lines": rng.choice([None, -1, 0, 1, 2, 3]),
    }
