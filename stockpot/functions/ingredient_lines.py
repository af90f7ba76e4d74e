"""Parsing of ingredient lines into amount, unit, food and preparation note."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    try_element_at,
    when,
)

from stockpot.functions.expressions import collection_literal, quoted
from stockpot.functions.text import decode_html

# Canonical units and their accepted spellings. A plural suffix is always allowed.
UNIT_SPELLINGS = {
    "teaspoon": ("teaspoon", "tsp"),
    "tablespoon": ("tablespoon", "tbsp", "tbs"),
    "fluid ounce": ("fluid ounce", "fl oz", "fl. oz", "floz"),
    "cup": ("cup",),
    "pint": ("pint", "pt"),
    "quart": ("quart", "qt"),
    "gallon": ("gallon",),
    "milliliter": ("milliliter", "millilitre", "ml"),
    "liter": ("liter", "litre", "l"),
    "gram": ("gram", "gramme", "g"),
    "kilogram": ("kilogram", "kilo", "kg"),
    "ounce": ("ounce", "oz"),
    "pound": ("pound", "lb"),
    "pinch": ("pinch",),
    "dash": ("dash",),
    "splash": ("splash",),
    "handful": ("handful",),
    "bunch": ("bunch",),
    "sprig": ("sprig",),
    "clove": ("clove",),
    "slice": ("slice",),
    "stick": ("stick",),
    "can": ("can", "tin"),
    "package": ("package", "packet"),
}
# Conversion factors from weight units to grams and from volume units to milliliters (US measures).
METRIC_SIZES = {
    "gram": {"gram": 1, "kilogram": 1000, "ounce": 28.3495, "pound": 453.592},
    "milliliter": {
        "milliliter": 1,
        "liter": 1000,
        "teaspoon": 4.92892,
        "tablespoon": 14.7868,
        "fluid ounce": 29.5735,
        "cup": 236.588,
        "pint": 473.176,
        "quart": 946.353,
        "gallon": 3785.41,
    },
}
# Adjectives that precede a food but are not part of its name.
QUALIFIERS = ("small", "medium", "large", "fresh", "dried", "frozen", "ripe")
# Numeric values of spelled-out amounts.
NUMBER_WORDS = {
    **dict(
        zip(
            "one two three four five six seven eight nine ten eleven twelve".split(),
            range(1, 13),
        )
    ),
    "half a dozen": 6,
    "half an": 0.5,
    "half a": 0.5,
    "a dozen": 12,
    "an": 1,
    "a": 1,
}

_UNIT_BY_SPELLING = {
    spelling: unit
    for unit, spellings in UNIT_SPELLINGS.items()
    for spelling in spellings
}
_UNICODE_FRACTIONS = "¼½¾⅓⅔⅕⅖⅗⅘⅙⅚⅛⅜⅝⅞"
_FRACTION_PATTERN = f"(?:[0-9]++/[0-9]++|[{_UNICODE_FRACTIONS}])"
# A comma before exactly three digits is a thousands separator; any other comma between digits is a decimal separator.
_THOUSANDS_PATTERN = r"[1-9][0-9]{0,2}(?:,[0-9]{3})++(?:\.[0-9]++)?+(?![0-9])"
_NUMBER_PATTERN = rf"(?:(?:[0-9]++[ -]?)?{_FRACTION_PATTERN}|{_THOUSANDS_PATTERN}|[0-9]*+\.[0-9]++|[0-9]++(?:,[0-9]++)?+)"
_AMOUNT_PATTERN = rf"{_NUMBER_PATTERN}(?!%)|(?:{'|'.join(NUMBER_WORDS)})(?![^ .])"
# Three capture groups: the amount, the upper bound of a range, and the word "dozen".
QUANTITY_PATTERN = (
    rf"({_AMOUNT_PATTERN})(?: ?(?:-|–|to|or) ?({_AMOUNT_PATTERN}))?(?: (dozen)\b)?"
)
_UNIT_PATTERN = "|".join(
    spelling.replace(".", r"\.")
    for spelling in sorted(_UNIT_BY_SPELLING, key=len, reverse=True)
)

LINE_FIELDS = (
    "amount",
    "amount_to",
    "dozen",
    "size",
    "unit",
    "unit_size",
    "qualifier",
    "food",
    "remark",
)
_SEPARATOR = "\n"
_MARKUP_CHARS = ("<", "&", "\t", "\N{NO-BREAK SPACE}")
_SIZE_PATTERN = r"(?:\(([^()]*+)\) ?+(?=[^,(]))?"
_LINE_PATTERN = (
    rf"(?s)\A(?:{QUANTITY_PATTERN} ?{_SIZE_PATTERN})?"
    # A unit must be followed by a food. An alternative measure, as in "350g/12oz", is skipped.
    rf"(?:({_UNIT_PATTERN})(?:e?s)?(?!\p{{L}})\.?(?:/{_NUMBER_PATTERN} ?\p{{L}}++)? ?+{_SIZE_PATTERN}(?:of )?+(?=[^,(]))?"
    rf"(?:({'|'.join(QUALIFIERS)}) )?"
    r"([^,(]*+)(.*+)\z"
)


def strip_markup(text_col: str) -> Column:
    """Decode double-escaped entities in cleaned text, then lowercase it, strip tags and normalize whitespace."""
    with_newlines = regexp_replace(lower(decode_html(text_col)), r"<br ?/?>", "\n")
    plain_text = regexp_replace(
        with_newlines, r"(?:</?[a-z][^<>]*+>|\h){2,}+|</?[a-z][^<>]*+>|[\h&&[^ ]]", " "
    )
    has_markup = " OR ".join(
        f"contains({quoted(text_col)}, '{char}')" for char in _MARKUP_CHARS
    )
    return when(expr(has_markup), plain_text).otherwise(lower(text_col))


def split_lines(plain_text: Column) -> Column:
    """Split ingredients at line breaks and semicolons into trimmed, non-empty lines."""
    return regexp_extract_all(plain_text, lit(r"[^ ;\r\n](?:[^;\r\n]*[^ ;\r\n])?"), 0)


def parse_ingredient_line(line_col: str) -> Column:
    """Parse a line into an array of ``LINE_FIELDS`` values with one regex match. Missing fields are empty strings."""
    replacement = _SEPARATOR.join(
        f"${group}" for group in range(1, len(LINE_FIELDS) + 1)
    )
    return split(regexp_replace(line_col, _LINE_PATTERN, replacement), _SEPARATOR)


def parse_amount(amount_col: str, dozen_col: str) -> Column:
    """Parse an amount such as "2", "2.5", "1 1/2", "1½" or "two". A non-empty ``dozen_col`` multiplies it by 12."""
    text = quoted(amount_col)
    fraction_entries = ", ".join(
        f"'{char}', {unicodedata.numeric(char)}D" for char in _UNICODE_FRACTIONS
    )
    word_entries = ", ".join(
        f"'{word}', {value}D" for word, value in NUMBER_WORDS.items()
    )

    def number_sql(pattern: str) -> str:
        return f"double(concat('0', regexp_extract({text}, '{pattern}', 1)))"

    value = expr(f"""CASE WHEN {text} = '' THEN NULL
                 WHEN left({text}, 1) BETWEEN 'a' AND 'z' THEN map({word_entries})[{text}]
                 WHEN contains({text}, '/')
                     THEN {number_sql("^([0-9]++)[ -]")} + try_divide({number_sql("([0-9]++)/")}, {number_sql("/([0-9]++)")})
                 WHEN right({text}, 1) > '9' THEN {number_sql("^([0-9]++)")} + map({fraction_entries})[right({text}, 1)]
                 WHEN contains({text}, ',')
                     THEN double(replace({text}, ',', IF({text} RLIKE r'\\A{_THOUSANDS_PATTERN}', '', '.')))
                 ELSE double({text}) END""")
    return value * when(col(dozen_col) == "", 1).otherwise(12)


def normalize_unit(unit_col: str) -> Column:
    """Map a unit spelling to its canonical name, or null if it is not recognized."""
    return try_element_at(
        collection_literal(_UNIT_BY_SPELLING, "map<string, string>"), col(unit_col)
    )


def to_metric_measure(unit_col: str) -> Column:
    """Return a unit's metric ``measure`` and conversion factor ``size``. Other units are kept; null becomes "piece"."""
    conversions = {
        name: {"measure": measure, "size": factor}
        for measure, factors in METRIC_SIZES.items()
        for name, factor in factors.items()
    }
    conversion = try_element_at(
        collection_literal(
            conversions, "map<string, struct<measure: string, size: double>>"
        ),
        col(unit_col),
    )
    return coalesce(
        conversion,
        expr(f"struct(coalesce({quoted(unit_col)}, 'piece') AS measure, 1D AS size)"),
    )
