"""Feature extraction from recipe text."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, regexp_extract_all, upper

from stockpot.functions.text import clean_text


def tokenize_recipe() -> Column:
    """Tokenize a raw record's name and ingredients into words. Null fields produce no tokens.

    Name tokens are uppercased to make them separate features, since "roast" is more informative in the name
    than in the ingredient "roast beef". Description and yield are excluded because they increase held-out error.
    """
    name, ingredients = (
        clean_text(field, join_words=False) for field in ("name", "ingredients")
    )
    return regexp_extract_all(
        concat_ws(" ", upper(name), ingredients), lit(r"\p{L}{2,}"), 0
    )
