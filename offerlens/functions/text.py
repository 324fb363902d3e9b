"""Column expressions for offer keys, tokens and category-set text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retailer value given to offers that apply at any retailer.
ANY_RETAILER = "not retailer specific"
# Retailer value hashed into the id when the retailer is missing.
UNKNOWN_RETAILER = "Unknown"
# Longest value the catalog tables accept, in code points.
MAX_VALUE_CHARS = 1000
# Tokens: maximal runs of ASCII letters and digits after lower-casing.
TOKEN_PATTERN = "[a-z0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_or_null(c) -> Column:
    """True for null or the empty string (blanks-only text is a value)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def filled_retailer(retailer="retailer") -> Column:
    """Retailer with null or empty replaced by the any-retailer value."""
    r = _col(retailer)
    return F.when(is_blank_or_null(r), F.lit(ANY_RETAILER)).otherwise(r)


def offer_id(offer="offer", retailer="retailer") -> Column:
    """SHA-256 hex of the UTF-8 bytes of ``offer-retailer``.

    A null or empty retailer hashes as ``Unknown``; callers that fill the
    retailer first hash the filled value instead.  Brand plays no part.
    """
    r = _col(retailer)
    r = F.when(is_blank_or_null(r), F.lit(UNKNOWN_RETAILER)).otherwise(r)
    return F.sha2(F.concat(_col(offer), F.lit("-"), r), 256)


def too_long(*cols) -> Column:
    """True when any of the columns holds more than the allowed code points."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.length(_col(c)) > MAX_VALUE_CHARS, F.lit(False))
    return cond


def tokens(text, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of tokens: regex matches over the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def format_category_set(categories) -> Column:
    """Write a category list as set text: ``{'A', 'B'}``.

    Names are sorted by code point; a name that holds a single quote is
    written in double quotes.  An empty list is written ``set()``.
    """
    arr = F.array_sort(F.array_distinct(_col(categories)))
    quoted = F.transform(
        arr,
        lambda x: F.when(F.instr(x, "'") > 0, F.concat(F.lit('"'), x, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), x, F.lit("'"))))
    return (F.when(arr.isNull(), F.lit(None).cast("string"))
            .when(F.size(arr) == 0, F.lit("set()"))
            .otherwise(F.concat(F.lit("{"), F.array_join(quoted, ", "), F.lit("}"))))


# An item of set text: a name in single quotes or in double quotes.
SET_ITEM_PATTERN = "'[^']*'|\"[^\"]*\""


def parse_category_set(text) -> Column:
    """Read set text back into a sorted, distinct list of names.

    Each item is the text between a pair of single or double quotes, so
    names keep inner commas, ampersands and apostrophes.  Null stays null;
    ``{}`` and ``set()`` give an empty list.
    """
    items = F.regexp_extract_all(_col(text), F.lit(SET_ITEM_PATTERN), 0)
    names = F.transform(items, lambda x: F.substring(x, 2, F.length(x) - 2))
    return F.array_sort(F.array_distinct(names))


def stringify_columns(df):
    """Every column cast to text for a text-only sink; nulls stay null."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
