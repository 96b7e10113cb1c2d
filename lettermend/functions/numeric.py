"""Expressions for parsing numbers from noisy text."""

from lettermend.functions.sql import Sql, is_in_word_set, typed_literal, let, struct
from lettermend.functions.text import all_matches, first_match, replaced

INTEGER_PATTERN = r"[-+]?[0-9]+"
NUMBER_PATTERN = r"[-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"

# English number words. Values below 100 are added to the current group; the rest multiply it.
_SMALL_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen"
).split()
_TENS_WORDS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_WORD_VALUES = {
    **dict(zip(_SMALL_NUMBER_WORDS, range(20))),
    **dict(zip(_TENS_WORDS, range(20, 100, 10))),
    **{"hundred": 10**2, "thousand": 10**3, "million": 10**6, "billion": 10**9},
}
# Filler and currency words that are ignored when parsing number words.
_SKIPPED_WORDS = (
    "and",
    "only",
    "usd",
    "eur",
    "inr",
    "dollar",
    "dollars",
    "rupee",
    "rupees",
)

# Maps each decimal type to its maximum scale and its maximum unscaled value at that scale.
DECIMAL_LIMITS = {"NUMERIC": (9, 10**38 - 1), "BIGNUMERIC": (38, 2**255 - 1)}


def parse_number_words(text: Sql) -> Sql:
    """Convert English number words to a digit string; null if they do not form a number."""
    words = all_matches(f"lower({text})", "[a-z]+")
    amounts = f"""transform(
        filter({words}, word -> NOT {is_in_word_set("word", _SKIPPED_WORDS)}),
        word -> {typed_literal(_WORD_VALUES, "map<string,decimal(10,0)>")}[word])"""
    scaled = "try_multiply(sums.open, amount)"
    total = f"""aggregate(
        amounts,
        {typed_literal({"closed": 0, "open": 0}, "closed decimal(38,0), open decimal(38,0)")},
        (sums, amount) -> CASE
            WHEN amount < 100 THEN {struct(closed="sums.closed", open="try_add(sums.open, amount)")}
            WHEN sums.open = 0 THEN NULL
            WHEN amount = 100 THEN {struct(closed="sums.closed", open=scaled)}
            ELSE {struct(closed=f"try_add(sums.closed, {scaled})", open="0")} END,
        sums -> string(try_add(sums.closed, sums.open)))"""
    return let("amounts", amounts, f"IF(size(amounts) > 0, {total}, NULL)")


def find_number(text: Sql) -> Sql:
    """Extract the first number, e.g. 1204.5 from "near 1,204.5kg", falling back to number words."""
    number = f"coalesce({first_match('ungrouped', NUMBER_PATTERN)}, {parse_number_words('ungrouped')})"
    return let("ungrouped", f"replace({text}, ',', '')", number)


def parse_leading_integer(number: Sql) -> Sql:
    """Parse the sign and leading digits of a numeric string as a bigint; null on overflow."""
    return f"try_cast({first_match(number, INTEGER_PATTERN)} AS BIGINT)"


def truncate_to_bigint(number: Sql) -> Sql:
    """Truncate a numeric string to a bigint without rounding error; null on overflow."""
    int_width = "length(parts.digits) - parts.scale"
    return let(
        "parts",
        _parts(number),
        f"""CASE WHEN parts.digits = '' OR {int_width} <= 0 THEN 0L
            WHEN {int_width} <= 19
                THEN try_cast(parts.sign || rpad(parts.digits, int({int_width}), '0') AS BIGINT) END""",
    )


def parse_finite_double(number: Sql) -> Sql:
    """Parse a numeric string as the nearest double; null if the result is infinite."""
    finite = "IF(abs(nearest) < double('Infinity'), nearest, NULL)"
    return let("nearest", f"try_cast({number} AS DOUBLE)", finite)


def normalize_decimal(number: Sql, decimal_type: Sql) -> Sql:
    """Convert a numeric string to plain notation; null if it exceeds the type's range or scale.

    Uses string operations because BIGNUMERIC is twice as wide as Spark's widest decimal, and
    because a cast would silently drop excess fractional digits.
    """
    limits = {
        name: {"scale": scale, "top": str(max_value)}
        for name, (scale, max_value) in DECIMAL_LIMITS.items()
    }
    bound = f"{typed_literal(limits, 'map<string,struct<scale:int,top:string>>')}[{decimal_type}]"
    precision = "length(parts.bound.top)"
    padding = "parts.bound.scale - parts.scale"
    unscaled = (
        f"lpad(concat(parts.digits, repeat('0', int({padding}))), {precision}, '0')"
    )
    fixed_point = f"overlay(units, '.', {precision} - parts.bound.scale + 1, 0)"
    trimmed = replaced(fixed_point, r"^0+(?=[0-9])|\.?0+$")
    checked = let(
        "units",
        unscaled,
        f"IF(units <= parts.bound.top, parts.sign || {trimmed}, NULL)",
    )
    return let(
        "parts",
        _parts(number, bound=bound),
        f"""CASE WHEN {padding} < 0 THEN NULL
            WHEN parts.digits = '' THEN '0'
            WHEN length(parts.digits) + {padding} <= {precision} THEN {checked} END""",
    )


def _parts(number: Sql, **others: Sql) -> Sql:
    """Split a numeric string into ``sign``, ``digits`` (without leading zeros) and ``scale``."""
    fraction = first_match("spelled", r"\.([0-9]+)", 1)
    exponent = first_match("spelled", r"[eE](.+)", 1)
    parts = struct(
        sign="IF(startswith(spelled, '-'), '-', '')",
        digits=replaced("replace(spelled, '.', '')", r"^[-+]?0*|[eE].*"),
        scale=f"coalesce(length({fraction}), 0) - coalesce(double({exponent}), 0)",
        **others,
    )
    return let("spelled", number, parts)
