"""Parse JSON values, validate them against field types, and coerce them."""

import json
import math
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from decimal import Decimal
from fractions import Fraction

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
TEMPORAL_TYPES = ("TIMESTAMP", "DATE", "DATETIME", "TIME")
NUMERIC = ("INT64", "FLOAT64", "NUMERIC", "BIGNUMERIC")

# Sentinel for a missing object key or for text that is not valid JSON.
ABSENT = type("Absent", (), {"__repr__": lambda self: "ABSENT"})()

_NUMBER_PATTERN = r"[-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_ISO_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d|\d{8})([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[-+]\d\d:?[0-5]\d)?)?"
)
_BOOLEAN_STRINGS = {
    word: word in "true t yes y 1".split()
    for word in "true t yes y 1 false f no n 0".split()
}
_BELOW_TWENTY = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen"
).split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number in canonical string form."""

    text: str

    @classmethod
    def read(cls, text):
        if "e" in text.lower():
            return cls(text)
        return cls(_format_plain_decimal(Decimal(text)))


def trim(text):
    return (text or "").strip(WHITESPACE)


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber.read,
            parse_float=JsonNumber.read,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return ABSENT


def parse_object(text):
    value = parse(text)
    return value if isinstance(value, dict) else None


def canonical(value):
    match value:
        case dict():
            members = (
                f"{canonical(name)}:{canonical(value[name])}" for name in sorted(value)
            )
            return "{" + ",".join(members) + "}"
        case list():
            return "[" + ",".join(map(canonical, value)) + "]"
        case JsonNumber(text):
            return text
    serialized = json.dumps(None if value is ABSENT else value, ensure_ascii=False)
    return serialized.encode(errors="backslashreplace").decode()


def kind(value):
    kinds = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return "absent" if value is ABSENT else kinds.get(type(value), "null")


def as_text(value):
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return None if value in (None, ABSENT) else canonical(value)


def missing(value):
    return value in (ABSENT, None, "")


def empty(value):
    return (
        Decimal(value.text) == 0
        if isinstance(value, JsonNumber)
        else value is ABSENT or not value
    )


def is_container(value):
    return isinstance(value, dict | list)


def depth(value):
    children = value.values() if isinstance(value, dict) else value
    return 1 + max(map(depth, children), default=0) if is_container(value) else 0


def cleaned(value):
    match value:
        case str():
            return re.sub(
                r"[\x00-\x08\x0b\x0c\x0e-\x1f]",
                "",
                value.encode(errors="ignore").decode(),
            )
        case list():
            return list(map(cleaned, value))
        case dict():
            return dict(zip(value, map(cleaned, value.values())))
    return value


def parse_iso_timestamp(value):
    if not isinstance(value, str) or not re.fullmatch(
        _ISO_TIMESTAMP_PATTERN, trim(value), re.ASCII
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(trim(value))
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )
    except (ValueError, OverflowError):
        return None


def format_utc_timestamp(timestamp):
    return timestamp and timestamp.replace(tzinfo=None).isoformat() + "Z"


def is_ambiguous_timestamp(value):
    return isinstance(value, str) and bool(
        set(re.findall("[a-z]+", value.lower())) - {"t", "z", "utc"}
    )


def stored(field_type, value):
    """Cast a non-null value to a scalar field type, returning None if it is invalid for that type."""
    text = trim(as_text(value))
    is_string = isinstance(value, str)
    number = Decimal(text) if re.fullmatch(_NUMBER_PATTERN, text) else None
    match field_type:
        case "INT64":
            is_castable = number is not None and not (
                is_string and re.search("[.eE]", text)
            )
            return (
                int(number) if is_castable and -(2**63) - 1 < number < 2**63 else None
            )
        case "FLOAT64":
            return (
                float(text)
                if number is not None and math.isfinite(float(text))
                else None
            )
        case "NUMERIC":
            return number if _fits_decimal(number, 10**29, 9) else None
        case "BIGNUMERIC":
            return text if _fits_decimal(number, Fraction(2**255, 10**38), 38) else None
        case "BOOL":
            return (
                None
                if isinstance(value, JsonNumber)
                else _BOOLEAN_STRINGS.get(text.lower())
            )
        case "TIMESTAMP" | "DATETIME":
            return parse_iso_timestamp(value)
        case "DATE":
            return _construct_from_match(date, r"(\d{4})-(\d\d?)-(\d\d?)", text)
        case "TIME":
            hms, _, fraction = text.partition(".") if "." in text else (text, "", "0")
            padded = fraction and f"{hms}.{fraction:0<6}"
            parsed_time = _construct_from_match(
                time, r"(\d\d?):(\d\d?):(\d\d?)\.(\d{6})", padded
            )
            return None if parsed_time is None else parsed_time.isoformat()
        case "JSON":
            return canonical(value)
    return as_text(value)


def coerced(field_type, text):
    """Leniently coerce a string to a JSON value for the field type, returning None on failure."""
    if field_type in NUMERIC:
        number_match = re.search(_NUMBER_PATTERN, text.replace(",", ""))
        number = (
            number_match[0]
            if number_match
            else _parse_number_words(text.replace(",", ""))
        )
        if number and field_type == "INT64":
            number = re.match(r"[-+]?\d+", number)[0]
        parsed = number and stored(field_type, number)
        if parsed is None:
            return None
        digits = (
            _format_plain_decimal(Decimal(number))
            if stored("BIGNUMERIC", number)
            else repr(parsed)
        )
        return digits if "NUMERIC" in field_type else JsonNumber(digits)
    if field_type not in ("BOOL", *TEMPORAL_TYPES):
        return None
    parsed = stored(field_type, text)
    if field_type == "DATE":
        parsed_date = parsed or parse_iso_timestamp(text)
        return parsed_date and parsed_date.isoformat()[:10]
    if isinstance(parsed, datetime):
        return format_utc_timestamp(parsed).removesuffix(
            "Z" if field_type == "DATETIME" else ""
        )
    return parsed


def _format_plain_decimal(number):
    digits = format(number, "f")
    return (
        "0"
        if number == 0
        else digits.rstrip("0").rstrip(".") if "." in digits else digits
    )


def _fits_decimal(number, bound, scale):
    return (
        number is not None
        and number.copy_abs() < bound
        and -number.as_tuple().exponent <= scale
    )


def _construct_from_match(constructor, pattern, text):
    match = re.fullmatch(pattern, text, re.ASCII)
    try:
        return match and constructor(*map(int, match.groups()))
    except ValueError:
        return None


def _parse_number_words(text):
    stop_words = "and|only|usd|eur|inr|dollars?|rupees?"
    words = [
        word
        for word in re.findall("[a-z]+", text.lower())
        if not re.fullmatch(stop_words, word)
    ]
    factors = {"hundred": 100, "thousand": 10**3, "million": 10**6, "billion": 10**9}
    groups = [0]
    for word in words:
        if word in _BELOW_TWENTY + _TENS:
            is_tens = word in _TENS
            groups[-1] += (
                20 + 10 * _TENS.index(word) if is_tens else _BELOW_TWENTY.index(word)
            )
            continue
        groups[-1] *= factors.get(word, 0)
        if not groups[-1]:
            return None
        groups += [0] * (word != "hundred")
    return str(sum(groups)) if words else None
