"""Format-preserving PII pseudonymization in pure Spark SQL.

Each value that passes validation for its PII type is parsed into an array of mixed-radix symbols.
A keyed Feistel network permutes the array, and the result is rendered in the original format with
recomputed check digits. Pseudonyms therefore remain valid, are consistent across documents and
formats, and can be reversed with the key. No lookup table or shuffle is required.

This masks values from readers of the corpus, but it is not anonymization: short values have few
possible pseudonyms, and value frequencies are preserved.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lettermend.functions.sql import Sql, column, let, lit
from lettermend.operators.frames import with_columns_once

FEISTEL_ROUNDS = 10

_DIGITS = "regexp_extract_all(value, '[0-9]', 0)"
_MIN_DATE = "DATE '1900-01-01'"
# The 73,049 days from 1900 through 2099 factor exactly into 17 * 4,297.
_DAY_RADIXES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """Detection, validation and rendering rules for one format of a PII type.

    ``pattern`` is a regex that matches candidates. Three SQL expressions operate on the candidate
    ``value``: ``valid`` validates it, ``symbols`` parses it into structs of ``n`` and ``radix``,
    and ``written`` renders its pseudonym from the ``permuted`` array. Formats with the same
    ``kind`` share a permutation.
    """

    kind: str
    pattern: str
    symbols: Sql
    written: Sql
    valid: Sql = "true"


def _build_symbol(n: Sql, radix: Sql | int) -> Sql:
    return f"named_struct('n', int({n}), 'radix', {radix})"


def _digits_to_symbols(digits: Sql) -> Sql:
    return f"transform({digits}, digit -> {_build_symbol('digit', 10)})"


def _replace_matching_chars(pattern: str, replacements: Sql) -> Sql:
    """Build SQL that replaces each match of ``pattern`` in ``value`` with the next replacement."""
    segments = f"zip_with(split(value, {lit(pattern)}), {replacements}, (kept, new) -> concat_ws('', kept, new))"
    return f"array_join({segments}, '')"


def _luhn_sum(digits: Sql) -> Sql:
    weighted_digit = (
        "if(place % 2 = 0, int(digit), int(digit) * 2 - if(int(digit) > 4, 9, 0))"
    )
    terms = f"transform(reverse({digits}), (digit, place) -> {weighted_digit})"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


def _build_card_format() -> PiiFormat:
    """Build the payment card format, preserving the first digit, which identifies the network."""
    check_digit = f"pmod(-{_luhn_sum('array_append(body, 0)')}, 10)"
    return PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        valid=f"{_luhn_sum(_DIGITS)} % 10 = 0",
        symbols=_digits_to_symbols(f"slice({_DIGITS}, 2, size({_DIGITS}) - 2)"),
        written=let(
            "body",
            "array_prepend(permuted, int(left(value, 1)))",
            _replace_matching_chars("[0-9]", f"array_append(body, {check_digit})"),
        ),
    )


def _build_iban_format() -> PiiFormat:
    """Build the IBAN format, preserving the letters, which identify the country and bank."""

    def mod97(iban: Sql) -> Sql:
        rotated = (
            f"regexp_extract_all(substr({iban}, 5) || left({iban}, 4), '[0-9A-Z]', 0)"
        )
        step = "(rest * if(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97"
        return f"aggregate({rotated}, 0, (rest, sign) -> {step})"

    check_digits = f"lpad(98 - {mod97('draft')}, 2, '0')"
    return PiiFormat(
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,6}(?: [A-Z0-9]{0,3}\d))",
        valid=f"substr(value, 3, 2) BETWEEN '02' AND '98' AND {mod97('value')} = 1",
        symbols=_digits_to_symbols(f"slice({_DIGITS}, 3, 30)"),
        written=let(
            "draft",
            _replace_matching_chars("[0-9]", "concat(array(0, 0), permuted)"),
            f"overlay(draft PLACING {check_digits} FROM 3)",
        ),
    )


def _build_phone_format() -> PiiFormat:
    """Build the phone number format.

    Up to ten trailing digits are permuted. The first digit of a country code is always preserved.
    """
    suffix_length = f"least(10, size({_DIGITS}) - int(startswith(value, '+')))"
    prefix_digits = f"slice({_DIGITS}, 1, size({_DIGITS}) - size(permuted))"
    return PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?: \(\d{1,4}\))?(?:[ -]?\d){7,12}",
        symbols=_digits_to_symbols(f"slice({_DIGITS}, -{suffix_length}, 10)"),
        written=_replace_matching_chars(
            "[0-9]", f"concat(CAST({prefix_digits} AS array<int>), permuted)"
        ),
    )


def _build_ssn_format() -> PiiFormat:
    """Build the US Social Security number format.

    Areas 000, 666 and 900-999, group 00 and serial 0000 are excluded because they are never issued.
    """
    area = "int(left(value, 3))"
    symbols = (
        _build_symbol(f"{area} - 1 - int({area} > 666)", 898),
        _build_symbol("int(substr(value, 5, 2)) - 1", 99),
        _build_symbol("int(right(value, 4)) - 1", 9999),
    )
    return PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        valid="NOT value RLIKE '^(000|666|9)|-00-|-0000'",
        symbols=f"array({', '.join(symbols)})",
        written="format_string('%03d-%02d-%04d', permuted[0] + 1 + int(permuted[0] >= 665),"
        " permuted[1] + 1, permuted[2] + 1)",
    )


def _build_ip_address_format() -> PiiFormat:
    """Build the IPv4 address format, preserving the number of digits in each octet."""
    octets = "split(value, '[.]')"
    octet_min = "element_at(array(0, 10, 100), length(part))"
    symbol = _build_symbol(
        f"int(part) - {octet_min}", "element_at(array(10, 90, 156), length(part))"
    )
    return PiiFormat(
        "ip",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        valid=f"forall({octets}, part -> int(part) BETWEEN {octet_min} AND 255)",
        symbols=f"transform({octets}, part -> {symbol})",
        written=f"array_join(zip_with({octets}, permuted, (part, n) -> string(n + {octet_min})), '.')",
    )


def _build_date_format(pattern: str, date_format: str) -> PiiFormat:
    """Build a format for valid calendar dates from 1900 through 2099."""
    year, month, day = (
        f"int(substr(value, {date_format.index(field) + 1}, {len(field)}))"
        for field in ("yyyy", "MM", "dd")
    )
    date = f"try_cast(format_string('%04d-%02d-%02d', {year}, {month}, {day}) AS date)"
    days, (high_radix, low_radix) = f"datediff({date}, {_MIN_DATE})", _DAY_RADIXES
    new_date = f"date_add({_MIN_DATE}, permuted[0] * {low_radix} + permuted[1])"
    template = (
        date_format.replace("dd", "%3$02d")
        .replace("MM", "%2$02d")
        .replace("yyyy", "%1$04d")
    )
    return PiiFormat(
        "date",
        pattern,
        valid=f"{days} BETWEEN 0 AND {high_radix * low_radix - 1}",
        symbols=f"array({_build_symbol(f'{days} div {low_radix}', high_radix)}, {_build_symbol(f'{days} % {low_radix}', low_radix)})",
        written=let(
            "new",
            new_date,
            f"format_string({lit(template)}, year(new), month(new), day(new))",
        ),
    )


def _build_email_format() -> PiiFormat:
    """Build the email format, preserving character classes, case and the top-level domain."""
    char_pattern = r"[A-Za-z0-9](?=.*\.)"
    chars = f"regexp_extract_all(value, {lit(char_pattern)}, 0)"
    ascii_base = (
        "ascii(CASE WHEN sign >= 'a' THEN 'a' WHEN sign >= 'A' THEN 'A' ELSE '0' END)"
    )
    symbol = _build_symbol(f"ascii(sign) - {ascii_base}", "if(sign < 'A', 10, 26)")
    return PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        symbols=f"transform({chars}, sign -> {symbol})",
        written=_replace_matching_chars(
            char_pattern,
            f"zip_with({chars}, permuted, (sign, n) -> char({ascii_base} + n))",
        ),
    )


PII_FORMATS = (
    _build_email_format(),
    _build_iban_format(),
    _build_card_format(),
    _build_phone_format(),
    _build_ssn_format(),
    _build_ip_address_format(),
    _build_date_format(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    _build_date_format(r"\d{4}/\d{2}/\d{2}", "yyyy/MM/dd"),
    _build_date_format(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy"),
    _build_date_format(r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy"),
)

# Do not match inside a longer word or dotted number, but allow a time suffix after a date.
_PII_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\d])(?<!\d\.)(?:"
    + "|".join(fmt.pattern for fmt in PII_FORMATS)
    + r")(?:(?=T\d\d:)|(?![\p{L}\d]|\.\d))"
)


def feistel(symbols: Sql, secret: str, restore: bool = False) -> Sql:
    """Build SQL for a keyed permutation of mixed-radix symbols, or its inverse if ``restore``.

    Each symbol's ``n`` must be less than its ``radix``. Even and odd positions form the two Feistel
    halves. Each round shifts one half by offsets derived from a SHA-256 digest of the secret, the
    round number and the other half.
    """
    rounds = (
        f"sequence({FEISTEL_ROUNDS - 1}, 0)"
        if restore
        else f"sequence(0, {FEISTEL_ROUNDS - 1})"
    )
    fixed_half = "filter(state, (n, place) -> place % 2 != turn % 2)"
    digest = f"sha2(concat_ws('|', {lit(secret)}, turn, size(state), string({fixed_half})), 256)"
    shift = "pmod(xxhash64(digest, place), symbols[place].radix)"
    shifted = f"int(pmod(n {'-' if restore else '+'} {shift}, symbols[place].radix))"
    step = let(
        "digest",
        digest,
        f"transform(state, (n, place) -> if(place % 2 = turn % 2, {shifted}, n))",
    )
    return let(
        "symbols", symbols, f"aggregate({rounds}, symbols.n, (state, turn) -> {step})"
    )


def _build_replacement(key: str, restore: bool) -> Sql:
    """Build SQL that maps a candidate ``value`` to a struct of ``kind`` and ``pseudonym``.

    Invalid candidates keep their value and get a null ``kind``.
    """
    cases = []
    for fmt in PII_FORMATS:
        secret = hashlib.sha256(f"{fmt.kind}|{key}".encode()).hexdigest()
        pseudonym = let("permuted", feistel(fmt.symbols, secret, restore), fmt.written)
        cases.append(
            f"WHEN if(value RLIKE {lit(f'^(?:{fmt.pattern})$')}, {fmt.valid}, false)"
            f" THEN named_struct('kind', {lit(fmt.kind)}, 'pseudonym', {pseudonym})"
        )
    unchanged = "named_struct('kind', string(NULL), 'pseudonym', value)"
    return f"CASE {' '.join(cases)} ELSE {unchanged} END"


def _replace_pii(text: Sql, key: str, restore: bool) -> Sql:
    """Build SQL for a struct of the rewritten ``text`` and the ``pseudonyms`` it contains."""
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern = lit(_PII_CANDIDATE_PATTERN)
    candidates = (
        f"if({text} RLIKE '[0-9@]', regexp_extract_all({text}, {pattern}, 0), array())"
    )
    segments = f"zip_with(split({text}, {pattern}), found.pseudonym, (a, b) -> concat_ws('', a, b))"
    return let(
        "found",
        f"transform({candidates}, value -> {_build_replacement(key, restore)})",
        f"named_struct('text', if(size(found) = 0, {text}, array_join({segments}, '')),"
        " 'pseudonyms', filter(found, one -> isnotnull(one.kind)))",
    )


def pseudonymize_text(text_column: str, key: str, *, restore: bool = False) -> Column:
    """Pseudonymize PII in ``text_column``, or recover the original values if ``restore`` is set.

    Restoration is exact unless a value runs into adjacent digits. Secrets derived from the key
    appear as literals in the query plan, so plans and event logs are as sensitive as the key.
    """
    return F.expr(
        let("source", column(text_column), _replace_pii("source", key, restore))
    )["text"]


def pseudonymize(
    docs: DataFrame, key: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pseudonymize email and IP addresses, dates, card and phone numbers, IBANs and SSNs.

    Returns one row per input row: ``doc_id``, the rewritten ``text`` of the same length, and
    ``pseudonyms``, which lists the ``kind`` and ``pseudonym`` of each replacement in order.
    Candidates that fail validation, such as numbers with a wrong check digit, are left unchanged.
    Null and empty texts pass through with no pseudonyms. Texts may be of any length, and IDs may
    be null or duplicated. Empty input returns no rows.
    """
    source_df = docs.selectExpr(
        f"{column(id_column)} AS doc_id", f"{column(text_column)} AS source"
    )
    return with_columns_once(
        source_df, new=_replace_pii("source", key, restore=False)
    ).select("doc_id", "new.*")
