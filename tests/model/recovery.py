"""Reference model for recovering a JSON object from a malformed message or record string."""

import base64
import gzip
import re
import zlib
from contextlib import suppress

from tests.model.values import ABSENT, WHITESPACE, canonical, parse, parse_object, trim

_OPTIONAL_WHITESPACE = f"[{WHITESPACE}]*"


def parse_first_object(candidates):
    """Return ``(label, object)`` for the first candidate that is a JSON object, or ``(None, None)``."""
    parsed = ((label, parse_object(text)) for label, text in candidates)
    return next(
        ((label, value) for label, value in parsed if value is not None), (None, None)
    )


def strip_control_chars(text):
    return re.sub(r"[\x00-\x1f]", "", text or "")


def generate_wrapping_candidates(message):
    value = parse(message)
    if not trim(message):
        yield "wrapped_empty_payload", '{"_empty_payload":true}'
    elif value not in (None, ABSENT):
        shape = "array" if isinstance(value, list) else "scalar"
        yield f"wrapped_{shape}_payload", canonical({f"_{shape}_payload": value})


def generate_syntax_candidates(message):
    text = trim(message)
    if text.startswith("{"):
        yield "closed_unbalanced_braces", text + "}" * (
            text.count("{") - text.count("}")
        )
        yield "removed_trailing_commas", _remove_trailing_commas(text)
        yield "added_missing_commas_between_fields", _insert_missing_commas(
            text.split("\n")
        )
        yield "quoted_unquoted_keys", _quote_keys(text)
        yield "quoted_bareword_values", _quote_bare_values(text)
        yield "combined_json_normalization", _remove_trailing_commas(
            _quote_bare_values(_quote_keys(text))
        )


def generate_record_candidates(raw_text):
    text = trim(raw_text)
    quoted_match = re.fullmatch('(?s)"(.*)"', text)
    unwrapped = (
        quoted_match[1].replace('\\"', '"').replace("\\\\", "\\")
        if quoted_match
        else ""
    )
    yield "plain", raw_text
    yield "normalized_wrapped_json_string", unwrapped
    yield "removed_trailing_commas", _remove_trailing_commas(text)
    yield "replaced_single_quotes_json", "" if '"' in text else text.replace("'", '"')
    yield "normalized_wrapped_json_and_removed_trailing_commas", _remove_trailing_commas(
        unwrapped
    )


def generate_transport_candidates(message):
    for steps, text in [([], message or ""), *_generate_decodings(trim(message))]:
        sanitized = re.sub(r"[\x00-\x08\x0b\x0c\x0e-\x1f]", "", text)
        yield "_".join(["transport_repair", *(steps or ["raw_text"])]), text
        yield "_".join(
            ["transport_repair", *steps, "sanitized_control_chars"]
        ), sanitized


def recover_payload(letter, repair_json):
    """Return ``(notes, payload)`` for a dead letter, or ``(None, None)`` if it is unrecoverable."""
    message = letter.original_message
    prefix = "deserialization_repair_"
    candidates = [([], message)]
    if repair_json:
        if strip_control_chars(message) != message:
            candidates.append(
                (
                    [prefix + "sanitized_json_control_chars"],
                    strip_control_chars(message),
                )
            )
        candidates += [
            ([], message),
            *(
                ([prefix + label], text)
                for label, text in generate_wrapping_candidates(message)
            ),
        ]
    if letter.error_class == "transport":
        candidates += [
            ([label], text) for label, text in generate_transport_candidates(message)
        ]
    all_candidates = candidates[:1]
    for notes, text in candidates[1:]:
        syntax_fixes = generate_syntax_candidates(text) if repair_json else ()
        all_candidates += [
            (notes, text),
            *(([*notes, prefix + label], fixed) for label, fixed in syntax_fixes),
        ]
    return parse_first_object(all_candidates)


def _generate_decodings(text):
    variants = {
        "standard": text,
        "with_padding": text + "=" * (-len(text) % 4),
        "urlsafe": text.translate(str.maketrans("-_", "+/")),
    }
    for name, encoded in variants.items():
        try:
            data = base64.b64decode(encoded, validate=True)
        except ValueError:
            continue
        candidates = [([], data)]
        for codec in (gzip, zlib):
            with suppress(OSError, EOFError, zlib.error):
                candidates.append(
                    ([f"decompressed_{codec.__name__}"], codec.decompress(data))
                )
        for steps, content in candidates:
            decoded = content.decode(errors="replace")
            decode_step = "decoded_utf8" + "_with_replacement" * (
                decoded.encode() != content
            )
            yield [f"decoded_base64_{name}", *steps, decode_step], decoded


def _remove_trailing_commas(text):
    return re.sub(rf",{_OPTIONAL_WHITESPACE}(?=[\]}}])", "", text)


def _quote_keys(text):
    return re.sub(
        rf"(?a)(?<=[{{,{WHITESPACE}])((?!\d)\w+){_OPTIONAL_WHITESPACE}:", r'"\1":', text
    )


def _quote_bare_values(text):
    word = rf"(?!(?:true|false|null){_OPTIONAL_WHITESPACE}[,}}])[A-Za-z_][\w-]*"
    return re.sub(
        rf"(?a)(:{_OPTIONAL_WHITESPACE})({word})(?={_OPTIONAL_WHITESPACE}[,}}])",
        r'\1"\2"',
        text,
    )


def _insert_missing_commas(lines):
    def needs_comma(line, next_line):
        lacks_separator = line not in ("", "}", "]") and line[-1] not in "{[,"
        return (
            len(lines) > 2
            and lacks_separator
            and next_line.startswith('"')
            and ":" in next_line
        )

    return "\n".join(
        (
            line.rstrip(WHITESPACE) + ","
            if needs_comma(trim(line), trim(next_line))
            else line
        )
        for line, next_line in zip(lines, [*lines[1:], ""])
    )
