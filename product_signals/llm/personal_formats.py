"""Detection patterns, validation and format-preserving pseudonymisation for each PII type."""

from __future__ import annotations

import calendar
import datetime as dt
import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from product_signals.llm.feistel import Permuter

# Country codes from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Country calling codes keyed by national number length, for countries where no longer numbers are in use.
_CALLING_CODES = {
    8: "45 47 65 852",
    9: "27 31 32 33 34 40 41 46 48 56 61 351 380 420 972",
    10: "7 30 44 57 63 81 82 90 91 92",
    11: "55 86",
}
# Scripts that are written without spaces or that attach particles to words: Thai, Lao, Myanmar, Khmer and CJK.
# A transition to or from one of these scripts marks the boundary of an email address.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u107f\u1780-\u17ff\u2e80-\u9fff\uac00-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff"

# Valid values for IPv4 octets (keyed by digit count) and for the three parts of a US Social Security number.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Long email local parts are permuted in blocks of this many characters.
_LOCAL_PART_BLOCK_SIZE = 64
# A pseudonymised date stays in the same era as the original, such as 1900 to 2099, so that it remains plausible.
_ERA_START, _ERA_YEARS = 1900, 200
_DEFAULT_CARD_DIGITS = 16
_DEFAULT_PHONE_DIGITS = 10
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH_PATTERN = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"


def _pseudonymise_email(value: str, permuter: Permuter) -> str:
    local_part, domain = value.split("@")
    # The last domain label may include trailing text, so only the first label is used in the tweak.
    characters = _strip_separators(local_part)
    tweak = f"email {domain.partition('.')[0].lower()}"
    offsets = range(0, len(characters), _LOCAL_PART_BLOCK_SIZE)
    blocks = (
        _permute_characters(
            characters[offset : offset + _LOCAL_PART_BLOCK_SIZE],
            f"{tweak} {offset}",
            permuter,
        )
        for offset in offsets
    )
    return f"{_apply_layout(local_part, ''.join(blocks))}@{domain}"


def _pseudonymise_iban(value: str, permuter: Permuter) -> str | None:
    if not _is_valid_iban(value):
        return None
    country = value[:2]
    account = _permute_characters(
        _strip_separators(value[4:]), f"iban {value[:2]}", permuter
    )
    return _apply_layout(
        value, country + _iban_check_digits(country, account) + account
    )


def _is_valid_iban(value: str) -> bool:
    account = _strip_separators(value[4:])
    return len(account) >= 11 and value[2:4] == _iban_check_digits(value[:2], account)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02}"


def _trim_iban(match: str) -> str:
    """Return the valid prefix with the country's IBAN length, else the longest valid prefix, else the whole match."""
    valid_prefixes = [
        value for value in _get_group_prefixes(match) if _is_valid_iban(value)
    ]
    exact_length_prefixes = [
        value
        for value in valid_prefixes
        if value[:2] in _IBAN_COUNTRIES.get(len(_strip_separators(value)), "").split()
    ]
    return (exact_length_prefixes or valid_prefixes or [match])[-1]


def _pseudonymise_card(value: str, permuter: Permuter) -> str | None:
    def luhn_sum(digits: str) -> int:
        return sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )

    digits = _strip_separators(value)
    luhn_remainder = luhn_sum(digits) % 10
    # A mistyped card number can still identify its owner. Its pseudonym keeps the same Luhn remainder.
    if luhn_remainder and not len(value) == len(digits) == _DEFAULT_CARD_DIGITS:
        return None
    payload = digits[0] + _permute_characters(
        digits[1:-1], f"card {digits[0]}", permuter
    )
    return _apply_layout(
        value, f"{payload}{(luhn_remainder - luhn_sum(payload + '0')) % 10}"
    )


def _pseudonymise_phone(value: str, permuter: Permuter) -> str:
    # The trunk prefix "(0)" is only dialled domestically and is not part of the number.
    before_trunk, trunk_prefix, after_trunk = value.partition("(0)")
    digits = _strip_separators(before_trunk + after_trunk)
    # Preserve the start of the country code. North American numbers map the same way with or without theirs.
    prefix_length, region = (
        (2, digits[:2]) if re.match(r"\+[2-9]", value) else (len(digits) - 10, "1")
    )
    while True:
        digits = digits[:prefix_length] + _permute_characters(
            digits[prefix_length:], f"phone {region}", permuter
        )
        pseudonym = _apply_layout(before_trunk + after_trunk, digits)
        # Permute again if a parenthesised area code became "(0)", which would be read as a trunk prefix.
        if "(0)" not in pseudonym[: len(before_trunk)]:
            return (
                pseudonym[: len(before_trunk)]
                + trunk_prefix
                + pseudonym[len(before_trunk) :]
            )


def _trim_phone(match: str) -> str:
    """Return the prefix of the match that has its country's phone number length.

    If there is none, strip a short trailing number after a long digit group as unrelated text, if enough digits remain.
    """
    for value in _get_group_prefixes(match) if match.startswith("+") else []:
        digits = _strip_separators(value.replace("(0)", "", 1))
        if any(
            digits[:-length] in codes.split()
            for length, codes in _CALLING_CODES.items()
        ):
            return value
    trimmed = re.sub(r"(?<=\d{4}) \d\d?(?:[ -]\d\d?)?\Z", "", match)
    return (
        trimmed if len(_strip_separators(trimmed)) >= _DEFAULT_PHONE_DIGITS else match
    )


def _get_group_prefixes(match: str) -> list[str]:
    """Return every prefix of the match that ends with a complete space-separated group."""
    return [match[: group.end()] for group in re.finditer(r"\S+", match)]


def _pseudonymise_ssn(value: str, permuter: Permuter) -> str | None:
    parts = _permute_numbers(value.split("-"), _SSN_PARTS, "ssn", permuter)
    return parts and "-".join(parts)


def _pseudonymise_ipv4(value: str, permuter: Permuter) -> str | None:
    octets = value.split(".")
    parts = _permute_numbers(
        octets, [_OCTETS[len(octet)] for octet in octets], "ipv4", permuter
    )
    return parts and ".".join(parts)


def _pseudonymise_ipv6(value: str, permuter: Permuter) -> str | None:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    # Leading zeros in a group are optional, so preserve them and never map the first significant digit to zero.
    groups = list(re.finditer("[1-9a-f][0-9a-f]*", value.lower()))
    positions = [
        (position, position == group.start())
        for group in groups[1:]
        for position in range(*group.span())
    ]
    alphabets = [
        "abcdef" if value[position].isalpha() else string.digits[is_leading:]
        for position, is_leading in positions
    ]
    digits = permuter.permute(
        "ipv6", [value[position].lower() for position, _ in positions], alphabets
    )
    characters = list(value)
    for (position, _), digit in zip(positions, digits):
        characters[position] = digit.upper() if value[position].isupper() else digit
    return "".join(characters) if positions else None


def _pseudonymise_numeric_date(value: str, permuter: Permuter) -> str | None:
    parsed = _parse_date(value)
    if not parsed:
        return None
    date, field_order = parsed
    first, separator, second, _, third = re.split(r"(\D)", value)
    fields = dict(zip("ymd", _permute_date(date, permuter).timetuple()))
    return separator.join(
        f"{fields[field]:0{len(original)}}"
        for field, original in zip(field_order, (first, second, third))
    )


def _pseudonymise_textual_date(value: str, permuter: Permuter) -> str | None:
    month_name, (day, year) = re.search("[A-Za-z]+", value)[0], re.findall(
        r"\d+", value
    )
    month_names = _SHORT_MONTHS if month_name in _SHORT_MONTHS else _MONTHS
    parsed = _parse_date(f"{year}-{month_names.index(month_name) + 1}-{day}")
    if not parsed:
        return None
    new_date = _permute_date(parsed[0], permuter)
    replacements = {
        month_name: month_names[new_date.month - 1],
        day: f"{new_date.day:0{len(day)}}",
        year: f"{new_date.year:04}",
    }
    return re.sub(r"\w+", lambda match: replacements[match[0]], value)


def _permute_date(date: dt.date, permuter: Permuter) -> dt.date:
    """Permute a date within its era and format class, so that one pseudonym works in every format of the original."""
    form = _get_date_format_class(date)
    era_start = date.year - (date.year - _ERA_START) % _ERA_YEARS
    domains = range(
        max(era_start, dt.MINYEAR), min(era_start + _ERA_YEARS, dt.MAXYEAR + 1)
    ), _list_days_in_format_class(form)
    year = date.year
    month_day = (date.month, date.day)
    while True:
        year, month_day = permuter.permute(
            f"date {era_start} {form}", [year, month_day], domains
        )
        if month_day != (2, 29) or calendar.isleap(year):
            return dt.date(year, *month_day)


def _get_date_format_class(date: dt.date) -> tuple[bool, ...]:
    """Return the flags that determine which formats fit a date. They are all its pseudonym leaks of the month and day.

    The flags indicate whether the month and the day have two digits, whether the day cannot be mistaken for a month,
    and whether the month name equals its abbreviation.
    """
    return (
        date.month > 9,
        date.day > 9,
        date.day > 12,
        _MONTHS[date.month - 1] in _SHORT_MONTHS,
    )


@cache
def _list_days_in_format_class(form: tuple[bool, ...]) -> list[tuple[int, int]]:
    leap_year_dates = (
        dt.date(2000, 1, 1) + dt.timedelta(days=offset) for offset in range(366)
    )
    return [
        (date.month, date.day)
        for date in leap_year_dates
        if _get_date_format_class(date) == form
    ]


def _parse_date(value: str) -> tuple[dt.date, str] | None:
    """Parse a numeric date into the date and its field order, or return ``None`` if it is invalid.

    Ambiguous dates are parsed month-first if slash-separated, and day-first otherwise.
    """
    parts = re.split(r"\D", value)
    for field_order in (
        ["ymd"]
        if len(parts[0]) == 4
        else ["mdy", "dmy"] if "/" in value else ["dmy", "mdy"]
    ):
        try:
            return (
                dt.date(*(int(parts[field_order.index(field)]) for field in "ymd")),
                field_order,
            )
        except ValueError:
            continue
    return None


class PiiType(NamedTuple):
    """A PII type's regex ``pattern`` and its ``replace`` function, which returns a pseudonym or ``None`` if invalid.

    The pattern may also match trailing text, in which case ``trim`` extracts just the value.
    """

    pattern: str
    replace: Callable[[str, Permuter], str | None]
    trim: Callable[[str], str] = str


def _build_standalone_pattern(*patterns: str) -> str:
    """Build a regex that matches any of the patterns, except within a longer token or a dotted number."""
    return rf"(?a:(?<![^\W_])(?<!\d\.)(?:{'|'.join(patterns)})(?![^\W_]|\.\d))"


def _build_local_part_pattern(char_pattern: str) -> str:
    """Build a regex for a complete email local part: runs of ``char_pattern`` separated by single dots."""
    return rf"(?<!{char_pattern})(?<!{char_pattern}\.){char_pattern}++(?:\.{char_pattern}++)*+\.?"


_SPACED_LETTER = rf"(?:[^\W{_UNSPACED_SCRIPT_RANGES}]|[%+-])"
_UNSPACED_LETTER = rf"(?:(?=\w)[{_UNSPACED_SCRIPT_RANGES}])"
_DOMAIN_PATTERN = (
    rf"(?:{_SPACED_LETTER}++(?:\.{_SPACED_LETTER}++)+|[\w-]++(?:\.[\w-]++)+)"
)

PII_TYPES = {
    "email": PiiType(
        f"(?:{_build_local_part_pattern(_SPACED_LETTER)}|{_build_local_part_pattern(_UNSPACED_LETTER)})@{_DOMAIN_PATTERN}",
        _pseudonymise_email,
    ),
    "iban": PiiType(
        _build_standalone_pattern(
            r"[A-Z]{2}\d\d[A-Z\d]{11,30}",
            r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?",
        ),
        _pseudonymise_iban,
        _trim_iban,
    ),
    "phone": PiiType(
        _build_standalone_pattern(
            r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
            r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
            r"(?:\([2-9]\d\d\) ?|[2-9]\d\d )[2-9]\d\d[ -]\d{4}",
            r"\+[2-9](?:[ -]?\d|[ -]?\(\d|\)[ -]?\d){7,14}",
        ),
        _pseudonymise_phone,
        _trim_phone,
    ),
    "card": PiiType(
        _build_standalone_pattern(
            r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymise_card,
    ),
    "ssn": PiiType(_build_standalone_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    "ipv4": PiiType(
        _build_standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymise_ipv4
    ),
    # Global, private and link-local addresses. The first group only identifies the address type, so it is preserved.
    "ipv6": PiiType(
        _build_standalone_pattern(
            r"(?i:(?:[23][\da-f]{3}(?!::)|f[c-e][\da-f]{2})(?:::?[\da-f]{1,4}){1,7})"
        ),
        _pseudonymise_ipv6,
    ),
    "worded_date": PiiType(
        _build_standalone_pattern(
            rf"\d\d? {_MONTH_PATTERN},? \d{{4}}",
            rf"{_MONTH_PATTERN}\.? \d\d?,? \d{{4}}",
        ),
        _pseudonymise_textual_date,
    ),
    "date": PiiType(
        r"(?a:(?<![^\W_])(?<!\d\.)(?:\d{4}(?P<a>[-/.])\d\d?(?P=a)\d\d?|\d\d?(?P<b>[-/.])\d\d?(?P=b)\d{4})(?!\.?\d))",
        _pseudonymise_numeric_date,
    ),
}


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _apply_layout(value: str, replacement: str) -> str:
    """Replace the alphanumeric characters of ``value`` with those of ``replacement``, preserving separators."""
    characters = iter(replacement)
    return "".join(next(characters) if char.isalnum() else char for char in value)


def _permute_characters(characters: str, tweak: str, permuter: Permuter) -> str:
    return "".join(
        permuter.permute(
            tweak, characters, [_get_alphabet(char) for char in characters]
        )
    )


def _permute_numbers(
    parts: list[str], domains: Sequence[Sequence], tweak: str, permuter: Permuter
) -> list[str] | None:
    numbers = [int(part) for part in parts]
    if not all(number in domain for number, domain in zip(numbers, domains)):
        return None
    return [
        f"{number:0{len(part)}}"
        for number, part in zip(permuter.permute(tweak, numbers, domains), parts)
    ]


@cache
def _get_alphabet(character: str) -> str:
    """Return the characters with the same Unicode category in the same 128-code-point range.

    For ASCII, these are the digits or the letters of one case.
    """
    range_start = ord(character) & ~0x7F
    category = unicodedata.category(character)
    return "".join(
        char
        for char in map(chr, range(range_start, range_start + 0x80))
        if unicodedata.category(char) == category
    )
