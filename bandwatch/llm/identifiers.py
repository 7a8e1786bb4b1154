"""Detection, validation and format-preserving pseudonymization of PII."""

import ipaddress
import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import digits as DIGITS
from typing import NamedTuple

from bandwatch.llm.feistel import FeistelCipher

_HEX_DIGITS = DIGITS + "abcdef"
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH_NUMBERS = {name[:3]: number for number, name in enumerate(_MONTHS, start=1)}
_MONTH_NAME_PATTERN = "|".join([*_MONTHS, *_MONTH_NUMBERS])

# Boundary assertions: a number must not be attached to a word or to another group of digits.
_ALONE_LEFT = r"(?<!\w)(?<![0-9][-./])"
_ALONE_RIGHT = r"(?!\w|[-./][0-9])"


class IdentifierFormat(NamedTuple):
    """The detection pattern and pseudonymization function for one identifier format.

    ``permute`` returns the pseudonym for a match's ``value`` group, or None if it is invalid.
    """

    kind: str
    pattern: re.Pattern
    permute: Callable[[re.Match, FeistelCipher], str | None]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _fill_template(
    template: str, replacements: Iterable[str], pattern: str = "[0-9]"
) -> str:
    """Replace successive matches of ``pattern`` in ``template``, preserving its separators."""
    replacements = iter(replacements)
    return re.sub(pattern, lambda _: next(replacements), template)


def _luhn_check_digit(payload: str) -> str:
    values = [int(digit) for digit in reversed(payload)]
    return str(
        -(sum(sum(divmod(2 * v, 10)) for v in values[::2]) + sum(values[1::2])) % 10
    )


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    digits = _extract_digits(match["value"])
    if not 13 <= len(digits) <= 19 or _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.text(digits[1:-1], f"card {digits[0]}")
    return _fill_template(match["value"], payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize the longest valid IBAN prefix, since the match may include trailing words."""
    groups = match["value"].split(" ")
    for n_groups in range(len(groups), 0, -1):
        compact = "".join(groups[:n_groups])
        country = compact[:2]
        check_digits = compact[2:4]
        account = compact[4:]
        if len(account) >= 11 and check_digits == _iban_check_digits(country, account):
            account = cipher.text(account, f"iban {country}")
            compact = (
                country
                + _iban_check_digits(country, account)
                + account
                + "".join(groups[n_groups:])
            )
            return _fill_template(match["value"], compact, "[^ ]")
    return None


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in match["value"].split("-")]
    valid_ranges = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    if any(
        part not in numbers for part, numbers in zip(parts, valid_ranges, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.symbols(parts, valid_ranges, "ssn"))


def _pseudonymize_nanp_phone(match: re.Match, cipher: FeistelCipher) -> str:
    digits = _extract_digits(match["value"])
    prefix, number = digits[:-10], digits[-10:]
    alphabets = [DIGITS] * 10
    for index in (0, 3):
        alphabets[index] = DIGITS[2:] if number[index] > "1" else DIGITS[:2]
    return _fill_template(
        match["value"], [*prefix, *cipher.symbols(number, alphabets, "phone 1")]
    )


def _pseudonymize_international_phone(
    match: re.Match, cipher: FeistelCipher
) -> str | None:
    digits = _extract_digits(match["value"])
    if digits[0] == "0":
        return None
    return _fill_template(
        match["value"], digits[:2] + cipher.text(digits[2:], f"phone {digits[:2]}")
    )


def _pseudonymize_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    octets = match["value"].split(".")
    same_width_ranges = [
        (range(10), range(10, 100), range(100, 256))[len(o) - 1] for o in octets
    ]
    if any(
        int(octet) not in values
        for octet, values in zip(octets, same_width_ranges, strict=True)
    ):
        return None
    return ".".join(
        map(str, cipher.symbols([*map(int, octets)], same_width_ranges, "ipv4"))
    )


def _pseudonymize_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    address = match["value"]
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return None
    nibbles = address.replace(":", "").lower()
    if len(nibbles) < 8:
        return None
    return _match_case(
        address,
        _fill_template(address, cipher.text(nibbles, "ipv6", _HEX_DIGITS), "[^:]"),
    )


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date. Days above 12 stay above 12, so the field order remains unambiguous."""
    month = match["month"]
    try:
        month_number = int(month) if month.isdigit() else _MONTH_NUMBERS[month[:3]]
        day_offset = (
            date(int(match["year"]), month_number, int(match["day"])) - _FIRST_DAY
        ).days
    except ValueError:
        return None
    n_days = (_LAST_DAY - _FIRST_DAY).days + 1
    day_offset = cipher.number(
        day_offset, n_days, "date", lambda days: (_FIRST_DAY + timedelta(days)).day > 12
    )
    new_date = _FIRST_DAY + timedelta(day_offset)

    width = (
        min(len(month), len(match["day"]))
        if month.isdigit()
        else 1 + (match["day"][0] == "0")
    )
    month_name = _MONTHS[new_date.month - 1][: None if month in _MONTHS else 3]
    fields = {
        "year": str(new_date.year),
        "month": str(new_date.month).zfill(width) if month.isdigit() else month_name,
        "day": str(new_date.day).zfill(width),
    }
    return _fill_template(
        match["value"], map(fields.get, sorted(fields, key=match.start)), r"\w+"
    )


def _match_case(reference: str, text: str) -> str:
    return "".join(
        c.upper() if "A" <= ref <= "Z" else c
        for ref, c in zip(reference, text, strict=True)
    )


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    """Pseudonymize an email address, mapping domains consistently and preserving the TLD."""
    local_part, _, domain = match["value"].encode().lower().decode().rpartition("@")
    domain_prefix, _, tld = domain.rpartition(".")
    local_part = cipher.text(local_part, f"mailbox {domain}")
    domain_prefix = cipher.text(domain_prefix, "domain")
    return _match_case(match["value"], f"{local_part}@{domain_prefix}.{tld}")


def _pseudonymize_secret(match: re.Match, cipher: FeistelCipher) -> str:
    is_hex = re.fullmatch("[0-9a-f]{16,}", match["value"])
    return cipher.text(match["value"], "secret", _HEX_DIGITS if is_hex else None)


def _build_number_format(
    kind: str, pattern: str, permute: Callable, right_boundary: str = _ALONE_RIGHT
) -> IdentifierFormat:
    return IdentifierFormat(
        kind,
        re.compile(f"{_ALONE_LEFT}(?P<value>{pattern}){right_boundary}", re.ASCII),
        permute,
    )


def _build_date_format(pattern: str) -> IdentifierFormat:
    fields = {
        "Y": r"(?P<year>(?:19|20)\d\d)",
        "M": r"(?P<month>\d\d?)",
        "N": f"(?P<month>{_MONTH_NAME_PATTERN})",
        "D": r"(?P<day>\d\d?)",
    }
    return _build_number_format(
        "date",
        pattern.format(**fields),
        _pseudonymize_date,
        rf"(?:(?=T\d\d)|{_ALONE_RIGHT})",
    )


# Earlier formats take precedence when matches overlap. No pattern matches across a line break.
IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        re.compile(r"(?<![\w.%+-])(?P<value>[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})"),
        _pseudonymize_email,
    ),
    # Values assigned to credential-like keys. After a colon, require a digit to exclude prose.
    IdentifierFormat(
        "secret",
        re.compile(
            r"""(?i:passw(?:or)?d|secret|token|(?:api|access|private|secret)[_-]?key)["']?[ \t]*+"""
            r"""(?:=|:(?=[ \t]*+\S{0,64}\d))[ \t]*+["']?(?P<value>[^\s"']{6,})"""
        ),
        _pseudonymize_secret,
    ),
    # Access key prefixes of widely used services.
    IdentifierFormat(
        "secret",
        re.compile(
            r"(?a)\b(?:A[KS]IA|AIza|gh[opsur]_|xox[abps]-|sk[-_])(?P<value>[\w-]{16,})"
        ),
        _pseudonymize_secret,
    ),
    _build_number_format(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        _pseudonymize_iban,
    ),
    _build_number_format(
        "card",
        r"\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{1,7}|\d{6}\2\d{4,5})",
        _pseudonymize_card,
    ),
    _build_number_format("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _build_number_format(
        "ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4, r"(?!\w|\.\d)"
    ),
    _build_number_format(
        "ipv6", r"(?<!:)(?:[\dA-Fa-f]{0,4}:){2,7}[\dA-Fa-f]{1,4}", _pseudonymize_ipv6
    ),
    _build_number_format(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _pseudonymize_nanp_phone,
    ),
    _build_number_format(
        "phone",
        r"\+\d(?:[ .-]?\(?\d\)?){7,14}(?<=\d)",
        _pseudonymize_international_phone,
    ),
    _build_date_format(r"{Y}(?P<mark>[-/.]){M}(?P=mark){D}"),
    _build_date_format(r"{M}(?P<mark>[-/]){D}(?P=mark){Y}"),
    _build_date_format(r"{D}(?P<mark>[-/.]){M}(?P=mark){Y}"),
    _build_date_format(r"{N}\.? {D},? {Y}"),
    _build_date_format(r"{D}\.? {N}\.?,? {Y}"),
)

# Every supported identifier either contains or follows a match of this pattern.
PREFILTER_PATTERN = re.compile(r"[0-9@=_:-]|A[KSI][Iz]")
