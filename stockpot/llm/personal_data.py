"""Detection, validation and format-preserving pseudonymization for each supported PII format."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from stockpot.llm.feistel import FeistelCipher

MONTHS = "January February March April May June July August September October November December".split()
DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


@dataclass(frozen=True)
class PiiFormat:
    """A PII regex and a function that returns the pseudonym for a match, or None if it fails validation."""

    kind: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, FeistelCipher], str | None]

    def find(
        self, text: str, cipher: FeistelCipher
    ) -> Iterator[tuple[int, int, str, str]]:
        """Yield ``(start, end, kind, pseudonym)`` for each valid match in the text."""
        position = 0
        while match := self.pattern.search(text, position):
            position = match.start() + 1
            # A trailing word or number can be mistaken for the value's last group, so retry without it.
            while match and not (pseudonym := self.pseudonym(match, cipher)):
                match = self.pattern.fullmatch(
                    text, match.start(), text.rfind(" ", match.start(), match.end())
                )
            if match:
                yield match.start(), match.end(), self.kind, pseudonym
                position = match.end()


def _pseudonymize_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    number = re.sub(r"\D", "", match[0])
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_alphanumerics(
        number[1:-1], cipher, f"card {number[0]}"
    )
    return _apply_original_format(match[0], payload + _luhn_check_digit(payload))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    number = match[0].replace(" ", "")
    country, account = number[:2], number[4:]
    if len(number) < 15 or _iban_check_digits(country, account) != number[2:4]:
        return None
    account = _permute_alphanumerics(account, cipher, f"iban {country}")
    return _apply_original_format(
        match[0], country + _iban_check_digits(country, account) + account
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _pseudonymize_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    valid_ranges = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    ]
    if not all(part in allowed for part, allowed in zip(parts, valid_ranges)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_symbols(parts, valid_ranges, "ssn")
    )


def _pseudonymize_phone(match: re.Match, cipher: FeistelCipher) -> str | None:
    number = re.sub(r"\D", "", match["national"])
    if not 7 <= len(number) <= 14:
        return None
    return match[0].removesuffix(match["national"]) + _apply_original_format(
        match["national"], _permute_alphanumerics(number, cipher, "phone")
    )


def _pseudonymize_ip_address(match: re.Match, cipher: FeistelCipher) -> str | None:
    raw_octets = match[0].split(".")
    octets = [int(octet) for octet in raw_octets]
    alphabets = [_OCTETS_BY_WIDTH[len(octet)] for octet in raw_octets]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, alphabets, "ip")))


def _pseudonymize_email(match: re.Match, cipher: FeistelCipher) -> str:
    address, _, tld = match[0].rpartition(".")
    chars = re.sub("[^a-z0-9]", "", address.lower())
    return f"{_apply_original_format(address, _permute_alphanumerics(chars, cipher, f'email {tld.lower()}'))}.{tld}"


def _pseudonymize_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    month_names = MONTHS if match["month"] in MONTHS else [name[:3] for name in MONTHS]
    has_month_name = match["month"] in month_names
    month = (
        month_names.index(match["month"]) + 1 if has_month_name else int(match["month"])
    )
    try:
        ordinal = date(int(match["year"]), month, int(match["day"])).toordinal()
    except ValueError:
        return None
    new_date = date.fromordinal(
        *cipher.permute_symbols([ordinal], [DATE_ORDINAL_RANGE], "date")
    )
    width = 1 if has_month_name else min(len(match["day"]), len(match["month"]))
    fields = {
        "year": str(new_date.year),
        "month": (
            month_names[new_date.month - 1]
            if has_month_name
            else str(new_date.month).zfill(width)
        ),
        "day": str(new_date.day).zfill(width),
    }
    ordered_values = (fields[name] for name in sorted(fields, key=match.start))
    return re.sub(r"\w+", lambda _: next(ordered_values), match[0])


def _permute_alphanumerics(chars: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute letters and digits, preserving the character class at each position."""
    char_classes = (digits, ascii_lowercase, ascii_uppercase)
    alphabets = [
        next(char_class for char_class in char_classes if char in char_class)
        for char in chars
    ]
    return "".join(cipher.permute_symbols(chars, alphabets, tweak))


def _apply_original_format(original: str, chars: Iterable[str]) -> str:
    """Replace the letters and digits of ``original`` with ``chars``, preserving separators and capitalization."""
    replacements = iter(chars)
    return re.sub(
        "[A-Za-z0-9]",
        lambda m: next(replacements).upper() if m[0].isupper() else next(replacements),
        original,
    )


def _compile_number_pattern(
    pattern: str, end: str = r"(?![A-Za-z\d]|\.\d)"
) -> re.Pattern:
    """Compile a pattern that does not match inside a word or a longer dotted number."""
    return re.compile(rf"(?<![A-Za-z\d])(?<!\d\.)(?:{pattern}){end}", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = (
    f"(?P<month>{'|'.join([*MONTHS, *(name[:3] for name in MONTHS)])})"
)
_DATE_PATTERNS = (
    f"{_YEAR}[-/]{_MONTH}[-/]{_DAY}",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    f"{_DAY}[-./]{_MONTH}[-./]{_YEAR}",
    f"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}",
    f"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}",
)
_COUNTRY_CODE_PATTERN = r"\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)[ .-]?"
_NORTH_AMERICAN_PHONE_PATTERN = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
_EMAIL_PATTERN = (
    r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}"
)

# When valid matches start at the same offset, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN, re.ASCII), _pseudonymize_email),
    PiiFormat(
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(
            r"[2-6]\d{3}(?:\d{9,15}|([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{4,5})"
        ),
        _pseudonymize_card,
    ),
    PiiFormat("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            rf"(?:\+?1[ .-]?)?(?P<national>{_NORTH_AMERICAN_PHONE_PATTERN})"
        ),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            rf"{_COUNTRY_CODE_PATTERN}(?P<national>\(?\d(?:\)?[ .-]?\(?\d){{6,11}})"
        ),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ip_address",
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    *(
        PiiFormat(
            "date",
            _compile_number_pattern(pattern, end=r"(?!\.?\d)"),
            _pseudonymize_date,
        )
        for pattern in _DATE_PATTERNS
    ),
)
