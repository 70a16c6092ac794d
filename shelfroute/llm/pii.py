"""Format-preserving PII pseudonymisation that keeps equal values linkable across documents.

A candidate is replaced only if it passes checksum, range or calendar validation. Its pseudonym is
also valid and depends only on the key and the value, so no lookup table or shuffle is needed. Names
and street addresses have no fixed format and are not detected. Email addresses are only detected in
the Latin, Greek, Cyrillic and Armenian scripts.
"""

from __future__ import annotations

import ipaddress
import re
import warnings
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from datetime import date, timedelta
from functools import cache
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase, digits
from unicodedata import category

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from shelfroute.llm.feistel import FeistelCipher
from shelfroute.llm.texts import map_texts, row_struct, unpack_row_with_text
from shelfroute.sources.database import Database, DataDir

# Spark redacts this setting from its logs because the name contains "secret".
KEY_SETTING = "spark.shelfroute.pseudonyms.secret"
PUBLIC_KEY = "shelfroute: for trials only"

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()

_MONTH = "(?i:" + "|".join([*MONTHS, *(month[:3] for month in MONTHS)]) + ")"
_YEARS = range(FIRST_DAY.year, LAST_DAY.year + 1)
# Ambiguous day/month pairs, where either value could be the month.
_SWAPPABLE = list(combinations(range(1, 13), 2))
# Value ranges for one-, two- and three-digit octets.
_OCTETS = (range(10), range(10, 100), range(100, 256))
# Valid area, group and serial numbers for US social security numbers.
_SSN_FIELDS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
# Split the alphabets after F so that hexadecimal secrets stay hexadecimal.
_SECRET_ALPHABETS = (
    digits,
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
)
# Letters allowed in email addresses: ASCII, Latin, Greek, Cyrillic and Armenian. Scripts written
# without spaces are excluded because an address cannot be separated from the surrounding text.
_LETTERS = r"A-Za-z\u00b5\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u0588\u1e00-\u1fff"
_NAME = rf"{_LETTERS}0-9_\-"
# Countries whose IBANs end in a full four-character group, keyed by the account's group count.
# The count is the only way to distinguish the last group from a trailing currency code or year.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_ACCOUNT = "|".join(
    [
        *(
            rf"(?<=(?:{codes})\d\d)(?: ?[A-Z0-9]{{4}}){{{n}}}"
            for n, codes in _IBAN_GROUPS.items()
        ),
        r"(?: ?[A-Z0-9]{4}){2,7} ?[A-Z0-9]{1,4}",
    ]
)


def _pseudonymise_email(match: re.Match, cipher: FeistelCipher) -> str:
    cased_letters = {letter for letter in match[0] if category(letter) in ("Ll", "Lu")}
    alphabets = {digits, ascii_lowercase, *map(_get_alphabet, cased_letters)}
    local_part, domain = (
        cipher.characters("email", re.sub("[A-Z]+", _lowercase_match, part), *alphabets)
        for part in match.group(1, 2)
    )
    return _match_case(match[0], f"{local_part}@{domain}{match[3]}")


def _pseudonymise_secret(match: re.Match, cipher: FeistelCipher) -> str:
    return match[1] + cipher.characters("secret", match[2], *_SECRET_ALPHABETS)


def _pseudonymise_iban(match: re.Match, cipher: FeistelCipher) -> str | None:
    def compute_mod97(text: str) -> int:
        return int("".join(str(int(char, 36)) for char in text if char != " ")) % 97

    country, check_digits, account = map(str.upper, match.groups())
    if compute_mod97(account + country + check_digits) != 1:
        return None
    account = cipher.characters("iban", account, digits, ascii_uppercase)
    pseudonym = f"{country}{98 - compute_mod97(f'{account}{country}00'):02d}{account}"
    return _match_case(match[0], pseudonym.lower())


def _pseudonymise_card(match: re.Match, cipher: FeistelCipher) -> str | None:
    def append_luhn_digit(text: str) -> str:
        values = [int(char) for char in reversed(text) if char in digits]
        total = sum(sum(divmod(2 * value, 10)) for value in values[::2]) + sum(
            values[1::2]
        )
        return f"{text}{-total % 10}"

    card_number = match[0]
    if append_luhn_digit(card_number[:-1]) != card_number:
        return None
    return append_luhn_digit(
        card_number[0] + cipher.characters("card", card_number[1:-1], digits)
    )


def _pseudonymise_ssn(match: re.Match, cipher: FeistelCipher) -> str | None:
    values = list(map(int, match.groups()))
    if not all(value in domain for value, domain in zip(values, _SSN_FIELDS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*cipher.fields("ssn", values, _SSN_FIELDS))


def _pseudonymise_ipv4(match: re.Match, cipher: FeistelCipher) -> str | None:
    octets = match[0].split(".")
    values = list(map(int, octets))
    domains = [_OCTETS[len(octet) - 1] for octet in octets]
    if not all(value in domain for value, domain in zip(values, domains)):
        return None
    return ".".join(map(str, cipher.fields("ip", values, domains)))


def _pseudonymise_ipv6(match: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute the hex digits, skipping leading zeros so that equivalent notations stay equivalent."""
    try:
        ipaddress.IPv6Address(match[0])
    except ValueError:
        return None
    parts = re.split("([1-9a-f][0-9a-f]*)", match[0].lower())
    domains = [
        "abcdef" if char > "9" else digits if position else digits[1:]
        for group in parts[1::2]
        for position, char in enumerate(group)
    ]
    permuted_digits = iter(cipher.fields("ip", "".join(parts[1::2]), domains))
    parts[1::2] = [
        "".join(next(permuted_digits) for _ in group) for group in parts[1::2]
    ]
    return _match_case(match[0], "".join(parts)) if domains else None


def _pseudonymise_phone(match: re.Match, cipher: FeistelCipher) -> str:
    return match[1] + cipher.characters("phone", match[2], digits)


def _pseudonymise_date(match: re.Match, cipher: FeistelCipher) -> str | None:
    parts = list(match.groups())
    for field_order in ("ymd", "dmy", "mdy"):
        year, month, day = (parts[2 * field_order.index(field)] for field in "ymd")
        month_names = (
            MONTHS if month.title() in MONTHS else [name[:3] for name in MONTHS]
        )
        try:
            month_number = (
                month_names.index(month.title()) + 1 if month.isalpha() else int(month)
            )
            old_date = date(int(year), month_number, int(day))
        except ValueError:
            continue
        if FIRST_DAY <= old_date <= LAST_DAY:
            new_date = permute_date(old_date, cipher)
            width = min(len(month), len(day))
            if month.isalpha():
                name, width = month_names[new_date.month - 1], 1 + day.startswith("0")
                month = (
                    name
                    if month.istitle()
                    else _match_case(month[0] * len(name), name.lower())
                )
            else:
                month = f"{new_date.month:0{width}d}"
            fields = {
                "y": str(new_date.year),
                "m": month,
                "d": f"{new_date.day:0{width}d}",
            }
            parts[::2] = [fields[field] for field in field_order]
            return "".join(parts)
    return None


def permute_date(day: date, cipher: FeistelCipher) -> date:
    """Permute a date consistently, whether ``03/04/1990`` is parsed day-first or month-first.

    Dates after the 12th of the month are permuted among themselves, as are dates whose day equals
    their month. The rest form ambiguous pairs, such as 3 April and 4 March, and each pair maps to
    another pair.
    """
    if day.day > 12:
        dates = _list_unambiguous_dates()
        return dates[cipher.number("date", bisect_left(dates, day), len(dates))]
    if day.day == day.month:
        year, month = cipher.fields(
            "date", (day.year, day.month), (_YEARS, range(1, 13))
        )
        return date(year, month, month)
    pair_index = _SWAPPABLE.index((min(day.day, day.month), max(day.day, day.month)))
    old_index = _YEARS.index(day.year) * len(_SWAPPABLE) + pair_index
    new_index = cipher.number("date", old_index, len(_YEARS) * len(_SWAPPABLE))
    year, (low, high) = (
        _YEARS[new_index // len(_SWAPPABLE)],
        _SWAPPABLE[new_index % len(_SWAPPABLE)],
    )
    is_month_low = (
        (day.month < day.day)
        ^ cipher.coin("date", old_index)
        ^ cipher.coin("date", new_index)
    )
    return date(year, low, high) if is_month_low else date(year, high, low)


@cache
def _list_unambiguous_dates() -> list[date]:
    dates = (FIRST_DAY + timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1))
    return [day for day in dates if day.day > 12]


def _match_case(original: str, pseudonym: str) -> str:
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(original, pseudonym)
    )


def _lowercase_match(match: re.Match) -> str:
    return match[0].lower()


@cache
def _get_alphabet(letter: str) -> str:
    """Return all letters with the same case as ``letter`` in its block of 128 code points."""
    block_start = ord(letter) // 128 * 128
    block = map(chr, range(block_start, block_start + 128))
    return "".join(char for char in block if category(char) == category(letter))


def _with_number_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so it cannot match inside a word, a longer number or a decimal fraction."""
    return rf"(?a:(?<![^\W_])(?<!\d\.){pattern}(?!\.?\d))"


# (PII type, pattern, replacement function) tuples, in order of precedence.
_FORMATS = [
    (kind, re.compile(pattern), replace)
    for kind, pattern, replace in [
        (
            "email",
            rf"(?<![{_NAME}%+])([{_NAME}.%+]{{1,64}})@"
            rf"((?:[{_NAME}]{{1,63}}\.){{1,8}})([{_LETTERS}]{{2,24}})",
            _pseudonymise_email,
        ),
        (
            "secret",
            r"((?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?"
            r"(?:= ?[\"']?|: ?[\"']|: ?(?=[^\s\d]{0,64}\d)))([^\s\"']{6,})",
            _pseudonymise_secret,
        ),
        ("secret", r"\b(AKIA|ASIA)([A-Z0-9]{16})", _pseudonymise_secret),
        (
            "secret",
            r"\b(gh[pousr]_|xox[abp]-|[sr]k_live_)([A-Za-z0-9-]{16,})",
            _pseudonymise_secret,
        ),
        ("iban", rf"\b([A-Z]{{2}})([0-9]{{2}})({_ACCOUNT})\b", _pseudonymise_iban),
        (
            "iban",
            rf"\b(?ai:([A-Z]{{2}})([0-9]{{2}})({_ACCOUNT}))\b",
            _pseudonymise_iban,
        ),
        (
            "card",
            _with_number_boundaries(
                r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
            ),
            _pseudonymise_card,
        ),
        ("ssn", _with_number_boundaries(r"(\d{3})-(\d{2})-(\d{4})"), _pseudonymise_ssn),
        ("ip", _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymise_ipv4),
        (
            "ip",
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b",
            _pseudonymise_ipv6,
        ),
        (
            "date",
            _with_number_boundaries(r"(\d{4})([-/.])(\d\d?)([-/.])(\d\d?)"),
            _pseudonymise_date,
        ),
        (
            "date",
            _with_number_boundaries(r"(\d\d?)([-/.])(\d\d?)([-/.])(\d{4})"),
            _pseudonymise_date,
        ),
        (
            "date",
            _with_number_boundaries(rf"(\d\d?)([ -])({_MONTH})([ -])(\d{{4}})"),
            _pseudonymise_date,
        ),
        (
            "date",
            _with_number_boundaries(rf"({_MONTH})( )(\d\d?)(,? )(\d{{4}})"),
            _pseudonymise_date,
        ),
        (
            "phone",
            _with_number_boundaries(
                r"(\+1[ .-]?|1[.-]|)(\(\d{3}\)[ .-]?\d{3}[ .-]\d{4})"
            ),
            _pseudonymise_phone,
        ),
        (
            "phone",
            _with_number_boundaries(r"(\+1[ .-]?|1[.-]|)(\d{3}[ .-]\d{3}[ .-]\d{4})"),
            _pseudonymise_phone,
        ),
        (
            "phone",
            _with_number_boundaries(r"(\+1)((?:[ .()-]{0,2}\d){10})"),
            _pseudonymise_phone,
        ),
        (
            "phone",
            _with_number_boundaries(r"(\+7|\+[2-9]\d)((?:[ .()-]{0,2}\d){7,13})"),
            _pseudonymise_phone,
        ),
    ]
]
KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _FORMATS))

_CANDIDATE = re.compile("|".join(pattern.pattern for _, pattern, _ in _FORMATS))
# Prefilter: every supported format contains one of these, while most lines of prose do not.
_HINT = re.compile(r"[0-9@=:_-]|A[KS]IA")


def pseudonymise(
    docs: DataFrame, key: str | bytes | None = None, backwards: bool = False
) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text`` and ``n_<kind>`` counts for each row of ``docs``.

    Supported PII types are email addresses, secrets, IBANs, payment cards, US social security
    numbers, IP addresses, dates and phone numbers. The mapping from values to pseudonyms is
    one-to-one and independent of formatting. A date's pseudonym reveals whether its day could be
    read as a month. If candidates overlap, the first valid one is replaced. ``backwards`` restores
    the original values, though dates may have different padding or an unabbreviated month name.

    ``key`` defaults to the ``spark.shelfroute.pseudonyms.secret`` setting. If neither is set, a
    publicly known key is used with a warning, and anyone can reverse the result.

    Null and empty texts are returned unchanged. Null ids and duplicate rows have no effect.
    """
    return _apply_pii_replacement(docs.select("doc_id", "text"), key, backwards).select(
        "row.doc_id",
        coalesce("found.text", "row.text").alias("text"),
        *(f"found.n_{kind}" for kind in KINDS),
    )


def pseudonymise_documents(
    docs: DataFrame, key: str | bytes | None = None
) -> DataFrame:
    """Return all rows of ``docs`` with their text replaced as in :func:`pseudonymise`."""
    return unpack_row_with_text(
        _apply_pii_replacement(docs, key, backwards=False), col("found.text")
    )


def pii_pseudonyms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pseudonymise the PII in every document and count the replacements."""
    return pseudonymise(Database(spark, data_dir).read("documents"))


def replace_pii(text: str, cipher: FeistelCipher) -> tuple[str, Counter]:
    """Return the pseudonymised text and the number of replacements per PII type."""
    counts = Counter()
    lines = [
        (
            "".join(_pseudonymise_line(line, cipher, counts))
            if _HINT.search(line)
            else line
        )
        for line in text.split("\n")
    ]
    return "\n".join(lines), counts


def _pseudonymise_line(
    line: str, cipher: FeistelCipher, counts: Counter
) -> Iterator[str]:
    last_end = search_start = 0
    while candidate := _CANDIDATE.search(line, search_start):
        search_start = candidate.start() + 1
        for kind, pattern, replace in _FORMATS:
            match = pattern.match(line, candidate.start())
            if match and (pseudonym := replace(match, cipher)):
                yield line[last_end : match.start()] + pseudonym
                last_end = search_start = match.end()
                counts[kind] += 1
                break
    yield line[last_end:]


def _apply_pii_replacement(
    docs: DataFrame, key: str | bytes | None, backwards: bool
) -> DataFrame:
    if key is None:
        key = docs.sparkSession.conf.get(KEY_SETTING, PUBLIC_KEY)
    if key == PUBLIC_KEY:
        warnings.warn(
            f"{KEY_SETTING} is not set, so anyone can undo the pseudonyms", stacklevel=3
        )
    cipher = FeistelCipher(key, backwards)

    def pseudonymise_text(text: str) -> tuple:
        new_text, counts = replace_pii(text, cipher)
        return (new_text if counts else None, *(counts[kind] for kind in KINDS))

    schema = ", ".join(["text string", *(f"n_{kind} long" for kind in KINDS)])
    return docs.select(
        row_struct(), map_texts(pseudonymise_text, "text", schema).alias("found")
    )
