"""Pseudonyms that keep the form of personal numbers, dates and addresses.

Every value found is turned into a number among all values of its form and moved by a keyed
permutation: a Feistel network over the next even number of bits, walked on until it lands among
the values again. So a card number becomes another card number with a right check digit, a date
another date in the same notation. A key always gives equal values equal pseudonyms, whatever
document they stand in and however they are punctuated, and nobody can undo it without the key.

Other numbers or words may follow a value: cards and accounts end where a check digit fits, accounts
have the length of their country, and phone numbers end where their country's usual length is reached.

Numbers are only replaced if they pass the checks of their kind: check digits of cards and bank
accounts, ranges of phone and social security numbers, octets and calendar days. Other digits and
all other text stay as they are. Null texts stay null.

Dates are full days with a year of four digits, in numbers or with the month's name in English,
German, French or Spanish, in full or short. A time of day after a date stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KEY_SETTING = "spark.tidyload.pseudonymKey"
ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # up to 2099-12-31
#: Ways to write the months, by language. A name that stands in several is read by the first that fits.
MONTHS = [
    (language, names.split())
    for language, names in (
        ("en", "January February March April May June July August September October November December"),
        ("en", "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"),
        ("en", "Jan Feb Mar Apr May Jun Jul Aug Sept Oct Nov Dec"),
        ("de", "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"),
        ("de", "Jänner Februar Maerz April Mai Juni Juli August September Oktober November Dezember"),
        ("de", "Jan Feb Mär Apr Mai Jun Jul Aug Sep Okt Nov Dez"),
        ("de", "Jan Feb Mrz Apr Mai Jun Jul Aug Sept Okt Nov Dez"),
        ("fr", "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"),
        ("fr", "janvier fevrier mars avril mai juin juillet aout septembre octobre novembre decembre"),
        ("fr", "janv févr mars avr mai juin juil août sept oct nov déc"),
        ("fr", "janv fevr mars avr mai juin juil aout sept oct nov dec"),
        ("es", "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"),
        ("es", "enero febrero marzo abril mayo junio julio agosto setiembre octubre noviembre diciembre"),
        ("es", "ene feb mar abr may jun jul ago sep oct nov dic"),
        ("es", "ene feb mar abr may jun jul ago sept oct nov dic"),
    )
]
MONTH_NAMES = {form(name) for _, names in MONTHS for name in names for form in (str.lower, str.capitalize, str.upper)}
MONTH = f"(?:{'|'.join(sorted(MONTH_NAMES, key=lambda name: (-len(name), name)))})"


#: Characters of the international account numbers of each country.
ACCOUNT_LENGTHS = {
    word[:2]: int(word[2:])
    for word in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 "
        "FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 "
        "LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 "
        "ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
    ).split()
}
#: Digits of usual phone numbers, country code included, by country code.
PHONE_LENGTHS = {
    "1": 11, "7": 11, "30": 12, "31": 11, "32": 11, "33": 11, "34": 11, "36": 11, "39": 12, "40": 11, "41": 11, "43": 12,
    "44": 12, "45": 10, "46": 11, "47": 10, "48": 11, "49": 12, "52": 12, "55": 12, "61": 11, "81": 12, "86": 13, "91": 12,
}


@lru_cache(maxsize=100_000)
def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """The place to which the key's permutation of 0..size-1 moves ``value``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            message = f"{kind}:{size}:{turn}:{right}".encode()
            left, right = right, left ^ int.from_bytes(blake2b(message, key=key, digest_size=16).digest()) & mask
        value = left << half | right
        if value < size:
            return value


def mix(digits: list[int], radices: list[int], key: bytes, kind: str) -> list[int]:
    """Permute a number whose digits have the given radices."""
    value, size = 0, 1
    for digit, radix in zip(digits, radices):
        value, size = value * radix + digit, size * radix
    value, out = permute(value, size, key, kind), []
    for radix in reversed(radices):
        value, digit = divmod(value, radix)
        out.append(digit)
    return out[::-1]


def put_digits(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order; punctuation stays."""
    following = iter(digits)
    return re.sub("[0-9]", lambda _: next(following), pattern)


def luhn_digit(digits: str) -> str:
    """The check digit that belongs after ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def group_ends(found: str) -> list[tuple[int, int]]:
    """Where the groups of ``found`` end, with the letters and digits up to there."""
    places = [m.end() for m in re.finditer(r"[A-Z0-9]+", found)]
    return [(end, sum(c.isalnum() for c in found[:end])) for end in places]


def whole(found: str) -> list[int]:
    return [len(found)]


def card_ends(found: str) -> list[int]:
    """Card numbers end with a group of digits. Most have 16, so this length is tried first."""
    return [end for end, n in sorted(group_ends(found), key=lambda e: (e[1] != 16, -e[1])) if 13 <= n <= 19]


def account_ends(found: str) -> list[int]:
    """Accounts have the length of their country."""
    return [end for end, n in group_ends(found) if n == ACCOUNT_LENGTHS.get(found[:2])]


def phone_ends(found: str) -> list[int]:
    """The first group that completes a number of its country; elsewhere, or if none does, the last one."""
    digits = re.sub("[^0-9]", "", found)
    usual = next((PHONE_LENGTHS[digits[:n]] for n in (1, 2) if digits[:n] in PHONE_LENGTHS), 15)
    return [next((end for end, n in group_ends(found) if n >= usual), len(found))]


def card(found: str, key: bytes) -> str | None:
    """Card numbers keep their first digit and their length; those with a 2 start with 2221 to 2720."""
    digits = re.sub("[^0-9]", "", found)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    if digits[0] in "3456":
        middle = mix([int(d) for d in digits[1:-1]], [10] * (len(digits) - 2), key, "card")
        body = digits[0] + "".join(map(str, middle))
    elif len(digits) == 16 and 2221 <= int(digits[:4]) <= 2720:
        start, *middle = mix([int(digits[:4]) - 2221, *map(int, digits[4:-1])], [500] + [10] * 11, key, "card")
        body = str(start + 2221) + "".join(map(str, middle))
    else:
        return None
    return put_digits(found, body + luhn_digit(body))


def phone(found: str, key: bytes) -> str | None:
    """North American numbers keep their country code; area and exchange start with 2 to 9."""
    digits = re.sub("[^0-9]", "", found)
    own = digits[-10:]
    if len(digits) > 10 and digits[:-10] != "1" or len(own) < 10 or own[0] in "01" or own[3] in "01":
        return None
    radices = [8, 10, 10, 8, *[10] * 6]
    moved = mix([int(d) - (10 - r) for d, r in zip(own, radices)], radices, key, "phone")
    return put_digits(found, digits[:-10] + "".join(str(d + 10 - r) for d, r in zip(moved, radices)))


def international_phone(found: str, key: bytes) -> str | None:
    """Other numbers after a plus sign keep the two digits that begin their country code."""
    digits = re.sub("[^0-9]", "", found)
    if not 8 <= len(digits) <= 15 or digits[0] == "0":
        return None
    if digits[0] == "1" and len(digits) == 11 and (known := phone(found, key)):
        return known
    moved = mix([int(d) for d in digits[2:]], [10] * (len(digits) - 2), key, "phone+")
    return put_digits(found, digits[:2] + "".join(map(str, moved)))


def social_security(found: str, key: bytes) -> str | None:
    area, group, serial = (int(x) for x in re.findall("[0-9]+", found))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    a, g, s = mix([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], key, "ssn")
    return put_digits(found, f"{a + 1 + (a >= 665):03d}{g + 1:02d}{s + 1:04d}")


def network_address(found: str, key: bytes) -> str | None:
    """Addresses of all classes; log lines and forged headers also hold multicast and reserved ones."""
    octets = [int(x) for x in found.split(".")]
    if max(octets) > 255 or not octets[0] or any(x != str(int(x)) for x in found.split(".")):
        return None
    moved = mix([octets[0] - 1, *octets[1:]], [255, 256, 256, 256], key, "ip")
    return ".".join(map(str, [moved[0] + 1, *moved[1:]]))


def bank_account(found: str, key: bytes) -> str | None:
    """International account numbers keep their country; the two check digits follow from the rest."""
    plain = found.replace(" ", "")
    as_number = lambda text: int("".join(str(int(c, 36)) for c in text))
    if not 15 <= len(plain) <= 34 or as_number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    radices = [10 if c.isdigit() else 26 for c in plain[4:]]
    moved = mix([int(c, 36) - 10 * (r == 26) for c, r in zip(plain[4:], radices)], radices, key, "iban")
    body = "".join(str(d) if r == 10 else chr(65 + d) for d, r in zip(moved, radices))
    following = iter(f"{plain[:2]}{98 - as_number(body + plain[:2] + '00') % 97:02d}{body}")
    return "".join(" " if c == " " else next(following) for c in found)


def mail_address(found: str, key: bytes) -> str | None:
    """Letters and digits of the name are moved among themselves; the domain stays."""
    name, _, domain = found.partition("@")
    alphabets = ["0123456789", "abcdefghijklmnopqrstuvwxyz"]
    places = [(i, a) for i, c in enumerate(name.lower()) for a in alphabets if c in a]
    if not places:
        return None
    moved = mix([a.index(name[i].lower()) for i, a in places], [len(a) for _, a in places], key, "mail")
    out = list(name)
    for (i, alphabet), digit in zip(places, moved):
        out[i] = alphabet[digit].upper() if name[i].isupper() else alphabet[digit]
    return "".join(out) + "@" + domain


def moved_day(year: int, month: int, day: int, key: bytes) -> date | None:
    """Another day of 1900 to 2099; none for days that are not in the calendar or outside these years."""
    try:
        place = (date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    return FIRST_DAY + timedelta(permute(place, DAYS, key, "date")) if 0 <= place < DAYS else None


def calendar_day(found: str, key: bytes) -> str | None:
    """Dates in numbers keep their notation and zero padding."""
    numbers = re.findall("[0-9]+", found)
    year_first = len(numbers[0]) == 4
    if year_first:
        year, month, day = map(int, numbers)
    else:
        first, second, year = map(int, numbers)
        month_first = first <= 12 if "/" in found else "-" in found and second > 12
        month, day = (first, second) if month_first else (second, first)
    moved = moved_day(year, month, day, key)
    if moved is None:
        return None
    if year_first:
        parts = [moved.year, moved.month, moved.day]
    else:
        parts = [moved.month, moved.day, moved.year] if month_first else [moved.day, moved.month, moved.year]
    padded = any(n[0] == "0" for n in numbers) or all(len(n) > 1 for n in numbers)
    following = iter(f"{p:02d}" if padded else str(p) for p in parts)
    return re.sub("[0-9]+", lambda _: next(following), found)


def month_names(name: str, language: str) -> list[str]:
    """The names of all months, written as ``name`` is; those of ``language`` if it has the name."""
    fitting = [(lang, names) for lang, names in MONTHS if name.lower() in map(str.lower, names)]
    names = next((names for lang, names in fitting if lang == language), fitting[0][1])
    form = str.upper if name.isupper() else str.lower if name.islower() else str.capitalize
    return [form(n) for n in names]


def named_day(found: str, key: bytes) -> str | None:
    """Dates with the month's name keep their order, language and short or full name."""
    (day, suffix), (year, _) = re.findall(r"([0-9]+)(st|nd|rd|th|ST|ND|RD|TH|er|\.|º)?", found)
    name = re.search(rf"(?<![^\W\d_]){MONTH}(?![^\W\d_])", found)[0]
    language = {".": "de", "er": "fr", "º": "es"}.get(suffix, "es" if re.search(r"\bdel?\b", found) else "en")
    names = month_names(name, language)
    moved = moved_day(int(year), [n.lower() for n in names].index(name.lower()) + 1, int(day), key)
    if moved is None:
        return None
    if suffix.lower() in ("st", "nd", "rd", "th"):
        ending = "th" if moved.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(moved.day % 10, "th")
        suffix = ending.upper() if suffix.isupper() else ending
    elif suffix == "er" and moved.day > 1:
        suffix = ""
    new = {name: names[moved.month - 1], year: str(moved.year)}
    new_day = (f"{moved.day:02d}" if day[0] == "0" else str(moved.day)) + suffix
    return re.sub(rf"{year}|(?<![^\W\d_]){name}(?![^\W\d_])|[0-9]+(?:[a-zA-Z]{{2}}|\.|º)?", lambda m: new.get(m[0], new_day), found)


#: Kinds in the order in which they are tried, with a pattern for the longest value at a place.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", mail_address),
    "iban": (r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,36}\b", bank_account),
    "date": (
        r"(?<![\w.-])(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|(?<!/)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}(?!/)"
        r"|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4})"
        r"(?:(?![\w-])|(?=[Tt][0-9]{2}))",
        calendar_day,
    ),
    "day_month": (
        r"(?<![\w.-])[0-9]{1,2}(?:st|nd|rd|th|ST|ND|RD|TH|er|\.|º)?(?:\s{0,3}[/-]|\s{1,3}|(?<=\.))(?:(?:de|of)\s{1,3})?"
        rf"{MONTH}\.?,?(?:\s{{1,3}}|[/-])(?:del?\s{{1,3}})?[0-9]{{4}}(?![\w-])",
        named_day,
    ),
    "month_day": (
        rf"\b{MONTH}(?:\.?\s{{1,3}}|[/-])[0-9]{{1,2}}(?:st|nd|rd|th|ST|ND|RD|TH)?(?:,?\s{{1,3}}|[,/-])[0-9]{{4}}(?![\w-])",
        named_day,
    ),
    "ip": (r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?\w)", network_address),
    "ssn": (r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", social_security),
    "card": (r"(?<![\w-])[2-6][0-9]{3}(?:[ -]?[0-9]){9,15}(?![\w-])", card),
    "phone": (r"(?<![\w+-])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])", phone),
    "phone_abroad": (r"(?<!\w)\+[0-9]{1,3}(?:[ ./-]?\(?[0-9]{1,5}\)?){2,6}(?![\w-])", international_phone),
}
#: Where values may end before their pattern does, as other numbers or words can follow.
ENDS = {"iban": account_ends, "card": card_ends, "phone_abroad": phone_ends}
PATTERNS = {kind: (re.compile(pattern), change) for kind, (pattern, change) in KINDS.items()}
HAS_DIGIT = re.compile("[0-9]")


def new_values(text: str, kind: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and pseudonym of all values of one kind."""
    (pattern, change), ends = PATTERNS[kind], ENDS.get(kind, whole)
    at = 0
    while match := pattern.search(text, at):
        start, at = match.start(), match.start() + 1 if kind in ENDS else match.end()
        for end in ends(match[0]):
            if (new := change(match[0][:end], key)) is not None:
                at = start + end
                yield start, at, new
                break


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with its values replaced, and how many were."""
    if not HAS_DIGIT.search(text) and "@" not in text:
        return text, 0
    found: list[tuple[int, int, str]] = []  # sorted, and apart from each other
    for kind in PATTERNS:
        if kind == "mail" and "@" not in text:
            continue
        for value in new_values(text, kind, key):
            place = bisect_left(found, value)
            after_last = not place or found[place - 1][1] <= value[0]
            if after_last and (place == len(found) or value[1] <= found[place][0]):
                found.insert(place, value)
    parts, at = [], 0
    for start, end, new in found:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), len(found)


def pseudonymise_texts(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and their number in ``_replaced``, a name that is overwritten."""
    docs = docs.drop("_changed", "_replaced")
    secret = blake2b(key.encode(), digest_size=32).digest()

    @pandas_udf("text string, replaced int")
    def change(batch: pd.Series) -> pd.DataFrame:
        pairs = [(None, 0) if t is None else pseudonymise(t, secret) for t in batch]
        return pd.DataFrame(pairs, columns=["text", "replaced"])

    changed = docs.withColumn("_changed", change(text))
    columns = [F.col("_changed.text").alias(c) if c == text else F.col(c) for c in docs.columns]
    return changed.select(*columns, F.col("_changed.replaced").alias("_replaced"))


def secret_key(spark: SparkSession) -> str:
    """The key from the session's settings. The fallback serves trials, where nothing is secret."""
    return spark.conf.get(KEY_SETTING, "trial key")


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal values, and how many it had."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise_texts(docs, secret_key(spark)).withColumnRenamed("_replaced", "n_replaced")
