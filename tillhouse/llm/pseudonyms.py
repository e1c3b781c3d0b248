"""Replacing personal data by keyed pseudonyms of the same format and length.

A pattern proposes a value, its format validates it, and a Feistel network permutes it. Under one
key, equal values get equal pseudonyms in every document and every run, and different values get
different ones. So no table of values is needed, nothing is shuffled, and links between documents
survive. Whoever has the key can undo the permutation, and it is part of the query plan: protect
event logs like the key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import let, running, with_struct_fields
from tillhouse.llm.feistel import (
    permute,
    permute_characters,
    make_symbol,
    make_symbol_in_ranges,
)

DIGITS = ("09",)
LETTERS_AND_DIGITS = ("09", "az", "AZ", "àö", "øÿ", "ÀÖ", "ØÞ")
# Letters up to f stay there, so that hexadecimal secrets remain hexadecimal.
SECRET_ALPHABETS = ("09", "af", "gz", "AF", "GZ")

# The days of the years 1900 to 2099 number 17 times 4,297.
FIRST_DAY = "1900-01-01"
DAY_RADICES = (17, 4297)

# The countries of ISO 13616, by the number of characters in their bank account numbers.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_FINDING_SCHEMA = "struct<kind: string, pseudonym: string>"
# A rewritten piece of text, and by how many characters its value reaches into the next pieces.
_SEGMENT_SCHEMA = f"struct<text: string, finding: {_FINDING_SCHEMA}, overhang: int>"


@dataclass(frozen=True)
class PiiFormat:
    """A kind of value. `rewrite(value, key)` is its pseudonym, or null if it is not valid.

    The pattern has no capturing group. A value never starts in the middle of a word or number.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """The value with other digits between the same punctuation."""
    return _interleave(F.split(value, "[0-9]"), F.split(digits, ""))


def _interleave(outer: Column, inner: Column) -> Column:
    return F.array_join(
        F.zip_with(outer, inner, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _luhn_remainder(digits: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    worths = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(worths, F.lit(0), lambda total, more: total + more) % 10


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """The first digit names the network and stays; the check digit is computed anew."""

    def completed(body: Column) -> Column:
        return F.concat(body, F.pmod(-_luhn_remainder(F.concat(body, F.lit("0"))), 10))

    account = permute_characters(
        F.regexp_extract(_extract_digits(value), "^.(.*).$", 1), DIGITS, key
    )
    pseudonym = _replace_digits(
        value, let(F.concat(value.substr(1, 1), account), completed)
    )
    return F.when(_luhn_remainder(_extract_digits(value)) == 0, pseudonym)


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """Country and letters stay; the two check digits are computed anew."""

    def remainder(text: Column) -> Column:
        def append(rest: Column, character: Column) -> Column:
            return F.concat(rest, F.conv(character, 36, 10)).cast("int") % 97

        return F.aggregate(
            F.regexp_extract_all(text, F.lit("[0-9A-Z]"), 0), F.lit(0), append
        )

    def completed(account: Column) -> Column:
        check = 98 - remainder(F.concat(account, value.substr(1, 2), F.lit("00")))
        return F.concat(value.substr(1, 2), F.format_string("%02d", check), account)

    account = F.substr(value, F.lit(5))
    permuted = _replace_digits(
        account, permute_characters(_extract_digits(account), DIGITS, key)
    )
    return F.when(
        remainder(F.concat(account, value.substr(1, 4))) == 1, let(permuted, completed)
    )


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """The first two digits after a plus stay, or just a 1, which can also be left out."""
    kept = (
        F.when(value.rlike(r"^(\+1|1[ .-])"), 1)
        .when(value.startswith("+"), 2)
        .otherwise(0)
    )
    number = permute_characters(F.substr(_extract_digits(value), kept + 1), DIGITS, key)
    pseudonym = _replace_digits(
        value, F.concat(F.left(_extract_digits(value), kept), number)
    )
    return F.when(F.length(_extract_digits(value)).between(8, 15), pseudonym)


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Areas run from 1 to 899 without 666, and neither group nor serial is zero."""
    area, group, serial = (F.split(value, "-")[place].cast("int") for place in range(3))
    dense = area - (area > 666).cast("int")
    symbols = F.array(
        make_symbol(dense, 1, 898),
        make_symbol(group, 1, 99),
        make_symbol(serial, 1, 9999),
    )
    codes = permute(symbols, key)

    def spell(new: Column) -> Column:
        new_area = new[0] + (new[0] >= 666).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, new[1], new[2])

    return F.when(
        area.between(1, 899) & (area != 666) & (group * serial > 0), let(codes, spell)
    )


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    """Each part keeps its number of digits."""
    parts = F.split(value, r"\.").cast("array<int>")
    symbols = F.transform(
        parts, lambda part: make_symbol_in_ranges(part, [(0, 9), (10, 99), (100, 255)])
    )
    pseudonym = F.array_join(permute(symbols, key).cast("array<string>"), ".")
    return F.when(F.array_max(parts) <= 255, pseudonym)


def _pseudonymize_date(layouts: Sequence[str], value: Column, key: Column) -> Column:
    """A day gets the same other day in every layout. It is written in the first of `layouts`."""
    day = F.coalesce(*(F.try_to_date(value, layout) for layout in layouts))
    number, (many, more) = F.datediff(day, F.lit(FIRST_DAY)), DAY_RADICES
    codes = permute(
        F.array(
            make_symbol(number % many, 0, many), make_symbol(number / many, 0, more)
        ),
        key,
    )
    moved = let(codes, lambda new: (new[0] + new[1] * many).cast("int"))
    return F.when(
        day.isNotNull(), F.date_format(F.date_add(F.lit(FIRST_DAY), moved), layouts[0])
    )


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """The top-level domain stays. Capitals stay capitals, and make no difference otherwise."""
    name = F.regexp_replace(value, r"\.[^.]*$", "")
    permuted = permute_characters(name, LETTERS_AND_DIGITS, key)
    return F.concat(permuted, F.regexp_extract(value, r"\.[^.]*$", 0))


def _pseudonymize_secret(value: Column, key: Column) -> Column:
    """The name and the sign of the assignment stay. What has no digit is taken for a word."""
    lead, secret = (
        F.regexp_extract(value, r"^([^:=]*[:=][ \"']*)(.*)$", part) for part in (1, 2)
    )
    permuted = permute_characters(secret, SECRET_ALPHABETS, key)
    return F.when(secret.rlike("[0-9]"), F.concat(lead, permuted))


_NOT_AFTER_NUMBER = r"(?<![0-9][.,/-])"
_END_BOUNDARY = r"(?![0-9A-Za-z]|[.-][0-9])"
_YEAR = r"(?:19|20)[0-9]{2}"
_OCTET = r"(?:0|[1-9][0-9]{0,2})"
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}+",
        _pseudonymize_email,
    ),
    PiiFormat(
        "secret",
        r"(?i:token|secret|password|(?:api|access|secret)[_-]?key)[\"']? {0,3}[:=][ \"']{0,4}"
        r"[A-Za-z0-9_+/-]{16,}+",
        _pseudonymize_secret,
    ),
    PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN}){_END_BOUNDARY}",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"(?<![0-9]\.)[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
        + _END_BOUNDARY,
        _pseudonymize_card,
    ),
    PiiFormat(
        "social_security",
        rf"{_NOT_AFTER_NUMBER}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END_BOUNDARY}",
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "phone",
        r"(?:(?:\+1[ .-]?|1[ .-])?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}"
        r"|\+1(?:[ -]?[0-9]){10}|\+[2-9](?:(?:[ -]|\) ?| ?\()?[0-9]){7,14})"
        + _END_BOUNDARY,
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ip_address",
        rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "date",
        rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?![0-9]|-[0-9])",
        partial(_pseudonymize_date, ["yyyy-MM-dd"]),
    ),
    PiiFormat(
        "date",
        rf"{_NOT_AFTER_NUMBER}[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR}{_END_BOUNDARY}",
        partial(_pseudonymize_date, ["dd.MM.yyyy"]),
    ),
    PiiFormat(
        "date",
        rf"{_NOT_AFTER_NUMBER}[0-9]{{2}}/[0-9]{{2}}/{_YEAR}{_END_BOUNDARY}",
        partial(_pseudonymize_date, ["MM/dd/yyyy", "dd/MM/yyyy"]),
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the personal data in `text`, and list each `kind` and `pseudonym` in `findings`.

    Card numbers must pass the Luhn check and bank accounts their checksum; dates must exist, and
    addresses and social security numbers lie in their ranges. Their pseudonyms do so too. All
    else stays as it is, and so does the length of the text. A null text stays null and has no
    findings. Every value has a digit or an at sign.

    Candidates may overlap, as when a year stands before the groups of a card number. They are
    read from left to right, and an invalid one hides none of those that start inside it.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    before_candidate = (
        "(?<![0-9A-Za-z])(?=(" + "|".join(form.pattern for form in formats) + "))"
    )

    def finding(value: Column) -> Column:
        def read_as(form: PiiFormat) -> Column:
            pseudonym = form.rewrite(value, F.sha2(F.lit(f"{form.kind}:{key}"), 256))
            found = F.struct(F.lit(form.kind), pseudonym).cast(_FINDING_SCHEMA)
            return F.when(value.rlike(f"^(?:{form.pattern})$"), found)

        return F.coalesce(*map(read_as, formats))

    def outcome(values: Column) -> Column:
        # With a space in front, a piece comes before the first candidate wherever that stands.
        pieces = F.split(F.concat(F.lit(" "), "text"), before_candidate)
        rewritten = let(
            let(pieces, partial(_pseudonymize_segments, finding, values)),
            _concat_segments,
        )
        untouched = F.struct(
            "text", F.array().cast(f"array<{_FINDING_SCHEMA}>").alias("findings")
        )
        return F.when(F.size(values) > 0, rewritten).otherwise(untouched)

    searched = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).otherwise("")
    return with_struct_fields(
        docs, let(F.regexp_extract_all(searched, F.lit(before_candidate)), outcome)
    )


def _pseudonymize_segments(
    finding: Callable[[Column], Column], values: Column, pieces: Column
) -> Column:
    """The pieces of a text with pseudonyms. Each but the first starts with one of the values."""

    def rewrite(previous: Column, number: Column) -> Column:
        value, piece = values[number - 1], pieces[number]

        def replaced(found: Column) -> Column:
            gone = F.when(found.pseudonym.isNull(), previous.overhang).otherwise(
                F.length(value)
            )
            text = F.concat_ws("", found.pseudonym, F.substr(piece, gone + 1))
            return F.struct(
                text, found, F.greatest(gone - F.length(piece), F.lit(0))
            ).cast(_SEGMENT_SCHEMA)

        return let(F.when(previous.overhang == 0, finding(value)), replaced)

    first = F.struct(F.substr(pieces[0], F.lit(2)), F.lit(None), F.lit(0)).cast(
        _SEGMENT_SCHEMA
    )
    return running(F.sequence(F.lit(1), F.size(values)), first, rewrite)


def _concat_segments(pieces: Column) -> Column:
    findings = F.filter(pieces.finding, lambda found: found.pseudonym.isNotNull())
    return F.struct(
        F.array_join(pieces.text, "").alias("text"), findings.alias("findings")
    )
