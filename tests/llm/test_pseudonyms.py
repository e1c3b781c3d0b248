"""Tests for format-preserving pseudonymization. All PII, secrets and keys are synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_docs_df,
    with_extra_columns,
)
from tests.support import values
from tillhouse.llm.feistel import permute, make_symbol
from tillhouse.llm.pseudonyms import DAY_RADICES, pseudonymize

KEY = "a key for tests"
VALID = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "BE68 5390 0754 7034": "iban",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "social_security",
    "192.0.2.17": "ip_address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Pat.Doe7@mail.example.com": "email",
    "pat.doe7@mail.example.com": "email",
    "zoë@example.org": "email",
    "customer_relations@example.org": "email",
    "TOKEN = 0123456789abcdef0123456789abcdef": "secret",
}
INVALID = [
    "4111111111111112",
    "0.4111111111111111",
    "x4111111111111111",
    "DE88 3704 0044 0532 0130 00",
    "666-05-1120",
    "078-00-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "1983-02-29",
    "version 2.0, 1999, +42, a@b",
    "token = some_function_of_ours",
]


def pseudonymize_texts(spark, texts, key=KEY):
    rows_by_id = collect_by_id(pseudonymize(documents(spark, texts), key))
    return {text: rows_by_id[doc_id] for doc_id, text in enumerate(texts)}


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def new(spark):
    rows = pseudonymize_texts(
        spark, [f"É ({value})!! it is {value}." for value in VALID]
    ).values()
    for (value, kind), row in zip(VALID.items(), rows):
        first, second = row["findings"]
        assert first == second and first["kind"] == kind, value
        assert row["text"] == "É ({pseudonym})!! it is {pseudonym}.".format(**first)
    return {value: row["findings"][0]["pseudonym"] for value, row in zip(VALID, rows)}


def test_feistel_network_permutes_entire_domain(spark):
    n = F.col("id")
    symbols = F.array(
        make_symbol(n % 7 + 3, 3, 7),
        make_symbol(n / 7 % 10, 0, 10),
        make_symbol(n / 70, 0, 26),
    )
    pairs = values(
        spark.range(7 * 10 * 26).select(symbols.code, permute(symbols, F.lit(KEY)))
    )
    assert sorted(permuted for _, permuted in pairs) == [
        original for original, _ in pairs
    ]
    assert sum(original == permuted for original, permuted in pairs) < 10


def test_pseudonyms_differ_from_originals_and_preserve_format(new):
    def get_format(text):
        return re.sub(
            r"\w", lambda m: "9" if m[0].isdigit() else "aA"[m[0].isupper()], text
        )

    assert all(
        new[value] != value and get_format(new[value]) == get_format(value)
        for value in VALID
    )


def test_pseudonyms_pass_checksum_and_format_validation(new):
    for value, kind in VALID.items():
        if kind == "card":
            luhn_terms = (
                int(d) * (1 + i % 2)
                for i, d in enumerate(reversed(extract_digits(new[value])))
            )
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        if kind == "iban":
            iban = new[value].replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        if kind == "secret":
            assert re.fullmatch("TOKEN = [0-9a-f]{32}", new[value])
    assert ipaddress.ip_address(new["192.0.2.17"])
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new["078-05-1120"]
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(new):
    assert new["4111111111111111"] == extract_digits(new["4111 1111 1111 1111"])
    assert extract_digits(new["+1 (202) 555-0143"]) == "1" + extract_digits(
        new["202-555-0143"]
    )
    assert new["Pat.Doe7@mail.example.com"].lower() == new["pat.doe7@mail.example.com"]
    masked_date = datetime.fromisoformat(new["1984-02-29"])
    assert (new["29.02.1984"], new["02/29/1984"]) == (
        f"{masked_date:%d.%m.%Y}",
        f"{masked_date:%m/%d/%Y}",
    )


def test_distinct_dates_get_distinct_pseudonyms_in_long_text(spark):
    assert DAY_RADICES[0] * DAY_RADICES[1] == (date(2100, 1, 1) - date(1900, 1, 1)).days
    dates = [
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73_049, 23)
    ]
    (row,) = pseudonymize_texts(spark, [" ".join(dates)]).values()
    masked_dates = set(map(date.fromisoformat, row["text"].split()))
    assert len(masked_dates) == len(dates) and all(
        1900 <= day.year < 2100 for day in masked_dates
    )


def test_invalid_overlapping_match_does_not_hide_valid_value(spark, new):
    value_by_template = {
        "paid in 2024 {0}": "4111 1111 1111 1111",
        "order PO12 {0}": "4111 1111 1111 1111",
        "order AT12 {0}": "4111 1111 1111 1111",
        "{0} {0} 4322 {0} 2030": "4111 1111 1111 1111",
        "{0} 100 EUR": "BE68 5390 0754 7034",
        "😀{0} 2024😀": "BE68 5390 0754 7034",
        "lost password: {0}": "customer_relations@example.org",
        "{0} " * 128: "+1 (202) 555-0143",
        "2024 {0} " * 300: "4111 1111 1111 1111",
    }
    rows = pseudonymize_texts(
        spark, [template.format(value) for template, value in value_by_template.items()]
    )
    for (template, value), row in zip(
        value_by_template.items(), rows.values(), strict=True
    ):
        assert row["text"] == template.format(new[value])
        assert len(row["findings"]) == template.count("{0}")


def test_different_key_produces_different_pseudonyms(spark, new):
    assert all(
        row["text"] != new[value]
        for value, row in pseudonymize_texts(spark, VALID, "other").items()
    )
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), "")


def test_invalid_values_are_left_unchanged(spark):
    for text, row in pseudonymize_texts(spark, INVALID + EDGE_CASE_TEXTS).items():
        assert (row["text"], row["findings"]) == (text, [])


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark, new):
    docs = make_docs_df(
        spark, [(None, "192.0.2.17"), (1, "192.0.2.17"), (1, "192.0.2.17")]
    )
    masked_df = pseudonymize(with_extra_columns(docs, "findings", "kind"), KEY)
    assert values(masked_df, "text", "kind") == [(new["192.0.2.17"], "extra")] * 3
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
