"""Tests for pseudonymization. All keys, numbers, addresses and credentials are synthetic."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import length

from bandwatch.llm.feistel import FeistelCipher
from bandwatch.llm.pseudonyms import (
    pseudonymize,
    pseudonymize_corpus,
    pseudonymize_text,
)
from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

KEY = "a made-up key"
CIPHER = FeistelCipher(KEY)

PII_SAMPLES = [
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "BE68539007547034"),
    ("ssn", "123-45-6789"),
    ("ipv4", "192.0.2.17"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("email", "Zoë.Example+1@mail2.example.com"),
    ("date", "1984-02-29"),
    ("date", "24.12.1999"),
]


def pseudonym(value: str) -> str:
    return pseudonymize_text(value, CIPHER)[0]


def shape(text: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_feistel_cipher_permutes_any_domain(size):
    assert sorted(CIPHER.number(value, size, "tweak") for value in range(size)) == [
        *range(size)
    ]


def test_permutation_depends_on_key_and_tweak_and_preserves_value_class():
    def encrypt_domain(cipher: FeistelCipher, tweak: str) -> list[int]:
        return [
            cipher.number(value, 200, tweak, lambda n: n % 3) for value in range(200)
        ]

    baseline = encrypt_domain(CIPHER, "a")
    assert baseline == encrypt_domain(FeistelCipher(KEY.encode()), "a")
    assert baseline not in (
        encrypt_domain(CIPHER, "b"),
        encrypt_domain(FeistelCipher("another"), "a"),
    )
    assert sorted(baseline) == [*range(200)] and [n % 3 for n in baseline] == [
        n % 3 for n in range(200)
    ]


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_pseudonym_is_different_valid_value_with_same_format(kind, value):
    text, replacements = pseudonymize_text(f"é\nsee ({value}).", CIPHER)
    assert replacements == [(kind, 7, 7 + len(value))]
    assert value not in text and shape(text) == shape(f"é\nsee ({value}).")
    assert pseudonymize_text(text, CIPHER)[1] == replacements


def test_pseudonyms_have_valid_check_digits():
    digits = [int(digit) for digit in pseudonym("4111111111111111")][::-1]
    assert (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    iban = pseudonym("GB82WEST12345698765432")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    address = ipaddress.IPv6Address("2001:db8::8a2e:7334")
    assert ipaddress.IPv6Address(pseudonym(str(address))) != address


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("Sam@Example.org").lower() == pseudonym("sam@example.org")
    phones = ("+1 (202) 555-0143", "202-555-0143", "+12025550143")
    assert len({re.sub(r"\D", "", pseudonym(phone))[-10:] for phone in phones}) == 1
    date_formats = (
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %b %Y",
    )
    day = date(1990, 3, 25)
    assert (
        len(
            {
                datetime.strptime(pseudonym(day.strftime(fmt)), fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_different_values_get_different_pseudonyms():
    for values in (
        [f"10.{a}.{b}.7" for a in range(30) for b in range(30)],
        [str(date.fromordinal(730_000 + n)) for n in range(900)],
    ):
        assert len(set(map(pseudonym, values))) == len(values)


@pytest.mark.parametrize(
    "text", ['token = "{}"', "DB_PASSWORD={}", "api_key: {}", "a ghp_{} key"]
)
def test_replaces_secret_values_and_preserves_their_names(text):
    secret = "0123456789abcdef" * 20
    prefix, suffix = text.split("{}")
    pseudonymized = pseudonym(text.format(secret))
    assert (
        re.fullmatch(f"{prefix}[0-9a-f]{{320}}{suffix}", pseudonymized)
        and secret[:16] not in pseudonymized
    )


@pytest.mark.parametrize(
    "text",
    [
        "order 4111111111111112 of GB82WEST12345698765433",
        "version 1.2.3.4.5, 300.1.1.1 and 000-12-3456",
        "on 2023-02-30 at 12:30:45, 1,234.50 or 15% in 1999",
        "the secret: patience. Meet @noon, std::vector",
    ],
)
def test_invalid_values_and_ordinary_text_are_unchanged(text):
    assert pseudonymize_text(text, CIPHER) == (text, [])


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a.", "a@", "1:", "token:", "sk-", "+1"]
)
def test_replaces_pii_at_end_of_long_repetitive_line(unit):
    assert "sam@example.org" not in pseudonym(unit * 20_000 + " sam@example.org")


def test_pseudonyms_are_consistent_across_documents_without_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "mail sam@example.org",
        "more " * 500_000 + "sam@example.org, 1 May 2001",
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (None, texts[-2])]
    corpus_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text")
    )
    result_df = pseudonymize_corpus(corpus_df, KEY)

    assert result_df.dtypes == corpus_df.dtypes
    assert get_executed_plan(result_df).count("Exchange") == get_executed_plan(
        corpus_df
    ).count("Exchange")
    expected = [
        (doc_id, text and pseudonym(text)) for doc_id, text in rows[-2:] + rows[:-2]
    ]
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == expected
    assert result_df.filter("n_chars != length(text)").isEmpty()


def test_pseudonymize_handles_empty_input_and_invalid_utf8(spark):
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
    invalid_utf8_df = spark.sql("SELECT 1 doc_id, string(X'61FF') text")
    assert collect_sorted_rows(pseudonymize(invalid_utf8_df, KEY)) == [(1, "a�", [])]
