"""Tests for PII pseudonymization. All numbers, addresses and tokens are synthetic."""

import re
from datetime import datetime
from ipaddress import IPv4Address, IPv6Address

from pyspark.sql import functions as F

from placeweave.llm.pseudonyms import permute_digits, pseudonymize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_colliding_columns,
    make_documents,
    extra_columns_preserved,
    random_text,
)

PII_FORMAT_VARIANTS = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "social_security": ["123-45-6789"],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "1-202-555-0143", "+44 202 5550143"],
    "ip_address": ["192.0.2.45"],
    "email": ["jo.doe78@mail.example.com", "JO.DOE78@MAIL.EXAMPLE.COM"],
    "access_token": ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2],
    "date": [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "29/2/2024",
        "February 29, 2024",
        "29 February 2024",
    ],
}
DATE_FORMATS = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%B %d, %Y", "%d %B %Y"]
PII_NEAR_MISSES = (
    "4111111111111112, 0.4111111111111111, GB83WEST12345698765432, 666-45-6789, 256.1.1.1, 1.2.3.4.5, 01.2.3.4, "
    f"2023-02-29, 1850-01-01, 31/31/2020, version 4.0, in 1999, a@b, commit {'0123456789abcdef' * 2}, "
    "2021 2022 2023 2024 2025, 2024:10:30, 2001::1::2, abc::def, 10:20:30, 01:02:03:04:05:06:07, Feb 30, 2024"
)


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def digits_of(value):
    return re.sub(r"\D", "", value)


def test_permute_digits_is_a_keyed_permutation(spark):
    values = spark.range(7 * 10 * 26).selectExpr(
        "array(int(id % 7), int(id DIV 7 % 10), int(id DIV 70)) AS digits"
    )
    permuted_columns = [
        permute_digits(F.col("digits"), F.lit([7, 10, 26]), F.lit(key)) for key in "ab"
    ]
    original, permuted_a, permuted_b = zip(
        *values.select("digits", *permuted_columns).collect()
    )
    assert sorted(permuted_a) == sorted(permuted_b) == sorted(original)
    assert (
        sum(a == b or a == c for a, b, c in zip(permuted_a, permuted_b, original)) < 12
    )


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    values = [
        (pii_type, value)
        for pii_type, variants in PII_FORMAT_VARIANTS.items()
        for value in variants
    ]
    rows = [
        (doc_id, f'é😀 token = "{value}"!! {doc_id}.')
        for doc_id, (_, value) in enumerate(values)
    ]
    pseudonyms = {pii_type: [] for pii_type in PII_FORMAT_VARIANTS}
    for (pii_type, value), row in zip(
        values,
        sorted(pseudonymize(make_documents(spark, rows), "one").collect()),
        strict=True,
    ):
        [(detected_type, pseudonym)] = row.pseudonyms
        assert (
            detected_type == pii_type
            and pseudonym != value
            and row.text == rows[row.doc_id][1].replace(value, pseudonym)
        )
        assert pii_type in ("date", "access_token") or shape(pseudonym) == shape(value)
        pseudonyms[pii_type].append(pseudonym)

    [card] = set(map(digits_of, pseudonyms["card"]))
    assert (
        card[0] == "4"
        and sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(card[::-1]))
        % 10
        == 0
    )
    [iban] = {value.replace(" ", "") for value in pseudonyms["iban"]}
    assert (
        iban[:2] == "GB"
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )
    assert len(
        {digits_of(value)[-10:] for value in pseudonyms["phone"]}
    ) == 1 and pseudonyms["phone"][3].startswith("+44 ")
    assert IPv4Address(pseudonyms["ip_address"][0])
    assert pseudonyms["email"][0].upper() == pseudonyms["email"][1] and pseudonyms[
        "email"
    ][0].endswith("@mail.example.com")
    assert (
        pseudonyms["access_token"][0].upper() == pseudonyms["access_token"][1]
        and len(bytes.fromhex(pseudonyms["access_token"][0])) == 16
    )
    assert len(set(map(datetime.strptime, pseudonyms["date"], DATE_FORMATS))) == 1


def test_handles_edge_cases_near_misses_and_different_secret_keys(spark):
    addresses = [f"10.{a}.{b}.7" for a in range(100) for b in range(50)]
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        PII_NEAR_MISSES,
        random_text(1, 50_000),
        "9" * 100_000,
        "a." * 50_000,
    ]
    rows = [(None, text) for text in non_pii_texts] + [(1, " ".join(addresses))] * 2
    extra_columns = make_colliding_columns("found")
    docs = make_documents(spark, rows, pseudonyms="replaced", **extra_columns)
    *non_pii_rows, first, second = result = pseudonymize(docs, "one").collect()
    assert [(row.text, row.pseudonyms) for row in non_pii_rows] == [
        (text, []) for text in non_pii_texts
    ]
    assert first == second and extra_columns_preserved(result, extra_columns)
    assert len(set(map(IPv4Address, first.text.split()))) == len(addresses)
    assert (
        pseudonymize(make_documents(spark, [(1, addresses[0])]), "two").first().text
        != first.text.split()[0]
    )


def pseudonymize_texts(spark, texts):
    result = pseudonymize(
        make_documents(spark, list(enumerate(texts))), "one"
    ).collect()
    return {texts[row.doc_id]: row.text for row in result}


def test_detects_pii_adjacent_to_words_and_numbers(spark):
    iban = "BE68 5390 0754 7034"
    card = "4111 1111 1111 1111"
    other_card = "5500-0000-0000-0004"
    date = "2024-02-29"
    rows = [
        [iban, "BIC GEBABEBB"],
        [iban, "100 EUR"],
        [iban, iban],
        [iban, date],
        ["order 5123", card, "0930"],
    ]
    rows += [
        [card, other_card],
        [card, other_card, "2025"],
        [card, date],
        ["2024", card, date],
        [date, other_card],
    ]
    rows += [[f"in {year}", card] for year in range(2010, 2030)]
    pseudonymized = pseudonymize_texts(
        spark, [iban, card, other_card, date, *map(" ".join, rows)]
    )
    assert all(
        pseudonymized[value] != value for value in (iban, card, other_card, date)
    )
    assert [pseudonymized[" ".join(row)] for row in rows] == [
        " ".join(pseudonymized.get(part, part) for part in row) for row in rows
    ]


def test_address_and_date_variants_get_consistent_pseudonyms(spark):
    address = IPv6Address("2001:db8:85a3::8a2e:370:7334")
    ipv6_addresses = [address.compressed, address.exploded, address.compressed.upper()]
    mac_addresses = ["00:00:5e:00:53:af", "00:00:5E:00:53:AF"]
    dates = {
        "2024-02-29": "%Y-%m-%d",
        "Feb 29, 2024": "%b %d, %Y",
        "29 Feb 2024": "%d %b %Y",
        "29-02-2024": "%d-%m-%Y",
    }
    pseudonyms = pseudonymize_texts(spark, [*ipv6_addresses, *mac_addresses, *dates])
    assert all(value != pseudonym for value, pseudonym in pseudonyms.items())
    assert (
        len({IPv6Address(pseudonyms[value]) for value in ipv6_addresses})
        == len({pseudonyms[value].lower() for value in mac_addresses})
        == 1
    )
    assert all(
        re.sub(r"\w", "x", pseudonyms[value]) == re.sub(r"\w", "x", value)
        for value in ipv6_addresses + mac_addresses
    )
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in dates.items()
            }
        )
        == 1
    )
