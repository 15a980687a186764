"""Contact text rules on the five-row example and on Unicode, line-end and null edge cases."""

from __future__ import annotations

import pytest

from valuelens.plans import contacts as rules

# People made up for the test.
EXAMPLE = [
    (1, "Jasmine Purdie", 61, "jasmine@post.example"),
    (2, "Teodor Wick 7", 19, "wick@outlook.com"),
    (3, "Ines Okafor", 33, "ines.o@yahoo.com"),
    (4, "Jo Ferreira", 48, "jo@yahoo.example"),
    (5, "Umar", 27, "umar@outlook.com"),
]
SCHEMA = "id long, name string, age long, email string"


@pytest.fixture(scope="module")
def example(spark):
    return spark.createDataFrame(EXAMPLE, SCHEMA)


def test_report_matches_example(example):
    got = {r["id"]: r for r in rules.contact_regex_report(example).collect()}
    assert [got[i]["last_name"] for i in range(1, 6)] == ["Purdie", "7", "Okafor", "Ferreira", "Umar"]
    assert [got[i]["domain_match"] for i in range(1, 6)] == [False, True, True, False, True]
    assert [got[i]["je_name"] for i in range(1, 6)] == [True, False, False, False, False]
    assert [got[i]["has_digit"] for i in range(1, 6)] == [False, True, False, False, False]
    assert [got[i]["two_words"] for i in range(1, 6)] == [True] * 4 + [False]
    masked = {r["id"]: r["name"] for r in rules.contact_mask_vowels(example).collect()}
    assert masked[1] == "JXsmXnX PXrdXX" and masked[5] == "UmXr"


@pytest.mark.parametrize("name,last", [
    ("Ali Çağ", "Çağ"), ("Jo Lin\n", "Lin"), ("Jo Lin\r\n", None), ("x!", None), ("", None),
    (None, None), ("Σωκράτης 明", "明"), ("a b٣", "b٣"), ("trailing ", None),
])
def test_last_word(spark, name, last):
    df = spark.createDataFrame([(1, name, 1, None)], SCHEMA)
    assert rules.contact_last_word(df).first()["last_name"] == last


@pytest.mark.parametrize("name,match", [
    ("June Stone", True), ("Jane\n", True), ("Jane\r", False), ("J\te", True), (" Jane", False),
    ("Jane\nDoe e", False), ("jane", False), (None, False),
])
def test_start_end(spark, name, match):
    df = spark.createDataFrame([(1, name, 1, None)], SCHEMA)
    assert (rules.contact_start_end_match(df).count() == 1) is match


@pytest.mark.parametrize("name,match", [
    ("Jo Lin", True), ("Jo  Lin", False), ("Jo\tLin", True), ("Solo", False), ("A B C", True),
    ("Jo Lin", True), (None, False),
])
def test_two_words(spark, name, match):
    df = spark.createDataFrame([(1, name, 1, None)], SCHEMA)
    assert (rules.contact_two_words(df).count() == 1) is match


def test_whitespace_digits_and_non_word(spark):
    df = spark.createDataFrame([(1, "Ana-María O'Neil ٤!", 1, " a b\tc@x.example \r\n")], SCHEMA)
    assert rules.contact_strip_whitespace(df).first()["email"] == "abc@x.example"
    assert rules.contact_has_digit(df).count() == 1
    assert rules.contact_replace_non_word(df).first()["name"] == "Ana María O Neil ٤ "


@pytest.mark.parametrize("email,match", [
    ("x@yahoo.com.example", True), ("x@yahooxcom.example", False), ("x@outlookcom.example", False),
    ("x@OUTLOOK.COM.example", False), ("x@outlook.com", True), (None, False),
])
def test_domain(spark, email, match):
    df = spark.createDataFrame([(1, "n", 1, email)], SCHEMA)
    assert (rules.contact_domain_match(df).count() == 1) is match
