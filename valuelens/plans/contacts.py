"""Text rules over a mailing list: last word, whitespace removal, domain, name shape and masking.

The report applies the eight rules in a fixed order: the mail address is stripped of whitespace
before the domain test, and the name is masked before the digit test and rewritten before the
two-word test, so each later rule sees the text the earlier ones produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from valuelens.functions import text as tx


def contact_last_word(contacts: DataFrame) -> DataFrame:
    return contacts.select("id", "name", tx.last_word("name").alias("last_name"))


def contact_strip_whitespace(contacts: DataFrame) -> DataFrame:
    return contacts.select("id", tx.strip_whitespace("email").alias("email"))


def contact_domain_match(contacts: DataFrame) -> DataFrame:
    return contacts.filter(tx.mentions_any("email"))


def contact_start_end_match(contacts: DataFrame) -> DataFrame:
    return contacts.filter(tx.starts_and_ends("name"))


def contact_mask_vowels(contacts: DataFrame) -> DataFrame:
    return contacts.select("id", tx.mask_vowels("name").alias("name"))


def contact_has_digit(contacts: DataFrame) -> DataFrame:
    return contacts.filter(tx.has_digit("name"))


def contact_replace_non_word(contacts: DataFrame) -> DataFrame:
    return contacts.select("id", tx.replace_non_word("name").alias("name"))


def contact_two_words(contacts: DataFrame) -> DataFrame:
    return contacts.filter(tx.has_two_words("name"))


def contact_regex_report(contacts: DataFrame) -> DataFrame:
    """All eight rules in order, one row per contact."""
    email = tx.strip_whitespace("email")
    masked = tx.mask_vowels("name")
    final_name = tx.replace_non_word(masked)
    return contacts.select(
        "id",
        final_name.alias("name"),
        "age",
        email.alias("email"),
        tx.last_word("name").alias("last_name"),
        tx.mentions_any(email).alias("domain_match"),
        tx.starts_and_ends("name").alias("je_name"),
        tx.has_digit(masked).alias("has_digit"),
        tx.has_two_words(final_name).alias("two_words"),
    )
