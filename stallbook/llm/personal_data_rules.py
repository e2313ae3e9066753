"""Candidate patterns and labeler configuration for each PII kind.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching time linear on
long runs of digits or letters, without changing what is matched.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given and family names, and words that indicate streets or organisations.
GIVEN_NAMES = """
    ahmed alice ali ana andrea anna antonio barbara bob carlos carmen charles claire daniel david
    elena elizabeth emily emma fatima francisco george hans isabel james jane javier jean jennifer
    john jorge jose joseph juan julia karen klaus laura linda lisa louis lucas luis manuel maria
    marie mark mary matthew michael miguel mohammed monika nicolas olivia pablo patricia paul peter
    petra philippe pierre richard robert sabine sara sarah sophie stefan susan thomas wei william
"""
FAMILY_NAMES = """
    anderson becker bernard brown chen davis doe dubois durand fernandez fischer garcia gonzalez
    hernandez hoffmann jackson johnson jones khan kim kumar lee leroy lopez martin martinez meyer
    miller moore moreau müller nguyen patel perez rodriguez sanchez schmidt schneider singh smith
    taylor wagner wang weber williams wilson zhang
"""
STREET_WORDS = (
    "avenue ave boulevard blvd court drive lane place road rd square street st way"
)
ORGANISATION_WORDS = """
    airport bank city college commons company corporation foundation hospital hotel inc institute
    license ltd museum park public republic reserved river school software states university
"""
# Words that precede a name but are not part of it.
NAME_CUES = """
    called contact dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed
"""
REFERENCE_CUES = "invoice isbn order part ref serial sku ticket tracking"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one PII kind. Word lists are whitespace-separated and case-insensitive.

    Attributes:
        pattern: Regex that extracts non-overlapping candidates, left to right.
        trigger: Cheap prefilter regex. A text that does not match it cannot contain a candidate.
        is_base: If true, candidates are reported if and only if they pass validation.
        check: Validator used as the checksum labeler, which votes positive or negative.
        shape: The regex labeler votes positive for candidates that match this pattern.
        known, impersonal: The gazetteer labeler votes positive or negative, respectively, if the
            candidate contains one of these words.
        cues, counter_cues: The context labeler votes positive or negative, respectively, if one of
            these words appears shortly before the candidate.
    """

    kind: str
    pattern: str
    trigger: str = "[0-9]"
    is_base: bool = False
    check: Callable[[Column], Column] | None = None
    shape: str = ""
    known: str = ""
    impersonal: str = ""
    cues: str = ""
    counter_cues: str = ""


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), to_luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_account_number(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end and expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_NAME_CUE_PATTERN = "|".join(cue.title() for cue in NAME_CUES.split())

# Rule order breaks ties between spans with the same start offset.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        is_base=True,
        shape=r"\.[A-Za-z]{2,}+$",
        known="gmail gmx hotmail icloud outlook proton yahoo",
        impersonal="admin info noreply sales support",
        cues="contact email mail write",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_base=True,
        check=lambda value: value.rlike(
            rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"
        ),
        cues="address client host ip server",
        counter_cues="build release section version",
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_base=True,
        check=_is_card_number,
        shape=r"^[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}$",
        cues="amex card credit mastercard visa",
        counter_cues=REFERENCE_CUES,
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_base=True,
        check=lambda value: F.length(_digits(value)).between(9, 15),
        shape=r"^\+[1-9][0-9]{0,2}[ .(-]",
        cues="call fax mobile phone tel",
    ),
    Rule(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}"
        r"(?![ .-]?[0-9])",
        shape=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$",
        cues="call fax mobile phone tel telefon telephone téléphone teléfono",
        counter_cues=REFERENCE_CUES,
    ),
    Rule(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        trigger=r"[\[(][Aa][Tt]",
        shape=r"(?i)[\[(]dot[\])]",
        known="com edu gov net org",
        cues="contact email mail write",
    ),
    Rule(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        shape=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
        cues="security social ssn taxpayer",
        counter_cues=REFERENCE_CUES,
    ),
    Rule(
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        check=_is_account_number,
        cues="account iban konto transfer",
        counter_cues=REFERENCE_CUES,
    ),
    Rule(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        cues="birth birthday born dob geboren nacida nacido naissance",
        counter_cues="due posted published released updated",
    ),
    Rule(
        "street_address",
        rf"(?<![\w.,/-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}",
        known=STREET_WORDS,
        cues="address live lives living resides",
    ),
    Rule(
        "credential",
        r"(?<![\w.@/-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+(?![@/])",
        shape=r"^(?:AKIA[A-Z0-9]{16}$|gh[pousr]_|sk_live_|xox[abp]-)",
        cues="apikey bearer key passwd password pwd secret token",
        counter_cues="checksum commit digest hash",
    ),
    Rule(
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}].)\p{{Ll}}++(?=[ -]\p{{Lu}})(?<!{_NAME_CUE_PATTERN})"
        rf"(?:[ -]{_CAPITALIZED_WORD_PATTERN}){{1,2}}",
        trigger="",
        known=GIVEN_NAMES + FAMILY_NAMES,
        impersonal=ORGANISATION_WORDS + STREET_WORDS,
        cues=NAME_CUES,
    ),
)
