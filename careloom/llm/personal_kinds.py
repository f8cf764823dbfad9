"""Personal data (PII) kinds, with their candidate patterns and labelling rules.

All patterns run in linear time and constant stack depth on any input. Character runs use possessive
quantifiers, and a match can only begin at the start of a run or the end of the previous match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.functions.numbers import array_total


@dataclass(frozen=True)
class PersonalDataKind:
    """Detection rules for one kind of personal data.

    ``shape`` and ``gazetteer`` are (positive, negative) pattern pairs; either pattern may be None.
    A match of a ``base`` kind is accepted if it passes ``check`` and dropped otherwise. For other
    kinds, the check only contributes a vote.
    """

    name: str
    pattern: str
    base: bool = False
    check: Callable[[Column], Column] | None = None
    shape: tuple[str | None, str | None] = (None, None)
    gazetteer: tuple[str | None, str | None] = (None, None)
    # Context keywords that indicate this kind when they appear shortly before a match.
    cues: str = ""
    # Cheap prefilter regex that matches every text containing a candidate.
    clue: str = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (1 + index % 2)
        return F.when(term > 9, term - 9).otherwise(term)

    checksum = array_total(F.transform(F.reverse(_extract_digits(value)), luhn_term))
    return F.size(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_mod97
        )
        == 1
    )


def _keyword_pattern(keywords: str) -> str:
    return rf"(?iU)\b(?:{'|'.join(keywords.split())})\b"


# Common given names and surnames in English, French, German and Spanish.
_PERSON_NAMES = """
    alice andrew anna barbara carlos carmen charles claire daniel david elena elizabeth emily emma
    françois hans isabel james jane javier jean jennifer jessica john josé joseph juan julia jürgen
    karen klaus laura linda lucía luis maria maría marie mary michael miguel olivia patricia paul
    peter pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    becker davis dubois dupont fernández fischer garcia garcía gonzález johnson jones lópez martin
    martínez meyer miller moreau müller rodríguez sánchez schmidt schneider smith taylor wagner
    weber williams wilson
"""
# Capitalised words that indicate institutions, places and titles of works.
_NON_PERSON_WORDS = """
    airport association avenue bank center centre church city clinic college commons company
    corporation county department foundation general hospital hotel institute licence license museum
    national public river road saint school software states street the united university version
"""
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo"
_ROLE_ACCOUNTS = "admin contact help info no-?reply postmaster sales support webmaster"
_EMAIL_GAZETTEER = (
    _keyword_pattern(_MAIL_PROVIDERS),
    "^" + _keyword_pattern(_ROLE_ACCOUNTS),
)
_MAIL_CUES = "e-?mail mail contact write reach courriel correo"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone telephone"
_NAME_CUES = (
    "dear dr frau herr madame monsieur mr mrs ms name named patient prof señor señora"
)
_STREET_SUFFIXES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Street|St|Way"
)

# Context keywords indicating that the following number or name is not personal data.
IMPERSONAL_CUES = _keyword_pattern(
    "build doi invoice isbn model order release serial sku version"
)

KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
        shape=(r"\.[A-Za-z]{2,}$", r"\.(?:[0-9]+|png|jpg|gif)$"),
        gazetteer=_EMAIL_GAZETTEER,
        cues=_keyword_pattern(_MAIL_CUES),
        clue="@",
    ),
    PersonalDataKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        base=True,
        check=_is_ip,
        gazetteer=(None, r"^(?:0|10|127|169\.254|192\.168|255)\."),
        cues=_keyword_pattern("ip address client host login"),
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        base=True,
        check=_is_card,
        shape=(r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$", None),
        gazetteer=(
            r"^(?:4|5[1-5]|3[47]|6011)",
            r"^(?:4111[ -]?1111|4242[ -]?4242|0000)",
        ),
        cues=_keyword_pattern(
            "amex card carte credit debit karte mastercard tarjeta visa"
        ),
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        base=True,
        check=_is_phone,
        shape=(r"^\+\d{1,3}[ .-]", None),
        cues=_keyword_pattern(_PHONE_CUES),
    ),
    PersonalDataKind(
        "mailbox",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        shape=(r"\W[a-z]{2,4}$", None),
        gazetteer=_EMAIL_GAZETTEER,
        cues=_keyword_pattern(_MAIL_CUES),
        clue=r"[\[(]at[\])]",
    ),
    PersonalDataKind(
        "telephone",
        r"[(0-9](?<![\w(+.-].)(?:\d{3}\) ?|\d{2,4}[ ./-])\d{3,4}[ .-]?\d{4}(?![\w-]|[ .]\d)",
        shape=(
            r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}$",
            r"^(\d)(?:\1|\D)*$",
        ),
        gazetteer=(None, r"^\(?8(?:00|33|44|55|66|77|88)\D"),
        cues=_keyword_pattern(_PHONE_CUES),
    ),
    PersonalDataKind(
        "ssn",
        r"\d(?<![\w-].)\d\d([ -])\d\d\1\d{4}(?![\w-])",
        shape=("-", r"^(?:000|666|9)|\D00\D|0000$"),
        cues=_keyword_pattern("ssn security taxpayer"),
    ),
    PersonalDataKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
        check=_is_iban,
        gazetteer=("^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)", None),
        cues=_keyword_pattern("account compte cuenta iban konto"),
    ),
    PersonalDataKind(
        "birthdate",
        r"\d(?<![\w./-].)(?:\d{3}-\d\d-\d\d|\d?([./])\d\d?\1\d{4})(?!\w)",
        shape=(None, r"^(?!.*(?:19|20)\d\d)"),
        cues=_keyword_pattern(
            "birth birthday born dob geboren nacid[oa] nacimiento naissance née?"
        ),
    ),
    PersonalDataKind(
        "address",
        rf"\d(?<![\w.-].)\d{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{_STREET_SUFFIXES})\b",
        gazetteer=(_keyword_pattern("avenue boulevard lane road street") + "$", None),
        cues=_keyword_pattern("address home lived lives resides ship"),
    ),
    PersonalDataKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?= \p{Lu})"
        rf"(?<!(?iu:(?<!\p{{L}})(?:{'|'.join(_NAME_CUES.split())})))"
        r"(?: \p{Lu}\p{Ll}++){1,2}",
        shape=(None, r"^(\S+) \1(?: |$)"),
        gazetteer=(
            _keyword_pattern(_PERSON_NAMES),
            _keyword_pattern(_NON_PERSON_WORDS),
        ),
        cues=_keyword_pattern(_NAME_CUES) + r"(?: is|[.:,])? $",
        clue=" ",
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
