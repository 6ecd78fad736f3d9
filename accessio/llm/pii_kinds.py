"""PII type definitions: the patterns that find candidate spans and the signals that classify them.

All patterns use Java regex syntax. Those that scan whole texts run in linear time without recursion,
so that long runs of digits or letters cannot stall a task or overflow its stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    split,
    when,
)


@dataclass(frozen=True)
class PiiKind:
    """A PII type. ``finder`` matches candidates; each other pattern feeds a labeling function."""

    name: str
    finder: str
    # Context words that indicate this type when they precede a span.
    cues: str
    # Validator for a match. A non-null result overrides the labeling functions.
    proof: Callable[[Column], Column] | None = None
    # High-precision pattern with few false positives.
    strict: str | None = None
    # Patterns for values or substrings that are known to be PII or known to be harmless.
    listed: str | None = None
    harmless: str | None = None
    # Whether this type can occur in a text that does not match ``PREFILTER_PATTERN``.
    is_plain_words: bool = False


PREFILTER_PATTERN = "[0-9:=@]"


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_address(span: Column) -> Column:
    has_valid_octets = forall(
        split(span, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return coalesce(has_valid_octets, lit(False))


def _is_card(span: Column) -> Column:
    return length(_extract_digits(span)).between(13, 19) & call_function(
        "luhn_check", _extract_digits(span)
    )


def _is_phone(span: Column) -> Column:
    """Check for 9 to 15 digits. Return null for more, as the match may include an adjacent number."""
    digit_count = length(_extract_digits(span))
    return when(digit_count <= 15, digit_count >= 9)


# Common given names and family names in English, French, German and Spanish.
GIVEN_NAMES = regex_alternation(
    "Alejandro Alice Andrea Andreas Barbara Camille Carlos Carmen Charles Claire Daniel David "
    "Elizabeth Emily Emma François Hans Isabel Jacques James Jane Javier Jean Jennifer John José "
    "Juan Julia Jürgen Klaus Laura Linda Lucía Luis Maria María Marie Mary Michael Miguel Monika "
    "Nicolas Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas "
    "Ursula William Wolfgang"
)
FAMILY_NAMES = regex_alternation(
    "Becker Bernard Brown Davis Dubois Durand Fernández Fischer García González Hernández Johnson "
    "Jones Lefebvre López Martin Martínez Meyer Miller Moreau Müller Pérez Petit Rodríguez Sánchez "
    "Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson"
)
# Capitalized words that typically appear in non-person names or start sentences.
COMMON_WORDS = regex_alternation(
    "And Avenue Bank City Commons Company County Das Der Die For Foundation General Institute Las "
    "Les License Los Museum New Of Public River Road Street That The This Und University With"
)
TITLES = "dear dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
MAIL_PROVIDERS = regex_alternation(
    "aol gmail gmx hotmail icloud orange outlook proton web yahoo"
)
# API key prefixes of well-known services.
KEY_PREFIXES = regex_alternation(
    "AKIA ASIA AIza gh[opsu]_ glpat- sk- sk_live_ xox[abp]-"
)
STREET_WORDS = regex_alternation(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
)
# Context words that mark the following span as a non-personal identifier.
NON_PII_CUES = (
    "build checksum commit doi hash invoice isbn md5 model order serial sha version"
)

RULE_BASED_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel email from mail mailto write",
        proof=lambda span: lit(True),
        listed=rf"@{MAIL_PROVIDERS}\.",
        harmless="^(?:admin|info|no-?reply|support|webmaster)@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip login",
        proof=_is_address,
        harmless=r"^(?:0|127|255)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        cues="amex card carte credit karte mastercard tarjeta visa",
        proof=_is_card,
        listed=r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[ -]?[0-9]){13,14}$",
        harmless="^.{0,12}$",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues="call fax mobile phone tel telefon telephone teléfono téléphone",
        proof=_is_phone,
        listed=r"^\+(?:1|3[349]|4[149]|5[2457]|61|8[16]|91)[ (.-]",
        harmless="^.{0,8}$",
    ),
)

LEARNED_KINDS = (
    PiiKind(
        "local_phone",
        r"(?<![0-9+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        cues=RULE_BASED_KINDS[-1].cues,
        strict=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-",
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="security social ssn taxpayer",
        strict="^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    PiiKind(
        "street_address",
        r"(?<![\p{L}0-9.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,3}+",
        cues="address at deliver lives residence ship",
        strict=rf"^[1-9][0-9]* \S+ {STREET_WORDS}$",
        listed=rf" {STREET_WORDS}$",
    ),
    PiiKind(
        "secret",
        r"""(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+|(?<=[=:] ?["']|=)[^\s"']{6,}+""",
        cues="apikey bearer contraseña key passwd password passwort pwd secret token",
        # Plain hex strings are usually digests, so they are classified by context instead.
        strict=r"^(?![0-9A-Fa-f]+$)(?=.*[0-9])(?=.*[A-Z])[A-Za-z0-9+/=]{16,}$",
        listed=f"^{KEY_PREFIXES}",
        harmless=r"(?i)^(?:changeme|example|https?:|placeholder|your[_-]|[$<{])",
    ),
    PiiKind(
        "name",
        # Match two capitalized words, unless the first is a title or merely precedes a given name.
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?iu:{regex_alternation(TITLES)}))"
        rf"(?:(?<=\b{GIVEN_NAMES})|(?! {GIVEN_NAMES} \p{{Lu}}))"
        rf" \p{{Lu}}\p{{Ll}}++(?: {FAMILY_NAMES}\b)?",
        cues=f"{TITLES} name named patient regards signed sincerely",
        strict=f"^{GIVEN_NAMES} {FAMILY_NAMES}$",
        listed=f"^{GIVEN_NAMES} | {FAMILY_NAMES}$",
        harmless=rf"^{COMMON_WORDS} | {COMMON_WORDS}$",
        is_plain_words=True,
    ),
)

PII_KINDS = RULE_BASED_KINDS + LEARNED_KINDS
