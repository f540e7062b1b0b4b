"""Patterns for candidate PII spans, and the three weak labelers that vote on them.

A vote is 1 for PII, -1 for non-PII and 0 to abstain. The regex labeler checks the span's format, the gazetteer labeler
looks up its parts in reference lists, and the context labeler checks the preceding words.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import regex

LABELERS = ("regex", "gazetteer", "context")

_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 3


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common top-level domains, and file extensions that can be mistaken for them.
TOP_LEVEL_DOMAINS = _word_set(
    "com org net edu gov info io eu uk de fr es it nl ch at be ca us au br mx in jp cn ru"
)
FILE_EXTENSIONS = _word_set("png jpg jpeg gif svg webp js css html pdf txt")

# Non-identifying IP addresses: unspecified, loopback, netmasks and public DNS resolvers.
WELL_KNOWN_IP_PREFIXES = ("0.", "127.", "255.", "1.1.1.1", "8.8.8.8", "8.8.4.4")

# Prefixes of the major card networks, and international calling codes.
CARD_PREFIXES = tuple(
    "22 23 24 25 26 27 34 35 36 37 4 51 52 53 54 55 6011 62 64 65".split()
)
CALLING_CODES = tuple(
    "1 7 20 27 30 31 32 33 34 351 353 39 41 43 44 45 46 47 48 49 52 54 55 57 61 81 82 86 90 91".split()
)

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "NL": 18,
}

# API key and access token prefixes of well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _word_set(
    "james john robert michael william david richard thomas mary patricia jennifer linda elizabeth susan sarah jane "
    "emma alice hans peter klaus stefan anna ursula monika julia jean pierre michel louis marie sophie camille claire "
    "josé juan antonio carlos luis maria maría carmen ana laura"
)
SURNAMES = _word_set(
    "smith johnson williams brown jones miller davis wilson taylor anderson moore doe müller schmidt schneider fischer "
    "weber meyer wagner becker martin bernard dubois dupont durand moreau petit garcia garcía rodríguez gonzález "
    "fernández lópez martínez sánchez pérez"
)
STREET_TYPES = _word_set("street st avenue ave road rd boulevard blvd lane drive court")

# Context words indicating that the following number or code is not PII.
NON_PII_CUES = _word_set(
    "version release build section chapter order invoice isbn serial sku commit checksum sha md5"
)

_LETTERS = regex.compile(r"\p{L}+")
_NOT_DIGITS = regex.compile(r"[^0-9]+")
_LETTER_DIGIT_BOUNDARY = regex.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    ``trigger`` is a prefilter regex: texts that do not match it cannot contain this kind and are skipped.
    ``proof`` is an optional validator: spans that pass it are reported regardless of the labelers' votes.
    """

    name: str
    trigger: str
    pattern: regex.Pattern
    form: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: frozenset[str]
    proof: Callable[[str], bool] | None = None

    def votes(self, text: str, start: int, end: int) -> tuple[int, int, int]:
        preceding_words = _LETTERS.findall(
            text[max(0, start - _CONTEXT_CHARS) : start].lower()
        )[-_CONTEXT_WORDS:]
        context_vote = _vote(
            not self.cues.isdisjoint(preceding_words),
            not NON_PII_CUES.isdisjoint(preceding_words),
        )
        return self.form(text[start:end]), self.gazetteer(text[start:end]), context_vote


def _vote(is_positive: bool, is_negative: bool = True) -> int:
    return 1 if is_positive else -int(is_negative)


def _digits(span: str) -> str:
    return _NOT_DIGITS.sub("", span)


def _domain_vote(span: str) -> int:
    suffix = span.rpartition(".")[2].lower()
    return _vote(suffix in TOP_LEVEL_DOMAINS, suffix in FILE_EXTENSIONS)


def _is_ip_address(span: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in span.split("."))
    )


def _is_card(span: str, shortest: int = 16) -> bool:
    """Check that the span has between ``shortest`` and 19 digits and a valid Luhn checksum."""
    digits = _digits(span)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        shortest <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _card_network_vote(span: str) -> int:
    return _vote(_digits(span).startswith(CARD_PREFIXES))


def _is_phone(span: str) -> bool:
    return 8 <= len(_digits(span)) <= 15


def _is_iban(span: str) -> bool:
    iban = span.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _randomness_vote(span: str) -> int:
    transitions = len(_LETTER_DIGIT_BOUNDARY.findall(span))
    is_uppercase_key = span.isupper() and span.isalnum() and len(span) >= 20
    return _vote(
        is_uppercase_key or (len(span) >= 16 and transitions >= 4), transitions <= 1
    )


def _name_vote(span: str) -> int:
    given_name, surname = span.lower().split(" ")
    return (given_name in GIVEN_NAMES) + (surname in SURNAMES) - 1


_SIXTEEN_DIGITS = "(?:[0-9]{16}|[0-9]{4}(?:[ -][0-9]{4}){3})"
_CARD_CUES = _word_set(
    "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
)
_PHONE_CUES = _word_set(
    "phone tel telephone mobile cell call fax telefon handy téléphone teléfono móvil"
)

# The lookbehinds stop a failed search from restarting at every character of a long run. They do not affect the matches.
KINDS = (
    PiiKind(
        "email",
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda span: _vote(span.rpartition(".")[2].isalpha()),
        _domain_vote,
        _word_set("email mail mailto contact write kontakt courriel correo"),
        proof=lambda span: True,
    ),
    PiiKind(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda span: _vote(_is_ip_address(span)),
        lambda span: -span.startswith(WELL_KNOWN_IP_PREFIXES),
        _word_set("ip address host client login adresse dirección"),
        proof=_is_ip_address,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12}",
        regex.compile(r"[0-9](?:[ -]?[0-9]){12,}+"),
        lambda span: _vote(_is_card(span, shortest=13)),
        _card_network_vote,
        _CARD_CUES,
        proof=_is_card,
    ),
    PiiKind(
        "phone",
        r"\+[0-9]",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda span: _vote(_is_phone(span)),
        lambda span: _vote(span[1:].startswith(CALLING_CODES), span[1] == "0"),
        _PHONE_CUES,
        proof=_is_phone,
    ),
    # Card numbers adjacent to other digits, such as an expiry date, which the "card" pattern would merge into one span.
    PiiKind(
        "card_number",
        r"[0-9](?:[ -]?[0-9]){16}",
        regex.compile(
            rf"(?<=[0-9][ -]){_SIXTEEN_DIGITS}(?![0-9])|(?<![0-9]){_SIXTEEN_DIGITS}(?=[ -][0-9])"
        ),
        lambda span: _vote(_is_card(span)),
        _card_network_vote,
        _CARD_CUES,
    ),
    PiiKind(
        "local_phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        regex.compile(
            r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![.-]?\w)"
        ),
        lambda span: int(
            span.startswith("(") or (len(span) == 12 and span[3] == span[7] != " ")
        ),
        lambda span: 0,
        _PHONE_CUES,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        lambda span: _vote(_is_iban(span)),
        lambda span: _vote(
            IBAN_LENGTHS.get(span[:2]) == len(span.replace(" ", "")),
            span[:2] in IBAN_LENGTHS,
        ),
        _word_set("iban account bank konto compte cuenta"),
    ),
    PiiKind(
        "national_id",
        r"[0-9]-[0-9]{2}-[0-9]{4}",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        lambda span: _vote(_is_social_security_number(span)),
        lambda span: 0,
        _word_set("ssn social security taxpayer"),
    ),
    PiiKind(
        "secret",
        rf"[A-Za-z][0-9]|[0-9][A-Za-z]|{'|'.join(KEY_PREFIXES)}",
        regex.compile(
            rf"(?<![\w-])(?=[A-Za-z0-9_-]{{8}})(?=[\w-]*?(?:[A-Za-z][0-9]|[0-9][A-Za-z])|{'|'.join(KEY_PREFIXES)})"
            r"[A-Za-z0-9_-]++(?!\w)"
        ),
        _randomness_vote,
        lambda span: int(span.startswith(KEY_PREFIXES) and len(span) >= 20),
        _word_set(
            "password passwd pwd token secret key apikey bearer passwort passe contraseña clave"
        ),
    ),
    PiiKind(
        "address",
        r"[0-9] [A-Z][a-z]+ [A-Z]",
        regex.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]++){2,3}\b"),
        lambda span: 0,
        lambda span: _vote(span.rpartition(" ")[2].lower() in STREET_TYPES),
        _word_set("address lives living resides ship deliver"),
    ),
    PiiKind(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        regex.compile(r"\b\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++\b(?! \p{Lu}\p{Ll})"),
        lambda span: 0,
        _name_vote,
        _word_set(
            "mr mrs ms dr prof name named signed sincerely herr frau madame monsieur señor señora"
        ),
    ),
)
