"""Candidate spans of personal data, and the labelers that vote on them.

A vote is 1 (personal), -1 (not) or 0 (no opinion). No labeler needs to be reliable by itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

LABELERS = ("regex", "gazetteer", "context")

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = frozenset(
    """alice ana andrea andreas anna anne antonio barbara bob carlos carmen charles christian christopher claire
    daniel david elena elizabeth emily emma francisco george hans isabel jacques james jane javier jean jennifer
    jessica john jose joseph juan julia karen klaus laura linda lisa lucia luis manuel maria marie mark martin mary
    matthew michael michel miguel monika nancy nathalie nicolas olivia patricia paul pedro peter petra philippe
    pierre richard robert sabine sandra sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
# Substrings of email provider domains, and role-based mailboxes that do not identify a person.
_MAIL_SERVICES = ("mail", "aol", "gmx", "icloud", "outlook", "proton", "yahoo")
_ROLE_MAILBOXES = frozenset(
    "admin contact help info no-reply noreply postmaster sales support webmaster".split()
)
# Prefixes of the major card networks, and of private or reserved IP ranges.
_CARD_ISSUERS = (
    "22",
    "23",
    "24",
    "25",
    "26",
    "27",
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6",
)
_LOCAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
# IBAN country codes, and well-known API key prefixes.
_IBAN_COUNTRIES = frozenset(
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE".split()
)
_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "gho_",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Context words indicating that the following number or code is not PII.
_NON_PERSONAL_CUES = frozenset(
    "build checksum commit digest doi hash isbn order release serial sha sku version".split()
)

_CONTEXT_CHARS = 32
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile("[0-9]")


class SpanKind(NamedTuple):
    """Detection and validation rules for one kind of PII span.

    ``pattern`` only runs on texts that contain a substring from ``needs``. If it has a capture group,
    that group is the span. For a base kind, any span that passes ``is_valid`` is treated as PII
    regardless of the classifier's prediction.
    """

    name: str
    pattern: re.Pattern
    needs: tuple[str, ...]
    is_valid: Callable[[str], bool | None]
    gazetteer: Callable[[str], int]
    cues: frozenset[str]
    is_base: bool = False


class Candidate(NamedTuple):
    kind: int
    start: int
    stop: int
    is_base: bool
    votes: tuple[int, int, int]
    shape: tuple[int, int, int]


def _extract_digits(span: str) -> str:
    return "".join(_DIGIT.findall(span))


def _is_ip(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ssn(span: str) -> bool:
    area, group, serial = span.split("-")
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


def _looks_random(span: str) -> bool | None:
    """Check whether a span looks like a random secret. Abstain on hex, which could equally be a checksum or id."""
    if len(set(span)) < 8 or len(_extract_digits(span)) == len(span):
        return False
    return None if set(span.lower()) <= set("0123456789abcdef-") else True


def _vote_on_mailbox(span: str) -> int:
    mailbox, _, domain = span.lower().partition("@")
    return (
        -1
        if mailbox in _ROLE_MAILBOXES
        else int(any(name in (domain or mailbox) for name in _MAIL_SERVICES))
    )


def _vote_on_name(span: str) -> int:
    return 1 if span.partition(" ")[0].lower() in _GIVEN_NAMES else -1


def _could_be_name(span: str) -> bool | None:
    """Reject identical first and last names. Otherwise abstain, since capitalization alone is inconclusive."""
    return None if len(set(span.split())) > 1 else False


def _abstain(_: str) -> int:
    return 0


_DIGITS = tuple("0123456789")
_MAIL_CUES = frozenset("contact correo courriel email mail mailto reach write".split())
_PHONE_CUES = frozenset(
    "call cell fax mobile phone tel telefon teléfono téléphone".split()
)

# The first four are the base kinds. Their patterns match the same spans as the naive regexes, but are
# written to scan a long run of letters or digits once, avoiding quadratic rescanning.
KINDS = (
    SpanKind(
        "email",
        re.compile(
            r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        ("@",),
        bool,
        _vote_on_mailbox,
        _MAIL_CUES,
        is_base=True,
    ),
    SpanKind(
        "ip",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        _DIGITS,
        _is_ip,
        lambda span: -span.startswith(_LOCAL_NETWORKS),
        frozenset("addr address client from host ip login".split()),
        is_base=True,
    ),
    SpanKind(
        "card",
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        _DIGITS,
        _is_card,
        lambda span: 1 if len(span) >= 13 and span.startswith(_CARD_ISSUERS) else -1,
        frozenset("amex card carte credit debit karte mastercard tarjeta visa".split()),
        is_base=True,
    ),
    SpanKind(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        ("+",),
        lambda span: 10 <= len(_extract_digits(span)) <= 15,
        _abstain,
        _PHONE_CUES,
        is_base=True,
    ),
    SpanKind(
        "phone",
        re.compile(r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"),
        _DIGITS,
        lambda span: span.lstrip("(")[0] > "1",
        _abstain,
        _PHONE_CUES,
    ),
    SpanKind(
        "email",
        re.compile(
            r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+"
        ),
        ("[at]", "(at)"),
        bool,
        _vote_on_mailbox,
        _MAIL_CUES,
    ),
    SpanKind(
        "ssn",
        re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        _DIGITS,
        _is_ssn,
        _abstain,
        frozenset("security social ssn taxpayer".split()),
    ),
    SpanKind(
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        _DIGITS,
        _is_iban,
        lambda span: 1 if span[:2] in _IBAN_COUNTRIES else -1,
        frozenset("account bank compte cuenta iban konto".split()),
    ),
    SpanKind(
        "secret",
        re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}"),
        _DIGITS,
        _looks_random,
        lambda span: int(span.startswith(_KEY_PREFIXES)),
        frozenset("apikey auth bearer key passwd password secret token".split()),
    ),
    SpanKind(
        "name",
        re.compile(r"[A-Z](?<!\w\w)[a-z]{1,20} [A-Z][a-z]{1,20}\b"),
        (" ",),
        _could_be_name,
        _vote_on_name,
        frozenset(
            "dear dr frau herr madame monsieur mr mrs ms name señor señora signed".split()
        ),
    ),
)

# Cardinality of each shape feature: length bucket, left boundary and right boundary.
SHAPE_SIZES = (6, 3, 3)


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each span kind, with their votes."""
    passes_prefilter = {
        needs: any(substring in text for substring in needs)
        for needs in {kind.needs for kind in KINDS}
    }
    for kind_index, kind in enumerate(KINDS):
        for match in (
            kind.pattern.finditer(text) if passes_prefilter[kind.needs] else ()
        ):
            if span := match.group(kind.pattern.groups):
                start, stop = match.span(kind.pattern.groups)
                valid = kind.is_valid(span)
                votes = (
                    {True: 1, False: -1, None: 0}[valid],
                    kind.gazetteer(span),
                    _vote_on_context(kind, text, start),
                )
                length_bucket = min(len(span).bit_length(), SHAPE_SIZES[0]) - 1
                shape = (
                    length_bucket,
                    _classify_boundary(text[start - 1 : start]),
                    _classify_boundary(text[stop : stop + 1]),
                )
                yield Candidate(
                    kind_index, start, stop, kind.is_base and valid, votes, shape
                )


def _vote_on_context(kind: SpanKind, text: str, start: int) -> int:
    """Vote using the nearest cue word in the context before the span, or abstain if there is none."""
    for word in reversed(
        _CONTEXT_WORD.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())
    ):
        if word in kind.cues:
            return 1
        if word in _NON_PERSONAL_CUES:
            return -1
    return 0


def _classify_boundary(char: str) -> int:
    """Classify the character next to a span as whitespace or absent (0), punctuation (1), or alphanumeric (2)."""
    return 2 if char.isalnum() else int(bool(char.strip()))
