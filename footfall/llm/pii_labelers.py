"""Candidate PII span patterns and the weak-supervision labelers that vote on each span.

Everything here is a SQL expression. A labeler receives a candidate ``c`` with its ``value`` and the
text ``before`` and ``after`` it, and votes 1 for PII, -1 for not PII, or 0 to abstain.
Patterns are possessive and start only where a match can, so they run in linear time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

KINDS = ("email", "ip", "card", "phone", "ssn", "secret", "name", "address")

# Regex labelers check a span's format, gazetteers look up its parts, and the rest check its context.
REGEX_LABELERS = ("rule", "format", "placeholder")
GAZETTEER_LABELERS = ("known_start", "known_end")
CONTEXT_LABELERS = ("cue", "counter_cue", "unit")
LABELERS = REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS

# Gazetteers: common given names and family names in English, Spanish, German and French, street
# types, top-level domains, and access key prefixes of widely used services.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma Hans James Jane Javier Jean Jennifer Jessica John Jorge Joseph José Juan Julia Karen
    Klaus Laura Linda Louis Lucía Luis Maria Marie María Mary Michael Miguel Monika Nicolas Patricia
    Paul Pedro Peter Pierre Richard Robert Rosa Sabine Sarah Sophie Stefan Susan Thomas William
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Clark Davis Dubois Dupont Durand Fernández Fischer Flores García
    González Harris Hernández Hoffmann Jackson Johnson Jones Laurent Lefebvre Leroy Lewis López
    Martin Martínez Meyer Miller Moore Moreau Müller Pérez Ramírez Rodríguez Schmidt Schneider
    Schulz Smith Sánchez Taylor Thompson Torres Wagner Walker Weber Williams Wilson
""".split()
STREET_KINDS = "Ave Avenue Blvd Boulevard Drive Lane Rd Road Street".split()
DOMAIN_ENDINGS = "com de edu es fr gov io net org pe uk".split()
KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ sk_live_ xoxb- xoxp-".split()


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _matches_regex(pattern: str, field_name: str = "value") -> str:
    return f"c.{field_name} RLIKE r'{pattern}'"


def _vote(yes: str = "false", no: str = "false") -> str:
    return f"CASE WHEN {yes} THEN 1 WHEN {no} THEN -1 ELSE 0 END"


def _preceded_by(keywords: str) -> str:
    """Build a predicate for a keyword preceding the span, with at most two short words between."""
    return _matches_regex(
        rf"(?iU)(?<!\p{{L}})(?:{keywords})(?:\W+\w{{1,6}}){{0,2}}\W*$", "before"
    )


_DIGITS = "regexp_replace(c.value, '[^0-9]', '')"
_LUHN_TERMS = (
    f"transform(split(reverse({_DIGITS}), ''), (digit, place) ->"
    " int(if(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))))"
)
_PASSES_LUHN = f"aggregate({_LUHN_TERMS}, 0, (total, term) -> total + term) % 10 = 0"

_GENERAL_VOTES = {
    "placeholder": _vote(
        no=_matches_regex(r"(?iU)(\w)\1{5}|^(\w++) \2$|changeme|placeholder|your_")
    ),
    "counter_cue": _vote(
        no=_preceded_by("build|invoice|isbn|order|part|serial|sku|version")
    ),
    "unit": _vote(
        no=_matches_regex(
            r"^ ?(?:%|(?:km|kg|ms|USD|EUR|Inc|Ltd|GmbH|University)\b)", "after"
        )
    ),
}
_EMAIL_VOTES = {
    "known_end": _vote(_matches_regex(rf"(?i)\b{_any_of(DOMAIN_ENDINGS)}$")),
    "cue": _vote(_preceded_by("e?-?mail|contact|write|correo|courriel|kontakt")),
}
_PHONE_CUE = _vote(
    _preceded_by("call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone")
)
_SECRET_NAMES = "password|passwd|pwd|secret|token|key"
_RANDOM_STRING_VOTE = _vote(
    _matches_regex(r"^(?=.*[0-9])(?=.*[A-Za-z]).{12}"), _matches_regex(r"^[^0-9]*+$")
)


@dataclass(frozen=True)
class CandidateFinder:
    """A pattern whose leftmost non-overlapping matches are candidates of one ``kind``.

    A ``rule`` overrides the votes: matches that pass it are always PII, and the rest are dropped.
    ``hint`` is a cheap prefilter that must hold for every text containing a match.
    """

    kind: str
    pattern: str
    hint: str
    votes: Mapping[str, str] = field(default_factory=dict)
    rule: str | None = None

    def ballot(self) -> str:
        """Return a SQL array expression with one vote per labeler."""
        votes = {"rule": "1" if self.rule else "0", **_GENERAL_VOTES, **self.votes}
        return f"array({', '.join(votes.get(labeler, '0') for labeler in LABELERS)})"


CANDIDATE_FINDERS = (
    CandidateFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(body, '@')",
        {"format": _vote(_matches_regex(r"^\w.*\.[A-Za-z]{2,}+$")), **_EMAIL_VOTES},
        rule="true",
    ),
    CandidateFinder(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "has_digit",
        {
            "format": _vote(_matches_regex(r"^[1-9]\d{0,2}(?:\.\d{1,3}){3}$")),
            "known_start": _vote(no=_matches_regex(r"^(?:0|127|255)\.")),
            "cue": _vote(_preceded_by("ip|address|client|host|server")),
        },
        rule="forall(split(c.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    CandidateFinder(
        "card",
        r"[0-9](?:[ -]?+[0-9]){13,}+",
        "has_digit",
        {
            "format": _vote(_matches_regex(r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{3,4}$")),
            "known_start": _vote(_matches_regex("^(?:4|5[1-5]|3[47]|6011)")),
            "cue": _vote(_preceded_by("card|visa|mastercard|amex|tarjeta|karte|carte")),
        },
        rule=f"CASE WHEN length({_DIGITS}) <= 19 THEN {_PASSES_LUHN} ELSE false END",
    ),
    CandidateFinder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "has_digit AND contains(body, '+')",
        {
            "format": _vote(
                _matches_regex(r"^\+\d{1,3}(?:[ .-]?\(?\d{1,4}+\)?){2,5}$")
            ),
            "known_start": _vote(_matches_regex(r"^\+(?:1|33|34|44|49|51|52)")),
            "cue": _PHONE_CUE,
        },
        rule=f"length({_DIGITS}) BETWEEN 10 AND 15",
    ),
    CandidateFinder(
        "email",
        r"(?<![\w.])[\w.]++(?: ?[(\[]at[)\]] ?| at )[\w-]++(?:(?: ?[(\[]dot[)\]] ?| dot )\w++)++",
        "contains(body, 'dot')",
        {"format": _vote(_matches_regex(r"[(\[]at[)\]]")), **_EMAIL_VOTES},
    ),
    CandidateFinder(
        "phone",
        r"(?=[(0-9])(?<![\w+.-])(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![ .-]?\d|\w)",
        "has_digit",
        {
            "format": _vote(_matches_regex(r"^(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}$")),
            "cue": _PHONE_CUE,
        },
    ),
    CandidateFinder(
        "ssn",
        r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?![\w-])",
        "has_digit",
        {
            "format": _vote(
                _matches_regex(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"), "true"
            ),
            "cue": _vote(_preceded_by("ssn|social security|taxpayer")),
        },
    ),
    CandidateFinder(
        "secret",
        rf'(?<=[=: "])(?=[\w+/-]{{8}})(?<=(?i:{_SECRET_NAMES}) ?[=:] ?"?)[\w+/!@#%-]++',
        "contains(body, '=') OR contains(body, ':')",
        {"format": _RANDOM_STRING_VOTE, "cue": _vote(_preceded_by(_SECRET_NAMES))},
    ),
    CandidateFinder(
        "secret",
        rf"(?<!\w){_any_of(KEY_PREFIXES)}[\w-]{{16,}}+",
        " OR ".join(f"contains(body, '{prefix}')" for prefix in KEY_PREFIXES),
        {
            "format": _vote(_matches_regex(r"^[A-Z0-9]{20}$|[0-9]")),
            "known_start": "1",
            "cue": _vote(_preceded_by(_SECRET_NAMES)),
        },
    ),
    CandidateFinder(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}{2,}+ \p{Lu}\p{Ll}{2,}+(?!\p{L}| \p{Lu}\p{Ll})",
        "true",
        {
            "known_start": _vote(_matches_regex(f"^{_any_of(GIVEN_NAMES)} ")),
            "known_end": _vote(_matches_regex(f" {_any_of(FAMILY_NAMES)}$")),
            "cue": _vote(
                _matches_regex(
                    r"\b(?:Dear|Dr|Frau|Herr|Mme|Mrs?|Ms|Sra?|[Nn]ame(?: is)?)\W+$",
                    "before",
                )
            ),
        },
    ),
    CandidateFinder(
        "address",
        rf"\d(?<!\w\d)\d{{0,4}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_any_of(STREET_KINDS)}\b",
        "has_digit",
        {
            "format": _vote(_matches_regex(r"^[1-9]\d* \S+ \S+$")),
            "known_end": "1",
            "cue": _vote(_preceded_by("address|lives?|resides?|ship|deliver")),
        },
    ),
)
