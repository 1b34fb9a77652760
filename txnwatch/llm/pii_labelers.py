"""PII candidate extraction and weak supervision labeling functions.

A labeler returns 1 for PII, -1 for non-PII and 0 to abstain. Labelers may be noisy:
the `pii` module estimates the reliability of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import regex

_CONTEXT_CHARS = 60
_CONTEXT_WORDS = 4

_compile_cached = cache(regex.compile)


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common given names, mail providers, street types, and words indicating that a span
# refers to an organisation, a role or a placeholder.
_GIVEN_NAMES = _word_set(
    "ahmed alice ana andrea andrew anna anne antonio barbara carlos carmen charles chen daniel "
    "david elena elizabeth emily emma fatima francisco george hans ivan james jane jean jennifer "
    "jessica john jose josé joseph juan julia karen klaus laura linda luis maria maría marie "
    "mary michael mohammed nathalie olga patricia paul peter pierre priya richard robert sarah "
    "sophie susan thomas ursula wei william wolfgang yuki"
)
_MAIL_PROVIDERS = _word_set(
    "aol gmail gmx hotmail icloud mail outlook proton yahoo yandex"
)
_STREET_TYPES = _word_set("ave avenue blvd boulevard lane rd road st street")
_NON_PII_WORDS = _word_set(
    "admin airport association bank changeme city college commons company corporation council "
    "department dummy foundation general hospital inc info institute licence license ltd museum "
    "national noreply placeholder public redacted republic school states support university your"
)
# Words before a span that suggest a technical or commercial identifier.
_NEGATIVE_CUES = _word_set(
    "build chapter invoice isbn order release section serial sku version"
)


def _extract_digits(value: str) -> str:
    return "".join(character for character in value if "0" <= character <= "9")


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    def passes_luhn(value: str) -> bool:
        digits = [int(digit) for digit in reversed(_extract_digits(value))]
        checksum = sum(digits[0::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return min_digits <= len(digits) <= max_digits and checksum % 10 == 0

    return passes_luhn


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


@dataclass(frozen=True)
class PiiType:
    """Detection rules for a PII type. Valid matches of a `base` type are always reported."""

    name: str
    # A permissive candidate regex, and a cheap prefilter that matches every text with a candidate.
    pattern: str
    hint: str
    # Labeler inputs: the standard format, a validator, gazetteer entries and context cues.
    usual_form: str = "(?!)"
    check: Callable[[str], bool] | None = None
    known_words: frozenset[str] = frozenset()
    known_starts: tuple[str, ...] = ()
    cues: frozenset[str] = frozenset()
    base: bool = False


_DIGIT = "[0-9]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_CARD_CUES = _word_set("amex card carte credit debit karte mastercard tarjeta visa")
_NAME_CUES = _word_set(
    "contact dear dr frau herr madame monsieur mr mrs ms name patient señor señora"
)
_PHONE_CUES = _word_set(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
# Access key prefixes of widely used services.
_API_KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "ghp_", "sk_live_", "xoxb-", "xoxp-")

PII_TYPES = (
    PiiType(
        "email",
        # Anchor to a run boundary or the end of the previous match to keep the search linear.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        usual_form=r"\w[^@]{0,63}@.+\.[A-Za-z]{2,}",
        known_words=_MAIL_PROVIDERS | _GIVEN_NAMES,
        cues=_word_set("contact correo courriel email mail write"),
        base=True,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=_DIGIT,
        usual_form=r"[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}",
        check=_is_ip,
        cues=_word_set("address client host ip login server"),
        base=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        hint=_DIGIT,
        usual_form=r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        check=_make_card_validator(16, 19),
        known_starts=("35", "4", "51", "52", "53", "54", "55", "6011", "62", "65"),
        cues=_CARD_CUES,
        base=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=_DIGIT,
        usual_form=r"\+[1-9][0-9]{0,2} ?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}",
        check=lambda value: 8 <= len(_extract_digits(value)) <= 15,
        known_starts=(
            "+1",
            "+33",
            "+34",
            "+39",
            "+44",
            "+49",
            "+55",
            "+81",
            "+86",
            "+91",
        ),
        cues=_PHONE_CUES,
        base=True,
    ),
    PiiType(
        "shortcard",
        r"(?<![\w+]|[0-9][ -])[0-9](?:[ -]?[0-9]){12,14}+(?!\w|[ -][0-9])",
        hint=_DIGIT,
        usual_form=r"[0-9]{4}([ -])[0-9]{6}\1[0-9]{4,5}",
        check=_make_card_validator(13, 15),
        known_starts=("30", "34", "36", "37", "38"),
        cues=_CARD_CUES,
    ),
    PiiType(
        "localphone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
        hint=_DIGIT,
        usual_form=r"(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}-)[0-9]{3}-[0-9]{4}",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "ssn",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        hint=_DIGIT,
        usual_form=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        cues=_word_set("security social ssn taxpayer"),
    ),
    PiiType(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=_DIGIT,
        usual_form=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z]{4})?[0-9 ]{10,}",
        check=_is_iban,
        known_starts=(
            "AT",
            "BE",
            "CH",
            "DE",
            "ES",
            "FR",
            "GB",
            "IE",
            "IT",
            "NL",
            "PL",
            "PT",
        ),
        cues=_word_set("account compte cuenta iban konto transfer"),
    ),
    PiiType(
        "birthdate",
        r"\b(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9]([./])[0-3]?[0-9]\1(?:19|20)[0-9]{2})\b",
        hint=_DIGIT,
        cues=_word_set("birth birthday born dob geboren nacimiento naissance"),
    ),
    PiiType(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b",
        hint=_DIGIT,
        known_words=_STREET_TYPES,
        cues=_word_set("address deliver lives living resides ship"),
    ),
    PiiType(
        "name",
        rf"{_CAPITALISED}(?<!\b(?:Contact|Dear|Dr|Mr|Mrs|Ms))(?: {_CAPITALISED}){{1,2}}\b",
        hint="",
        known_words=_GIVEN_NAMES,
        cues=_NAME_CUES,
    ),
    PiiType(
        "password",
        r"""[:=] ?["']?\K(?!(.)\1{7})[^\s"',;]{8,}+""",
        hint="[:=]",
        usual_form=r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[^/.:]+\.?",
        cues=_word_set("apikey contraseña passwd password passwort pwd secret token"),
    ),
    PiiType(
        "accesskey",
        rf"\b(?:{'|'.join(_API_KEY_PREFIXES)})[A-Za-z0-9_-]{{16,}}+",
        hint="|".join(_API_KEY_PREFIXES),
        usual_form=r"A[KS]IA[A-Z0-9]{16}|AIza.{35}|ghp_\w{36}|sk_live_\w{24,}|xox.-[0-9]+-.+",
        known_starts=_API_KEY_PREFIXES,
        cues=_word_set("access credentials key secret token"),
    ),
)


@dataclass(frozen=True)
class Candidate:
    """A candidate PII span, with the lowercased words in, before and after it."""

    kind: PiiType
    start: int
    end: int
    value: str
    words: list[str]
    before: list[str]
    after: list[str]

    @property
    def is_base(self) -> bool:
        """Whether this is a valid match of a base type, which is reported regardless of votes."""
        return self.kind.base and valid_by_rule(self) >= 0


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches of each PII type, ordered by type and position."""
    matched_hints = {hint for hint in _HINTS if _compile_cached(hint).search(text)}
    word_pattern = _compile_cached(r"\p{L}+")
    for pii_type in (
        pii_type for pii_type in PII_TYPES if pii_type.hint in matched_hints
    ):
        for match in _compile_cached(pii_type.pattern).finditer(text):
            start, end = match.span()
            context_windows = (
                text[max(0, start - _CONTEXT_CHARS) : start],
                text[end : end + _CONTEXT_CHARS],
            )
            words, before, after = (
                word_pattern.findall(part.lower())
                for part in (match[0], *context_windows)
            )
            context_words = before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS]
            yield Candidate(pii_type, start, end, match[0], words, *context_words)


def usual_form(candidate: Candidate) -> int:
    """Regex labeler: vote 1 if the span matches the standard format for its type."""
    return int(
        bool(_compile_cached(candidate.kind.usual_form).fullmatch(candidate.value))
    )


def valid_by_rule(candidate: Candidate) -> int:
    """Regex labeler: vote 1 if the type's checksum or range check passes, and -1 if it fails."""
    validator = candidate.kind.check
    return 0 if validator is None else 1 if validator(candidate.value) else -1


def filler(candidate: Candidate) -> int:
    """Regex labeler: vote -1 if the span is a masked or placeholder value."""
    return -bool(
        _compile_cached(r"(.)\1{5}|(?i:x{4})|\*{3}|^[<{$%]").search(candidate.value)
    )


def known_part(candidate: Candidate) -> int:
    """Gazetteer labeler: vote 1 on a known word or prefix, such as an issuer or country code."""
    pii_type = candidate.kind
    has_known_word = not pii_type.known_words.isdisjoint(candidate.words)
    return int(has_known_word or candidate.value.startswith(pii_type.known_starts))


def impersonal(candidate: Candidate) -> int:
    """Gazetteer labeler: vote -1 if the span contains an organisation, role or placeholder word."""
    return -(not _NON_PII_WORDS.isdisjoint(candidate.words))


def announced(candidate: Candidate) -> int:
    """Context labeler: vote 1 if the span closely follows a cue word for its type."""
    return int(not candidate.kind.cues.isdisjoint(candidate.before))


def explained_away(candidate: Candidate) -> int:
    """Context labeler: vote -1 if the span closely follows a cue word for a non-PII identifier."""
    return -(not _NEGATIVE_CUES.isdisjoint(candidate.before[-2:]))


_HINTS = {pii_type.hint for pii_type in PII_TYPES}
LABELERS = (
    usual_form,
    valid_by_rule,
    filler,
    known_part,
    impersonal,
    announced,
    explained_away,
)
