"""Finding and masking personal data in whole texts.

An Aho-Corasick automaton finds anchors in one pass: at-signs, the schemes of
web addresses, and words that announce an identifier.  From each anchor a
deterministic parser reads outwards to the exact borders and validates what
it has read.  Numbers (IP addresses, payment cards, phone numbers) anchor
themselves: their patterns start at a digit or a plus sign.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (14 to 19 digits
that pass the Luhn check), ``phone`` (international, 10 to 15 digits), ``url``
(scheme or ``www.`` and what follows), and ``account`` (an identifier or key
announced by a word like ``iban`` or ``token``).  Spans of ``url`` and
``account`` come on top of the others and never replace them.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Words that announce an account number or a secret value, in any case.
IDENTIFIER_CUES = ("iban", "account", "konto", "compte", "cuenta", "passport", "ssn", "token", "bearer",
                   "api_key", "api-key", "api key", "apikey", "secret", "password", "passwd")
# After these, an equals sign or a colon announces a secret whatever it looks like.
PASSWORD_CUES = ("password", "passwd")
SCHEMES = ("http://", "https://", "ftp://", "www.")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried once, from its first digit; possessive repeats
# keep the time linear on long runs.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"'`|]+")
# What may stand between a cue and its value: the rest of a name like secret_key or
# accountNumber, "number", "no." or "is", and a sign.
_TO_VALUE = re.compile(
    r"(?:[ _-]?(?:key|number|no\.|nr\.|num|code|id)(?![a-z]))?(?:\s{1,3}is(?=\s))?[\"']?\s{0,3}([:=#]?)\s{0,3}([\"']?)",
    re.IGNORECASE)
_IBAN = re.compile(r"[A-Z]{2}[ -]?[0-9][ -]?[0-9](?:[ -]?[A-Z0-9]){11,30}")
# The first word of a value, by the quote before it.
_VALUE_WORD = {"": re.compile(r"(?![(\[{])[^\s<>\"'`|]+"), '"': re.compile(r'[^\s"]+'), "'": re.compile(r"[^\s']+")}
_TO_QUOTE = {'"': re.compile(r'[^"\n]*+(?=")'), "'": re.compile(r"[^'\n]*+(?=')")}
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    total = 0
    for position, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + position % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def passes_iban(value: str) -> bool:
    """The remainder check of international bank account numbers."""
    moved = value[4:] + value[:4]
    return int("".join(str(int(x, 36)) for x in moved)) % 97 == 1


@functools.cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    for scheme in SCHEMES:
        found.add_word(scheme, ("url", len(scheme)))
    for cue in IDENTIFIER_CUES:
        found.add_word(cue, ("account", len(cue)))
    found.make_automaton()
    return found


def _email(text: str, at: int, free_from: int) -> Span | None:
    """The address around the at-sign at ``at`` that starts at ``free_from`` or later."""
    start = at
    while start > free_from and text[start - 1] in _LOCAL_CHARACTERS:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return Span("email", start, domain.end()) if domain else None


def _url(text: str, start: int, rest: int) -> Span | None:
    found = _URL_REST.match(text, rest)
    if not found or "." not in found[0].rstrip(".,;:!?)"):
        return None
    return Span("url", start, rest + len(found[0].rstrip(".,;:!?)")))


def _iban_end(text: str, start: int) -> int | None:
    """Where the bank account number at ``start`` ends, if there is one.

    Capital words behind the number can look like parts of it, so every word
    end is tried, the farthest first: no part of a number is left out.
    """
    found = _IBAN.match(text, start)
    end = found.end() if found else start
    while end - start >= 15:
        solid = re.sub(r"[ -]", "", text[start:end])
        if not text[end:end + 1].isalnum() and len(solid) >= 15 and passes_iban(solid):
            return end
        end -= 1
        while text[end - 1] in " -":
            end -= 1
    return None


def _account(text: str, start: int, rest: int, harmless: dict[str, int]) -> Span | None:
    """The value announced by the word from ``start`` to ``rest``.

    A value ends at its closing quote, or without quotes at white space.
    ``harmless`` holds, by quote, the end of the last word that is no secret:
    words announced within it end there too and are not read again.
    """
    before = text[start - 1:start]
    if before.isalnum() and not (before.islower() and text[start].isupper()):  # but accessToken is two words
        return None
    lead = _TO_VALUE.match(text, rest)
    sign, quote, begin = lead[1], lead[2], lead.end()
    if begin == rest:
        return None
    if end := _iban_end(text, begin):
        return Span("account", begin, end)
    word = _VALUE_WORD[quote].match(text, begin) if begin >= harmless.get(quote, 0) else None
    if not word:
        return None
    value = word[0] if quote else word[0].rstrip(".,;:!?)")
    any_value = sign in (":", "=") and value and text[start:rest].lower() in PASSWORD_CUES
    if not any_value and (len(value) < 6 or sum(x.isdigit() for x in value) < 3):
        harmless[quote] = word.end()
        return None
    closed = _TO_QUOTE[quote].match(text, word.end()) if quote else None
    return Span("account", begin, closed.end() if closed else begin + len(value))


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by start and then kind; offsets are code points, end exclusive."""
    spans: list[Span] = []
    if not text:
        return spans
    free_from = {"email": 0, "url": 0, "account": 0}
    harmless: dict[str, int] = {}
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters get longer
        lowered = text.translate(_LOWER)
    for last, (kind, length) in _anchors().iter(lowered):
        start = last - length + 1
        if start < free_from[kind]:
            continue
        if kind == "email":
            span = _email(text, start, free_from[kind])
        elif kind == "url":
            span = _url(text, start, last + 1)
        else:
            span = _account(text, start, last + 1, harmless)
        if span:
            spans.append(span)
            free_from[kind] = span.end
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(Span("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *found.span()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(x.isdigit() for x in found[0]) <= 15:
            spans.append(Span("phone", *found.span()))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end))


def masked(text: str | None) -> str | None:
    """The text with every stretch of spans replaced by the kind of its first one, as [EMAIL]."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, at, covered = [], 0, -1
    for span in spans:
        if span.start >= covered:
            parts += [text[at:span.start], f"[{span.kind.upper()}]"]
        covered = at = max(covered, span.end)
    return "".join([*parts, text[at:]])


def private_spans(text: Column) -> Column:
    """``find_spans`` of a text column; an empty array for null."""

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [span._asdict() for span in find_spans(x)])

    return found(text)


def mask_private_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_column`` replaced; null stays null."""

    @F.pandas_udf("string")
    def without(texts: pd.Series) -> pd.Series:
        return texts.map(masked)

    return docs.withColumn(text_column, without(text_column))


def written_spans(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")


def private_data_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: how many spans of each base kind, a digest of them, and all spans.

    ``base_sha256`` is the digest of the base kinds' spans written as
    kind:start:end and joined by commas; a text without any, or null, has the
    digest of the empty string.  Other columns are not read.
    """
    found = docs.select(F.col(id_column), private_spans(F.col(text_column)).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        id_column,
        *(_count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(written_spans(base), 256).alias("base_sha256"),
        written_spans(F.col("found")).alias("spans"),
    )
