"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from recoflow.llm.common import texts_of, with_texts

KINDS = ("email", "ip", "card", "phone", "iban")

# Each pattern starts only where a match can start, so that long runs take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_DIGIT = re.compile(r"[0-9]")

#: How sure a confirmed span is by itself.
PRIOR = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}
#: Words before a span that make it likelier, and words that make it less likely.
CONTEXT = {
    "email": re.compile(r"mail|contact|write|reply|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|server|host|login|adresse", re.I),
    "card": re.compile(r"card|visa|master|credit|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|telefon|llam", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
}
DOUBT = re.compile(r"version|example|sample|order|invoice|isbn|serial", re.I)
_NEAR = 40  # characters before a span that count as its context


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number without blanks has right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(m[0])) <= 15:
            yield m.span()


def accounts(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN.finditer(text):
        found = m[0]  # words after the number may have been taken along
        while len(found.replace(" ", "")) >= 15:
            if mod_97(found.replace(" ", "")):
                yield m.start(), m.start() + len(found)
                break
            found = found.rpartition(" ")[0]


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) in code points, by kind as listed in ``KINDS``, then by start."""
    digits = _DIGIT.search(text) is not None
    found = [(k, s, e) for k, find, may in (
        ("email", emails, "@" in text), ("ip", addresses, digits), ("card", cards, digits),
        ("phone", phones, "+" in text), ("iban", accounts, digits)) if may for s, e in find(text)]
    scored = []
    for kind, start, end in found:
        before = text[max(0, start - _NEAR):start]
        score = PRIOR[kind] + 0.3 * bool(CONTEXT[kind].search(before)) - 0.3 * bool(DOUBT.search(before))
        scored.append((kind, start, end, min(1.0, max(0.05, score))))
    return scored


def find_private(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card, phone and bank account numbers in every text.

    Returns one row for each row of ``docs``: doc_id, text_key and spans, an array of (kind, start, end,
    score) with positions in code points and exclusive ends.  Every confirmed span is returned; words before
    it only move its score between 0.05 and 1.  Null and empty texts have no spans, null ids are returned as
    such, repeated rows are scanned alike, further columns are not read, and no rows give no rows.
    """
    def prepare() -> Callable:
        names = ("kind", "start", "end", "score")
        return lambda texts: [[[dict(zip(names, s)) for s in spans(t)] for t in texts]]

    return with_texts(texts_of(docs), prepare,
                      "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>")
