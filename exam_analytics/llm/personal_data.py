"""Personal data, found from anchors and read by small parsers.

One Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL
schemes, and words that announce an account or a secret. At each anchor a
parser for that kind reads outwards, finds where the item starts and ends, and
checks it. Characters away from anchors are never looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import slices

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account", "joined_card", "iban")

SCHEMES = ("http://", "https://", "ftp://")
CUES = ("account", "api_key", "apikey", "iban", "passport", "password", "secret", "ssn", "token")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[A-Za-z0-9][^\s<>\"'`{}|\\^]*")
_VALUE = re.compile(r"(?i:[ _-](?:no|nr|number|code)\b)?\.?(?i:[ ](?:is|was)\b)?[ ]?[:=#]?[ ]?[\"']?"
                    r"([A-Za-z0-9][A-Za-z0-9_-]{5,})")
# Written in one piece or in groups of four.
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
                   r"(?![A-Za-z0-9])")

Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: kind, start and end (exclusive) of all personal data in ``text``.

    Positions count characters. Kinds are ``email``, ``ip``, ``card`` (14 to 19
    digits with a valid check digit), ``phone`` (with a leading plus), ``url``,
    ``account`` (a value with a digit after words such as "token" or "account no."),
    ``joined_card`` (a card that only a space or hyphen parts from other digits) and
    ``iban`` (with valid check digits, in one piece or in groups of four). Spans are
    ordered by start, then kind; those of one kind never overlap. A null or empty text
    has none. An older column ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    schema = docs.schema.simpleString()[7:-1]
    return docs.mapInArrow(_search, f"{schema},spans:array<struct<kind:string,start:int,end:int>>")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; ``n_chars`` follows if there.

    Overlapping items become one mark, named for the first. Null texts stay null.
    """
    schema = docs.schema.simpleString()[7:-1]
    return docs.mapInArrow(_redact, schema)


def personal_spans(text: str) -> list[Span]:
    """All spans of one text."""
    ends = dict.fromkeys(KINDS, 0)
    found: list[Span] = []
    for last, (length, kind) in _anchors().iter(text):
        for span in _PARSERS[kind](text, last - length + 1, last + 1, ends):
            if span[2] > span[1]:
                found.append(span)
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for sign, kind in (("@", "email"), ("+", "phone"), *((d, "number") for d in "0123456789")):
        anchors.add_word(sign, (1, kind))
    for scheme in SCHEMES:
        anchors.add_word(scheme, (len(scheme), "url"))
    for cue in CUES:
        for word in {cue, cue.capitalize(), cue.upper()}:
            anchors.add_word(word, (len(word), "account"))
    anchors.make_automaton()
    return anchors


def _email(text: str, at: int, after: int, ends: dict[str, int]) -> Iterator[Span]:
    start = at
    while start > ends["email"] and text[start - 1] in _LOCAL_PART:
        start -= 1
    if start < at and (domain := _DOMAIN.match(text, after)):
        ends["email"] = domain.end()
        yield "email", start, domain.end()


def _number(text: str, at: int, after: int, ends: dict[str, int]) -> Iterator[Span]:
    if at >= ends["ip"]:
        if address := _ADDRESS.match(text, at):
            ends["ip"] = address.end()
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in address[0].split(".")):
                yield "ip", at, address.end()
        else:
            ends["ip"] = _DIGITS.match(text, at).end()
    if at >= ends["card"]:
        if card := _CARD.match(text, at):
            ends["card"] = card.end()
            digits = card[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and has_check_digit(digits):
                yield "card", at, card.end()
            elif len(digits) > 14:
                yield from _joined_cards(text, at, card.end())


    if at >= max(2, ends["iban"]) and "A" <= text[at - 1] <= "Z":
        yield from _bank_account(text, at - 2, ends)


def _bank_account(text: str, start: int, ends: dict[str, int]) -> Iterator[Span]:
    """The bank account number at ``start``, without groups after it that break its check digits."""
    found = not text[start - 1:start].isalnum() and _IBAN.match(text, start)
    end = found.end() if found else start
    while end - start >= 15:
        number = text[start:end].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            ends["iban"] = end
            yield "iban", start, end
            return
        end = text.rfind(" ", start, end)


def _joined_cards(text: str, start: int, end: int) -> list[Span]:
    """Card numbers made of whole groups of a run of digits, so that they cover the most digits."""
    groups = [group.span() for group in _DIGITS.finditer(text, start, end)]
    # For each group: digits covered from there on, and the end of a card that begins there.
    best = [(0, 0)] * (len(groups) + 1)
    for first in reversed(range(len(groups))):
        best[first] = best[first + 1][0], 0
        digits = ""
        for after, (low, high) in enumerate(groups[first:], first + 1):
            if len(digits) + high - low > 19:
                break
            digits += text[low:high]
            if len(digits) >= 14 and has_check_digit(digits):
                best[first] = max(best[first], (len(digits) + best[after][0], after))
    found, at = [], 0
    while at < len(groups):
        after = best[at][1]
        if after:
            found.append(("joined_card", groups[at][0], groups[after - 1][1]))
        at = after or at + 1
    return found


def has_check_digit(digits: str) -> bool:
    """Whether the last digit completes the others by the Luhn rule."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _phone(text: str, at: int, after: int, ends: dict[str, int]) -> Iterator[Span]:
    if at >= ends["phone"] and (phone := _PHONE.match(text, at)):
        ends["phone"] = phone.end()
        if 10 <= sum(c.isdigit() for c in phone[0]) <= 15:
            yield "phone", at, phone.end()


def _url(text: str, at: int, after: int, ends: dict[str, int]) -> Iterator[Span]:
    if at >= ends["url"] and (rest := _URL.match(text, after)):
        end = after + len(rest[0].rstrip(".,;:!?)]"))
        ends["url"] = end
        yield "url", at, end


def _account(text: str, at: int, after: int, ends: dict[str, int]) -> Iterator[Span]:
    if at and (text[at - 1].isalnum()) or at < ends["account"]:
        return
    value = _VALUE.match(text, after)
    if value and value.start(1) > after and any(c.isdigit() for c in value[1]):
        ends["account"] = value.end(1)
        known = list(_bank_account(text, value.start(1), ends))
        yield from known or [("account", value.start(1), value.end(1))]


_PARSERS = {"email": _email, "number": _number, "phone": _phone, "url": _url, "account": _account}
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _search(batches):
    for batch in batches:
        for part in slices(batch):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(text or "")]
                     for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, _SPANS)],
                                             [*part.schema.names, "spans"])


def _redact(batches):
    for batch in batches:
        for part in slices(batch):
            texts = [text and redacted(text) for text in part.column("text").to_pylist()]
            columns = dict(zip(part.schema.names, part.columns))
            columns["text"] = pa.array(texts, columns["text"].type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts],
                                              columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def redacted(text: str) -> str:
    """The text with each item, or run of overlapping items, replaced by its kind."""
    parts, done = [], 0
    for kind, start, end in personal_spans(text):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
