"""Finds personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

E-mail addresses, IPv4 addresses, payment cards and phone numbers that pass
their check always count. Further kinds (bank accounts, short card numbers,
national ids) are ambiguous as bare digits, so they also need a score that
checksums and context words can give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "iban", "short_card", "national_id")
CERTAIN = KINDS[:4]
MIN_SCORE = 0.7
# Characters before and after a span in which context words count.
CONTEXT = 48

_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])", re.ASCII)
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: Length of an international bank account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24,
    "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29,
    "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23, "TN": 24,
    "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
_IBAN_REST = {country: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}\b", re.ASCII) for country, length in IBAN_LENGTHS.items()}

#: Words that make a nearby candidate likelier.
CONTEXT_WORDS = {
    "iban": re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.IGNORECASE),
    "short_card": re.compile(r"\b(?:card|credit|debit|visa|amex|karte|carte|tarjeta)\b", re.IGNORECASE),
    "national_id": re.compile(r"\b(?:ssn|social security)\b", re.IGNORECASE),
}
#: Words that tell of numbers of another kind.
OTHER_NUMBERS = re.compile(r"\b(?:serial|part|model|order|tracking|licen[cs]e|sku|checksum)\b", re.IGNORECASE)


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """The check of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so a long run without one costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_CHARS))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _in_context(kind: str, text: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT):start] + " " + text[end:end + CONTEXT]
    if CONTEXT_WORDS[kind].search(near):
        return 0.4
    return -0.4 if OTHER_NUMBERS.search(near) else 0.0


def _bank_accounts(text: str) -> Iterator[tuple[int, int]]:
    """Reads as many characters as the country's numbers have, so the next word is never taken for a part."""
    for m in _IBAN_START.finditer(text):
        rest = _IBAN_REST[m[0][:2]].match(text, m.end()) if m[0][:2] in _IBAN_REST else None
        if rest and mod97(text[m.start():rest.end()].replace(" ", "")):
            yield m.start(), rest.end()


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """All spans, ordered by kind as listed in ``KINDS`` and then by start; places count code points."""
    found = [Span("email", *place, 1.0) for place in _emails(text)]
    if not re.search("[0-9]", text):
        return found
    found += [Span("ip", *m.span(), 1.0) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups())]
    short = []
    for m in _DIGITS.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() < 64 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(Span("card", *m.span(), 1.0))
        elif 13 <= len(digits) <= 15 and luhn(digits):
            short.append(Span("short_card", *m.span(), 0.4 + _in_context("short_card", text, *m.span())))
    found += [Span("phone", *m.span(), 1.0) for m in _PHONE.finditer(text)
              if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    found += [Span("iban", *place, 0.8 + _in_context("iban", text, *place)) for place in _bank_accounts(text)]
    found += short
    found += [Span("national_id", *m.span(), 0.4 + _in_context("national_id", text, *m.span()))
              for m in _NATIONAL_ID.finditer(text)]
    return [s for s in found if s.score >= min_score]


def _scan(batches, min_score):
    for batch in batches:
        spans = [[vars(s) for s in find_spans(text.as_py() or "", min_score)] for text in batch.column(1)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("score", pa.float64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc", "spans"])


def personal_data_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_score: float = MIN_SCORE) -> DataFrame:
    """``(id, spans)`` for every row: kind, start, end (exclusive, in code points) and score of each find.

    Null and empty texts have no spans. Rows are scanned where they lie; repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, " \
             "spans array<struct<kind:string,start:int,end:int,score:double>>"
    return rows.mapInArrow(lambda batches: _scan(batches, min_score), schema).withColumnRenamed("doc", id_col)


def documents_with_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how much personal data of each certain kind it holds, and where."""
    found = personal_data_spans(read_table(spark, base_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
          for kind in CERTAIN],
        F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
