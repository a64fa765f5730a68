"""Detection of e-mail and IP addresses, card and phone numbers, also disguised ones."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType


KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Begins only where a run of digits does, or a very long number would be read once per digit.
DOTTED = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3,}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones, and marks that look like @ . and -.
LOOKALIKES = dict(zip("аеорсухіѕјһԁԛԝАВЕКМНОРСТУХІЅЈαορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ﹫․‐‑",
                      "aeopcyxisjhdqwABEKMHOPCTYXISJaopvABEZHIKMNOPTYX@.--"))
#: Full-width forms and the digits of other scripts follow their code points.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
LOOKALIKES |= {chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)}
LOOKALIKE = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")

SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
           "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DIGIT_WORD = re.compile(r"\b(?:" + "|".join(SPELLED) + r")\b", re.I)
DIGIT_WORDS = re.compile(rf"{DIGIT_WORD.pattern}(?:[ -]{DIGIT_WORD.pattern}){{2,}}", re.I)
BRACKETED = re.compile(r" ?[\[({<] ?(at|dot) ?[\])}>] ?", re.I)
DOT_WORD = re.compile(r" dot (?=[A-Za-z0-9])", re.I)
AT_WORD = re.compile(r" at (?=[A-Za-z0-9-]+(?: dot | ?[\[({<] ?dot ?[\])}>]))", re.I)


class Span(NamedTuple):
    """An identifier at the code points ``start:end`` of a text."""

    start: int
    end: int
    kind: int
    disguised: bool = False


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> Iterator[Span]:
    """Identifiers in their usual form, leftmost first and without overlaps in a kind."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield Span(at - local, domain.end(), 0)
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for match in DOTTED.finditer(text):
        start, parts = match.start(), match[0].split(".")
        for i in range(0, len(parts) - 3, 4):
            own = parts[i:i + 4]
            end = start + len(".".join(own))
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in own):
                yield Span(start, end, 1)
            start = end + 1
    for match in DIGITS.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield Span(*match.span(), 2)
    if "+" in text:
        for match in DIALLED.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                yield Span(*match.span(), 3)


def edits(text: str) -> list[tuple[int, int, str]]:
    """What a reader undoes in a disguised text: ranges and what they stand for."""
    found = [] if text.isascii() else [(*m.span(), LOOKALIKES[m[0]]) for m in LOOKALIKE.finditer(text)]
    for run in DIGIT_WORDS.finditer(text):
        found += [(*m.span(), SPELLED[m[0].lower()]) for m in DIGIT_WORD.finditer(text, *run.span())]
    if "dot" in (lower := text.lower()) or re.search(r"[\[({<] ?at ?[\])}>]", lower):
        found += [(*m.span(), "@" if m[1].lower() == "at" else ".") for m in BRACKETED.finditer(text)]
        found += [(*m.span(), ".") for m in DOT_WORD.finditer(text)]
        found += [(*m.span(), "@") for m in AT_WORD.finditer(text)]
    return sorted(found)


def disguised_spans(text: str) -> Iterator[Span]:
    """Identifiers that only show once disguises are undone, at their place in the source.

    The text is rewritten piece by piece; for each character of the result the range
    of source characters that it stands for is kept, which maps a match back.
    """
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    changed: list[int] = []
    done = 0
    for start, end, stands_for in edits(text):
        if start < done:
            continue
        out.append(text[done:start])
        starts += range(done, start)
        ends += range(done + 1, start + 1)
        changed.append(len(starts))
        out.append(stands_for)
        starts.append(start)
        ends.append(end)
        done = end
    if not changed:
        return
    out.append(text[done:])
    starts += range(done, len(text))
    ends += range(done + 1, len(text) + 1)
    marks = iter(changed)
    mark = next(marks)
    for span in sorted(plain_spans("".join(out))):
        while mark is not None and mark < span.start:
            mark = next(marks, None)
        if mark is not None and mark < span.end:
            yield Span(starts[span.start], ends[span.end - 1], span.kind, True)


def find_spans(text: str) -> list[Span]:
    """All identifiers by start, then kind; a plain one wins over a disguised one it meets."""
    plain = list(plain_spans(text))
    known = sorted((p.kind, p.start, p.end) for p in plain)

    def is_known(span: Span) -> bool:
        last = bisect(known, (span.kind, span.end)) - 1  # the last to start before the span ends
        return last >= 0 and known[last][0] == span.kind and known[last][2] > span.start

    more = [s for s in disguised_spans(text) if not is_known(s)]
    return sorted(plain + more, key=lambda s: (s.start, s.kind))


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    Returns the rows of ``docs`` with ``spans`` added or replaced: an array of
    ``(kind, start, end, disguised)`` ordered by start, then by kind as in ``KINDS``.
    Positions count code points, the end is exclusive.

    Besides plain identifiers, those disguised by look-alike characters, spelled digits
    or "at" and "dot" for their signs are found, at the source characters that they
    cover.  Null and empty texts have no spans; repeated rows get equal results.
    """
    spans = StructField("spans", ArrayType(StructType.fromDDL("kind string, start int, end int, disguised boolean")))
    rest = [c for c in docs.columns if c.lower() != "spans"]
    docs = docs.select(*rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("disguised", pa.bool_())]))
        for batch in batches:
            found = [[(KINDS[s.kind], s.start, s.end, s.disguised) for s in find_spans(text)] if text else []
                     for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)],
                                             names=[*batch.schema.names, "spans"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, spans]))
