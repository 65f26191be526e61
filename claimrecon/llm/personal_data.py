"""Personal identifiers in text, also when they are written in disguise.

Plain identifiers are found first. Then finite transducers rewrite what hides
others (look-alike characters, spelled digits, "at" and "dot" in words or
brackets) into a normalised text that remembers where each character came
from. Identifiers found there are mapped back to spans of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimrecon.llm.encoding import release_memory

KINDS = ("email", "ip", "card", "phone")
MASK = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]"}

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts, and never giving digits back, keeps long runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses: each @ with a domain takes the local characters before it that are still free."""
    free = 0
    for found in DOMAIN.finditer(text):
        start = at = found.start()
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at:
            free = found.end()
            yield start, free


def identifiers(text: str) -> list[Span]:
    """All plain identifiers, leftmost and non-overlapping within each kind, in order."""
    spans = [Span(start, 0, end) for start, end in emails(text)] if "@" in text else []
    for found in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append(Span(found.start(), 1, found.end()))
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 14 and 14 <= len(digits := NOT_DIGIT.sub("", found[0])) <= 19 and luhn(digits):
            spans.append(Span(found.start(), 2, found.end()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", found[0])) <= 15:
                spans.append(Span(found.start(), 3, found.end()))
    return sorted(spans)


# Cyrillic, Greek and other letters that look like plain Latin ones, and other signs for "@", "." and "+".
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТУХІЈЅαοντρΑΒΕΖΗΙΚΜΝΟΡΤΥΧıİſ․。﹒﹫﹢", "aeopcyxijsdhlABEKMHOPCTYXIJSaovtpABEZHIKMNOPTYXiIs...@+", strict=True))
HIDDEN = re.compile("[\u200b-\u200d\u2060\ufeff\xad]+")


class PlainCharacters(dict):
    """What each character stands for: a look-alike, a compatible form such as a bold letter, or a digit of any script."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        compatible = unicodedata.normalize("NFKC", char)
        plain = LOOKALIKES.get(char) or (compatible if len(compatible) == 1 and compatible.isascii() else str(unicodedata.digit(char, char)))
        self[code] = plain if code > 127 else char
        return self[code]


PLAIN = PlainCharacters()


def is_disguised(text: str) -> bool:
    """Whether a character stands for a plain one or can't be seen."""
    return any(PLAIN[ord(c)] != c or HIDDEN.match(c) for c in set(text) if c > "\x7f")


DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DIGIT = "(?:" + "|".join(DIGITS) + ")"
BRACKETED = r"[ ]?[\[({{<][ ]?{}[ ]?[\])}}>][ ]?"
# What each part of the rewriting pattern turns into; digits are looked up.
REWRITES = {"at": "@", "bare": "@", "dot": ".", "plus": "+", "gap": ""}
REWRITE = re.compile(
    rf"(?P<at>{BRACKETED.format('at')}|(?<=[a-z0-9]) at (?!(?:the|an?|this|that|each|every|one) )(?=[a-z0-9-]+(?: dot |{BRACKETED.format('dot')})[a-z]))"
    r"|(?P<bare>(?<=[a-z0-9]) at (?=[a-z0-9-]+\.[a-z]))"
    rf"|(?P<dot>{BRACKETED.format('dot')}|(?<=[a-z0-9]) dot (?=[a-z0-9]))"
    rf"|(?P<plus>\bplus (?={DIGIT}\b|[0-9]))"
    rf"|(?P<digit>\b{DIGIT}\b)"
    rf"|(?P<gap>(?<=[eorxnt])[ -](?={DIGIT}\b))", re.IGNORECASE)
# Words such as jane.doe, j_doe or jane99, which stand before an "at" in addresses rather than in sentences.
LOCAL_PART = re.compile(r"[a-z][a-z0-9._%+-]*(?<=[a-z0-9])[._0-9][a-z0-9]", re.IGNORECASE)
# A spelled digit beside another digit, spelled or not, with only what identifiers have between digits.
SPELLED = re.compile(rf"{DIGIT}[ ().-]+(?:[0-9]|{DIGIT})|[0-9][ ().-]+{DIGIT}")


TOP_DOMAIN = re.compile(r"\.[A-Za-z]{2,}\Z")


def may_hide(text: str) -> bool:
    """Whether rewriting words could bring out an identifier; a spelled digit on its own can't."""
    folded = text.lower()
    return (" dot " in folded or "dot" in folded and re.search(r"[\[({<] ?dot", folded) is not None
            or re.search(r"[\[({<] ?at ?[\])}>]", folded) is not None
            or re.search(r" at [a-z0-9-]+\.[a-z]", folded) is not None
            or "plus " in folded and re.search(rf"plus (?:[0-9]|{DIGIT})", folded) is not None
            or SPELLED.search(folded) is not None)


def follows_local_part(text: str, place: int) -> bool:
    start = place
    while start and text[start - 1] in LOCAL_CHARS:
        start -= 1
    return LOCAL_PART.match(text, start, place) is not None


class Rewritten(NamedTuple):
    """A text after a transducer, and where its pieces came from: even pieces were copied, odd ones replaced."""

    text: str
    places: list[int]
    sources: list[int]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the text before that gave [start, end)."""
        first, last = (bisect_right(self.places, place) - 1 for place in (start, end - 1))
        # Of a replaced piece, take all that it stands for.
        begin = self.sources[first] + (0 if first % 2 else start - self.places[first])
        return begin, self.sources[last + 1] if last % 2 else self.sources[last] + end - self.places[last]


def rewrite(text: str, replacements: Iterator[tuple[int, int, str]]) -> Rewritten:
    """Apply (start, end, new text) replacements, which come in order."""
    out, places, sources, at, done = [], [0], [0], 0, 0
    for start, end, new in replacements:
        out += (text[done:start], new)
        at += start - done
        places += (at, at + len(new))
        sources += (start, end)
        at, done = at + len(new), end
    return Rewritten("".join([*out, text[done:]]), places, sources)


def spelled_out(text: str) -> Iterator[tuple[int, int, str]]:
    """Replacements for digits and signs written as words or in brackets."""
    last_digit = -1
    for found in REWRITE.finditer(text):
        kind = found.lastgroup
        if kind == "gap" and last_digit != found.start():
            continue  # only between two spelled digits
        if kind == "bare" and not follows_local_part(text, found.start()):
            continue
        last_digit = found.end() if kind == "digit" else -1
        yield found.start(), found.end(), DIGITS[found[0].lower()] if kind == "digit" else REWRITES[kind]


def hidden_identifiers(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that only the rewritten text shows, as spans of ``text`` that touch no known one.

    Look-alikes are replaced one for one, then invisible characters vanish, then
    words become signs and digits. Each step sees what the one before made, so
    disguises may be combined.
    """
    disguised = not text.isascii() and is_disguised(text)
    plain = text.translate(PLAIN) if disguised else text
    steps = [rewrite(plain, ((m.start(), m.end(), "") for m in HIDDEN.finditer(plain)))] if disguised else []
    seen = steps[0].text if steps else text
    if may_hide(seen):
        steps.append(rewrite(seen, spelled_out(seen)))
    spans: list[Span] = []
    for last in range(len(steps), 0, -1):  # the fully rewritten text counts first
        taken, new, normal = joined_spans(known + spans), [], steps[last - 1].text
        for span in identifiers(normal):
            start, end = span.start, span.end
            for step in reversed(steps[:last]):
                start, end = step.source(start, end)
            before = bisect_left(taken, [end, 0]) - 1
            clear = before < 0 or taken[before][1] <= start
            found = normal[span.start:span.end]
            # Words such as "at" and "dot" also occur in sentences, so an address that needs them must end in letters.
            if clear and text[start:end] != found and (KINDS[span.kind] != "email" or TOP_DOMAIN.search(found)):
                new.append(Span(start, span.kind, end))
        spans += new
    return spans


def joined_spans(spans: list[Span]) -> list[list[int]]:
    """[start, end] of what the spans cover, in order."""
    out: list[list[int]] = []
    for span in sorted(spans):
        if out and span.start < out[-1][1]:
            out[-1][1] = max(out[-1][1], span.end)
        else:
            out.append([span.start, span.end])
    return out


def find(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and those found in disguise."""
    known = identifiers(text) if text else []
    return known, hidden_identifiers(text, known) if text else []


def mask(text: str, spans: list[Span]) -> str:
    """The text with a mark for each span; of overlapping spans the first and longest counts."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += (text[done:span.start], MASK[KINDS[span.kind]])
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def personal_spans(text: Column) -> Column:
    """Array of (kind, start, end, disguised) over the whole text, by start and then kind.

    Places are code points, the end exclusive. NULL and '' have none. A
    disguised span never overlaps a plain one.
    """
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,disguised:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        def rows(text: str | None) -> list[dict]:
            plain, hidden = find(text)
            both = sorted([(s, False) for s in plain] + [(s, True) for s in hidden])
            return [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "disguised": d} for s, d in both]

        return pa.array((rows(text.as_py()) for text in texts), fields)

    return spans(text)


def masked(text: Column) -> Column:
    """The text with a mark such as [EMAIL] in place of each identifier; NULL stays NULL."""
    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array((text and mask(text, sum(find(text), [])) for text in (x.as_py() for x in texts)), pa.string())

    return replaced(text)


def joined(spans: Column) -> Column:
    """The spans as one string, kind:start:end each, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
