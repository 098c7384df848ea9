"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks (digit counts, the Luhn sum) give the spans
that are always reported. Looser generators also propose spans that people
write in other ways: "jo (at) mail dot org", a phone number without country
code, an address with bracketed dots. Boosted trees judge these proposals by
format and context, and a threshold per kind, set on documents that the trees
have not seen, selects the ones to report.

No one has to label spans: the trees learn from the strict ones, rewritten in
looser forms where they stand, against proposals that no strict span covers.
Proposals written in one of these looser forms may well be personal data, so
they count neither as right nor as wrong.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.llm.trees import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
# Documents that the trees learn from at most: the first by a hash of their id.
TRAINING_DOCUMENTS = 20_000
# Share of selected proposals that must be right on unseen documents.
PRECISION = 0.98

Span = tuple[int, int, int]  # start, kind as index into KINDS, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Starting at the @ signs keeps long runs
    of letters without one cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """Spans in order of start, then kind. Matches of one kind never overlap;
    a match that fails its check is dropped and not tried in parts."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _DIGITS.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.group().split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(found := _digits(m.group())) <= 19 and _luhn(found):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return sorted(spans)


_DOT = r"(?:\.| ?[\[(](?:\.|dot)[\])] ?| dot )"
_AT = re.compile(r"@| ?[\[(](?:@|at)[\])] ?| at ", re.I)
_LOOSE_DOMAIN = re.compile(rf"[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,4}}", re.I)
_GENERATORS = {
    1: re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])", re.I),
    2: re.compile(r"(?<![0-9])[0-9](?:[ ./_-]{0,2}[0-9]){11,18}(?![0-9])"),
    3: re.compile(r"(?<![0-9+])(?:(?:\+|00)[ ]?)?\(?[0-9]{2,4}\)?(?:[ ./-]{0,2}\(?[0-9]{2,5}\)?){1,5}(?![0-9])"),
}
_CUES = {
    0: re.compile(r"mail|contact|write", re.I), 1: re.compile(r"\bip\b|host|server|address", re.I),
    2: re.compile(r"card|visa|credit|payment", re.I), 3: re.compile(r"phone|tel|call|fax|mobile", re.I),
}


def proposed_spans(text: str) -> list[Span]:
    """High-recall proposals; they may overlap each other and strict spans."""
    spans = []
    for m in _AT.finditer(text):
        near = text[max(0, m.start() - 64) : m.start()]
        start = m.start() - len(near) + len(near.rstrip(_LOCAL))
        domain = _LOOSE_DOMAIN.match(text, m.end()) if start < m.start() else None
        if domain:
            spans.append((start, 0, domain.end()))
    if _DIGITS.search(text):
        for kind, pattern in _GENERATORS.items():
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    return [s for s in spans if s[1] != 3 or 7 <= len(_digits(text[s[0] : s[2]])) <= 15]


def span_features(text: str, span: Span) -> list[float]:
    """Format of the span and what stands around it."""
    start, kind, end = span
    inside, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 40]
    digits, groups = _digits(inside), _DIGITS.findall(inside)
    sizes = [len(g) for g in groups] or [0]
    return [
        *[float(kind == k) for k in range(len(KINDS))],
        len(inside), len(digits), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes),
        inside.count(" "), inside.count("-"), inside.count("."), inside.count("("), inside.count("["),
        float("@" in inside), float(inside[:1] in "+("), float(inside[:1] == "0"),
        float(len(digits) > 11 and _luhn(digits)), max((int(g[:4]) for g in groups), default=0),
        len(re.split(r"[^A-Za-z]", inside)[-1]),
        float(before[-1:].isalnum()), float(after[:1].isalnum()), float(before[-1:] in "$€£#"), float(after[:1] == "%"),
        float(bool(_CUES[kind].search(before))), sum(c.isdigit() for c in before), sum(c.isdigit() for c in after),
    ]


def _rewritten(inside: str, kind: int) -> list[str]:
    """Looser ways to write a strict span."""
    if kind == 0:
        name, _, domain = inside.partition("@")
        spoken = domain.replace(".", " dot ")
        return [f"{name} at {spoken}", f"{name} (at) {spoken}", f"{name}(at){domain}", f"{name} [at] {domain.replace('.', '[dot]')}"]
    if kind == 1:
        return [inside.replace(".", "[.]"), inside.replace(".", " dot ")]
    digits = _digits(inside)
    if kind == 2:
        return [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    area, *rest = local = [digits[-10:-7], digits[-7:-4], digits[-4:]]
    # Without its plus and any separator, a number could be anything.
    bare = [] if inside[1:].isdigit() else [inside[1:]]
    return [f"({area}) {'-'.join(rest)}", *(s.join(local) for s in "-. "), f"00{digits[:-7]} {' '.join(rest)}", *bare]


def _form(inside: str, kind: int) -> int:
    """A number for the way a span is written, whatever its names and digits:
    whether the signs of an address are disguised, whether a grouped card
    number has a right sum, how long the groups of a phone number are."""
    if kind < 2:
        form = "disguised" if re.search(r"[@\[(]| dot ", inside, re.I) else "plain"
        if kind == 1 and any(int(g) > 255 for g in _DIGITS.findall(inside)):
            form = "too high"
    elif kind == 2:
        form = "grouped" if not inside.isdigit() and _luhn(_digits(inside)) else "other"
    else:
        form = " ".join(str(len(g)) for g in _DIGITS.findall(inside))
    return zlib.crc32(f"{kind} {form}".encode())


class _Taken:
    """Stretches of a text in order, none overlapping another."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, span: Span) -> bool:
        """Whether the span overlaps a stretch."""
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.ends[before - 1] > span[0]

    def add(self, span: Span) -> None:
        """Take a span that meets no stretch."""
        place = bisect_left(self.starts, span[0])
        self.starts.insert(place, span[0])
        self.ends.insert(place, span[2])


def training_rows(text: str) -> list[list[float]]:
    """Features of the text's proposals, each with its form and label at the
    end."""
    strict, rows = strict_spans(text), []
    taken = _Taken(strict)
    for span in proposed_spans(text):
        if not taken.meets(span):
            rows.append([*span_features(text, span), _form(text[span[0] : span[2]], span[1]), 0.0])
    for start, kind, end in strict:
        before, after = text[max(0, start - 60) : start], text[end : end + 60]
        for written in _rewritten(text[start:end], kind):
            changed, place = before + written + after, (len(before), kind, len(before) + len(written))
            rows += [[*span_features(changed, s), _form(written, kind), 1.0] for s in proposed_spans(changed) if s == place]
    return rows


@dataclass
class SpanSelector:
    """Judges proposals; without trees it selects none."""

    trees: BoostedTrees | None = None
    thresholds: list[float] = field(default_factory=lambda: [2.0] * len(KINDS))

    def added_spans(self, text: str, strict: list[Span]) -> list[Span]:
        """Proposals to report besides the strict spans: the likeliest first,
        and none that overlaps a span already reported."""
        if self.trees is None:
            return []
        taken = _Taken(strict)
        spans = [s for s in proposed_spans(text) if not taken.meets(s)]
        if not spans:
            return []
        likely = self.trees.probability(np.array([span_features(text, s) for s in spans]))
        chosen: list[Span] = []
        for p, span in sorted(zip(-likely, spans)):
            if -p >= self.thresholds[span[1]] and not taken.meets(span):
                chosen.append(span)
                taken.add(span)
        return chosen


def _threshold(likely: np.ndarray, right: np.ndarray) -> float:
    """The lowest probability from which on PRECISION of the rows are right;
    above 1 if there is none."""
    order = np.argsort(-likely, kind="stable")
    precision = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    last_of_ties = np.append(likely[order][1:] != likely[order][:-1], True)[: len(order)]
    good = np.flatnonzero((precision >= PRECISION) & last_of_ties)
    return max(0.5, float(likely[order][good[-1]])) if len(good) else 2.0


def learn_selector(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> SpanSelector:
    """Fit the trees and thresholds on all proposals in the documents with the
    first `max_documents` ids of `docs` (doc_id, text). Rows without id or text are ignored; if the sample has no
    strict spans, the selector selects nothing."""
    place = F.xxhash64(F.lit("pii"), "doc_id")
    chosen = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(place, "doc_id").limit(max_documents)
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(int(d), len(r), np.array(r).tobytes()) for d, t in zip(batch["doc_id"], batch["text"]) if (r := training_rows(t))]
            yield pd.DataFrame(found, columns=["doc_id", "n", "rows"])

    table = sample.mapInPandas(rows, "doc_id long, n long, rows binary").toPandas().sort_values("doc_id", kind="stable")
    if not len(table):
        return SpanSelector()
    data = np.frombuffer(b"".join(table["rows"])).reshape(table["n"].sum(), -1)
    ids = np.repeat(table["doc_id"].to_numpy(), table["n"])
    forms, y = data[:, -2], data[:, -1]
    clear = (y == 1) | ~np.isin(forms, forms[y == 1])
    x, y, held = data[clear, :-2], y[clear], ids[clear] % 4 == 0
    if not 0 < y[~held].sum() < (~held).sum():
        return SpanSelector()
    trees = BoostedTrees().fit(x[~held], y[~held])
    likely = trees.probability(x[held])
    of_kind = [x[held][:, k] == 1 for k in range(len(KINDS))]
    return SpanSelector(trees, [_threshold(likely[m], y[held][m]) for m in of_kind])


def written(spans: list[Span]) -> str:
    """kind:start:end of each span, in order of start and kind."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(docs: DataFrame, selector: SpanSelector) -> DataFrame:
    """One row per row of `docs` (doc_id, text): n_email, n_ip, n_card and
    n_phone (strict spans), base (the strict spans as text) and spans (all
    spans as text). Offsets count code points, the end is exclusive. A null
    text has no spans."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                strict = strict_spans(text or "")
                kinds = [kind for _, kind, _ in strict]
                rows.append((*map(kinds.count, range(len(KINDS))), written(strict), written(strict + selector.added_spans(text or "", strict))))
            found = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    return docs.select("doc_id", "text").mapInPandas(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string")


def redacted(text: str, spans: str, mask: Callable[[str], str] = lambda kind: f"[{kind}]") -> str:
    """The text with each span of personal_data() replaced by its mask."""
    parts, at = [], 0
    for span in filter(None, spans.split(",")):
        kind, start, end = span.split(":")
        if int(start) >= at:
            parts += [text[at : int(start)], mask(kind)]
        at = max(at, int(end))
    return "".join(parts) + text[at:]
