"""Finding and masking personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks find the plain forms. A character-level recurrent tagger finds further
ones, such as national phone numbers. It reads every text in overlapping windows; each
character takes its tag from the window in which it lies furthest from an edge, and spans are
read off the stitched tags of the whole text. Found spans must be valid for their kind.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.sequence_tagger import SequenceTagger
from tagpulse.llm.words import by_size

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind's place in KINDS, end (exclusive); in characters

WINDOW, OVERLAP = 128, 24
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Greedy digits never need giving back, and a match can't start inside a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SYMBOLS = "@.-+() %_:/#=,\"'\n"


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    return 12 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part and domain, found from each ``@`` so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def pattern_spans(text: str) -> list[Span]:
    """Plain forms of every kind, by start and kind; kinds may overlap each other."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, valid in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, lambda s: 9 <= len(_digits(s)) <= 15)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(spans)


def _symbol_table() -> np.ndarray:
    """A small symbol for every character below 256; 0 is padding, 1 any other character."""
    table = np.ones(256, np.uint8)
    for k in range(256):
        c = chr(k)
        table[k] = 2 if c.isdigit() and k < 128 else 3 if c.islower() else 4 if c.isupper() else 1
    for k, c in enumerate(_SYMBOLS):
        table[ord(c)] = 5 + k
    return table


_TABLE = _symbol_table()


def _symbols(text: str) -> np.ndarray:
    return _TABLE[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 255)]


def draw_personal_data(rng: random.Random) -> tuple[str, int]:
    """A made-up item and its kind, in one of the usual ways of writing it."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(2, 9)))
    kind = rng.randrange(4)
    if kind == 0:
        return f"{word()}{rng.choice(['', '.', '_', '-'])}{rng.choice([word(), number(2)])}@{word()}.{rng.choice(['example', word() + '.com', 'org'])}", kind
    if kind == 1:
        return ".".join(str(rng.randrange(256)) for _ in range(4)), kind
    if kind == 2:
        body = number(15)
        digits = next(body + c for c in "0123456789" if passes_luhn(body + c))
        return rng.choice(["", " ", "-"]).join(digits[k:k + 4] for k in range(0, 16, 4)), kind
    area, rest = number(3), f"{number(3)}{rng.choice('- .')}{number(4)}"
    return rng.choice([f"+{rng.randrange(1, 99)} ({area}) {rest}", f"+{number(11)}", f"({area}) {rest}", f"{area}-{rest}"]), kind


def _draw_other_number(rng: random.Random) -> str:
    """Numbers and codes that are no personal data."""
    return rng.choice([
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randrange(16, 48))), lambda: str(rng.randrange(10 ** rng.randrange(1, 7))),
        lambda: f"{rng.randrange(1900, 2100)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}", lambda: f"v{rng.randrange(9)}.{rng.randrange(20)}.{rng.randrange(9)}",
        lambda: f"{rng.randrange(24):02}:{rng.randrange(60):02}", lambda: f"{rng.randrange(999)}.{rng.randrange(99):02}", lambda: f"#{rng.randrange(9999)}"])()


class PersonalDataModel:
    def __init__(self, hidden: int = 8, seed: int = 5):
        self.tagger = SequenceTagger(5 + len(_SYMBOLS), 1 + len(KINDS), hidden, seed)

    def fit(self, texts: list[str], windows: int = 6000, steps: int = 350, seed: int = 2) -> "PersonalDataModel":
        """Learn from labelled spans: made-up items of every kind set into pieces of ``texts``.

        Half of the windows hold an item, a quarter some other number; what the patterns find in
        the pieces is labelled too.
        """
        rng = random.Random(seed)
        texts = [t for t in texts if t] or ["some text without numbers"]
        x, y = np.zeros((WINDOW, windows), np.uint8), np.zeros((WINDOW, windows), np.uint8)
        for k in range(windows):
            text = rng.choice(texts)
            start = rng.randrange(max(1, len(text) - WINDOW))
            before, after = text[start:start + rng.randrange(WINDOW)], text[start + WINDOW // 2:start + 2 * WINDOW]
            item, kind = draw_personal_data(rng) if k % 2 else (_draw_other_number(rng) if k % 4 else "", -1)
            gap = rng.choice([" ", " ", " ", "", "\n", ": ", "\""]) if not before[-1:].isalnum() else rng.choice([" ", ": ", "\n"])
            piece = f"{before}{gap}{item}{rng.choice([' ', '.', ', ', chr(10), '### ', '!! '])}{after}"
            tags = np.zeros(len(piece), np.uint8)
            for first, label, end in pattern_spans(piece):
                tags[first:end] = label + 1
            if item and kind >= 0:
                place = len(before) + len(gap)
                tags[place:place + len(item)] = kind + 1
            cut = rng.randrange(max(1, len(piece) - WINDOW))
            piece, tags = piece[cut:cut + WINDOW], tags[cut:cut + WINDOW]
            x[:len(piece), k], y[:len(piece), k] = _symbols(piece), tags
        self.tagger.fit(x, y, steps)
        return self

    def tags(self, texts: list[str]) -> list[np.ndarray | None]:
        """A tag per character of each text, or None where the tagger finds nothing."""
        symbols = np.append(_symbols("".join(texts)), np.uint8(0))
        ends = np.cumsum([len(t) for t in texts])
        starts, stride = ends - [len(t) for t in texts], WINDOW - OVERLAP
        counts = np.maximum(1, -(-(ends - starts - WINDOW) // stride) + 1)
        owner = np.repeat(np.arange(len(texts)), counts)
        inside = stride * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
        found: list[np.ndarray | None] = [None] * len(texts)
        for k in range(0, len(owner), 1024):
            own, first = owner[k:k + 1024], inside[k:k + 1024]
            places = (starts[own] + first) + np.arange(WINDOW)[:, None]
            windows, tags = self.tagger.decode(symbols[np.where(places < ends[own], places, len(symbols) - 1)])
            for w, row in zip(windows, tags.T):
                text, start = own[w], first[w]
                if found[text] is None:
                    found[text] = np.zeros(len(texts[text]), np.uint8)
                low = OVERLAP // 2 if start else 0
                high = WINDOW if start + WINDOW >= len(texts[text]) else WINDOW - OVERLAP // 2
                high = min(high, len(texts[text]) - start)
                found[text][start + low:start + high] = row[low:high]
        return found

    def spans(self, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """For each text, the spans of the patterns and all spans, tagged ones included."""
        for text, tags in zip(texts, self.tags(texts)):
            base = pattern_spans(text)
            extra = [] if tags is None else [s for s in _read_spans(text, tags) if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
            yield base, sorted(base + extra)


def _read_spans(text: str, tags: np.ndarray) -> Iterator[Span]:
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for start, end in zip(edges[:-1], edges[1:]):
        if kind := int(tags[start]):
            piece = text[start:end]
            start, end = start + len(piece) - len(piece.lstrip(" .,:\n")), end - len(piece) + len(piece.rstrip(" .,:\n("))
            if _is_valid(text, start, end, kind - 1):
                yield int(start), kind - 1, int(end)


def _is_valid(text: str, start: int, end: int, kind: int) -> bool:
    """A whole item: not cut out of a longer word or number, and well-formed."""
    piece = text[start:end]
    if not piece or text[start - 1:start].isalnum() or text[end:end + 1].isalnum():
        return False
    if kind == 3:
        return bool(re.fullmatch(r"\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,5}", piece))
    return (kind, len(piece)) in {(k, e - s) for s, k, e in pattern_spans(piece)}


def train_personal_data(documents: DataFrame, rows: int = 500, longest: int = 20_000) -> PersonalDataModel:
    """Fit on a bounded sample: ``rows`` different texts of at most ``longest`` characters, chosen by their hash."""
    texts = documents.select("text", F.xxhash64("text").alias("hash")).where(F.length("text") <= longest)
    chosen = texts.select("hash").distinct().orderBy("hash").limit(rows)
    sample = texts.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash")
    return PersonalDataModel().fit([r.text for r in sample.collect()])


def _found_rows(batches: Iterator[pa.RecordBatch], model: PersonalDataModel, masked: bool) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    name = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
    for batch in by_size(batches, limit=1 << 20):
        texts = batch.column("text").to_pylist()
        found = list(model.spans([t or "" for t in texts]))
        if masked:
            column = pa.array([t if t is None else mask(t, spans) for t, (_, spans) in zip(texts, found)], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)
        else:
            columns = [pa.array([name(f[k]) for f in found], spans_type) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "pattern_spans", "spans"])


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its (first) kind."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def with_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add ``pattern_spans`` and ``spans`` (kind, start, end in characters) to rows that have a ``text``.

    Whole texts are read; null and empty ones have no spans. Columns of these names are replaced.
    """
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    documents = documents.drop("pattern_spans", "spans")
    schema = documents.withColumns({c: F.lit(None).cast(spans) for c in ("pattern_spans", "spans")}).schema
    return documents.mapInArrow(partial(_found_rows, model=model, masked=False), schema)


def mask_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind, as in ``<EMAIL>``."""
    return documents.mapInArrow(partial(_found_rows, model=model, masked=True), documents.schema)
