"""Replace personal data by keyed surrogates of the same kind, gender, script and format."""

from __future__ import annotations

import hashlib
import hmac
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.arrow import slices
from marquee.llm.columns import brought_back, quoted, set_aside
from marquee.llm.names import FAMILY, GIVEN, PARTICLES, TITLES
from marquee.session import Scratch

# A word of a name: Stone, STONE, McDonald, O'Brien, Lindqvist-Berg.
NAME = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)?"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
SMALL = rf"(?:(?:{'|'.join(PARTICLES)}) )*"
# The first kind that matches at a place counts.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+\-]*@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)*\.\p{L}{2,}",
    "secret": r"(?i:(?<=\b(?:token|key|secret|password)\s*[=:]\s*[\"'])[\w\-/+=]{8,}(?=[\"']))|(?i:\b(?=\d*[a-f])(?=[a-f]*\d)(?:[0-9a-f]{64}|[0-9a-f]{40}|[0-9a-f]{32})\b)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?![\d]|\.\d)",
    "card": r"(?<![\d\-])\d(?:[ \-]?\d){12,18}(?![\d\-])",
    "ssn": r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .\-]?)?\(\d{2,4}\)[ .\-]?\d{3,4}(?:[ .\-]?\d{2,4}){1,3}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ .\-]?\d{2,4}){2,5}(?!\d)|(?<![\d\-.])\d{3}[.\-]\d{3}[.\-]\d{4}(?![\d\-])",
    "name": rf"(?<=\b(?:{'|'.join(TITLES)})\.? {SMALL})(?:{NAME}|\p{{Lu}}\.)(?: {SMALL}(?:{NAME}|\p{{Lu}}\.))*",
}
# What every text with an entity holds, as a Java pattern.  Characters that Java doesn't know yet may be digits or letters.
HINT = rf"[@\p{{Nd}}\p{{Cn}}]|[=:][\s\p{{IsWhite_Space}}]*[\"']|(?=[{''.join(sorted({title[0] for title in TITLES}))}])(?:{'|'.join(TITLES)})\.? {SMALL}\p{{Lu}}"
NUMBERS = ("card", "ssn", "phone", "iban", "ip")
FOUND = "kind string, value string, gender string"


@lru_cache(maxsize=1)
def _finder() -> regex.Pattern:
    return regex.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))


@lru_cache(maxsize=1)
def _digits() -> dict[int, str]:
    """The value of every script's digits, which stand in order from 0 to 9."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return {ord(c): str(i % 10) for i, c in enumerate(regex.findall(r"\d", every))}


def find_private(text: str | None) -> list[tuple[int, int, str, str, str]]:
    """(start, end, kind, value, gender) of every entity in a text, in order.

    Values that differ only in case (emails, addresses) or in the marks
    between digits or their script (numbers) are one entity.  Gender is "m", "f" or "n" (not told).
    A title tells a name; the text's other mentions of it need none, be they
    full, of the family name or of the first name, which has the kind "given"
    and the full name as its value.  Names in capitals are the same names.
    """
    found = []
    for match in _finder().finditer(text or ""):
        kind, raw, gender = match.lastgroup, match.group(), ""
        if kind in NUMBERS and not raw.isascii():
            raw = raw.translate(_digits())
        if kind == "email":
            value = raw.lower()
        elif kind in ("card", "ssn", "phone"):
            value = "".join(filter(str.isdigit, raw))
        elif kind == "iban":
            value = raw.replace(" ", "")
        else:
            value = raw
        if kind == "name":
            value = " ".join(map(_plain_case, raw.split(" ")))
            before = [word for word in text[max(0, match.start() - 60) : match.start()].split() if word not in PARTICLES]
            gender = TITLES.get(before[-1].strip("\"'(«„“.") if before else "", "n")
        found.append((match.start(), match.end(), kind, value, gender))
    names = {value: gender for *_, kind, value, gender in found if kind == "name"}
    return sorted(found + _mentions(text, names, found)) if names else found


def family_name(name: str) -> str:
    return name.rsplit(" ", 1)[-1]


def _plain_case(word: str) -> str:
    return word.title() if len(word) > 2 and word.isupper() else word


def _mentions(text: str, names: dict[str, str], found: list[tuple]) -> list[tuple[int, int, str, str, str]]:
    """Where names stand in full, or the family or first name alone, outside of what was found."""
    forms = {name.split(" ")[0]: ("given", name, gender) for name, gender in names.items() if " " in name}
    forms |= {family_name(name): ("name", family_name(name), "n") for name in names}
    forms |= {name: ("name", name, gender) for name, gender in names.items()}
    forms = {form: own for form, own in forms.items() if len(form) > 2 and not form.endswith(".")}
    forms = {form.upper(): own for form, own in forms.items()} | forms
    told = [text[start:end] for start, end, kind, *_ in found if kind == "name"]
    if all(text.count(form) == sum(part.count(form) for part in told) for form in forms if " " not in form):
        return []
    longest = sorted(forms, key=len, reverse=True)
    pattern = re.compile(rf"(?<!\w)(?:{'|'.join(re.escape(form) for form in longest)})(?!\w)".replace(r"\ ", r"\s+"))
    starts, mentions = [start for start, *_ in found], []
    for match in pattern.finditer(text):
        before = bisect_left(starts, match.end())
        if not before or found[before - 1][1] <= match.start():
            mentions.append((match.start(), match.end(), *forms[" ".join(match.group().split())]))
    return mentions


class Draws:
    """Pseudo-random choices that a key, an entity and the number of the try settle."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        self.key, self.seed, self.round, self.left = key, f"{kind}\0{value}\0{attempt}".encode(), 0, 0

    def below(self, n: int) -> int:
        if self.left < 1 << 64:
            digest = hmac.new(self.key, self.seed + self.round.to_bytes(4, "big"), hashlib.sha256).digest()
            self.left, self.round = int.from_bytes(digest, "big"), self.round + 1
        self.left, pick = divmod(self.left, n)
        return pick


def _luhn(digits: str) -> int:
    """0 for numbers whose last digit is the right check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _script(value: str) -> str:
    if regex.search(r"\p{Cyrillic}", value):
        return "cyrillic"
    return "greek" if regex.search(r"\p{Greek}", value) else "latin"


def surrogate(key: bytes, kind: str, value: str, gender: str, attempt: int = 0) -> str:
    """A made-up value of the same kind and format for an entity's normal form.

    A full name gets new given names only: its family name has a surrogate of
    its own, which all who bear it share (see ``full_surrogate``).
    """
    draw = Draws(key, kind, value, attempt)
    if kind == "name" and " " in value:
        *given, family = value.split(" ")
        first = Draws(key, "given", given[0], 0)
        names = GIVEN[_script(value), gender if gender in ("m", "f") else "mf"[first.below(2)]]
        made = []
        for word in given:
            if word in PARTICLES:
                made.append(word)
                continue
            others = [name for name in names if not name.startswith(word.rstrip("."))]
            made.append(others[Draws(key, "given", word, 1).below(len(others))])
        # Each further try adds a given name, so that no family runs out of surrogates.
        last = max(i for i, word in enumerate(given) if word not in PARTICLES)
        made[last] = "-".join([made[last], *(others[draw.below(len(others))] for _ in range(attempt))])
        short = ["-".join(f"{part[0]}." for part in new.split("-")) if old.endswith(".") else new for old, new in zip(given, made)]
        return " ".join([*short, family])
    if kind == "name":
        begin, end = FAMILY[_script(value)]
        # With every few tries a further family name joins, so that no number of names runs out of surrogates.
        return "-".join("".join((begin[draw.below(len(begin))], end[draw.below(len(end))])) for _ in range(1 + attempt // 4))
    if kind == "email":
        letters = "abcdefghijklmnopqrstuvwxyz"
        local = "".join(letters[draw.below(26)] if c.isalpha() else str(draw.below(10)) if c.isdigit() else c for c in value.split("@")[0])
        return f"{local}{letters[draw.below(26)]}{draw.below(10_000):04d}@mail{draw.below(1000)}.example.org"
    if kind == "ip":
        first = value.split(".")[0]
        head = first if first in ("10", "127") and attempt < 9 else str(11 + draw.below(90))
        return ".".join([head, *(str(draw.below(256)) for _ in range(3))])
    out = []
    for i, c in enumerate(value):
        if c.isdigit():
            keep = kind == "phone" and len(value) > 10 and i < len(value) - 10  # the country's code
            out.append(c if keep else str(draw.below(10)))
        elif c.isalpha() and not (kind == "iban" and i < 2):
            letters = "abcdef" if kind == "secret" and regex.fullmatch("[0-9a-fA-F]+", value) else "abcdefghijklmnopqrstuvwxyz"
            pick = letters[draw.below(len(letters))]
            out.append(pick.upper() if c.isupper() else pick)
        else:
            out.append(c)
    made = "".join(out)
    if kind == "card" and _luhn(value) == 0:
        made = next(made[:-1] + str(d) for d in range(10) if _luhn(made[:-1] + str(d)) == 0)
    return made


def full_surrogate(made: dict[tuple[str, str], str], kind: str, value: str) -> str:
    """An entity's surrogate; a full name's takes its last word from that of the family name, and a first name is its first."""
    if kind == "given":
        return made["name", value].split(" ")[0]
    own = made[kind, value]
    return f"{own.rsplit(' ', 1)[0]} {made[kind, family_name(value)]}" if kind == "name" and " " in value else own


def dress(raw: str, kind: str, made: str) -> str:
    """Give a surrogate the marks between digits, the white space or the upper case that the original has at this place."""
    if kind in NUMBERS and not raw.isascii():
        zero = next(ord(c) - int(_digits()[ord(c)]) for c in raw if not c.isascii())
        return dress(raw.translate(_digits()), kind, made).translate({ord("0") + i: zero + i for i in range(10)})
    if kind in ("name", "given"):
        words = [new.upper() if old.isupper() else new for new, old in zip(made.split(" "), raw.split())]
        return "".join(word + space for word, space in zip(words, [*re.findall(r"\s+", raw), ""]))
    if kind in ("card", "ssn", "phone"):
        digits = iter(made)
        return "".join(next(digits) if c.isdigit() else c for c in raw)
    if kind == "iban" and " " in raw:
        return " ".join(made[i : i + 4] for i in range(0, len(made), 4))
    return made.upper() if kind == "email" and raw.isupper() else made


def surrogates(entities: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """One surrogate for each distinct entity, no two alike and none equal to an entity of the corpus.

    ``entities`` has distinct ``kind, value, gender``.  Where surrogates
    collide, one entity keeps its own and the others draw again, until none do.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(key, *row.values()) for row in batch.to_pylist()]
            yield batch.append_column("made", pa.array(made, pa.string()))

    columns = ["kind", "value", "gender", "attempt"]
    taken = entities.select("kind", F.col("value").alias("made"), F.lit(-1).alias("attempt"), F.lit("").alias("value"))
    open_, done = entities.withColumn("attempt", F.lit(0)), None
    while True:
        drawn = scratch.table(open_.select(*columns).mapInArrow(draw, f"{FOUND}, attempt int, made string"))
        # Who owns a surrogate: a real entity before all, then who drew it first.
        held = taken.unionByName(drawn.select("kind", "made", "attempt", "value"))
        owner = held.groupBy("kind", "made").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        judged = drawn.join(owner, ["kind", "made"]).withColumn("won", F.col("owner") == F.struct("attempt", "value"))
        judged = scratch.table(judged.drop("owner"))
        won = judged.filter("won").drop("won")
        done = won if done is None else done.unionByName(won)
        taken = taken.unionByName(won.select("kind", "made", "attempt", "value"))
        open_ = judged.filter("not won").withColumn("attempt", F.col("attempt") + 1)
        if open_.isEmpty():
            return done.select("kind", "value", "made")


def entities_of(text: str | None) -> set[tuple[str, str, str]]:
    """The distinct (kind, value, gender) of a text; a full name's family name is an entity too."""
    found = {own[2:] for own in find_private(text) if own[2] != "given"}
    return found | {("name", family_name(value), "n") for kind, value, _ in found if kind == "name"}


def replace_private(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the personal data in ``text``: emails, phone and card numbers, addresses, secrets, names.

    Names count in documents that give them a title somewhere.  An entity gets
    the same surrogate in all documents, and different entities get different
    ones; full names and family names alone agree.  Returns the columns of ``docs`` and ``n_replaced``.
    Texts without personal data, and null texts, stay as they are and aren't
    shuffled.  Rows that share a ``doc_id`` are each treated whole.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [
                {"id": doc_id, "kind": kind, "value": value, "gender": gender}
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for kind, value, gender in entities_of(text)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, counts = [], []
            for text, pairs in zip(batch.column("text").to_pylist(), batch.column("pairs").to_pylist()):
                made = {(pair["kind"], pair["value"]): pair["made"] for pair in pairs or ()}
                out, at, n = [], 0, 0
                for start, end, kind, value, _ in find_private(text) if pairs else ():
                    out += [text[at:start], dress(text[start:end], kind, full_surrogate(made, kind, value))]
                    at, n = end, n + 1
                texts.append("".join([*out, text[at:]]) if n else text)
                counts.append(n)
            columns = [batch.column("doc_id"), batch.column("rest"), pa.array(texts, pa.string()), pa.array(counts, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "rest", "text", "n_replaced"])

    schema = pa.schema([("id", pa.int64()), ("kind", pa.string()), ("value", pa.string()), ("gender", pa.string())])
    scratch = Scratch(docs.sparkSession)
    likely = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    searched = docs.filter(likely).select(F.col("doc_id").cast("long"), "text")
    found = scratch.table(searched.mapInArrow(find, f"id long, {FOUND}"))
    # One gender for an entity, so that it keeps one surrogate: a told one before none.
    entities = scratch.table(found.groupBy("kind", "value").agg(F.min("gender").alias("gender")))
    made = scratch.table(surrogates(entities, key, scratch))
    pairs = scratch.table(found.select("id", "kind", "value").join(made, ["kind", "value"]))
    pairs = pairs.groupBy("id").agg(F.collect_set(F.struct("kind", "value", "made")).alias("pairs"))
    columns = [name for name in docs.columns if name != "n_replaced"]
    rows = set_aside(docs.select(*map(quoted, columns)), "doc_id", "text")
    hit = rows.filter(likely).join(pairs, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "rest", "text", "pairs")
    kept = [hit.schema[name] for name in ("doc_id", "rest", "text")]
    swapped = hit.mapInArrow(swap, T.StructType([*kept, T.StructField("n_replaced", T.IntegerType())]))
    whole = rows.filter(~likely).select("doc_id", "rest", "text", F.lit(0).alias("n_replaced"))
    return swapped.unionByName(whole).select(*brought_back(columns, "doc_id", "text"), "n_replaced")
