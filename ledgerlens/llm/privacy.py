"""Replaces personal data and secrets by keyed surrogates of the same kind and format.

A surrogate is computed from the detected value and a secret key alone, so the same
person, address or number gets the same surrogate in every document and run, however it
is written.  The mapping is a keyed permutation without fixed points of all values of
one format: different values keep different surrogates, and none stays as it was.
Letters keep their case, script and kind (vowel or consonant), digits stay digits, card
numbers keep a valid check digit, and first names are exchanged for names of the same
gender.  :func:`collisions` checks distinctness over a whole corpus.
"""

from __future__ import annotations

import functools
import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import batches

#: Letters that stand for each other, by script: a surrogate stays pronounceable.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäéèêëíìîïóòôöúùûü", "çñß", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
PLACE = {letter: (alphabet, k) for alphabet in ALPHABETS for k, letter in enumerate(alphabet)}

#: First names by gender and script; a name is exchanged for another of its list.
FIRST_NAMES = [
    "anna maria laura julia sophie emma clara lucia elena marie sarah alice emily claire ines carmen paula nora eva grace".split(),
    "john peter thomas paul martin david daniel james robert michael hans karl jean pierre luis carlos pablo miguel oliver henry".split(),
    "анна мария елена ольга ирина наталья светлана татьяна".split(),
    "иван пётр сергей алексей дмитрий николай андрей михаил".split(),
]

#: The gender and script list of each first name.
LISTS = {name: names for names in FIRST_NAMES for name in names}
CAPITAL = "[A-ZÀ-ÖØ-ÞΑ-ΩА-ЯЁ]"
FIRST = rf"(?:{'|'.join(sorted({form for name in LISTS for form in (name.capitalize(), name.upper())}))})\b"
#: A last name, also a double one, after any further first names, initials and patronymics.
LAST = rf"(?: {FIRST}| {CAPITAL}\.| {CAPITAL}[а-яё]+(?:вич|вна|чна)\b)* {CAPITAL}[^\W\d_]+(?:['’-]{CAPITAL}[^\W\d_]+)*"
#: Titles before a name, and those that only a capitalised name follows, as they have other uses.
TITLES = ["Mr", "Mr.", "Mrs", "Mrs.", "Ms", "Ms.", "Dr.", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora"]
CAPITAL_TITLES = ["Dr", "Prof", "Prof.", *(t for word in ("г-н", "г-на", "г-ну", "г-жа", "г-жи", "г-же", "господин", "господина", "господину", "госпожа", "госпожи", "госпоже", "доктор", "доктора") for t in (word, word.capitalize()))]


def after(titles: list[str]) -> str:
    """Matches the place after one of the titles."""
    return "(?:" + "|".join(rf"(?<=\b{re.escape(title)} )" for title in titles) + ")"


#: What is looked for, in the order of preference where two kinds begin at the same place.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,}|xox[abp]-[A-Za-z0-9-]{10,})\b|(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])(?:[0-9A-Fa-f]{32,128})(?![0-9A-Za-z])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<!\d)(?:\d[ -]?){12,18}\d(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}|(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?![\w-])|(?<![\w+])\+\d{8,15}(?!\d)",
    "name": rf"(?<= )(?:{after(TITLES)}|(?={CAPITAL}){after(CAPITAL_TITLES)})[^\W\d_]+(?:['’-]{CAPITAL}[^\W\d_]+)*(?:{LAST})?|\b{FIRST}(?:-{FIRST})?{LAST}",
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
#: A secret written as a number, in either case.
HEX = re.compile(r"[0-9A-Fa-f]+")
#: Every entity holds one of these; texts without them are not searched.
HINT = re.compile(rf"\d|@|\b(?:{'|'.join(sorted({re.escape(t.rstrip('.')) for t in TITLES + CAPITAL_TITLES}))})\b|xox|sk-|gh[pousr]_|\b{FIRST}")
#: One word of a name.
WORD = re.compile(r"(?P<name>[^\W\d_]+)")


def passes_check_digit(digits: str) -> bool:
    """The checksum that card numbers satisfy."""
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def permuted(value: int, sizes: tuple[int, int], key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below the product of ``sizes`` that moves every number.

    A balanced network of keyed rounds scrambles the number, one is added, and the
    rounds are undone; a number that stays would have to equal its successor.
    """
    left, right = sizes

    def noise(step: int, half: int) -> int:
        return int.from_bytes(hmac.digest(key, f"{tweak}|{sizes}|{step}|{half}".encode(), "sha256"), "big")

    high, low = divmod(value, right)
    for step in range(0, 8, 2):
        high = (high + noise(step, low)) % left
        low = (low + noise(step + 1, high)) % right
    high, low = divmod((high * right + low + 1) % (left * right), right)
    for step in range(6, -1, -2):
        low = (low - noise(step + 1, high)) % right
        high = (high - noise(step, low)) % left
    return high * right + low


def exchanged(text: str, key: bytes, kind: str) -> str:
    """``text`` with its letters and digits permuted together; case and all other characters stay.

    Two different texts never get the same result.
    """
    lower = text.lower() if len(text.lower()) == len(text) else text
    spots = [(k, *PLACE[c]) for k, c in enumerate(lower) if c in PLACE]
    if not spots:
        return text
    value, sizes = 0, [1, 1]
    for k, (_, alphabet, number) in enumerate(spots):
        value = value * len(alphabet) + number
        sizes[k >= len(spots) // 2] *= len(alphabet)
    value = permuted(value, (sizes[0], sizes[1]), key, kind)
    found = list(text)
    for k, alphabet, _ in reversed(spots):
        value, number = divmod(value, len(alphabet))
        found[k] = alphabet[number].upper() if text[k] != lower[k] else alphabet[number]
    return "".join(found)


def refilled(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isascii() and c.isdigit() else c for c in text)


def person(name: str, key: bytes) -> str:
    """A name's surrogate word by word, so a surname alone keeps its surrogate."""
    def other(match: re.Match) -> str:
        word = match.group()
        names = LISTS.get(word.lower())
        if names:
            found = names[permuted(names.index(word.lower()), (1, len(names)), key, f"name|{names[0]}")]
            return found.upper() if word.isupper() else found.capitalize()
        found = exchanged(word, key, "name")
        # First names are surrogates of first names only.
        while found.lower() in LISTS:
            found = exchanged(found, key, "name")
        return found

    return WORD.sub(other, name)


@functools.lru_cache(maxsize=100_000)
def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one detected value."""
    if kind == "ip":
        number = functools.reduce(lambda total, part: total * 256 + int(part), value.split("."), 0)
        number = permuted(number, (1 << 16, 1 << 16), key, "ip")
        return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0))
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "card":
        # The issuer's first digit stays and the last one is computed.
        body = digits[0] + exchanged(digits[1:-1], key, "card")
        return refilled(value, next(body + d for d in "0123456789" if passes_check_digit(body + d)))
    if kind in ("phone", "ssn"):
        # The last ten digits identify a line, with or without its country code.
        own = min(10, len(digits))
        return refilled(value, digits[:-own] + exchanged(digits[-own:], key, kind))
    if kind == "iban":
        return value[:2] + exchanged(value[2:], key, kind)
    if kind == "secret" and HEX.fullmatch(value):
        half = len(value) // 2
        found = f"{permuted(int(value, 16), (16 ** half, 16 ** (len(value) - half)), key, 'hex'):0{len(value)}x}"
        return found.upper() if value.isupper() else "".join(c.upper() if old.isupper() else c for c, old in zip(found, value))
    if kind == "email":
        name, host = value.rsplit("@", 1)
        return f"{exchanged(name, key, kind)}@{host}"
    return person(value, key) if kind == "name" else exchanged(value, key, kind)


def entities(text: str) -> Iterator[re.Match]:
    """Personal data and secrets of a text, from left to right.

    Where a name is found, its capitalised words are names in the whole text.
    """
    if not HINT.search(text):
        return
    found = [m for m in PATTERN.finditer(text) if m.lastgroup != "card" or passes_check_digit(re.sub(r"[^0-9]", "", m.group()))]
    known = {word for m in found if m.lastgroup == "name" for word in WORD.findall(m.group()) if len(word) > 1 and word[0].isupper()}
    end = 0
    for match in [*found, None]:
        if known:
            yield from (m for m in WORD.finditer(text, end, match.start() if match else len(text)) if m.group() in known)
        if match:
            yield match
            end = match.end()


def replaced(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and kind, place and surrogate of each entity."""
    parts, found, end = [], [], 0
    for match in entities(text):
        value = surrogate(match.lastgroup, match.group(), key)
        parts += [text[end:match.start()], value]
        found.append({"kind": match.lastgroup, "start": match.start(), "surrogate": value})
        end = match.end()
    return "".join([*parts, text[end:]]) if found else text, found


def replace_private(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the replaced ``entities`` (kind, first character in the original, surrogate).

    Null and empty texts stay as they are and have no entities.  A column of ``docs``
    named ``entities`` is replaced.
    """
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("surrogate", pa.string())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [(None, []) if t is None else replaced(t, key) for t in batch.column("text").to_pylist()]
        return [pa.array([t for t, _ in rows], pa.string()), pa.array([e for _, e in rows], kinds)]

    order = [c for c in docs.columns if c != "entities"]
    return batches.add_columns(docs, {"text": "string", "entities": "array<struct<kind: string, start: bigint, surrogate: string>>"}, compute).select(*(F.col(f"`{c}`") for c in order), "entities")


def canonical(kind: str, value: str) -> str:
    """One form for all ways to write a value."""
    if kind in ("phone", "ssn", "card"):
        return re.sub(r"[^0-9]", "", value)[-10 if kind == "phone" else 0:]
    if kind == "ip":
        return ".".join(str(int(part)) for part in value.split("."))
    return value.lower() if kind in ("email", "name") or kind == "secret" and HEX.fullmatch(value) else value


def collisions(docs: DataFrame, key: bytes) -> DataFrame:
    """Surrogates that stand for more than one value, and values with more than one surrogate: none, if all is well.

    Values are compared by keyed hashes, so the result holds no personal data.
    """
    def run(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(batch_iter):
            pairs = {(m.lastgroup, hashlib.blake2b(canonical(m.lastgroup, m.group()).encode(), key=key[:64], digest_size=16).hexdigest(), canonical(m.lastgroup, surrogate(m.lastgroup, m.group(), key)))
                     for t in batch.column("text").to_pylist() if t for m in entities(t)}
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.string()) for c in zip(*pairs)] or [pa.array([], pa.string())] * 3, ["kind", "original", "surrogate"])

    pairs = docs.select("text").mapInArrow(run, "kind string, original string, surrogate string").distinct()
    met = [pairs.groupBy("kind", F.col(side).alias("value")).count().where("count > 1").withColumn("side", F.lit(side)) for side in ("surrogate", "original")]
    return met[0].unionByName(met[1])
