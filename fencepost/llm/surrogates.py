"""Personal data replaced by surrogates of the same type.

E-mail addresses, phone numbers, IP addresses, card and account numbers, access
tokens, and names are found in every text.  A name follows a form of address or
begins with a listed first name; its parts are then found in the whole text, also
where they stand alone.  Each is replaced by a surrogate that depends on a secret
key and on the value alone, so the same person or account stays the same across
documents (coreference).

A surrogate keeps its type and format: letters stay letters of the same script
and case, vowels stay vowels, digits stay digits, punctuation stays, a card
number that passes its check digit still does, and a first name is replaced by
one of the same gender.  Replacement is a keyed permutation of all values of one
format, so two values never get the same surrogate.  ``collisions`` checks that
over a whole table.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.sources.tables import table

#: First names by gender; a name is replaced by another one of its own list.
FIRST_NAMES = (
    "Alice Anna Camille Carmen Chloe Claire Clara Elena Emily Emma Hannah Ingrid Isabel Julia Laura Lena Lucia Maria Marie Mary Nina Olivia Sarah Sofia Sophie Susan".split(),
    "Adam Antonio Carlos Charles Daniel David Diego Erik Felix Hans Henri Jack James John Jonas Jorge Juan Karl Louis Lucas Martin Michael Paul Peter Robert Thomas".split(),
)
FORMS_OF_ADDRESS = "Mr Mrs Ms Miss Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Mx Mlle Mademoiselle Fräulein Dr Dra Doctor Prof Professor Sir Dame".split()
#: Small words within surnames, which stay.
PARTICLES = set("da de del della den der di du la le van von zu".split())
#: Letters and digits that replace one another.
CLASSES = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "çñ", "ÇÑ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЫЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)
CLASS_OF = {c: letters for letters in CLASSES for c in letters}
HEX = ("0123456789abcdef", "0123456789ABCDEF")
ROUNDS = 6

EMAIL = re.compile(r"[\w.+-]*[\w+-]@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}")
DIGIT_OR_AT = re.compile(r"[0-9@]")
TOKEN = re.compile(r"(?<!\w)(?=\w*[0-9])(?:[0-9a-f]{24,}|[0-9A-F]{24,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})(?!\w)")
ADDRESS = re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)", re.ASCII)
# A number ends where an IP address follows it.
NUMBER = re.compile(rf"(?<![\w.])(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)[ .-]?)?\d(?:(?: (?!{ADDRESS.pattern})|[.-])?\d){{6,18}}(?!\w|\.\d)", re.ASCII)
LISTED = {name for names in FIRST_NAMES for name in names}
NAME_SIGNS = (*FORMS_OF_ADDRESS, *sorted(LISTED))
BEFORE_NAME = re.compile(rf"\b(?:(?:(?:{'|'.join(FORMS_OF_ADDRESS)})\b\.? +)+|(?=(?:{'|'.join(sorted(LISTED))})\b))")
#: An initial that more follows, or a word, also one like O'Neil.
NAME_PART = re.compile(r"[^\W\d_]\.?(?=[ -][^\W\d_])|[^\W\d_]{2,}|[^\W\d_]['’][^\W\d_]{2,}")
NAME_PARTS = 5


def permuted(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation of all lists with ``values[i] < sizes[i]``: a Feistel network over two halves."""
    if len(values) == 1:
        shift = blake2b(f"{kind}:{sizes[0]}".encode(), key=key, digest_size=4).digest()
        return [(values[0] + 1 + int.from_bytes(shift, "big") % max(1, sizes[0] - 1)) % sizes[0]]
    values = list(values)
    for turn in range(ROUNDS):
        fixed = f"{kind}:{turn}:{sizes}:{values[turn % 2 :: 2]}".encode()
        changed = range(1 - turn % 2, len(values), 2)
        noise = b"".join(blake2b(fixed, key=key, salt=k.to_bytes(4, "big")).digest() for k in range(1 + len(changed) // 32))
        for n, i in enumerate(changed):
            values[i] = (values[i] + int.from_bytes(noise[2 * n : 2 * n + 2], "big")) % sizes[i]
    return values


def reshaped(text: str, key: bytes, kind: str, classes: dict[str, str] = CLASS_OF) -> str:
    """``text`` with every letter and digit replaced within its class."""
    places = [i for i, c in enumerate(text) if c in classes]
    if not places:
        return text
    letters = [classes[text[i]] for i in places]
    shape = "".join("*" if c in classes else c for c in text)
    new = permuted([of.index(text[i]) for i, of in zip(places, letters)], [len(of) for of in letters], key, f"{kind}:{shape}")
    out = list(text)
    for i, of, v in zip(places, letters, new):
        out[i] = of[v]
    return "".join(out)


def check_digit(digits: str) -> int:
    """The digit that completes ``digits`` to a valid card number."""
    doubled = (int(c) * (2 - k % 2) for k, c in enumerate(reversed(digits)))
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def email(value: str, key: bytes) -> str:
    name, _, host = value.rpartition("@")
    site, _, top = host.rpartition(".")
    return f"{reshaped(name, key, 'mailbox')}@{reshaped(site, key, 'site')}.{top}"


def address(value: str, key: bytes) -> str:
    return ".".join(map(str, permuted([int(x) for x in value.split(".")], [256] * 4, key, "address")))


def token(value: str, key: bytes) -> str:
    letters = next((h for h in HEX if len(value) >= 24 and all(c in h for c in value)), None)
    return reshaped(value, key, "token", dict.fromkeys(letters, letters)) if letters else value[:2] + reshaped(value[2:], key, "account")


def number(value: str, key: bytes) -> str:
    """Phone and card numbers; a country code stays, and so does the relation of a card's last digit to the rest."""
    if value[0] == "+":
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return code + reshaped(value[len(code) :], key, f"phone{code}")
    digits = [i for i, c in enumerate(value) if c.isdigit()]
    if len(digits) < 13:
        return reshaped(value, key, "phone")
    last = digits[-1]
    plain = lambda s: "".join(c for c in s if c.isdigit())
    body = reshaped(value[:last], key, "card" + value[last + 1 :])
    beyond = int(value[last]) - check_digit(plain(value[:last]))
    return f"{body}{(check_digit(plain(body)) + beyond) % 10}{value[last + 1 :]}"


def name(value: str, key: bytes) -> str:
    """First names within their gender's list; other names keep their script, length and capitals."""
    parts = re.split(r"([ -])", value)
    for k in range(0, len(parts), 2):
        if parts[k] in PARTICLES:
            continue
        own = next((g for g, names in enumerate(FIRST_NAMES) if parts[k] in names), None)
        if own is None:
            parts[k] = reshaped(parts[k], key, "surname")
            while parts[k] in LISTED:  # the permutation goes on until it leaves the listed names, so none is hit twice
                parts[k] = reshaped(parts[k], key, "surname")
        else:
            names = FIRST_NAMES[own]
            parts[k] = names[permuted([names.index(parts[k])], [len(names)], key, f"first{own}")[0]]
    return "".join(parts)


KINDS = (("email", EMAIL, email), ("token", TOKEN, token), ("address", ADDRESS, address), ("number", NUMBER, number))


def names(text: str) -> set[tuple[int, int]]:
    """(start, end) of names, and of their parts wherever these stand in the text."""
    found, parts = set(), set()
    for hit in BEFORE_NAME.finditer(text):
        at = end = hit.end()
        for _ in range(NAME_PARTS):
            part = NAME_PART.match(text, at)
            if not part or not (part[0][0].isupper() or part[0] in PARTICLES):
                break
            if part[0][0].isupper():
                end = part.end()
                if part[0][1:].strip("."):
                    parts.add(part[0])
            at = part.end() + 1
            if text[at - 1 : at] not in (" ", "-"):
                break
        if end > hit.end():
            found.add((hit.end(), end))
    for part in parts - LISTED:
        at = text.find(part)
        while at >= 0:
            end = at + len(part)
            if not (text[at - 1 : at].isalnum() or text[end : end + 1].isalnum()):
                found.add((at, end))
            at = text.find(part, end)
    return found


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each entity, in order and without overlap."""
    found: list[tuple[int, int, str]] = []
    if DIGIT_OR_AT.search(text):
        for kind, pattern, _ in KINDS:
            if kind == "email":
                for at in re.finditer("@", text):
                    low = at.start()
                    while low and (text[low - 1].isalnum() or text[low - 1] in "_.+-"):
                        low -= 1
                    hit = EMAIL.match(text, low)
                    if hit:
                        found.append((*hit.span(), kind))
            else:
                found += [(*hit.span(), kind) for hit in pattern.finditer(text)]
    if any(sign in text for sign in NAME_SIGNS):
        found += [(start, end, "name") for start, end in names(text)]
    rank = {kind: k for k, (kind, _, _) in enumerate(KINDS)}
    chosen: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(set(found), key=lambda e: (e[0], rank.get(e[2], 9), -e[1])):
        if not chosen or start >= chosen[-1][1]:
            chosen.append((start, end, kind))
    return chosen


REPLACE = {kind: make for kind, _, make in KINDS} | {"name": name}


def replaced(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and (kind, value, surrogate) of each entity."""
    out, done, last = [], [], 0
    for start, end, kind in entities(text):
        value = text[start:end]
        new = REPLACE[kind](value, key)
        done.append((kind, value, new))
        out += [text[last:start], new]
        last = end
    return ("".join([*out, text[last:]]) if done else text), done


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text_col``; all else stays, row by row.

    ``count_col`` adds the number of replaced entities.  Null texts stay null
    and have none.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()
    shaped = docs if count_col is None else docs.withColumn(count_col, F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            results = [(None, ()) if t is None else replaced(t, secret) for t in (v.as_py() for v in batch.column(at))]
            batch = batch.set_column(at, text_col, pa.array([text for text, _ in results], batch.column(at).type))
            if count_col is not None:
                batch = batch.set_column(batch.schema.get_field_index(count_col), count_col, pa.array([len(done) for _, done in results], pa.int32()))
            yield batch

    return shaped.mapInArrow(run, shaped.schema)


def entity_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Each distinct entity of ``docs`` with its surrogate: ``kind``, ``value``, ``surrogate``."""
    secret = blake2b(key.encode(), digest_size=32).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted({hit for t in batch.column(0) for hit in replaced(t.as_py() or "", secret)[1]})
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else ((), (), ()))], ["kind", "value", "surrogate"])

    return docs.select(text_col).mapInArrow(run, "kind string, value string, surrogate string").distinct()


def collisions(found: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one value of a kind; none, if all is well."""
    return found.groupBy("kind", "surrogate").agg(F.count_distinct("value").alias("n_values")).where("n_values > 1")


def replaced_safely(docs: DataFrame, key: str | None = None, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``with_surrogates`` after a check of the whole table for collisions.

    Without a key, one is drawn for this run: surrogates then agree across the
    table, but not with those of other runs.
    """
    key = key or secrets.token_hex(32)
    if not collisions(entity_surrogates(docs, key, text_col)).isEmpty():
        raise ValueError("two values share a surrogate; choose another key")
    return with_surrogates(docs, key, text_col, count_col)


def document_surrogates(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced, and how many entities it held."""
    return replaced_safely(table(spark, folder, "documents").select("doc_id", "text"), key, count_col="n_entities")
