"""Personal data in texts: exact patterns, and a chain model for the forms that they miss.

The patterns find e-mail addresses, IPv4 addresses, payment cards and international phone numbers.
A conditional random field over the shapes of words adds what they don't cover, such as national phone
numbers, national ids and bank accounts.  It is trained from a small table of labelled sentences.

Personal data of these kinds contain a digit or an at sign, so the field tags only words that do; all
others are outside.  That makes each run of such words a chain of its own, and texts without any need
no search at all.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.chain_model import ChainModel, best_tags, fit
from keelson.llm.frames import read

#: Kinds that the patterns find, in the order in which they are listed, then those of the model alone.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "national_id", "account")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that card numbers have."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """What the exact patterns find, as (kind, start, end), in order."""
    spans = list(_emails(text))
    for found in _IP.finditer(text):
        if all(map(_is_byte, found.group().split("."))):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", found.group())
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", found.group())) <= 15:
            spans.append(("phone", *found.span()))
    return in_order(spans)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# ------------------------------------------------------------------------------- labelled sentences
#: Made-up sentences.  [kind ...] marks personal data, # stands for any digit, and ~ for a last digit
#: that makes the number pass the card check.
SENTENCES = """
call me on [phone (###) ###-####] after six
you can reach her at [phone ###-###-####] or by mail
phone [phone ### ### ####] and ask for the office
tel. [phone 0## #######] in the morning
his number is [phone (0###) ######] at work
my mobile [phone 07### ######] is always on
fax [phone (###) ###-####] or write to [email a.b#@mail#.example.com]
send it to [email jo#@example.com] please
ping [email x_##@post.example.org] and [email y##@example.net] today
the login came from [ip ##.###.##.#] last night
blocked [ip 1##.1#.1##.##] for an hour
paid with card [card 4###############~] yesterday
card [card 4### #### #### ###~] expires soon
the ssn [national_id ###-##-####] is on the form
her social security number is [national_id ###-##-####] as stated
insurance number [national_id ### ## ####] was checked
iban [account DE## #### #### #### #### ##] for the rent
transfer to [account FR## #### #### #### #### ####] by friday
account [account GB##ABCD##############] was closed
order ######## was sent on 20##-0#-1# by post
invoice no. ####-#### of 1#.0#.20## is open
reference 9###############0 belongs to the parcel
id ################ of the record in the table
see page ### and table #.# for the figures
it rose by #.#% to ###,### in 19## and 20##
version #.#.# and build ##### fix it
meet at ##:## on the ##th or at ##:##
token = "a#b##c###d#e##f####a##b#c###d##e#f###" is secret
key "##f#a###c#b##d####e##a#f##b###c#d##e#" was rotated
room ### costs $###.## a night
from #### to #### it had ## ### members
the score was ##-## after ### minutes
isbn 978-#-##-######-# has ### pages
@user## wrote #### words on ##/##/20##
set x##=## and y#=#### in the file
""".strip().split("\n")
_MARKED_SPAN = re.compile(r"\[(\w+) ([^]]*)\]")


def labelled_sentences(copies: int = 12, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """The labelled table: every sentence with several random fillings, and its spans."""
    draw = random.Random(seed)
    table = []
    for _ in range(copies):
        for sentence in SENTENCES:
            filled = re.sub("#", lambda _: str(draw.randrange(10)), sentence)
            while "~" in filled:
                head, tail = filled.split("~", 1)
                number = _NOT_DIGIT.sub("", head[head.rindex("[card") :])
                filled = head + next(d for d in "0123456789" if passes_luhn(number + d)) + tail
            text, spans, end = "", [], 0
            for found in _MARKED_SPAN.finditer(filled):
                text += filled[end : found.start()]
                spans.append((found[1], len(text), len(text) + len(found[2])))
                text, end = text + found[2], found.end()
            table.append((text + filled[end:], spans))
    return table


# ------------------------------------------------------------------------------------------- words
_SPACE = " \t\n\x0b\x0c\r"
#: A word with a digit or an at sign.  Each word is tried once, at its start.
_MARKED_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_RUNS = re.compile(r"[0-9]+|[a-z]+|[A-Z]+|[^\x00-\x7f]+")
_OPENING, _CLOSING = "\"'<[", "\"'>],;:!?."
_NEAR = 48


def _shape(word: str) -> str:
    """Letters as a or A, digits as how many there are in a row, all other marks as they are."""
    def short(run: re.Match) -> str:
        first = run.group()[0]
        return str(min(len(run.group()), 20)) if first.isdigit() else "a" if first.islower() else "A"

    return _RUNS.sub(short, word[:64].strip(_OPENING + _CLOSING))[:24]


def _checks(word: str) -> str:
    """Which rules of number formats the word keeps."""
    digits = _NOT_DIGIT.sub("", word[:64])
    card = 14 <= len(digits) <= 19 and passes_luhn(digits)
    address = word.count(".") == 3 and all(map(_is_byte, _NOT_DIGIT.sub(".", word).strip(".").split(".")))
    return f"{min(len(digits), 20)} {card} {address} {'@' in word}"


@dataclass
class _Chains:
    """Runs of neighbouring marked words of several texts."""

    names: list[list[str]]
    lengths: list[int]
    places: list[tuple[int, int, int]]  # text, start, end


def _chains(texts: Iterable[str | None]) -> _Chains:
    out = _Chains([], [], [])
    for number, text in enumerate(texts):
        end = None
        for found in _MARKED_WORD.finditer(text or ""):
            start = found.start()
            if end is None or text[end:start].strip(_SPACE):
                out.lengths.append(0)
                before = text[max(0, start - _NEAR) : start].lower().split()[-2:]
            end = found.end()
            out.lengths[-1] += 1
            shape = _shape(found.group())
            cues = [f"cue {x.strip(_OPENING + _CLOSING)}" for x in before]
            out.names.append([f"shape {shape}", f"check {_checks(found.group())}", *cues, *[""] * (2 - len(cues))])
            out.places.append((number, start, end))
    at = 0
    for length in out.lengths:
        shapes = ["", *(x[0] for x in out.names[at : at + length]), ""]
        for i in range(length):
            out.names[at + i] += [f"before {shapes[i]}", f"after {shapes[i + 2]}"]
        at += length
    return out


@dataclass
class PersonalDataModel:
    """The trained field and the numbers of its features."""

    chain: ChainModel
    features: dict[str, int]

    def spans(self, texts: list[str | None]) -> list[list[Span]]:
        """What the field finds in each text."""
        chains, out = _chains(texts), [[] for _ in texts]
        if not chains.places:
            return out
        numbers = np.array([[self.features.get(x, 0) for x in names] for names in chains.names])
        tags = best_tags(self.chain, numbers, np.array(chains.lengths))
        for (text, start, end), tag in zip(chains.places, tags.tolist(), strict=True):
            if tag % 2:
                out[text].append((KINDS[tag // 2], start, end))
            elif tag:
                kind, begun, _ = out[text][-1]
                out[text][-1] = (kind, begun, end)
        return [[_trimmed(texts[i], s) for s in spans] for i, spans in enumerate(out)]


def _trimmed(text: str, span: Span) -> Span:
    """The span without the quotes and stops around it."""
    kind, start, end = span
    while start < end - 1 and text[start] in _OPENING:
        start += 1
    while end > start + 1 and text[end - 1] in _CLOSING:
        end -= 1
    return kind, start, end


def train(table: Iterable[tuple[str, list[Span]]]) -> PersonalDataModel:
    """Fit the field to texts with their spans.

    Tag 0 is outside; a kind's first word has tag 2 * kind + 1, further ones 2 * kind + 2.
    """
    table = list(table)
    chains = _chains(text for text, _ in table)
    features = {"": 0}
    for names in chains.names:
        for name in names:
            features.setdefault(name, len(features))
    numbers = np.array([[features[x] for x in names] for names in chains.names])
    tags = []
    for text, start, end in chains.places:
        inside = [s for s in table[text][1] if s[1] < end and start < s[2]]
        first = inside and start <= inside[0][1]
        tags.append(2 * KINDS.index(inside[0][0]) + (1 if first else 2) if inside else 0)
    n = 2 * len(KINDS) + 1
    allowed = np.array([[b % 2 == 1 or b == 0 or a in (b, b - 1) for b in range(n)] for a in range(n)])
    chain = fit(numbers, np.array(chains.lengths), np.array(tags), allowed, allowed[0])
    return PersonalDataModel(chain, features)


# --------------------------------------------------------------------------------------- documents
def all_spans(model: PersonalDataModel, texts: list[str | None]) -> Iterator[tuple[list[Span], list[Span]]]:
    """Of each text the spans of the patterns, and all spans; the model's never overlap the others."""
    for text, more in zip(texts, model.spans(texts), strict=True):
        exact = pattern_spans(text or "")
        new = [m for m in more if not any(m[1] < e[2] and e[1] < m[2] for e in exact)]
        yield exact, in_order(exact + new)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """doc_id, ``exact`` and ``spans``: arrays of kind, start and end, in code points, end exclusive.

    Texts are searched whole.  Every row of the input gives a row; a null text holds nothing, and equal
    texts have equal spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    array = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    names = ("kind", "start", "end")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(all_spans(shared.value, batch.column("text").to_pylist()))
            rows = [[[dict(zip(names, s, strict=True)) for s in spans] for spans in row] for row in found]
            columns = [pa.array([row[i] for row in rows], array) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "exact", "spans"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    # Texts without a digit or an at sign need not reach Python.
    text = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text")
    return docs.select("doc_id", text).mapInArrow(search, f"doc_id {kind}, exact {spans}, spans {spans}")


def redact(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets.

    Overlapping spans are replaced as one, by the kind of the first.  All columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            out = []
            for text, (_, spans) in zip(texts, all_spans(shared.value, texts), strict=True):
                parts, end = [], 0
                for kind, start, stop in spans:
                    if start >= end:
                        parts += [text[end:start], f"[{kind}]"]
                    end = max(end, stop)
                out.append(None if text is None else "".join([*parts, text[end:]]))
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read(spark, folder, "documents"), train(labelled_sentences()))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.col("exact.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in PATTERN_KINDS]
    exact_hash = F.sha2(joined("exact"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, exact_hash, joined("spans").alias("spans"))
