"""Licence scan: which licences a text names, and how restrictive they are together."""

from __future__ import annotations

import re
from functools import lru_cache, partial

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.llm.texts import DOCUMENTS, map_texts
from callrate.sources.files import read_table

# Phrases every scan reports, with their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Further notices, as words of a licence's usual wording, and the licence each one names.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "isc license": "isc",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc0 1 0": "cc0-1.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "cc by nc nd 4 0": "cc-by-nc-nd-4.0",
    "all rights reserved": "all-rights-reserved",
}
RESERVED = "all-rights-reserved"
TAG = "spdx license identifier"

# How much a licence family restricts reuse, from 0 (not at all) to 1; the longest prefix of a label counts.
RESTRICTION = {
    "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "apache": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "bsl": 0.1, "cc-by": 0.1,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.4, "cc-by-sa": 0.5,
    "gpl": 0.7, "agpl": 0.8,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "licenseref": 0.9, "all-rights-reserved": 1.0,
}
# Any other licence that an identifier tag names: as for "licenseref", its terms have to be read before reuse.
OTHER_RESTRICTION = 0.9
# An exception to a licence ("with") loosens it to this at most.
WITH_EXCEPTION = 0.4

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
SEPARATORS = bytes(
    32 if b < 0x30 or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F else b + 32 * (65 <= b <= 90)
    for b in range(256)
)
TAG_LINE = re.compile(r"spdx-license-identifier:([^\n]*)", re.ASCII | re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
# Names with a digit or several capitals are identifiers wherever they stand; others could be prose.
IDENTIFIER = re.compile(r"(?=.*[A-Za-z])(?:.*[0-9]|.*[A-Z].*[A-Z])")


def restriction(label: str) -> float | None:
    """The restriction of a licence label, or None when its family is not known."""
    known = [family for family in RESTRICTION if label == family or label.startswith((family + "-", family + "+"))]
    return RESTRICTION[max(known, key=len)] if known else None


def names_licence(tokens: list[str], i: int) -> bool:
    """Whether token ``i`` of an expression is the identifier of a licence whose family is not known.

    A plain word such as ``curl`` is one when no other word follows it, unless
    it comes after an operator in small letters, as in "MIT and others".
    """
    if IDENTIFIER.match(tokens[i]):
        return True
    following = tokens[i + 1].lower() if i + 1 < len(tokens) else ""
    ends = following in PRECEDENCE or not any(map(str.isalnum, following))
    return tokens[i][0].isalpha() and ends and not (i and tokens[i - 1] in PRECEDENCE)


def evaluate(tokens: list[str]) -> tuple[float, list[str]] | None:
    """Restriction and licences of an expression such as ``(mit or gpl-2.0) and apache-2.0``.

    A shunting-yard parser: "with" binds closest, then "and", then "or". A
    choice ("or") is as strict as its mildest side, a combination ("and") as
    its strictest. A licence of no known family counts ``OTHER_RESTRICTION``.
    Reading stops at the first token that cannot follow, so prose after an
    expression is harmless; None when no whole expression stands at the start.
    """
    values: list[float] = []
    operators: list[str] = []
    labels: list[str] = []
    done: tuple[float, int] | None = None

    def apply(operator: str, stack: list[float]) -> None:
        right, left = stack.pop(), stack.pop()
        stack.append(min(left, right) if operator != "and" else max(left, right))

    operand_next = True
    for i, token in enumerate(map(str.lower, tokens)):
        if operand_next:
            if token == "(":
                operators.append(token)
                continue
            token = token.rstrip(".-")  # the end of a sentence or comment
            if not token or token in PRECEDENCE or token == ")":
                break
            exception = bool(operators) and operators[-1] == "with"
            level = WITH_EXCEPTION if exception else restriction(token)
            if level is None and names_licence(tokens, i):
                level = OTHER_RESTRICTION
            if level is None:
                break
            if not exception:
                labels.append(re.sub(r"(-only|-or-later|\+)$", "", token))
            values.append(level)
            operand_next = False
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                apply(operators.pop(), values)
            operators.append(token)
            operand_next = True
            continue
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply(operators.pop(), values)
            operators.pop()
        else:
            break
        if "(" not in operators:
            rest = values.copy()
            for operator in reversed(operators):
                apply(operator, rest)
            done = rest[0], len(labels)
    return done and (done[0], labels[: done[1]])


@lru_cache(1)
def phrase_automaton() -> ahocorasick.Automaton:
    """Every phrase between spaces, so that only whole words match."""
    automaton = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str) -> tuple[int, list[dict], float]:
    """Number of words, the licences found, and the restriction score of one text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    """
    words = text.encode().translate(SEPARATORS).split()
    line = f" {b' '.join(words).decode()} "
    hits = [(end + 1 - len(phrase) - 2, end, phrase) for end, phrase in phrase_automaton().iter(line)]
    if not hits:
        return len(words), [], 0.0
    found: list[dict] = []
    stated: list[tuple[int, int, str]] = []
    tags = [evaluate(TOKEN.findall(tag[1])) for tag in TAG_LINE.finditer(text)] if any(h[2] == TAG for h in hits) else []
    tags = [value for value in tags if value]
    word = at = 0
    for start, end, phrase in sorted(hits, key=lambda hit: (hit[0], -hit[1])):
        if phrase == TAG:
            continue
        word, at, length = word + line.count(" ", at, start), start, phrase.count(" ") + 1
        base = phrase in BASE_PHRASES
        label = BASE_PHRASES[phrase] if base else NOTICES[phrase]
        found.append({"label": label, "base": base, "word": word, "n_words": length})
        if not stated or word + length > stated[-1][1]:  # a notice inside a longer one states nothing more
            stated.append((word, word + length, label))
    # Beside a licence, reserved rights are what the licence leaves: most notices of free licences have both.
    granted = [statement for statement in stated if statement[2] != RESERVED]
    stated = granted if granted or tags else stated
    expressions: list[list[str]] = []
    last = None
    for start, end, label in stated:
        between = words[last:start] if last is not None and start - last <= 4 else []
        joined = next((w.decode() for w in between if w in (b"or", b"and")), None)
        if joined:
            expressions[-1] += [joined, label]
        else:
            expressions.append([label])
        last = end
    scores = [value[0] for tokens in expressions if (value := evaluate(tokens))]
    for level, labels in tags:
        scores.append(level)
        found += [{"label": label, "base": False, "word": None, "n_words": None} for label in labels]
    return len(words), found, max(scores, default=0.0)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named by each text: ``id, n_words, found array<struct<label, base, word, n_words>>, score``.

    An Aho-Corasick automaton finds identifier tags and notice phrases in the
    words of the whole text; licences joined by "or", "and" or "with", in a tag
    or between notices, are evaluated as one expression. ``word`` is the index
    of a notice's first word (null for licences read from a tag). ``score`` is
    the restriction of the strictest statement, 0 without any; "all rights
    reserved" counts only where no licence is named. Tags may name any
    licence; one of no known family counts as ``OTHER_RESTRICTION``.

    One row per input row. A null or empty text has no words and no licences;
    repeated rows give repeated results; a null id is kept.
    """
    return map_texts(
        docs,
        partial(map, scan_text),
        "n_words bigint, found array<struct<label:string,base:boolean,word:bigint,n_words:int>>, score double",
        id_col,
        text_col,
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: licence labels of every document, with the places of the base phrases."""
    found = scan_licences(read_table(spark, data_dir, DOCUMENTS))
    base = F.filter("found", lambda x: x["base"])

    def labels(rows: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(rows["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        "score",
    )
