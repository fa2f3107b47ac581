"""Secret scan: passwords, keys and tokens in texts, as spans, and their redaction."""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from functools import lru_cache, partial

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrate.llm.texts import DOCUMENTS, LOWER, map_texts
from callrate.sources.files import read_table

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_RUN = 16
MARK_HEX = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
HEX = re.compile(rf"[0-9a-f]{{{HEX_RUN},}}")


def crc_matches(match: re.Match) -> bool:
    """Whether a token's last six characters are the base-62 CRC-32 of its random part."""
    body, given = match[1], match[2]
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == given


def header_decodes(match: re.Match) -> bool:
    """Whether a web token's first part is a JSON header that names its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(match[1] + "=" * (-len(match[1]) % 4)))
    except (ValueError, binascii.Error):
        return False
    return isinstance(header, dict) and "alg" in header


def key_decodes(match: re.Match) -> bool:
    """Whether a private key block holds base-64 data."""
    try:
        return len(base64.b64decode("".join(match[1].split()), validate=True)) >= 32
    except (ValueError, binascii.Error):
        return False


# Kind: the lower-case keywords it can start with, its pattern from there, and the check a match has to pass.
# The order is the order of kinds that start at the same place.
KINDS = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        lambda match: len(match[2]) >= 12,
    ),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 18),
    "hex": ((), HEX, None),
    "github": (
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
        crc_matches,
    ),
    "npm": (("npm_",), re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), crc_matches),
    "jwt": (("eyj",), re.compile(r"(eyJ[A-Za-z0-9_-]+)\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*"), header_decodes),
    "private_key": (
        ("-----begin",),
        re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]*PRIVATE KEY-----"),
        key_decodes,
    ),
}
BASE_KINDS = ("assign", "access", "hex")
# A web token's parts. If none starts at one place of such a run, none starts later in it: what follows it is the same.
TOKEN_RUN = re.compile(r"eyJ[A-Za-z0-9_-]*")


@lru_cache(1)
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (keywords, _, _) in KINDS.items():
        for word in keywords:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in code points, by start, then kind; of one kind none overlap.

    A kind's pattern is tried only where one of its keywords starts, from left
    to right and never inside its previous match.
    """
    data = text.encode()
    found = []
    reached = dict.fromkeys(KINDS, 0)
    hits = [(end + 1 - n, kind) for end, (kind, n) in keyword_automaton().iter(data.translate(LOWER).decode())]
    for start, kind in sorted(hits):
        _, pattern, check = KINDS[kind]
        if start < reached[kind]:
            continue
        if match := pattern.match(text, start):
            reached[kind] = match.end()
            if check(match):
                found.append((kind, start, match.end()))
        elif kind == "jwt" and (run := TOKEN_RUN.match(text, start)):
            reached[kind] = run.end()
    if b"x" * HEX_RUN in data.translate(MARK_HEX):
        found += [("hex", *match.span()) for match in HEX.finditer(text)]
    order = list(KINDS)
    return sorted(found, key=lambda span: (span[1], order.index(span[0])))


def scan_text(text: str) -> tuple[list[dict]]:
    return ([{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text)],)


def redact_text(text: str, mask: str) -> str:
    """The text with every stretch covered by a secret replaced by ``mask``."""
    kept, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            kept += [text[done:start], mask]
        done = max(done, end)
    return "".join(kept) + text[done:]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of each text: ``id, spans array<struct<kind, start, end>>``.

    An Aho-Corasick automaton finds keywords in the whole text, anchored
    patterns read the secret from there, and kinds with an embedded checksum or
    encoding are kept only when it holds. Offsets count code points, ends are
    exclusive.

    One row per input row. A null or empty text has no spans; repeated rows
    give repeated results; a null id is kept.
    """
    spans = "spans array<struct<kind:string,start:bigint,end:bigint>>"
    return map_texts(docs, partial(map, scan_text), spans, id_col, text_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; all rows and columns stay, null texts too."""
    redact = F.pandas_udf(
        lambda texts: texts.map(lambda text: redact_text(text, mask), na_action="ignore"), "string"
    )
    return docs.withColumn(text_col, redact(F.col(text_col)))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: secrets of every document, counted by kind, with all spans."""
    found = scan_secrets(read_table(spark, data_dir, DOCUMENTS))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
