"""Secrets in texts, with weak parts of credentials linked to the parts that complete them.

Passwords, access keys and long hexadecimal strings are reported wherever they stand. A random
looking string or an account name alone proves nothing; it is reported only if a complementary
part (identifier, secret or endpoint) lies within ``scope`` characters. Spark finds those by an
interval join on cells of that width.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.llm.spans import SPANS, span_count, span_list
from coverledger.llm.tables import stored, text_rows

KINDS = ("assign", "access", "hex", "linked")
SCOPE_CHARS = 300

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]++")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")

# Roles of the parts of a credential.
IDENTIFIER, SECRET, ENDPOINT = range(3)
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.ASCII | re.IGNORECASE)
URL = re.compile(r"\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", re.IGNORECASE)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+(?![A-Za-z0-9+/_=-])")

PART = "struct<start: int, end: int, role: int, weak: boolean, in_endpoint: boolean>"


def base_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans of the kinds that are secrets on their own."""
    found = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if "=" in text or ":" in text else []
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(*m.span(), 2) for m in HEX.finditer(text)]


def _looks_random(word: str) -> bool:
    """Letters of both cases and digits, at least 3.5 bits a character."""
    if not (re.search("[0-9]", word) and re.search("[a-z]", word) and re.search("[A-Z]", word)):
        return False
    return -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values()) >= 3.5


def credential_parts(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int, bool, bool]]:
    """(start, end, role, weak, in_endpoint) of everything that can be part of a credential.

    Texts without a weak part have none, as nothing needs linking there. Weak parts inside an
    endpoint belong to it.
    """
    weak = [(*m.span(), IDENTIFIER, True) for m in ACCOUNT.finditer(text)] if "=" in text or ":" in text else []
    weak += [(*m.span(), SECRET, True) for m in RANDOM.finditer(text) if _looks_random(m[0])]
    if weak and base:
        taken = bytearray(len(text))
        for start, end, _ in base:
            taken[start:end] = b"\1" * (end - start)
        weak = [w for w in weak if 1 not in taken[w[0] : w[1]]]
    if not weak:
        return []
    strong = [(start, end, IDENTIFIER if kind == 1 else SECRET, False, False) for start, end, kind in base]
    endpoints = [m.span() for m in URL.finditer(text)]
    starts = [start for start, _ in endpoints]
    held = [(w, bisect_right(starts, w[0]) - 1) for w in weak]
    weak = [(*w, i >= 0 and w[0] < endpoints[i][1]) for w, i in held]
    return weak + strong + [(*span, ENDPOINT, False, False) for span in endpoints]


def _scan(batches):
    names = ("start", "end", "role", "weak", "in_endpoint")
    for batch in batches:
        spans, parts = [], []
        for text in batch.column("text").to_pylist():
            base = base_secrets(text or "")
            spans.append([{"start": a, "kind": k, "end": b} for a, b, k in base])
            parts.append([dict(zip(names, p)) for p in credential_parts(text or "", base)])
        span = pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")])
        part = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("role", pa.int32()), ("weak", pa.bool_()), ("in_endpoint", pa.bool_())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(parts, pa.list_(part))],
            ["doc_id", "base", "parts"],
        )


def linked_parts(parts: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Weak parts (row, start, end) with a part of another role at most ``scope`` characters away.

    ``parts`` has row, start, end, role, weak and in_endpoint. A piece of a link needs more than a
    link to complete it, or every link with a random piece would be reported. Parts of a role are reduced to the first and
    the last of each cell, so the join stays linear in the number of parts.
    """
    cell = F.floor(F.col("start") / scope)
    anchors = parts.groupBy("row", cell.alias("cell"), F.col("role").alias("other")).agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    # A long secret reaches over several cells.
    cells = F.sequence(cell - 1, F.floor(F.col("end") / scope) + 1)
    near = parts.where("weak").withColumn("cell", F.explode(cells))
    gaps = [F.abs(F.col(a) - F.col(b)) for a in ("first", "last") for b in ("start", "end")]
    return (
        near.join(anchors, ["row", "cell"])
        .where((F.col("other") != F.col("role")) & ~(F.col("in_endpoint") & (F.col("other") == ENDPOINT)))
        .where(F.least(*gaps) <= scope)
        .select("row", "start", "end").distinct()
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_linked.

    ``spans`` lists all findings as kind:start:end; base_sha256 is the hash of that list without
    the linked ones. Null and empty texts have no findings. Repeated rows and ids keep a row each;
    null ids are kept. An empty table gives an empty result. Other columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col)
    kind = dict(rows.dtypes)["doc_id"]
    found = stored(
        rows.mapInArrow(_scan, f"doc_id {kind}, base {SPANS}, parts array<{PART}>")
        .withColumn("row", F.monotonically_increasing_id()),
        "secrets",
    )
    linked = (
        linked_parts(found.select("row", F.inline("parts")), scope).groupBy("row")
        .agg(F.collect_list(F.struct(F.col("start"), F.lit(3).alias("kind"), F.col("end"))).alias("linked"))
    )
    extra = F.coalesce("linked", F.array().cast(SPANS))
    return found.join(linked, "row", "left").select(
        "doc_id",
        *[span_count(F.col("base"), i).alias(f"n_{name}") for i, name in enumerate(KINDS[:3])],
        F.sha2(span_list(F.col("base"), KINDS), 256).alias("base_sha256"),
        span_list(F.concat("base", extra), KINDS).alias("spans"),
        F.size(extra).cast("long").alias("n_linked"),
    )
