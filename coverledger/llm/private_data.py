"""Personal data in texts, and the words next to it that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. A word can reveal
such an entity as well as the entity itself: if it stands next to the entity again and again and
hardly anywhere else, it carries almost all of the entity's information. Corpus counts measure
the share of the entity's information content that the word discloses,

    1 - log(n_word / n_near) / log(n_all / n_entity),

with the numbers of places that hold the word, hold it near the entity, hold any word, and hold
any word near the entity. Near the entity, words that disclose at least ``generalise_at`` are to
be generalised, and those from ``remove_at`` on removed.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect, bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.llm.filters import code_filter, passes
from coverledger.llm.spans import SPANS, span_count, span_list
from coverledger.llm.tables import stored, text_rows
from coverledger.llm.words import mix, text_buffer, text_slices, word_hashes

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")
GENERALISE_AT, REMOVE_AT = 0.9, 0.98
MIN_CONTEXTS = 3
NEAR_WORDS = 5

# Each takes a whole run of possible characters, so no text is scanned twice.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x09-\x0d\x20]++")
SIGNS = np.zeros(256, bool)
SIGNS[[*range(48, 58), 64]] = True

PLACES = "array<struct<entity: long, word: long, context: long, start: int, end: int>>"


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_entities(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the entities that their form gives away."""
    found = []
    if "@" in text:
        found += [(*m.span(), 0) for m in EMAIL.finditer(text) if m[1]]
    for m in IP.finditer(text):
        if m[2] and all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m.groups()):
            found.append((*m.span(), 1))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    if "+" in text:
        found += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def revealing_places(text: str, entities: list[tuple[int, int, int]]) -> list[dict]:
    """The words next to each entity: codes of entity, word and context, start, end.

    The context tells independent texts from copies of one text. It is made of the word's own
    neighbours and of all words up to twice as far from the entity as the words that count as near,
    so that a fixed phrase has as many contexts as texts around it.
    """
    words = [(m.start(), m.end()) for m in WORD.finditer(text)]
    starts = [w[0] for w in words]
    codes = word_hashes(*text_buffer(pa.array([text])))[0]
    around = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    neighbours = mix(around[:-2]) + around[2:]
    codes = codes.view(np.int64)
    own = {i for a, b, _ in entities for i in range(max(0, bisect(starts, a) - 1), bisect_left(starts, b))}
    found = []
    for begin, end, _ in entities:
        name = int.from_bytes(hashlib.blake2b(text[begin:end].lower().encode(), digest_size=8).digest(), "big", signed=True)
        first, last = max(0, bisect(starts, begin) - 1), bisect_left(starts, end)
        wide = codes[max(0, first - 2 * NEAR_WORDS) : last + 2 * NEAR_WORDS].tobytes()
        context = (neighbours ^ np.frombuffer(hashlib.blake2b(wide, digest_size=8).digest(), np.uint64)).view(np.int64)
        for i in range(max(0, first - NEAR_WORDS), min(len(words), last + NEAR_WORDS)):
            if i not in own:
                found.append({
                    "entity": name, "word": int(codes[i]), "context": int(context[i]),
                    "start": words[i][0], "end": words[i][1],
                })
    return found


def _scan(batches):
    span = pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")])
    place = pa.struct([(n, pa.int64()) for n in ("entity", "word", "context")] + [(n, pa.int32()) for n in ("start", "end")])
    for batch in batches:
        texts = batch.column("text")
        data, offsets = text_buffer(texts)
        # Only texts with a digit or an @ can hold an entity.
        sign = np.concatenate([[0], np.cumsum(SIGNS[data[offsets[0] : offsets[-1]]])])
        spans, places = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
        for i in np.flatnonzero(np.diff(sign[offsets - offsets[0]])).tolist():
            text = texts[i].as_py()
            if entities := base_entities(text):
                spans[i] = [{"start": a, "kind": k, "end": b} for a, b, k in entities]
                places[i] = revealing_places(text, entities)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(places, pa.list_(place))],
            ["doc_id", "base", "places"],
        )


def corpus_counts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """How often each of ``words`` (word codes) occurs in all texts; word null: all words together."""
    wanted = code_filter(words)

    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                codes = word_hashes(data, offsets)[0]
                held, n = np.unique(codes[passes(wanted, codes)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None, *held.view(np.int64).tolist()], pa.int64()), pa.array([len(codes), *n.tolist()], pa.int64())],
                    ["word", "n"],
                )

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n_word"))


def disclosures(places: DataFrame, texts: DataFrame, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """(entity, word, disclosed): the share of an entity's information that a word near it discloses.

    Pairs seen in fewer than ``min_contexts`` different contexts prove nothing and are left out.
    """
    pairs = places.groupBy("entity", "word", "context").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.groupBy("entity", "word").agg(F.sum("n").alias("n_near"), F.count(F.lit(1)).alias("contexts"))
    often = stored(pairs.where(F.col("contexts") >= min_contexts), "entity-words")
    counts = stored(corpus_counts(texts, often.select("word").distinct()), "word-counts")
    n_all = counts.where("word is null").agg(F.max("n_word")).first()[0] or 1
    entities = places.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    known = often.join(counts, "word").join(entities, "entity")
    information = F.greatest(F.log(F.lit(n_all) / F.col("n_entity")), F.lit(1e-9))
    return known.select("entity", "word", (1 - F.log(F.col("n_word") / F.col("n_near")) / information).alias("disclosed"))


def find_private_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT,
) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_revealing.

    ``spans`` lists entities and revealing words as kind:start:end; base_sha256 is the hash of the
    entities' part. Null and empty texts have no findings. Repeated rows and ids keep a row each;
    null ids are kept. An empty table gives an empty result. Other columns are ignored.
    """
    rows = text_rows(docs, id_col, text_col)
    kind = dict(rows.dtypes)["doc_id"]
    found = stored(
        rows.mapInArrow(_scan, f"doc_id {kind}, base {SPANS}, places {PLACES}")
        .withColumn("row", F.monotonically_increasing_id()),
        "private-data",
    )
    places = found.select("row", F.inline("places"))
    revealing = disclosures(places, rows.select("text")).where(F.col("disclosed") >= generalise_at)
    step = F.when(F.col("disclosed") >= remove_at, 5).otherwise(4)
    words = (
        places.join(revealing, ["entity", "word"]).groupBy("row", "start", "end").agg(F.max(step).alias("kind"))
        .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("words"))
    )
    extra = F.coalesce("words", F.array().cast(SPANS))
    return found.join(words, "row", "left").select(
        "doc_id",
        *[span_count(F.col("base"), i).alias(f"n_{name}") for i, name in enumerate(KINDS[:4])],
        F.sha2(span_list(F.col("base"), KINDS), 256).alias("base_sha256"),
        span_list(F.concat("base", extra), KINDS).alias("spans"),
        F.size(extra).cast("long").alias("n_revealing"),
    )


def sanitise(text: str, spans: str) -> str:
    """``text`` with each span of a result row replaced by its kind in angle brackets, or removed."""
    out, at = [], 0
    for span in filter(None, spans.split(",")):
        kind, start, end = span.split(":")
        if int(end) > at:
            out += [text[at : max(at, int(start))], "" if kind == "remove" else "<word>" if kind == "generalise" else f"<{kind}>"]
            at = int(end)
    return "".join(out) + text[at:]
