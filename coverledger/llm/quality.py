"""Document quality by the perplexity of a language model trained on trusted text.

The model is an interpolated n-gram model over the bytes of a text with modified Kneser-Ney
smoothing, one for each language. Training counts n-grams of trusted documents and joins the
counts of an order with those of the order below. What comes out is additive: each known n-gram
and each known context adds its own amount to the cost of a byte, and unknown ones add nothing. So
texts are scored where they are, by the entries of the model alone, in shards of bounded size.

A document is rejected when its perplexity lies above the ``QUANTILE`` of trusted documents of
its language.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.llm.tables import show_package_to_workers, stored
from coverledger.llm.words import text_slices

ORDER = 4
QUANTILE = 0.995
# One in so many trusted documents sets the limits and isn't learned from.
HELD_OUT = 5
SHARD_KEYS = 4_000_000
# Bytes of average trusted text that each document's score is mixed with, so that a few odd
# letters don't reject a short text.
PRIOR_BYTES = 100
# Size of the bitmap of trusted ids: 32 bits for each id, up to 32 MB in all.
BITS_PER_ID, MOST_BITS = 32, 1 << 28


def ngram_keys(data: np.ndarray, offsets: np.ndarray, langs: pa.Array) -> np.ndarray:
    """For each byte of the texts: its language's code above, itself and the bytes before it below."""
    names = langs.dictionary_encode()
    codes = np.array([zlib.crc32((name or "").encode()) >> 1 for name in [*names.dictionary.to_pylist(), ""]], np.int64)
    lang = codes[names.indices.fill_null(len(codes) - 1).to_numpy()]
    padded = np.insert(data, np.repeat(offsets[:-1], ORDER - 1), 10).astype(np.int64)
    keys = np.zeros(max(0, len(padded) - ORDER + 1), np.int64)
    for i in range(ORDER):
        keys |= padded[i : i + len(keys)] << (8 * (ORDER - 1 - i))
    sizes = np.diff(offsets)
    return keys[np.arange(len(data)) + np.repeat((ORDER - 1) * np.arange(len(sizes)), sizes)] | np.repeat(lang << 32, sizes)


def _last(key: Column, order: int, drop: int = 0) -> Column:
    """The language of a key and its last ``order`` bytes, without the very last ``drop``."""
    low = F.shiftright(key.bitwiseAND((1 << (8 * order)) - 1), 8 * drop)
    return F.shiftleft(F.shiftright(key, 32), 32).bitwiseOR(low)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(key, n) over all texts; ``texts`` has the columns lang and text."""

    def count(batches):
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column("text")):
                keys, n = np.unique(ngram_keys(data, offsets, batch.column("lang").slice(begin, end - begin)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return texts.select("lang", "text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def train(texts: DataFrame) -> DataFrame:
    """The model's entries (level, key, value): what known n-grams and contexts add to a byte's cost.

    Level k has the n-grams of k bytes, level -k the contexts of their last bytes. Lower orders
    count the different bytes seen before an n-gram, not its occurrences.
    """
    model, counts = [], stored(count_ngrams(texts), "ngram-counts")
    for order in range(ORDER, 0, -1):
        lang = F.shiftright("key", 32).alias("lang")
        c = [F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]
        y = c[0] / F.greatest(c[0] + 2 * c[1], F.lit(1))
        # A discount is no more than the count it is taken from; where counts are too few, it is half.
        cuts = [F.when((c[i] > 0) & (c[i + 1] > 0), F.greatest(i + 1 - (i + 2) * y * c[i + 1] / c[i], F.lit(0.05))).otherwise(0.5)
                for i in range(3)]
        discounts = counts.groupBy(lang).agg(F.array(*cuts).alias("cuts"))
        cut = F.col("cuts")[F.least("n", F.lit(3)).cast("int") - 1]
        known = counts.withColumn("lang", lang).join(discounts, "lang").select(
            "key", "n", cut.alias("cut"), _last(F.col("key"), order, 1).alias("context")
        )
        contexts = known.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest"))
        shares = known.join(contexts, "context").select("key", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"))
        model.append((stored(shares, "ngram-shares"), stored(contexts.select("context", "rest"), "ngram-contexts")))
        if order > 1:
            counts = stored(counts.groupBy(_last(F.col("key"), order - 1).alias("key")).agg(F.count(F.lit(1)).alias("n")), "ngram-counts")
    return stored(_additive(model[::-1]), "quality-model")


def _additive(model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Turn shares and left-over weights into entries.

    A byte's chance is its share plus the left-over weight times its chance at the order below. An
    unknown n-gram has no share and an unknown context leaves all weight, so each context adds the
    cost of its weight, and each known n-gram takes off what its share saves.
    """
    entries, lower = None, None
    for order, (shares, contexts) in enumerate(model, 1):
        known = shares.withColumn("context", _last(F.col("key"), order, 1)).join(contexts, "context")
        if lower is None:
            known = known.withColumn("lower", F.lit(1 / 256))
        else:
            known = known.withColumn("suffix", _last(F.col("key"), order - 1)).join(lower, "suffix")
        fallback = F.col("rest") * F.col("lower")
        known = stored(known.select("key", (F.col("share") + fallback).alias("chance"), fallback.alias("fallback")), "ngram-chances")
        lower = known.select(F.col("key").alias("suffix"), F.col("chance").alias("lower"))
        new = known.select(F.lit(order).alias("level"), "key", F.log(F.col("fallback") / F.col("chance")).alias("value")).unionByName(
            contexts.select(F.lit(-order).alias("level"), F.col("context").alias("key"), (-F.log("rest")).alias("value"))
        )
        entries = new if entries is None else entries.unionByName(new)
    return entries


def costs(grams: np.ndarray, entries: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """What the given entries (sorted keys and their values, by level) add to the cost of each n-gram."""
    lang, low, total = grams >> 32 << 32, grams & 0xFFFFFFFF, np.zeros(len(grams))
    for level, (keys, values) in entries.items():
        part = low & ((1 << (8 * abs(level))) - 1)
        wanted = lang | (part if level > 0 else part >> 8)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        total += np.where(keys[at] == wanted, values[at], 0)
    return total


def score(docs: DataFrame, model: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``_cost``, ``_bytes``: the text's total cost and its length.

    The model reaches the workers in shards of at most ``SHARD_KEYS`` entries, each of which adds
    its part to every text.
    """

    def adder(entries: dict[int, tuple[np.ndarray, np.ndarray]]):
        def add(batches):
            for batch in batches:
                totals = [np.empty(0)]
                for begin, end, data, offsets in text_slices(batch.column(text_col)):
                    grams = ngram_keys(data, offsets, batch.column(lang_col).slice(begin, end - begin))
                    grams, which = np.unique(grams, return_inverse=True)
                    totals.append(np.diff(np.concatenate([[0], np.cumsum(costs(grams, entries)[which])])[offsets]))
                place = batch.schema.get_field_index("_cost")
                total = pa.array(batch.column(place).to_numpy() + np.concatenate(totals))
                yield batch.set_column(place, batch.schema.field(place), total)

        return add

    size = F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long")
    scored = docs.withColumn("_bytes", size).withColumn("_cost", F.col("_bytes") * math.log(256))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scored.schema)
    shards = -(-model.count() // SHARD_KEYS)
    for shard in range(shards):
        part = model.where(F.pmod(F.xxhash64("level", "key"), F.lit(shards)) == shard).orderBy("level", "key").toArrow()
        level, key, value = (part.column(c).to_numpy() for c in ("level", "key", "value"))
        scored = scored.mapInArrow(adder({int(n): (key[level == n], value[level == n]) for n in np.unique(level)}), fields)
    return scored


def having_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is in ``ids``, stored without shuffling any text.

    A bitmap of hashed ids tells which rows may belong. Rows that share a bit with another id are
    then found by a join of ids alone and left out.
    """
    ids = ids.select(F.col("id").try_cast(texts.schema["id"].dataType).alias("id")).where("id is not null").distinct()
    bits = max(1, min(MOST_BITS, BITS_PER_ID * ids.count()))
    place = F.pmod(F.xxhash64("id"), F.lit(bits)) + 1
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place)
    bitmaps = ids.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    maybe = texts.where("id is not null").select("*", bucket).join(F.broadcast(bitmaps), "bucket")
    maybe = stored(maybe.where(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1).select(texts.columns), "trusted-texts")
    others = stored(maybe.select("id").distinct().join(ids, "id", "left_anti"), "untrusted-ids")
    return maybe.join(others, "id", "left_anti")


def judge(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text",
    quantile: float = QUANTILE,
) -> DataFrame:
    """All columns of ``docs`` with ``_perplexity`` (of a byte) and ``_good``.

    ``trusted`` holds ids of good documents in its column ``id_col``. Documents are good unless
    their perplexity exceeds the quantile of trusted ones in their language, measured on the one in
    ``HELD_OUT`` that the model didn't learn from; it learns from all others. In a language without trusted
    text all are good and perplexity is null; a null language is a language too. Null and empty
    texts have the average perplexity of trusted text. Repeated rows and null ids are judged like
    others. An empty table gives an empty result. Columns of ``docs`` with names like the new ones
    are replaced.
    """
    docs = docs.drop("_perplexity", "_good", "_cost", "_bytes", "_lang", "_mean", "_limit")
    show_package_to_workers(docs.sparkSession)
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "id"), F.lit(HELD_OUT)) == 0
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    known = having_ids(texts, trusted.select(F.col(id_col).alias("id"))).select("lang", "text", held_out.alias("held_out"))
    model = train(known.where("not held_out"))
    costs = stored(score(known.where("held_out"), model).select(F.coalesce("lang", F.lit("")).alias("_lang"), "_cost", "_bytes"), "trusted-costs")
    mean = costs.groupBy("_lang").agg((F.sum("_cost") / F.greatest(F.sum("_bytes"), F.lit(1))).alias("_mean"))
    perplexity = F.exp((F.col("_cost") + PRIOR_BYTES * F.col("_mean")) / (F.col("_bytes") + PRIOR_BYTES))
    limits = stored(
        costs.join(mean, "_lang").groupBy("_lang", "_mean").agg(F.percentile_approx(perplexity, quantile, 10_000).alias("_limit")),
        "perplexity-limits",
    )
    scored = score(docs, model, lang_col, text_col).withColumn("_lang", F.coalesce(lang_col, F.lit("")))
    return scored.join(limits, "_lang", "left").select(
        *[F.col(f"`{c}`") for c in docs.columns], perplexity.alias("_perplexity"),
        F.coalesce(perplexity <= F.col("_limit"), F.lit(True)).alias("_good"),
    )
