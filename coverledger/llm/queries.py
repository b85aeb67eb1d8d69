"""The corpus operators applied to whole tables of a data folder, with production settings.

Each function takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.llm import credentials, exact, forest, mixing, near, packing, passages, private_data, quality, token_counts, token_store
from coverledger.llm.tables import read_table, show_package_to_workers, stored
from coverledger.llm.tokens import tokenizer_file
from coverledger.session import fresh_work_dir


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document and the words that reveal it."""
    return private_data.find_private_data(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids and report each one's place and checksum from the files."""
    path = fresh_work_dir(spark, "token-store")
    token_store.write_token_store(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_store.token_positions(spark, path)


def counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and which documents exceed 1024."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the latest document of each stays."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and linked parts of credentials in each document."""
    return credentials.find_secrets(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few 2048-token sequences as the search finds."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share most of their five-word sequences."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.9."""
    return forest.near_vectors(read_table(spark, data_dir, "embeddings"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that people labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it is good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return quality.judge(docs, trusted_documents(spark, data_dir)).select(
        "doc_id", "lang", F.col("_perplexity").alias("perplexity"), F.col("_good").alias("good")
    )


#: Domain of each source; sources not named here belong to "other".
SOURCE_DOMAINS = {f"src{i}": domain for domain, numbers in {"web": range(10), "reference": range(10, 15), "forum": range(15, 20)}.items() for i in numbers}
#: Share of the mix for each domain and language; what is not named shares alike with weight 1.
DOMAIN_WEIGHTS = {"web": 2.0, "reference": 3.0, "forum": 1.0}
LANG_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def domain_of(source: Column, domains: dict[str, str] = SOURCE_DOMAINS) -> Column:
    """The domain that ``domains`` gives a source."""
    names = F.create_map(*[F.lit(text) for pair in domains.items() for text in pair])
    return F.coalesce(F.try_element_at(names, source), F.lit("other"))


def mix_sources(docs: DataFrame, size: Column, budget_share: float = 0.5, epochs: int = 2) -> DataFrame:
    """Mix documents by domain, language and source into a share of all tokens."""
    levels = [domain_of(F.col("source")), F.col("lang"), F.col("source")]
    return mixing.mix(docs, levels, [DOMAIN_WEIGHTS, LANG_WEIGHTS, {}], size, budget_share, epochs)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for a training mix, with how often each is used."""
    show_package_to_workers(spark)
    n_tokens = token_counts.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens")
    docs = stored(read_table(spark, data_dir, "documents").select("doc_id", domain_of(F.col("source")).alias("domain"), "lang", "source", n_tokens), "token-counts")
    return mix_sources(docs, F.col("n_tokens")).withColumnRenamed("_uses", "uses")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))
