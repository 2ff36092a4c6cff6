"""The operators over the whole tables of an input folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.alignment import align_tokenizers, read_pieces
from txnwatch.llm.benchmark_leaks import benchmark_leaks
from txnwatch.llm.exact_duplicates import even_spaces, exact_duplicates
from txnwatch.llm.languages import identify_languages, learn_languages
from txnwatch.llm.minhash import near_duplicates
from txnwatch.llm.mixing import sampling_rates
from txnwatch.llm.pretokens import read_tokenizer
from txnwatch.llm.quality import learn_quality, score_quality
from txnwatch.llm.token_files import token_file_digests, write_token_files
from txnwatch.llm.vectors import vector_links
from txnwatch.llm.whitening import whitened_vectors
from txnwatch.session import new_run_dir
from txnwatch.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """The part of a fixed split into ``folds`` that a row belongs to."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the documents' token files and reads each document's place and checksum back."""
    folder = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, base_dir, "documents", ["doc_id", "text"]), folder, read_tokenizer())
    return token_file_digests(spark, folder)


def leaked_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where passages of the benchmark occur in documents."""
    return benchmark_leaks(read_table(spark, base_dir, "documents", ["doc_id", "text"]), read_table(spark, base_dir, "benchmark"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out of the fit."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, base_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, learn_quality(docs.join(labels, "doc_id")))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's sampling probability under tempered source and language shares."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang", "source"])
    return sampling_rates(docs, columns=["doc_id", "source", "lang"]).select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's languages; a quarter of the known languages is held out of the fit."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    found = identify_languages(docs, learn_languages(docs.where(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more, and their groups."""
    return vector_links(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"]), 0.95)


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]), words_per_shingle=2, percent=80)


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document."""
    return align_tokenizers(read_table(spark, base_dir, "documents", ["doc_id", "text"]), read_tokenizer(), read_pieces())


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's coordinates along the eight strongest components, scaled to variance 1."""
    return whitened_vectors(read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"]), components=8)


def equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the same text, and which of them stays; with the digest of each text."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return exact_duplicates(docs, {"text_sha256": F.sha2(even_spaces(F.col("text")), 256)})
