"""From raw documents to token files: each stage works on all that the one before kept.

    run(spark, "<folder with documents.parquet and benchmark.parquet>")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.benchmark_leaks import leaks_in
from txnwatch.llm.languages import UNKNOWN, language_of, learn_languages
from txnwatch.llm.minhash import near_duplicates, text_key
from txnwatch.llm.mixing import sampled_documents
from txnwatch.llm.pretokens import read_tokenizer
from txnwatch.llm.token_files import token_file_digests, write_token_files
from txnwatch.session import new_run_dir
from txnwatch.sources.tables import read_table

LEAST_SHARE = 0.4  # of a text in its main language; less is a jumble
LEAST_LENGTH = 8  # characters of a benchmark passage that costs a document its place


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and jumbles of languages. Learns from the documents'
    own ``lang``; if none is known, nothing can be judged and all documents stay."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    known = lambda found: (found["lang_pred"] != UNKNOWN) & (found["score"] >= LEAST_SHARE)
    return docs.where(F.exists(F.array(language_of(F.col("text"), model)), known))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id stays, and of
    equal rows one. Each text of a repeated id is judged by itself. Documents without an id
    are compared with one another alone."""
    def kept_of(rows: DataFrame) -> DataFrame:
        kept = near_duplicates(rows, words_per_shingle=5, percent=80).where("kept").select("doc_id", "text_key")
        keyed = rows.withColumn("text_key", text_key(F.col("text")))
        # The join brings equal rows together, so that texts need not move again to leave one of them.
        joined = keyed.hint("merge").join(kept, ["doc_id", "text_key"], "left_semi")
        return joined.dropDuplicates(["doc_id", "text_key", "text"]).drop("text_key")

    named = kept_of(docs.where("doc_id is not null"))
    # Numbered for the comparison; stored, so the numbers stay.
    folder = new_run_dir(spark, "unnamed_documents")
    docs.where("doc_id is null").dropDuplicates(["text"]).withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(folder)
    unnamed = spark.read.parquet(folder)
    if unnamed.isEmpty():
        return named
    return named.union(kept_of(unnamed).withColumn("doc_id", F.lit(None).cast("long")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark. A passage that takes up fewer than
    ``LEAST_LENGTH`` characters there, such as a one-word answer, also occurs by chance and
    costs no document."""
    leaks = leaks_in(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    return docs.where(~F.exists(leaks, lambda leak: leak["length"] >= LEAST_LENGTH))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that small sources and languages get a larger share."""
    return sampled_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns each document's place in them."""
    folder = new_run_dir(spark, "corpus_tokens")
    write_token_files(docs, folder, read_tokenizer())
    return token_file_digests(spark, folder)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is written and read again."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
