"""The corpus operators over a folder of tables, each returning one row for each document, piece or vector.

``documents`` holds ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, ``labels`` the toxicity labels of
some documents, and ``embeddings`` vectors. Models learn from a fixed part of the labelled documents, chosen by
a checksum of the id; ``held_out`` marks the rest, on which they can be judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm import bpe, fill_middle, filter_audit, fingerprint, hidden_markov, language, line_dedup, near_vectors, ngram_join, packing, repeated_bytes, token_files, toxicity
from riskledger.llm.chunks import read_tokenizer
from riskledger.session import fresh_folder

BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: the checksum of its id leaves 2 when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled ones that aren't held out."""
    docs = table(spark, folder, "documents")
    model = language.train_language_model(docs.where(~held_out(4)))
    found = language.identify_language(docs.select("doc_id", "text"), model, "found")
    return found.select("doc_id", held_out(4).alias("held_out"), "found.lang_pred", "found.score", "found.bits_per_letter")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with their likeness and that of the next document."""
    return fingerprint.fingerprint_edits(table(spark, folder, "documents"))


def encoded_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    rows = bpe.encode_texts(table(spark, folder, "documents"), read_tokenizer(BYTE_TOKENIZER))
    n_tokens = F.floor(F.length("ids") / 4).cast("long")
    return rows.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of documents with alike sets of five-word shingles."""
    return ngram_join.similar_groups(table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates and the group they form."""
    return near_vectors.near_duplicates(table(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return line_dedup.delete_repeated_lines(table(spark, folder, "documents"))


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to token files in the shared work folder and describe what they hold."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, read_tokenizer(BYTE_TOKENIZER), end_id=2)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labelled ones that aren't held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train_toxicity_model(docs, labels.where(~held_out(4)))
    rows = toxicity.score_toxicity(docs.select("doc_id", "text"), model, "score")
    return rows.select("doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    return packed(table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, read_tokenizer(WORD_TOKENIZER), end_id=1, capacity=SEQUENCE_TOKENS)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(described, SEQUENCE_TOKENS, packing.shares_for(docs))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under word frequencies and under the hidden Markov model."""
    docs = table(spark, folder, "documents")
    vocabulary, chain = hidden_markov.train(docs.where(~held_out(7)))
    return hidden_markov.score(docs, vocabulary, chain).withColumn("held_out", held_out(7))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source's documents, in every order in which they could run."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def texts_with_moved_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    rows = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    digests = [F.sha2(c.cast("binary"), 256).alias(n) for n, c in (("output_sha256", F.col("output")), ("restored_sha256", fill_middle.restored_text()))]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document loses with the strings of 200 bytes that occur more than once, and what is left."""
    rows = repeated_bytes.delete_repeated_bytes(table(spark, folder, "documents"))
    n_removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return rows.select("doc_id", "n_bytes", n_removed, F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
