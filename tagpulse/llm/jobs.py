"""Training-data jobs over stored tables: each takes (spark, folder of input tables)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagpulse.llm.best_fit_packing import pack_best_fit, token_pieces
from tagpulse.llm.bpe import token_digests
from tagpulse.llm.line_chunks import remove_repeated_chunks
from tagpulse.llm.near_duplicates import near_duplicate_groups
from tagpulse.llm.packing import pack_by_length, token_lengths
from tagpulse.llm.permutation_index import nearest_neighbours
from tagpulse.llm.personal_data import KINDS, train_personal_data, with_personal_data
from tagpulse.llm.source_audit import source_divergence
from tagpulse.llm.storage import Workspace
from tagpulse.llm.token_files import read_token_files, token_checksums, write_token_files
from tagpulse.llm.top_scores import top_scores
from tagpulse.llm.toxicity import train_toxicity, with_toxicity
from tagpulse.llm.vector_codes import encode_vectors, learn_codebooks, whole_vectors
from tagpulse.llm.warc import page_of, read_archives, write_archives
from tagpulse.sources.tables import read_table


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, base, "documents", ["doc_id", "text"]), width=4)


def training_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels whose documents are not held out for measuring the model."""
    return read_table(spark, base, "labels", ["doc_id", "toxic"]).where(~_held_out())


def _held_out() -> Column:
    """A stable fifth of all documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score, by a model that never saw the held-out documents' labels."""
    documents = read_table(spark, base, "documents", ["doc_id", "text"])
    model = train_toxicity(documents, training_labels(spark, base))
    score = F.col("toxicity_score")
    return with_toxicity(documents, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"))


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return remove_repeated_chunks(read_table(spark, base, "documents", ["doc_id", "text"]))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of the plain forms, and all spans."""
    documents = read_table(spark, base, "documents", ["doc_id", "text"])
    found = with_personal_data(documents, train_personal_data(documents))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    documents = read_table(spark, base, "documents", ["doc_id", "text"])
    return token_digests(documents).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids to files, and list from those files where each document lies."""
    folder = Workspace(spark, "token-files").path("tokens")
    write_token_files(read_table(spark, base, "documents", ["doc_id", "text"]), folder, end_id=2)
    return token_checksums(read_token_files(spark, folder))


def packed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Training batches of all documents' token sequences, grouped by length."""
    return pack_by_length(token_lengths(read_table(spark, base, "documents", ["doc_id", "text"])))


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding, by the permutation index."""
    return nearest_neighbours(read_table(spark, base, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)


def vector_top_scores(spark: SparkSession, base: str) -> DataFrame:
    """The exact 5 highest integer inner products of every fiftieth embedding."""
    return top_scores(read_table(spark, base, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 50 == 0)


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives, and list the records that are read back from them."""
    folder = Workspace(spark, "page-archives").path("warc")
    write_archives(read_table(spark, base, "pages", ["page_id", "url", "html"]), folder, date="2027-01-01T00:00:00Z")
    return read_archives(spark, folder, with_payload=False).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).alias("refers_to"))


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """An eight-part code for every embedding, with its error and the total error of its label."""
    vectors = whole_vectors(read_table(spark, base, "embeddings", ["vec_id", "embedding", "label"]), "vec_id", "embedding", 4096, "label")
    codebooks = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    coded = Workspace(spark, "vector-codes").keep(encode_vectors(vectors, codebooks), "coded")
    of_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents' tokens, packed into as few sequences of 4096 as possible."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_best_fit(token_pieces(read_table(spark, base, "documents", ["doc_id", "text"]), tokenizer, end_id=1)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """How far the word use of each language's sources lies apart, and each source's most typical terms."""
    return source_divergence(read_table(spark, base, "documents", ["lang", "source", "text"]))
