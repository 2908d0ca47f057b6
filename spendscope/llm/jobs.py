"""The text operators applied to the tables of a folder, as ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import (
    chosen_path,
    cover_tree,
    decontaminate,
    host_trust,
    lattice_lm,
    quality,
    repeated_text,
    sentencepiece_codec,
    source_divergence,
    subword_ids,
    token_blocks,
    toxicity,
    vector_codes,
)
from spendscope.llm.common import crc_remainder, materialize, read_table, tokenizer_file
from spendscope.session import work_dir

PIECES = "piece_bpe_32k.model"


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    model = tokenizer_file(PIECES)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode(docs, model).select("doc_id", F.size("ids").alias("n_ids"), "ids")
    return sentencepiece_codec.decode(encoded, model)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones; the rest is held out."""
    held_out = crc_remainder(F.col("doc_id"), 3) == 1
    statistics = materialize(quality.with_statistics(read_table(spark, folder, "documents")), "statistics")
    model = quality.train(statistics, read_table(spark, folder, "labels"), "quality", held_out)
    return quality.score(statistics, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in word windows of the benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_windows(docs, read_table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones; the rest is held out."""
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels"), "toxic", held_out)
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


WORD_TOKENIZER = "word_bpe_49k.json"
WORD_TOKENIZER_IDS = 49_408
END_OF_DOCUMENT = 2


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids lie in the compressed token files, with their CRC-32 as read back."""
    file = tokenizer_file(WORD_TOKENIZER)
    path = f"{work_dir(spark)}/llm/token-ids-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    token_blocks.write_ids(docs, lambda texts: subword_ids.tokenize(texts, file, END_OF_DOCUMENT), WORD_TOKENIZER_IDS, path)
    ids = token_blocks.read_ids(spark.read.parquet(path), WORD_TOKENIZER_IDS)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products for every twentieth embedding, over components in steps of 1/64."""
    x = F.col("embedding")
    whole = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    steps = F.transform(x, lambda v: F.floor(64 * v.cast("double")))
    vectors = read_table(spark, folder, "embeddings").filter(whole).select("vec_id", steps.alias("vector"))
    return cover_tree.top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and the number of different texts it is linked to."""
    return chosen_path.near_duplicates(read_table(spark, folder, "documents"))


PAGE_RULES = [
    host_trust.Rule("allow", "org"),
    host_trust.Rule("block", "example.org", "/es/"),
    host_trust.Rule("block", "example.org", "/en/1"),
    host_trust.Rule("allow", "com", "/fr/"),
    host_trust.Rule("block", "com", "/de/"),
]


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, by rules and by its host's standing in the link graph."""
    return host_trust.judge(read_table(spark, folder, "pages"), PAGE_RULES)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a lattice model learnt from six sevenths of them."""
    held_out = crc_remainder(F.col("doc_id"), 7) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = lattice_lm.score_documents(docs, held_out, lattice_lm.vocabulary(tokenizer_file(PIECES)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as sixteen codebook indexes, with the squared error that this costs it and its label."""
    return vector_codes.compress(read_table(spark, folder, "embeddings"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's use of common terms lies from other sources of its language, and in which terms."""
    return source_divergence.divergence(read_table(spark, folder, "documents"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of earlier ones, and a digest of the rest."""
    found = repeated_text.remove_repeats(read_table(spark, folder, "documents"))
    n_bytes = F.octet_length("kept") + F.col("n_removed")
    return found.select("doc_id", n_bytes.cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
