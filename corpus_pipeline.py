"""From raw documents to training ids: filter, drop near duplicates, decontaminate, encode.

``run`` applies the stages in order.  Each works on everything that the one
before it kept, and its result is written before the next begins, so a restart
or a lost executor never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import chosen_path, decontaminate, quality, sentencepiece_codec, toxicity
from spendscope.llm.common import materialize, read_table, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learnt from all labelled ones among them."""
    statistics = materialize(quality.with_statistics(docs), "statistics")
    model = quality.train(statistics, read_table(spark, folder, "labels"), "quality", F.lit(False))
    return quality.keep_good(docs, model)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts, learnt from all labelled ones among them."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, folder, "labels"), "toxic", F.lit(False)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return chosen_path.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than one word in 20 lies in a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    # Reused workers still hold what earlier stages remembered, which leaves room for fewer words.
    encoded = sentencepiece_codec.encode(docs.select("doc_id", "text"), model, cached_words=150_000).select("doc_id", "ids")
    return sentencepiece_codec.decode(encoded, model)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
