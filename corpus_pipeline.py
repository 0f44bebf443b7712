"""Prepare a raw document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents for the
next one with the columns they came with; the last returns the encoded corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm import credentials, jaccard, language, mixing, pieces
from ludoscope.llm.words import WORD
from ludoscope.session import run_dir

ROW = "_row_name"


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with their language; those without one word of any language go."""
    model = language.learn_languages(docs)
    if not model.languages and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no document has both a text and a language to learn from")
    labelled = language.predict_languages(docs, model)
    return (labelled.where(F.col("lang_pred") != language.UNDETERMINED)
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def name_rows(docs: DataFrame) -> DataFrame:
    """Add a name that tells rows apart where ids repeat or are missing; it sorts as the ids do."""
    number = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, "0")
    return docs.withColumn(ROW, F.concat_ws(":", number, F.xxhash64("doc_id", "text")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    named = name_rows(docs)
    kept = jaccard.link_similar(named, ROW).where(f"{ROW} = component_id").select(ROW).distinct()
    return named.join(kept, ROW, "left_semi").dropDuplicates([ROW]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Credentials that look live are masked in the text; no document goes."""
    named = name_rows(docs)
    spans = credentials.find_credentials(named, ROW)
    return credentials.mask_credentials(named, spans, ROW).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, rounded to whole passes; empty ones go."""
    named = name_rows(docs)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    taken = (mixing.mix_sources(named, size, key=ROW)
             .select(ROW, F.round(F.try_divide("taken", "size")).cast("int").alias("passes"))
             .where("passes > 0").dropDuplicates([ROW]))
    return (named.join(taken, ROW)
            .withColumn("pass", F.explode(F.sequence(F.lit(1), "passes"))).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document with the byte span of each piece."""
    return pieces.encode_documents(docs).select("doc_id", "ids", "starts", "ends")


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
