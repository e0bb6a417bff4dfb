"""The corpus tables of an input folder, read with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.sources import read_table

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LABELS = "doc_id BIGINT, quality INT, toxic INT"
EMBEDDINGS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
BENCHMARK = "item_id BIGINT, text STRING"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", DOCUMENTS)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels", LABELS)


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings", EMBEDDINGS)


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "benchmark", BENCHMARK)
