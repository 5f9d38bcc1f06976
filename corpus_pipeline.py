"""The corpus pipeline: documents in, clean and tokenised documents out.

Each stage takes the documents that the one before it returned, and is written and read again,
so a lost executor never costs more than one stage. All columns of the documents pass through
as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import decontamination, fingerprints, jobs, sampled_pieces
from ordersmith.llm import quality_rules as rules
from ordersmith.session import fresh_folder


def _renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with names that no stage uses for columns of its own, and the new name of each column."""
    names = {c: f"document_column_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    learned = rules.rules_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    own, names = _renamed(docs)
    return rules.judge(own, learned, names["text"]).where("kept").select(*own.columns).toDF(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return fingerprints.one_of_each_group(docs, jobs.FINGERPRINT_SHINGLE, jobs.FINGERPRINT_BITS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    own, names = _renamed(docs)
    # Rows with equal ids are told apart by their texts.
    keyed = own.withColumn("row", F.struct(names["doc_id"], F.xxhash64(names["text"]).alias("text_hash")))
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    matches = decontamination.contaminated(keyed, benchmark, id_col="row", text_col=names["text"])
    found = matches.select(F.col("doc_id").alias("row")).distinct()
    return keyed.join(found, "row", "left_anti").select(*own.columns).toDF(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    own, names = _renamed(docs)
    return jobs.replace_personal_data(own, text_col=names["text"]).select(*own.columns).toDF(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the sampled SentencePiece ids of each text as `pieces`, and as `lossless` whether they decode to it.

    The ids are stored before they are decoded: in one pass, each task would hold the batches of two Python workers.
    """
    with open(jobs.piece_model(), "rb") as file:
        model = file.read()
    path = fresh_folder(spark, "encoded")
    sampled_pieces.encode_documents(docs, model).write.parquet(path)
    decoded = sampled_pieces.decode_documents(spark.read.parquet(path), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c not in ("pieces", "lossless")]
    return decoded.select(*kept, "pieces", same.alias("lossless"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontaminate),
    ("personal data", personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, keeping each one's result in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
