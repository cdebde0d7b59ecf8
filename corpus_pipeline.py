"""From raw documents to training tokens, in five stages.

Low-quality texts go, one text of each group of near-duplicates stays, secrets
are blanked out, sources are brought to their target weights by leaving out
or repeating documents, and what remains is encoded. Each stage takes and
returns a table of documents; ``run`` stores what a stage returns on the
shared folder and reads it again for the next, so a lost executor never costs
more than a part of one stage.

Null texts count as empty. Rows without doc_id are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import byte_bpe, entropy_mix, near_duplicates, quality_neighbours, secret_ledger, tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the nearest labelled texts vote down."""
    model = quality_neighbours.fit(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    scored = quality_neighbours.with_scores(docs, model, column="__score")
    return scored.where(F.col("__score") >= quality_neighbours.THRESHOLD).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id")
    versioned = docs.withColumn("__version", F.xxhash64("text"))
    named = versioned.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "__version"])
    unnamed = versioned.where("doc_id is null").dropDuplicates(["__version"])
    return named.select(*docs.columns).union(unnamed.select(*docs.columns))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; texts without one stay as they are."""
    ledger = secret_ledger.SecretLedger(spark, f"{tables.Stages(spark, 'secrets').folder}/ledger")
    ledger.scan(docs)
    found = ledger.attach(docs, column="__findings")
    changed = F.size("__findings") > 0
    clean = found.withColumn("text", secret_ledger.redact(F.col("text"), F.col("__findings")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of the words."""
    mixed = entropy_mix.mix(tables.Stages(spark, "mix"), docs.select("doc_id", "source", "text"))
    copies = mixed.groupBy(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("tie").alias("__tie")).agg(
        F.sum("copies").cast("int").alias("__copies")).where("__copies > 0")
    each = docs.withColumn("__version", F.xxhash64("text")).dropDuplicates(["doc_id", "source", "__version"])
    same = (F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source"))
            & (F.col("__version") == F.col("__tie")))
    return each.join(copies, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_texts(docs.select("doc_id", "lang", "source", "text")).select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("secret scan", blank_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    stages = tables.Stages(spark, "corpus")
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stages.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
