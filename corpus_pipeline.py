"""Build a training mixture from raw documents in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. It receives the full
output of the previous stage, and all but the last preserve their input columns, including any extra ones. Every stage
accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.batches import ShuffleCleanupScratch
from snapdiff.llm.decontamination import drop_contaminated
from snapdiff.llm.jaccard_join import drop_near_duplicates
from snapdiff.llm.mixing import mix_sources
from snapdiff.llm.personal_data import mask_pii
from snapdiff.llm.quality_rules import drop_rejected
from snapdiff.llm.queries import MIXTURE, read_corpus_table, read_documents
from snapdiff.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Rows with null text or id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data, and set ``n_chars`` to the text's new length. No row is dropped; a null text stays null."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering each document's rows in ``copy``."""
    return mix_sources(docs, **MIXTURE)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("source_mixing", mix),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the training mixture.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes at
    most part of one stage. Each checkpoint is deleted once the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    previous_checkpoints = []
    with ShuffleCleanupScratch() as scratch:
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_checkpoints)
            previous_checkpoints = [docs]
        return scratch.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder to write the mixture to, as Parquet"
    )
    args = parser.parse_args()
    run_pipeline(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
