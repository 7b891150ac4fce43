"""Build training tokens from raw documents: filter, deduplicate, mix and tokenise.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. Each stage is materialised to shared
storage and read back by the next, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skygauge.llm import bpe, exact_dedup, near_dedup, toxicity
from skygauge.llm.mixing import CorpusMix
from skygauge.llm.queries import cycling_weights, resolve_tokenizer_path
from skygauge.llm.tables import read_table
from skygauge.session import IntermediateTables, build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents labelled toxic and drop the documents it flags."""
    return toxicity.train_on_labels(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source matches its target weight."""
    mixed_df = CorpusMix(docs, cycling_weights).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, then decode them to get the text a model will see."""
    return bpe.round_trip(docs, resolve_tokenizer_path())


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the materialised final output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with IntermediateTables() as intermediates:
        for _, stage in PIPELINE_STAGES:
            docs = intermediates.write(stage(spark, docs, sf_dir))
            intermediates.release(*previous_outputs)
            previous_outputs = [docs]
        return intermediates.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
