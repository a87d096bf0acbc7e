"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve their input columns, including any extra ones. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import decontamination, line_dedup, simhash
from starcast.llm.corpus import held_out, read_corpus_table
from starcast.llm.jobs import MIXTURE
from starcast.llm.language_id import LanguageProfiles
from starcast.session import build_session
from starcast.sources.outputs import check_replaceable, publish_table
from starcast.sources.scratch import materialize, drop_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Language profiles and per-language score thresholds are fitted on the labelled documents outside
    the holdout set. A null ``lang`` does not cause a row to be dropped, and is left null.
    """
    train_df = docs.filter(~held_out())
    return LanguageProfiles.fit(train_df).calibrated(train_df).keep_identified(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line runs (keeping the first), drop blank documents and recompute ``n_chars``."""
    deduped_df = line_dedup.without_repeated_lines(docs).filter(
        F.col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each SimHash group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the source weights; ``copy_no`` identifies each copy."""
    return MIXTURE.apply(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(docs)
        docs = stage_df
    return docs


def main() -> None:
    """Run the pipeline from the command line and publish the mixture as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args, spark = parser.parse_args(), build_session()
    check_replaceable(spark, args.output)
    publish_table(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
