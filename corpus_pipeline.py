"""Build training shards from raw documents in five stages, materializing each stage's output.

Each stage takes the Spark session, the previous stage's documents and the corpus directory. All
stages but the last preserve their input columns. Edge cases are handled as documented by each
stage's operator; an empty corpus produces empty output.

Run ``spark-submit corpus_pipeline.py CORPUS_FOLDER TARGET`` to write one directory per shard.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.llm.decontamination import remove_contaminated
from bordereau.llm.mixing import plan_mixture, cyclic_weights
from bordereau.llm.near_duplicates import drop_near_duplicates
from bordereau.llm.queries import SHARDS, SOURCE_WEIGHTS, read_corpus_table
from bordereau.llm.sharding import assign_shards, stored_size, write_shards
from bordereau.llm.toxicity import fit_toxicity
from bordereau.session import get_session
from bordereau.sources.workspace import materialize_result, working_tables

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled corpus and drop the documents it predicts are toxic."""
    train_df, labels_df = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(train_df, labels_df).remove_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep their ID."""
    return plan_mixture(docs, cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, clustering by language, source and length."""
    return assign_shards(
        docs, ["lang", "source", F.log(stored_size())], min_shards=SHARDS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output in scratch storage.

    Once a stage is materialized, its intermediate tables and the previous stage's output are
    deleted, so at most two stage outputs are stored at a time.
    """
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(stages: Sequence[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage_fn) = stages
    return materialize_result(
        spark,
        lambda: stage_fn(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
        name,
    )


def main() -> None:
    """Run the stages on a corpus folder and write the shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("target", help="folder that gets one subfolder per shard")
    args = parser.parse_args()
    with working_tables():
        write_shards(run(get_session(), args.corpus), args.target)


if __name__ == "__main__":
    main()
