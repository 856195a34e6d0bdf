"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the session, the previous stage's output, and the corpus directory containing
the labels and the benchmark. Each result is written to the checkpoint directory and read back,
so losing an executor requires recomputing at most the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm.corpus import N_SHARDS, QUALITY_TASK, SOURCE_WEIGHTS, read_table
from cartloom.llm.decontamination import drop_contaminated
from cartloom.llm.minhash import MinHash, drop_near_duplicates
from cartloom.llm.mixing import cycled_weights, sample_mixture
from cartloom.llm.quality import drop_low_quality
from cartloom.llm.sharding import (
    assign_shards,
    group_links,
    sort_by_shard,
    write_shards,
)
from cartloom.session import build_session
from cartloom.sources.scratch import workspace

# With one band of three hashes, the collision probability of two texts is their Jaccard
# similarity cubed. Identical texts always collide.
RELATED_DOCS_MINHASH = MinHash(bands=1, band_size=3)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the quality labels."""
    return drop_low_quality(docs, QUALITY_TASK.training_labels(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the least id of each group of near duplicates: five-word shingles, similarity 0.8."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; copies keep their ID."""
    return sample_mixture(docs, cycled_weights(docs, SOURCE_WEIGHTS))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns and sort the rows by shard and slot.

    Near duplicates have already been removed and upsampled copies share an ID, so exact matching
    would find no links. Texts that share a :data:`RELATED_DOCS_MINHASH` band go to the same shard.
    """
    links = group_links(docs, RELATED_DOCS_MINHASH.sketch(F.col("text"))["signature"])
    return sort_by_shard(assign_shards(docs, links, N_SHARDS))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Null text is treated as empty, duplicate rows are removed in the second stage, extra columns
    are passed through, and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as pipeline_workspace:
        for _, stage in STAGES:
            with workspace(spark) as stage_workspace:
                result = stage_workspace.result(stage(spark, docs, sf_dir))
            pipeline_workspace.release(docs)
            docs = result
        return pipeline_workspace.result(docs)


def main() -> None:
    """Run the pipeline on a corpus folder and write its shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder with documents, labels, benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
