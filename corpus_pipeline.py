"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate and weight the sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables,
and processes the full output of the previous stage. It returns the ``documents`` columns and drops any others.
Null text is treated as empty, long texts are not truncated, null ids sort last, other nulls pass
through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stakesignal.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from stakesignal.llm.decontamination import drop_contaminated
from stakesignal.llm.exact_dedup import drop_exact_duplicates
from stakesignal.llm.mixing import cyclic_weights, mix_sources
from stakesignal.llm.near_dedup import drop_near_duplicates
from stakesignal.llm.queries import SOURCE_WEIGHT_CYCLE, toxicity_model
from stakesignal.llm.toxicity import drop_toxic
from stakesignal.operators.lineage import materialize, release
from stakesignal.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the lowest id even if rows repeat."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per cluster of SimHash near-duplicates, even if rows repeat."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Duplicate rows are kept or dropped together."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. ``epoch`` numbers the copies."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
