"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the data directory. Every stage
except the last preserves the input schema. See the individual operators for how nulls, empty texts
and duplicate rows are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from pricepanel.llm.decontamination import drop_contaminated
from pricepanel.llm.line_dedup import drop_repeated_lines
from pricepanel.llm.packing import assemble_sequences, estimate_lane_count, pack_pieces
from pricepanel.llm.quality import filter_by_quality
from pricepanel.llm.queries import read_corpus_table, tokenize_with_defaults
from pricepanel.llm.simhash import drop_near_duplicates
from pricepanel.sources.storage import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy texts."""
    return filter_by_quality(docs)


def apply_line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs)


def apply_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster; null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def apply_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop only the documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def apply_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each piece, with its ``ids``, a position in a sequence."""
    return pack_pieces(tokenize_with_defaults(docs), estimate_lane_count(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", apply_line_dedup),
    ("simhash_near_dedup", apply_near_dedup),
    ("benchmark_decontamination", apply_decontamination),
    ("best_fit_packing", apply_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the packed sequences of a data folder's documents to a new Parquet table."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="path or URI to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    with builder.getOrCreate() as spark:
        assemble_sequences(run(spark, args.data_dir)).write.parquet(args.target)


if __name__ == "__main__":
    main()
