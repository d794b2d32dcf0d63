"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
schema, including any extra columns, and an empty input produces an empty output.

Run it as ``python corpus_pipeline.py --data tables/ --output out/``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from citeloom.llm.decontamination import Decontamination
from citeloom.llm.packing import assemble_sequences
from citeloom.llm.quality import QualityModel
from citeloom.llm.queries import pack_for_training, read_documents, read_input
from citeloom.llm.repeats import RepeatSearch
from citeloom.llm.simhash import SimHash
from citeloom.storage import DoubleBufferedStage, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive, low-quality and toxic documents, including null or empty texts.

    Each row is evaluated on its full text, regardless of id, so duplicate rows get the same result.
    """
    model = QualityModel.fit(docs, read_input(spark, sf_dir, "labels"))
    return model.drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Texts without words, including nulls, form one group. Null ids sort last.
    """
    return SimHash(shingle_words=3, radius=2).drop_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that also occur in a document with a smaller id.

    Updates ``n_chars`` and drops documents that become empty. Null or empty texts and rows with a
    null id pass through unchanged. Rows with the same id are not deduplicated against each other.
    """
    deduped_df = RepeatSearch(window=50).drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Rows with a null or duplicate id are checked independently.
    """
    benchmark_df = read_input(spark, sf_dir, "benchmark")
    return Decontamination(window_words=10).drop_contaminated(docs, benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1024-token sequence.

    Every row is packed, regardless of id. A null or empty text encodes to just the EOS token.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage.

    Only the last two results and the current stage's scratch data are on disk at any time.
    """
    docs = read_documents(spark, sf_dir)
    staging = DoubleBufferedStage(spark)
    for _, transform in STAGES:
        with scratch_scope(spark):
            docs = staging.stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the training sequences"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    assemble_sequences(run(builder.getOrCreate(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
