"""Predefined queries over ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each query applies one operator to a whole table, either passed in or read from ``data_dir``. Texts
and ids are reported as digests to keep results small and comparable across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from citeloom.llm import packing, sharding, token_counts, token_files, url_filter
from citeloom.llm.decontamination import Decontamination
from citeloom.llm.encoding import Encoder, resolve_tokenizer_path
from citeloom.llm.hard_negatives import HardNegativeMiner
from citeloom.llm.language import LanguageModel
from citeloom.llm.quality import QualityModel
from citeloom.llm.repeats import RepeatSearch
from citeloom.llm.simhash import SimHash
from citeloom.llm.vector_index import Hnsw
from citeloom.llm.whitening import Whitening
from citeloom.sources.tables import repartition_if_small
from citeloom.storage import create_local_df, read_or_empty, new_scratch_path, stage

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
N_SHARDS = 40

# Each site rule is a (verdict, host, path) tuple.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it across all cores if it is a single small file."""
    documents = read_input(spark, data_dir, "documents")
    files = documents.inputFiles()
    return repartition_if_small(documents, files[0]) if len(files) == 1 else documents


def token_counts_across_edits(
    documents: DataFrame, edits: Column, tokenizer_dir: str | None = None
) -> DataFrame:
    """Index and stage all documents, apply edits, and report token counts before and after.

    ``edits`` is a ``token_counts.EDITS_TYPE`` expression over ``doc_id`` and ``text``.
    """
    encoder = Encoder(
        documents.sparkSession, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    index = stage(token_counts.build_index(documents, encoder))
    return token_counts.apply_edits(index.withColumn("edits", edits), encoder).select(
        "doc_id",
        col("n_tokens_before").alias("n_tokens"),
        col("n_tokens").alias("n_tokens_edited"),
        "n_edits",
        "n_encoded_chars",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    benchmark = read_input(spark, data_dir, "benchmark")
    report = Decontamination().report(read_documents(spark, data_dir), benchmark)
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_file_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    encoder = Encoder(spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    token_files.write_token_files(
        read_input(spark, data_dir, "documents"), path, encoder, END_ID
    )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to URL patterns.

    The patterns are ``url_filter.UNWANTED_PATTERNS`` plus the ``url_patterns`` table, if it exists.
    """
    sites = create_local_df(
        spark, SITE_RULES, "verdict string, host string, path string"
    )
    blocklist = [
        (url_filter.BLOCK, pattern) for pattern in url_filter.UNWANTED_PATTERNS
    ]
    patterns = create_local_df(spark, blocklist, "verdict string, pattern string")
    custom_patterns = read_or_empty(
        spark, f"{data_dir}/url_patterns.parquet", patterns.schema
    )
    rules = url_filter.compile_site_rules(sites).union(
        url_filter.compile_pattern_rules(patterns.union(custom_patterns))
    )
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    classified_df = url_filter.classify_urls(pages, rules)
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its group."""
    groups = SimHash().groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents, then score the whole corpus."""
    labels = read_input(spark, data_dir, "labels")
    model = QualityModel.fit(read_input(spark, data_dir, "documents"), labels)
    return model.report(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings seen in an earlier document."""
    report = RepeatSearch().report(read_documents(spark, data_dir))
    zero = lit(0).cast("long")
    return report.select(
        "doc_id",
        "n_bytes",
        aggregate("removed", zero, lambda acc, span: acc + span.end - span.start).alias(
            "n_removed"
        ),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within 1024-token training sequences."""
    pieces = training_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return packing.assign_sequences(pieces.drop("ids"), SEQUENCE_TOKENS)


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize a corpus into pieces that fit a sequence, each with its token ids and checksum."""
    encoder = Encoder(
        documents.sparkSession, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    pieces = packing.split_into_pieces(documents, encoder, SEQUENCE_TOKENS, END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack any corpus, returning the columns of ``packed_pieces`` followed by ``ids``."""
    packed_df = packing.assign_sequences(
        training_pieces(documents, tokenizer_dir), SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents, then predict the nearest language for all of them.

    ``rejected`` flags texts too dissimilar to that language for the prediction to be reliable.
    """
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    model = LanguageModel.fit(read_documents(spark, data_dir).filter(~held_out))
    return model.predict(read_documents(spark, data_dir)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        col("similarity").alias("score"),
        "rejected",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves
    every shard boundary.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    sizes_df = read_input(spark, data_dir, "documents").select(
        "doc_id", octet_length("text").alias("n_bytes"), checksum.alias("text_crc32")
    )
    slots = sharding.assign_shards(
        sizes_df, N_SHARDS, text_bytes="n_bytes", text_hash="text_crc32"
    )
    return slots.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each id divisible by 20."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return Hnsw().index(embeddings).search(embeddings.filter(col("vec_id") % 20 == 0))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, with three hard negatives each, for every id divisible by 50."""
    return HardNegativeMiner().mine(embeddings, col("vec_id") % 50 == 0)


def whitened_components(embeddings: DataFrame, n_components: int = 32) -> DataFrame:
    """Whiten integer embeddings and return one row per vector component, with fit statistics.

    ``deviation`` is a vector's squared distance from the mean, scaled by ``n`` squared to make it
    an integer. It is exact, or null on 64-bit overflow.
    """
    model = Whitening.fit(embeddings)
    valid_df = model.usable(
        embeddings.select("vec_id", col("embedding").cast("array<long>"))
    )
    dim_totals = (
        valid_df.select(posexplode("embedding")).groupBy("pos").sum("col").collect()
    )
    sums = lit([total for _, total in sorted(dim_totals)]).cast("array<long>")

    def square_scaled_diff(value: Column, total: Column) -> Column:
        diff = try_subtract(try_multiply(value, lit(model.n)), total)
        return try_multiply(diff, diff)

    squares = zip_with("embedding", sums, square_scaled_diff)
    deviation_df = valid_df.withColumn(
        "deviation", aggregate(squares, lit(0).cast("long"), try_add)
    )
    # A non-outer explode would make Catalyst whiten twice, just to filter out empty arrays.
    components_df = model.transform(deviation_df, n_components).select(
        "vec_id", "deviation", posexplode_outer("whitened").alias("pos", "whitened")
    )
    return components_df.dropna(subset="pos").select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(model.identity_error(valid_df, n_components)).alias("identity_error"),
    )
