"""Jobs that run the corpus operators on a data directory with production settings.

Each job reads full tables and returns one row per document or page. Large outputs, such as token
IDs, are reported as digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    btrim,
    coalesce,
    col,
    crc32,
    length,
    lit,
    replace,
    sha2,
    size,
    to_json,
)

from grantlake.llm.documents import text_or_empty
from grantlake.llm.exact_dedup import find_exact_duplicates
from grantlake.llm.html_extraction import bootstrap_extractor, extract_main_text
from grantlake.llm.importance import ImportanceModel, select_example_documents, resample
from grantlake.llm.jaccard_join import find_near_duplicates
from grantlake.llm.language_id import LanguageModel
from grantlake.llm.mixing import plan_mix, assign_cyclic_weights
from grantlake.llm.quality_rules import evaluate_quality
from grantlake.llm.secret_scan import ScanLedger, scan_secrets
from grantlake.llm.sentence_pieces import PieceTokenizer
from grantlake.llm.sharding import shard_documents
from grantlake.session import new_scratch_path
from grantlake.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents that resemble those labelled high quality.

    The sample fraction equals the fraction of quality labels that are positive. If there are no
    quality labels, all documents are selected.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    is_high_quality = col("quality") == 1
    fraction = labels.agg(coalesce(avg(is_high_quality.cast("int")), lit(1.0))).first()[
        0
    ]
    model = ImportanceModel.fit(
        select_example_documents(docs, labels.filter(is_high_quality)), docs
    )
    return resample(docs, model, k=round(fraction * docs.count()))


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics and check the quality rules and its source's failure rate."""
    return evaluate_quality(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate documents whose word 5-grams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on automatically labelled pages."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    extracted = extract_main_text(pages, bootstrap_extractor(pages))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are exact duplicates apart from whitespace, and keep one per group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of 150% of the corpus."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and then decode every document with the SentencePiece model."""
    return compute_round_trip_digests(read_documents(spark, data_dir))


def compute_round_trip_digests(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's token count and the digests of its token IDs and decoded text.

    Pass ``ids`` or ``text`` in ``extra_cols`` to include those columns as well.
    """
    # Serialize through JSON to avoid allocating a string for each token ID.
    serialized_ids = replace(btrim(to_json("ids"), lit("[]")), lit(","), lit(" "))
    decoded = PieceTokenizer(docs.sparkSession, SENTENCEPIECE_MODEL).round_trip(docs)
    return decoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into 16 shards of nearly equal byte size, with a checksum of each output text.

    Range boundaries change with the number of shards, so ``grown_shard`` cannot be guaranteed and
    is always null.
    """
    return shard_documents(
        read_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "document.doc_id",
        "size",
        crc32(text_or_empty("document.text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% ``held_out`` split."""
    docs = read_documents(spark, data_dir)
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageModel.fit(docs.filter(~is_holdout)).identify(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
