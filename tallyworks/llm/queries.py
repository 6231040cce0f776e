"""Queries that apply each training-data operator to a full table, given a Spark session and a table directory."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    lit,
    sha2,
    size,
    translate,
    when,
    zeroifnull,
)

from tallyworks.llm import lm_scoring
from tallyworks.llm.bpe import BytePairCodec
from tallyworks.llm.chat import rotate_perspectives
from tallyworks.llm.collocations import mine_collocations
from tallyworks.llm.decontamination import with_leaks
from tallyworks.llm.language_id import train_language_filters, with_language
from tallyworks.llm.library_encoder import LibraryEncoder
from tallyworks.llm.license_templates import NOTICE_TEMPLATES, PHRASE_TEMPLATES
from tallyworks.llm.licenses import format_labels, scan_licenses
from tallyworks.llm.merkle import (
    DOCUMENT_FIELDS,
    build_manifest,
    compute_root_from_proof,
    hash_leaf,
    hash_proof,
)
from tallyworks.llm.near_duplicates import assign_duplicate_classes
from tallyworks.llm.token_counts import with_token_counts
from tallyworks.llm.token_store import fetch_tokens, write_tokens
from tallyworks.llm.top_k import filter_finite_vectors, find_nearest_neighbours
from tallyworks.llm.url_filter import ALLOW, BLOCK, has_spam_word, classify_urls
from tallyworks.llm.vocabularies import get_tokenizer_path
from tallyworks.sources.scratch import scratch_path
from tallyworks.sources.tables import open_tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test whether a document belongs to ``fold``, based on the CRC-32 of its id as a string. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, reporting the matched items and the minimum edit distance."""
    tables = open_tables(spark, sf_dir)
    return with_leaks(tables["documents"], tables["benchmark"]).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "leaks.item_id AS item_ids",
        "array_min(leaks.edits) AS fewest_edits",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the one to keep from each class."""
    return assign_duplicate_classes(open_tables(spark, sf_dir)["documents"]).withColumn(
        "keep", expr("doc_id = class_id")
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's license matches: base phrase matches, all labels and the highest evidence score."""
    scan = scan_licenses("text", PHRASE_TEMPLATES + NOTICE_TEMPLATES)
    scanned = (
        open_tables(spark, sf_dir)["documents"]
        .select("doc_id", scan.alias("scan"))
        .select("doc_id", "scan.*")
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(PHRASE_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        zeroifnull(array_max("matches.evidence")).alias("score"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by URL. Templates are learned from the rules, falling back to spam keywords."""
    pages = open_tables(spark, sf_dir)["pages"].select("page_id", "url")
    return classify_urls(pages, URL_RULES, has_spam_word(col("url"))).drop("url")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth vector by inner product, with components quantized to 1/64."""
    vectors = filter_finite_vectors(
        open_tables(spark, sf_dir)["embeddings"]
    ).selectExpr(
        "vec_id",
        "transform(embedding, x -> floor(64 * CAST(x AS DOUBLE))) AS embedding",
    )
    return find_nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, 20, skip_own=True
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a byte-level model and a word-frequency baseline, both trained on an 80% split."""
    documents = open_tables(spark, sf_dir)["documents"]
    held_out = _in_fold(1, 5)
    model = lm_scoring.train_language_model(documents.filter(~held_out))
    return lm_scoring.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def encode_documents(documents: DataFrame) -> DataFrame:
    """Return each document's byte-level BPE ``ids``, with SHA-256 digests of the ids and of the decoded text."""
    codec = BytePairCodec(documents.sparkSession, get_tokenizer_path(BYTE_TOKENIZER))
    encoded = documents.select(
        "doc_id", codec.round_trip("text").alias("coded")
    ).select("doc_id", "coded.*")
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    return encode_documents(open_tables(spark, sf_dir)["documents"]).drop("ids")


def token_store_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, fetch each by key, and return its offset and checksum."""
    documents = open_tables(spark, sf_dir)["documents"]
    encoder = LibraryEncoder(get_tokenizer_path(WORD_TOKENIZER), by_word=True)
    files = write_tokens(documents, scratch_path(spark, "tokens"), encoder, end_id=1)
    fetched = fetch_tokens(documents, files, as_bytes=True)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, using filters trained on a 75% split."""
    documents = open_tables(spark, sf_dir)["documents"]
    held_out = _in_fold(2, 4)
    predicted = with_language(
        documents.select("doc_id", "text"),
        train_language_filters(documents.filter(~held_out)),
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the text spans that contribute to the training loss."""
    return rotate_perspectives(open_tables(spark, sf_dir)["conversations"]).selectExpr(
        "conv_id",
        "speaker",
        "part",
        "size(messages) AS n_turns",
        "text",
        "loss_spans",
        "aggregate(loss_spans, 0, (chars, span) -> chars + span.end - span.start) AS loss_chars",
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language, ranked by association strength."""
    return mine_collocations(open_tables(spark, sf_dir)["documents"], top=2000)


def manifest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a Merkle tree over all documents and verify every proof, a third of them against lowercased text."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    audit_cols = {name: col(name) for name in DOCUMENT_FIELDS}
    audit_cols["text"] = when(_in_fold(0, 3), lowercased).otherwise(audit_cols["text"])
    manifest = build_manifest(
        open_tables(spark, sf_dir)["documents"],
        carry={"shown": hash_leaf(*audit_cols.values())},
    )
    proof_cols = [
        hash_proof("proof").alias("proof_sha256"),
        compute_root_from_proof("shown", "proof").alias("folded_root"),
    ]
    audited = manifest.select("doc_id", "leaf", "subroot", "root", *proof_cols)
    return audited.withColumn("verified", expr("folded_root = root"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents that exceed 512 tokens."""
    counted = with_token_counts(
        open_tables(spark, sf_dir)["documents"],
        get_tokenizer_path(BYTE_TOKENIZER),
        limit=512,
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
