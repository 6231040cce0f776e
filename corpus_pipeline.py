"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination and BPE tokenization.

Each stage takes a session, the previous stage's output and the source table directory. The first three stages only
filter rows and preserve all input columns. All four process texts of any length without truncation and accept empty
input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm.decontamination import drop_contaminated
from tallyworks.llm.language_id import drop_unrecognised, train_language_filters
from tallyworks.llm.near_duplicates import drop_duplicates
from tallyworks.llm.queries import encode_documents
from tallyworks.session import companion_session, to_session
from tallyworks.sources.folders import Folder
from tallyworks.sources.scratch import scratch_path, scratch_scope
from tallyworks.sources.store import Batch, TableStore
from tallyworks.sources.tables import open_tables

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "3m"


def _limit_arrow_batch_size(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Use small Arrow batches unless a size is configured, since each batch is held in several off-heap copies."""
    return to_session(
        companion_session(
            spark, {BATCH_SETTING: spark.conf.get(BATCH_SETTING, BATCH_BYTES)}
        ),
        docs,
    )


def keep_recognised_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on rows labelled with ``lang`` and drop documents that match none of them.

    Null texts and texts with no letters are dropped. Rows are classified on their full text, even if ``lang`` or
    ``doc_id`` is missing. Duplicate rows are either all kept or all dropped.
    """
    docs = _limit_arrow_batch_size(spark, docs)
    return drop_unrecognised(docs, train_language_filters(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on full text, keeping the document with the smallest id in each near-duplicate cluster.

    Identical rows collapse to one, null text is treated as empty, and non-null ids take precedence over null ids.
    """
    return drop_duplicates(_limit_arrow_batch_size(spark, docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` table item anywhere in their text. Null and empty texts are kept."""
    return drop_contaminated(
        _limit_arrow_batch_size(spark, docs), open_tables(spark, sf_dir)["benchmark"]
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ids and digests for round-trip verification. Null text yields no tokens."""
    return encode_documents(_limit_arrow_batch_size(spark, docs))


STAGES = [
    ("language_id", keep_recognised_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def _materialize_stages(
    spark: SparkSession, sf_dir: str, stages: int, work_dir: str | None
) -> DataFrame:
    """Materialize the output of the first ``stages`` stages, freeing intermediate scratch data once it is written."""
    if not stages:
        return open_tables(spark, sf_dir)["documents"]
    name, stage = STAGES[stages - 1]
    store = TableStore(
        spark, f"{work_dir}/{name}" if work_dir else scratch_path(spark, name)
    )
    source_batch = Batch(Folder(spark, sf_dir).uri)
    if name in store and not store.has_applied(source_batch):
        raise FileExistsError(
            f"{work_dir} holds the work on other documents than those of {sf_dir}"
        )
    if name not in store:
        with scratch_scope(spark):
            docs = _materialize_stages(spark, sf_dir, stages - 1, work_dir)
            store.write(replace={name: stage(spark, docs, sf_dir)}, batch=source_batch)
    return store[name]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing each stage's output to shared storage.

    If ``work_dir`` is set, checkpoints are retained so an interrupted run resumes after its last completed stage.
    """
    return _materialize_stages(spark, sf_dir, len(STAGES), work_dir)
