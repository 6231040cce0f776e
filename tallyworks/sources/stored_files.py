"""Read raw file contents through Spark's built-in data sources, from any storage the session can access.

These sources skip hidden names, which start with a dot or an underscore. Hidden directories are added as extra roots.
Hidden files get an alias in a Hadoop ViewFs mount table scoped to the scan, so that tasks can read them in place.
"""

import re
from collections.abc import Iterable, Mapping
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    unhex,
    url_decode,
    when,
)

from tallyworks.session import derived_session, to_session
from tallyworks.sources.folders import Folder, has_invalid_checksum_path, open_file
from tallyworks.sources.scratch import scratch_path

MIN_BLOCK_BYTES = 4 << 20

_SNIFF_BYTES = 1 << 16
_HIDDEN_NAME = re.compile(r"/(\.[^/]*|_[^/=]*)(?=/|\Z)")


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def max_block_bytes(spark: SparkSession) -> int:
    """The most that one task should read of a file: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


class StoredFiles:
    """The files at or under ``roots``, with their ``sizes`` keyed by fully qualified URI."""

    def __init__(
        self, spark: SparkSession, sizes: Mapping[str, int], roots: Iterable[str]
    ):
        self.spark, self.sizes = spark, sizes
        self._table = f"aliases{uuid4().hex}"
        self._roots, self._links = set(input_roots := frozenset(roots)), {}
        for uri in filter(sizes.get, sizes):
            hidden_paths = [uri[: match.end()] for match in _HIDDEN_NAME.finditer(uri)]
            if uri in hidden_paths or has_invalid_checksum_path(uri):
                self._roots.discard(uri)
                self._add_alias(uri)
            if uri not in input_roots:
                self._roots.update(
                    path
                    for path in hidden_paths
                    if path != uri and any(map(path.startswith, input_roots))
                )

    @classmethod
    def below(
        cls, spark: SparkSession, path: str, ignored: str = "(?!)"
    ) -> "StoredFiles":
        """Find files at or under ``path``, skipping files and directories whose name matches the regex ``ignored``."""
        folder = Folder(spark, path)
        return cls(
            spark, dict(folder.files(re.compile(ignored).fullmatch)), [folder.uri]
        )

    def contents(self) -> DataFrame:
        """Return the ``file``, ``address``, ``length`` and lazily read ``content`` of each non-empty file."""
        file_col = self._file()
        alias_target = when(
            file_col.startswith("/"),
            unhex(regexp_extract(file_col, "[0-9a-f]+", 0)).cast("string"),
        )
        decoded_url = url_decode(replace(file_col, lit("+"), lit("%2B")))
        path_cols = [file_col, alias_target.otherwise(decoded_url).alias("address")]
        return self._scan(self.spark, "binaryFile").select(
            *path_cols, "length", "content"
        )

    def even_block_bytes(self) -> int:
        """Return a block size that uses every core but avoids splitting files written with the same parallelism."""
        bytes_per_core = (
            sum(self.sizes.values()) // self.spark.sparkContext.defaultParallelism
        )
        return min(
            max(bytes_per_core + bytes_per_core // 4, MIN_BLOCK_BYTES),
            max_block_bytes(self.spark),
        )

    def lines(self, block_bytes: int) -> DataFrame:
        """Read each ``file`` as raw ``lines``, stripping any byte order mark and ensuring a trailing line break.

        Large files are split into blocks at line boundaries and flagged ``is_cut``. The rows of a ``block`` are
        contiguous within one task.
        """
        largest_file = max(self.sizes, key=self.sizes.get, default=None)
        line_sep = (
            self._line_end(largest_file)
            if self.sizes.get(largest_file, 0) > block_bytes
            else "\n"
        )
        # Pin the split size so every pass sees the same blocks. By default it depends on the current cores and files.
        split_conf = {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.minPartitionNum": "1",
        }
        lines_df = self._scan(
            derived_session(self.spark, split_conf), "text", lineSep=line_sep
        ).select(
            self._file(),
            col("_metadata.file_block_start").alias("block"),
            (col("_metadata.file_size") > block_bytes).alias("is_cut"),
            concat(col("value").cast("binary"), lit(line_sep.encode())).alias("lines"),
        )
        return to_session(self.spark, lines_df)

    def _line_end(self, uri: str) -> str:
        """Detect a file's line separator. Either one reads any file correctly, but only a match allows splitting."""
        with open_file(self.spark, uri) as file:
            sample = file.read(_SNIFF_BYTES)
        return "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"

    def _add_alias(self, uri: str) -> None:
        """Mount a file under its hex-encoded URI, keeping the extension so Spark can detect the compression codec."""
        extension = "".join(re.findall(r"\.[a-z0-9]+\Z", uri))
        alias = f"/{uri.encode().hex()}{extension}"
        target = uri
        if has_invalid_checksum_path(uri):
            (copy_dir := Folder(self.spark, scratch_path(self.spark, "copy"))).copy_in(
                uri, f"file{extension}"
            )
            target = f"{copy_dir.uri}/file{extension}"
        self._roots.add(f"viewfs://{self._table}{alias}")
        self._links[f"fs.viewfs.mounttable.{self._table}.link.{alias}"] = quote(
            target, ":/@"
        )

    def _file(self) -> Column:
        """Return the column identifying a scanned file: its URL, or its alias without the mount table prefix."""
        url = col("_metadata.file_path")
        return (
            replace(url, lit(f"viewfs://{self._table}")) if self._links else url
        ).alias("file")

    def _scan(self, spark: SparkSession, file_format: str, **options: str) -> DataFrame:
        viewfs_conf = {"fs.viewfs.enable.inner.cache": "false"} if self._links else {}
        reader = spark.read.format(file_format).options(
            recursiveFileLookup="true", **options | self._links | viewfs_conf
        )
        was_copied = "startswith(_metadata.file_path, 'file:') AND contains(_metadata.file_name, ':')"
        return reader.load(sorted(map(literal_path, self._roots))).filter(
            f"NOT ({was_copied})"
        )


def split_into_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Like ``StoredFiles.lines``, but take a DataFrame of ``file`` and ``content`` and return one row per block."""
    window = f"decode(substring(content, at + 1, {block_bytes}), 'ISO-8859-1')"
    line_starts = f"at -> IF(at = 0, first_byte, at + nullif(regexp_instr({window}, '[\\r\\n]'), 0))"
    starts = f"array_compact(transform(sequence(0, length(content), {block_bytes}), {line_starts}))"
    spans = "transform(starts, (start, n) -> struct(start, nvl(get(starts, n + 1), length(content)) AS stop))"
    lines = "substring(content, span.start + 1, span.stop - span.start) || IF(span.stop = length(content), X'0A', X'')"
    blocks = f"transform({spans}, span -> struct(BIGINT(span.start) AS block, true AS is_cut, {lines} AS lines))"
    return (
        files_df.withColumn(
            "first_byte", expr("IF(startswith(content, X'EFBBBF'), 3, 0)")
        )
        .withColumn("starts", expr(starts))
        .selectExpr("file", f"inline({blocks})")
    )
