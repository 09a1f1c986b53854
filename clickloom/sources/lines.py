"""Convert export files to and from a table of lines (`file_path`, `line_no`, `line_text`).

This format is used to archive exports and to report invalid lines by file and line number.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.operators.quality import find_header_lines
from clickloom.operators.skew import running_total
from clickloom.parameters import normalize_input_paths
from clickloom.schemas import SOURCE_COLUMNS
from clickloom.sources.filesystem import SharedPath

LINES_PER_FILE = 2_000_000

# Characters that Spark escapes as %XX in partition directory names.
ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]""")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the text files at `paths` with 1-based line numbers. Large files are read and numbered in splits."""
    lines = spark.read.text(
        normalize_input_paths(paths), recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        # These IDs are only used for ordering within a split, which is stable across retries.
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered_lines = running_total(
        lines, "line_no", F.lit(1), ["file_path"], F.col("split"), ["position"]
    )
    return numbered_lines.select("file_path", "line_no", "line_text")


def unpack_lines(
    lines: DataFrame, root: str, lines_per_file: int = LINES_PER_FILE
) -> list[str]:
    """Extract the archived files into the new directory `root` and return the output directory paths.

    Large files are split into chunks so they can be written in parallel. Each chunk after the first
    gets its own header, which readers skip, so the chunks yield the same records as the original file.
    """
    chunk_index = F.greatest(
        F.lit(0), F.floor((F.col("line_no") - F.col("header_line_no")) / lines_per_file)
    )
    chunked_lines = lines.join(find_header_lines(lines), "file_path", "left").select(
        F.regexp_replace("file_path", r"/?[^/]*\z", "").alias("folder"),
        F.concat_ws("-", F.substring_index("file_path", "/", -1), chunk_index).alias(
            "file"
        ),
        (chunk_index > 0).alias("continues"),
        "line_no",
        "line_text",
    )
    is_chunk_start = (
        F.row_number().over(Window.partitionBy("folder", "file").orderBy("line_no"))
        == 1
    )
    header = F.when(F.col("continues") & is_chunk_start, ",".join(SOURCE_COLUMNS))
    (
        chunked_lines.withColumn("line_text", F.concat_ws("\n", header, "line_text"))
        .sortWithinPartitions("folder", "file", "line_no")
        .select("folder", "file", "line_text")
        .write.partitionBy("folder", "file")
        .text(root)
    )
    output_paths = SharedPath(lines.sparkSession, root).children()
    return [
        str(folder) for folder in output_paths if folder.name.startswith("folder=")
    ] or [root]


def unpacked_folder(root: str, folder: str) -> str:
    """Return the path where `unpack_lines` writes the files of the archived `folder`, if it has any."""
    return f"{root}/folder=" + ESCAPED_IN_FOLDER_NAMES.sub(
        lambda match: f"%{ord(match[0]):02X}", folder
    )
