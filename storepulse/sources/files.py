"""Row order of text files read in parallel.

CSV readers expose no line number. A row's position is recovered from its
file, the start of its split in the file, and its position inside the split
(``monotonically_increasing_id`` grows by one per row within a task). Split
offsets come from counts per split, so no single task sorts a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.operators.ordinal import with_ordinal

_SPLIT_SHIFT = 1 << 33


def with_file_order(df: DataFrame, name: str = "row_index", file_col: str = "source_file",
                    keep=None) -> DataFrame:
    """Add the source file path and the 0-based row position within that file.

    ``df`` must come straight from a file scan. Rows failing the optional
    ``keep`` predicate are dropped before numbering.
    """
    tagged = df.withColumns({file_col: F.col("_metadata.file_path"), "_split": F.col("_metadata.file_block_start")})
    if keep is not None:
        tagged = tagged.filter(keep)
    tagged = tagged.withColumn("_mono", F.monotonically_increasing_id())
    splits = tagged.groupBy(file_col, "_split").agg(F.min("_mono").alias("_first"))
    splits = splits.withColumn("_split_no", F.row_number().over(Window.partitionBy(file_col).orderBy("_split")) - 1)
    keyed = tagged.join(splits, [file_col, "_split"]).withColumn(
        "_key", F.col("_split_no") * F.lit(_SPLIT_SHIFT) + (F.col("_mono") - F.col("_first")))
    return with_ordinal(keyed, "_key", name, (file_col,)).drop("_split", "_mono", "_first", "_split_no", "_key")
