"""Reader for wide EEG CSV files: an optional segment ID, one column per reading, then the class."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.operators.ordering import with_content_ids
from careloom.sources.storage import list_wildcard_values

SIGNAL_LENGTH = 178
# The wildcard matches the split name.
SIGNAL_FILE_PATTERN = "seizure_*.csv"


def read_signals(
    spark: SparkSession, location: str, length: int = SIGNAL_LENGTH, ids: bool = True
) -> DataFrame:
    """Read all splits as rows of ``segment_id``, ``split``, ``readings`` and ``y``.

    Rows with the wrong field count or an unparseable field have null ``readings`` and keep their
    raw text in ``broken_line``. If ``ids`` is false, segment IDs are derived from row content.
    """
    reading_cols = [f"x{i}" for i in range(length)]
    fields = ["segment_id bigint"] if ids else []
    fields += [
        *(f"{name} float" for name in reading_cols),
        "y string",
        "broken_line string",
    ]
    reader = spark.read.schema(", ".join(fields)).option(
        "columnNameOfCorruptRecord", "broken_line"
    )

    def read_split(split: str) -> DataFrame:
        split_df = reader.csv(
            f"{location}/{SIGNAL_FILE_PATTERN.replace('*', split)}", header=True
        )
        return split_df.withColumn("split", F.lit(split))

    raw_df = reduce(
        DataFrame.union,
        map(read_split, list_wildcard_values(spark, location, SIGNAL_FILE_PATTERN)),
    )
    segments = raw_df.selectExpr(
        *(["segment_id"] if ids else []),
        "split",
        f"if(broken_line IS NULL, array({', '.join(reading_cols)}), NULL) AS readings",
        "try_cast(y AS int) AS y",
        "broken_line",
    )
    return segments if ids else with_content_ids(segments, "segment_id")
