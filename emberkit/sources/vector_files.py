"""Reader and writer for word vectors in the word2vec text format.

The header line contains the word count and the vector dimension. Each subsequent line contains a
word and its vector values. An optional vocabulary file lists ``word frequency`` pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    format_string,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from emberkit.functions.text import is_one_word, words
from emberkit.functions.vectors import zero_non_finite
from emberkit.runtime import run_concurrently
from emberkit.sources.lines import read_lines


def get_export_error(width: int) -> Column:
    """Return the reason a ``(word, vec)`` row cannot be exported, or null if it is valid."""
    has_expected_width = coalesce(array_size("vec") == width, lit(False))
    return when(~is_one_word("word"), "not_one_word").when(
        ~has_expected_width, "wrong_width"
    )


def write_word_vectors(
    vectors: DataFrame, width: int, path: str, vocabulary_path: str
) -> None:
    """Write validated ``(word, frequency, vec)`` rows sorted by descending frequency, then word.

    Values are formatted to six decimal places, and non-finite values become 0. The output spans
    files whose names sort in line order; only the first contains the header.
    """
    spark = vectors.sparkSession
    sort_cols = [desc_nulls_last("frequency"), "word"]
    values = transform(
        zero_non_finite("vec"), lambda x: format_string("%.6f", x.cast("double"))
    )
    header_df = spark.sql("SELECT ? AS header", [f"{vectors.count()} {width}"])
    combined_df = vectors.unionByName(header_df, allowMissingColumns=True)
    line = coalesce("header", concat_ws(" ", "word", values))
    output_df = combined_df.orderBy(asc_nulls_last("header"), *sort_cols).select(line)
    vocab_df = vectors.dropna(subset="frequency").orderBy(*sort_cols)
    run_concurrently(
        spark,
        lambda: output_df.write.text(path),
        lambda: vocab_df.select(concat_ws(" ", "word", "frequency")).write.text(
            vocabulary_path
        ),
    )


def read_word_vectors(
    spark: SparkSession, path: str, vocabulary_path: str | None = None
) -> tuple[DataFrame, int]:
    """Read word vectors and return ``(word, position, frequency, vec)`` rows and their dimension.

    ``position`` is the zero-based line number, excluding the header. ``frequency`` is null for
    words missing from the vocabulary file. Raises ValueError if a vector's dimension does not
    match the header.
    """
    lines = read_lines(spark, path).select("line_no", words("line").alias("fields"))
    is_header = col("line_no") == 0
    width_and_line = struct(size("fields") - 1, "line_no")
    header, *min_max_widths = lines.agg(
        F.max(when(is_header, col("fields"))),
        F.min(when(~is_header, width_and_line)),
        F.max(when(~is_header, width_and_line)),
    ).first()
    if not header or len(header) != 2 or not all(field.isdecimal() for field in header):
        raise ValueError(f"{path} does not start with a word count and a width")
    width = int(header[1])
    for actual_width, line_no in filter(None, min_max_widths):
        if actual_width != width:
            raise ValueError(
                f"line {line_no + 1} of {path} has {actual_width} values, not {width}"
            )

    vectors = lines.filter(~is_header).select(
        col("fields")[0].alias("word"),
        (col("line_no") - 1).alias("position"),
        F.slice("fields", 2, width).cast("array<double>").alias("vec"),
    )
    if vocabulary_path is None:
        vectors = vectors.withColumn("frequency", lit(None).cast("bigint"))
    else:
        vocab_df = spark.read.text(vocabulary_path).select(
            words("value").alias("fields")
        )
        counts = vocab_df.select(get("fields", 0), get("fields", 1).cast("bigint"))
        vectors = vectors.join(counts.toDF("word", "frequency"), "word", "left")
    return vectors.select("word", "position", "frequency", "vec"), width
