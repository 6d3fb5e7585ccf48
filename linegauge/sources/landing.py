"""Streaming reads, writes and schema inference for JSON Lines files in a landing folder.

An upload is either a plain file, whose arrival time is its modification time, or a folder of part
files named `upload=<arrival in epoch microseconds>_<URL-encoded file name>`. Part files let multiple
tasks write one large upload in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linegauge.session import configure
from linegauge.sources import files

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UPLOAD_FOLDER_PATTERN = r"^upload=(-?\d+)_(.*)"
_LINES_PER_PART = 100_000
# The groups capture whole strings and one digit per number component, so inferred types depend on syntax, not magnitude.
_STRING_OR_NUMBER_PATTERN = (
    r'("(?:[^"\\]++|\\.)*+")|(\d)\d*+(?:(\.\d)\d*+)?(?:([eE])[-+]?(\d)\d*+)?'
)


def write_landing_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines (`file_name`, `line_no`, `landed_at`, `body`) to a landing folder as uploads."""
    upload_key = F.concat_ws(
        "_", F.unix_micros("landed_at"), F.url_encode("file_name")
    ).alias("upload")
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    (
        lines.select(upload_key, "line_no", "body")
        .repartition(num_partitions, "upload", F.expr(f"line_no DIV {_LINES_PER_PART}"))
        .sortWithinPartitions("upload", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("upload")
        .text(folder)
    )


def stream_records(
    spark: SparkSession, folder: str, schema: StructType, max_bytes_per_trigger: int
) -> DataFrame:
    """Parse each line from `stream_lines` into the fields of `schema`.

    Missing or mistyped fields are null. A line that is not exactly one JSON object yields null for
    every field; the row is retained so that validation can account for it.
    """
    lines = stream_lines(spark, folder, max_bytes_per_trigger)
    return lines.withColumn("record", parse_record("line", schema)).select(
        "record.*", "landed_at", "source_file"
    )


def parse_record(line_column: str, schema: StructType) -> Column:
    return F.from_json(
        F.when(_is_single_json_object(line_column), F.col(line_column)),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def stream_lines(
    spark: SparkSession, folder: str, max_bytes_per_trigger: int
) -> DataFrame:
    """Stream each non-blank `line` with its `landed_at` and `source_file`, oldest files first."""
    files.make_folder(spark, folder)
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": max_bytes_per_trigger,
    }
    lines = spark.readStream.options(**options).text(folder)
    parent_folder = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    arrival_micros, encoded_name = (
        F.regexp_extract(parent_folder, _UPLOAD_FOLDER_PATTERN, group)
        for group in (1, 2)
    )
    # The name is encoded three times: by `write_landing_files`, as a partition folder, and as a URI.
    upload_metadata = F.struct(
        F.timestamp_micros(arrival_micros.cast("long")).alias("landed_at"),
        F.url_decode(F.url_decode(F.url_decode(encoded_name))).alias("source_file"),
    )
    file_metadata = F.struct(
        F.expr("_metadata.file_modification_time AS landed_at"),
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file"),
    )
    return (
        lines.filter(F.col("value").rlike(r"\S"))
        .select(
            F.col("value").alias("line"),
            F.when(arrival_micros != "", upload_metadata)
            .otherwise(file_metadata)
            .alias("origin"),
        )
        .select("line", "origin.*")
    )


def infer_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the `data_type` of each top-level `field_name` from all JSON objects in a folder."""
    files.make_folder(spark, folder)
    lines = spark.read.option("recursiveFileLookup", True).text(folder).toDF("line")
    return resolve_field_types(infer_value_types(lines)).drop("kinds")


def infer_value_types(lines: DataFrame) -> DataFrame:
    """Return the value types (`kind`) observed for each top-level `field_name`. Duplicate keys use the last value."""
    configure(lines.sparkSession)
    normalized_line = F.regexp_replace("line", _STRING_OR_NUMBER_PATTERN, "$1$2$3$4$5")
    objects = lines.filter(_is_single_json_object("line")).select(
        F.try_parse_json(normalized_line).alias("object")
    )
    fields = objects.lateralJoin(
        lines.sparkSession.tvf.variant_explode(F.col("object").outer())
    )
    kind_expr = """CASE
        WHEN type = 'VOID' THEN NULL
        WHEN type = 'DOUBLE' OR startswith(type, 'DECIMAL') THEN 'double'
        WHEN type = 'OBJECT' THEN 'struct'
        ELSE lower(type)
    END AS kind"""
    value_types = fields.selectExpr(
        "key AS field_name", "substring_index(schema_of_variant(value), '<', 1) AS type"
    )
    return value_types.distinct().selectExpr("field_name", kind_expr)


def resolve_field_types(value_types: DataFrame) -> DataFrame:
    """Return each field's observed types (`kinds`) and their common `data_type`.

    A mix of `bigint` and `double` widens to `double`. Any other mix resolves to `string`, as does a
    field that is always null.
    """
    data_type_expr = """CASE
        WHEN size(kinds) = 1 THEN kinds[0]
        WHEN kinds = array('bigint', 'double') THEN 'double'
        ELSE 'string'
    END AS data_type"""
    types_by_field = value_types.groupBy("field_name").agg(
        F.sort_array(F.collect_set("kind")).alias("kinds")
    )
    return types_by_field.selectExpr("*", data_type_expr)


def _is_single_json_object(line_column: str) -> Column:
    """Check that a line contains exactly one JSON object.

    Spark's parsers stop after the first value, so the line is wrapped in an array to detect trailing content.
    """
    return F.expr(
        rf"{line_column} RLIKE r'^\s*\{{' AND json_array_length(concat('[', {line_column}, ']')) = 1"
    )
