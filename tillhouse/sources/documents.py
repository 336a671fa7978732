"""Read and write tables as JSON Lines, with one flat document per row for import into a document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, json_object_keys, size
from pyspark.sql.types import StructType

# Include null fields in every document and preserve microsecond precision in timestamps.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_documents(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as UTF-8 JSON Lines files, overwriting the directory."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(folder, encoding="UTF-8")


def read_documents(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read each exported document's parsed fields, field count (`n_members`) and raw JSON (`document`)."""
    lines = spark.read.text(folder).withColumnRenamed("value", "document")
    parsed = lines.withColumn("members", from_json("document", schema, JSON_OPTIONS))
    return parsed.select(
        "members.*", size(json_object_keys("document")).alias("n_members"), "document"
    )
