"""Review-site tables: names, declared schemas and Parquet readers.

Readers take the folder as an argument and declare the schema wherever the
job depends on it, so nothing is inferred from the data at read time and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

# Order of review versions: of rows sharing a review_id the greatest in these
# columns, nulls lowest, is the current one.
REVIEW_VERSION_ORDER = ("useful", "cool", "funny")

# The same with ties decided by the text, for jobs whose result depends on it.
TEXT_VERSION_ORDER = (*REVIEW_VERSION_ORDER, "text")

# Dataset name -> (table name, key column or None).
DATASETS = {
    "review": ("reviews", "review_id"),
    "business": ("businesses", "business_id"),
    "user": ("reviewers", "user_id"),
    "tip": ("tips", None),
    "checkin": ("checkins", "business_id"),
}

LEXICON_TABLES = ("pos_lexicon", "valence_lexicon", "boosters", "negators")


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def table_stamp(spark: SparkSession, root: str, table: str) -> tuple:
    """Names, sizes and times of a table's files, which differ once its rows have changed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def read_table(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame:
    """Read one Parquet table of ``root``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, table))


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The reviews table with its declared schema."""
    return read_table(spark, root, "reviews", REVIEW_SCHEMA)
