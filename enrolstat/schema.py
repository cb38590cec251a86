"""Column layout of the enrolment table and of raw feed lines."""

from pyspark.sql import types as T

# The thirteen enrolment columns, in file order, with their Spark types.
ENROLMENT_FIELDS = [
    ("reg_date", T.DateType()),
    ("registrar", T.StringType()),
    ("private_agency", T.StringType()),
    ("state", T.StringType()),
    ("district", T.StringType()),
    ("sub_district", T.StringType()),
    ("pincode", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.LongType()),
    ("generated", T.LongType()),
    ("rejected", T.LongType()),
    ("mobile_number", T.LongType()),
    ("email_id", T.LongType()),
]

ENROLMENT_COLUMNS = [name for name, _ in ENROLMENT_FIELDS]
TEXT_COLUMNS = [name for name, t in ENROLMENT_FIELDS if isinstance(t, T.StringType)]
# Positions 8-12 hold integers in a delivered line.
INTEGER_COLUMNS = [name for name, t in ENROLMENT_FIELDS if isinstance(t, T.LongType)]

ENROLMENT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in ENROLMENT_FIELDS]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("registrar", T.StringType(), True),
        T.StructField("private_agency", T.StringType(), True),
        T.StructField("reg_date", T.DateType(), True),
        T.StructField("declared_lines", T.LongType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
    ]
)

DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("pincode", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("district", T.StringType(), True),
        T.StructField("sub_district", T.StringType(), True),
    ]
)

# Key of one delivered line; rows sharing it are copies of each other.
LINE_KEY = ["file_name", "line_no"]
