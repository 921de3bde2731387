"""Explicit schemas. Schema inference is avoided because paper ids look numeric but are strings."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(DOUBLE)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


SNAPSHOT_ENTRY = build_schema(
    paper_id=STRING,
    submitter=STRING,
    authors=STRING,
    authors_parsed=ArrayType(STRING_ARRAY),
    title=STRING,
    abstract=STRING,
    categories=STRING,
    comments=STRING,
    journal_ref=STRING,
    doi=STRING,
    report_no=STRING,
    license=STRING,
    versions=ArrayType(build_schema(version=STRING, created=STRING)),
    update_date=STRING,
)

FEED_RESULT = build_schema(
    entry_id=STRING,
    title=STRING,
    summary=STRING,
    authors=ArrayType(build_schema(name=STRING)),
    primary_category=STRING,
    categories=STRING_ARRAY,
    published=TIMESTAMP,
    updated=TIMESTAMP,
    doi=STRING,
    journal_ref=STRING,
    comment=STRING,
    fetched_at=TIMESTAMP,
)

_DESCRIPTIVE_FIELDS = build_schema(
    paper_id=STRING,
    title=STRING,
    abstract=STRING,
    authors=STRING_ARRAY,
    primary_category=STRING,
    all_categories=STRING_ARRAY,
)
_STATUS_FIELDS = build_schema(
    version=LONG, doi=STRING, journal_ref=STRING, comment=STRING
)

LAKE_PARTITION = build_schema(lake_category=STRING, yyyymm=INT)
LAKE_RECORD = build_schema(
    _DESCRIPTIVE_FIELDS, build_schema(published=STRING, updated=STRING), _STATUS_FIELDS
)
PARTITIONED_LAKE_RECORD = build_schema(LAKE_PARTITION, LAKE_RECORD)

BASE_PAPER = build_schema(
    _DESCRIPTIVE_FIELDS, _STATUS_FIELDS, date_published=DATE, date_updated=DATE
)
PAPER = build_schema(
    BASE_PAPER,
    submission_year=LONG,
    submission_month=LONG,
    has_code=BOOLEAN,
    is_survey=BOOLEAN,
)

TAXONOMY = build_schema(
    category_id=STRING, category_group=STRING, category_name=STRING, description=STRING
)

PAPER_FACT = build_schema(
    paper_id=STRING,
    title=STRING,
    authors=STRING_ARRAY,
    primary_category=STRING,
    all_categories=STRING_ARRAY,
    category=STRING,
    subject_group=STRING,
    version=LONG,
    doi=STRING,
    journal_ref=STRING,
    is_published=BOOLEAN,
    comment=STRING,
    date_published=TIMESTAMP,
    date_updated=DATE,
    year=LONG,
    month=LONG,
    has_code=BOOLEAN,
    is_survey=BOOLEAN,
)

ENCODER_INPUT = build_schema(
    paper_id=STRING,
    title=STRING,
    abstract=STRING,
    primary_category=STRING,
    category=STRING,
    date_published=DATE,
    year=LONG,
    month=LONG,
)

PAPER_KEYWORD = build_schema(
    paper_id=STRING, keyword=STRING, score=DOUBLE, extracted_at=TIMESTAMP
)

PAPER_EMBEDDING = build_schema(
    paper_id=STRING,
    keywords=STRING_ARRAY,
    embedding=VECTOR,
    model_version=STRING,
    embedded_at=TIMESTAMP,
)
