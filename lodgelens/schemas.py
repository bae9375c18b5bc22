"""Declared schemas for the input sheets, the feeds and the warehouse's base tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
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
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


class SchemaError(ValueError):
    """Raised when an input doesn't match its declared schema."""


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


HOTEL_SHEET = _build_schema(
    row_no=BIGINT,
    locationid=STRING,
    name=STRING,
    parentgeo=STRING,
    parentgeoid=STRING,
    latitude=STRING,
    longitude=STRING,
)

REVIEW_SHEET = _build_schema(
    row_no=BIGINT,
    id=STRING,
    locationid=STRING,
    userid=STRING,
    username=STRING,
    language=STRING,
    rating=STRING,
    additionalratings=STRING,
    createddate=STRING,
    helpfulvotes=STRING,
    title=STRING,
    text=STRING,
    staydate=STRING,
    triptype=STRING,
)

HOTELS = _build_schema(
    hotel_id=STRING,
    name=STRING,
    parent_geo=STRING,
    parent_geo_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    average_rating=DOUBLE,
    review_count=BIGINT,
    source=STRING,
    created_at=TIMESTAMP,
    last_updated=TIMESTAMP,
)

REVIEWS = _build_schema(
    review_id=STRING,
    hotel_id=STRING,
    user_id=STRING,
    username=STRING,
    language=STRING,
    rating=BIGINT,
    additional_ratings=STRING,
    created_date=DATE,
    helpful_votes=BIGINT,
    title=STRING,
    text=STRING,
    stay_date=DATE,
    trip_type=STRING,
    sentiment_score=DOUBLE,
    ingested_at=TIMESTAMP,
)

PHOTOS = _build_schema(
    photo_id=STRING,
    hotel_id=STRING,
    query_used=STRING,
    result_rank=BIGINT,
    url_regular=STRING,
    url_thumb=STRING,
    photographer_name=STRING,
    photographer_username=STRING,
    photo_page=STRING,
    color=STRING,
    likes=BIGINT,
    fetched_at=TIMESTAMP,
    is_fallback=BOOLEAN,
)

METRICS = _build_schema(
    hotel_id=STRING,
    review_count=BIGINT,
    average_rating=DOUBLE,
    average_sentiment=DOUBLE,
    positive_ratio=DOUBLE,
)

SCORE_UPDATES = _build_schema(
    review_id=STRING, sentiment_score=DOUBLE, scored_at=TIMESTAMP
)

PHOTO_SEARCHES = _build_schema(
    request_id=BIGINT,
    query_text=STRING,
    requested_at=TIMESTAMP,
    status_code=INT,
    body=STRING,
)

SEARCH_RESPONSE = _build_schema(
    results=ArrayType(
        _build_schema(
            id=STRING,
            urls=_build_schema(regular=STRING, thumb=STRING),
            user=_build_schema(name=STRING, username=STRING),
            links=_build_schema(html=STRING),
            color=STRING,
            likes=BIGINT,
        )
    )
)

ENGLISH_LEXICON = _build_schema(term=STRING, kind=STRING, weight=DOUBLE)

PHRASE_LEXICON = _build_schema(phrase=STRING, weight=DOUBLE)

BASE_TABLES = {"hotels_core": HOTELS, "hotel_reviews": REVIEWS, "hotel_photos": PHOTOS}

# Range partitioning key for each partitioned table.
RANGE_KEYS = {"hotel_reviews": "review_id"}

# The metrics table is excluded because its columns depend on the job that last wrote it.
DECLARED_SCHEMAS = {
    **BASE_TABLES,
    "raw_hotels": HOTEL_SHEET,
    "raw_reviews": REVIEW_SHEET,
    "score_updates": SCORE_UPDATES,
    "photo_searches": PHOTO_SEARCHES,
    "english_lexicon": ENGLISH_LEXICON,
    "phrase_lexicon": PHRASE_LEXICON,
}


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` unless each expected column appears exactly once with the right type."""
    errors = []
    for field in expected:
        types = [other.dataType for other in actual if other.name == field.name]
        if len(types) != 1:
            errors.append(f"{field.name} is {'repeated' if types else 'missing'}")
        elif types[0] != field.dataType:
            errors.append(
                f"{field.name} is {types[0].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.select("*", *(lit(None).cast(f.dataType).alias(f.name) for f in missing))
