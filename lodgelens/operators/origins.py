"""Infer travellers' countries of origin from the language of their reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnotnull

from lodgelens.functions.language import country_label, usable_code


def with_country_label(
    reviews: DataFrame, lang_code: Column | None = None
) -> DataFrame:
    """Add ``country_label`` and drop reviews whose language code is null.

    ``lang_code`` defaults to ``usable_code("language")``.
    """
    with_code = reviews.withColumn(
        "_code", usable_code("language") if lang_code is None else lang_code
    )
    labelled = with_code.filter(isnotnull("_code")).withColumn(
        "country_label", country_label("_code")
    )
    return labelled.drop("_code")


def count_reviews_by_country(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``review_count`` and any extra aggregates per hotel and country."""
    by_country = with_country_label(reviews).groupBy("hotel_id", "country_label")
    return by_country.agg(count("*").alias("review_count"), *extra_aggs)
