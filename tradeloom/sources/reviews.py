"""Raw JSON review lines: parse, extract the text, quarantine unusable lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD_JSON = "BAD_JSON"
MISSING_TEXT = "MISSING_TEXT"

# An object may repeat a key; the last value counts, as in most JSON readers.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _parsed(line: Column) -> tuple[Column, Column]:
    # The parser stops at the end of the first value. Only a line that holds
    # exactly one value can be read both as the sole entry of an array and as
    # the field of an object, since what may follow the value differs.
    in_array = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}")))
    value = F.try_variant_get(in_array, "$[0]", "variant")
    is_object = in_array.isNotNull() & in_object.isNotNull() & F.schema_of_variant(value).startswith("OBJECT")
    return value, is_object


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Every line with ``reason`` (NULL when usable) and the decoded fields.

    A line is usable when it is one JSON object whose ``reviewText`` is a
    string. Parsing is native (``try_parse_json`` to a variant), so JSON
    escapes are decoded and malformed lines give NULL instead of failing.
    """
    reviews.sparkSession.conf.set(REPEATED_KEYS, "true")
    value, is_object = _parsed(F.col("line"))
    text_type = F.schema_of_variant(F.variant_get(value, "$.reviewText", "variant"))
    reason = F.when(~F.coalesce(is_object, F.lit(False)), F.lit(BAD_JSON)).when(
        F.coalesce(text_type != "STRING", F.lit(True)), F.lit(MISSING_TEXT)
    )
    return reviews.select(
        "line_id", "file_name", "line",
        reason.alias("reason"),
        F.when(reason.isNull(), F.try_variant_get(value, "$.reviewText", "string")).alias("review_text"),
        F.when(reason.isNull(), F.try_variant_get(value, "$.reviewId", "string")).alias("review_id"),
        F.when(reason.isNull(), F.try_variant_get(value, "$.overall", "double")).alias("overall"),
    )


def usable_reviews(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def quarantined_reviews(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason")
