"""Decoding landed responses.

A landed response is one row with the raw body text. Bodies are decoded once
against a fixed schema with ``from_json``; the body is re-examined with
``json_object_keys`` only when the decoder could not map it (to tell invalid
JSON from a valid object of an unexpected shape) or when membership of the
``error`` key matters and the decoded value is null.

Kinds of a play response:

* ``malformed``: not valid JSON, or not a JSON object;
* ``error``: an object with an ``error`` member;
* ``ok``: ``items`` is a non-empty array;
* ``empty``: anything else (``items`` empty, null or absent).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earworm.schemas import FEATURE_PAGE, PLAY_PAGE

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}


def _has_key(body: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(body), F.lit(key)), F.lit(False))


def _is_object(body: Column, decoded: Column) -> Column:
    # Parsers stop after the first value; as the only element of an array, text behind it shows.
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    # A clean decode proves a JSON object; otherwise ask a strict parser and the key scanner.
    clean = decoded.isNotNull() & decoded["_corrupt_record"].isNull()
    return alone & F.when(clean, F.lit(True)).otherwise(
        F.try_parse_json(body).isNotNull() & F.json_object_keys(body).isNotNull())


def decode_play_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``kind``, ``items`` (array of item structs, null unless ok/empty) and ``error_status``.

    ``item_count`` is the length of ``items`` for ok and empty pages (0 when absent).
    """
    decoded = F.from_json(F.col(body), PLAY_PAGE, _JSON_OPTIONS)
    df = pages.withColumn("_page", decoded)
    page = F.col("_page")
    is_object = _is_object(F.col(body), page)
    # items that are present but not an array make the decode fail; count them as empty.
    has_error = page["error"].isNotNull() | (F.contains(F.col(body), F.lit('"error"')) & _has_key(F.col(body), "error"))
    kind = (
        F.when(~is_object, F.lit("malformed"))
        .when(has_error, F.lit("error"))
        .when(F.size(page["items"]) > 0, F.lit("ok"))
        .otherwise(F.lit("empty"))
    )
    df = df.withColumn("kind", kind)
    items = F.when(F.col("kind").isin("ok", "empty"), page["items"])
    return (
        df.withColumn("items", items)
        .withColumn("item_count",
                    F.when(F.col("kind").isin("ok", "empty"), F.coalesce(F.size(page["items"]), F.lit(0)))
                    .cast("int"))
        .withColumn("error_status", F.when(F.col("kind") == "error", page["error"]["status"]))
        .drop("_page")
    )


def decode_feature_pages(pages: DataFrame, body: str = "body") -> DataFrame:
    """Add ``ok`` (an object with an ``audio_features`` array) and ``audio_features``."""
    decoded = F.from_json(F.col(body), FEATURE_PAGE, _JSON_OPTIONS)
    df = pages.withColumn("_page", decoded)
    page = F.col("_page")
    # A mistyped value costs only itself: the page counts by its array.
    ok = F.coalesce(_is_object(F.col(body), page) & page["audio_features"].isNotNull(), F.lit(False))
    return (
        df.withColumn("ok", ok)
        .withColumn("audio_features", F.when(ok, page["audio_features"]))
        .drop("_page")
    )
