"""The inbound message feed: raw JSON bodies as delivered, one row per delivery.

Bodies are parsed once into a ``VARIANT`` column (``doc``) with ``try_parse_json``.
A variant keeps the difference between an absent key (SQL null), an explicit JSON
null, the number ``12`` and the text ``"12"``, which the feed jobs rely on.  Bodies
that are not one JSON object are quarantined with their raw text, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.sources.tables import read_table

UNPARSABLE = "unparsable"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def read_inbound_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inbound_feed")


def parse_bodies(feed: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``accepted`` and ``reject_reason`` to every delivery.

    ``accepted`` is true iff the whole body parses as one JSON object; white space
    around it, key order, spacing and escapes do not matter.
    """
    # Of a repeated key the last value counts; by default the parser rejects such an object.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json(F.col("body"))
    # The parser stops after the first value.  What follows it breaks a list or an object around it.
    alone = (F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}"))).isNotNull())
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False)) & alone
    return (
        feed.withColumn("doc", doc)
        .withColumn("accepted", is_object)
        .withColumn("reject_reason", F.when(~F.col("accepted"), F.lit(UNPARSABLE)))
    )


def parse_inbound_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the feed into ``(verdicts, accepted, quarantine)``.

    ``verdicts`` has one row per delivery (``seq, feed, received_at, accepted,
    reject_reason``); ``accepted`` keeps the raw body of good messages, ``quarantine``
    the raw body of the rest.  Redeliveries keep their own rows.
    """
    parsed = parse_bodies(feed)
    verdicts = parsed.select("seq", "feed", "received_at", "accepted", "reject_reason")
    accepted = parsed.where("accepted").select("seq", "feed", "received_at", "channel", "body")
    quarantine = parsed.where(~F.col("accepted")).select(
        "seq", "feed", "received_at", "channel", "body", "reject_reason")
    return verdicts, accepted, quarantine


def write_inbound_feed(accepted: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write accepted messages partitioned by feed kind and the quarantine table beside them."""
    accepted.write.mode("errorifexists").partitionBy("feed").parquet(f"{out_dir}/accepted")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def feed_items(feed: DataFrame, kinds: str | tuple[str, ...]) -> DataFrame:
    """Deliveries of the given kinds whose body is a JSON object, with ``doc`` parsed."""
    kinds = (kinds,) if isinstance(kinds, str) else kinds
    return parse_bodies(feed.where(F.col("feed").isin(*kinds))).where("accepted")


# Access to parsed bodies ------------------------------------------------------------

def _path(path: str) -> str:
    parts = path.split(".")
    return "$" + "".join(f"['{p}']" for p in parts)


def node(doc: Column, path: str) -> Column:
    """The variant at ``path`` (dot-separated keys); SQL null when a key is absent."""
    return F.variant_get(doc, _path(path), "variant")


def present(doc: Column, path: str) -> Column:
    """True when the key exists, even with a JSON null value."""
    return node(doc, path).isNotNull()


def has_value(doc: Column, path: str) -> Column:
    """True when the key exists and is not JSON null."""
    v = node(doc, path)
    return v.isNotNull() & ~F.is_variant_null(v)


def text(doc: Column, path: str) -> Column:
    """The value as text (numbers and booleans as written); null when absent or JSON null."""
    return F.try_variant_get(doc, _path(path), "string")


def kind_of(doc: Column, path: str) -> Column:
    """The variant type name at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``NULL``...)."""
    return F.schema_of_variant(node(doc, path))


def is_text(doc: Column, path: str) -> Column:
    return F.coalesce(kind_of(doc, path) == "STRING", F.lit(False))


def is_number(doc: Column, path: str) -> Column:
    return F.coalesce(kind_of(doc, path).rlike(_NUMERIC_TYPES), F.lit(False))


def is_integer(doc: Column, path: str) -> Column:
    return F.coalesce(kind_of(doc, path).rlike(_INTEGER_TYPES), F.lit(False))


def section(doc: Column, name: str) -> Column:
    """A section object as ``map<string,string>``; absent keys stay absent, JSON nulls are null values.

    Null when the section is missing or is not an object.
    """
    return F.try_variant_get(doc, _path(name), "map<string,string>")


def first_section(doc: Column, names: tuple[str, ...]) -> Column:
    """The first of several alternative section names that is filled, else the first present."""
    found = [section(doc, n) for n in names]
    return F.coalesce(*[F.when(F.size(s) > 0, s) for s in found], *found)
